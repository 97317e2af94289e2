"""Click events as numbered JSON-lines batch files: the writer and the reader."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.clicks import CLICK_FIELDS, numbered
from changeflow.session import mounted_path, sort_tasks

# The eight fields of one JSON line.
CLICK_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)


# Files that share one folder of a mounted file system.
FILES_PER_FOLDER = 1000


def write_jsonl_batches(events: DataFrame, folder: str, batch_size: int, partitions: int | None = None) -> None:
    """One JSON-lines file per file number, ``batch_size`` lines each, in a ``folder`` that must be new.

    Rows are numbered in (timestamp text, event_id, batch_id) order; nulls are written as null.
    Each file number is written by exactly one task, into ``K/file_number=N.json`` on a mounted file system and
    into ``file_number=N/`` in other stores.
    """
    partitions = partitions or sort_tasks(events)
    rows = numbered(events, batch_size, partitions).select("file_number", "row_number", *CLICK_FIELDS)
    rows = rows.repartition(partitions, "file_number").sortWithinPartitions("file_number", "row_number")
    mounted = mounted_path(events.sparkSession, folder)
    if mounted:
        _write_mounted(rows, mounted)
    else:
        _write_stored(rows, folder)


def _write_stored(rows: DataFrame, folder: str) -> None:
    rows.drop("row_number").write.option("ignoreNullFields", "false").partitionBy("file_number").json(folder)


def _write_mounted(rows: DataFrame, folder: str) -> None:
    """Write the files directly: on a mounted file system Spark's writer may start shell commands for each file's permissions."""
    os.makedirs(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches)
        for number, group in groupby(lines, itemgetter(0)):
            place = f"{folder}/{number // FILES_PER_FOLDER}"
            os.makedirs(place, exist_ok=True)
            unfinished = f"{place}/.{number}-{uuid.uuid4().hex}"
            with open(unfinished, "wb") as out:
                out.writelines(line + b"\n" for _, line in group)
            os.replace(unfinished, f"{place}/file_number={number}.json")  # a repeated task writes the same file again
        yield from ()

    line = F.to_json(F.struct(*CLICK_FIELDS), {"ignoreNullFields": "false"}).cast("binary")
    rows.select("file_number", line.alias("line")).mapInArrow(write, "file_number long").count()


def read_jsonl_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files, each with the number of its file, which stands in the file's path."""
    lines = spark.read.schema(CLICK_SCHEMA).option("recursiveFileLookup", "true").json(folder)
    number = F.regexp_extract("_metadata.file_path", r".*/file_number=(\d+)", 1).cast("long")
    return lines.select(number.alias("file_number"), *CLICK_FIELDS)
