"""Initial snapshot: source-table rows as snapshot-read changes, and their encoding as envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.spec import TableSpec

# Ordering position of snapshot rows: below any transport partition and offset, so a logged
# change with the same ts_ms wins over the snapshot copy.
SNAPSHOT_PARTITION = -1
SNAPSHOT_OFFSET = -1


def _declared(source: DataFrame, spec: TableSpec) -> list:
    return [F.col(c).cast(spec.spark_type(c)).alias(c) for c in spec.columns]


def snapshot_changes(source: DataFrame, spec: TableSpec, snapshot_ms: int) -> DataFrame:
    """Every source row as a change with op ``r`` at ``snapshot_ms``, ordered before the log."""
    return source.select(
        *_declared(source, spec),
        F.lit("r").alias("op"),
        F.lit(snapshot_ms).cast("bigint").alias("ts_ms"),
        F.lit(False).alias("_is_deleted"),
        F.lit(SNAPSHOT_PARTITION).cast("int").alias("partition"),
        F.lit(SNAPSHOT_OFFSET).cast("bigint").alias("offset"),
    )


def encode_snapshot(source: DataFrame, spec: TableSpec, snapshot_ms: int) -> DataFrame:
    """Source rows as snapshot envelopes on the table's topic, in the transport row shape.

    ``key`` is the JSON object of the key alone; ``value`` is
    ``{"payload":{"before":null,"after":ROW,"op":"r","ts_ms":S}}`` with every declared column,
    nulls written as null.  No deletes are produced, so no tombstones either.
    """
    row = F.struct(*_declared(source, spec))
    payload = F.struct(
        F.lit(None).cast(spec.row_schema).alias("before"),
        row.alias("after"),
        F.lit("r").alias("op"),
        F.lit(snapshot_ms).cast("bigint").alias("ts_ms"),
    )
    opts = {"ignoreNullFields": "false"}
    return source.select(
        F.lit(spec.topic).alias("topic"),
        F.col(spec.key).alias("id"),
        F.to_json(F.struct(F.col(spec.key).cast(spec.spark_type(spec.key)).alias(spec.key)), opts)
        .cast("binary")
        .alias("key"),
        F.to_json(F.struct(payload.alias("payload")), opts).cast("binary").alias("value"),
    )

