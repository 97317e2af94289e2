"""Decoding delivered records into change rows, per registered table.

Every function here is a narrow transformation (filters and projections); none shuffles.  Copies
of one delivered record (same topic, partition, offset) are identical, so the keyed reduction that
follows is unaffected by them and no de-duplication shuffle is needed on the way to a table.
Functions that report one row per position de-duplicate on a narrow projection instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from changeflow.functions.envelope import (
    image_of,
    parse_envelopes,
    payload_of,
    reject_reason,
    table_of_topic,
    utf8_text,
)
from changeflow.session import sort_tasks
from changeflow.spec import TableSpec


def drop_tombstones(records: DataFrame) -> DataFrame:
    """Discard null-valued records (the tombstones that follow deletes); empty values stay."""
    return records.where(F.col("value").isNotNull())


def decode_value(records: DataFrame) -> DataFrame:
    """Record bytes as UTF-8 text, keeping topic and transport position."""
    return drop_tombstones(records).select(
        "topic", "partition", "offset", utf8_text("value").alias("str_data")
    )


def registered_table(specs: dict[str, TableSpec], topic: str | Column = "topic") -> Column:
    """Name of the registered table a topic feeds, or null for malformed or unregistered topics."""
    name = table_of_topic(topic)
    return F.when(name.isin(*specs), name)


def _to_any(specs: Iterable[str]) -> Column:
    """Whether a topic ends like those of the tables; unlike its third part, Parquet can filter on that."""
    return reduce(Column.__or__, (F.col("topic").endswith(f".{name}") for name in specs), F.lit(False))


def route_by_topic(records: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Label each non-tombstone record of a registered topic with its table name; others are left out."""
    return (
        drop_tombstones(records)
        .where(_to_any(specs))
        .withColumn("table_name", registered_table(specs))
        .where(F.col("table_name").isNotNull())
    )


def table_records(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-tombstone records of one table, whatever the topic's prefix; the filter reaches the Parquet scan."""
    return drop_tombstones(records).where(_to_any([spec.name]) & (table_of_topic() == spec.name))


def _parse(base: DataFrame, row_schema: T.StructType, text: str | Column = "str_data") -> DataFrame:
    """Add ``_payload``; each generator keeps what stands above it from copying the parse."""
    parsed = base.select("*", F.explode(F.array(parse_envelopes(row_schema, text))).alias("_envelopes"))
    return parsed.select("*", F.explode(F.array(payload_of(F.col("_envelopes"), row_schema))).alias("_payload")).drop("_envelopes")


def _record_key(kept: bool) -> list[Column]:
    """The transport key as text, for those who must know whose record an unusable value was."""
    return [utf8_text("key").alias("record_key")] if kept else []


def decode(records: DataFrame, spec: TableSpec, keep_raw: bool = False, keep_key: bool = False) -> DataFrame:
    """Change rows of one table: position, transport time, envelope fields, image columns, reason.

    ``reason`` is null for a valid change, else the first of ``parse op image id not_null`` that
    holds.  ``_is_deleted`` is true exactly for op ``d`` and never null.  Image columns hold the
    before image of a delete and the after image otherwise; missing or mistyped fields are null.
    """
    base = table_records(records, spec).select(
        F.lit(spec.name).alias("table_name"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("value").alias("str_data"),
        *_record_key(keep_key),
    )
    # The value is parsed once, inside a one-element generator: filters on fields derived from
    # the payload stay above it instead of being pushed down with the parse copied into them.
    parsed = _parse(base, spec.row_schema)
    payload = F.col("_payload")
    image = image_of(payload)
    cols = [
        "table_name",
        "topic",
        "partition",
        "offset",
        "timestamp",
        payload.isNotNull().alias("parsed"),
        payload.getField("op").alias("op"),
        payload.getField("ts_ms").alias("ts_ms"),
        reject_reason(spec, payload, image).alias("reason"),
        (payload.getField("op") == F.lit("d")).eqNullSafe(True).alias("_is_deleted"),
        payload.getField("before").alias("_before"),
        payload.getField("after").alias("_after"),
    ]
    cols += [image.getField(c).alias(c) for c in spec.columns]
    if keep_raw:
        cols.append("str_data")
    if keep_key:
        cols.append("record_key")
    return parsed.select(*cols)


def union_row_schema(specs: dict[str, TableSpec]) -> T.StructType | None:
    """One row schema holding every declared field of all tables, or None if a name's types differ."""
    fields: dict[str, T.DataType] = {}
    for spec in specs.values():
        for f in spec.row_schema.fields:
            if f.name in fields and fields[f.name] != f.dataType:
                return None
            fields.setdefault(f.name, f.dataType)
    return T.StructType([T.StructField(n, t) for n, t in fields.items()])


def decode_all(
    records: DataFrame, specs: dict[str, TableSpec], keep_raw: bool = False, keep_key: bool = False, keep_others: bool = False
) -> DataFrame | None:
    """Change rows of every registered table in one pass over the log, or None when not possible.

    All registered topics are parsed once with a union of the tables' row schemas (possible when
    fields of the same name share a type); each row is then judged by its own table's rules, and
    ``_key`` holds its table's record key.  Undeclared fields of a table are never read from the
    union.  ``_before_key`` and ``_after_key`` are the keys of the two images, and ``_partition_value`` is the row's value of its table's partition column, as text.
    With N tables this reads the values once instead of N times.  With ``keep_others``, records of malformed or
    unregistered topics stay, with the reason ``topic``; their values are not parsed.
    """
    row = union_row_schema(specs)
    if row is None or not specs:
        return None
    registered = F.col("table_name").isNotNull()
    base = drop_tombstones(records if keep_others else records.where(_to_any(specs))).select(
        registered_table(specs).alias("table_name"),
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("value").alias("str_data"),
        *_record_key(keep_key),
    )
    parsed = _parse(base, row, F.when(registered, F.col("str_data"))) if keep_others else _parse(base.where(registered), row)
    payload = F.col("_payload")
    image = image_of(payload)
    reason = key = part = before = after = None
    for spec in specs.values():
        is_spec = F.col("table_name") == F.lit(spec.name)
        r, k = reject_reason(spec, payload, image), image.getField(spec.key)
        v = image.getField(spec.partition_by).cast("string") if spec.partition_by else F.lit(None).cast("string")
        reason = F.when(is_spec, r) if reason is None else reason.when(is_spec, r)
        key = F.when(is_spec, k) if key is None else key.when(is_spec, k)
        part = F.when(is_spec, v) if part is None else part.when(is_spec, v)
        b, a = (payload.getField(side).getField(spec.key) for side in ("before", "after"))
        before = F.when(is_spec, b) if before is None else before.when(is_spec, b)
        after = F.when(is_spec, a) if after is None else after.when(is_spec, a)
    cols = [
        "table_name",
        "topic",
        "partition",
        "offset",
        "timestamp",
        payload.isNotNull().alias("parsed"),
        payload.getField("op").alias("op"),
        payload.getField("ts_ms").alias("ts_ms"),
        F.when(registered, reason).otherwise("topic").alias("reason"),
        (payload.getField("op") == F.lit("d")).eqNullSafe(True).alias("_is_deleted"),
        key.alias("_key"),
        part.alias("_partition_value"),
        before.alias("_before_key"),
        after.alias("_after_key"),
    ]
    if keep_raw:
        cols.append("str_data")
    if keep_key:
        cols.append("record_key")
    return parsed.select(*cols)


def valid_changes(records: DataFrame, spec: TableSpec) -> DataFrame:
    """Decoded changes that can be applied: ``reason`` is null."""
    return decode(records, spec).where(F.col("reason").isNull()).drop("reason", "parsed")


def distinct_positions(records: DataFrame, keys: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per delivered position, keeping the other columns of one copy; rows without a whole position all stay.

    Whole values are sorted by position, so a longer log makes more tasks, not larger ones.
    """
    unplaced = reduce(Column.__or__, (F.col(c).isNull() for c in keys))
    placed = records.where(~unplaced).repartition(sort_tasks(records), *keys).dropDuplicates(list(keys))
    return placed.unionByName(records.where(unplaced))


def rejects(records: DataFrame, specs: dict[str, TableSpec], keep_key: bool = False) -> DataFrame:
    """Records with a value that cannot be applied, one row per position, each with one reason.

    ``topic`` rejects are records of malformed or unregistered topics; the rest come from the
    table decoders.  ``raw`` is the value as UTF-8 text; with ``keep_key``, ``record_key`` is the record's key.
    """
    cols = ["topic", "partition", "offset", "reason", F.col("str_data").alias("raw"), *(["record_key"] if keep_key else [])]
    combined = decode_all(records, specs, keep_raw=True, keep_key=keep_key, keep_others=True)
    if combined is not None:
        return combined.where(F.col("reason").isNotNull()).select(*cols).distinct()
    other = (
        drop_tombstones(records)
        .where(registered_table(specs).isNull())
        .select("topic", "partition", "offset", F.lit("topic").alias("reason"), utf8_text("value").alias("raw"), *_record_key(keep_key))
    )
    parts = [other] + [
        decode(records, spec, keep_raw=True, keep_key=keep_key).where(F.col("reason").isNotNull()).select(*cols)
        for spec in specs.values()
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
