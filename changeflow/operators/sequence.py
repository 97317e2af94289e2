"""Order-dependent operators per key that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a key holding a third
of the log becomes a third of the job in one task.  These operators split each key's sequence
into chunks of its ordering column (a time span or an offset range), work inside the chunks in
parallel, and carry across chunk borders with a per-chunk summary that is one row per chunk.
The summaries are what the per-key window sees, so its size is the number of chunks, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONG_MIN = -(2**63)


def time_chunk(ts: str, width_ms: int) -> Column:
    """Chunk number of a millisecond instant; null instants form the lowest chunk."""
    return F.coalesce(F.floor(F.col(ts) / F.lit(width_ms)).cast("bigint"), F.lit(LONG_MIN))


def offset_chunk(offset: str, width: int) -> Column:
    return F.floor(F.col(offset) / F.lit(width)).cast("bigint")


def _join_chunks(rows: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Add each chunk's summary to its rows; null keys are keys like any other."""
    names = {c: f"_of_{c}" for c in [*keys, "_chunk"]}
    same = [F.col(c).eqNullSafe(F.col(own)) for c, own in names.items()]
    return rows.join(summary.withColumnsRenamed(names), same, "left").drop(*names.values())


def neighbor(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    carry: list[str],
    chunk: Column,
    direction: str = "previous",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><c>`` holding column ``c`` of the preceding (or following) row per key.

    Rows are ordered by ``order`` ascending, nulls first; ``chunk`` must be non-decreasing in that
    order.  ``<prefix>_exists`` tells whether such a row exists at all.
    """
    forward = direction == "previous"
    sort = [F.col(c).asc_nulls_first() if forward else F.col(c).desc_nulls_last() for c in order]
    d = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*sort)
    d = d.withColumn("_edge", F.row_number().over(w_in) == 1)
    for c in carry:
        d = d.withColumn(prefix + c, F.lag(c).over(w_in))
    pick = F.max_by if forward else F.min_by
    summary = d.groupBy(*keys, "_chunk").agg(pick(F.struct(*carry), F.struct(*order)).alias("_boundary"))
    w_chunks = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc() if forward else F.col("_chunk").desc())
    summary = summary.select(*keys, "_chunk", F.lag("_boundary").over(w_chunks).alias("_across"))
    d = _join_chunks(d, summary, keys)
    cols = [c for c in d.columns if c not in ("_across", "_edge", "_chunk") and not c.startswith(prefix)]
    out = [F.col(c) for c in cols]
    for c in carry:
        out.append(F.when(F.col("_edge"), F.col("_across").getField(c)).otherwise(F.col(prefix + c)).alias(prefix + c))
    out.append((~F.col("_edge") | F.col("_across").isNotNull()).alias(prefix + "_exists"))
    return d.select(*out)


def running_max_before(
    df: DataFrame, keys: list[str], order: str | list[str], value: str, chunk: Column, out: str
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the key (by ``order``), or null."""
    d = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*([order] if isinstance(order, str) else order)).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_chunk", F.max(value).over(w_in))
    summary = d.groupBy(*keys, "_chunk").agg(F.max(value).alias("_chunk_max"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_chunk", F.max("_chunk_max").over(w_chunks).alias("_before_chunk"))
    d = _join_chunks(d, summary, keys)
    return d.withColumn(out, F.greatest("_in_chunk", "_before_chunk")).drop("_chunk", "_in_chunk", "_before_chunk")


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the key up to and with this one (by ``order``)."""
    d = df.withColumn("_chunk", chunk)
    w_in = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in_chunk", F.sum(value).over(w_in))
    summary = d.groupBy(*keys, "_chunk").agg(F.sum(value).alias("_chunk_sum"))
    w_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_chunk", F.sum("_chunk_sum").over(w_chunks).alias("_before_chunk"))
    d = _join_chunks(d, summary, keys)
    return d.withColumn(out, F.col("_in_chunk") + F.coalesce("_before_chunk", F.lit(0))).drop("_chunk", "_in_chunk", "_before_chunk")
