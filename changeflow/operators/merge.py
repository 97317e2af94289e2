"""Keyed reduction: the winning change per record identity, upserts and live rows.

The winner per identity is the change with the greatest value of the table's order column, by default
``ts_ms`` (null lowest), then transport partition, then offset.  It is computed as a grouped ``max_by`` over an ordering struct, which
Spark runs as a partial aggregate in every map task before the shuffle: a key that holds a third
of all changes reaches the shuffle as one row per map task, so hot keys do not skew the merge.
Delete markers are kept as winners, so an older update can never revive a deleted row, whatever
the batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.envelope import order_key
from changeflow.spec import TableSpec


def latest(changes: DataFrame, identity: list[str], carry: list[str], order: str = "ts_ms") -> DataFrame:
    """One row per identity: the ``carry`` columns of its winning change.

    ``changes`` must have the ``order`` column, ``partition`` and ``offset`` (the ordering); they may
    also be listed in ``carry``.
    """
    carry = [c for c in carry if c not in identity]
    return (
        changes.groupBy(*identity)
        .agg(F.max_by(F.struct(*carry), order_key(order)).alias("_w"))
        .select(*identity, *[F.col("_w").getField(c).alias(c) for c in carry])
    )


def state_columns(spec: TableSpec) -> list[str]:
    """Columns of the stored state: image columns, op, ts_ms, delete flag and ordering position."""
    return [*spec.columns, "op", "ts_ms", "_is_deleted", "partition", "offset"]


def latest_state(changes: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Winning change per identity with delete markers, in stored-state columns."""
    cols = state_columns(spec) + [c for c in extra if c not in state_columns(spec)]
    return latest(changes, spec.identity, cols, spec.order_by).select(*cols)


def live(state: DataFrame) -> DataFrame:
    """Rows whose winning change is not a delete."""
    return state.where(~F.col("_is_deleted"))


def current(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Live rows with the image columns, the winner's op and ts_ms."""
    return live(latest_state(changes, spec)).select(*spec.columns, "op", "ts_ms")


def upsert(state: DataFrame, batch: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Apply a batch of changes to a stored state (winners with delete markers).

    Identities the batch does not mention pass through untouched (left anti join); the others are
    reduced over state plus batch.  A winning update replaces the whole row, nulls included.
    """
    cols = state_columns(spec) + [c for c in extra if c not in state_columns(spec)]
    batch_state = latest_state(batch, spec, extra)
    keys = spec.identity
    untouched = state.join(batch_state.select(*keys), keys, "left_anti")
    touched = state.join(batch_state.select(*keys), keys, "left_semi")
    merged = latest(touched.select(*cols).unionByName(batch_state.select(*cols)), keys, cols, spec.order_by)
    return untouched.select(*cols).unionByName(merged.select(*cols))
