"""Loading a source table into its mirrored table one key range after another, while changes keep arriving.

Ranges that follow each other may share a commit; each is recorded once it is stored.  A load that stopped goes on with the first
range that is not recorded; a commit that was stored but not recorded is stored again in its own place.  Snapshot rows lose to any logged
change that is not older, so it does not matter whether a change arrives before its range or after it.  Erased records
are not loaded again by a snapshot from before their erasure.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.operators import merge
from changeflow.operators.snapshot import SNAPSHOT_PARTITION, snapshot_changes
from changeflow.storage.erasure import Erasures
from changeflow.storage.layout import replace_partitions
from changeflow.storage.mirror import MirrorTable

# Ranges have commit numbers from here on upwards, far below those of corrections and micro-batches.
FIRST_COMMIT = -(2**62)


class SnapshotLoad:
    """The load of ``source`` into ``table``, in ranges of ``width`` keys; the key must be a whole number.

    ``snapshot_ms`` is the time the source rows stand for.  A commit rewrites the stored partitions that its rows touch, which
    may be all of them, so narrow ranges should share one: up to ``per_commit`` do.  ``width`` and ``per_commit`` must stay the
    same when a load is resumed.
    """

    def __init__(self, table: MirrorTable, source: DataFrame, snapshot_ms: int, width: int = 1_000_000, per_commit: int = 1):
        self.table, self.spark, self.source, self.snapshot_ms, self.width = table, table.spark, source, snapshot_ms, width
        self.per_commit = per_commit
        self.progress_table = f"{table.db}.{table.name}__snapshot"

    PROGRESS = "range_no bigint, source_rows bigint, load_commit bigint"

    def _range(self) -> Column:
        return F.floor(F.col(self.table.spec.key) / F.lit(self.width)).cast("bigint")

    def open(self) -> "SnapshotLoad":
        if not self.spark.catalog.tableExists(self.progress_table):
            empty = self.spark.createDataFrame([], self.PROGRESS).write.format("parquet")
            empty.option("path", f"{self.table.base}/{self.table.spec.name}-snapshot").partitionBy("load_commit").saveAsTable(self.progress_table)
        return self

    def progress(self) -> DataFrame:
        """The finished ranges with their number of source rows."""
        return self.spark.table(self.progress_table).select("range_no", "source_rows")

    def run(self) -> Iterator[int]:
        """Load the ranges that are not finished, in order, and yield each once it is recorded."""
        counts = self.source.groupBy(self._range().alias("range_no")).agg(F.count("*").alias("source_rows"))
        finished = {r.range_no for r in self.progress().collect()}
        ranges = sorted(tuple(r) for r in counts.collect())
        for number, group in groupby(ranges, lambda r: r[0] // self.per_commit):
            loaded = list(group)
            new = [r for r, _ in loaded if r not in finished]
            if new:
                self._load(number, loaded)
                yield from new

    def _load(self, number: int, ranges: list[tuple[int, int]]) -> None:
        """Store and record the ranges of commit ``number``, given with their numbers of source rows."""
        span = self.width * self.per_commit
        key = F.col(self.table.spec.key)
        part = self.source.where((key >= F.lit(number * span)) & (key < F.lit((number + 1) * span)))  # reaches the source's scan
        # A source row has no place in the log; its key serves as one.
        changes = snapshot_changes(part, self.table.spec, self.snapshot_ms).withColumn("offset", key.cast("bigint"))
        commit = FIRST_COMMIT + 2 * abs(number) + (number < 0)
        self.table.correct(Erasures(self.table).admitted(changes.withColumn("topic", F.lit(self.table.spec.topic))), commit)
        replace_partitions(self.spark.createDataFrame([(*r, number) for r in ranges], self.PROGRESS), self.progress_table)
        self.spark.catalog.refreshTable(self.progress_table)

    def outcome(self) -> DataFrame:
        """Of each finished range: source rows that stand in the table, were replaced by a change, or deleted by one."""
        table, columns = self.table, merge.state_columns(self.table.spec)
        state = table.state_files().select(*columns)
        if table.mode == "mor":
            state = merge.latest_state(state.unionByName(table.pending().select(*columns)), table.spec)
        found = state.select(table.spec.key, F.col("partition").alias("_from"), "_is_deleted")
        own = self.source.select(F.col(table.spec.key).cast(table.spec.spark_type(table.spec.key)).alias(table.spec.key))
        stands = F.col("_from") == F.lit(SNAPSHOT_PARTITION)
        counts = own.join(found, table.spec.key).groupBy(self._range().alias("range_no")).agg(
            F.count(F.when(stands, 1)).alias("kept"),
            F.count(F.when(~stands & ~F.col("_is_deleted"), 1)).alias("replaced"),
            F.count(F.when(~stands & F.col("_is_deleted"), 1)).alias("deleted"),
        )
        return self.progress().join(counts, "range_no")
