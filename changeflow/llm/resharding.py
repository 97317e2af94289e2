"""Evening out the shards of a stored corpus while moving as few bytes as possible.

A minimum-cost flow from the old shards to the new ones says how many bytes go where; what stays in its shard
costs nothing.  A shard is stored as a bounded number of blocks, each a folder of Parquet files.  Blocks are laid
along a line, of which the leaving bytes are the front, so all but a few leave or stay as a whole, and only the
files of those that lose rows are read and written again.  Every layout lists the blocks that count, so a layout that
was not finished changes nothing.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Most blocks that one writing makes of a shard; a large corpus gets larger blocks, not more of them.
BLOCKS = 32
_NAME = ["generation", "shard", "block"]


class Block(NamedTuple):
    generation: int
    shard: int
    block: int
    bytes: int
    rows: int


def transfers(sizes: list[int], capacities: list[int], costs: np.ndarray | None = None) -> np.ndarray:
    """Bytes that each old shard sends to each new one, so that all find room at the least cost.

    ``costs`` are whole numbers for one byte from an old shard (row) to a new one (column); by default only the shard of
    the same number is free.  Bytes follow the cheapest way that is left, which may send others elsewhere.
    """
    sizes, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    if sizes.sum() > room.sum():
        raise ValueError(f"{sizes.sum()} bytes do not fit into {room.sum()}")
    if costs is None:
        costs = 1 - np.eye(len(sizes), len(room))
    flow = np.zeros(costs.shape, np.int64)
    while sizes.any():
        old, new = np.where(sizes > 0, 0, np.inf), np.full(len(room), np.inf)
        via_new, via_old = np.full(len(sizes), -1), np.full(len(room), -1)
        nearer = sizes > 0
        while nearer.any():
            onward = old[:, None] + costs
            nearer = onward.min(axis=0) < new
            new[nearer], via_old[nearer] = onward.min(axis=0)[nearer], onward.argmin(axis=0)[nearer]
            back = np.where(flow > 0, new - costs, np.inf)
            nearer = back.min(axis=1) < old
            old[nearer], via_new[nearer] = back.min(axis=1)[nearer], back.argmin(axis=1)[nearer]
        end = int(np.argmin(np.where(room > 0, new, np.inf)))
        way, j = [], end
        while True:
            i = int(via_old[j])
            way.append((i, j, 1))
            if via_new[i] < 0:
                break
            j = int(via_new[i])
            way.append((i, j, -1))
        amount = min(sizes[i], room[end], *(flow[a, b] for a, b, sign in way if sign < 0))
        for a, b, sign in way:
            flow[a, b] += sign * amount
        sizes[i] -= amount
        room[end] -= amount
    return flow


class ShardedCorpus:
    """Documents stored in numbered shards under ``folder``.  Old files stay until their owner deletes them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    # ----- layouts: which blocks count ---------------------------------------------------------
    def _layouts(self) -> DataFrame:
        return self.spark.read.schema("generation int, shard int, block int, bytes long, rows long, layout int").parquet(f"{self.folder}/layouts")

    def blocks(self) -> list[Block]:
        """Blocks of the newest layout: at most ``BLOCKS`` for each shard and writing."""
        newest = self._layouts().agg(F.max("layout")).first()[0]
        rows = self._layouts().where(F.col("layout") == newest).orderBy("shard", "generation", "block").drop("layout").collect()
        return [Block(*r) for r in rows if r.rows]

    def sizes(self) -> dict[int, int]:
        found: defaultdict[int, int] = defaultdict(int)
        for b in self.blocks():
            found[b.shard] += b.bytes
        return dict(found)

    # ----- writing -----------------------------------------------------------------------------
    def write(self, docs: DataFrame, shard: Column) -> ShardedCorpus:
        """Store ``docs``, each in the shard whose number ``shard`` gives; their columns may have any name.

        A document's size is that of its text in UTF-8 bytes (none if null) and one more.  Nothing is shuffled.
        """
        size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
        self._write(docs.select(F.struct("*").alias("doc"), size.alias("size"), shard.cast("int").alias("shard")), 0, [])
        return self

    def _write(self, rows: DataFrame, generation: int, others: list[Block]) -> None:
        """Write rows as new blocks, and then the layout of these and ``others``."""
        path = f"{self.folder}/data/generation={generation}"
        block = F.pmod(F.spark_partition_id(), F.lit(BLOCKS)).alias("block")
        rows.select("doc", "size", "shard", block).write.mode("overwrite").partitionBy("shard", "block").parquet(path)
        schema = StructType([*rows.select("doc", "size", "shard").schema, *StructType.fromDDL("block int")])
        written = self.spark.read.schema(schema).parquet(path).groupBy("shard", "block").agg(F.sum("size"), F.count("*")).collect()
        # A row without documents keeps the layout of an empty corpus readable, and tells its columns.
        blocks = others + [Block(generation, *r) for r in written] + [Block(generation, 0, 0, 0, 0)]
        layout = self.spark.createDataFrame(blocks, "generation int, shard int, block int, bytes long, rows long")
        layout.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/layouts/layout={generation}")
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{self.folder}/columns")

    def _read(self, blocks: list[Block]) -> DataFrame:
        """Rows of some blocks, with the file and the place in it where each lies."""
        columns = self.spark.read.parquet(f"{self.folder}/columns").schema
        schema = StructType([*columns, *StructType.fromDDL("generation int")])
        if not blocks:
            return self.spark.createDataFrame([], StructType([*schema, *StructType.fromDDL("file string, row long")]))
        paths = [f"{self.folder}/data/generation={b.generation}/shard={b.shard}/block={b.block}" for b in blocks]
        rows = self.spark.read.schema(schema).option("basePath", f"{self.folder}/data").parquet(*paths)
        return rows.select("*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))

    # ----- resharding --------------------------------------------------------------------------
    def reshard(self, capacities: list[int] | None = None, shards: int | None = None, costs: np.ndarray | None = None) -> np.ndarray:
        """Move documents until no shard holds more than its capacity, give or take one document; the bytes sent.

        Without ``capacities`` the bytes are spread evenly over ``shards``.
        """
        blocks, now = self.blocks(), self.sizes()
        if capacities is None:
            total, shards = sum(now.values()), shards or max(now, default=0) + 1
            capacities = [total // shards + (k < total % shards) for k in range(shards)]
        flow = transfers([now.get(k, 0) for k in range(max(now, default=-1) + 1)], capacities, costs)

        parts: dict[Block, list[tuple[int, int]]] = {}  # of each affected block: how far along its bytes go to which shard
        for shard, sent in enumerate(flow):
            others = [k for k in np.flatnonzero(sent) if k != shard]
            ends, at = list(zip(np.cumsum(sent[others]).tolist(), others, strict=True)), 0
            for b in (b for b in blocks if b.shard == shard):
                begin, over = 0, []
                for end, k in ends:
                    if end > at and begin < b.bytes:
                        begin = min(end - at, b.bytes)
                        over.append((begin, int(k)))
                if over:
                    parts[b] = over
                at += b.bytes
        if parts:
            moved = self._read(list(parts)).join(F.broadcast(self._routes(parts)), _NAME)  # a few routes for each block
            place = F.struct("file", "row")
            here = (F.col("after").isNull() | (place > F.col("after"))) & (F.col("upto").isNull() | (place <= F.col("upto")))
            moved = moved.where(here).select("doc", "size", F.col("target").alias("shard"))
            self._write(moved, max(b.generation for b in blocks) + 1, [b for b in blocks if b not in parts])
        return flow

    def _routes(self, parts: dict[Block, list[tuple[int, int]]]) -> DataFrame:
        """Where the rows of each affected block go: from behind the place ``after`` up to ``upto``; null is no bound.

        A row goes where its middle byte lies.  There are as many routes as affected blocks and transfers.
        """
        cut = {b: over for b, over in parts.items() if over[-1][0] < b.bytes or len(over) > 1}
        rows = self._read(list(cut)).select(*_NAME, "file", "row", "size")
        files = rows.groupBy(*_NAME, "file").agg(F.sum("size").alias("held"))
        before = F.sum("held").over(Window.partitionBy(*_NAME).orderBy("file")) - F.col("held")
        within = F.sum("size").over(Window.partitionBy(*_NAME, "file").orderBy("row")) - F.col("size") / 2
        placed = rows.join(files.select(*_NAME, "file", before.alias("before")), [*_NAME, "file"]).withColumn("at", F.col("before") + within)
        borders = [(*b[:3], end, k) for b, over in cut.items() for end, k in over]
        borders = self.spark.createDataFrame(borders, "generation int, shard int, block int, end long, target int")
        last = F.max(F.when(F.col("at") <= F.col("end"), F.struct("file", "row")))
        ends = placed.join(borders, _NAME).groupBy(*_NAME, "end", "target").agg(last.alias("upto")).orderBy(*_NAME, "end").collect()

        routes, after = [(*b[:3], None, None, over[0][1]) for b, over in parts.items() if b not in cut], {}
        for r in ends:
            name = tuple(r[c] for c in _NAME)
            if r.upto is not None and r.upto != after.get(name):
                routes.append((*name, after.get(name), r.upto, r.target))
                after[name] = r.upto
        routes += [(*b[:3], after.get(b[:3]), None, b.shard) for b in cut]
        place = "struct<file: string, row: bigint>"
        return self.spark.createDataFrame(routes, f"generation int, shard int, block int, after {place}, upto {place}, target int")

    # ----- reading -----------------------------------------------------------------------------
    def read(self) -> DataFrame:
        """All documents: their columns in ``doc``, their ``size``, ``shard`` and ``slot``, a gapless number from 0."""
        blocks, first, filled = self.blocks(), [], defaultdict(int)
        for b in blocks:
            first.append((*b[:3], filled[b.shard]))
            filled[b.shard] += b.rows
        first = self.spark.createDataFrame(first, "generation int, shard int, block int, first long")
        rows = self._read(blocks)
        files = rows.groupBy(*_NAME, "file").agg(F.count("*").alias("held"))
        before = F.sum("held").over(Window.partitionBy(*_NAME).orderBy("file")) - F.col("held")
        files = files.select(*_NAME, "file", before.alias("before")).join(first, _NAME)
        files = files.select(*_NAME, "file", (F.col("first") + F.col("before")).alias("first"))
        path = f"{self.folder}/slots/{max((b.generation for b in blocks), default=0)}"
        files.write.mode("overwrite").parquet(path)  # so the join knows how small it is, and leaves the texts in place
        files = self.spark.read.schema(files.schema).parquet(path)
        return rows.join(files, [*_NAME, "file"]).select("doc", "size", "shard", (F.col("first") + F.col("row")).alias("slot"))
