"""Hard negatives: rows of another label that score close to, but clearly under, an anchor's positives.

Rows are stored along a Hilbert curve, so each block of them is compact, and its zone map gives the least and the
greatest value of every dimension.  Interval arithmetic on a zone map bounds all scores in the block, which tells the
blocks that can hold a score within an anchor's windows; only those are read for it.  Anchors are compared by the
thousand, and each keeps its best rows so far, so results grow with the anchors and not with what they are compared to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.components import saved
from changeflow.llm.groups import by_group, then_none

#: The curve runs through the signs and sizes of so many mixtures of all dimensions, with so many bits for each.
AXES, BITS = 8, 4
#: Rows of a block, blocks whose zone maps are looked at together, and tasks that share the rows for one chunk of anchors.
BLOCK_BITS, PAGE, SPREAD = 10, 4096, 16
_WINDOWS = "array<struct<positive_id: bigint, positive_score: bigint, low: bigint, high: bigint>>"
_FOUND = "anchor_id long, positive_id long, positive_score long, score long, vec_id long"
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def hilbert(axes: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates of ``bits`` bits, one row for each axis."""
    x = [a.astype(np.uint64) for a in axes]
    for bit in (np.uint64(1 << b) for b in range(bits - 1, 0, -1)):
        low = bit - np.uint64(1)
        for k in range(len(x)):
            set_ = (x[k] & bit) != 0
            swap = np.where(set_, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(set_, low, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for bit in (np.uint64(1 << b) for b in range(bits - 1, 0, -1)):
        turn ^= np.where((x[-1] & bit) != 0, bit - np.uint64(1), np.uint64(0))
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << np.uint64(1)) | (((axis ^ turn) >> np.uint64(b)) & np.uint64(1))
    return place


def _matrix(vectors: pa.Array, dims: int | None = None) -> np.ndarray:
    """Vectors as rows; missing dimensions at the end are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), max(dims or 0, int(sizes.max(initial=0)))))
    row = pc.list_parent_indices(vectors).to_numpy()
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = pc.list_flatten(vectors).to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, in the fastest type that holds every sum."""
    dims = max(a.shape[1], b.shape[1])
    a, b = (np.pad(m, ((0, 0), (0, dims - m.shape[1]))) for m in (a, b))
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * dims
    kind = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def _curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = _matrix(batch.column("vector"))
        signs = np.random.default_rng(0).choice([-1.0, 1.0], (vectors.shape[1], AXES))
        spread = np.maximum(np.linalg.norm(vectors, axis=1), 1)[:, None] / (1 << BITS - 2)
        axes = np.clip(vectors @ signs / spread + (1 << BITS - 1), 0, (1 << BITS) - 1)
        yield batch.append_column("curve", pa.array(hilbert(axes.T, BITS).astype(np.int64)))


def _zones(groups: Iterator[tuple[pa.Table, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for table, bounds in groups:
        vectors, labels, first = _matrix(table["vector"]), table["label"].to_numpy(), bounds[:-1]
        found = {"block": table["block"].take(pa.array(first)).combine_chunks(), "rows": pa.array(np.diff(bounds))}
        for name, least in (("low", np.minimum), ("high", np.maximum)):
            found[name] = pa.array(list(least.reduceat(vectors, first).astype(np.int64)), pa.list_(pa.int64()))
            found[f"{name}_label"] = pa.array(least.reduceat(labels, first))
        yield pa.RecordBatch.from_pydict(found)


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and the greatest score that a row within a zone map can have with each anchor."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def _windows(column: pa.Array) -> tuple[np.ndarray, ...]:
    """Of each anchor and window: whether it is there, then its fields."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes, flat = pc.list_value_length(column).to_numpy(), pc.list_flatten(column)
    row = pc.list_parent_indices(column).to_numpy()
    at = row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    there = np.zeros((len(column), int(sizes.max(initial=0))), bool)
    there[at] = True
    fields = [np.zeros(there.shape, np.int64) for _ in range(4)]
    for field, name in zip(fields, ("positive_id", "positive_score", "low", "high"), strict=True):
        field[at] = flat.field(name).to_numpy(zero_copy_only=False)
    return there, *fields


class Search:
    """The best ``most`` rows for each window of a chunk of anchors, higher scores first and ties by smaller id."""

    def __init__(self, anchors: pa.Table, most: int, same_label: bool):
        self.most, self.same_label = most, same_label
        self.ids, self.labels = (anchors[c].to_numpy() for c in ("vec_id", "label"))
        self.vectors = _matrix(anchors["vector"])
        self.there, self.positives, self.positive_scores, self.low, self.high = _windows(anchors["windows"])
        self.slot, self.score, self.found = (np.zeros(0, np.int64) for _ in range(3))
        self.worst = np.full(self.there.size, LOWEST)  # the score and id that a row must beat in a full window
        self.worst_id = np.full(self.there.size, HIGHEST)

    def add(self, rows: pa.Table, step: int = 2048) -> None:
        order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
        ids, labels, vectors = rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order], _matrix(rows["vector"])[order]
        for at in range(0, len(ids), step):
            part = slice(at, at + step)
            self._compare(ids[part], labels[part], vectors[part])

    def _compare(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        scores = _products(self.vectors, vectors)
        allowed = (self.labels[:, None] == labels) == self.same_label
        if self.same_label:
            allowed &= self.ids[:, None] != ids
        slots, found = [self.slot], [(self.score, self.found)]
        for k in range(self.there.shape[1]):
            slot = np.arange(len(self.ids)) * self.there.shape[1] + k
            worst = self.worst[slot][:, None]
            fits = allowed & self.there[:, k, None] & (scores >= np.maximum(self.low[:, k, None], worst)) & (scores <= self.high[:, k, None])
            fits &= (scores > worst) | (ids < self.worst_id[slot][:, None])
            many = np.flatnonzero(fits.sum(axis=1) > 4 * self.most)
            if len(many):  # ids ascend, so a stable order settles ties
                best = np.argsort(np.where(fits[many], -scores[many], np.inf), axis=1, kind="stable")[:, : self.most]
                fits[many] = False
                fits[many[:, None], best] = True
            anchor, row = np.nonzero(fits)
            slots.append(slot[anchor])
            found.append((scores[anchor, row].astype(np.int64), ids[row]))
        slot, score, ids = np.concatenate(slots), *(np.concatenate(c) for c in zip(*found, strict=True))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept, last = rank < self.most, rank == self.most - 1
        self.worst[slot[last]], self.worst_id[slot[last]] = score[last], ids[last]
        self.slot, self.score, self.found = slot[kept], score[kept], ids[kept]

    def results(self) -> pa.RecordBatch:
        anchor = self.slot // max(1, self.there.shape[1])
        columns = self.ids[anchor], self.positives.ravel()[self.slot], self.positive_scores.ravel()[self.slot], self.score, self.found
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in _FOUND.split(", ")])


class CandidateStore:
    """All rows of a table of vectors along the Hilbert curve, and the zone map of each block."""

    def __init__(self, vectors: DataFrame):
        """``vectors`` has ``vec_id``, ``label`` and ``vector``, none null."""
        along = vectors.mapInArrow(_curve, "vec_id long, label long, vector array<int>, curve long")
        self.rows = self._numbered(along, "block")
        zones = "block long, rows long, low array<long>, low_label long, high array<long>, high_label long"
        self.zones = saved(by_group(self.rows, ["block"], _zones, zones), "zones")

    @staticmethod
    def _numbered(rows: DataFrame, name: str) -> DataFrame:
        """Rows in order of label and curve, and for every 1024 of them the number of their block."""
        order = ["label", "curve", "vec_id"]
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
        return saved(rows.withColumn(name, F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)), name)

    def chunks(self, chosen: Column) -> tuple[DataFrame, int]:
        """The chosen rows as anchors, in chunks of up to 2047 neighbours numbered from 0, and the number of chunks."""
        rows = self._numbered(self.rows.where(chosen).drop("block"), "at").drop("curve")
        before = F.sum("count").over(Window.orderBy("at")) - F.col("count")  # over one row for each task, or for 1024 anchors
        numbers = saved(rows.groupBy("at").count().select("at", F.shiftright(before, BLOCK_BITS).cast("int").alias("chunk")), "chunks")
        return rows.join(numbers, "at").drop("at"), (numbers.agg(F.max("chunk")).first()[0] or 0) + 1

    def chosen_blocks(self, anchors: DataFrame, chunks: int, most: int, same_label: bool) -> DataFrame:
        """The blocks that can hold a row for some window of a chunk of ``anchors``."""

        def choose(key: tuple, anchors: pa.Table, zones: pa.Table) -> pa.Table:
            found = np.zeros(zones.num_rows, bool)
            if anchors.num_rows and zones.num_rows:
                vectors = _matrix(anchors["vector"])
                low, high = (_matrix(zones[c], vectors.shape[1]) for c in ("low", "high"))
                vectors = np.pad(vectors, ((0, 0), (0, low.shape[1] - vectors.shape[1])))
                least, greatest = bounds(vectors, low, high)
                label = anchors["label"].to_numpy()[:, None]
                first, last = zones["low_label"].to_numpy(), zones["high_label"].to_numpy()
                inside, alone = (first <= label) & (label <= last), first == last
                may, all_ = (inside, inside & alone) if same_label else (~(inside & alone), ~inside)
                enough = all_ & (zones["rows"].to_numpy() > most)  # one of them may be the anchor
                there, _, _, lows, highs = _windows(anchors["windows"])
                for k in range(there.shape[1]):
                    sure = enough & (least >= lows[:, k, None]) & (greatest <= highs[:, k, None])
                    floor = np.maximum(np.where(sure, least, LOWEST).max(axis=1), lows[:, k])
                    fits = may & (greatest >= floor[:, None]) & (least <= highs[:, k, None])
                    found |= (fits & there[:, k, None]).any(axis=0)
            blocks = zones["block"].filter(pa.array(found))
            return pa.table([pa.array(np.full(len(blocks), key[0].as_py()), pa.int32()), blocks], ["chunk", "block"])

        pages = max(1, -(-self.zones.count() // PAGE))
        zones = self.zones.select("*", F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page"), _each(chunks).alias("chunk"))
        anchors = anchors.select("*", _each(pages).alias("page"))
        return anchors.groupBy("chunk", "page").cogroup(zones.groupBy("chunk", "page")).applyInArrow(choose, "chunk int, block long")

    def best(self, anchors: DataFrame, chunks: int, most: int, same_label: bool) -> DataFrame:
        """The best ``most`` rows for each window of each anchor, of the anchor's label or of all others.

        ``anchors`` has ``chunk`` and ``windows``, each with the lowest and the highest score it takes.
        """

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, held, search = None, [], None
            for batch in then_none(batches):
                table = pa.Table.from_batches([batch] if batch is not None else [], None if batch is not None else pa.schema([]))
                groups = [table[c].to_numpy() for c in ("chunk", "spread", "kind")] if batch is not None else [np.zeros(1)]
                new = np.any([g[1:] != g[:-1] for g in groups], axis=0)
                edges = np.concatenate([[0], np.flatnonzero(new) + 1, [len(groups[0])]])
                for begin, end in zip(edges[:-1], edges[1:], strict=True):
                    group = tuple(g[begin] for g in groups[:2]) if batch is not None else None
                    if group != at:
                        if search:
                            yield search.results()
                        at, held, search = group, [], None
                    if group is None:
                        continue
                    rows = table.slice(begin, end - begin)
                    if not groups[2][begin]:
                        held.append(rows)
                    elif held:
                        search = search or Search(pa.concat_tables(held), most, same_label)
                        search.add(rows)

        chosen = self.chosen_blocks(anchors, chunks, most, same_label)
        common = ["chunk", "spread", "kind", "vec_id", "label", "vector", "windows"]
        rows = self.rows.join(chosen, "block").withColumns(
            {"spread": F.pmod(F.xxhash64("block"), F.lit(SPREAD)).cast("int"), "kind": F.lit(1), "windows": F.lit(None).cast(_WINDOWS)}
        )
        anchors = anchors.select("*", _each(SPREAD).alias("spread"), F.lit(0).alias("kind"))
        both = anchors.select(common).unionByName(rows.select(common)).repartition("chunk", "spread")
        found = both.sortWithinPartitions("chunk", "spread", "kind").mapInArrow(compare, _FOUND)
        best = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("least"), F.col("vec_id").alias("id"))))
        window = ["anchor_id", "positive_id", "positive_score"]
        found = found.groupBy(*window).agg(F.slice(best, 1, most).alias("best"))  # up to SPREAD times as many each
        found = found.select(*window, F.posexplode("best"))
        return found.select(*window, (F.col("pos") + 1).alias("rank"), F.col("col.id").alias("vec_id"), (-F.col("col.least")).alias("score"))


def _each(count: int) -> Column:
    """One copy of a row for every number under ``count``."""
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Negatives for the rows that ``anchors`` chooses, which may refer to ``vec_id`` and ``label``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, of whole numbers; other columns are left out.  A score is an inner
    product and must fit 53 bits; a shorter vector counts as filled up with zeros.  An anchor's positives are the best
    ``positives`` other rows of its label, and the negatives of each the best ``negatives`` rows of other labels
    whose scores are ``least`` to ``most`` percent of the positive's.  Ties go to the smaller id.  A row with a null, or
    with a null or more than 32 bits in its vector, takes no part.  Of rows that share an id only the one with the smallest
    label and vector counts.
    """
    whole = F.transform("vector", lambda x: x.try_cast("int"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    store = CandidateStore(rows)
    chosen, chunks = store.chunks(anchors)
    none = [F.lit(0).alias(c) for c in ("positive_id", "positive_score")]
    anywhere = F.array(F.struct(*none, F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))).cast(_WINDOWS)
    best = saved(store.best(chosen.withColumn("windows", anywhere), chunks, positives, same_label=True), "positives")

    percent = [F.ceil(F.col("score") * least / 100).alias("low"), F.floor(F.col("score") * most / 100).alias("high")]
    window = F.struct(F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), *percent)
    windows = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).cast(_WINDOWS).alias("windows"))
    found = store.best(chosen.join(windows, "vec_id"), chunks, negatives, same_label=False)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
