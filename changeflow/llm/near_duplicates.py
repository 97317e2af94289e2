"""Near-duplicate documents by the Jaccard similarity of their word shingles.

One hash function orders all shingles, and a document's sketch is its smallest ones.  Similar documents
share some of their very smallest, so inverted lists of those bring candidates together; the sketch of
the union estimates their similarity and drops the rest; whole sets decide.  Documents with equal
sets are one from the start, and inside a list or a group only connections leave a task, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import components, saved
from changeflow.llm.groups import by_group
from changeflow.llm.text import LOWER, SPACED, Rolling, Words, mix, slices, text_bytes

RETAINED = 48
#: Chance that a similar pair shares none of the values whose lists are searched, and that its sketches look too different.
MISSED = 1e-7
#: Members of a list, and shingles of a group, that meet in one task; larger ones are split into blocks.
LIST_BLOCK, GROUP_BLOCK = 2000, 4_000_000
BITMAP = 256


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text by value, and the n + 1 bounds of the texts among them."""
    data, offsets = text_bytes(column)
    words = Words(LOWER[data], offsets, SPACED)
    at, hashes = words.grams(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = Rolling(words.hashes).spans(words.bounds[short], words.bounds[short + 1])
    text, hashes = np.concatenate([words.text[at], short]).astype(np.uint32), np.concatenate([hashes, whole])
    order = np.argsort(hashes)
    order = order[np.argsort(text[order], kind="stable")]
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Of each document the number of shingles, 128 bits that tell its set from others, and its smallest shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, bounds = shingles(batch.column("text"), size)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(v, dtype=np.uint64)]) for v in (values, mix(values))]
            marks = [pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64)) for s in sums]
            counts = np.diff(bounds)
            ends = np.concatenate([[0], np.cumsum(np.minimum(counts, RETAINED))])
            at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], np.diff(ends))
            kept = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((values[at] >> np.uint64(1)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), *marks, kept], ["doc_id", "n", "mark1", "mark2", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n long, mark1 long, mark2 long, sketch array<long>")


def _blocks(rows: DataFrame, keys: list[str], weight: Column, most: int) -> DataFrame:
    """Deal the rows of each key into groups that hold about ``2 * most`` at most, so that any two rows meet in one.

    Keys of a single row are left out.  ``part`` tells the groups of a key apart.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("members"), F.ceil(F.sum(weight) / most).alias("blocks")).where("members > 1")
    own, other = F.expr("pmod(xxhash64(doc_id), blocks)"), F.col("other")
    split = rows.join(sizes, keys).withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    split = split.where((F.col("blocks") == 1) | (other != F.col("own")))
    return split.withColumn("part", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).drop("own", "other", "members", "blocks")


def _linked(rows: DataFrame, keys: list[str], link: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Links that ``link`` finds, as pairs of rows, inside the groups of equal ``keys``."""

    def run(groups: Iterator[tuple[pa.Table, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for table, bounds in groups:
            ids = np.asarray(table["doc_id"])
            yield pa.RecordBatch.from_arrays([pa.array(ids[rows]) for rows in link(table, bounds)], ["a", "b"])

    return by_group(rows, keys, run, "a long, b long").distinct()


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row each row is connected to."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _likely(least: float) -> Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Connect the documents of each list whose union's sketch allows the similarity."""

    def link(table: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lists = table["sketch"].combine_chunks()
        lengths = np.asarray(lists.value_lengths(), np.int64)
        rows = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        values = np.full((len(lengths), RETAINED), np.iinfo(np.int64).max)
        values[rows, place] = np.asarray(lists.flatten())
        bits = np.zeros((len(lengths), BITMAP // 64), np.uint64)
        spread = mix(values[rows, place].view(np.uint64))
        np.bitwise_or.at(bits, (rows, (spread >> np.uint64(6)) % np.uint64(BITMAP // 64)), np.uint64(1) << (spread & np.uint64(63)))
        counts, ends = np.asarray(table["n"]), np.repeat(bounds[1:], np.diff(bounds))
        found_a, found_b = [], []
        left = np.arange(len(lengths))
        for step in range(1, int(np.diff(bounds).max())):
            left = left[left + step < ends[left]]
            a, b = left, left + step
            near = np.minimum(counts[a], counts[b]) >= least * np.maximum(counts[a], counts[b])
            a, b = a[near], b[near]
            shared = np.bitwise_count(bits[a] & bits[b]).sum(1)
            near = shared >= 0.8 * _floor(least) * np.minimum(lengths[a], lengths[b])  # values may fall on one bit
            a, b = a[near], b[near]
            if len(a):
                near = _union_estimate(values[a], values[b]) >= _floor(least)
                found_a.append(a[near])
                found_b.append(b[near])
        a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_a, found_b))
        root = _roots(len(lengths), a, b)
        moved = np.flatnonzero(root != np.arange(len(root)))
        return moved, root[moved]

    return link


def _floor(least: float) -> float:
    """The greatest estimate that similar pairs stay under with a chance of ``MISSED`` at most."""
    tail = 0.0
    for common in range(RETAINED):
        tail += math.comb(RETAINED, common) * least**common * (1 - least) ** (RETAINED - common)
        if tail > MISSED:
            return common / RETAINED
    return 1.0


def _union_estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of the smallest values of each union that both sketches hold."""
    none = np.iinfo(np.int64).max
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    again = np.zeros(both.shape, bool)
    again[:, 1:] = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != none)
    kept = ~again & (both != none)
    kept &= np.cumsum(kept, axis=1) <= RETAINED
    common = again[:, 1:] & kept[:, :-1]
    return common.sum(1) / np.maximum(kept.sum(1), 1)


def _similar(percent: int) -> Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Connect the documents of each group by their whole sets.

    A search goes from document to document and counts shared shingles only with those not reached yet.
    """

    def connect(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
        size = len(counts)
        begins = np.concatenate([[0], np.cumsum(counts)])
        _, values = np.unique(values, return_inverse=True)
        owner = np.repeat(np.arange(size), counts)
        root, waiting, indexed = np.full(size, -1), [], 0
        for first in range(size):
            if root[first] >= 0:
                continue
            root[first], waiting = first, [first]
            while waiting:
                open_ = int((root < 0).sum())
                if not open_:
                    break
                if not indexed or open_ < indexed / 2:  # index the open documents anew when half are gone
                    mine = root[owner] < 0
                    order = np.argsort(values[mine], kind="stable")
                    held, lists = owner[mine][order], np.searchsorted(values[mine][order], np.arange(values.max() + 2))
                    indexed = open_
                own = values[begins[waiting[-1]] : begins[waiting.pop() + 1]]
                lengths = lists[own + 1] - lists[own]
                at = np.arange(lengths.sum()) + np.repeat(lists[own] - np.cumsum(lengths) + lengths, lengths)
                shared = np.bincount(held[at], minlength=size)
                close = np.flatnonzero((root < 0) & (100 * shared >= percent * (len(own) + counts - shared)))
                root[close] = first
                waiting.extend(close.tolist())
        return root

    def link(table: pa.Table, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets, counts = table["shingles"].combine_chunks(), np.asarray(table["n"])
        root = np.arange(table.num_rows)
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            own = np.frombuffer(b"".join(sets[begin : int(end)].to_pylist()), np.uint64)
            root[begin:end] = begin + connect(own, counts[begin:end])
        moved = np.flatnonzero(root != np.arange(len(root)))
        return moved, root[moved]

    return link


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: all that it reaches over links of ``percent`` similarity or more.

    A document's set is its distinct runs of ``size`` words, between ASCII white space and with A to Z
    lower-cased; one of fewer words has them all as its only shingle.  Null and empty texts have none and stay alone.
    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Back come ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` of the group, for each row.
    """
    least = percent / 100
    rows = saved(sketches(docs, size), "sketches")
    distinct = rows.where("n > 0").groupBy("n", "mark1", "mark2").agg(F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    distinct = saved(distinct, "distinct-sets")

    searched = math.ceil(math.log(MISSED) / math.log(1 - least)) if least < 1 else 1
    band = F.floor(F.log("n") / F.lit(-math.log(least))) if least < 1 else F.col("n")
    lists = distinct.select("doc_id", "n", "sketch", band.alias("band"), F.explode(F.slice("sketch", 1, searched)).alias("value"))
    bands = F.array("band", F.col("band") + 1) if least < 1 else F.array("band")
    keys = lists.select("doc_id", "value", F.explode(bands).alias("band"))
    met = _blocks(keys, ["value", "band"], F.lit(1), LIST_BLOCK).join(distinct.select("doc_id", "n", "sketch"), "doc_id")
    likely = components(_linked(met, ["value", "band", "part"], _likely(least)))

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            values, bounds = shingles(batch.column("text"), size)
            sets = [values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [batch.column("doc_id"), batch.column("root"), pa.array(np.diff(bounds)), pa.array(sets, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "root", "n", "shingles"])

    members = likely.join(distinct.select(F.col("doc_id").alias("node"), "n"), "node").select(F.col("node").alias("doc_id"), "root", "n")
    members = _blocks(members, ["root"], F.col("n"), GROUP_BLOCK).drop("n")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    sets = texts.select("doc_id", "text", F.xxhash64("root", "part").alias("root")).mapInArrow(whole_sets, "doc_id long, root long, n long, shingles binary")
    groups = components(_linked(sets, ["root"], _similar(percent)))

    marks = ["n", "mark1", "mark2"]
    named = distinct.join(groups, distinct["doc_id"] == groups["node"], "left").select(*marks, F.coalesce("root", "doc_id").alias("component_id"))
    found = rows.select("doc_id", *marks).join(named, marks, "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
