"""Byte strings that occur more than once in a corpus, found by common-prefix interval trees.

Every string of the wanted length contains an anchor: the short gram in it with the smallest hash.  Equal
strings have it at the same place, so repeats are found among the suffixes that begin at equal anchors,
about one for each 80 bytes, and their texts to the left.  Where whole surroundings of an anchor recur, hashes prove it.
At anchors with more different surroundings than one task should hold, hashes of all strings of the wanted length prove it.
The others are sorted into an enhanced suffix array for each anchor.  A scan with a stack closes its
common-prefix intervals from the longest prefix to the shortest; where two of them join, the suffixes
differ on the right, and the place where their left sides differ too ends a maximal repeat.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.llm.components import saved
from changeflow.llm.groups import by_group, then_none
from changeflow.llm.text import Rolling, slices, text_bytes

GRAM = 32
#: Texts are read so many bytes at a time: finding anchors takes about 70 times as much memory.
READ_BYTES = 1 << 20
#: Different stretches around one anchor that are compared in one task; an anchor is counted in about ``SAMPLED`` of them.
MOST, SAMPLED = 8192, 128
_FOUND = "group long, doc_id long, start int, end int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every window, from running minima of blocks to the left and to the right."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(after[:count], before[width - 1 : width - 1 + count])


def anchors(rolling: Rolling, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches whose windows of ``length`` bytes share one anchor.

    For each: text, start and end of the stretch, place of the anchor, hash of its gram, hash of the stretch.
    """
    none = (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    if offsets[-1] < length:
        return none
    grams = rolling.grams(GRAM)
    low = np.uint64((1 << 32) - 1)
    place = (_smallest((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & low).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(place)]
    inside = np.arange(len(place)) + length <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    last = inside.copy()
    last[:-1] &= (place[1:] != place[:-1]) | ~inside[1:]
    starts, ends = np.flatnonzero(new), np.flatnonzero(last) + length
    text, at = text[starts], place[starts]
    return text, starts - offsets[text], ends - offsets[text], at - offsets[text], grams[at], rolling.spans(starts, ends)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differ.bit_length() + 7) // 8


def extents(lefts: list[bytes], rights: list[bytes], length: int) -> list[tuple[int, int]]:
    """How far repeats of ``length`` or more around one anchor reach in each text, to the left and to the right.

    ``rights`` begin at the anchor; ``lefts`` are what precedes it, read backwards.
    """
    reach = [(0, 0)] * len(rights)

    def join(a: list[tuple[bytes, int]], b: list[tuple[bytes, int]], depth: int) -> list[tuple[bytes, int]]:
        """Members of two intervals in the order of their left sides; the fewer ones look for their neighbours."""
        few, many = sorted((a, b), key=len)
        for own in few:
            at = bisect(many, own)
            for other in many[max(at - 1, 0) : at + 1]:
                left = _common(own[0], other[0])
                if left + depth >= length:
                    for k in (own[1], other[1]):
                        reach[k] = (max(reach[k][0], left), max(reach[k][1], depth))
            many.insert(at, own)
        return many

    stack: list[tuple[int, list[tuple[bytes, int]]]] = []
    before = b""
    for k in sorted(range(len(rights)), key=rights.__getitem__):
        depth = _common(before, rights[k])
        while len(stack) > 1 and stack[-1][0] > depth:
            inner, members = stack.pop()
            stack[-1] = (stack[-1][0], join(stack[-1][1], members, inner))
        stack.append((depth, [(lefts[k], k)]))
        before = rights[k]
    while len(stack) > 1:
        inner, members = stack.pop()
        stack[-1] = (stack[-1][0], join(stack[-1][1], members, inner))
    return reach


def _windows(rolling: Rolling, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of ``length`` in the given stretches: its stretch, its start and its hash."""
    counts = ends - starts - length + 1
    of = np.repeat(np.arange(len(starts)), counts)
    at = starts[of] + np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
    return of, at, rolling.spans(at, at + length)


def stretches(docs: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    """The stretches of all texts; around ``crowded`` anchors their strings of ``length`` instead, which are ``single``.

    Rows of equal ``meet`` and ``salt`` must meet in one task to find the repeats among them.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", READ_BYTES):
            data, offsets = text_bytes(batch.column("text"))
            rolling = Rolling.of_bytes(data)
            text, starts, ends, at, grams, hashes = anchors(rolling, offsets, length)
            many = np.isin(grams, crowded)
            yield rows(batch, *(x[~many] for x in (text, starts, ends, at, grams, hashes)), single=False)
            if many.any():
                text, starts, ends, at, grams = (x[many] for x in (text, starts, ends, at, grams))
                of, begin, hashes = _windows(rolling, starts + offsets[text], ends + offsets[text], length)
                begin -= offsets[text[of]]
                yield rows(batch, text[of], begin, begin + length, at[of], grams[of], hashes, single=True, of=of)

    def rows(batch, text, starts, ends, at, grams, hashes, single: bool, of: np.ndarray | None = None) -> pa.RecordBatch:
        # Copies in one batch prove each other, so all but the first may go to any task: no anchor fills one.
        _, first, kind, copies = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        again, copied = first[kind] != np.arange(len(text)), copies[kind] > 1
        proven, salt = np.zeros(len(text), bool), np.where(again, starts + 1, 0)
        if of is not None:  # one row gives out all proven strings of a stretch; the first of each kind only tells other batches
            found = np.flatnonzero(copied)
            new = np.append(True, of[found][1:] != of[found][:-1])[: len(found)]
            low, high = found[new], found[np.append(new[1:], True)[: len(found)]]
            kept = np.append(np.flatnonzero(~again), low)
            ends = np.append(ends[~again], ends[high])
            proven = np.append(copied[~again], np.zeros(len(low), bool))
            salt = np.append(salt[~again], starts[low] + 1)
            text, starts, at, grams, hashes, copied = (x[kept] for x in (text, starts, at, grams, hashes, copied))
        columns = [batch.column("doc_id").take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in (starts, ends - starts, at - starts))]
        columns += [*(pa.array(x.view(np.int64)) for x in (grams, hashes)), *(pa.array(x) for x in (proven, copied, np.full(len(text), single)))]
        return pa.RecordBatch.from_arrays([*columns, pa.array(salt.astype(np.int32))], [c.split()[0] for c in schema.split(", ")])

    schema = "doc_id long, start int, size int, lead int, group long, hash long, proven boolean, copied boolean, single boolean, salt int"
    return docs.mapInArrow(find, schema).withColumn("meet", F.when(F.col("single"), F.col("hash")).otherwise(F.col("group")))


def crowded_anchors(docs: DataFrame, length: int, most: int) -> np.ndarray:
    """Anchors with more than about ``most`` different stretches, judged by a share of the documents.

    The share only decides how repeats are looked for, not which are found; an anchor with twice as many is never overlooked in practice.
    """
    every = max(1, most // SAMPLED)
    some = docs.where(F.expr(f"pmod(xxhash64(doc_id), {every}) = 0"))
    kinds = stretches(some, length, np.zeros(0, np.uint64)).select("group", "hash").distinct().groupBy("group").count()
    return np.array([r["group"] for r in kinds.where(F.col("count") > most / every).select("group").collect()], np.int64).view(np.uint64)


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell proven repeats from stretches whose texts must be compared; rows come in order of ``meet`` and hash.

    Copies of a stretch are repeats; ``copied`` rows have one that may have gone elsewhere, and ``proven``
    ones were given out before.  A group is compared when it has different stretches and one of them has
    no copy.  Of a group that goes on in the next batch only one row for each stretch is held.
    """
    held = None
    for batch in then_none(batches):
        table = pa.Table.from_batches([b for b in (held, batch) if b is not None]) if held is not None or batch is not None else None
        if table is None or not table.num_rows:
            continue
        group, hashes, proven, copied = (np.asarray(table[c]) for c in ("meet", "hash", "proven", "copied"))
        new_group = np.append(True, group[1:] != group[:-1])
        first = np.flatnonzero(new_group | np.append(True, hashes[1:] != hashes[:-1]))
        sizes = np.diff(np.append(first, len(group)))
        copied = (sizes > 1) | np.logical_or.reduceat(proven | copied, first)
        found = np.repeat(copied, sizes) & ~proven
        of = np.cumsum(new_group)[first] - 1
        kinds, single = np.bincount(of), np.bincount(of, ~copied)
        compared = ((kinds > 1) & (single > 0))[of]
        open_ = of == of[-1] if batch is not None else np.zeros(len(of), bool)
        for rows, proof, compare in ((np.flatnonzero(found), True, False), (first[compared & ~open_], copied[compared & ~open_], True)):
            part = table.take(pa.array(rows)).drop_columns(["meet", "hash", "proven", "copied"])
            flags = [pa.array(np.broadcast_to(x, len(rows))) for x in (proof, compare)]
            yield from part.append_column("proven", flags[0]).append_column("compare", flags[1]).combine_chunks().to_batches()
        held = table.take(pa.array(first[open_])).drop_columns(["proven"]).append_column("proven", pa.array(copied[open_])).select(table.column_names)
        held = held.combine_chunks().to_batches()[0] if held.num_rows else None


def repeats(docs: DataFrame, length: int = 200, most: int = MOST) -> DataFrame:
    """All occurrences of byte strings of ``length`` or more that also start anywhere else in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Each row gives the largest stretch of one
    document, in UTF-8 bytes, that lies in repeats around one anchor; ``group`` is equal wherever the anchor recurs.
    Stretches overlap, and together cover every repeated byte and no other.  Matches never cross
    documents.  Null, empty and shorter texts have none.  ``doc_id`` must be unique.  An anchor with more than about
    ``most`` different stretches is spread over tasks; it may give several rows for one document, which together
    make up that stretch.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", READ_BYTES):
            rows = []
            for doc_id, text, places in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "places")), strict=True):
                data = text.encode()
                rows += [p | {"doc_id": doc_id, "text": data[p["start"] : p["start"] + p["size"]]} for p in places]
            names = ["group", "doc_id", "start", "lead", "proven", "text"]
            yield pa.RecordBatch.from_pydict({n: [r[n] for r in rows] for n in names}, schema=to_arrow_schema(compared_type))

    def compare(groups: Iterator[tuple[pa.Table, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for table, bounds in groups:
            texts, lead = table["text"].to_pylist(), table["lead"].to_pylist()
            lefts = [t[:at][::-1] for t, at in zip(texts, lead, strict=True)]
            rights = [t[at:] for t, at in zip(texts, lead, strict=True)]
            reach = np.array([r for a, b in zip(bounds[:-1], bounds[1:], strict=True) for r in extents(lefts[a:b], rights[a:b], length)])
            anchor = np.asarray(table["start"]) + lead
            found = pa.array(np.flatnonzero((reach[:, 1] > 0) & ~np.asarray(table["proven"])))
            columns = [table["group"], table["doc_id"], pa.array((anchor - reach[:, 0]).astype(np.int32)), pa.array((anchor + reach[:, 1]).astype(np.int32))]
            yield from pa.table(columns, ["group", "doc_id", "start", "end"]).take(found).combine_chunks().to_batches()

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    places = stretches(docs, length, crowded_anchors(docs, length, most)).repartition("meet", "salt")
    places = places.sortWithinPartitions("meet", "hash").drop("salt", "single")
    places = saved(places.mapInArrow(_sort_out, "doc_id long, start int, size int, lead int, group long, proven boolean, compare boolean"), "stretches")

    place = F.struct("group", "start", "size", "lead", "proven")
    asked = places.where("compare").groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    compared_type = StructType.fromDDL("group long, doc_id long, start int, lead int, proven boolean, text binary")
    surroundings = docs.join(asked, "doc_id").mapInArrow(cut, compared_type)
    proven = places.where("NOT compare").select("group", "doc_id", "start", (F.col("start") + F.col("size")).alias("end"))
    return proven.union(by_group(surroundings, ["group"], compare, _FOUND))


def without_repeats(docs: DataFrame, length: int = 200, most: int = MOST) -> DataFrame:
    """Cut all repeated byte strings out of every text.

    ``docs`` keeps its rows and columns; ``kept`` is added with the bytes that remain, ``n_removed`` with the number of
    the others and ``n_spans`` with the number of stretches they formed.  Strings are judged on the texts as they came,
    so every occurrence goes.  A null text counts as empty.
    """
    docs = docs.drop("kept", "n_removed", "n_spans")
    columns = docs.columns
    spans = repeats(docs, length, most).groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("start", "end")).alias("_spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", READ_BYTES):
            kept, removed, runs = [], [], []
            for text, found in zip(batch.column("text"), batch.column("_spans"), strict=True):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                if found.is_valid:
                    starts, ends = (np.asarray(found.values.field(k)) for k in (0, 1))
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, ends, -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept.append(data[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
            added = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *added], [*columns, "kept", "n_removed", "n_spans"])

    joined = docs.join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    return joined.mapInArrow(cut, StructType([*docs.schema, *StructType.fromDDL("kept binary, n_removed long, n_spans long")]))
