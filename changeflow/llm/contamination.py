"""Benchmark contamination: exact phrase and proximity search in a positional inverted index of the corpus.

The index is split by document: a segment holds the postings of a few megabytes of whole texts, with
for each term the sorted positions of its occurrences.  A search reads a segment once and intersects,
for each phrase, the position lists of its terms, each shifted back by the term's place in the phrase,
beginning with the terms that are rarest there.  Test items are a table in the shared folder, which tasks
read a block at a time, so neither they nor the documents need to fit in memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.text import LETTERS, LOWER, Words, slices, text_bytes
from changeflow.session import run_folder

WINDOW = 13
#: Bytes of test items that a task holds at a time.
BLOCK_BYTES = 4 << 20
#: Matches that a task holds before it gives them out.
MATCHES = 10_000

_SEGMENT = "doc_ids binary, bounds binary, terms array<long>, counts array<int>, positions binary"


def _words(column: pa.Array) -> Words:
    data, offsets = text_bytes(column)
    return Words(LOWER[data], offsets, LETTERS)


def store_items(benchmark: DataFrame) -> str:
    """Write test items where every task can read them, and return the folder."""
    folder = f"{run_folder(benchmark.sparkSession, 'test-items')}/items"
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    items.write.option("parquet.block.size", BLOCK_BYTES).parquet(folder)
    return folder


def _blocks(folder: str) -> list[tuple[str, int]]:
    system, path = fs.FileSystem.from_uri(folder)
    files = sorted(f.path for f in system.get_file_info(fs.FileSelector(path)) if f.path.endswith(".parquet"))
    return [(f, k) for f in files for k in range(pq.ParquetFile(system.open_input_file(f)).num_row_groups)]


def _block(folder: str, file: str, group: int) -> pa.RecordBatch:
    table = pq.ParquetFile(fs.FileSystem.from_uri(folder)[0].open_input_file(file)).read_row_group(group, ["item_id", "text"])
    return table.combine_chunks().to_batches()[0]


@functools.lru_cache(maxsize=1)
def _vocabulary(folder: str) -> np.ndarray:
    """Sorted hashes of the words that test items use."""
    terms = np.zeros(0, np.uint64)
    for block in _blocks(folder):
        terms = np.union1d(terms, _words(_block(folder, *block).column("text")).hashes)
    return terms


@functools.lru_cache(maxsize=1)
def _phrases(folder: str, file: str, group: int, window: int) -> tuple[list[np.ndarray], list[list[str]]]:
    return phrases(_block(folder, file, group), window)


def build_index(docs: DataFrame, items: str | None = None, folder: str | None = None) -> DataFrame:
    """Write the positional index of all whole texts and return it, a row for each segment.

    With ``items``, a folder of stored test items, it leaves out the postings of words that no item
    uses.  Word counts and positions always count every word.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = _words(batch.column("text"))
            at = np.arange(len(words.hashes), dtype=np.uint32)
            if items is not None:
                at = at[_lookup(_vocabulary(items), words.hashes)[1]]
            hashes = words.hashes[at]
            order = np.argsort(hashes, kind="stable")
            hashes, at = hashes[order], at[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(at) else np.zeros(0, np.int64)
            row = {
                "doc_ids": np.asarray(batch.column("doc_id"), np.int64).tobytes(),
                "bounds": words.bounds.astype(np.int64).tobytes(),
                "terms": hashes[first].view(np.int64),
                "counts": np.diff(np.append(first, len(at))).astype(np.int32),
                "positions": at.tobytes(),
            }
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row.values()], list(row))

    folder = folder or f"{run_folder(docs.sparkSession, 'postings')}/segments"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, _SEGMENT).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _lookup(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is or would be in a sorted array, and whether it is there."""
    place = np.searchsorted(ordered, values)
    place[place == len(ordered)] = 0
    return place, ordered[place] == values if len(ordered) else np.zeros(len(values), bool)


def phrases(items: pa.RecordBatch, window: int = WINDOW) -> tuple[list[np.ndarray], list[list[str]]]:
    """The distinct windows of test items as word hashes, and the ids of the items that hold each."""
    words, ids = _words(items.column("text")), items.column("item_id").to_pylist()
    found: dict[bytes, tuple[np.ndarray, set[str]]] = {}
    for i, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        for at in range(begin, max(end - window, begin) + 1 if end > begin else begin):
            terms = words.hashes[at : min(at + window, end)]
            found.setdefault(terms.tobytes(), (terms, set()))[1].add(str(ids[i]))
    return [terms for terms, _ in found.values()], [sorted(names) for _, names in found.values()]


class Segment:
    """Postings of one segment, ready to be searched."""

    def __init__(self, row: dict):
        self.doc_ids, self.bounds = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["bounds"], np.int64)
        self.terms, self.positions = np.asarray(row["terms"], np.int64).view(np.uint64), np.frombuffer(row["positions"], np.uint32)
        self.lists = np.concatenate([[0], np.cumsum(row["counts"], dtype=np.int64)]).astype(np.int64)

    def search(self, terms: np.ndarray, slop: int = 0) -> np.ndarray:
        """Starts of the phrase.  With ``slop``, every term may be that many words off its place, inside the same text."""
        place, there = _lookup(self.terms, terms)
        if not there.all():
            return np.zeros(0, np.int64)
        begins, ends = self.lists[place], self.lists[place + 1]
        starts = None
        for k in np.argsort(ends - begins, kind="stable"):
            found = self.positions[begins[k] : ends[k]].astype(np.int64) - k
            if starts is None:
                starts = found
                continue
            low = high = starts
            if slop:
                text = np.clip(np.searchsorted(self.bounds, starts, "right") - 1, 0, len(self.doc_ids) - 1)
                low, high = np.maximum(starts - slop, self.bounds[text] - k), np.minimum(starts + slop, self.bounds[text + 1] - 1 - k)
            near = np.searchsorted(found, low)
            near[near == len(found)] = -1
            starts = starts[(found[near] >= low) & (found[near] <= high)]
            if not len(starts):
                return starts
        text = np.searchsorted(self.bounds, starts, "right") - 1
        inside = (starts >= 0) & (text < len(self.doc_ids))
        starts, text = starts[inside], text[inside]
        return starts[starts + len(terms) <= self.bounds[text + 1]]


def _search(segment: Segment, items: str, blocks: list[tuple[str, int]], window: int, slop: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, list[str]]]:
    """Of each phrase that occurs in a segment: the texts and starts of its matches, its length, and its items."""
    for block in blocks:
        for terms, owners in zip(*_phrases(items, *block, window), strict=True):
            starts = segment.search(terms, slop)
            if len(starts):
                yield np.searchsorted(segment.bounds, starts, "right") - 1, starts, len(terms), owners


def matches(index: DataFrame, items: str, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Every match of a window of a test item: the document, the item, and the words it covers there.

    ``start`` counts the words of the document from 0, ``length`` is in words.
    """

    def batch_of(found: list[tuple[np.ndarray, np.ndarray, int, str]]) -> pa.RecordBatch:
        ids, starts = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        sizes = [len(f[0]) for f in found]
        names = pa.array([f[3] for f in found], pa.string()).take(pa.array(np.repeat(np.arange(len(found)), sizes)))
        lengths = np.repeat(np.array([f[2] for f in found], np.int64), sizes)
        return pa.RecordBatch.from_arrays([pa.array(ids), names, pa.array(starts), pa.array(lengths)], ["doc_id", "item_id", "start", "length"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _blocks(items)
        for row in (row for batch in batches for row in batch.to_pylist()):
            segment, found, held = Segment(row), [], 0
            for text, starts, length, owners in _search(segment, items, blocks, window, slop):
                for name in owners:
                    found.append((segment.doc_ids[text], starts - segment.bounds[text], length, name))
                    held += len(starts)
                    if held >= MATCHES:
                        yield batch_of(found)
                        found, held = [], 0
            if found:
                yield batch_of(found)

    return index.mapInArrow(search, "doc_id long, item_id string, start long, length long")


def search_index(index: DataFrame, items: str, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """For every document its words, the words inside matches of any window, and the items those belong to."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = _blocks(items)
        for row in (row for batch in batches for row in batch.to_pylist()):
            segment = Segment(row)
            edges, names = np.zeros(int(segment.bounds[-1]) + 1, np.int64), [set() for _ in segment.doc_ids]
            for texts, starts, length, owners in _search(segment, items, blocks, window, slop):
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + length, -1)
                for text in np.unique(texts):
                    names[text].update(owners)
            hit = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
            longs = (segment.doc_ids, np.diff(segment.bounds), np.diff(hit[segment.bounds]))
            columns = [*map(pa.array, longs), pa.array([sorted(n) for n in names], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_hit", "items"])

    return index.mapInArrow(search, "doc_id long, n_words long, n_hit long, items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """How much of every document repeats test items.

    A window is ``window`` consecutive words of an item, or all words of a shorter one.  Words are
    letters, digits and non-ASCII characters, with A to Z lower-cased.  For each document come back ``n_words``,
    ``n_hit`` (words inside any occurrence of any window) and ``items`` (ids of items with an occurring
    window, as sorted strings).  ``contaminated`` means that 5 % of the words or more are hit.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns are left out.
    Null and empty texts have no words and are never contaminated; with no items, nothing is.
    """
    items = store_items(benchmark)
    found = search_index(build_index(docs, items), items, window, slop)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
