"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from changeflow.llm.encode import word_encoder
from changeflow.llm.text import slices

PIECES = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class OpenBins:
    """Best fit over a fixed number of open bins.

    Bit f of ``free`` is set while some open bin has f places left, so the tightest bin that takes an
    item is the lowest set bit from its size up.  When all bins are open and none fits, the fullest one
    closes to make room for a new one.
    """

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.free, self.opened, self.made = 0, 0, 0
        self.bins: defaultdict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        number = self.bins[free].pop()
        if not self.bins[free]:
            self.free &= ~(1 << free)
        self.opened -= 1
        return number

    def add(self, length: int) -> tuple[int, int]:
        """The bin that takes an item of this length, and the item's offset there."""
        fitting = self.free >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            number = self._take(left)
        else:
            if self.opened == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
            left, number = self.size, self.made
            self.made += 1
        if left > length:
            self.bins[left - length].append(number)
            self.free |= 1 << (left - length)
            self.opened += 1
        return number, self.size - left


def pack(docs: DataFrame, tokenizer: str, end_id: int, size: int = 4096, most_open: int = 512, with_ids: bool = False) -> DataFrame:
    """Place every document, with ``end_id`` behind its tokens, in sequences of at most ``size`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  A row comes back for each piece:
    only documents longer than a sequence are cut, and every piece but the last fills one.  ``start``
    is the piece's place in its document, ``offset`` its place in the sequence, ``ids_crc32`` the checksum
    of its little-endian 32-bit ids.  ``with_ids`` adds those ids as ``ids``.  A null or empty text is
    the end id alone.  Rows are packed as they come, each Spark task into sequences of its own, so
    memory holds one batch of texts and the open bins.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        bins, first = OpenBins(size, most_open), TaskContext.get().partitionId() << 36
        for batch in slices(batches, "text"):
            rows = []
            for row, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    number, offset = bins.add(len(part) // 4)
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), first + number, offset, part if with_ids else None))
            row, piece, *longs, ids = zip(*rows, strict=True)
            columns = [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in longs)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(fill, f"doc_id {kind}, {PIECES}{', ids binary' if with_ids else ''}")
