"""Token-id files of independent zstandard frames that a reader can open at any document.

A file holds frames of whole documents, each compressed alone; a skippable frame with the id and the
token count of every document; and the seek table of the public zstandard seekable format, which gives
each frame's compressed size, plain size and checksum.  Any zstandard tool decompresses the file to the
plain ids, since it skips the last two.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.encode import word_encoder
from changeflow.llm.text import slices
from changeflow.session import run_folder

INDEX_MAGIC, SEEK_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY, INDEX = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]), np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8")])
FRAME_BYTES = 1 << 20


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents' ids, 2 bytes each if ``width`` is 2 and 4 bytes if it is 4."""

    def __init__(self, out, width: int = 2, level: int = 3):
        self.out, self.width, self.packer = out, width, zstandard.ZstdCompressor(level=level)
        self.frames, self.docs, self.open, self.filled = [], [], [], 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> (8 * self.width):
            raise ValueError(f"ids over {self.width} bytes in document {doc_id}")
        self.docs.append((doc_id, len(ids)))
        self.open.append(ids.astype(f"<u{self.width}").tobytes())
        self.filled += len(self.open[-1])
        if self.filled >= FRAME_BYTES:
            self._flush()

    def _flush(self) -> None:
        plain = b"".join(self.open)
        packed = self.packer.compress(plain)
        self.out.write(packed)
        self.frames.append((len(packed), len(plain), _checksum(plain)))
        self.open, self.filled = [], 0

    def close(self) -> None:
        if self.open:
            self._flush()
        index = struct.pack("<I", self.width) + np.array(self.docs, INDEX).tobytes()
        table = np.array(self.frames, ENTRY).tobytes() + struct.pack("<IBI", len(self.frames), 0x80, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index + struct.pack("<II", SEEK_MAGIC, len(table)) + table)


class TokenFile:
    """Reads the documents asked for; only frames that hold one of them are decompressed and checked."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != FOOTER_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table = size - 9 - count * ENTRY.itemsize
        self.frames = np.frombuffer(self._read(table, count * ENTRY.itemsize), ENTRY)
        self.at = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        index = self._read(int(self.at[-1]), table - 8 - int(self.at[-1]))
        self.width = struct.unpack_from("<I", index, 8)[0]
        self.docs = np.frombuffer(index, INDEX, offset=12)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def frame(self, number: int) -> bytes:
        packed, plain, checksum = (int(x) for x in self.frames[number])
        data = zstandard.ZstdDecompressor().decompress(self._read(int(self.at[number]), packed), max_output_size=plain)
        if _checksum(data) != checksum:
            raise ValueError(f"frame {number} is damaged")
        return data

    def documents(self, doc_ids: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Pairs of a document's id and token ids, in the order of the file."""
        ends = np.cumsum(self.frames["plain"], dtype=np.int64)
        at, number, data = 0, -1, b""
        for doc_id, count in self.docs.tolist():
            size = count * self.width
            if doc_ids is None or doc_id in doc_ids:
                if not size:
                    yield doc_id, np.zeros(0, "<u4")
                else:
                    if (k := int(np.searchsorted(ends, at, "right"))) != number:
                        number, data = k, self.frame(k)
                    begin = at - (int(ends[k - 1]) if k else 0)
                    yield doc_id, np.frombuffer(data[begin : begin + size], f"<u{self.width}").astype("<u4")
            at += size


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None, width: int = 2) -> DataFrame:
    """Write all documents' ids, each with ``end_id`` behind it, in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  A null or empty text is the end id
    alone, and repeated ids are kept.  Files go to ``folder``, by default a new one under the shared
    checkpoint folder.  The list of files that comes back is ``path``, ``start`` (ids in all files before)
    and ``n_tokens``.  A task that runs again writes another file, and the list names only the one
    whose task succeeded, so lost executors leave no gap and no repeat.
    """
    spark = docs.sparkSession
    folder = folder or run_folder(spark, "token-ids")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, first, total = word_encoder(tokenizer), None, None, 0
        for batch in slices(batches, "text"):
            if writer is None:
                system, path = fs.FileSystem.from_uri(folder)
                system.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.ids.zst"
                writer, first = TokenFileWriter(system.open_output_stream(f"{path}/{name}", compression=None), width), batch.column("doc_id")[0].as_py()
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist()), strict=True):
                ids = np.frombuffer(ids + end, "<u4")
                writer.add(doc_id, ids)
                total += len(ids)
        if writer is not None:
            writer.close()
            writer.out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_doc": first, "n_tokens": total}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = f"{run_folder(spark, 'token-files')}/list"
    ordered.mapInArrow(write, "path string, first_doc long, n_tokens long").write.parquet(files)
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return spark.read.parquet(files).select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_tokens")


def read_token_files(spark: SparkSession, files: DataFrame, doc_ids: set[int] | None = None) -> DataFrame:
    """The documents in token files: ``doc_id``, ``start`` (ids of all documents before) and ``ids``, 4 bytes each.

    ``doc_ids``, a small set, limits both the rows and the frames that are decompressed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as source:
                    file = TokenFile(source)
                    starts = iter((start + np.concatenate([[0], np.cumsum(file.docs["n_tokens"])])).tolist())
                    places = [s for s, d in zip(starts, file.docs["doc_id"].tolist()) if doc_ids is None or d in doc_ids]
                    rows, held = [], 0
                    for place, (doc_id, ids) in zip(places, file.documents(doc_ids), strict=True):
                        rows.append({"doc_id": doc_id, "start": place, "ids": ids.tobytes()})
                        held += ids.nbytes
                        if held >= 8 * FRAME_BYTES:
                            yield pa.RecordBatch.from_pylist(rows)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows)

    files = files.select("path", "start")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, ids binary")
