"""Quality rules on repetition inside a document: repeated word n-grams, repeated lines, and short texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from changeflow.llm.text import SPACED, Rolling, Words, mix, slices, text_bytes

#: Largest share of a text's word characters that may lie in repeated runs of so many words.
GRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's lines, and of its word characters, that may be repeats of earlier lines.
LINE_SHARE, LINE_CHAR_SHARE = 0.30, 0.20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

_COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, line_char_share double, gram_shares array<double>"
)


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their text, and which of those aren't the first there."""
    keys = hashes ^ mix(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice | later, later


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of n words that begins at one of ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0


def repetition(docs: DataFrame, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Measure repetition in every whole text and say which documents to keep.

    A document fails the base rules with fewer than ``least_words`` words or with more than
    ``most_repeated`` per cent of them in 8-word runs that the text holds twice.  It is kept if it
    passes those, and the share of its word characters in repeated n-grams of each length and in
    repeated lines stays within ``GRAM_SHARES``, ``LINE_SHARE`` and ``LINE_CHAR_SHARE``.

    ``docs`` has ``doc_id`` and ``text``; other columns are left out.  Each row gets its own row back.  A null
    or empty text has no words, so it fails.  Words lie between ASCII white space.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            words = Words(data, offsets, SPACED)
            begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
            in_words = np.concatenate([[0], np.cumsum(words.inside & ((data & 0xC0) != 0x80))])
            chars = begins[words.ends] - begins[words.starts]
            word_chars = np.diff(in_words[offsets])
            symbols = np.diff(np.concatenate([[0], np.cumsum(SYMBOLS[data])])[offsets])

            breaks = np.flatnonzero(data == 0x0A)
            line_starts = np.union1d(breaks + 1, offsets[:-1])
            line_starts = line_starts[line_starts < len(data)]
            line_ends = np.append(line_starts[1:], len(data))
            line_text = np.searchsorted(offsets, line_starts, "right") - 1
            line_ends -= (line_ends > line_starts) & (data[line_ends - 1] == 0x0A) if len(data) else 0
            line_chars = in_words[line_ends] - in_words[line_starts]
            full = line_chars > 0
            line_text, line_chars = line_text[full], line_chars[full]
            _, again = _repeats(line_text, Rolling.of_bytes(data).spans(line_starts[full], line_ends[full]))
            dup_lines, lines = (np.bincount(x, minlength=batch.num_rows) for x in (line_text[again], line_text))
            most = np.maximum(word_chars, 1)
            line_share = np.bincount(line_text[again], line_chars[again], batch.num_rows) / most

            shares, repeat_words = [], None
            for n in GRAM_SHARES:
                at, hashes = words.grams(n)
                twice, _ = _repeats(words.text[at], hashes)
                covered = _covered(at[twice], n, len(words.text))
                shares.append(np.bincount(words.text[covered], chars[covered], batch.num_rows) / most)
                if n == 8:
                    repeat_words = np.bincount(words.text[covered], minlength=batch.num_rows)
            failed = (words.counts < least_words) | (100 * repeat_words > most_repeated * words.counts)
            shares = np.stack(shares, 1)
            kept = ~failed & (shares <= list(GRAM_SHARES.values())).all(1)
            kept &= (dup_lines <= LINE_SHARE * lines) & (line_share <= LINE_CHAR_SHARE)
            longs = [pa.array(x.astype(np.int64)) for x in (words.counts, word_chars, symbols, dup_lines, repeat_words)]
            grams = pa.ListArray.from_arrays(np.arange(0, shares.size + 1, shares.shape[1], dtype=np.int32), shares.ravel())
            columns = [batch.column("doc_id"), *longs, pa.array(failed), pa.array(kept), pa.array(line_share), grams]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *(c.split()[0] for c in _COLUMNS.split(", "))])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, {_COLUMNS}")
