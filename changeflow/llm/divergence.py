"""How the wording of each source differs from the other sources of its language.

Each slice of texts gets an array of pointers to the starts of its terms, in the slice's own bytes.  A multikey
quicksort orders the pointers eight characters at a time: terms that still agree go on to the next eight, all
others rest.  Equal terms then lie in runs, whose lengths give occurrences, documents and sources at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.components import saved
from changeflow.llm.text import LOWER, Words, slices, text_bytes

#: Terms are runs of letters: every byte but ASCII control, digits, punctuation and blanks.
TERM = np.ones(256, bool)
TERM[0x00:0x41] = TERM[0x5B:0x61] = TERM[0x7B:0x80] = False

SMOOTHING = 5
SCALE = 1_000_000_000
#: Cells of the matrix of terms and sources that is compared at once.
CELLS = 1 << 22
_KEPT = np.array([0, *(((1 << 8 * n) - 1) << 8 * (8 - n) for n in range(1, 9))], np.uint64)


def sort_terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of terms by their bytes, ties as they came, and whether each differs from the one before it.

    Terms hold no zero byte, so a term that ends within eight characters is smaller than those that go on.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    open_, depth = order.copy(), 0
    while len(open_):
        terms = order[open_]
        left = np.minimum(ends[terms] - starts[terms] - depth, 8)
        keys = eight[np.minimum(starts[terms] + depth, len(data))].astype(np.uint64) & _KEPT[np.maximum(left, 0)]
        runs = np.cumsum(new)[open_]
        by_key = np.lexsort((keys, runs)) if depth else np.argsort(keys, kind="stable")
        order[open_], keys = terms[by_key], keys[by_key]
        new[open_[1:]] |= (keys[1:] != keys[:-1]) & (runs[1:] == runs[:-1])
        full = (keys & np.uint64(0xFF)) > 0
        alone = new[open_] & np.append(new, True)[open_ + 1]
        open_, depth = open_[full & ~alone], depth + 8
    return order, new


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at])]
    return pa.StringArray.from_buffers(len(starts), buffers[1], buffers[2])


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of each term in each ``lang`` and ``source``, and the number of documents that have it.

    Null ``text``, ``lang`` and ``source`` count as empty; of the letters, A to Z are lower-cased.  Every row is a
    document of its own, repeated or not.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
            data, offsets = text_bytes(table["text"].combine_chunks())
            data = LOWER[data]
            words = Words(data, offsets, TERM, hashed=False)
            if not len(words.starts):
                continue
            groups = [table[c].combine_chunks().dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
            group = np.cumsum(np.any([np.diff(g, prepend=g[:1]) != 0 for g in groups], axis=0))
            order, new = sort_terms(data, words.starts, words.ends)
            text = words.text[order]  # ascending within a run, and so are its groups
            new_text = new | np.append(True, text[1:] != text[:-1])
            first = np.flatnonzero(new | np.append(True, group[text[1:]] != group[text[:-1]]))
            terms = _strings(data, words.starts[order[first]], words.ends[order[first]])
            found = [*(table[c].take(pa.array(text[first])).combine_chunks() for c in ("lang", "source")), terms]
            found += [pa.array(np.diff(np.append(first, len(order)))), pa.array(np.add.reduceat(new_text.astype(np.int64), first))]
            yield pa.RecordBatch.from_arrays(found, ["lang", "source", "term", "count", "docs"])

    texts = docs.select("text", *_group(docs))
    found = texts.mapInArrow(count, "lang string, source string, term string, count long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _group(docs: DataFrame) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]


def _share(count: str, total: str) -> Column:
    """The smoothed share of a term among all ``terms`` of its language, in billionths and at least 1."""
    return F.expr(f"1 + ({SCALE} * CAST({count} + {SMOOTHING} AS DECIMAL(38, 0))) DIV ({total} + {SMOOTHING} * terms)")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """The same for arrays; ``totals`` are smoothed.  Three digits at a time stay within 64 bits."""
    share, rest = np.divmod(counts + SMOOTHING, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        share = share * 1000 + digits
    return share + 1


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up, for the terms of each batch, how far the shares of any two sources of a language differ."""
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("lang"), lang))
            sources = rows.column("sources")[0].values
            names, totals = sources.field("source"), sources.field("total").to_numpy()
            totals = totals + SMOOTHING * rows.column("terms")[0].as_py()
            rows = rows.filter(pc.is_valid(rows.column("cells")))
            sums = np.zeros((len(names), len(names)), np.int64)
            step = max(1, CELLS // len(names))
            for at in range(0, rows.num_rows, step):
                cells = rows.column("cells").slice(at, step)
                term = pc.list_parent_indices(cells).to_numpy()
                cells = pc.list_flatten(cells)
                source = pc.index_in(cells.field("source"), names).to_numpy()
                shares = np.repeat(_shares(np.zeros(len(names), np.int64), totals)[:, None], min(step, rows.num_rows - at), axis=1)
                shares[source, term] = _shares(cells.field("count").to_numpy(), totals[source])
                for k, own in enumerate(shares):
                    sums[k] += np.abs(shares - own).sum(axis=1)
            k, other = np.nonzero(~np.eye(len(names), dtype=bool))
            columns = [pa.array([lang] * len(k), pa.string()), names.take(pa.array(k)), names.take(pa.array(other)), pa.array(sums[k, other])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])


def divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare each source's wording with the other sources of its language, and name its typical terms.

    ``docs`` has ``text``, ``lang`` and ``source``; other columns are left out.  A language is judged by the terms in
    at least ``least_docs`` of its documents.  Shares are smoothed and exact, in billionths.  Rows of part ``pair`` give
    the summed difference to each other source, and rows of part ``term`` the ``top`` terms that the source uses more
    than its language does; ``rank`` orders both by ``value``.  A source without such terms is compared all the same,
    and a language without any has distances of 0.  No documents give no rows.
    """
    by_source = F.collect_list(F.struct("source", "count")).alias("cells")
    terms = term_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), by_source)
    terms = saved(terms.where(F.col("docs") >= least_docs).drop("docs"), "terms")
    cells = terms.select("lang", "term", F.col("total").alias("in_lang"), F.inline("cells"))

    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = docs.select(*_group(docs)).distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.fillna(0), "sources")  # small, and its size is known to the joins below

    used = cells.join(groups, ["lang", "source"])
    above = (_share("count", "total") - _share("in_lang", "lang_total")).alias("value")
    typical = used.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above).where("value > 0")

    sources = groups.groupBy("lang", "terms").agg(F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    each = terms.select("lang", "cells").unionByName(sources.select("lang", F.lit(None).cast(terms.schema["cells"].dataType).alias("cells")))
    pairs = each.join(sources, "lang").mapInArrow(_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(typical.select("*", rank).where(F.col("rank") <= top))
