"""A toxicity classifier whose score must not depend on which group a text mentions.

Logistic regression on hashed words and word beginnings.  Besides the labels it learns from
counterfactuals: every identity term in a labelled text is swapped for each other term of its group, and
the training penalises the squared change of the score.  Since the score is linear in the features, a
swap changes it by the weights of the two terms alone, whatever the text around them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from changeflow.llm.text import LETTERS, LOWER, Rolling, Words, slices, text_bytes

#: Terms that may stand for each other; a mention of one must score like a mention of another.
IDENTITY_GROUPS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("women", "men"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled"),
    ("old", "young"),
)
BITS = 20
BLOCK_TEXTS = 1000
#: Texts are read so many bytes at a time, which keeps a worker's memory low.
READ_BYTES = 1 << 20
#: The pull of weights to 0 falls with the root of the number of labelled texts, as chance differences between words do.
LASSO = 0.05
#: Bytes of a word's beginning that are features besides the whole word.
BEGINNINGS = (4, 5)


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, and the n + 1 bounds of the texts among them."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words, bytes_ = Words(data, offsets, LETTERS), Rolling.of_bytes(data)
    hashes = [words.hashes]
    for n in BEGINNINGS:
        long = words.ends - words.starts > n
        hashes.append(np.where(long, bytes_.spans(words.starts, np.minimum(words.starts + n, words.ends)) ^ np.uint64(n << 32), words.hashes))
    keys = np.concatenate([(words.text.astype(np.uint64) << np.uint64(BITS)) | (h >> np.uint64(64 - BITS)) for h in hashes])
    keys = np.unique(keys)
    bounds = np.searchsorted(keys, np.arange(len(offsets), dtype=np.uint64) << np.uint64(BITS))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int32), bounds


@dataclass
class ToxicityModel:
    """Weights of the features and the score's offset; it has a fixed size."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        features, bounds = _features(column)
        sums = np.concatenate([[0], np.cumsum(self.weights[features], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(sums[bounds[1:]] - sums[bounds[:-1]] + self.bias, -40, 40)))


def _swaps(features: np.ndarray, groups: Sequence[Sequence[str]]) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """Features of a term and of the one it is swapped for, and the number of texts with that swap."""
    found = []
    texts = np.bincount(features, minlength=1 << BITS)
    for group in groups:
        terms, bounds = _features(pa.array(group))
        own = [terms[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        word = [int(Words(*text_bytes(pa.array([t])), LETTERS).hashes[0] >> np.uint64(64 - BITS)) for t in group]
        found += [(own[i], own[j], int(texts[word[i]])) for i in range(len(group)) for j in range(len(group)) if i != j and texts[word[i]]]
    return found


def learn(
    features: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, fairness: float = 1.0, lasso: float = LASSO, steps: int = 80,
    groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
) -> ToxicityModel:
    """Fit the weights by gradient steps scaled for each feature; ``fairness`` weighs the counterfactuals.

    ``lasso`` shrinks weights to 0, the less the more texts there are, so long texts don't gather a score from many
    harmless words, and few texts teach only the words that tell them apart.
    """
    lasso /= np.sqrt(max(1, len(toxic)))
    known = np.flatnonzero(np.bincount(features, minlength=1 << BITS))
    place = np.full(1 << BITS, -1, np.int32)
    place[known] = np.arange(len(known))
    # Blocks of texts keep what a step needs small beside the features themselves.
    blocks = [(a, min(a + BLOCK_TEXTS, len(toxic))) for a in range(0, len(toxic), BLOCK_TEXTS)]
    swaps = [(place[a], place[b], n / len(toxic)) for a, b, n in _swaps(features, groups)]
    rate = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
    w, bias = np.zeros(len(known) + 1), float(np.log(rate / (1 - rate)))  # the last weight is that of unknown features
    seen = np.full(len(w), 1e-8)
    for _ in range(steps if len(toxic) else 0):
        slope, wrong = np.zeros(len(w)), 0.0
        for a, b in blocks:
            at, rows = place[features[bounds[a] : bounds[b]]], np.repeat(np.arange(b - a), np.diff(bounds[a : b + 1]))
            error = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[at], b - a) + bias, -40, 40))) - toxic[a:b]
            slope[:-1] += np.bincount(at, error[rows], len(known)) / len(toxic)
            wrong += error.sum() / len(toxic)
        for a, b, share in swaps:
            change = 2 * fairness * share * (w[a].sum() - w[b].sum())
            np.add.at(slope, a, change)
            np.add.at(slope, b, -change)
        slope[-1] = 0.0
        seen += slope**2
        pace = 0.3 / np.sqrt(seen)
        w -= pace * slope
        w = np.sign(w) * np.maximum(np.abs(w) - pace * lasso, 0)
        bias -= 0.3 * wrong
    weights = np.zeros(1 << BITS, np.float32)
    weights[known] = w[:-1]
    return ToxicityModel(weights, bias)


def fit(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, **settings) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and their documents' whole texts.

    At most ``most_rows`` labelled rows are used, an even sample by a hash of ``doc_id``, so the model is
    fitted on the driver in bounded memory.  Rows with a null label are skipped.  Without labels every
    text gets the same low score.
    """
    sample = labels.where("toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", READ_BYTES):
            features, bounds = _features(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(features))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), lists], ["doc_id", "toxic", "features"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = chosen.mapInArrow(extract, f"doc_id {kind}, toxic double, features array<int>").toArrow().sort_by("doc_id").combine_chunks()
    lists = rows["features"].combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    bounds = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths(), np.int64))])
    return learn(np.asarray(lists.flatten()), bounds.astype(np.int64), np.asarray(rows["toxic"], np.float64), **settings)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` of 0 to 1 for each whole text; a null or empty text gets the base rate.

    All columns and rows are kept as they are; a column that is named ``toxicity`` already is replaced.
    """
    docs = docs.drop("toxicity")
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", READ_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.score(batch.column("text")))], [*columns, "toxicity"])

    return docs.mapInArrow(rate, StructType([*docs.schema, StructField("toxicity", DoubleType())]))
