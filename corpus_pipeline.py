"""From raw documents to packed training sequences, one written table after another.

Every stage takes texts of any length and tables without rows.  Documents have a ``doc_id``; a null text counts as an
empty one, which is never toxic, repeated or contaminated by itself.  Other columns pass through, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.contamination import contamination
from changeflow.llm.near_duplicates import near_duplicates
from changeflow.llm.packing import pack
from changeflow.llm.repeats import without_repeats
from changeflow.llm.toxicity import fit, score
from changeflow.session import run_folder
from changeflow.sources.parquet import load

MOST_TOXIC = 0.3
ASIDE = "_input_"


def _aside(docs: DataFrame, *taken: str) -> DataFrame:
    """Give columns another name while an operator adds some called ``taken``."""
    return docs.withColumnsRenamed({c: ASIDE + c for c in docs.columns if c.lower() in taken})


def _back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*[F.col(ASIDE + c).alias(c) if ASIDE + c in docs.columns else F.col(c) for c in columns])


def _whole_characters(data: F.Column) -> F.Column:
    """Bytes as text, without characters of which only a part is left; U+FFFD that was in the text stays."""
    text = F.replace(F.replace(data.cast("string"), F.lit("\ufdd0"), F.lit("\ufdd0a")), F.lit("\ufffd"), F.lit("\ufdd0b"))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    return F.replace(F.replace(text, F.lit("\ufdd0b"), F.lit("\ufffd")), F.lit("\ufdd0a"), F.lit("\ufdd0"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that a model of the labelled ones scores under ``MOST_TOXIC``."""
    model = fit(docs, load(spark, root, "labels"))
    return _back(score(_aside(docs, "toxicity"), model).where(F.col("toxicity") < MOST_TOXIC), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each near-duplicate group, once even if its row is repeated."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur elsewhere; a character cut in two goes as a whole."""
    cut = without_repeats(_aside(docs, "kept", "n_removed", "n_spans"))
    text = F.when(F.col("n_removed") > 0, _whole_characters(F.col("kept"))).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return _back(cut.withColumns(changed), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents of which less than 5 % of the words repeat benchmark items."""
    found = contamination(docs, load(spark, root, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again before the next begins."""
    docs, folder = load(spark, root, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
