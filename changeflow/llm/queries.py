"""The corpus jobs over a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.contamination import contamination
from changeflow.llm.divergence import divergence
from changeflow.llm.hard_negatives import hard_negatives
from changeflow.llm.near_duplicates import near_duplicates as group_near_duplicates
from changeflow.llm.packing import pack
from changeflow.llm.repeats import without_repeats
from changeflow.llm.repetition import repetition
from changeflow.llm.reputation import judge_urls, readable
from changeflow.llm.resharding import ShardedCorpus
from changeflow.llm.token_counts import token_counts
from changeflow.llm.token_files import read_token_files, write_token_files
from changeflow.llm.toxicity import fit, score
from changeflow.session import run_folder
from changeflow.sources.parquet import load


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and whether it counts as contaminated."""
    found = contamination(load(spark, root, "documents"), load(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repetition_report(spark: SparkSession, root: str) -> DataFrame:
    """Repetition measures of each document, and whether the quality rules keep it."""
    return repetition(load(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document under the 32k sentencepiece vocabulary, to find those over a 4096-token context."""
    return token_counts(load(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


def token_file_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to seekable files, read them back, and give each document's place and checksum."""
    files = write_token_files(load(spark, root, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=0)
    ids = read_token_files(spark, files)
    return ids.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4096 tokens."""
    return pack(load(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by rules for its site, else by how readable the pages of its host are."""
    pages = load(spark, root, "pages").select("page_id", "url", readable(F.col("html")).alias("good"))
    return judge_urls(pages, allow=["example.net/en/", "org/fr/"], block=["net/", "example.com/de/"])


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document by a model that never learns from the held-out quarter of the labels."""
    docs, held_out = load(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit(docs, load(spark, root, "labels").where(~held_out))
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, by 85 % similarity of 3-word shingles; its first document is kept."""
    groups = group_near_duplicates(load(spark, root, "documents"), size=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that also occur elsewhere."""
    cut = without_repeats(load(spark, root, "documents").select("doc_id", "text"))
    size = F.length("kept") + F.col("n_removed")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Store the documents in eight shards by source, even out the shards' bytes, and give each document's new place."""
    corpus = ShardedCorpus(spark, run_folder(spark, "shards")).write(load(spark, root, "documents"), F.pmod(F.xxhash64("source"), F.lit(8)))
    corpus.reshard(shards=8)
    checksum, unused = F.crc32(F.coalesce("doc.text", F.lit(""))).alias("text_crc32"), F.lit(None).cast("int").alias("grown_shard")
    return corpus.read().select("doc.doc_id", "size", checksum, F.lit("bytes").alias("law"), "shard", "slot", unused)


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth vector; each seventh vector counts for the next label."""
    rows, x = load(spark, root, "embeddings"), F.col("vec_id")
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    label = F.when(x % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label")
    whole = F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("vector")
    return hard_negatives(rows.where(finite).select("vec_id", label, whole), anchors=x % 100 == 0)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and the terms it prefers."""
    return divergence(load(spark, root, "documents"))
