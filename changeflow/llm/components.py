"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.session import run_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so later steps neither repeat nor lose its work."""
    path = f"{run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (``a``, ``b``) with the smallest node it is connected to, as ``node`` and ``root``.

    Each round hangs the neighbours of a node on the smallest of them, first the larger neighbours and
    then the smaller ones, until nothing moves; rounds grow with the logarithm of the number of nodes.
    Nodes without links, and links from a node to itself, are left out.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        moved = hung.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(moved.union(least).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        state = now
