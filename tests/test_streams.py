"""Streaming guarantees: fail-fast rejects, replays, start positions and restarts (feeds made up
for the tests or laid out from the small tables)."""

import os
import uuid

import pytest
from pyspark.sql import functions as F
from changeflow.operators import decode
from changeflow.sources.parquet import load
from changeflow.streaming.clicks import RAW_SCHEMA, WindowedClickCounts
from records import  product, records

P = "shop.public.products"


def _arrive(clicks, folder, low, high):
    """Deliver the click batches ``low`` to ``high`` as one more file."""
    rows = clicks.where(F.col("batch_id").between(low, high)).select(*RAW_SCHEMA.names)
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_arrival_batch_split_over_micro_batches_stays_on_time(spark, tmp_path):
    # Made-up clicks: 8 batches an hour apart, whose three clicks arrive in different micro-batches.
    rows = [
        (f"e{b}-{i}", 1, "click", f"2026-03-01T{b:02d}:{20 * i:02d}:00", "2026-03-01", "s", "/", "DE", b)
        for b in range(8) for i in range(3)
    ]
    # The latest click of a batch comes first, so what follows in the next micro-batch is older.
    rows.sort(key=lambda r: (-r[8], r[3]), reverse=True)
    counts = WindowedClickCounts(spark, str(tmp_path / "windows"))
    cuts = [0, 5, 11, 16, 24]
    for epoch, (a, b) in enumerate(zip(cuts, cuts[1:])):
        for _ in range(2):  # a replayed micro-batch counts nothing twice
            counts.process(spark.createDataFrame(rows[a:b], RAW_SCHEMA), epoch)
    assert counts.result().agg(F.sum("events")).first()[0] == 24
