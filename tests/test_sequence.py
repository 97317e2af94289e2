"""Chunked sequence operators equal plain per-key windows, whatever the chunk width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.operators.sequence import neighbor, offset_chunk, running_max_before, time_chunk


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(7)
    data = []
    for i in range(400):
        key = 0 if rng.random() < 0.4 else rng.randint(1, 6)  # one hot key
        ts = None if rng.random() < 0.05 else rng.randint(0, 50)
        data.append((key, ts, rng.randint(0, 2), i, f"v{rng.randint(0, 3)}"))
    return spark.createDataFrame(data, "k int, ts long, p int, o long, v string")


@pytest.mark.parametrize("width", [1, 7, 1000])
@pytest.mark.parametrize("direction", ["previous", "next"])
def test_neighbor_matches_window(rows, width, direction):
    order = [F.col("ts").asc_nulls_first(), F.col("p"), F.col("o")]
    w = Window.partitionBy("k").orderBy(*order)
    fn = F.lag if direction == "previous" else F.lead
    want = rows.select("o", fn("v").over(w).alias("x"), fn("o").over(w).isNotNull().alias("e"))
    got = neighbor(rows, ["k"], ["ts", "p", "o"], ["v"], time_chunk("ts", width), direction=direction, prefix="n_")
    got = got.select("o", F.col("n_v").alias("x"), F.col("n__exists").alias("e"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("width", [1, 13, 10**6])
def test_running_max_matches_window(rows, width):
    w = Window.partitionBy("k", "p").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select("o", F.max("ts").over(w).alias("m"))
    got = running_max_before(rows, ["k", "p"], "o", "ts", offset_chunk("o", width), "m").select("o", "m")
    assert sorted(got.collect()) == sorted(want.collect())
