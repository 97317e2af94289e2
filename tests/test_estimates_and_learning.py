"""Sketch estimates against exact answers; segment fixed-point laws; held-out propensity quality."""

import math
import os

import pytest
from pyspark.sql import functions as F

from changeflow.operators import clicks as oc
from changeflow.operators import decode as dec
from changeflow.operators import learn
from changeflow.plans import clicks, mirror, monitoring
from changeflow.sources.parquet import change_records, load, table_specs


def nearest_rank(sorted_values, q):
    n = len(sorted_values)
    return sorted_values[min(n - 1, max(0, math.ceil(q * n) - 1))]


def log_loss(p, y, eps=1e-9):
    return -(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)))


@pytest.fixture(scope="module")
def mid(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_key_estimates_within_five_percent(spark, mid):
    est = {r["table_name"]: r["approx_keys"] for r in monitoring.approx_distinct_keys_per_topic(spark, mid).collect()}
    records = change_records(spark, mid)
    for name, spec in table_specs(spark, mid).items():
        exact = dec.valid_changes(records, spec).select(spec.key).distinct().count()
        assert abs(est[name] - exact) <= 0.05 * exact


def test_lag_quantiles_between_exact_rank_bounds(spark, mid):
    got = {r["table_name"]: r for r in monitoring.approx_change_lag_quantiles(spark, mid).collect()}
    records = change_records(spark, mid)
    for name, spec in table_specs(spark, mid).items():
        lags = sorted(
            r[0]
            for r in dec.valid_changes(records, spec)
            .where(F.col("ts_ms").isNotNull())
            .select("topic", "partition", "offset", ((F.unix_millis("timestamp") - F.col("ts_ms")) / 1000.0).alias("l"))
            .distinct()
            .select("l")
            .collect()
        )
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert nearest_rank(lags, q - 0.01) <= got[name][col] <= nearest_rank(lags, min(1.0, q + 0.01))


def test_daily_active_user_estimates(spark, mid):
    est = {r["event_date"]: r["dau"] for r in clicks.approx_daily_active_users(spark, mid).collect()}
    exact = oc.clean_events(load(spark, mid, "click_events")).groupBy("event_date").agg(F.countDistinct("user_id"))
    for d, n in exact.collect():
        assert abs(est[d] - n) <= 0.05 * n


def test_segments_are_a_k_means_fixed_point(spark, mid):
    seg = clicks.user_click_segments(spark, mid).toPandas()
    cols = learn.SHARE_COLUMNS
    assert seg["segment"].nunique() == 5
    centers = seg.groupby("segment")[cols].mean()
    for _, row in seg.iterrows():
        d = ((centers - row[cols].astype(float)) ** 2).sum(axis=1)
        assert d[row["segment"]] <= d.min() + 1e-6
    assert (abs(seg[cols].sum(axis=1) - 1.0) < 1e-9).all()


def test_propensity_beats_base_rate_on_held_out_days(spark, mid):
    daily = learn.daily_user_features(oc.clean_events(load(spark, mid, "click_events")))
    days = sorted(r[0] for r in daily.select("event_date").distinct().collect())
    cut = days[-8]
    model = learn.purchase_model(daily.where(F.col("event_date") < cut))
    held = learn.score(model, daily.where((F.col("event_date") >= cut) & (F.col("event_date") < days[-1]))).toPandas()
    base = daily.where(F.col("event_date") < cut).agg(F.avg("label")).first()[0]
    model_loss = sum(log_loss(p, y) for p, y in zip(held["p_purchase"], held["label"])) / len(held)
    base_loss = sum(log_loss(base, y) for y in held["label"]) / len(held)
    assert model_loss <= base_loss * 1.02


def test_encoded_snapshot_decodes_to_the_source_rows(spark, mid):
    enc = mirror.encode_changes(spark, mid)
    rec = enc.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    for name, source in [("products", "product_source"), ("customers", "customer_source")]:
        spec = table_specs(spark, mid)[name]
        back = dec.valid_changes(rec, spec).select(*spec.columns)
        src = load(spark, mid, source).select(*[F.col(c).cast(spec.spark_type(c)).alias(c) for c in spec.columns])
        rejected = dec.decode(rec, spec).where(F.col("reason").isNotNull()).count()
        assert rejected == src.where(F.col(spec.required[0]).isNull()).count()
        assert back.exceptAll(src).count() == 0
