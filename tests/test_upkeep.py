"""Definition changes, replays of rejects, log cleaning, erasure and summaries, against SQL and their laws."""

import uuid
from dataclasses import replace
from datetime import datetime, timezone

import pytest

import oracle
from changeflow.plans import upkeep
from records import CUSTOMERS, product, records

P = "shop.public.products"
JOBS = [
    "definition_change_ingest", "definition_backfill", "resumable_snapshot", "rejects_replay", "ingest_with_retention", "erase_deleted_customers", "customer_erasure_requests", "product_summary_refresh",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, small, name):
    problem = oracle.diff(getattr(upkeep, name)(spark, small), oracle.duck(small), getattr(upkeep, f"{name.upper()}_SQL"))
    assert problem is None, problem


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_erased_records_keep_only_their_delete(spark):
    changes = [("c", 1, "Ann", 1), ("d", 1, "Ann", 2), ("d", 2, "Bo", 1), ("c", 2, "Bo", 3)]
    log = spark.createDataFrame(
        [(0, i, key, name, name, None, op, ts, op == "d") for i, (op, key, name, ts) in enumerate(changes)],
        "partition int, offset long, id int, first_name string, last_name string, email string, op string, ts_ms long, _is_deleted boolean",
    )
    left, gone = upkeep.erased(log, CUSTOMERS)
    assert _rows(left.select("offset", "id", "first_name")) == [(1, 1, None), (2, 2, "Bo"), (3, 2, "Bo")]
    assert _rows(gone) == [(1,)]
    again = upkeep.erased(spark.createDataFrame(left.collect(), left.schema), CUSTOMERS)[0]
    assert sorted(map(str, again.collect())) == sorted(map(str, left.collect()))


def test_any_cut_gives_the_same_summary(spark, small):
    early = datetime(2000, 1, 1, tzinfo=timezone.utc)
    problem = oracle.diff(upkeep.product_summary_refresh(spark, small, early), oracle.duck(small), upkeep.PRODUCT_SUMMARY_REFRESH_SQL)
    assert problem is None, problem
