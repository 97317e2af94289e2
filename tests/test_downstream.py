"""Jobs built on the mirrored tables, against reference SQL and the laws they keep."""

import json

import pytest
from pyspark.sql import functions as F

import oracle
from changeflow.operators import decode as dec
from changeflow.operators import merge
from changeflow.plans import downstream, mirror
from changeflow.sources.parquet import table_specs


@pytest.mark.parametrize("name", ["key_scope_conflicts", "product_page_interest"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    problem = oracle.diff(getattr(downstream, name)(spark, root), oracle.duck(root), getattr(downstream, f"{name.upper()}_SQL"))
    assert problem is None, problem


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_published_changes_rebuild_the_tables(spark, request, folder):
    root = request.getfixturevalue(folder)
    published = downstream.publish_live_changes(spark, root).persist()
    records = published.withColumns({"timestamp": F.current_timestamp(), "value": F.col("value").cast("binary")})
    for name, current in (("products", mirror.products_current), ("customers", mirror.customers_current)):
        spec = table_specs(spark, root)[name]
        again, rows = merge.current(dec.valid_changes(records, spec), spec).drop("op"), current(spark, root).drop("op")
        assert rows.count() and not again.exceptAll(rows).count() and not rows.exceptAll(again).count()
    assert published.where("tombstone").count() == published.where("op = 'd'").count() > 0
    for row in published.where("NOT tombstone").limit(500).collect():
        payload = json.loads(row.value)["payload"]
        assert set(payload) == {"before", "after", "op", "ts_ms"} and payload["op"] == row.op
        assert (payload["before"] is None) == (row.op == "c") or row.op == "r"
        assert json.loads(row.key) == {"id": (payload["after"] or payload["before"])["id"]}


def test_compaction_backlog_counts_later_batches(spark, small):
    rows = {r.table_name: r for r in downstream.compaction_backlog(spark, small).collect()}
    none = downstream.compaction_backlog(spark, small, compacted=10**6).collect()
    assert rows and {r.table_name for r in none} == set(rows)
    assert all((r.pending_commits, r.pending_bytes, r.oldest_pending_ms) == (0, 0, None) for r in none)
    spans = oracle.duck(small).execute(
        """SELECT split_part(topic, '.', 3), count(DISTINCT epoch_ms("timestamp") // 3600000) FROM cdc_records
        WHERE epoch_ms("timestamp") // 3600000 > 1773532800000 // 3600000 AND value IS NOT NULL GROUP BY ALL"""
    ).fetchall()
    for name, batches in spans:
        if name in rows:
            assert 0 < rows[name].pending_commits <= batches and rows[name].pending_bytes > 0 and rows[name].oldest_pending_ms >= 0
