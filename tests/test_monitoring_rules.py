"""Counts per operation and per batch on odd records, all made up for the tests."""

from changeflow.plans import monitoring
from records import PRODUCTS, envelope, product, records

GOOD = envelope("c", product(1, "a"))
ROWS = [
    ("shop.public.products", 0, 1, GOOD),
    ("eu.other.products", 0, 2, GOOD),
    ("shop.public.products", 0, 3, GOOD + " junk"),
    ("shop.public.products", 0, 4, GOOD.replace('"c"', "5")),
    ("shop.public.products", 0, 5, None),
]


def _tables(monkeypatch, spark):
    monkeypatch.setattr(monitoring, "change_records", lambda *_: records(spark, ROWS))
    monkeypatch.setattr(monitoring, "table_specs", lambda *_: {"products": PRODUCTS})


def test_only_text_in_a_single_object_is_an_operation(spark, monkeypatch):
    _tables(monkeypatch, spark)
    found = {(r.topic, r.op): r.records for r in monitoring.change_counts_by_topic_op(spark, "").collect()}
    shop = "shop.public.products"
    assert found == {(shop, "c"): 1, (shop, None): 2, (shop, "<tombstone>"): 1, ("eu.other.products", "c"): 1}


def test_every_record_counts_once_in_its_batch(spark, monkeypatch):
    _tables(monkeypatch, spark)
    row = monitoring.batch_progress_metrics(spark, "").first()
    assert (row.input_rows, row.tombstones, row.applied, row.rejected, row.max_offset) == (5, 1, 2, 2, 5)
