"""A snapshot that stops after any range goes on from there and gives the same table."""

import uuid

from changeflow.operators import decode
from changeflow.storage.mirror import MirrorTable
from changeflow.storage.snapshots import SnapshotLoad
from records import PRODUCTS, envelope, product, records


def test_a_stopped_load_goes_on_with_the_next_range(spark, tmp_path, test_db):
    source = spark.createDataFrame([(i, f"n{i % 3}", None, None) for i in range(1, 8)], "id int, name string, description string, weight double")
    name = f"p_{uuid.uuid4().hex[:8]}"
    table = MirrorTable(spark, PRODUCTS, str(tmp_path), name=name, database=test_db, mode="mor").create()

    def change(offset, op, row, ts_ms):  # made-up changes around the snapshot's time, 100
        value = envelope(op, **{"before" if op == "d" else "after": row}, ts_ms=ts_ms)
        return decode.valid_changes(records(spark, [(PRODUCTS.topic, 0, offset, value)]), PRODUCTS).selectExpr("*", f"{offset}L AS _batch_id")

    table.apply(change(1, "u", product(2, "newer"), 101), 1)
    table.apply(change(2, "u", product(3, "older"), 99), 2)
    runs = SnapshotLoad(table, source, 100, width=3).open().run()
    assert next(runs) == 0
    runs.close()
    table = MirrorTable(spark, PRODUCTS, str(tmp_path), name=name, database=test_db, mode="mor")
    load = SnapshotLoad(table, source, 100, width=3).open()
    assert list(load.run()) == [1, 2] and list(load.run()) == []
    table.apply(change(3, "d", product(7, "n1"), 100), 3)
    assert {r.id: r.name for r in table.current().collect()} == {1: "n1", 2: "newer", 3: "n0", 4: "n1", 5: "n2", 6: "n0"}
    assert sorted(tuple(r) for r in load.outcome().collect()) == [(0, 2, 1, 1, 0), (1, 3, 3, 0, 0), (2, 2, 1, 0, 1)]


def test_narrow_ranges_share_commits(spark, tmp_path, test_db):
    source = spark.createDataFrame([(i, f"n{i % 2}", None, None) for i in range(7)], "id int, name string, description string, weight double")
    table = MirrorTable(spark, PRODUCTS, str(tmp_path), name=f"p_{uuid.uuid4().hex[:8]}", database=test_db).create()
    runs = SnapshotLoad(table, source, 100, width=1, per_commit=3).open().run()
    assert next(runs) == 0
    runs.close()
    load = SnapshotLoad(table, source, 100, width=1, per_commit=3).open()
    assert list(load.run()) == [3, 4, 5, 6]
    assert sorted(r.id for r in table.current().collect()) == list(range(7))
    assert table.log_folders().select("_commit").distinct().count() == 3
    assert sorted(tuple(r) for r in load.outcome().collect()) == [(i, 1, 1, 0, 0) for i in range(7)]
