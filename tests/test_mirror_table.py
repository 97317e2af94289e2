"""Stored mirrored tables: partition moves, odd names, replays, modes, compaction, retention, rebuild."""

import io
import os
import uuid
from contextlib import redirect_stdout
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from changeflow.operators import decode as dec
from changeflow.operators import merge
from changeflow.storage import mirror
from changeflow.storage.layout import dir_value
from changeflow.storage.mirror import MirrorTable
from records import PRODUCTS, envelope, product, records

P = "shop.public.products"
COLS = ["id", "name", "description", "weight", "op", "ts_ms"]


def _table(spark, db, tmp_path, mode="cow", **kw):
    name = f"t_{uuid.uuid4().hex[:8]}"
    return MirrorTable(spark, PRODUCTS, str(tmp_path), name=name, database=db, mode=mode, **kw).create()


def _changes(spark, rows, batch):
    return dec.valid_changes(records(spark, rows), PRODUCTS).withColumn("_batch_id", F.lit(batch).cast("bigint"))


def _rows(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def _expected(spark, rows):
    return _rows(merge.current(dec.valid_changes(records(spark, rows), PRODUCTS), PRODUCTS))


FEED = [
    (P, 0, 1, envelope("c", product(1, "a"), ts_ms=1)),
    (P, 0, 2, envelope("c", product(2, "a"), ts_ms=1)),
    (P, 0, 3, envelope("c", product(3, "b"), ts_ms=1)),
    (P, 0, 4, envelope("u", product(3, "c"), ts_ms=2)),
    (P, 0, 5, envelope("d", None, {"id": 2}, ts_ms=3)),
    (P, 0, 6, envelope("u", product(1, "c"), ts_ms=4)),
    (P, 0, 7, envelope("u", product(2, "z"), ts_ms=2)),
]


def test_moves_and_deletes_leave_no_stale_rows_or_partitions(spark, test_db, tmp_path):
    t = _table(spark, test_db, tmp_path)
    t.apply(_changes(spark, FEED[:3], 0), commit_id=0)
    t.apply(_changes(spark, FEED[3:], 1), commit_id=1)
    assert _rows(t.current()) == _expected(spark, FEED)
    parts = sorted(p for p in os.listdir(tmp_path / "products" / "state") if p.startswith("part_"))
    # "a" lost both rows (one moved, one deleted, marker kept), "b" lost its only row.
    assert "part_name=b" not in parts
    state = t.state().where("id = 2").collect()
    assert len(state) == 1 and state[0]["_is_deleted"]


def test_untouched_partitions_keep_their_files(spark, test_db, tmp_path):
    t = _table(spark, test_db, tmp_path)
    t.apply(_changes(spark, FEED[:3], 0), commit_id=0)
    folder = tmp_path / "products" / "state" / "part_name=b"
    before = sorted(os.listdir(folder))
    t.apply(_changes(spark, [(P, 0, 8, envelope("u", product(1, "a", "x"), ts_ms=9))], 1), commit_id=1)
    assert sorted(os.listdir(folder)) == before


def test_a_commit_reads_whole_stored_rows_only_to_write_them_again(spark, test_db, tmp_path, monkeypatch):
    t = _table(spark, test_db, tmp_path)
    t.apply(_changes(spark, FEED[:3], 0), commit_id=0)
    plans = []

    def planned(df, table, write=mirror.replace_partitions):
        if table == t.state_table:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, table)

    monkeypatch.setattr(mirror, "replace_partitions", planned)
    t.apply(_changes(spark, FEED[3:], 1), commit_id=1)
    scans = {line.partition("FileScan parquet [")[2] for line in plans[0].splitlines()}  # of folders; tables are named before the bracket
    assert len([scan for scan in scans if "description" in scan.partition("]")[0]]) == 1


def test_changes_that_lose_leave_stored_rows_and_counts_alone(spark, test_db, tmp_path):
    t = _table(spark, test_db, tmp_path)
    first = [(P, 0, 1, envelope("c", product(1, "a"), ts_ms=5)), (P, 0, 2, envelope("c", product(2, "b"), ts_ms=None)), FEED[2]]
    late = [
        (P, 0, 4, envelope("u", product(1, "z"), ts_ms=4)),  # older than the stored change
        (P, 1, 1, envelope("u", product(2, "c"), ts_ms=None)),  # neither has a time, so the position decides
        (P, 0, 5, envelope("d", None, {"id": 3}, ts_ms=None)),  # no time is the oldest
        (P, 0, 6, envelope("d", None, {"id": 4}, ts_ms=1)),  # never stored
    ]
    t.apply(_changes(spark, first, 0), commit_id=0)
    t.apply(_changes(spark, late, 1), commit_id=1)
    t.apply(_changes(spark, late, 1), commit_id=1)
    assert _rows(t.current()) == _expected(spark, first + late)
    assert sorted(r["id"] for r in t.state().collect()) == [1, 2, 3, 4]
    counts = mirror.read_commit_documents(spark, f"{t.commits_path}/commit=1").drop("batch_id").collect()
    assert [tuple(r) for r in counts] == [("c", 0, 1, 0)]


def test_pending_bytes_are_told_without_reading_changes(spark, test_db, tmp_path, monkeypatch):
    t = _table(spark, test_db, tmp_path, mode="mor")
    assert t.pending_bytes() == 0
    t.apply(_changes(spark, FEED[:3], 0), commit_id=0)
    t.apply(_changes(spark, FEED[3:], 1), commit_id=1)
    monkeypatch.setattr(t, "pending", None)
    assert t.pending_bytes() == sum(f.stat().st_size for f in (tmp_path / "products" / "log").rglob("*.parquet")) > 0


def test_odd_names_round_trip_byte_for_byte(spark, test_db, tmp_path):
    names = ["007", "", "a/b=c d", "  padded  ", "x" * 300, "Ünïcødé 名前", "~null", "O'Brien"]
    rows = [(P, 0, i, envelope("c", product(i, n), ts_ms=1)) for i, n in enumerate(names)]
    t = _table(spark, test_db, tmp_path)
    t.apply(_changes(spark, rows, 0), commit_id=0)
    assert {r["id"]: r["name"] for r in t.current().collect()} == dict(enumerate(names))
    dirs = {r[0] for r in spark.createDataFrame([(n,) for n in names] + [(None,)], "n string").select(dir_value("n")).collect()}
    assert len(dirs) == len(names) + 1


def test_replayed_batch_changes_nothing(spark, test_db, tmp_path):
    t = _table(spark, test_db, tmp_path)
    for _ in range(2):
        t.apply(_changes(spark, FEED, 0), commit_id=0)
    assert _rows(t.current()) == _expected(spark, FEED)
    assert t.log().count() == len(FEED) - 0


@pytest.mark.parametrize("split", [1, 3, 7])
def test_copy_on_write_equals_merge_on_read_for_any_batching(spark, test_db, tmp_path, split):
    cow = _table(spark, test_db, tmp_path / "cow")
    mor = _table(spark, test_db, tmp_path / "mor", mode="mor", compact_batches=2, compact_bytes=0)
    chunks = [FEED[i : i + split] for i in range(0, len(FEED), split)]
    for i, chunk in enumerate(chunks):
        for t in (cow, mor):
            t.apply(_changes(spark, chunk, i), commit_id=i)
    assert _rows(cow.current()) == _rows(mor.current()) == _expected(spark, FEED)


def test_compaction_retention_and_rebuild_preserve_state(spark, test_db, tmp_path):
    t = _table(spark, test_db, tmp_path, mode="mor", compact_batches=10**6)
    for i, row in enumerate(FEED):
        t.apply(_changes(spark, [row], i), commit_id=i)
    expected = _expected(spark, FEED)
    assert _rows(t.current()) == expected
    t.compact(upto=3)
    assert t.last_folded() == 3 and t.pending().count() == 3
    assert _rows(t.current()) == expected
    t.retain(2)
    assert t.log().count() < len(FEED)
    t.compact()
    assert _rows(t.current()) == expected
    t.rebuild_state()
    assert _rows(t.current()) == expected


@pytest.mark.parametrize("mode", ["cow", "mor"])
def test_table_without_partitions_takes_several_commits(spark, test_db, tmp_path, mode):
    spec = replace(PRODUCTS, partition_by="")
    t = MirrorTable(spark, spec, str(tmp_path), name=f"t_{uuid.uuid4().hex[:8]}", database=test_db, mode=mode, compact_batches=2).create()
    for batch, rows in enumerate((FEED[:3], FEED[3:5], FEED[5:])):
        t.apply(_changes(spark, rows, batch), batch)
    assert _rows(t.current()) == _expected(spark, FEED)
    assert t.last_folded() == (2 if mode == "cow" else 1)


def test_fold_reads_only_touched_partitions(spark, test_db, tmp_path):
    t = _table(spark, test_db, tmp_path)
    t.apply(_changes(spark, FEED[:3], 0), 0)
    touched = spark.createDataFrame([("b",)], "part_name string").persist()
    touched.count()
    found, text = t.in_partitions(t.state_files(), touched), io.StringIO()
    with redirect_stdout(text):
        found.explain("formatted")
    assert "dynamicpruning" in text.getvalue()
    assert [r.id for r in found.collect()] == [3]


def test_a_batch_split_over_commits_stays_whole(spark, test_db, tmp_path):
    """The rest of a batch may arrive after its first part was folded into the state."""
    t = _table(spark, test_db, tmp_path, mode="mor", compact_batches=2, compact_bytes=0)
    for commit, (rows, batch) in enumerate([(FEED[:2], 1), (FEED[2:3], 2), (FEED[3:5], 2), (FEED[5:], 1)]):
        t.apply(_changes(spark, rows, batch), commit)
        assert _rows(t.current()) == _expected(spark, FEED[: (2, 3, 5, 7)[commit]])
    t.compact(upto=1)
    assert _rows(t.current()) == _rows(t.read_optimized()) == _expected(spark, FEED)


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("by_batch", [True, False])
def test_retention_rewrites_only_folders_with_superseded_rows(spark, test_db, tmp_path, by_batch):
    settings = {"mode": "mor", "compact_batches": 10**6, "log_by_batch": by_batch}
    t = _table(spark, test_db, tmp_path, **settings)
    for i, rows in enumerate((FEED[:3], FEED[3:5], FEED[5:])):
        # Each run finds the table by its name, as a separate process would.
        again = MirrorTable(spark, PRODUCTS, str(tmp_path), name=t.name, database=test_db, keep_batches=2, **settings)
        before = _files(tmp_path / "products" / "log")
        again.apply(_changes(spark, rows, i), i)
        assert len(_files(tmp_path / "products" / "log") - before) <= 2  # the new rows, and at most one folder pruned
    assert _rows(again.current()) == _expected(spark, FEED)
    kept = {(r["_batch_id"], r["id"]) for r in again.log().collect()}
    assert kept == {(0, 1), (1, 3), (1, 2), (2, 1), (2, 2)}
    assert len(_files(tmp_path / "products" / "log")) == 3


def test_a_switch_that_stopped_is_finished(spark, test_db, tmp_path):
    t = _table(spark, test_db, tmp_path)
    t.apply(_changes(spark, FEED, 0), 0)
    spark.sql(f"ALTER TABLE {t.state_table} RENAME TO {t.state_table}_next")  # as after a stop between the last two steps
    again = MirrorTable(spark, PRODUCTS, str(tmp_path), name=t.name, database=test_db)
    again.refresh()
    assert again.folded() == (0, 0) and _rows(again.current()) == _expected(spark, FEED)
