"""Click parsing and normalisation, and checks of table definitions (rows made up for the tests)."""

import datetime as dt
import json

import pytest

from changeflow.functions import clicks as fc
from changeflow.operators.clicks import CLICK_FIELDS
from changeflow.operators.specs import validate_table_specs
from changeflow.sources import clicks as files


def test_timestamp_parsing(spark):
    texts = [
        ("2026-03-01T10:00:00", dt.datetime(2026, 3, 1, 10)),
        ("2026-03-01T10:00:00.5", dt.datetime(2026, 3, 1, 10, 0, 0, 500000)),
        ("2026-03-01T10:00:00.123456", dt.datetime(2026, 3, 1, 10, 0, 0, 123456)),
        ("2026-03-01T10:00:00.1234567", None),
        ("2026-02-30T10:00:00", None),
        ("2026-03-01 10:00:00", None),
        ("not-a-time", None),
        ("", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(fc.parse_timestamp("t")).collect()]
    assert got == [want for _, want in texts]
    iso = df.select(fc.iso_text(fc.parse_timestamp("t"))).first()[0]
    assert iso == "2026-03-01T10:00:00.000000"


def test_page_and_type_normalisation(spark):
    df = spark.createDataFrame(
        [("/products?id=7", " PURCHASE "), ("/products/", "Page_View"), ("/", "hover"), ("/a//", None)], "u string, t string"
    )
    got = df.select(fc.page("u"), fc.event_type("t")).collect()
    assert [tuple(r) for r in got] == [("/products", "purchase"), ("/products", "page_view"), ("/", None), ("/a/", None)]


def _field(n, t="int", nullable=False):
    return {"name": n, "type": t, "nullable": nullable}


def test_table_definition_problems(spark):
    f = _field
    rows = [
        ("products", "shop.public.products", "id", "name", "ts_ms", [f("id"), f("name", "string")]),
        ("dup", "a.b.dup", "id", "", "ts_ms", [f("id")]),
        ("dup", "a.b.other", "key", "nope", "when", [f("id", "int", True), f("op", "string"), f("x", "decimal")]),
        ("nullkey", "a.b.nullkey", "id", "", "id", [f("id", "int", True)]),
    ]
    df = spark.createDataFrame(
        rows,
        "table_name string, topic string, record_key string, partition_key string, precombine_key string, "
        "fields array<struct<name:string,type:string,nullable:boolean>>",
    )
    result = sorted((r["table_name"], r["valid"], r["problems"]) for r in validate_table_specs(df).collect())
    assert result == [
        ("dup", False, ["duplicate_table"]),
        ("dup", False, ["duplicate_table", "bad_topic", "no_key", "no_partition", "bad_order", "reserved", "bad_type"]),
        ("nullkey", False, ["nullable_key"]),
        ("products", True, []),
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_click_files_hold_one_batch_each(spark, tmp_path, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(files, "mounted_path", lambda *_: None)
    rows = [(f"e{i:02d}", None, "click", f"2026-03-01T00:00:{i:02d}", None, "s", 'a"\n\u2028é', None, 0) for i in range(25)]
    events = spark.createDataFrame(
        rows, ", ".join(f"{c} {'long' if c == 'user_id' else 'string'}" for c in CLICK_FIELDS) + ", batch_id int"
    )
    files.write_jsonl_batches(events, f"{tmp_path}/file_number=7", 10)
    written = [p for p in (tmp_path / "file_number=7").rglob("*.json") if p.is_file()]
    ids = sorted([json.loads(line)["event_id"] for line in p.read_bytes().splitlines()] for p in written)
    assert ids == [[r[0] for r in rows[at : at + 10]] for at in (0, 10, 20)]
    assert list(json.loads(written[0].read_bytes().splitlines()[0])) == CLICK_FIELDS
    if mounted:
        assert len({p.parent for p in written}) == 1, "a folder for each file takes longer to list than the file to read"
    got = sorted(files.read_jsonl_batches(spark, f"{tmp_path}/file_number=7").collect())
    assert got == [(i // 10, *r[:-1]) for i, r in enumerate(rows)]
