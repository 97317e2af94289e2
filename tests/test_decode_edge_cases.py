"""Decoding, rejects and keyed merges on small made-up feeds, including malformed records."""

from pyspark.sql import functions as F

from changeflow.operators import decode as dec
from changeflow.operators import merge
from records import PRODUCTS, SPECS, envelope, product, records

P = "shop.public.products"


def current_rows(spark, rows):
    recs = records(spark, rows)
    live = merge.current(dec.valid_changes(recs, PRODUCTS), PRODUCTS)
    return {r["id"]: r.asDict() for r in live.collect()}


def reasons(spark, rows):
    recs = records(spark, rows)
    return {r["offset"]: r["reason"] for r in dec.rejects(recs, SPECS).collect()}


def test_tombstones_are_neither_deletes_nor_rejects(spark):
    rows = [(P, 0, 1, envelope("c", product(1, "bolt"))), (P, 0, 2, None)]
    assert reasons(spark, rows) == {}
    assert set(current_rows(spark, rows)) == {1}
    assert dec.drop_tombstones(records(spark, rows)).count() == 1


def test_unparseable_values_are_rejected(spark):
    # Deliberately broken values, made up for the test.
    bad = ["{oops", "", "null", "{}", '{"payload":"x"}', '{"payload":{"op":"u"', "[1,2]"]
    rows = [(P, 0, i, v) for i, v in enumerate(bad)]
    assert reasons(spark, rows) == {i: "parse" for i in range(len(bad))}


def test_ids_must_be_32_bit_json_integers(spark):
    rows = [
        (P, 0, 1, envelope("c", product("z", "bolt"))),
        (P, 0, 2, envelope("c", product(3000000000, "bolt"))),
        (P, 0, 3, envelope("c", product(1.5, "bolt"))),
        (P, 0, 4, envelope("c", product(None, "bolt"))),
        (P, 0, 5, envelope("c", product(-2147483648, "bolt"))),
    ]
    assert reasons(spark, rows) == {1: "id", 2: "id", 3: "id", 4: "id"}


def test_ops_images_and_required_fields(spark):
    rows = [
        (P, 0, 1, envelope("t", product(1, "bolt"))),
        (P, 0, 2, envelope("U", product(1, "bolt"))),
        (P, 0, 3, envelope(None, product(1, "bolt"))),
        (P, 0, 4, envelope("d", None, None)),
        (P, 0, 5, envelope("u", product(1, None))),
        (P, 0, 6, envelope("c", None)),
    ]
    assert reasons(spark, rows) == {1: "op", 2: "op", 3: "op", 4: "image", 5: "not_null", 6: "image"}


def test_unregistered_or_malformed_topics_are_rejected_and_others_load(spark):
    rows = [
        ("a.b", 0, 1, envelope("c", product(1, "bolt"))),
        ("shop.public.orders", 0, 2, envelope("c", {"id": 1})),
        (P, 0, 3, envelope("c", product(1, "bolt"))),
    ]
    assert reasons(spark, rows) == {1: "topic", 2: "topic"}
    assert set(current_rows(spark, rows)) == {1}


def test_extra_fields_ignored_and_missing_fields_clear_old_values(spark):
    rows = [
        (P, 0, 1, envelope("c", product(1, "bolt", "M6", 0.5, sku="X1"), ts_ms=1000)),
        (P, 0, 2, envelope("u", {"id": 1, "name": "bolt"}, ts_ms=2000, source={"db": "shop"})),
    ]
    row = current_rows(spark, rows)[1]
    assert (row["description"], row["weight"], row["op"]) == (None, None, "u")


def test_key_only_delete_removes_the_row_and_unknown_deletes_are_silent(spark):
    rows = [
        (P, 0, 1, envelope("c", product(1, "bolt"), ts_ms=1000)),
        (P, 0, 2, envelope("d", None, {"id": 1}, ts_ms=2000)),
        (P, 0, 3, envelope("d", None, {"id": 99}, ts_ms=2000)),
    ]
    assert current_rows(spark, rows) == {}


def test_ordering_null_ts_loses_ties_go_to_later_offset_and_deletes_stick(spark):
    rows = [
        (P, 0, 1, envelope("c", product(1, "a"), ts_ms=1000)),
        (P, 0, 2, envelope("u", product(1, "late"), ts_ms=None)),
        (P, 0, 3, envelope("c", product(2, "x"), ts_ms=5000)),
        (P, 0, 4, envelope("u", product(2, "y"), ts_ms=5000)),
        (P, 1, 5, envelope("c", product(3, "k"), ts_ms=1000)),
        (P, 1, 6, envelope("d", None, product(3, "k"), ts_ms=3000)),
        (P, 1, 7, envelope("u", product(3, "stale"), ts_ms=2000)),
    ]
    got = current_rows(spark, rows)
    assert got[1]["name"] == "a"
    assert got[2]["name"] == "y"
    assert 3 not in got


def test_repeated_rows_and_resent_records_change_nothing(spark):
    base = [(P, 0, 1, envelope("c", product(1, "a"), ts_ms=1000)), (P, 0, 2, envelope("u", product(1, "b"), ts_ms=2000))]
    noisy = base + [base[1], base[0], (P, 0, 9, base[1][3])]
    assert current_rows(spark, base) == {**current_rows(spark, noisy)}


def test_batched_upserts_equal_one_reduction(spark):
    rows = [(P, i % 2, i, envelope("u", product(i % 5, f"n{i % 3}"), ts_ms=(i * 7919) % 13)) for i in range(40)]
    rows += [(P, 0, 100 + k, envelope("d", None, {"id": k}, ts_ms=6)) for k in range(2)]
    recs = records(spark, rows)
    changes = dec.valid_changes(recs, PRODUCTS)
    whole = merge.live(merge.latest_state(changes, PRODUCTS))
    state = merge.latest_state(changes.where(F.col("offset") < 15), PRODUCTS)
    state = merge.upsert(state, changes.where((F.col("offset") >= 15) & (F.col("offset") < 30)), PRODUCTS)
    state = merge.upsert(state, changes.where(F.col("offset") >= 30), PRODUCTS)
    key = ["id", "name", "description", "weight", "op", "ts_ms"]
    assert sorted(merge.live(state).select(*key).collect()) == sorted(whole.select(*key).collect())


def test_one_pass_decode_agrees_with_per_table_decode(spark):
    from records import CUSTOMERS

    rows = [
        (P, 0, 1, envelope("c", product(1, "bolt", sku="x"))),
        (P, 0, 2, envelope("u", product(1, None))),
        (P, 0, 3, "{oops"),
        ("shop.public.customers", 0, 4, envelope("c", {"id": 9, "first_name": "Ana", "name": "stray"})),
        ("shop.public.customers", 0, 5, envelope("c", {"id": 9, "first_name": None})),
        ("shop.public.customers", 0, 6, envelope("d", None, {"id": 9})),
    ]
    recs = records(spark, rows)
    one = {(r["topic"], r["offset"]): (r["reason"], r["_key"]) for r in dec.decode_all(recs, SPECS).collect()}
    each = {}
    for spec in (PRODUCTS, CUSTOMERS):
        for r in dec.decode(recs, spec).collect():
            each[(r["topic"], r["offset"])] = (r["reason"], r[spec.key])
    assert one == each


def test_one_pass_decode_falls_back_when_field_types_differ():
    from changeflow.spec import TableSpec

    other = TableSpec(name="x", topic="a.b.x", key="id", partition_by="", fields=(("id", "bigint", False),))
    assert dec.union_row_schema({"products": PRODUCTS, "x": other}) is None
    assert dec.union_row_schema(SPECS) is not None


def test_rejects_of_all_topics_come_from_one_scan(spark, tmp_path):
    good = envelope("c", product(1, "a"))
    rows = [
        ("shop.public.products", 0, 1, good),
        ("shop.public.products", 0, 2, "{broken"),
        ("shop.public.products", 0, 3, None),
        ("shop.public.orders", 0, 4, good),
        ("products", 0, 5, "{broken"),
        ("products", 0, 5, "{broken"),  # delivered twice
        (None, 0, 6, good),
        ("products", 0, 7, None),
    ]
    records(spark, rows).write.parquet(f"{tmp_path}/records")
    found = dec.rejects(spark.read.parquet(f"{tmp_path}/records"), SPECS, keep_key=True)
    told = sorted(tuple(r) for r in found.select("offset", "reason", "raw", "record_key").collect())
    key = '{"id":0}'
    assert told == [(2, "parse", "{broken", key), (4, "topic", good, key), (5, "topic", "{broken", key), (6, "topic", good, key)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan parquet") == 1
