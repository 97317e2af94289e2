"""Which values count as changes, how tables are ordered, and null keys.  All records are made up for the tests."""

from changeflow.operators import decode, merge
from changeflow.operators.sequence import neighbor
from changeflow.spec import TableSpec
from pyspark.sql import functions as F

FIELDS = (("id", "int", False), ("name", "string", False), ("description", "string", True), ("ver", "int", True))
SPEC = TableSpec("products", "shop.public.products", "id", "name", FIELDS, order_by="ver")


def _records(spark, values, topic="shop.public.products"):
    rows = [(topic, 0, i, v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary").withColumn("timestamp", F.current_timestamp())


def _change(row, ts=1):
    return '{"payload":{"before":null,"after":%s,"op":"u","ts_ms":%d}}' % (row, ts)


def test_only_a_single_object_is_a_change(spark):
    good = _change('{"id":1,"name":"a"}')
    values = [good, f"{good} junk", f"{good},{good}", f"[{good}]", "null", "", "{}", f"  {good}\n"]
    rows = decode.decode(_records(spark, values), SPEC).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None, *["parse"] * 6, None]
    both = decode.decode_all(_records(spark, values), {"products": SPEC}).orderBy("offset").collect()
    assert [r.reason for r in both] == [r.reason for r in rows]


def test_text_fields_hold_text_only(spark):
    values = [_change(f'{{"id":1,"name":"a","description":{d}}}') for d in ('"5"', "5", "{}", "true", "null", '"NaN"')]
    rows = decode.decode(_records(spark, [*values, _change('{"id":1,"name":5}')]), SPEC).orderBy("offset").collect()
    assert [r.description for r in rows[:6]] == ["5", None, None, None, None, "NaN"]
    assert rows[6].reason == "not_null"


def test_operations_and_numbers_are_typed(spark):
    spec = TableSpec("products", "shop.public.products", "id", "name", (*FIELDS[:2], ("weight", "double", True)), order_by="ts_ms")
    row = '{"id":1,"name":"a","weight":%s}'
    values = [_change(row % w) for w in ("1.5", "2", '"NaN"', '"Infinity"', '"1.5"')]
    values += [_change(row % "1").replace('"u"', op) for op in ("5", "null", "true")]
    rows = decode.decode(_records(spark, values), spec).orderBy("offset").collect()
    assert [r.weight for r in rows[:5]] == [1.5, 2.0, None, None, None]
    assert [(r.op, r.reason) for r in rows[5:]] == [(None, "op")] * 3


def test_topics_reach_their_table_by_their_third_part(spark):
    value = [_change('{"id":1,"name":"a"}')]
    for topic, found in (("eu.other.products", 1), ("products", 0), ("a.b.c.products", 0), ("a.b.xproducts", 0)):
        records = _records(spark, value, topic)
        assert decode.decode(records, SPEC).count() == found
        assert decode.rejects(records, {"products": SPEC}).count() == 1 - found


def test_a_table_keeps_the_greatest_value_of_its_order_column(spark):
    values = [_change('{"id":1,"name":"new","ver":9}', 1), _change('{"id":1,"name":"old","ver":3}', 2)]
    changes = decode.valid_changes(_records(spark, values), SPEC)
    assert merge.current(changes, SPEC).first()["name"] == "new"
    first, second = (changes.where(F.col("offset") == i) for i in (0, 1))
    assert merge.upsert(merge.latest_state(first, SPEC), second, SPEC).first()["name"] == "new"


def test_null_keys_have_neighbours_across_chunks(spark):
    rows = spark.createDataFrame([(None, i, f"p{i}") for i in range(4)], "k string, t long, page string")
    found = neighbor(rows, ["k"], ["t"], ["page"], F.col("t")).orderBy("t").collect()
    assert [r.prev_page for r in found] == [None, "p0", "p1", "p2"]
