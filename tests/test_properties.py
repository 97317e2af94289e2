"""Properties of the keyed merge on generated change sets (made up for the tests)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from changeflow.operators import decode as dec
from changeflow.operators import merge
from records import PRODUCTS, envelope, product, records

P = "shop.public.products"
COLS = ["id", "name", "description", "weight", "op", "ts_ms"]

change = st.tuples(
    st.integers(0, 4),  # key
    st.sampled_from(["c", "u", "d", "r"]),
    st.one_of(st.none(), st.integers(0, 6)),  # ts_ms, with ties and nulls
    st.sampled_from(["a", "b", "", "007"]),
    st.integers(0, 1),  # transport partition
)


def _rows(changes):
    out = []
    for offset, (key, op, ts, name, part) in enumerate(changes):
        if op == "d":
            out.append((P, part, offset, envelope("d", None, {"id": key}, ts_ms=ts)))
        else:
            out.append((P, part, offset, envelope(op, product(key, name, f"d{offset}", float(offset)), ts_ms=ts)))
    return out


def _live(df):
    return sorted(tuple(r) for r in merge.live(df).select(*COLS).collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(change, min_size=1, max_size=25), st.lists(st.integers(0, 3), min_size=1, max_size=25), st.randoms())
def test_any_batching_and_order_gives_the_same_table(spark, changes, cuts, rnd):
    recs = records(spark, _rows(changes))
    valid = dec.valid_changes(recs, PRODUCTS).withColumn("_b", F.col("offset") % (max(cuts) + 1))
    whole = merge.latest_state(valid, PRODUCTS)
    batches = sorted({int(r[0]) for r in valid.select("_b").distinct().collect()})
    rnd.shuffle(batches)
    state = None
    for b in batches:
        part = valid.where(F.col("_b") == b)
        state = merge.latest_state(part, PRODUCTS) if state is None else merge.upsert(state, part, PRODUCTS)
    if state is None:
        assert _live(whole) == []
        return
    assert _live(state) == _live(whole)
    # Replaying every batch again changes nothing.
    again = merge.upsert(state, valid, PRODUCTS)
    assert _live(again) == _live(whole)
