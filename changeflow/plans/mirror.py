"""Jobs that answer "what does the mirrored table hold?" straight from the change log.

Each job takes a Spark session and the folder holding the Parquet tables, and returns a lazy
DataFrame.  Reference SQL for DuckDB sits next to the jobs whose result it states exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import decode as dec
from changeflow.operators import merge
from changeflow.operators.snapshot import encode_snapshot, snapshot_changes
from changeflow.plans import sql_common as q
from changeflow.sources.parquet import change_records, load, table_specs

# Default instants of the examples: mid-period cut-off, snapshot start (epoch milliseconds).
MID_PERIOD_MS = 1773532800000
SNAPSHOT_START_MS = 1772323200000
WEEK_MS = 7 * 24 * 3600 * 1000


def _valid(spark: SparkSession, root: str, table: str) -> tuple[DataFrame, object]:
    spec = table_specs(spark, root)[table]
    return dec.valid_changes(change_records(spark, root), spec), spec


def products_current(spark: SparkSession, root: str) -> DataFrame:
    """Current products: the winning change per id, without deleted products."""
    changes, spec = _valid(spark, root, "products")
    return merge.current(changes, spec)


def customers_current(spark: SparkSession, root: str) -> DataFrame:
    """Current customers: the winning change per id, without deleted customers."""
    changes, spec = _valid(spark, root, "customers")
    return merge.current(changes, spec)


PRODUCTS_CURRENT_SQL = "WITH " + q.ranked_cte("products") + """
SELECT id, name, description, weight, op, ts_ms FROM products_ranked WHERE rn = 1 AND op <> 'd'"""

CUSTOMERS_CURRENT_SQL = "WITH " + q.ranked_cte("customers") + """
SELECT id, first_name, last_name, email, op, ts_ms FROM customers_ranked WHERE rn = 1 AND op <> 'd'"""


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Winning product change per id, delete markers included."""
    changes, spec = _valid(spark, root, "products")
    return merge.latest_state(changes, spec).select(*spec.columns, "op", "ts_ms", "_is_deleted")


LATEST_PER_KEY_SQL = "WITH " + q.ranked_cte("products") + """
SELECT id, name, description, weight, op, ts_ms, _is_deleted FROM products_ranked WHERE rn = 1"""


def state_as_of_time(spark: SparkSession, root: str, as_of_ms: int = MID_PERIOD_MS) -> DataFrame:
    """Products as they stood at an instant: only changes with ``ts_ms`` at most the instant count."""
    changes, spec = _valid(spark, root, "products")
    return merge.current(changes.where(F.col("ts_ms") <= F.lit(as_of_ms)), spec)


STATE_AS_OF_TIME_SQL = "WITH " + q.valid_cte("products") + ", " + q.ranked_cte(
    "products", source=f"(SELECT * FROM products_valid WHERE ts_ms <= {MID_PERIOD_MS})"
) + """
SELECT id, name, description, weight, op, ts_ms FROM products_ranked WHERE rn = 1 AND op <> 'd'"""


def incremental_changes_since(spark: SparkSession, root: str, since_ms: int = MID_PERIOD_MS) -> DataFrame:
    """Products whose current winning change is newer than an instant, deletes included."""
    changes, spec = _valid(spark, root, "products")
    state = merge.latest_state(changes, spec)
    return state.where(F.col("ts_ms") > F.lit(since_ms)).select(*spec.columns, "op", "ts_ms", "_is_deleted")


INCREMENTAL_CHANGES_SINCE_SQL = "WITH " + q.ranked_cte("products") + f"""
SELECT id, name, description, weight, op, ts_ms, _is_deleted FROM products_ranked
WHERE rn = 1 AND ts_ms > {MID_PERIOD_MS}"""


def apply_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Records removed because their winning change is a delete, per mirrored table.

    ``had_full_image`` tells whether the delete carried the old row or only its key.  Only the
    text of delete changes is carried through the reduction.
    """
    records = change_records(spark, root)
    specs = table_specs(spark, root)
    combined = dec.decode_all(records, specs, keep_raw=True)
    if combined is not None:
        changes = combined.where(F.col("reason").isNull()).withColumn(
            "_raw_delete", F.when(F.col("_is_deleted"), F.col("str_data"))
        )
        winners = merge.latest(changes, ["table_name", "_key"], ["_is_deleted", "ts_ms", "_raw_delete"])
        before_keys = F.json_object_keys(F.get_json_object("_raw_delete", "$.payload.before"))
        key_name = None
        for spec in specs.values():
            is_spec = F.col("table_name") == F.lit(spec.name)
            key_name = F.when(is_spec, F.lit(spec.key)) if key_name is None else key_name.when(is_spec, F.lit(spec.key))
        full = F.coalesce(F.exists(before_keys, lambda k: k != key_name), F.lit(False))
        return winners.where("_is_deleted").select(
            "table_name", F.col("_key").alias("id"), "ts_ms", full.alias("had_full_image")
        )
    parts = []
    for spec in specs.values():
        changes = dec.decode(records, spec, keep_raw=True).where(F.col("reason").isNull())
        changes = changes.withColumn("_raw_delete", F.when(F.col("_is_deleted"), F.col("str_data")))
        state = merge.latest_state(changes, spec, extra=("_raw_delete",))
        before_keys = F.json_object_keys(F.get_json_object("_raw_delete", "$.payload.before"))
        parts.append(
            state.where("_is_deleted").select(
                F.lit(spec.name).alias("table_name"),
                F.col(spec.key).alias("id"),
                "ts_ms",
                F.coalesce(F.exists(before_keys, lambda k: k != F.lit(spec.key)), F.lit(False)).alias(
                    "had_full_image"
                ),
            )
        )
    return reduce(DataFrame.unionByName, parts)


APPLY_DELETES_SQL = "WITH " + q.ranked_cte("products") + ", " + q.ranked_cte("customers") + """
SELECT table_name, id, ts_ms,
       coalesce(len(list_filter(json_keys(json_extract(p, '$.before')), lambda k: k <> 'id')) > 0, false) AS had_full_image
FROM (SELECT * FROM products_ranked UNION ALL BY NAME SELECT * FROM customers_ranked)
WHERE rn = 1 AND op = 'd'"""


def partition_scoped_keys(spark: SparkSession, root: str) -> DataFrame:
    """Current products when keys are unique only within a name partition.

    A rename leaves the old row behind; a delete whose image has no name cannot be placed.
    """
    changes, spec = _valid(spark, root, "products")
    scoped = spec.__class__(**{**spec.__dict__, "key_scope": "partition"})
    changes = changes.where(F.col(spec.partition_by).isNotNull())
    return merge.current(changes, scoped)


PARTITION_SCOPED_KEYS_SQL = "WITH " + q.valid_cte("products") + ", " + q.ranked_cte(
    "products", source="(SELECT * FROM products_valid WHERE name IS NOT NULL)", partition_by="id, name"
) + """
SELECT id, name, description, weight, op, ts_ms FROM products_ranked WHERE rn = 1 AND op <> 'd'"""


def _live_keys(spark: SparkSession, root: str) -> tuple[DataFrame, dict] | None:
    """Winner per (table, key) over every registered table in one pass, with its partition value."""
    specs = table_specs(spark, root)
    combined = dec.decode_all(change_records(spark, root), specs)
    if combined is None:
        return None
    valid = combined.where(F.col("reason").isNull())
    winners = merge.latest(valid, ["table_name", "_key"], ["_is_deleted", "_partition_value"])
    return merge.live(winners), specs


def table_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Live rows of each mirrored table (tables with none give 0)."""
    one_pass = _live_keys(spark, root)
    if one_pass is not None:
        live, specs = one_pass
        counts = live.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
        # One row per registered table: a bounded side.
        names = spark.createDataFrame([(n,) for n in specs], "table_name string")
        return names.join(counts, "table_name", "left").select(
            "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
        )
    records = change_records(spark, root)
    parts = [
        merge.current(dec.valid_changes(records, spec), spec).agg(
            F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for spec in table_specs(spark, root).values()
    ]
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNT_SQL = "WITH " + q.ranked_cte("products") + ", " + q.ranked_cte("customers") + """
SELECT 'products' AS table_name, count(*) FILTER (WHERE rn = 1 AND op <> 'd') AS "rows" FROM products_ranked
UNION ALL
SELECT 'customers', count(*) FILTER (WHERE rn = 1 AND op <> 'd') FROM customers_ranked"""


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live rows per partition value of each mirrored table, to spot skewed partitions."""
    one_pass = _live_keys(spark, root)
    if one_pass is not None:
        live, _ = one_pass
        return live.groupBy("table_name", F.col("_partition_value").alias("partition_value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
    records = change_records(spark, root)
    parts = []
    for spec in table_specs(spark, root).values():
        live = merge.current(dec.valid_changes(records, spec), spec)
        parts.append(
            live.groupBy(F.col(spec.partition_by).cast("string").alias("partition_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(spec.name).alias("table_name"), "partition_value", "rows")
        )
    return reduce(DataFrame.unionByName, parts)


PARTITION_ROW_COUNTS_SQL = "WITH " + q.ranked_cte("products") + ", " + q.ranked_cte("customers") + """
SELECT 'products' AS table_name, name AS partition_value, count(*) AS "rows"
FROM products_ranked WHERE rn = 1 AND op <> 'd' GROUP BY name
UNION ALL
SELECT 'customers', first_name, count(*) FROM customers_ranked WHERE rn = 1 AND op <> 'd' GROUP BY first_name"""


def upsert_batch(spark: SparkSession, root: str, cutoff_ms: int = MID_PERIOD_MS) -> DataFrame:
    """Apply the changes delivered from a cut-off on to the state built from those before it."""
    changes, spec = _valid(spark, root, "products")
    cut = F.timestamp_millis(F.lit(cutoff_ms))
    state = merge.latest_state(changes.where(F.col("timestamp") < cut), spec)
    batch = changes.where(F.col("timestamp") >= cut)
    return merge.live(merge.upsert(state, batch, spec)).select(*spec.columns, "op", "ts_ms")


UPSERT_BATCH_SQL = PRODUCTS_CURRENT_SQL


def delete_marker_expiry(spark: SparkSession, root: str, bound_ms: int = WEEK_MS) -> DataFrame:
    """Stored state without delete markers older than a lateness bound before the newest change."""
    changes, spec = _valid(spark, root, "products")
    newest = changes.agg(F.max("ts_ms")).scalar()
    state = merge.latest_state(changes, spec)
    keep = ~F.col("_is_deleted") | (F.col("ts_ms") >= newest - F.lit(bound_ms))
    return state.where(keep).select(*spec.columns, "op", "ts_ms", "_is_deleted")


DELETE_MARKER_EXPIRY_SQL = "WITH " + q.ranked_cte("products") + f"""
SELECT id, name, description, weight, op, ts_ms, _is_deleted FROM products_ranked
WHERE rn = 1 AND (NOT _is_deleted OR ts_ms >= (SELECT max(ts_ms) FROM products_valid) - {WEEK_MS})"""


def initial_snapshot_merge(spark: SparkSession, root: str, snapshot_ms: int = SNAPSHOT_START_MS) -> DataFrame:
    """Seed products from the source table's snapshot, then apply the logged changes on top."""
    changes, spec = _valid(spark, root, "products")
    seed = snapshot_changes(load(spark, root, "product_source"), spec, snapshot_ms)
    return merge.current(seed.unionByName(changes, allowMissingColumns=True), spec)


INITIAL_SNAPSHOT_MERGE_SQL = "WITH " + q.valid_cte("products") + f""",
seeded AS (
  SELECT CAST(id AS INTEGER) AS id, name, description, weight, 'r' AS op, {SNAPSHOT_START_MS}::BIGINT AS ts_ms,
         -1 AS "partition", -1::BIGINT AS "offset" FROM product_source
  UNION ALL BY NAME
  SELECT id, name, description, weight, op, ts_ms, "partition", "offset" FROM products_valid
), """ + q.ranked_cte("products", source="seeded") + """
SELECT id, name, description, weight, op, ts_ms FROM products_ranked WHERE rn = 1 AND op <> 'd'"""


def reconcile_with_source(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the source products table and the snapshot reads in the log."""
    changes, spec = _valid(spark, root, "products")
    cols = [c for c in spec.columns if c != spec.key]
    feed = (
        changes.where(F.col("op") == F.lit("r"))
        .groupBy(spec.key)
        .agg(F.max_by(F.struct(*cols), F.struct("offset", "partition")).alias("f"))
        .select(F.col(spec.key).cast("bigint").alias("id"), F.lit(True).alias("_in_feed"), *[F.col("f").getField(c).alias(f"f_{c}") for c in cols])
    )
    source = load(spark, root, "product_source").select(
        "id", F.lit(True).alias("_in_source"), *[F.col(c).alias(f"s_{c}") for c in cols]
    )
    joined = source.join(feed, "id", "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"s_{c}").eqNullSafe(F.col(f"f_{c}")) for c in cols])
    status = (
        F.when(F.col("_in_feed").isNull(), F.lit("missing_in_feed"))
        .when(F.col("_in_source").isNull(), F.lit("missing_in_source"))
        .when(~same, F.lit("different"))
    )
    return joined.select("id", status.alias("status")).where(F.col("status").isNotNull())


RECONCILE_WITH_SOURCE_SQL = "WITH " + q.valid_cte("products") + """,
feed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) AS rn
                 FROM products_valid WHERE op = 'r') WHERE rn = 1
)
SELECT coalesce(s.id, f.id) AS id,
       CASE WHEN f.id IS NULL THEN 'missing_in_feed' WHEN s.id IS NULL THEN 'missing_in_source' ELSE 'different' END AS status
FROM product_source s FULL OUTER JOIN feed f ON s.id = f.id
WHERE f.id IS NULL OR s.id IS NULL OR s.name IS DISTINCT FROM f.name
   OR s.description IS DISTINCT FROM f.description OR s.weight IS DISTINCT FROM f.weight"""


def encode_changes(spark: SparkSession, root: str, snapshot_ms: int = SNAPSHOT_START_MS) -> DataFrame:
    """Publish the source tables' rows as snapshot-read envelopes on their tables' topics."""
    specs = table_specs(spark, root)
    sources = {"products": "product_source", "customers": "customer_source"}
    parts = [
        encode_snapshot(load(spark, root, src), specs[name], snapshot_ms)
        for name, src in sources.items()
        if name in specs
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "topic", F.col("id").cast("bigint").alias("id"), F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def snapshot_query(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Run SQL over the mirrored products table and return a repeatable first page of rows."""
    from changeflow.session import unique_suffix

    view = f"products_snapshot_{unique_suffix()}"
    products_current(spark, root).createOrReplaceTempView(view)
    return spark.sql(f"SELECT id, name, description, weight, op, ts_ms FROM {view} ORDER BY id LIMIT {int(n)}")


SNAPSHOT_QUERY_SQL = "WITH " + q.ranked_cte("products") + """
SELECT id, name, description, weight, op, ts_ms FROM products_ranked WHERE rn = 1 AND op <> 'd'
ORDER BY id LIMIT 20"""
