"""Jobs for those who build on the mirrored tables: publishing, interest in products, key checks, upkeep."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import clicks as fc
from changeflow.operators import decode as dec
from changeflow.operators.sequence import neighbor, running_max_before, running_sum, time_chunk
from changeflow.plans import sql_common as q
from changeflow.sources.parquet import change_records, load, table_specs
from changeflow.spec import TableSpec, load_specs

HOUR_MS = 3_600_000
#: The hourly batch of 2026-03-15T00:00:00Z.
COMPACTED_BATCH = 1773532800000 // HOUR_MS
ORDER = ["ts_ms", "partition", "offset"]


def key_scope_conflicts(spark: SparkSession, root: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Products that live under several names when keys are unique only within a name, and since when.

    A change starts or ends the life of its id under its name, or does neither.  The running sum of
    these steps is the number of names an id lives under.
    """
    valid = dec.valid_changes(change_records(spark, root), table_specs(spark, root)["products"])
    changes = valid.where("name IS NOT NULL").select("id", "name", "_is_deleted", *ORDER).distinct()
    chunk = time_chunk("ts_ms", chunk_ms)
    steps = neighbor(changes, ["id", "name"], ORDER, ["_is_deleted"], chunk)
    was_live = F.col("prev__exists") & ~F.col("prev__is_deleted")
    steps = steps.withColumn("step", (~F.col("_is_deleted")).cast("int") - was_live.cast("int")).where("step <> 0")
    living = running_sum(steps.select("id", "name", "step", *ORDER), ["id"], ORDER, "step", chunk, "living")
    second = F.when((F.col("step") == 1) & (F.col("living") == 2), F.struct(*ORDER))
    since = living.groupBy("id").agg(F.max(second).getField("ts_ms").alias("since_ts_ms"))
    live = steps.groupBy("id", "name").agg(F.sum("step").alias("live")).where("live = 1")
    names = live.groupBy("id").agg(F.array_sort(F.collect_list("name")).alias("names")).where(F.size("names") > 1)
    return names.join(since, "id").select("id", "names", "since_ts_ms")


KEY_SCOPE_CONFLICTS_SQL = "WITH " + q.valid_cte("products") + """,
steps AS (
  SELECT *, CAST(op <> 'd' AS INTEGER) - CAST(coalesce(lag(op) OVER w, 'd') <> 'd' AS INTEGER) AS step
  FROM products_valid WHERE name IS NOT NULL
  WINDOW w AS (PARTITION BY id, name ORDER BY ts_ms NULLS FIRST, "partition", "offset")
), living AS (
  SELECT *, row_number() OVER w AS n, sum(step) OVER w AS living FROM steps
  WINDOW w AS (PARTITION BY id ORDER BY ts_ms NULLS FIRST, "partition", "offset" ROWS UNBOUNDED PRECEDING)
), since AS (
  SELECT id, coalesce(max(n) FILTER (living <= 1), 0) + 1 AS n FROM living GROUP BY id
), names AS (
  SELECT id, list(name ORDER BY encode(name)) AS names
  FROM (SELECT id, name FROM steps GROUP BY id, name HAVING sum(step) = 1) GROUP BY id HAVING count(*) > 1
)
SELECT id, names, ts_ms FROM names JOIN since USING (id) JOIN living USING (id, n)"""


def product_page_interest(spark: SparkSession, root: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """Clicks and users of each product page per day, under the name the product had at the click.

    Versions and clicks of a product form one sequence in time, and each click takes the last version
    before it.  So a popular product needs no join of all its clicks with all its versions.
    """
    valid = dec.valid_changes(change_records(spark, root), table_specs(spark, root)["products"])
    version = F.struct(*ORDER, F.when(~F.col("_is_deleted"), F.col("name")).alias("name"))
    versions = valid.where("ts_ms IS NOT NULL").select("id", F.col("ts_ms").alias("at_ms"), version.alias("version"))
    ts = fc.parse_timestamp("timestamp")
    page = F.regexp_extract("page_url", r"\A/products\?id=([0-9]{1,9})\z", 1)
    clicks = load(spark, root, "click_events").where(F.col("user_id").isNotNull() & ts.isNotNull() & (page != ""))
    clicks = clicks.select(
        page.cast("int").alias("id"), F.unix_millis(ts).alias("at_ms"), fc.utc_date(ts).alias("event_date"), "event_id", "user_id"
    )
    both = versions.withColumn("is_click", F.lit(False)).unionByName(clicks.withColumn("is_click", F.lit(True)), allowMissingColumns=True)
    seen = running_max_before(both, ["id"], ["at_ms", "is_click"], "version", time_chunk("at_ms", chunk_ms), "last")
    return (
        seen.where("is_click")
        .groupBy("event_date", F.col("id").alias("product_id"), F.col("last.name").alias("name"))
        .agg(F.countDistinct("event_id").alias("clicks"), F.countDistinct("user_id").alias("users"))
    )


PRODUCT_PAGE_INTEREST_SQL = "WITH " + q.valid_cte("products") + r""",
versions AS (
  SELECT id, ts_ms, arg_max(CASE WHEN op = 'd' THEN [NULL] ELSE [name] END, ("partition", "offset"))[1] AS name
  FROM products_valid WHERE ts_ms IS NOT NULL GROUP BY id, ts_ms
), clicks AS (
  SELECT event_id, user_id, TRY_CAST("timestamp" AS TIMESTAMP) AS ts, CAST(page_url[14:] AS INTEGER) AS id
  FROM click_events
  WHERE user_id IS NOT NULL AND regexp_full_match(page_url, '/products\?id=[0-9]{1,9}')
    AND regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
    AND TRY_CAST("timestamp" AS TIMESTAMP) IS NOT NULL
)
SELECT CAST(ts AS DATE), c.id, name, count(DISTINCT event_id), count(DISTINCT user_id)
FROM clicks c ASOF LEFT JOIN versions v ON c.id = v.id AND epoch_ms(c.ts) >= v.ts_ms
GROUP BY ALL"""


def _published(records: DataFrame, spec: TableSpec, chunk_ms: int) -> DataFrame:
    image = F.struct(*spec.columns)
    changes = dec.valid_changes(records, spec).select("topic", *ORDER, F.col(spec.key).alias("_id"), "op", "_is_deleted", image.alias("image"))
    changes = neighbor(changes.distinct(), ["_id"], ORDER, ["image", "_is_deleted"], time_chunk("ts_ms", chunk_ms))
    before = F.when(F.col("prev__exists") & ~F.col("prev__is_deleted"), F.col("prev_image"))
    after = F.when(~F.col("_is_deleted"), F.col("image"))
    op = F.when(F.col("op").isin("d", "r"), F.col("op")).when(F.col("before").isNull(), "c").otherwise("u")
    records = changes.withColumns({"before": before, "after": after}).withColumn("op", op).where("op <> 'd' OR before IS NOT NULL")
    value = F.to_json(F.struct(F.struct("before", "after", "op", "ts_ms").alias("payload")), {"ignoreNullFields": "false"})
    copies = F.when(F.col("op") == "d", F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return records.select(
        "topic", "partition", "offset", F.explode(copies).alias("tombstone"), F.to_json(F.struct(F.col("_id").alias(spec.key))).alias("key"),
        "op", value.alias("value"),
    ).withColumns({c: F.when(~F.col("tombstone"), F.col(c)) for c in ("op", "value")})


def publish_live_changes(spark: SparkSession, root: str, chunk_ms: int = HOUR_MS) -> DataFrame:
    """The mirrored tables' row changes as envelopes for consumers, in the order they took effect.

    Each has the whole row before and after it, whatever the source sent.  A tombstone follows every
    delete, and deletes of rows that did not exist are left out.
    """
    records = change_records(spark, root)
    return reduce(DataFrame.unionByName, (_published(records, spec, chunk_ms) for spec in table_specs(spark, root).values()))


def compaction_backlog(spark: SparkSession, root: str, batch_ms: int = HOUR_MS, compacted: int = COMPACTED_BATCH) -> DataFrame:
    """How much change log of each merge-on-read table awaits compaction, and how old it is.

    Batches after ``compacted`` are pending.  ``pending_bytes`` is the size of their change values, and
    the age runs from the oldest pending change to the newest record of the log.
    """
    records, definitions = change_records(spark, root), load(spark, root, "table_specs_next").where("lower(table_type) = 'mor'")
    recent = records.where(F.col("timestamp") >= F.timestamp_millis(F.lit((compacted + 1) * batch_ms)))
    at = F.unix_millis("timestamp")
    tables = definitions.select("table_name")
    pending = [
        dec.decode(recent, spec, keep_raw=True).where("reason IS NULL").select("table_name", "topic", "partition", "offset", at.alias("at_ms"), F.octet_length("str_data").alias("size"))
        for spec in load_specs(definitions).values()
    ]
    if not pending:
        return tables.selectExpr("table_name", "0L AS pending_commits", "0L AS pending_bytes", "CAST(NULL AS BIGINT) AS oldest_pending_ms")
    found = reduce(DataFrame.unionByName, pending).distinct().groupBy("table_name").agg(
        F.countDistinct(F.floor(F.col("at_ms") / batch_ms)).alias("commits"), F.sum("size").alias("bytes"), F.min("at_ms").alias("oldest")
    )
    newest = records.agg(F.max(at)).scalar()
    return tables.join(found, "table_name", "left").select(
        "table_name", F.coalesce("commits", F.lit(0)).alias("pending_commits"), F.coalesce("bytes", F.lit(0)).alias("pending_bytes"),
        (newest - F.col("oldest")).alias("oldest_pending_ms"),
    )
