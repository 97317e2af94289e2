"""Monitoring jobs over the change log: volumes, transport health, skew and lateness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.envelope import parse_envelopes, payload_of
from changeflow.operators import decode as dec
from changeflow.operators.sequence import neighbor, offset_chunk, running_max_before, time_chunk
from changeflow.plans import sql_common as q
from changeflow.sources.parquet import change_records, table_specs

HOUR_MS = 3_600_000
# Chunk sizes that split one key's sequence into parallel pieces (see operators.sequence).
OFFSET_CHUNK = 1_000_000
TIME_CHUNK_MS = 60_000


def _valid_all(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Valid changes of every registered table, one row per position, narrow columns only.

    ``id`` is each table's record key.  The log is read once when the tables' schemas allow it.
    """
    records = change_records(spark, root)
    specs = table_specs(spark, root)
    combined = dec.decode_all(records, specs)
    if combined is not None:
        picked = [F.col("_key").alias("id") if c == "id" else F.col(c) for c in columns]
        return combined.where(F.col("reason").isNull()).select("table_name", *picked).distinct()
    parts = [
        dec.valid_changes(records, spec).select(
            "table_name", *[F.col(spec.key).alias("id") if c == "id" else F.col(c) for c in columns]
        )
        for spec in specs.values()
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def change_counts_by_topic_op(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records per topic and operation as sent; tombstones count as '<tombstone>'."""
    records = change_records(spark, root)
    no_fields = T.StructType([])
    op = payload_of(parse_envelopes(no_fields, dec.utf8_text("value")), no_fields).getField("op")
    op = F.when(F.col("value").isNull(), F.lit("<tombstone>")).otherwise(op)
    positions = records.select("topic", "partition", "offset", op.alias("op")).distinct()
    return positions.groupBy("topic", "op").agg(F.count(F.lit(1)).alias("records"))


CHANGE_COUNTS_BY_TOPIC_OP_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value IS NULL AS tomb,
                  CASE WHEN value IS NOT NULL THEN decode(value) END AS s FROM cdc_records),
o AS (SELECT topic, CASE WHEN tomb THEN '<tombstone>'
                         WHEN json_valid(s) AND json_type(s) = 'OBJECT' AND json_type(s, '$.payload') = 'OBJECT'
                              AND json_type(s, '$.payload.op') = 'VARCHAR' THEN json_extract_string(s, '$.payload.op') END AS op
      FROM r)
SELECT topic, op, count(*) AS records FROM o GROUP BY topic, op"""


def batch_progress_metrics(spark: SparkSession, root: str, batch_ms: int = HOUR_MS) -> DataFrame:
    """Per micro-batch: records arrived, tombstones, applied and rejected positions, greatest offset."""
    records = change_records(spark, root)
    specs = table_specs(spark, root)
    batch = F.floor(F.unix_millis("timestamp") / F.lit(batch_ms)).cast("bigint").alias("batch_id")
    pos = ["topic", "partition", "offset"]
    tombs = records.where(F.col("value").isNull()).select(batch, *pos, F.lit("tombstone").alias("status"))
    others = (
        dec.drop_tombstones(records)
        .where(dec.registered_table(specs).isNull())
        .select(batch, *pos, F.lit("rejected").alias("status"))
    )
    status = F.when(F.col("reason").isNull(), "applied").otherwise("rejected").alias("status")
    combined = dec.decode_all(records, specs)
    if combined is not None:
        decoded = [combined.select(batch, *pos, status)]
    else:
        decoded = [dec.decode(records, spec).select(batch, *pos, status) for spec in specs.values()]
    rows = reduce(DataFrame.unionByName, [tombs, others, *decoded])
    per_position = rows.groupBy("batch_id", *pos, "status").agg(F.count(F.lit(1)).alias("copies"))
    s = F.col("status")
    return per_position.groupBy("batch_id").agg(
        F.sum("copies").alias("input_rows"),
        F.coalesce(F.sum(F.when(s == "tombstone", F.col("copies"))), F.lit(0)).cast("bigint").alias("tombstones"),
        F.count(F.when(s == "applied", 1)).alias("applied"),
        F.count(F.when(s == "rejected", 1)).alias("rejected"),
        F.max("offset").alias("max_offset"),
    )


BATCH_PROGRESS_METRICS_SQL = "WITH " + q.decoded_cte("products") + ", " + q.decoded_cte("customers") + f""",
st AS (
  SELECT topic, "partition", "offset", CASE WHEN reason IS NULL THEN 'applied' ELSE 'rejected' END AS status FROM products_changes
  UNION ALL SELECT topic, "partition", "offset", CASE WHEN reason IS NULL THEN 'applied' ELSE 'rejected' END FROM customers_changes
),
r AS (SELECT CAST(floor(epoch_ms("timestamp") / {HOUR_MS}) AS BIGINT) AS batch_id, * FROM cdc_records),
j AS (
  SELECT r.batch_id, r.topic, r."partition", r."offset",
         CASE WHEN r.value IS NULL THEN 'tombstone' ELSE coalesce(st.status, 'rejected') END AS status
  FROM r LEFT JOIN st ON r.topic = st.topic AND r."partition" = st."partition" AND r."offset" = st."offset"
)
SELECT batch_id, count(*) AS input_rows, count(*) FILTER (WHERE status = 'tombstone') AS tombstones,
       count(DISTINCT (topic, "partition", "offset")) FILTER (WHERE status = 'applied') AS applied,
       count(DISTINCT (topic, "partition", "offset")) FILTER (WHERE status = 'rejected') AS rejected,
       max("offset") AS max_offset
FROM j GROUP BY batch_id"""


def hot_key_report(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The record keys with the most valid changes, which skew merges, with their share."""
    valid = _valid_all(spark, root, ["topic", "partition", "offset", "id"])
    per_key = valid.groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("changes"))
    total = valid.agg(F.count(F.lit(1))).scalar()
    ranked = per_key.orderBy(F.desc("changes"), "table_name", "id").limit(top)
    w = Window.orderBy(F.desc("changes"), "table_name", "id")
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "table_name",
        "id",
        "changes",
        (F.col("changes") / total).alias("share"),
    )


HOT_KEY_REPORT_SQL = "WITH " + q.valid_cte("products") + ", " + q.valid_cte("customers") + """,
v AS (SELECT table_name, id FROM products_valid UNION ALL SELECT table_name, id FROM customers_valid),
k AS (SELECT table_name, id, count(*) AS changes FROM v GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, table_name, id) AS INTEGER) AS rank, table_name, id, changes,
       changes / (SELECT count(*) FROM v) AS share
FROM k ORDER BY changes DESC, table_name, id LIMIT 10"""


def offset_gap_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing and repeated transport positions per topic partition (tombstones are positions)."""
    agg = change_records(spark, root).groupBy("topic", "partition").agg(
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.countDistinct("offset").alias("distinct_offsets"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "topic",
        "partition",
        "min_offset",
        "max_offset",
        "distinct_offsets",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
        (F.col("_rows") - F.col("distinct_offsets")).alias("repeated_rows"),
    )


OFFSET_GAP_CHECK_SQL = """
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows
FROM cdc_records GROUP BY topic, "partition\""""


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Transport positions stored in more than one row, as overlapping feed files produce."""
    return (
        change_records(spark, root)
        .groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies FROM cdc_records
GROUP BY topic, "partition", "offset" HAVING count(*) > 1"""


def resent_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records re-sent under new offsets with identical key and value bytes.

    Candidate groups are found first on a 64-bit hash of (topic, key, value), shuffling only the
    hash and the offset; only records of candidate groups then shuffle their bytes for the exact
    grouping, so a hash collision can never merge different records.
    """
    rows = dec.drop_tombstones(change_records(spark, root)).select(
        "topic", "key", "value", "offset", F.xxhash64("topic", "key", "value").alias("_h")
    )
    candidates = rows.groupBy("_h").agg(F.countDistinct("offset").alias("_n")).where(F.col("_n") > 1).select("_h")
    return (
        rows.join(candidates, "_h", "left_semi")
        .groupBy("topic", "key", "value")
        .agg(F.min("offset").alias("first_offset"), F.countDistinct("offset").alias("positions"))
        .where(F.col("positions") > 1)
        .select("topic", "first_offset", "positions")
    )


RESENT_CHANGES_SQL = """
SELECT topic, min("offset") AS first_offset, count(DISTINCT "offset") AS positions
FROM cdc_records WHERE value IS NOT NULL GROUP BY topic, key, value HAVING count(DISTINCT "offset") > 1"""


def late_change_settlement(spark: SparkSession, root: str, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Product changes that arrived after a newer change of the same id in the same partition."""
    spec = table_specs(spark, root)["products"]
    valid = dec.valid_changes(change_records(spark, root), spec).select("id", "partition", "offset", "ts_ms", "op")
    valid = valid.distinct()
    ranked = running_max_before(valid, ["id", "partition"], "offset", "ts_ms", offset_chunk("offset", chunk), "newer_ts_ms")
    late = F.col("newer_ts_ms").isNotNull() & (F.col("ts_ms").isNull() | (F.col("newer_ts_ms") > F.col("ts_ms")))
    return ranked.where(late).select("id", "partition", "offset", "ts_ms", "newer_ts_ms", "op")


LATE_CHANGE_SETTLEMENT_SQL = "WITH " + q.valid_cte("products") + """,
m AS (SELECT *, max(ts_ms) OVER (PARTITION BY id, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_ts_ms
      FROM products_valid)
SELECT id, "partition", "offset", ts_ms, newer_ts_ms, op FROM m
WHERE newer_ts_ms IS NOT NULL AND (ts_ms IS NULL OR newer_ts_ms > ts_ms)"""


def value_changes(spark: SparkSession, root: str, table: str, column: str, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Changes of one table whose ``column`` differs from the key's preceding change.

    Valid changes are ordered per key by ts_ms (null first), partition and offset; a non-delete
    change counts when the preceding change of its key is a non-delete with another value
    (compared byte for byte, null equal to null).
    """
    spec = table_specs(spark, root)[table]
    key = spec.key
    valid = dec.valid_changes(change_records(spark, root), spec)
    valid = valid.select(key, "partition", "offset", "ts_ms", "op", column).distinct()
    withprev = neighbor(valid, [key], ["ts_ms", "partition", "offset"], ["op", column], time_chunk("ts_ms", chunk_ms))
    changed = (
        (F.col("op") != "d")
        & F.col("prev__exists")
        & (F.col("prev_op") != "d")
        & ~F.col(f"prev_{column}").eqNullSafe(F.col(column))
    )
    return withprev.where(changed).select(
        F.col(key).alias("id"),
        "offset",
        F.col(f"prev_{column}").alias(f"old_{column}"),
        F.col(column).alias(f"new_{column}"),
        "ts_ms",
    )


def partition_moves(spark: SparkSession, root: str, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Product changes that moved a record to another name partition."""
    return value_changes(spark, root, "products", "name", chunk_ms)


def customer_email_changes(spark: SparkSession, root: str, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Customer changes that replaced the e-mail address, old and new text as sent."""
    return value_changes(spark, root, "customers", "email", chunk_ms)


CUSTOMER_EMAIL_CHANGES_SQL = "WITH " + q.valid_cte("customers") + """,
s AS (SELECT *, lag(op) OVER w AS prev_op, lag(email) OVER w AS prev_email
      FROM customers_valid WINDOW w AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, "partition", "offset"))
SELECT id, "offset", prev_email AS old_email, email AS new_email, ts_ms FROM s
WHERE op <> 'd' AND prev_op IS NOT NULL AND prev_op <> 'd' AND prev_email IS DISTINCT FROM email"""


PARTITION_MOVES_SQL = "WITH " + q.valid_cte("products") + """,
s AS (SELECT *, lag(op) OVER w AS prev_op, lag(name) OVER w AS prev_name
      FROM products_valid WINDOW w AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, "partition", "offset"))
SELECT id, "offset", prev_name AS old_name, name AS new_name, ts_ms FROM s
WHERE op <> 'd' AND prev_op IS NOT NULL AND prev_op <> 'd' AND prev_name IS DISTINCT FROM name"""


def history_scd2(spark: SparkSession, root: str, table: str, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Every version of a mirrored table's records with its validity interval (type-2 history).

    Valid changes are ordered per key by ts_ms (null first), partition and offset; records equal
    in key, op, ts_ms and image count once, as the lowest offset.  Each non-delete change opens a
    version that ends at the ts_ms of the key's next change.
    """
    spec = table_specs(spark, root)[table]
    valid = dec.valid_changes(change_records(spark, root), spec)
    key = spec.key
    cols = [c for c in spec.columns if c != key]
    once = valid.groupBy(key, "op", "ts_ms", *cols).agg(
        F.min_by(F.struct("partition", "offset"), F.struct("offset", "partition")).alias("_pos")
    )
    once = once.select(key, "op", "ts_ms", *cols, "_pos.partition", "_pos.offset")
    withnext = neighbor(
        once,
        [key],
        ["ts_ms", "partition", "offset"],
        ["ts_ms"],
        time_chunk("ts_ms", chunk_ms),
        direction="next",
        prefix="next_",
    )
    return withnext.where(F.col("op") != "d").select(
        key,
        "offset",
        *cols,
        F.col("ts_ms").alias("valid_from"),
        F.col("next_ts_ms").alias("valid_to"),
        (~F.col("next__exists")).alias("is_current"),
    )


def product_history_scd2(spark: SparkSession, root: str, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Every product version with its validity interval (a type-2 history table)."""
    return history_scd2(spark, root, "products", chunk_ms)


def customer_history_scd2(spark: SparkSession, root: str, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Every customer version with its validity interval, e.g. to see e-mail changes over time."""
    return history_scd2(spark, root, "customers", chunk_ms)


def _history_sql(table: str) -> str:
    cols = ", ".join(c for c, _, _ in q.TABLES[table][1] if c != "id")
    return "WITH " + q.valid_cte(table) + f""",
once AS (
  SELECT id, op, ts_ms, {cols}, arg_min("partition", "offset") AS "partition", min("offset") AS "offset"
  FROM {table}_valid GROUP BY id, op, ts_ms, {cols}
),
s AS (SELECT *, lead(ts_ms) OVER w AS valid_to, lead("offset") OVER w AS next_offset
      FROM once WINDOW w AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, "partition", "offset"))
SELECT id, "offset", {cols}, ts_ms AS valid_from, valid_to, next_offset IS NULL AS is_current
FROM s WHERE op <> 'd'"""


CUSTOMER_HISTORY_SCD2_SQL = _history_sql("customers")


PRODUCT_HISTORY_SCD2_SQL = "WITH " + q.valid_cte("products") + """,
once AS (
  SELECT id, op, ts_ms, name, description, weight, arg_min("partition", "offset") AS "partition", min("offset") AS "offset"
  FROM products_valid GROUP BY id, op, ts_ms, name, description, weight
),
s AS (SELECT *, lead(ts_ms) OVER w AS valid_to, lead("offset") OVER w AS next_offset
      FROM once WINDOW w AS (PARTITION BY id ORDER BY ts_ms ASC NULLS FIRST, "partition", "offset"))
SELECT id, "offset", name, description, weight, ts_ms AS valid_from, valid_to, next_offset IS NULL AS is_current
FROM s WHERE op <> 'd'"""


def change_volume_anomalies(spark: SparkSession, root: str, lookback: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Hours whose valid change count per table is far above the previous day's level."""
    valid = _valid_all(spark, root, ["topic", "partition", "offset", "ts_ms"]).where(F.col("ts_ms").isNotNull())
    hour = (F.floor(F.col("ts_ms") / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("bigint")
    counts = valid.groupBy("table_name", hour.alias("hour_ms")).agg(F.count(F.lit(1)).alias("changes"))
    # The hour grid per table spans first to last hour: its size follows the time span, not the data.
    span = counts.groupBy("table_name").agg(F.min("hour_ms").alias("lo"), F.max("hour_ms").alias("hi"))
    grid = span.select(
        "table_name", F.explode(F.sequence("lo", "hi", F.lit(HOUR_MS).cast("bigint"))).alias("hour_ms")
    )
    filled = grid.join(counts, ["table_name", "hour_ms"], "left").fillna(0, subset=["changes"])
    w = Window.partitionBy("table_name").orderBy("hour_ms").rowsBetween(-lookback, -1)
    stats = filled.select(
        "table_name",
        "hour_ms",
        "changes",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("changes").over(w).alias("mean"),
        F.stddev_pop("changes").over(w).alias("std"),
    )
    flagged = (F.col("_n") == lookback) & (F.col("changes") > F.col("mean") + F.lit(sigmas) * F.col("std"))
    return stats.where(flagged).select("table_name", "hour_ms", "changes", "mean", "std")


CHANGE_VOLUME_ANOMALIES_SQL = "WITH " + q.valid_cte("products") + ", " + q.valid_cte("customers") + f""",
v AS (SELECT table_name, CAST(floor(ts_ms / {HOUR_MS}) * {HOUR_MS} AS BIGINT) AS hour_ms FROM products_valid WHERE ts_ms IS NOT NULL
      UNION ALL SELECT table_name, CAST(floor(ts_ms / {HOUR_MS}) * {HOUR_MS} AS BIGINT) FROM customers_valid WHERE ts_ms IS NOT NULL),
c AS (SELECT table_name, hour_ms, count(*) AS changes FROM v GROUP BY ALL),
g AS (SELECT table_name, unnest(range(min(hour_ms), max(hour_ms) + 1, {HOUR_MS})) AS hour_ms FROM c GROUP BY table_name),
f AS (SELECT g.table_name, g.hour_ms, coalesce(c.changes, 0) AS changes FROM g LEFT JOIN c USING (table_name, hour_ms)),
s AS (SELECT *, count(*) OVER w AS n, avg(changes) OVER w AS mean, stddev_pop(changes) OVER w AS std
      FROM f WINDOW w AS (PARTITION BY table_name ORDER BY hour_ms ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT table_name, hour_ms, changes, mean, std FROM s WHERE n = 24 AND changes > mean + 3 * std"""


def approx_distinct_keys_per_topic(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct record ids per registered table, with a HyperLogLog++ sketch."""
    records = change_records(spark, root)
    parts = [
        dec.valid_changes(records, spec).agg(
            F.lit(spec.name).alias("table_name"),
            F.approx_count_distinct(spec.key, rsd).cast("double").alias("approx_keys"),
        )
        for spec in table_specs(spark, root).values()
    ]
    return reduce(DataFrame.unionByName, parts)


def approx_change_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated p50, p90 and p99 of delivery lag (log arrival minus change time) per table."""
    valid = _valid_all(spark, root, ["topic", "partition", "offset", "ts_ms", "timestamp"])
    lag = (F.unix_millis("timestamp") - F.col("ts_ms")) / F.lit(1000.0)
    q3 = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (
        valid.where(F.col("ts_ms").isNotNull())
        .groupBy("table_name")
        .agg(q3.alias("_q"))
        .select("table_name", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def undeclared_fields_report(spark: SparkSession, root: str) -> DataFrame:
    """Fields arriving in row images that the table definitions do not declare (silently dropped)."""
    records = change_records(spark, root)
    parts = []
    for spec in table_specs(spark, root).values():
        d = dec.decode(records, spec, keep_raw=True).where("parsed")
        keys = F.array_union(
            F.coalesce(F.json_object_keys(F.get_json_object("str_data", "$.payload.before")), F.array().cast("array<string>")),
            F.coalesce(F.json_object_keys(F.get_json_object("str_data", "$.payload.after")), F.array().cast("array<string>")),
        )
        declared = F.array(*[F.lit(c) for c in spec.columns])
        extra = F.array_except(keys, declared)
        parts.append(
            d.select("topic", "partition", "offset", F.explode(extra).alias("field"))
            .distinct()
            .groupBy(F.lit(spec.name).alias("table_name"), "field")
            .agg(F.count(F.lit(1)).alias("records"))
        )
    return reduce(DataFrame.unionByName, parts)


def _undeclared_sql(table: str) -> str:
    cols = ", ".join(f"'{c}'" for c, _, _ in q.TABLES[table][1])
    return f"""
SELECT '{table}' AS table_name, field, count(*) AS records FROM (
  SELECT DISTINCT "partition", "offset", field FROM (
    SELECT "partition", "offset", unnest(list_distinct(list_concat(
             CASE WHEN json_type(p, '$.before') = 'OBJECT' THEN json_keys(p, '$.before') ELSE [] END,
             CASE WHEN json_type(p, '$.after') = 'OBJECT' THEN json_keys(p, '$.after') ELSE [] END))) AS field
    FROM {table}_changes WHERE p IS NOT NULL)
  WHERE field NOT IN ({cols}))
GROUP BY field"""


UNDECLARED_FIELDS_REPORT_SQL = (
    "WITH " + q.decoded_cte("products") + ", " + q.decoded_cte("customers")
    + _undeclared_sql("products") + "\nUNION ALL" + _undeclared_sql("customers")
)


def reject_reasons_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rejected positions per topic, reason and UTC day of arrival, to watch the quarantine."""
    records = change_records(spark, root)
    rej = dec.rejects(records, table_specs(spark, root))
    utc_day = F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone()))
    day = records.select("topic", "partition", "offset", utc_day.alias("day")).distinct()
    return (
        rej.join(day, ["topic", "partition", "offset"])
        .groupBy("topic", "reason", "day")
        .agg(F.count(F.lit(1)).alias("records"))
    )


REJECT_REASONS_DAILY_SQL = "WITH " + q.decoded_cte("products") + ", " + q.decoded_cte("customers") + """,
r AS (
  SELECT topic, "partition", "offset", "timestamp", reason FROM products_changes WHERE reason IS NOT NULL
  UNION ALL SELECT topic, "partition", "offset", "timestamp", reason FROM customers_changes WHERE reason IS NOT NULL
  UNION ALL SELECT DISTINCT topic, "partition", "offset", "timestamp", 'topic' FROM cdc_records
  WHERE value IS NOT NULL AND topic NOT IN (SELECT topic FROM table_specs)
)
SELECT topic, reason, CAST("timestamp" AS DATE) AS day, count(*) AS records FROM r GROUP BY ALL"""


def late_changes_by_hour(spark: SparkSession, root: str, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Late changes per table and hour of arrival, with the largest lag behind the newer change.

    A valid change is late when an earlier offset of the same key and transport partition carries
    a greater ts_ms (null counts lowest); ``max_behind_ms`` is over late changes with a ts_ms.
    """
    records = change_records(spark, root)
    parts = []
    for spec in table_specs(spark, root).values():
        valid = dec.valid_changes(records, spec).select(
            F.col(spec.key).alias("id"), "partition", "offset", "ts_ms", "timestamp"
        ).distinct()
        marked = running_max_before(valid, ["id", "partition"], "offset", "ts_ms", offset_chunk("offset", chunk), "_newer")
        late = marked.where(F.col("_newer").isNotNull() & (F.col("ts_ms").isNull() | (F.col("_newer") > F.col("ts_ms"))))
        hour = (F.floor(F.unix_millis("timestamp") / F.lit(HOUR_MS)) * F.lit(HOUR_MS)).cast("bigint")
        parts.append(
            late.groupBy(F.lit(spec.name).alias("table_name"), hour.alias("hour_ms")).agg(
                F.count(F.lit(1)).alias("late_changes"), F.max(F.col("_newer") - F.col("ts_ms")).alias("max_behind_ms")
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _late_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(floor(epoch_ms("timestamp") / {HOUR_MS}) * {HOUR_MS} AS BIGINT) AS hour_ms,
       count(*) AS late_changes, max(newer - ts_ms) AS max_behind_ms
FROM (SELECT *, max(ts_ms) OVER (PARTITION BY id, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer
      FROM {table}_valid)
WHERE newer IS NOT NULL AND (ts_ms IS NULL OR newer > ts_ms)
GROUP BY ALL"""


LATE_CHANGES_BY_HOUR_SQL = (
    "WITH " + q.valid_cte("products") + ", " + q.valid_cte("customers")
    + _late_sql("products") + "\nUNION ALL" + _late_sql("customers")
)
