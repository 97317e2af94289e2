"""Clickstream jobs: time fields, clean events, daily counts, funnels, sessions, pages, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions import clicks as fc
from changeflow.operators import clicks as oc
from changeflow.operators import learn
from changeflow.session import run_folder
from changeflow.sources.clicks import read_jsonl_batches, write_jsonl_batches
from changeflow.sources.parquet import load


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "click_events")


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return oc.clean_events(_raw(spark, root))


# Clean clicks in DuckDB: the same rule, stated independently.
CLEAN_CTE = r"""typed AS (
  SELECT event_id, user_id,
         CASE WHEN lower(trim(event_type)) IN ('page_view', 'click', 'scroll', 'add_to_cart', 'purchase')
              THEN lower(trim(event_type)) END AS event_type,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS ts,
         session_id, page_url, upper(trim(country)) AS country, batch_id
  FROM click_events
), clean AS (
  SELECT * EXCLUDE (rn), CAST(ts AS DATE) AS event_date,
         CASE WHEN split_part(page_url, '?', 1) <> '/' AND suffix(split_part(page_url, '?', 1), '/')
              THEN left(split_part(page_url, '?', 1), length(split_part(page_url, '?', 1)) - 1)
              ELSE split_part(page_url, '?', 1) END AS page
  FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_id, ts, user_id, event_type NULLS FIRST,
                                     session_id, page_url, country NULLS FIRST) AS rn
        FROM typed WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL)
  WHERE rn = 1
)"""


def click_time_fields(spark: SparkSession, root: str) -> DataFrame:
    """Parsed instant, canonical ISO text and date text of every stored click row."""
    raw = _raw(spark, root)
    ts = fc.parse_timestamp("timestamp")
    derived = F.date_format(fc.utc_wall_clock(ts), "yyyy-MM-dd")
    return raw.select(
        "event_id",
        "batch_id",
        ts.alias("ts"),
        fc.iso_text(ts).alias("iso_ts"),
        derived.alias("derived_date"),
        (F.col("event_date") == derived).alias("date_matches"),
    )


CLICK_TIME_FIELDS_SQL = r"""
WITH t AS (SELECT event_id, batch_id, event_date,
                  CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                       THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS ts FROM click_events)
SELECT event_id, batch_id, ts, strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') AS iso_ts, strftime(ts, '%Y-%m-%d') AS derived_date,
       event_date = strftime(ts, '%Y-%m-%d') AS date_matches
FROM t"""


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Clean clicks and distinct users per day, event type and country."""
    return _clean(spark, root).groupBy("event_date", "event_type", "country").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users")
    )


DAILY_EVENT_COUNTS_SQL = "WITH " + CLEAN_CTE + """
SELECT event_date, event_type, country, count(*) AS events, count(DISTINCT user_id) AS users
FROM clean GROUP BY ALL"""


def click_funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily shopping funnel: users who viewed, added to cart and purchased."""
    return oc.funnel(_clean(spark, root)).select("event_date", "viewers", "carters", "buyers", "conversion")


CLICK_FUNNEL_DAILY_SQL = "WITH " + CLEAN_CTE + """
SELECT event_date, count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'add_to_cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       CASE WHEN count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') > 0
            THEN count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase')
                 / count(DISTINCT user_id) FILTER (WHERE event_type = 'page_view') END AS conversion
FROM clean GROUP BY event_date"""


def sessionize_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each user, split by 30 minutes without clicks."""
    return oc.sessions(_clean(spark, root)).select(
        "user_id", "session_start", "session_end", "events", "pages", "has_purchase"
    )


SESSIONIZE_CLICKS_SQL = "WITH " + CLEAN_CTE + """,
g AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS st FROM clean),
s AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(DISTINCT page) AS pages, bool_or(event_type = 'purchase') AS has_purchase
FROM s GROUP BY user_id, sid"""


def top_pages_daily(spark: SparkSession, root: str) -> DataFrame:
    """The three most visited pages per day."""
    return oc.top_pages(_clean(spark, root), 3)


TOP_PAGES_DAILY_SQL = "WITH " + CLEAN_CTE + """,
p AS (SELECT event_date, page, count(*) AS events FROM clean GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY events DESC, page) AS rank FROM p)
SELECT event_date, CAST(rank AS INTEGER) AS rank, page, events FROM r WHERE rank <= 3"""


def late_clicks_report(spark: SparkSession, root: str) -> DataFrame:
    """Clicks that arrived after the event-time watermark (ten minutes) had passed them."""
    return oc.late_clicks(_raw(spark, root))


LATE_CLICKS_REPORT_SQL = r"""
WITH t AS (SELECT event_id, batch_id, min(ts) AS ts FROM (
             SELECT event_id, batch_id,
                    CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                         THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS ts FROM click_events)
           WHERE ts IS NOT NULL GROUP BY ALL),
b AS (SELECT batch_id, max(ts) AS mx FROM t GROUP BY batch_id),
w AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark FROM b)
SELECT t.event_id, t.batch_id, t.ts, w.watermark, (epoch_us(w.watermark) - epoch_us(t.ts)) / 1e6 AS lateness_seconds
FROM t JOIN w USING (batch_id) WHERE t.ts < w.watermark"""


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How visitors move from page to page within their sessions."""
    return oc.page_transitions(_clean(spark, root))


PAGE_TRANSITIONS_SQL = "WITH " + CLEAN_CTE + """,
n AS (SELECT page, lead(page) OVER (PARTITION BY user_id, session_id ORDER BY ts, event_id) AS nxt FROM clean)
SELECT page AS from_page, nxt AS to_page, count(*) AS transitions FROM n WHERE nxt IS NOT NULL GROUP BY ALL"""


def approx_daily_active_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per day of clean clicks (HyperLogLog++)."""
    return _clean(spark, root).groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("dau")
    )


def user_click_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five behaviour segments of users by the mix of their click types (k-means fixed point)."""
    return learn.kmeans_segments(learn.type_shares(_clean(spark, root)), k)


def purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Each user's chance of purchasing the next day, from a model trained on observed purchases.

    Training rows are (user, day) pairs whose next day is observed (before the last day); each user
    is scored on their latest active day.
    """
    daily = learn.daily_user_features(_clean(spark, root)).persist()
    last_day = daily.agg(F.max("event_date")).scalar()
    model = learn.purchase_model(daily.where(F.col("event_date") < last_day))
    latest = daily.groupBy("user_id").agg(F.max("event_date").alias("event_date"))
    rows = daily.join(latest, ["user_id", "event_date"], "left_semi")
    scored = learn.score(model, rows)
    return scored.select("user_id", F.col("event_date").alias("as_of_date"), "p_purchase")


def click_jsonl_batches(spark: SparkSession, root: str, batch_size: int = 100) -> DataFrame:
    """Write clicks as numbered JSON-lines files of ``batch_size`` rows, and read them back."""
    folder = run_folder(spark, "click-batches")
    write_jsonl_batches(_raw(spark, root), folder, batch_size)
    return read_jsonl_batches(spark, folder)


CLICK_JSONL_BATCHES_SQL = """
SELECT (row_number() OVER (ORDER BY "timestamp", event_id, batch_id) - 1) // 100 AS file_number,
       event_id, user_id, event_type, "timestamp", event_date, session_id, page_url, country
FROM click_events"""
