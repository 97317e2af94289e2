"""Click-event operators: cleaning and de-duplication, sessions, funnels, ranking and numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import clicks as fc
from changeflow.operators.sequence import neighbor, running_max_before
from changeflow.session import checkpoint_root

CLICK_FIELDS = ["event_id", "user_id", "event_type", "timestamp", "event_date", "session_id", "page_url", "country"]
SESSION_GAP_MS = 30 * 60 * 1000
# Chunk width that splits one visitor's click sequence into parallel pieces (see operators.sequence).
TIME_CHUNK_MS = 3_600_000


def typed(raw: DataFrame) -> DataFrame:
    """Raw clicks with the parsed instant, normalised type and country, and a reject reason."""
    ts = fc.parse_timestamp("timestamp")
    etype = fc.event_type("event_type")
    return raw.select(
        "event_id",
        "user_id",
        etype.alias("event_type"),
        ts.alias("ts"),
        fc.utc_date(ts).alias("event_date"),
        "session_id",
        "page_url",
        fc.country("country").alias("country"),
        "batch_id",
        fc.reject_reason(ts, etype).alias("reason"),
    )


CLEAN_COLUMNS = ["event_id", "user_id", "event_type", "ts", "event_date", "session_id", "page_url", "country", "batch_id"]


def dedupe_first(clean: DataFrame) -> DataFrame:
    """One row per event_id: the copy from the smallest batch.

    A grouped ``min_by`` runs as a partial aggregate before the shuffle, so re-sent copies are
    reduced in the map tasks.
    """
    others = [c for c in CLEAN_COLUMNS if c != "event_id"]
    order = F.struct("batch_id", "ts", "user_id", "event_type", "session_id", "page_url", "country")
    return (
        clean.groupBy("event_id")
        .agg(F.min_by(F.struct(*others), order).alias("_e"))
        .select("event_id", *[F.col("_e").getField(c).alias(c) for c in others])
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """Clean clicks: known user, well-formed UTC timestamp, known event type; one per event_id."""
    return dedupe_first(typed(raw).where(F.col("reason").isNull()).select(*CLEAN_COLUMNS))


def click_rejects(raw: DataFrame) -> DataFrame:
    """Raw clicks that fail the checks, as they came, with the reason."""
    reason = fc.reject_reason(fc.parse_timestamp("timestamp"), fc.event_type("event_type"))
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def with_page(df: DataFrame) -> DataFrame:
    return df.withColumn("page", fc.page("page_url"))


def funnel(clean: DataFrame) -> DataFrame:
    """Per day: viewers, carters, buyers and conversion (buyers / viewers).

    Users are first reduced to one row per (day, user), so a very active user adds one row per
    map task, not one per click, to the shuffle.
    """
    t = F.col("event_type")
    per_user = clean.groupBy("event_date", "user_id").agg(
        F.max((t == "page_view").cast("int")).alias("v"),
        F.max((t == "add_to_cart").cast("int")).alias("a"),
        F.max((t == "purchase").cast("int")).alias("p"),
    )
    day = per_user.groupBy("event_date").agg(
        F.sum("v").cast("bigint").alias("viewers"),
        F.sum("a").cast("bigint").alias("carters"),
        F.sum("p").cast("bigint").alias("buyers"),
    )
    return day.withColumn(
        "conversion", F.when(F.col("viewers") > 0, F.col("buyers") / F.col("viewers"))
    )


def sessions(clean: DataFrame, gap_ms: int = SESSION_GAP_MS, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Visits per user: a new visit starts at the first click and after any gap over ``gap_ms``.

    The previous click and the latest visit start are found with chunked sequence operators, so a
    crawler-like user with a large share of clicks is processed in parallel pieces.
    """
    d = with_page(clean).withColumn("_us", F.unix_micros("ts")).withColumn("_ms", F.floor(F.col("_us") / 1000))
    chunk = F.floor(F.col("_ms") / F.lit(chunk_ms)).cast("bigint")
    d = neighbor(d, ["user_id"], ["_us", "event_id"], ["_us"], chunk)
    starts = ~F.col("prev__exists") | ((F.col("_us") - F.col("prev__us")) > F.lit(gap_ms * 1000))
    d = d.withColumn("_start", F.when(starts, F.col("_us")))
    d = running_max_before(d, ["user_id"], ["_us", "event_id"], "_start", chunk, "_prior_start")
    d = d.withColumn("_session", F.greatest("_start", "_prior_start"))
    return d.groupBy("user_id", "_session").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("page").alias("pages"),
        F.max(F.col("event_type") == "purchase").alias("has_purchase"),
    ).drop("_session")


def page_transitions(clean: DataFrame, chunk_ms: int = TIME_CHUNK_MS) -> DataFrame:
    """Counts of moves from page to page within each (user, session id), in timestamp order."""
    d = with_page(clean).withColumn("_us", F.unix_micros("ts"))
    chunk = F.floor(F.col("_us") / F.lit(chunk_ms * 1000)).cast("bigint")
    d = neighbor(d, ["user_id", "session_id"], ["_us", "event_id"], ["page"], chunk)
    return (
        d.where("prev__exists")
        .groupBy(F.col("prev_page").alias("from_page"), F.col("page").alias("to_page"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def top_pages(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most visited pages per day, ties by page text (code point order)."""
    per_page = with_page(clean).groupBy("event_date", "page").agg(F.count(F.lit(1)).alias("events"))
    # One row per (day, page) reaches the window, so its groups are bounded by the distinct pages.
    w = Window.partitionBy("event_date").orderBy(F.desc("events"), F.col("page"))
    ranked = per_page.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select("event_date", "rank", "page", "events")


def late_clicks(raw: DataFrame, delay_ms: int = 10 * 60 * 1000) -> DataFrame:
    """Clicks whose timestamp is below the watermark of the batch they arrived in.

    The watermark of batch b is the greatest timestamp of earlier batches minus ``delay_ms``.
    The per-batch maxima are one row per batch, so the running maximum over them is small.
    """
    ts = fc.parse_timestamp("timestamp")
    rows = (
        raw.select("event_id", "batch_id", ts.alias("ts"))
        .where(F.col("ts").isNotNull())
        .groupBy("event_id", "batch_id")
        .agg(F.min("ts").alias("ts"))
    )
    per_batch = rows.groupBy("batch_id").agg(F.max("ts").alias("_max"))
    w = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch_id", (F.max("_max").over(w) - F.expr(f"INTERVAL {delay_ms // 1000} SECONDS")).alias("watermark")
    )
    late = rows.join(marks, "batch_id").where(F.col("ts") < F.col("watermark"))
    return late.select(
        "event_id",
        "batch_id",
        "ts",
        "watermark",
        ((F.unix_micros("watermark") - F.unix_micros("ts")) / F.lit(1e6)).alias("lateness_seconds"),
    )


def numbered(raw: DataFrame, batch_size: int, partitions: int | None = None) -> DataFrame:
    """All rows numbered from 0 in (timestamp text, event_id, batch_id) order, with a file number.

    The rows are range-partitioned and sorted; each partition's row index comes from
    ``monotonically_increasing_id`` and the partitions' starting numbers from a prefix sum over
    per-partition counts, one row per partition.  No task sees more than its range.
    """
    order = ["timestamp", "event_id", "batch_id"]
    partitions = partitions or int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = raw.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    )
    # Partition ids and row indexes must be read from one evaluation: save it reliably once.
    checkpoint_root(raw.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    # One row per Spark partition: a size bounded by the partition count.
    out = ranged.join(F.broadcast(starts), "_part")
    row = (F.col("_start") + F.col("_idx")).cast("bigint")
    return out.withColumn("row_number", row).withColumn(
        "file_number", F.floor(row / F.lit(batch_size)).cast("bigint")
    ).drop("_part", "_idx", "_start")
