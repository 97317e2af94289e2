"""Click streams: clean ingest with de-duplication, and windowed counts under a watermark.

Clicks arrive in batches with ascending numbers.  Both jobs are ``foreachBatch`` streams whose writes
are keyed by the micro-batch id, so a restart replays at most one micro-batch and adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators import clicks as oc
from changeflow.sources.clicks import CLICK_SCHEMA
from changeflow.storage.layout import replace_partitions

RAW_SCHEMA = T.StructType([*CLICK_SCHEMA.fields, T.StructField("batch_id", T.IntegerType())])
WINDOW = "5 minutes"


CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("_commit", T.LongType()),
    ]
)
REJECT_SCHEMA = T.StructType(
    [*RAW_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("_commit", T.LongType())]
)
OUTPUT_COLUMNS = ["event_id", "user_id", "event_type", "ts", "event_date", "session_id", "page_url", "country", "batch_id"]


class ClickIngest:
    """Clean click table partitioned by event date; one row per event_id, the first to arrive.

    A micro-batch adds only events that earlier ones have not stored, in partitions of its own.  Rows
    that fail the checks are kept whole in the rejects table, with the reason.
    """

    def __init__(self, spark: SparkSession, base: str, database: str = "default", name: str = "clicks"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.clean_table = f"{database}.{name}__clean"
        self.rejects_table = f"{database}.{name}__rejects"
        self.checkpoint = f"{self.base}/_checkpoint"

    def open(self) -> "ClickIngest":
        for table, schema, parts, folder in (
            (self.clean_table, CLEAN_SCHEMA, ["event_date", "_commit"], "clean"),
            (self.rejects_table, REJECT_SCHEMA, ["_commit"], "rejects"),
        ):
            if not self.spark.catalog.tableExists(table):
                self.spark.createDataFrame([], schema).write.format("parquet").option(
                    "path", f"{self.base}/{folder}"
                ).partitionBy(*parts).saveAsTable(table)
        return self

    def process(self, batch: DataFrame, batch_id: int) -> None:
        commit = F.lit(batch_id).cast("bigint")
        replace_partitions(oc.click_rejects(batch).withColumn("_commit", commit), self.rejects_table)
        stored = self.spark.table(self.clean_table).where(F.col("_commit") < commit).select("event_id")
        fresh = oc.clean_events(batch).join(stored, "event_id", "left_anti").withColumn("_commit", commit)
        replace_partitions(fresh.hint("rebalance", "event_date"), self.clean_table)
        for t in (self.clean_table, self.rejects_table):
            self.spark.catalog.refreshTable(t)

    def run_until_caught_up(self, clicks: DataFrame) -> None:
        """Take all clicks that ``clicks``, a stream, has now."""
        _run(clicks, self.process, self.checkpoint)

    def clean(self) -> DataFrame:
        return self.spark.table(self.clean_table).select(*OUTPUT_COLUMNS)

    def rejects(self) -> DataFrame:
        return self.spark.table(self.rejects_table).drop("_commit")


def _run(stream: DataFrame, process, checkpoint: str) -> None:
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


class WindowedClickCounts:
    """Counts of clean clicks per five-minute event-time window and event type.

    The watermark of arrival batch ``b`` is the greatest timestamp of earlier batches minus ten
    minutes; rows older than it are dropped, and an event_id already counted is dropped.  A
    micro-batch may hold many arrival batches, and its last one may go on in the next.

    State per micro-batch ``N``: ``maxima/epoch=N`` has the greatest timestamp of each arrival batch so
    far, one short row each.  ``ids/epoch=N`` has the counted ids that a later copy could still repeat
    on time.  ``counts/epoch=N`` has the counts of newly accepted rows; the result sums them.
    """

    def __init__(self, spark: SparkSession, base: str, delay_ms: int = 10 * 60 * 1000):
        self.spark = spark
        self.base = base.rstrip("/")
        self.delay = F.expr(f"INTERVAL {delay_ms // 1000} SECONDS")
        self.checkpoint = f"{self.base}/_checkpoint"

    def _epochs(self) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.base}/ids")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        done = [s.getPath() for s in fs.listStatus(path)]
        return sorted(int(p.getName().split("=", 1)[1]) for p in done if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))

    def _saved(self, df: DataFrame, kind: str, epoch: int) -> DataFrame:
        path = f"{self.base}/{kind}/epoch={epoch}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def process(self, batch: DataFrame, epoch: int) -> None:
        read = self.spark.read
        prev = max((e for e in self._epochs() if e < epoch), default=None)
        rows = oc.typed(batch).where(F.col("reason").isNull()).select("event_id", "event_type", "ts", "batch_id")
        maxima = rows.groupBy("batch_id").agg(F.max("ts").alias("max_ts"))
        if prev is not None:
            known = maxima.unionByName(read.schema(maxima.schema).parquet(f"{self.base}/maxima/epoch={prev}"))
            maxima = known.groupBy("batch_id").agg(F.max("max_ts").alias("max_ts"))
        maxima = self._saved(maxima, "maxima", epoch)
        earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        marks = maxima.select("batch_id", (F.max("max_ts").over(earlier) - self.delay).alias("watermark"))
        on_time = rows.join(marks, "batch_id").where("watermark IS NULL OR ts >= watermark")
        first = on_time.groupBy("event_id").agg(F.min_by(F.struct("ts", "event_type"), F.struct("batch_id", "ts")).alias("_e"))
        accepted = first.select("event_id", "_e.ts", "_e.event_type")
        if prev is not None:
            seen = read.schema("event_id string, ts timestamp").parquet(f"{self.base}/ids/epoch={prev}")
            accepted = accepted.join(seen, "event_id", "left_anti")
        accepted = self._saved(accepted, "accepted", epoch)
        window = F.window("ts", WINDOW).start.alias("window_start")
        self._saved(accepted.groupBy(window, "event_type").agg(F.count("*").alias("events")), "counts", epoch)
        ids = accepted.select("event_id", "ts")
        if prev is not None:
            ids = ids.unionByName(seen)
        last = marks.agg(F.max("watermark")).first()[0]  # no later row may be older than this
        self._saved(ids if last is None else ids.where(F.col("ts") >= F.lit(last)), "ids", epoch)

    def run_until_caught_up(self, clicks: DataFrame) -> None:
        """Count all clicks that ``clicks``, a stream, has now."""
        _run(clicks, self.process, self.checkpoint)

    def result(self) -> DataFrame:
        epochs = self._epochs()
        if not epochs:
            return self.spark.createDataFrame([], "window_start timestamp, event_type string, events bigint")
        counts = self.spark.read.parquet(*[f"{self.base}/counts/epoch={e}" for e in epochs])
        return counts.groupBy("window_start", "event_type").agg(F.sum("events").cast("bigint").alias("events"))
