"""Jobs that keep stored tables right over time: new definitions, replays, log cleaning, erasure, summaries."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.envelope import POSITION, RECORD_SCHEMA
from changeflow.operators import decode as dec
from changeflow.operators import merge
from changeflow.plans import sql_common as q
from changeflow.plans.mirror import SNAPSHOT_START_MS
from changeflow.plans.streams import wide_rows
from changeflow.session import delete_folder, run_folder, unique_suffix, work_database
from changeflow.sources.feeds import table_stream
from changeflow.sources.parquet import change_records, load, table_specs
from changeflow.spec import TableSpec, load_specs
from changeflow.storage.layout import dir_value
from changeflow.storage.mirror import MirrorTable
from changeflow.storage.snapshots import SnapshotLoad
from changeflow.streaming.conversion import convert
from changeflow.streaming.ingest import BoundedIngest, CdcIngest, RedefinedIngest

HOUR_MS = 3_600_000
SOURCES = {"products": "product_source", "customers": "customer_source"}
# Commits that a snapshot's ranges are shared out to; each may rewrite the whole stored table.
LOAD_COMMITS = 4
MID_PERIOD = datetime(2026, 3, 15, tzinfo=timezone.utc)


def _ingest(spark: SparkSession, root: str, ingest_type: type, specs, label: str, names, places: bool = False, **options) -> CdcIngest:
    """Stream the whole log into tables of their own, under new names in the work database."""
    suffix = unique_suffix()
    own = {name: f"{name}_{suffix}" for name in names}
    ingest = ingest_type(spark, specs, run_folder(spark, label), database=work_database(spark), names=own, **options).open()
    ingest.run_until_caught_up(table_stream(spark, root, "cdc_records", RECORD_SCHEMA, places))
    return ingest


def backlog_catch_up(spark: SparkSession, root: str, rows_per_commit: int | None = None) -> DataFrame:
    """Work off the whole change log in commits of at most ``rows_per_commit`` records; what each commit took.

    By default a commit takes a tenth of the log.  The tables can be read after every commit.
    """
    specs, most = table_specs(spark, root), rows_per_commit or max(1, -(-change_records(spark, root).count() // 10))
    ingest = _ingest(spark, root, BoundedIngest, specs, "backlog", specs, places=True, mode="mor", rows_per_commit=most)
    return ingest.progress().drop("micro_batch")


def definition_change_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep the mirrored tables current while their definitions change in mid-stream.

    ``table_specs_next`` replaces definitions, and adds tables, from each one's ``valid_from`` on.
    """
    old, rows = table_specs(spark, root), load(spark, root, "table_specs_next")
    new, starts = load_specs(rows), {r.table_name: r.valid_from for r in rows.select("table_name", "valid_from").collect()}
    periods = [(None, old)]
    for start in sorted({starts[name] for name in new}):
        periods.append((start, periods[-1][1] | {name: spec for name, spec in new.items() if starts[name] == start}))
    return wide_rows(_ingest(spark, root, RedefinedIngest, periods, "redefined", old | new))


class LoadedIngest(CdcIngest):
    """An ingest of tables that are loaded from their source, so it leaves out the snapshot reads in the log."""

    def changes(self, batch: DataFrame, spec: TableSpec, batch_id: int) -> DataFrame:
        return super().changes(batch, spec, batch_id).where("op <> 'r'")


def resumable_snapshot(
    spark: SparkSession, root: str, snapshot_ms: int = SNAPSHOT_START_MS, width: int = 2000, cut: datetime = MID_PERIOD
) -> DataFrame:
    """Load the source tables in ranges of ``width`` ids between the changes before ``cut`` and those after it.

    Returns what became of the source rows of each range in the mirrored tables.
    """
    specs, records, suffix = table_specs(spark, root), change_records(spark, root), unique_suffix()
    own = {name: f"{name}_{suffix}" for name in specs}
    ingest = LoadedIngest(spark, specs, run_folder(spark, "snapshot"), database=work_database(spark), names=own).open()
    ingest.process(records.where(F.col("timestamp") < F.lit(cut)), 0)

    def load_source(name: str) -> SnapshotLoad:
        source = load(spark, root, SOURCES[name])
        first, last = source.agg(F.min(specs[name].key), F.max(specs[name].key)).first()
        ranges = 1 if first is None else last // width - first // width + 1
        started = SnapshotLoad(ingest.tables[name], source, snapshot_ms, width, per_commit=-(-ranges // LOAD_COMMITS)).open()
        for _ in started.run():
            pass
        return started

    with ThreadPoolExecutor(max_workers=len(SOURCES)) as pool:  # tables are independent
        loads = dict(zip(SOURCES, pool.map(load_source, SOURCES), strict=True))
    ingest.process(records.where(F.col("timestamp") >= F.lit(cut)), 1)
    parts = [x.outcome().select(F.lit(name).alias("table_name"), "range_no", "source_rows", "kept", "replaced", "deleted") for name, x in loads.items()]
    return reduce(DataFrame.unionByName, parts)


def definition_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Fill the mirrored tables by ``table_specs``, then convert them to ``table_specs_next``; all rows afterwards.

    Columns and records that the old definitions left out come from the change log.
    """
    old, new, suffix = table_specs(spark, root), load_specs(load(spark, root, "table_specs_next")), unique_suffix()
    own, records = {name: f"{name}_{suffix}" for name in old | new}, change_records(spark, root)
    ingest = CdcIngest(spark, old, run_folder(spark, "backfill"), database=work_database(spark), names=own).open()
    ingest.process(records, 0)
    return wide_rows(convert(ingest, new, records, own))


def rejects_replay(spark: SparkSession, root: str) -> DataFrame:
    """Apply quarantined records again once the table definitions are corrected; what became of each.

    A recovered record that is older than the stored row of its id never displaces it.
    """
    old, new = table_specs(spark, root), load_specs(load(spark, root, "table_specs_next"))
    never = datetime(9999, 1, 1, tzinfo=timezone.utc)  # the corrected definitions only lay out the tables
    ingest = _ingest(spark, root, RedefinedIngest, [(None, old), (never, old | new)], "replay", old | new)
    return ingest.replay_rejects(old | new)


def ingest_with_retention(spark: SparkSession, root: str, batch_ms: int = HOUR_MS, keep: int = 2) -> DataFrame:
    """Run the ingest with log cleaning after every commit; the change logs that remain."""
    specs = table_specs(spark, root)
    ingest = _ingest(spark, root, CdcIngest, specs, "retention", specs, mode="mor", batch_ms=batch_ms, keep_batches=keep)
    logs = [
        table.log().select(
            F.lit(name).alias("table_name"), "partition", "offset", "_batch_id", F.col(table.spec.key).alias("id"), "op", "ts_ms"
        )
        for name, table in ingest.tables.items()
    ]
    return reduce(DataFrame.unionByName, logs)


def erased(log: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """The log without the data of deleted records, and the identities erased.

    Of a record whose newest change is a delete only that change stays, with its key, op and ordering
    but no other field.  So older changes that still arrive cannot bring the record back.
    """
    gone = merge.latest(log, spec.identity, log.columns, spec.order_by).where("_is_deleted")
    kept = log.join(gone.select(*spec.identity), spec.identity, "left_anti")
    data = {f.name: F.lit(None).cast(f.dataType) for f in spec.row_schema if f.name not in (*spec.identity, spec.order_by)}
    return kept.unionByName(gone.withColumns(data).select(*log.columns)), gone.select(*spec.identity)


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Store the customers' change log and rejects, then erase what they hold on deleted customers.

    Rejected records go with the customer that their record key names.
    """
    spec, base = table_specs(spark, root)["customers"], run_folder(spark, "erasure")
    records = dec.table_records(change_records(spark, root), spec)
    valid = dec.valid_changes(records, spec).select(*POSITION, *spec.columns, "op", "ts_ms", "_is_deleted")
    dec.distinct_positions(valid).write.parquet(f"{base}/log")
    named = F.get_json_object(F.col("key").cast("string"), f"$.{spec.key}").try_cast("int").alias(spec.key)
    rejects = dec.rejects(records, {spec.name: spec}).join(records.select(*POSITION, named).distinct(), list(POSITION), "left")
    rejects.write.parquet(f"{base}/rejects")

    log, gone = erased(spark.read.schema(valid.schema).parquet(f"{base}/log"), spec)
    log.write.parquet(f"{base}/log-erased")
    held = spark.read.schema(rejects.schema).parquet(f"{base}/rejects")
    held.join(gone, spec.identity, "left_anti").write.parquet(f"{base}/rejects-erased")
    for folder in ("log", "rejects"):
        delete_folder(spark, f"{base}/{folder}")
    return spark.read.schema(log.schema).parquet(f"{base}/log-erased").select("partition", "offset", *spec.columns, "op", "ts_ms")


def customer_erasure_requests(
    spark: SparkSession, root: str, ids: tuple[int, ...] = (1, 2, 3, 4, 5), at: datetime = MID_PERIOD
) -> DataFrame:
    """Erase the customers ``ids`` at the moment ``at`` from all that is stored, while changes go on arriving.

    Returns the customers table at the end.  An erased customer is there again only if a change made after ``at`` says so.
    """
    specs, records = {"customers": table_specs(spark, root)["customers"]}, change_records(spark, root)
    names = {"customers": f"customers_{unique_suffix()}"}
    ingest = CdcIngest(spark, specs, run_folder(spark, "requests"), database=work_database(spark), names=names).open()
    ingest.process(records.where(F.col("timestamp") < F.lit(at)), 0)
    ingest.erase("customers", spark.createDataFrame([(i,) for i in ids], "id int"), at)
    ingest.process(records.where(F.col("timestamp") >= F.lit(at)), 1)
    return ingest.tables["customers"].current()


class ProductSummary:
    """A stored products table and its summary per name, both refreshed from new changes alone.

    Each refresh computes anew the names that a changed product had or has, from the stored table, and
    keeps the other rows of the summary.  Without new changes it writes nothing.
    """

    def __init__(self, table: MirrorTable, base: str):
        self.table, self.base, self.spark = table, base, table.spark

    def _live_names(self, ids: DataFrame) -> DataFrame:
        return merge.live(self.table.state_files()).join(ids, self.table.spec.identity, "left_semi").select("name")

    def refresh(self, changes: DataFrame, run: int) -> None:
        if changes.isEmpty():
            return
        read, base = self.spark.read, f"{self.base}/run={run}"
        changes.select(*self.table.spec.identity).distinct().write.mode("overwrite").parquet(f"{base}/ids")
        ids = read.parquet(f"{base}/ids")
        self._live_names(ids).distinct().write.mode("overwrite").parquet(f"{base}/names")
        self.table.apply(changes.withColumn("_batch_id", F.lit(run).cast("bigint")), run)
        names = read.parquet(f"{base}/names").union(self._live_names(ids)).distinct().persist()
        folders = names.select(dir_value("name").alias(self.table.part)).distinct().persist()
        folders.count()  # once its size is known, the scan below can be pruned with it
        rows = merge.live(self.table.in_partitions(self.table.state_files(), folders)).join(names, "name", "left_semi")
        summary = rows.groupBy("name").agg(
            F.count("*").alias("products"), F.count("weight").alias("weighed"),
            F.sum("weight").alias("total_weight"), F.max("ts_ms").alias("last_ts_ms"),
        )
        before = self.rows(run - 1)
        if before is not None:
            summary = before.join(names, "name", "left_anti").unionByName(summary)
        summary.write.mode("overwrite").parquet(f"{self.base}/summary/run={run}")
        names.unpersist()
        folders.unpersist()

    def rows(self, upto: int) -> DataFrame | None:
        """The summary after run ``upto``, or None if no run up to it had changes."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.base}/summary")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        runs = [int(s.getPath().getName().split("=")[1]) for s in fs.listStatus(path)] if fs.exists(path) else []
        last = max((r for r in runs if r <= upto), default=None)
        return None if last is None else self.spark.read.schema(SUMMARY).parquet(f"{self.base}/summary/run={last}")


SUMMARY = "name string, products bigint, weighed bigint, total_weight double, last_ts_ms bigint"


def product_summary_refresh(spark: SparkSession, root: str, cut: datetime = MID_PERIOD) -> DataFrame:
    """Products and weight per name, stored from the log before ``cut`` and then refreshed with the rest."""
    spec, base, name = table_specs(spark, root)["products"], run_folder(spark, "summary"), f"products_{unique_suffix()}"
    records, at = change_records(spark, root), F.col("timestamp")
    MirrorTable(spark, spec, base, name=name, database=work_database(spark)).create()
    for run, rows in enumerate((records.where(at < F.lit(cut)), records.where(at >= F.lit(cut)))):
        # Each run finds the stored tables by name and folder, as a separate process would.
        summary = ProductSummary(MirrorTable(spark, spec, base, name=name, database=work_database(spark)), f"{base}/by-name")
        summary.refresh(dec.valid_changes(rows, spec), run)
    stored = summary.rows(run)
    return spark.createDataFrame([], SUMMARY) if stored is None else stored


# ----- reference SQL (DuckDB) for the jobs above ---------------------------------------------

_HOURLY = f'CAST(floor(epoch_ms("timestamp") / {HOUR_MS}) AS BIGINT)'
_BY_NEWEST = 'ORDER BY ts_ms DESC NULLS LAST, "partition" DESC, "offset" DESC'


def _retained(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, "partition", "offset", b, id, op, ts_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY id, b <= h {_BY_NEWEST}) AS r FROM (
    SELECT *, {_HOURLY} AS b,
           (SELECT DISTINCT {_HOURLY} AS n FROM {table}_valid ORDER BY n DESC LIMIT 1 OFFSET 1) AS h FROM {table}_valid))
WHERE h IS NULL OR b > h OR r = 1"""


INGEST_WITH_RETENTION_SQL = (
    "WITH " + q.valid_cte("products") + ", " + q.valid_cte("customers") + _retained("products") + "\nUNION ALL" + _retained("customers")
)

ERASE_DELETED_CUSTOMERS_SQL = "WITH " + q.ranked_cte("customers") + """,
newest AS (SELECT id, op AS last_op FROM customers_ranked WHERE rn = 1)
SELECT "partition", "offset", id, CASE WHEN last_op <> 'd' THEN first_name END, CASE WHEN last_op <> 'd' THEN last_name END,
       CASE WHEN last_op <> 'd' THEN email END, op, ts_ms
FROM customers_ranked JOIN newest USING (id) WHERE last_op <> 'd' OR rn = 1"""

_ERASED_AT = "TIMESTAMPTZ '2026-03-15 00:00:00+00'"
CUSTOMER_ERASURE_REQUESTS_SQL = "WITH " + q.valid_cte("customers") + f""", counted AS (
  SELECT * FROM customers_valid
  WHERE id NOT BETWEEN 1 AND 5 OR ("timestamp" >= {_ERASED_AT} AND ts_ms > epoch_ms({_ERASED_AT}))
), """ + q.ranked_cte("customers", source="counted") + """
SELECT id, first_name, last_name, email, op, ts_ms FROM customers_ranked WHERE rn = 1 AND op <> 'd'"""

PRODUCT_SUMMARY_REFRESH_SQL = "WITH " + q.ranked_cte("products") + """
SELECT name, count(*), count(weight), sum(weight), max(ts_ms) FROM products_ranked WHERE rn = 1 AND op <> 'd' GROUP BY name"""


_NEXT_START = "TIMESTAMP '2026-03-15 00:00:00'"
_DEFINED = ("products", "customers", "products_next", "customers_next", "orders_next")
_ALL_DEFINED = "WITH " + ", ".join(q.valid_cte(name) for name in _DEFINED)
_ALL_FIELDS = ("name", "description", "weight", "sku", "first_name", "last_name", "email", "customer_id", "total")


def _defined_rows(name: str) -> str:
    own = [c for c, _, _ in q.TABLES[name][1]]
    fields = ", ".join(c if c in own else f"NULL AS {c}" for c in _ALL_FIELDS)
    period = f""""timestamp" {'>=' if name.endswith('_next') else '<'} {_NEXT_START}"""
    return f"""SELECT '{name.removesuffix('_next')}' AS table_name, CAST(id AS BIGINT) AS id, {fields}, op, ts_ms, "partition", "offset"
FROM {name}_valid WHERE {period}"""


DEFINITION_CHANGE_INGEST_SQL = _ALL_DEFINED + f"""
SELECT * EXCLUDE ("partition", "offset", r) FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, id {_BY_NEWEST}) AS r
  FROM ({" UNION ALL ".join(_defined_rows(name) for name in _DEFINED)})
) WHERE r = 1 AND op <> 'd'"""

_NEWLY_DEFINED = [_defined_rows(name).partition(" WHERE ")[0] for name in _DEFINED[2:]]
DEFINITION_BACKFILL_SQL = _ALL_DEFINED + f"""
SELECT * EXCLUDE ("partition", "offset", r) FROM (
  SELECT *, row_number() OVER (PARTITION BY table_name, id {_BY_NEWEST}) AS r FROM ({" UNION ALL ".join(_NEWLY_DEFINED)})
) WHERE r = 1 AND op <> 'd'"""

_PLACE = 'topic, "partition", "offset"'
REJECTS_REPLAY_SQL = _ALL_DEFINED + f""",
stored AS (
  SELECT {_PLACE}, CAST(id AS BIGINT) AS id, ts_ms FROM products_valid UNION ALL SELECT {_PLACE}, id, ts_ms FROM customers_valid
), rejects AS (
  SELECT DISTINCT {_PLACE} FROM cdc_records WHERE value IS NOT NULL EXCEPT SELECT {_PLACE} FROM stored
), replayed AS (
  SELECT * FROM rejects JOIN (
    {" UNION ALL ".join(f"SELECT {_PLACE}, CAST(id AS BIGINT) AS id, ts_ms FROM {name}_valid" for name in _DEFINED[2:])}
  ) USING ({_PLACE})
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY topic, id {_BY_NEWEST}) AS r FROM (FROM stored UNION ALL FROM replayed)
)
SELECT {_PLACE}, id, CASE WHEN r = 1 THEN 'applied' WHEN r > 1 THEN 'stale' ELSE 'invalid' END
FROM rejects LEFT JOIN ranked USING ({_PLACE})"""


def _loaded(table: str, source: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(floor(s.id / 2000) AS BIGINT), count(*), count(*) FILTER (w.op IS NULL),
       count(*) FILTER (w.op IN ('c', 'u')), count(*) FILTER (w.op = 'd')
FROM {source} s LEFT JOIN (
  SELECT id, op FROM {table}_valid WHERE op <> 'r' AND ts_ms >= {SNAPSHOT_START_MS}
  QUALIFY row_number() OVER (PARTITION BY id {_BY_NEWEST}) = 1) w USING (id) GROUP BY ALL"""


RESUMABLE_SNAPSHOT_SQL = (
    f"WITH {q.valid_cte('products')}, {q.valid_cte('customers')} " + " UNION ALL ".join(_loaded(*pair) for pair in SOURCES.items())
)
