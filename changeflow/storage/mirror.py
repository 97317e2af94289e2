"""A mirrored table made of ordinary catalog tables over Parquet, kept current by keyed merges.

For a table ``t`` registered under catalog name ``n`` and a base folder ``B``:

- ``n__log`` at ``B/t/log``: decoded valid changes, partitioned by the ``_commit`` that brought them and, unless
  ``log_by_batch`` is off, first by ``_batch_id``.  Every commit is written here first and replaces only what
  it wrote before, so a replayed batch never duplicates rows.  History and state read it from here.
- ``n__state`` at ``B/t/state``: the winning change per record identity, delete markers
  included, partitioned by the directory value of the partition column and bucketed on the key.
  Copy-on-write folds every batch into it; merge-on-read only on compaction.  Table properties
  name the last batch and the last commit folded in: a log folder is pending if it is of a later batch or
  came with a later commit.  So a batch may arrive in several commits, and folded folders are not read.
- ``n__history`` at ``B/t/history``: per batch and partition value, upserts, deletes and the
  ``ts_ms`` range, written with each commit so it survives log pruning.
- ``B/t/commits``: one JSON document per commit with inserts, updates and deletes per partition.
- ``n``: the view users query (live rows); for merge-on-read it merges state and pending log, and
  ``n_ro`` serves the state alone.

Only table names, batch ids and touched partition values are ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.envelope import POSITION, order_key
from changeflow.operators import merge
from changeflow.session import delete_folder, folder_exists, unique_suffix
from changeflow.spec import TableSpec
from changeflow.storage.layout import clear_partitions, dir_column, dir_value, finish_switch, replace_partitions, switch_table, write_tasks

LAST_FOLDED = "changeflow.last_folded_batch"
LAST_COMMIT = "changeflow.last_folded_commit"
GENERATION = "changeflow.generation"
# Log rows of one batch are dealt to files by spans of this many offsets.
OFFSETS_PER_FILE = 50_000


class MirrorTable:
    """One mirrored table: its change log, stored state, history, commit documents and views.

    ``mode`` is ``"cow"`` (fold every commit into the state) or ``"mor"`` (append to the log and
    compact once ``compact_batches`` commits and ``compact_bytes`` log bytes are pending).  With
    ``keep_batches`` every commit ends by pruning the log to what that many batches need.  Where commits span many
    batches, ``log_by_batch=False`` saves a log folder for each; it must stay the same for a table.

    A table converted to another definition (``storage.conversion``) has its backing tables and folder under the name
    of a ``generation``, which the view ``n`` tells.  One that is not ``published`` yet has a view of its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        spec: TableSpec,
        base: str,
        name: str | None = None,
        database: str = "default",
        mode: str | None = None,
        compact_batches: int = 5,
        compact_bytes: int = 1000,
        keep_batches: int | None = None,
        log_by_batch: bool = True,
        generation: str | None = None,
        published: bool = True,
    ):
        mode = mode or spec.mode
        if mode not in ("cow", "mor"):
            raise ValueError(f"unknown table mode {mode!r}")
        self.spark = spark
        self.spec = spec
        self.mode = mode
        self.name = name or spec.name
        self.db = database
        self.published = published
        self.generation = self._present_generation() if generation is None else generation
        self.stored = f"{self.name}__{self.generation}" if self.generation else self.name
        self.base = base.rstrip("/")
        self.root = f"{self.base}/{spec.name}" + (f"-{self.generation}" if self.generation else "")
        self.compact_batches = compact_batches
        self.compact_bytes = compact_bytes
        self.keep_batches = keep_batches
        self.log_parts = ["_batch_id", "_commit"] if log_by_batch else ["_commit"]
        self._made: str | None = None  # the current state folder, if this object wrote it
        self._made_log: str | None = None
        self.made_here = False  # whether this object made the folder of the table
        self.part = dir_column(spec.partition_by) if spec.partition_by else None

    # ----- names and schemas -----------------------------------------------------------------
    def _present_generation(self) -> str:
        if not self.spark.catalog.tableExists(f"{self.db}.{self.name}"):
            return ""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.db}.{self.name}").collect()
        return next((r["value"] for r in rows if r["key"] == GENERATION), "")

    @property
    def view(self) -> str:
        return f"{self.db}.{self.name if self.published else self.stored}"

    @property
    def ro_view(self) -> str:
        return f"{self.view}_ro"

    @property
    def state_table(self) -> str:
        return f"{self.db}.{self.stored}__state"

    @property
    def log_table(self) -> str:
        return f"{self.db}.{self.stored}__log"

    @property
    def history_table(self) -> str:
        return f"{self.db}.{self.stored}__history"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/commits"

    def _image_fields(self) -> list[T.StructField]:
        return list(self.spec.row_schema.fields)

    def log_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("partition", T.IntegerType()),
                T.StructField("offset", T.LongType()),
                *self._image_fields(),
                T.StructField("op", T.StringType()),
                T.StructField("ts_ms", T.LongType()),
                T.StructField("_is_deleted", T.BooleanType()),
                T.StructField("_batch_id", T.LongType()),
                T.StructField("_commit", T.LongType()),
            ]
        )

    def state_schema(self) -> T.StructType:
        fields = [
            *self._image_fields(),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField("_is_deleted", T.BooleanType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("_batch_id", T.LongType()),
        ]
        if self.part:
            fields.append(T.StructField(self.part, T.StringType()))
        return T.StructType(fields)

    @staticmethod
    def history_schema() -> T.StructType:
        return T.StructType(
            [
                T.StructField("partition_value", T.StringType()),
                T.StructField("upserts", T.LongType()),
                T.StructField("deletes", T.LongType()),
                T.StructField("min_ts_ms", T.LongType()),
                T.StructField("max_ts_ms", T.LongType()),
                T.StructField("_batch_id", T.LongType()),
                T.StructField("_commit", T.LongType()),
            ]
        )

    # ----- creation and catalog --------------------------------------------------------------
    def create(self, replace: bool = True) -> "MirrorTable":
        """Create the log, state and history tables (empty) and the views.

        With ``replace`` an existing table of the same name is dropped from the catalog first; its
        files stay where they are.
        """
        if replace:
            self.drop_from_catalog()
        self.made_here = not folder_exists(self.spark, self.root)
        empty = self.spark.createDataFrame([], self.state_schema())
        writer = empty.write.format("parquet").option("path", f"{self.root}/state")
        if self.part:
            writer = writer.partitionBy(self.part)
        writer.bucketBy(self.spec.buckets, self.spec.key).saveAsTable(self.state_table)
        self._set_last_folded(None, None)
        self.spark.createDataFrame([], self.log_schema()).write.format("parquet").option(
            "path", f"{self.root}/log"
        ).partitionBy(*self.log_parts).saveAsTable(self.log_table)
        self.spark.createDataFrame([], self.history_schema()).write.format("parquet").option(
            "path", f"{self.root}/history"
        ).partitionBy("_commit").saveAsTable(self.history_table)
        self._made, self._made_log = f"{self.root}/state", f"{self.root}/log"
        self.register_views()
        return self

    def drop_from_catalog(self) -> None:
        """Drop the views and backing tables from the catalog; data files stay."""
        for v in (self.view, self.ro_view):
            self.spark.sql(f"DROP VIEW IF EXISTS {v}")
        for t in (self.state_table, self.log_table, self.history_table):
            self.spark.sql(f"DROP TABLE IF EXISTS {t}")

    def _set_last_folded(self, batch: int | None, commit: int | None, table: str | None = None) -> None:
        b, c = ("" if x is None else str(int(x)) for x in (batch, commit))
        self.spark.sql(f"ALTER TABLE {table or self.state_table} SET TBLPROPERTIES ('{LAST_FOLDED}' = '{b}', '{LAST_COMMIT}' = '{c}')")

    def folded(self) -> tuple[int | None, int | None]:
        """The last batch and the last commit folded into the state, or None."""
        props = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.state_table}").collect()}
        return tuple(int(props[k]) if props.get(k) else None for k in (LAST_FOLDED, LAST_COMMIT))

    def last_folded(self) -> int | None:
        return self.folded()[0]

    def _pending_filter(self) -> str:
        batch, commit = self.folded()
        return "true" if batch is None else f"(_commit > {commit} OR _batch_id > {batch})"

    def log_folders(self) -> DataFrame:
        """Every ``_batch_id`` and ``_commit`` in the log; if both name folders, the catalog lists them and no file is opened."""
        if len(self.log_parts) == 1:
            return self.log().select("_batch_id", "_commit").distinct()
        parts = self.spark.sql(f"SHOW PARTITIONS {self.log_table}")
        return parts.select(*[F.regexp_extract("partition", f"{c}=(-?[0-9]+)", 1).cast("bigint").alias(c) for c in ("_batch_id", "_commit")])

    def _merged_sql(self, sources: str) -> str:
        cols = [*self.spec.columns, "op", "ts_ms", "_is_deleted"]
        keys, order = ", ".join(f"`{k}`" for k in self.spec.identity), self.spec.order_by
        carry = ", ".join(f"`{c}`" for c in cols if c not in self.spec.identity)
        picked = ", ".join(f"_w.`{c}` AS `{c}`" for c in cols if c not in self.spec.identity)
        out = ", ".join(f"`{c}`" for c in [*self.spec.columns, "op", "ts_ms"])
        return f"""SELECT {out} FROM (
  SELECT {keys}, {picked} FROM (
    SELECT {keys}, max_by(struct({carry}), struct(`{order}` IS NOT NULL, `{order}`, `partition`, `offset`)) AS _w
    FROM ({sources}) GROUP BY {keys}))
WHERE NOT _is_deleted"""

    def register_views(self) -> None:
        """(Re)create the user-facing views; merge-on-read views name the pending batches."""
        cols = [*self.spec.columns, "op", "ts_ms"]
        sel = ", ".join(f"`{c}`" for c in cols)
        told = f"TBLPROPERTIES ('{GENERATION}' = '{self.generation}')"
        state_live = f"SELECT {sel} FROM {self.state_table} WHERE NOT _is_deleted"
        if self.mode == "cow":
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} {told} AS {state_live}")
            return
        both = ", ".join(f"`{c}`" for c in [*self.spec.columns, "op", "ts_ms", "_is_deleted", "partition", "offset"])
        sources = (
            f"SELECT {both} FROM {self.state_table} UNION ALL "
            f"SELECT {both} FROM {self.log_table} WHERE {self._pending_filter()}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view} {told} AS {self._merged_sql(sources)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.ro_view} AS {state_live}")

    def refresh(self) -> None:
        for t in (self.state_table, self.log_table):
            finish_switch(self.spark, t)
        for t in (self.state_table, self.log_table, self.history_table):
            self.spark.catalog.refreshTable(t)
        self.register_views()

    # ----- reads -----------------------------------------------------------------------------
    def state(self) -> DataFrame:
        return self.spark.table(self.state_table)

    def location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")

    def state_files(self) -> DataFrame:
        """The state read from its folder: splits files freely instead of one task per bucket.

        Merges read the state this way; a bucketed scan of the catalog table would run as many
        tasks as there are buckets, whatever the table's size.
        """
        return self.spark.read.schema(self.state_schema()).parquet(self.location(self.state_table))

    def log(self) -> DataFrame:
        return self.spark.table(self.log_table)

    def current(self) -> DataFrame:
        return self.spark.table(self.view)

    def read_optimized(self) -> DataFrame:
        return merge.live(self.state()).select(*self.spec.columns, "op", "ts_ms")

    def pending(self) -> DataFrame:
        return self.log().where(self._pending_filter())

    # ----- writes ----------------------------------------------------------------------------
    @staticmethod
    def _by_batch(rows: DataFrame) -> DataFrame:
        """Log rows dealt so that each batch gets few files, and a large batch several tasks."""
        span = F.floor(F.col("offset") / OFFSETS_PER_FILE)
        return rows.withColumn("_span", span).repartition(write_tasks(rows.sparkSession), "_batch_id", "_span")

    def append_log(self, changes: DataFrame, commit_id: int) -> None:
        """Write a commit's changes (with ``_batch_id``) to the log, replacing what it wrote before.

        Copies of one delivered record share a position; they are written once.  They meet in the
        task that writes their batch, so the rows are shuffled once for both.
        """
        rows = self._by_batch(changes).dropDuplicates(["_batch_id", "_span", *POSITION])
        rows = rows.withColumn("_commit", F.lit(commit_id).cast("bigint"))
        replace_partitions(rows.select(*[f.name for f in self.log_schema().fields]), self.log_table)
        self.spark.catalog.refreshTable(self.log_table)

    def write_history(self, changes: DataFrame, commit_id: int) -> None:
        """Per batch and partition value: upserts, deletes and the ts_ms range of the logged changes."""
        spec = self.spec
        pv = F.col(spec.partition_by).cast("string") if spec.partition_by else F.lit(None).cast("string")
        hist = changes.groupBy("_batch_id", pv.alias("partition_value")).agg(
            F.count(F.when(~F.col("_is_deleted"), 1)).alias("upserts"),
            F.count(F.when(F.col("_is_deleted"), 1)).alias("deletes"),
            F.min("ts_ms").alias("min_ts_ms"),
            F.max("ts_ms").alias("max_ts_ms"),
        )
        replace_partitions(hist.withColumn("_commit", F.lit(commit_id).cast("bigint")), self.history_table)
        self.spark.catalog.refreshTable(self.history_table)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Rows grouped so that each (partition, bucket) is written by one task, as one file."""
        bucket = F.pmod(F.hash(F.col(self.spec.key)), F.lit(self.spec.buckets))
        cols = [F.col(self.part), bucket] if self.part else [bucket]
        return df.repartition(write_tasks(self.spark), *cols)

    def in_partitions(self, state: DataFrame, touched: DataFrame) -> DataFrame:
        """Stored rows of the ``touched`` partitions; only their folders are read.

        Directory values are never null, so the filter keeps them all.  It tells Spark that the join is
        selective, which makes it prune the scan by the partitions found at run time.
        """
        return state.join(touched.where(F.col(self.part) >= ""), self.part, "left_semi")

    def fold(self, changes: DataFrame, commit_id: int) -> None:
        """Merge changes into the stored state, rewriting only the partitions they touch.

        Touched partitions are those of the changes that win plus those holding their keys now; a
        partition left without rows (all its keys moved away) is cleared.  Untouched partitions keep
        their files.  A table without partitions is written anew as a whole.  Whole rows are read once, as they are
        written again; which changes win is found from the keys and positions of the stored rows.
        """
        spec, part = self.spec, self.part
        ident = spec.identity
        state_cols = [f.name for f in self.state_schema().fields]
        batch = merge.latest_state(changes, spec, extra=("_batch_id",))
        if part:
            batch = batch.withColumn(part, dir_value(spec.partition_by))
        state = self.state_files()
        # What is cached is proportional to the commit, not to the table.
        batch = batch.persist()
        cached, emptied = [batch], []
        try:
            won = self._winning(batch, state).persist()
            cached.append(won)
            self._commit_document(won, commit_id)
            kept = state
            if part:
                came = won.select(part, F.lit(1).alias("_came"), F.lit(0).alias("_left"))
                left = won.select(F.explode("_homes").alias(part), F.lit(0).alias("_came"), F.lit(1).alias("_left"))
                touched = came.unionByName(left).groupBy(part).agg(F.sum("_came").alias("_came"), F.sum("_left").alias("_left")).persist()
                cached.append(touched)
                # Only a partition that loses rows and gets none can end up empty.  Counting those also tells the
                # size of ``touched``, with which the scans below can be pruned.
                losing = touched.where("_came = 0")
                if losing.count():
                    held = self.in_partitions(state, losing).groupBy(part).agg(F.count("*").alias("_held"))
                    emptied = [r[0] for r in losing.join(held, part).where("_held = _left").select(part).collect()]
                kept = self.in_partitions(state, touched)
            rows = kept.join(won.select(*ident), ident, "left_anti").select(*state_cols).unionByName(won.select(*state_cols))
            if part:
                replace_partitions(self._clustered(rows), self.state_table)
            else:
                self._switch_state(rows)
        finally:
            for df in cached:
                df.unpersist()
        if part:
            clear_partitions(self.spark, self.state_table, [{part: value} for value in emptied])
        self.spark.catalog.refreshTable(self.state_table)

    def _winning(self, batch: DataFrame, state: DataFrame) -> DataFrame:
        """The rows of a commit that win over the stored row of their key, with whether that ``_was_live`` and its ``_homes``.

        Homes are the partitions that hold the key, more than one if a write stopped half way.
        """
        spec, order, new = self.spec, order_key(self.spec.order_by), F.col("_new")
        place = dict.fromkeys([*spec.identity, spec.order_by, "partition", "offset", "_is_deleted", *([self.part] if self.part else [])])
        stored = state.select(*place).join(batch.select(*spec.identity), spec.identity, "left_semi")
        both = batch.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)), allowMissingColumns=True)
        carry = [c for c in both.columns if c not in spec.identity]
        found = [
            F.max_by(F.struct(*carry), F.struct(order, new)).alias("_w"),  # a commit that runs again wins over itself
            F.max_by(~F.col("_is_deleted"), F.when(~new, order)).alias("_was_live"),
        ]
        if self.part:
            found.append(F.collect_list(F.when(~new, F.col(self.part))).alias("_homes"))
        won = both.groupBy(*spec.identity).agg(*found).where("_w._new")
        return won.select("*", *[F.col("_w").getField(c).alias(c) for c in carry]).drop("_w", "_new")

    def _commit_document(self, won: DataFrame, commit_id: int) -> None:
        """Write one JSON document describing what the commit did per partition value."""
        stats = winner_stats(won, self.spec, F.lit(commit_id).cast("bigint"))
        write_commit_documents(stats, f"{self.commits_path}/commit={commit_id}")

    def apply(self, changes: DataFrame, commit_id: int) -> None:
        """Apply one commit of valid changes (with ``_batch_id``): log first, then fold or compact.

        Changes are decoded once, on their way into the log; all that follows reads what was written.
        """
        self.append_log(changes, commit_id)
        written = self.log().where(F.col("_commit") == F.lit(commit_id))
        self.write_history(written, commit_id)
        # The history has few rows for each batch, so the log need not be read again for its last one.
        top = self.spark.table(self.history_table).where(F.col("_commit") == F.lit(commit_id)).agg(F.max("_batch_id")).first()[0]
        if top is None:
            return
        if self.mode == "cow":
            self.fold(written, commit_id)
            last, newest = self.folded()
            self._set_last_folded(*((top, commit_id) if last is None else (max(last, top), max(newest, commit_id))))
        else:
            self.maybe_compact(commit_id)
        if self.keep_batches:
            self.retain(self.keep_batches)
        self.refresh()

    def correct(self, changes: DataFrame, number: int | None = None) -> None:
        """Bring changes that a stream could not apply into the log and the state, outside its commits.

        Such corrections have negative batch and commit numbers, so no later micro-batch replaces them.  One that is
        given its ``number`` replaces what it wrote before.
        """
        if number is None:
            number = min(self.log_folders().agg(F.min("_commit")).first()[0] or 0, 0) - 1
        self.append_log(changes.withColumn("_batch_id", F.lit(number).cast("bigint")), number)
        written = self.log().where(F.col("_commit") == F.lit(number))
        if not written.isEmpty():
            self.write_history(written, number)
            self.fold(written, number)
        self.refresh()

    def pending_commits(self) -> int:
        return self.log_folders().where(self._pending_filter()).select("_commit").distinct().count()

    def pending_bytes(self) -> int:
        """Bytes of the log files that are not folded into the state; where batches have folders, no row is read for it."""
        if len(self.log_parts) > 1:
            log = self.location(self.log_table)
            folders = ["/".join([log, *(f"{c}={r[c]}" for c in self.log_parts)]) for r in self.log_folders().where(self._pending_filter()).collect()]
            files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(folders) if folders else None
            return files.agg(F.sum("length")).first()[0] or 0 if files else 0
        files = self.pending().select("_metadata.file_path", "_metadata.file_size").distinct()
        return files.agg(F.sum("file_size")).first()[0] or 0

    def maybe_compact(self, commit_id: int) -> bool:
        """Compact once enough delta commits and log bytes are pending."""
        if self.pending_commits() >= self.compact_batches and self.pending_bytes() >= self.compact_bytes:
            self.compact(commit_id=commit_id)
            return True
        return False

    def compact(self, upto: int | None = None, commit_id: int | None = None) -> None:
        """Fold pending log batches up to ``upto`` (default all) into the state.

        Later batches stay pending, untouched, in the log.  Rows of an earlier batch that came after its
        first part was folded are folded with it, even if ``upto`` is lower.
        """
        last, _ = self.folded()
        reach = None if upto is None else upto if last is None else max(last, upto)
        kept = F.lit(True) if reach is None else F.col("_batch_id") <= F.lit(reach)
        top, top_commit = self.log_folders().where(self._pending_filter()).where(kept).agg(F.max("_batch_id"), F.max("_commit")).first()
        if top is None:
            return
        newest = self.log_folders().agg(F.max("_commit")).first()[0]
        self.fold(self.pending().where(kept), commit_id if commit_id is not None else top_commit)
        self._set_last_folded(top if last is None else max(last, top), newest)
        self.refresh()

    def retain(self, keep_batches: int = 2) -> None:
        """Prune the log to what the latest ``keep_batches`` batches need.

        With ``h`` the oldest kept batch, rows of batches up to ``h`` shrink to the winner per
        identity among them; later rows all stay.  Winning changes are never dropped, so the log
        still folds to the same state.  Winners are found over keys and positions alone.  Only folders that hold
        other rows are written again, or cleared if they hold no winner; a run that stops in between is finished by the next.
        """
        batches = self.log_folders().select("_batch_id").distinct().orderBy(F.desc("_batch_id")).limit(keep_batches).collect()
        if len(batches) < keep_batches:
            return
        folder, ident, order = self.log_parts, self.spec.identity, self.spec.order_by
        newer = F.col("_batch_id") > F.lit(batches[-1][0])
        old = self.log().where(~newer)
        place = [c for c in ("partition", "offset", "_batch_id", "_commit") if c not in ident]
        winners = merge.latest(old, ident, place, order).persist()
        try:
            held = winners.groupBy(*folder).agg(F.count("*").alias("winners"))
            pruned = old.groupBy(*folder).agg(F.count("*").alias("rows")).join(held, folder, "left")
            pruned = pruned.where(F.coalesce("winners", F.lit(0)) < F.col("rows")).persist()
            affected = self.log().join(pruned.select(*folder), folder, "left_semi")
            later = affected.where(newer)  # in the same folders as older batches only if batches have none of their own
            written = affected.where(~newer).join(winners, [*ident, *place], "left_semi").dropDuplicates(ident).unionByName(later)
            emptied = pruned.where("winners IS NULL").join(later, folder, "left_anti").select(*folder).collect()
            emptied = [r.asDict() for r in emptied]
            replace_partitions(self._by_batch(written), self.log_table)
            clear_partitions(self.spark, self.log_table, emptied, made=self._made_log)
            pruned.unpersist()
        finally:
            winners.unpersist()
        self.refresh()

    def retain_in_new_log(self, keep_batches: int = 2) -> None:
        """Prune the log like ``retain``, but into a new folder that takes the log's place once it is complete.

        This rewrites the whole log, and leaves the old one readable until then.
        """
        batches = self.log_folders().select("_batch_id").distinct().orderBy(F.desc("_batch_id")).limit(keep_batches).collect()
        if len(batches) < keep_batches:
            return
        log, newer = self.log(), F.col("_batch_id") > F.lit(batches[-1][0])
        kept = merge.latest(log.where(~newer), self.spec.identity, log.columns, self.spec.order_by).select(*log.columns)
        path, old = f"{self.root}/log-{unique_suffix()}", self._made_log
        switch_table(self._by_batch(kept.unionByName(log.where(newer))).drop("_span"), self.log_table, path, self.log_parts)
        self._made_log = path
        if old:
            delete_folder(self.spark, old)
        self.refresh()

    def rebuild_state(self) -> None:
        """Recover the state from the full log (after an interrupted write) into a new folder.

        The catalog table is switched to the new state only when it is complete.
        """
        state = merge.latest_state(self.log(), self.spec, extra=("_batch_id",))
        if self.part:
            state = state.withColumn(self.part, dir_value(self.spec.partition_by))
        self._switch_state(state, self.log_folders().agg(F.max("_batch_id"), F.max("_commit")).first())
        self.refresh()

    def _switch_state(self, state: DataFrame, folded: tuple[int | None, int | None] | None = None) -> None:
        """Write the whole state to a new folder, and switch the catalog table to it once it is complete."""
        cols = [f.name for f in self.state_schema().fields]
        folded, prepared = folded or self.folded(), f"{self.state_table}_next"
        path = f"{self.root}/state-{unique_suffix()}"
        self.spark.sql(f"DROP TABLE IF EXISTS {prepared}")
        writer = self._clustered(state.select(*cols)).write.format("parquet").option("path", path)
        if self.part:
            writer = writer.partitionBy(self.part)
        writer.bucketBy(self.spec.buckets, self.spec.key).saveAsTable(prepared)
        self._set_last_folded(*folded, table=prepared)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.state_table}")
        finish_switch(self.spark, self.state_table)
        old, self._made = self._made, path
        if old:
            delete_folder(self.spark, old)


def commit_stats(before: DataFrame, winners: DataFrame, spec: TableSpec, commit: F.Column) -> DataFrame:
    """Inserts, updates and deletes per partition value for the ``winners`` a commit brought in.

    ``before`` holds the stored winners of the changed keys before the commit.
    """
    was = before.select(*spec.identity, (~F.col("_is_deleted")).alias("_was_live"))
    return winner_stats(winners.join(was, spec.identity, "left"), spec, commit)


def winner_stats(winners: DataFrame, spec: TableSpec, commit: F.Column) -> DataFrame:
    """Inserts, updates and deletes per partition value for winners that tell whether their key ``_was_live`` before.

    A winner is an insert when its key had no live row, an update when it had one; a delete counts only when the
    key was live.
    """
    live_before = F.coalesce(F.col("_was_live"), F.lit(False))
    pv = F.col(spec.partition_by).cast("string") if spec.partition_by else F.lit(None).cast("string")
    stats = winners.groupBy(pv.alias("partition_value")).agg(
        F.count(F.when(~F.col("_is_deleted") & ~live_before, 1)).alias("inserts"),
        F.count(F.when(~F.col("_is_deleted") & live_before, 1)).alias("updates"),
        F.count(F.when(F.col("_is_deleted") & live_before, 1)).alias("deletes"),
    )
    stats = stats.where((F.col("inserts") + F.col("updates") + F.col("deletes")) > 0)
    return stats.select(commit.alias("batch_id"), "partition_value", "inserts", "updates", "deletes")


def write_commit_documents(stats: DataFrame, path: str) -> None:
    """One JSON-lines document per commit (a folder), one line per partition value.

    Lines are written by the tasks that computed them, so no task gathers a whole commit.
    """
    stats.select("batch_id", "partition_value", "inserts", "updates", "deletes").write.mode("overwrite").option(
        "ignoreNullFields", "false"
    ).json(path)


COMMIT_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("partition_value", T.StringType()),
        T.StructField("inserts", T.LongType()),
        T.StructField("updates", T.LongType()),
        T.StructField("deletes", T.LongType()),
    ]
)


def read_commit_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMIT_DOCUMENT_SCHEMA).json(path)
