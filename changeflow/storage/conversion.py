"""Converting a filled mirrored table to another definition.

The table is built anew beside the old one, from the change log, and the view that users query is pointed to it in a
single statement.  So the table is readable at any moment, and a stopped conversion is simply run again: it goes on in the
same place, and tables converted already are left alone.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import decode as dec
from changeflow.session import delete_folder, folder_exists
from changeflow.spec import TableSpec
from changeflow.storage.erasure import Erasures
from changeflow.storage.mirror import MirrorTable

# Number of the commit and batch that hold what was converted; no micro-batch has it, so none ever replaces it.
CONVERTED = -1


def definition_digest(spec: TableSpec) -> str:
    """A short name for all that decides how a table's rows are read and stored."""
    told = (spec.fields, spec.key, spec.partition_by, spec.order_by, spec.mode, spec.key_scope, spec.buckets)
    return "d" + hashlib.sha256(repr(told).encode()).hexdigest()[:10]


def convert_table(table: MirrorTable, spec: TableSpec, records: DataFrame) -> MirrorTable:
    """Store a table by ``spec``, with the rows and columns that its old definition dropped.

    ``records`` is the whole change log in its transport form.  Erased records stay erased.  The old tables leave the
    catalog; their files are deleted if ``table`` made them, else they stay.
    """
    digest, spark = definition_digest(spec), table.spark
    if table.generation.startswith(digest):
        return table
    number = int(table.generation.rpartition("_")[2] or 0) + 1
    while True:
        new = MirrorTable(
            spark, spec, table.base, name=table.name, database=table.db, generation=f"{digest}_{number}", published=False,
            compact_batches=table.compact_batches, compact_bytes=table.compact_bytes, keep_batches=table.keep_batches,
            log_by_batch=len(table.log_parts) > 1,
        )
        if all(spark.catalog.tableExists(t) for t in (new.state_table, new.log_table, new.history_table)):
            break
        if not folder_exists(spark, new.root):
            new.create()
            break
        number += 1  # a run stopped while it made these tables, which are still empty
    changes = dec.valid_changes(records, spec).withColumn("_batch_id", F.lit(CONVERTED).cast("bigint"))
    new.apply(Erasures(new).admitted(changes), CONVERTED)
    new.compact()
    staged = new.view, new.ro_view
    new.published = True
    new.register_views()
    for view in staged:
        spark.sql(f"DROP VIEW IF EXISTS {view}")
    if new.mode == "cow":
        spark.sql(f"DROP VIEW IF EXISTS {new.ro_view}")
    for old in (table.state_table, table.log_table, table.history_table):
        spark.sql(f"DROP TABLE IF EXISTS {old}")
    if table.made_here:
        delete_folder(spark, table.root)
    return new
