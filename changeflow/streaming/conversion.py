"""Changing the table definitions of an ingest whose tables are filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.spec import TableSpec
from changeflow.storage.conversion import CONVERTED, convert_table
from changeflow.storage.mirror import MirrorTable
from changeflow.streaming.ingest import CdcIngest


def convert(ingest: CdcIngest, specs: dict[str, TableSpec], records: DataFrame, names: dict[str, str] | None = None) -> CdcIngest:
    """Convert the tables of ``ingest`` to ``specs``, add those that are new, and return the ingest that goes on with them.

    ``records`` is the whole change log.  Run it between micro-batches; after a stop, run it again.  Only records
    that the new definitions cannot apply stay in quarantine.
    """
    names, spark = names or {}, ingest.spark
    for name, spec in specs.items():
        table = ingest.tables.get(name) or MirrorTable(spark, spec, ingest.base, name=names.get(name), database=ingest.database)
        convert_table(table, spec, records)
    after = CdcIngest(spark, specs, ingest.base, database=ingest.database, names=names).open()
    rejects = after._admitted_rejects(after.rejected(records))
    after.quarantine.replace(rejects.withColumn("_commit", F.lit(CONVERTED).cast("bigint")))
    return after
