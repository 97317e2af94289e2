"""Directory layout helpers: partition directory values and writes that replace whole partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.session import delete_folder

# Longest partition value, in UTF-8 bytes, used verbatim as a directory name.  Escaping can triple
# a byte, and most file systems cap one path component at 255 bytes.
MAX_DIR_VALUE_BYTES = 60
DIR_PREFIX = "part_"
# Directory value of a null partition value; digests are "~" and 32 hex digits, so it is unique.
NULL_DIR = "~null"


def dir_column(column: str) -> str:
    """Name of the directory column that lays a table out by ``column``."""
    return f"{DIR_PREFIX}{column}"


def dir_value(col: str | Column) -> Column:
    """Directory value of a partition column: the text itself when short and non-empty, else a digest.

    The true value always stays in the data files, so empty strings, ``007``, ``a/b=c d`` or
    300-character names read back byte for byte; the directory only groups rows.  Values starting
    with ``~`` are always digested, so verbatim values, digests and the null marker never collide.
    """
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    n = F.octet_length(c)
    return (
        F.when(c.isNull(), F.lit(NULL_DIR))
        .when((n >= 1) & (n <= MAX_DIR_VALUE_BYTES) & ~c.startswith("~"), c)
        .otherwise(F.concat(F.lit("~"), F.substring(F.sha2(c, 256), 1, 32)))
    )


def require_dynamic_overwrite(spark: SparkSession) -> None:
    """Make partition overwrites replace only the partitions written (set once for the session).

    Mirrored tables are rewritten a partition at a time; with the static mode an overwrite would
    replace the whole table.  Clearing one partition names it fully, which is static either way.
    """
    if spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() != "dynamic":
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def replace_partitions(df: DataFrame, table: str) -> None:
    """Overwrite exactly the partitions of ``table`` that ``df`` has rows for (columns by name)."""
    spark = df.sparkSession
    require_dynamic_overwrite(spark)
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=True)


def write_tasks(spark: SparkSession) -> int:
    """How many tasks write folders side by side.

    A number keeps adaptive execution from merging small partitions into one task, which would then write
    hundreds of folders one after another.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def switch_table(df: DataFrame, table: str, path: str, parts: list[str]) -> None:
    """Write a partitioned table's new contents to ``path``, then point the catalog table to it.

    Readers see the old contents until the new ones are complete.  ``df`` may read the table itself.
    """
    spark, prepared = df.sparkSession, f"{table}_next"
    df.write.mode("errorifexists").partitionBy(*parts).parquet(path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.table(table).schema)
    spark.sql(f"DROP TABLE IF EXISTS {prepared}")
    spark.sql(f"CREATE TABLE {prepared} ({ddl}) USING parquet PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {prepared} RECOVER PARTITIONS")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    finish_switch(spark, table)


def finish_switch(spark: SparkSession, table: str) -> None:
    """Give a prepared successor the name of ``table`` if the table itself is gone.

    A successor is complete before the old table is dropped, so a run that stopped between the two is
    finished here, and one that stopped earlier still has its old table.
    """
    if not spark.catalog.tableExists(table) and spark.catalog.tableExists(f"{table}_next"):
        spark.sql(f"ALTER TABLE {table}_next RENAME TO {table}")


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clear_partitions(spark: SparkSession, table: str, partitions: list[dict[str, str | int]], made: str | None = None) -> None:
    """Empty the given partitions of ``table`` and remove them from the catalog; each names all partition columns.

    Dynamic overwrite leaves a partition alone when the new data has no rows for it, so a
    partition left without rows is cleared with a static overwrite of nothing.  If the caller made the table's
    folder in this run and names it in ``made``, and all values are numbers, the folders are deleted instead, which is faster.
    """
    if not partitions:
        return
    data_cols = [f for f in spark.table(table).schema.fields if f.name not in partitions[0]]
    empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data_cols)
    named = [", ".join(f"`{c}` = {sql_string(str(v))}" for c, v in p.items()) for p in partitions]
    for values, name in zip(partitions, named, strict=True):
        if made:
            delete_folder(spark, "/".join([made, *(f"{c}={v:d}" for c, v in values.items())]))
        else:
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({name}) SELECT {empty} WHERE 1 = 0")
    spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({p})" for p in named))
