"""Checks of the registered table definitions, run before a stream starts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.spec import FIELD_TYPES, RESERVED_COLUMNS


def spec_problems(specs_df: DataFrame) -> DataFrame:
    """Add ``problems`` (codes in a fixed order) and ``valid`` to each table definition row.

    Codes: duplicate_table, bad_topic, no_key, nullable_key, no_partition, bad_order, reserved,
    bad_type.
    """
    names = F.transform("fields", lambda f: f.getField("name"))
    key = F.col("record_key")
    parts = F.split(F.col("topic"), r"\.", -1)
    dup = F.count(F.lit(1)).over(Window.partitionBy("table_name")) > 1
    checks = [
        ("duplicate_table", dup),
        ("bad_topic", ~((F.size(parts) == 3) & (F.element_at(parts, 3) == F.col("table_name")))),
        ("no_key", ~F.array_contains(names, key)),
        ("nullable_key", F.exists("fields", lambda f: (f.getField("name") == key) & f.getField("nullable"))),
        (
            "no_partition",
            ~((F.col("partition_key") == F.lit("")) | F.array_contains(names, F.col("partition_key"))),
        ),
        (
            "bad_order",
            ~((F.col("precombine_key") == F.lit("ts_ms")) | F.array_contains(names, F.col("precombine_key"))),
        ),
        ("reserved", F.exists("fields", lambda f: f.getField("name").isin(*RESERVED_COLUMNS))),
        (
            "bad_type",
            F.exists("fields", lambda f: ~F.coalesce(f.getField("type").isin(*FIELD_TYPES), F.lit(False))),
        ),
    ]
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(code)) for code, cond in checks])
    problems = F.filter(arr, lambda x: x.isNotNull())
    return specs_df.withColumn("problems", problems).withColumn("valid", F.size("problems") == 0)


def validate_table_specs(specs_df: DataFrame) -> DataFrame:
    return spec_problems(specs_df).select("table_name", "valid", "problems")
