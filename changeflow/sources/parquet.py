"""Batch readers for the tables a deployment keeps as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.spec import TableSpec, load_specs


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def change_records(spark: SparkSession, root: str) -> DataFrame:
    """The delivered change records, in the Kafka row shape."""
    return load(spark, root, "cdc_records")


_SPECS: dict[tuple[str, str, bool], dict[str, TableSpec]] = {}


def table_specs(spark: SparkSession, root: str, validate: bool = True) -> dict[str, TableSpec]:
    """The registered table definitions, validated; read once per session and folder."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), validate)
    if key not in _SPECS:
        _SPECS[key] = load_specs(load(spark, root, "table_specs"), validate=validate)
    return dict(_SPECS[key])
