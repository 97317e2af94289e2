"""Session helpers: defaults for a local session and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DATABASE = "changeflow_work"
_LOCAL_ROOT: dict[str, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("changeflow")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that written tables, logs and stream checkpoints live under.

    On a cluster this is the folder named by ``spark.checkpoint.dir`` (a shared file system).  Only
    when it is unset, as in a local test session, a fresh temporary folder is made and registered
    as the session's checkpoint directory, so ``DataFrame.checkpoint()`` uses it as well.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running table jobs")
    key = sc.applicationId
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="changeflow-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOT[key], "rdd-checkpoints"))
    return _LOCAL_ROOT[key]


def work_database(spark: SparkSession) -> str:
    """A catalog database, under the shared work folder, for tables of one-off job runs."""
    root = checkpoint_root(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {WORK_DATABASE} LOCATION '{root}/catalog'")
    return WORK_DATABASE


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def unique_suffix() -> str:
    return uuid.uuid4().hex[:10]


# Rows take several times the room of the compressed files they are read from.
SORT_TASKS_PER_SCAN_TASK = 8


def sort_tasks(rows: DataFrame) -> int:
    """Number of tasks to sort whole rows of stored files in; it grows with the files, so that no task does."""
    return SORT_TASKS_PER_SCAN_TASK * max(1, rows.rdd.getNumPartitions())


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """The plain path of a folder on a mounted file system, or None for one in another store."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller made itself in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
