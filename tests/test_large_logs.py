"""Large logs: each step reads only what it needs, and no single task gets a whole log."""

import uuid

from pyspark.sql import functions as F
from changeflow.operators.decode import distinct_positions
from changeflow.storage.mirror import MirrorTable
from records import PRODUCTS, envelope, product, records


def _log(spark, n):
    return records(spark, [(PRODUCTS.topic, 0, i, envelope("c", product(i, "a"), ts_ms=i)) for i in range(n)])


def test_a_large_batch_is_written_to_the_log_by_several_tasks(spark):
    rows = spark.range(400_000).select(F.lit(0).alias("_batch_id"), F.col("id").alias("offset"))
    assert MirrorTable._by_batch(rows).select(F.spark_partition_id()).distinct().count() > 1


def test_a_longer_log_is_sorted_by_more_tasks(spark, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the repeated positions were many
    try:
        log = _log(spark, 40).union(_log(spark, 10))
        for files in (2, 12):
            log.repartition(files).write.parquet(f"{tmp_path}/{files}")
        short, long = (distinct_positions(spark.read.parquet(f"{tmp_path}/{files}")) for files in (2, 12))
        assert short.count() == long.count() == 40
        assert long.rdd.getNumPartitions() > 2 * short.rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_records_without_a_position_all_stay(spark):
    copies = _log(spark, 2).union(_log(spark, 2))
    unplaced = copies.withColumn("offset", F.when(F.col("offset") > 0, F.col("offset")))
    assert sorted(r["offset"] or 0 for r in distinct_positions(unplaced).collect()) == [0, 0, 1]
