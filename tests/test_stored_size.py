"""Stored tables take less disk than with Spark's default codec."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.sources.logs import KeyedLog
from strata.sources.tables import Hdfs, TableStore


def test_tables_and_logs_of_ids_are_stored_small(spark, tmp_path):
    # Made-up ids of hexadecimal digits.
    rows = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("id")).coalesce(1)
    rows.write.parquet(f"{tmp_path}/plain")
    store, log = TableStore(spark, f"{tmp_path}/store"), KeyedLog(f"{tmp_path}/log", ["id"], compact_every=1)
    store.publish(rows, "ids")
    log.append(rows, 0)
    size = Hdfs(spark).size
    for folder in (store.current("ids"), log.batches, log.snapshots):
        assert size(folder) < 0.75 * size(f"{tmp_path}/plain")
    assert store.read("ids").count() == log.read(spark).count() == 20_000
