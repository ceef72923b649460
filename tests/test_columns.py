"""Column helpers on values made up for these tests."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from strata.functions.columns import file_name


def test_file_name_is_taken_in_one_pass_over_the_path(spark):
    paths = ["file:/landing/orders_20261201.csv", "orders.csv", "landing/", "", None]
    names = spark.createDataFrame([(p,) for p in paths], "path string").select(file_name("path")).collect()
    assert [r[0] for r in names] == ["orders_20261201.csv", "orders.csv", "", "", None]
    # A search that starts again at each character needs minutes for this folder name.
    long = spark.range(1).select(F.concat(F.repeat(F.lit("a"), F.lit(400_000) + F.col("id").cast("int")), F.lit("/orders.csv")).alias("path"))
    start = time.monotonic()
    assert long.select(file_name("path")).first()[0] == "orders.csv"
    assert time.monotonic() - start < 10
