"""Landing-folder functions on small hand-made files."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import types as T

from strata.sources import landing
from strata.sources.tables import Hdfs, TableStore, fresh_dir


@pytest.fixture()
def folder(spark):
    path = fresh_dir(spark, "landing_test")
    fs = Hdfs(spark)
    fs.mkdirs(path)
    fs.write_text(f"{path}/orders_20270101.csv", "order_id,customer_id,amount,status,order_date\nx,c,1.5,completed,2027-01-01\ny,c,2,pending,2027-01-01\n")
    fs.write_text(f"{path}/orders_20270102.csv", "order_id,customer_id,amount,status,order_date\nz,c,3.25, completed ,2027-01-02")
    fs.write_text(f"{path}/orders_20270103.csv", "order_id,customer_id,amount,status,order_date\n")
    fs.write_text(f"{path}/customers_20270101.csv", "")
    return path


def test_manifest_counts_lines_and_skips_empty_files(spark, folder):
    got = {r.file_name: (r.size_bytes, r.data_rows) for r in landing.file_manifest(spark, folder).collect()}
    assert got["orders_20270101.csv"][1] == 2
    assert got["orders_20270102.csv"][1] == 1
    assert got["orders_20270103.csv"] == (len("order_id,customer_id,amount,status,order_date\n"), 0)
    assert "customers_20270101.csv" not in got


def test_ingest_keeps_spaces_and_types_values(spark, folder):
    paths = landing.IngestPaths.under(fresh_dir(spark, "env"), "orders")
    landing.ingest_csv(spark, folder, "orders", landing.ORDER_SCHEMA, paths)
    rows = {r.order_id: r for r in landing.read_raw(spark, paths, landing.ORDER_SCHEMA).collect()}
    assert sorted(rows) == ["x", "y", "z"]
    assert rows["z"].status == " completed " and rows["z"].amount == 3.25
    assert rows["y"].amount == 2.0 and str(rows["x"].order_date) == "2027-01-01"
    assert len({r._ingested_at for r in rows.values()}) == 1
    assert all(r._source_file.endswith(".csv") for r in rows.values())


def test_inferred_types_are_the_narrowest(spark, folder):
    schema = landing.infer_csv_schema(spark, folder, "orders")
    report = [(r.column_name, r.type) for r in landing.schema_report(spark, schema).collect()]
    assert report == [("order_id", "string"), ("customer_id", "string"), ("amount", "double"), ("status", "string"), ("order_date", "date")]


def test_header_drift_reports_each_file(spark, folder):
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in landing.ORDER_SCHEMA.fields])
    got = {r.file_name: r for r in landing.header_drift(spark, folder, "orders", schema).collect()}
    assert set(got) == {"orders_20270101.csv", "orders_20270102.csv", "orders_20270103.csv"}
    assert all(r.header_matches and not r.drifted for r in got.values())
    assert got["orders_20270101.csv"].data_rows == 2 and got["orders_20270103.csv"].data_rows == 0


def test_permissive_ingest_keeps_unparsable_lines_for_a_rule(spark, folder):
    from pyspark.sql import functions as F

    from strata.operators.expectations import DROP, Expectation, apply_expectations

    # Made-up delivery with an unreadable amount.
    Hdfs(spark).write_text(f"{folder}/orders_20270104.csv", "order_id,customer_id,amount,status,order_date\nw,c,lots,completed,2027-01-04\n")
    paths = landing.IngestPaths.under(fresh_dir(spark, "env"), "orders")
    landing.ingest_csv(spark, folder, "orders", landing.ORDER_SCHEMA, paths, mode="PERMISSIVE")
    raw = landing.read_raw(spark, paths, landing.ORDER_SCHEMA, permissive=True)
    bad = raw.where(F.col(landing.CORRUPT_RECORD).isNotNull()).collect()
    assert [r[landing.CORRUPT_RECORD] for r in bad] == ["w,c,lots,completed,2027-01-04"]
    parsed = apply_expectations(raw, [Expectation("parsed", f"{landing.CORRUPT_RECORD} IS NULL", DROP)])
    assert sorted(r.order_id for r in parsed.collect()) == ["x", "y", "z"]


def test_rewriting_a_day_with_fewer_parts_leaves_no_stale_rows(spark):
    from datetime import date

    from strata.sources.landing import export_dated_csv, landed_dates

    rows = [(f"o{i}", "c", float(i), "completed", date(2027, 1, 1)) for i in range(20)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, amount double, status string, order_date date")
    folder = fresh_dir(spark, "export_parts")
    columns = ["order_id", "customer_id", "amount", "status", "order_date"]
    export_dated_csv(df, folder, "orders", "order_date", columns, parts_per_day=6)
    export_dated_csv(df.limit(5), folder, "orders", "order_date", columns, parts_per_day=2)
    (day,) = landed_dates(folder, spark, "orders").collect()
    assert day.rows == 5


def test_old_files_that_land_later_are_taken_once(spark, folder):
    paths = landing.IngestPaths.under(fresh_dir(spark, "env"), "orders")
    landing.ingest_csv(spark, folder, "orders", landing.ORDER_SCHEMA, paths)
    late = f"{folder}/orders_20261220_late.csv"
    fs = Hdfs(spark)
    fs.write_text(late, "order_id,customer_id,amount,status,order_date\nold,c,4,completed,2026-12-20\n")
    ten_days_ago = int((time.time() - 10 * 86400) * 1000)
    fs._fs(late).setTimes(fs._path(late), ten_days_ago, ten_days_ago)
    for _ in range(2):
        landing.ingest_csv(spark, folder, "orders", landing.ORDER_SCHEMA, paths)
    assert sorted(r.order_id for r in landing.read_raw(spark, paths, landing.ORDER_SCHEMA).collect()) == ["old", "x", "y", "z"]


def test_export_leaves_other_deliveries_of_the_day(spark, folder):
    fs, late = Hdfs(spark), f"{folder}/orders_20270101_late.csv"
    fs.write_text(late, "order_id,order_date\nq,2027-01-01\n")
    rows = spark.sql("select 'a' order_id, date'2027-01-01' order_date")
    for parts in (3, 2):
        landing.export_dated_csv(rows, folder, "orders", "order_date", ["order_id", "order_date"], parts)
    assert "q,2027-01-01" in fs.read_text(late)
    written = [fs.read_text(p) for p, _, _ in fs.list(folder) if "of" in p.rsplit("/", 1)[-1] and p.endswith(".csv")]
    assert sum("a,2027-01-01" in text for text in written) == 1


def test_large_days_get_more_files_and_undated_rows_are_counted(spark):
    folder = fresh_dir(spark, "export_sizes")
    days = "case when id < 25 then date'2027-01-01' when id < 30 then date'2027-01-02' end"
    rows = spark.range(33).selectExpr("cast(id as string) order_id", f"{days} order_date")
    assert landing.export_dated_csv(rows, folder, "orders", "order_date", ["order_id", "order_date"], rows_per_part=10) == 3
    landed = {str(r.batch_date): (r.files, r.rows) for r in landing.landed_dates(folder, spark, "orders").collect()}
    assert landed == {"2027-01-01": (3, 25), "2027-01-02": (1, 5)}


def test_a_table_keeps_its_description(spark):
    store = TableStore(spark, fresh_dir(spark, "described"))
    assert store.comment("sales") is None
    store.publish(spark.range(1), "sales", "Sales per customer, in euros: \u20ac")
    store.publish(spark.range(2), "sales")
    assert store.comment("sales") == "Sales per customer, in euros: \u20ac" and store.read("sales").count() == 2
