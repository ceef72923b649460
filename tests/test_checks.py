"""Check functions on rows: the fifteen rate, threshold and tolerance vectors, the exact boundaries, and the gate."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata.plans import checks, sales
from test_sales import edge_tables

RATES = [(100, 83, 0.17), (100, 100, 0.0), (100, 0, 1.0), (0, 0, 0.0), (-1, 50, 0.0)]
THRESHOLDS = [(0.15, 0.20, True), (0.20, 0.20, False), (0.25, 0.20, False), (0.0, 0.20, True)]
TOLERANCES = [
    ("688144.46", "688144.46", "0.01", True),
    ("1000.000", "1000.005", "0.01", True),
    ("1000.00", "1000.02", "0.01", False),
    ("1000.00", "1001.00", "0.01", False),
    ("0", "0", "0.01", True),
    ("100.0", "100.5", "1.0", True),
]


def test_quarantine_rate_vectors(spark):
    df = spark.createDataFrame(RATES, "raw long, refined long, want double")
    for r in df.select("want", checks.quarantine_rate(F.col("raw"), F.col("refined")).alias("got")).collect():
        assert r.got == pytest.approx(r.want, abs=0.001)


def test_threshold_vectors(spark):
    df = spark.createDataFrame(THRESHOLDS, "rate double, limit double, want boolean")
    for row in df.collect():
        got = spark.range(1).select(checks.rate_below(F.lit(row.rate), row.limit)).first()[0]
        assert got is row.want


def test_tolerance_vectors(spark):
    for a, b, tol, want in TOLERANCES:
        got = spark.range(1).select(
            checks.totals_agree(F.lit(Decimal(a)), F.lit(Decimal(b)), Decimal(tol))
        ).first()[0]
        assert got is want, (a, b, tol)


def test_exactly_twenty_percent_fails(spark):
    rate = spark.range(1).select(checks.quarantine_rate(F.lit(100), F.lit(80)).alias("r")).first().r
    assert rate == 0.2
    assert spark.range(1).select(checks.rate_below(F.lit(rate))).first()[0] is False


def test_one_cent_gap_fails_at_any_size(spark):
    for a, b in (("1000.00", "1000.01"), ("100.00", "100.01"), ("99999999.99", "100000000.00")):
        got = spark.range(1).select(checks.totals_agree(F.lit(Decimal(a)), F.lit(Decimal(b)))).first()[0]
        assert got is False


def test_report_on_edge_rows_and_gate(spark):
    raw_c, raw_o = edge_tables(spark)
    customers, orders = sales.refine_customers(raw_c), sales.refine_orders(raw_o)
    summary = sales.customer_sales_summary(customers, orders)
    report = {r.name: r for r in checks.validation_report(raw_c, raw_o, customers, orders, summary).collect()}
    assert report["gold_not_empty"].passed
    assert not report["quarantine_rate"].passed
    assert "customers: 50.0%" in report["quarantine_rate"].detail and "orders: 40.0%" in report["quarantine_rate"].detail
    assert report["totals_reconcile"].passed and "151.02" in report["totals_reconcile"].detail
    with pytest.raises(checks.ValidationError) as failure:
        checks.raise_on_failure(checks.validation_report(raw_c, raw_o, customers, orders, summary))
    assert "quarantine_rate" in str(failure.value) and "gold_not_empty" not in str(failure.value)


def test_tampered_summary_fails_reconciliation(spark):
    raw_c, raw_o = edge_tables(spark)
    customers, orders = sales.refine_customers(raw_c), sales.refine_orders(raw_o)
    tampered = sales.customer_sales_summary(customers, orders).withColumn(
        "total_amount", (F.col("total_amount") + F.lit(Decimal("0.01"))).cast("decimal(20,2)")
    )
    row = checks.reconcile_totals(tampered, customers, orders).first()
    assert row.passed is False and row.difference == Decimal("0.02")
