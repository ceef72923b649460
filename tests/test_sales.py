"""Refined tables and the customer summary against their reference SQL, plus hand-worked edge rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from strata.plans import sales

QUERIES = {
    "latest_customer_versions": sales.run_latest_customer_versions,
    "latest_order_versions": sales.run_latest_order_versions,
    "refine_customers": sales.run_refine_customers,
    "refine_orders": sales.run_refine_orders,
    "customer_sales_summary": sales.run_customer_sales_summary,
    "silver_orders_as_of": sales.run_silver_orders_as_of,
}


def _raw_customers(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, name string, email string, segment string, _source_file string, _ingested_at timestamp")


def _raw_orders(spark, rows):
    return spark.createDataFrame(
        rows,
        "order_id string, customer_id string, amount double, status string, order_date date, _source_file string, _ingested_at timestamp",
    )


B1, B2 = datetime(2024, 1, 1, 8), datetime(2024, 1, 2, 8)


def edge_tables(spark):
    customers = _raw_customers(
        spark,
        [
            ("c1", "Ann", "a@example.com", " SMB ", "customers_20240101.csv", B1),
            ("c2", "Bo", "b@example.com", "Startup", "customers_20240101.csv", B1),
            ("c2", "Bo", None, "Startup", "customers_20240102.csv", B2),
            ("c3", "Cy", "", "Enterprise", "customers_20240101.csv", B1),
            ("c3", "Cy", "c@example.com", "enterprise", "customers_20240102.csv", B2),
            ("c4", "Di", " ", "Startup", "customers_20240101.csv", B1),
        ],
    )
    d = date.fromisoformat
    f1, f2 = "orders_20240101.csv", "orders_20240102.csv"
    orders = _raw_orders(
        spark,
        [
            ("o1", "c1", 100.00, "completed", d("2024-01-01"), f1, B1),
            ("o2", "c1", 50.00, "pending", d("2024-01-02"), f1, B1),
            ("o2", "c1", 50.01, "completed", d("2024-01-02"), f2, B2),
            ("o3", "c1", -5.00, "completed", d("2024-01-03"), f1, B1),
            ("o4", "c3", 0.004, "completed", d("2024-01-03"), f1, B1),
            ("o5", "c3", 20.00, "returned", d("2024-01-05"), f1, B1),
            ("o6", "c3", 1.005, "completed", d("2024-01-04"), f1, B1),
            ("o7", "c2", 70.00, "completed", d("2024-01-04"), f1, B1),
            ("o8", "c4", None, "completed", d("2024-01-04"), f1, B1),
            ("o9", "c1", 9.00, "Completed", d("2024-01-06"), f1, B1),
        ],
    )
    return customers, orders


def test_edge_rows(spark):
    customers, orders = edge_tables(spark)
    c = {r.customer_id: r for r in sales.refine_customers(customers).collect()}
    assert sorted(c) == ["c1", "c3", "c4"]
    assert c["c1"].segment == "Smb" and c["c3"].segment == "Enterprise" and c["c4"].email == " "
    o = {r.order_id: r for r in sales.refine_orders(orders).collect()}
    assert sorted(o) == ["o1", "o2", "o5", "o6", "o7", "o9"]
    assert o["o6"].amount == Decimal("1.01") and o["o2"].amount == Decimal("50.01")
    gold = {r.customer_id: r for r in sales.customer_sales_summary(sales.refine_customers(customers), sales.refine_orders(orders)).collect()}
    assert sorted(gold) == ["c1", "c3"]
    assert (gold["c1"].total_amount, gold["c1"].order_count, gold["c1"].avg_order_amount, gold["c1"].last_order_date) == (
        Decimal("150.01"), 2, Decimal("75.005000"), date(2024, 1, 2))
    assert (gold["c3"].total_amount, gold["c3"].order_count, gold["c3"].avg_order_amount) == (Decimal("1.01"), 1, Decimal("1.010000"))


def test_rules_see_only_the_latest_version(spark):
    customers, _ = edge_tables(spark)
    # c2's older version is valid, but the newest one has no email: the key disappears.
    assert sales.refine_customers(customers).where(F.col("customer_id") == "c2").count() == 0


def test_ties_on_arrival_go_to_the_later_file(spark):
    rows = [
        ("k", "c1", 10.0, "pending", date(2024, 1, 1), "orders_20240101.csv", B1),
        ("k", "c1", 12.0, "completed", date(2024, 1, 1), "orders_20240101_late.csv", B1),
        ("k", "c1", 11.0, "cancelled", date(2024, 1, 1), "orders_20240101_late.csv", B1),
    ]
    latest = sales.latest_orders(_raw_orders(spark, rows)).collect()
    assert [(r.amount, r.status) for r in latest] == [(12.0, "completed")]


def test_null_keys_form_one_group(spark):
    rows = [
        (None, "c1", 10.0, "pending", date(2024, 1, 1), "orders_20240101.csv", B1),
        (None, "c2", 12.0, "completed", date(2024, 1, 1), "orders_20240102.csv", B2),
    ]
    latest = sales.latest_orders(_raw_orders(spark, rows)).collect()
    assert [(r.order_id, r.customer_id) for r in latest] == [(None, "c2")]


def test_latest_plan_limits_before_the_shuffle(spark, sf0001):
    from strata.sources.tables import read_table

    plan = sales.latest_orders(read_table(spark, sf0001, "landed_orders"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "Python" not in plan


def test_rule_counts_observed_during_the_write(spark, sf001):
    """The counts an observation records while writing equal the rule counts of a separate aggregate."""
    from pyspark.sql import Observation

    from strata.operators.expectations import observed_counts
    from strata.plans import quality
    from strata.sources.tables import read_table

    expected = {(r.rule, r.checked, r.failed) for r in quality.run_rule_violation_counts(spark, sf001).collect() if r.dataset == "orders"}
    seen = Observation("orders_check")
    sales.refine_orders(read_table(spark, sf001, "landed_orders"), seen).write.format("noop").mode("overwrite").save()
    got = {(r.rule, r.checked, r.failed) for r in observed_counts(spark, seen, sales.ORDER_RULES, "orders").collect()}
    assert got == expected


def test_merging_a_run_twice_changes_nothing(spark, odd):
    from strata.sources.tables import read_table

    raw = read_table(spark, odd, "landed_orders").select(*sales.ORDER_COLUMNS)
    stamps = sorted(r[0] for r in raw.select("_ingested_at").distinct().collect())
    early = raw.where(F.col("_ingested_at") < stamps[len(stamps) // 2])
    late_run = raw.where(F.col("_ingested_at") == stamps[-1])
    state = sales.latest_orders(early)
    once = sales.merge_versions(state, late_run, "order_id", sales.ORDER_VERSION_ORDER)
    twice = sales.merge_versions(once, late_run, "order_id", sales.ORDER_VERSION_ORDER)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    # An older run arriving after a newer one loses wherever the newer version exists.
    replayed = sales.merge_versions(once, raw.where(F.col("_ingested_at") == stamps[0]), "order_id", sales.ORDER_VERSION_ORDER)
    assert sorted(replayed.collect(), key=repr) == sorted(sales.latest_orders(raw.where((F.col("_ingested_at") < stamps[len(stamps) // 2]) | (F.col("_ingested_at") == stamps[-1]))).collect(), key=repr)


def test_keyed_log_keeps_winners_across_snapshots_and_tombstones(spark, odd):
    from strata.sources.logs import DELETED, KeyedLog
    from strata.sources.tables import fresh_dir, read_table

    raw = read_table(spark, odd, "landed_orders").select(*sales.ORDER_COLUMNS)
    log = KeyedLog(fresh_dir(spark, "log_test"), ["order_id"], sales.ORDER_VERSION_ORDER, compact_every=2)
    parts = [raw.where(F.pmod(F.xxhash64("_source_file", "order_id"), F.lit(5)) == i) for i in range(5)]
    for i, part in enumerate(reversed(parts)):
        log.append(part, i)
    log.append(parts[0], 4)
    assert sorted(log.read(spark).collect(), key=repr) == sorted(sales.latest_orders(raw).collect(), key=repr)

    summary = KeyedLog(fresh_dir(spark, "log_test"), ["k"], None, compact_every=2)
    summary.append(spark.createDataFrame([("a", 1, False), ("b", 2, False)], f"k string, v int, {DELETED} boolean"), 0)
    summary.append(spark.createDataFrame([("a", None, True)], f"k string, v int, {DELETED} boolean"), 1)
    summary.append(spark.createDataFrame([("b", 3, False)], f"k string, v int, {DELETED} boolean"), 2)
    assert sorted(tuple(r) for r in summary.read(spark).collect()) == [("b", 3)]
    assert sorted(tuple(r) for r in summary.read(spark, upto=0).collect()) == [("a", 1), ("b", 2)]
