"""Repair plans of failed runs and restated sales, by hand and against plain recomputation."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.plans import analytics, reports, sales
from strata.sources.tables import read_table

RUNS = "job_id string, run_id long, period_start_time timestamp, period_end_time timestamp, result_state string"
TASK_RUNS = "job_id string, job_run_id long, run_id long, task_key string, period_start_time timestamp, period_end_time timestamp, result_state string, execution_duration_seconds long"
TASKS = "job_id string, task_key string, depends_on_keys array<string>, change_time timestamp"


def at(hour: int) -> datetime:
    return datetime(2026, 12, 1, hour)


def test_a_repair_repeats_what_failed_and_all_behind_it(spark):
    """a <- b <- c, d alone, e after a clean cycle x <-> y, p <-> q a cycle behind b, z not in the graph."""
    graph = {"a": [], "b": ["a", "gone"], "c": ["b", "a"], "d": [], "x": ["y"], "y": ["x"], "e": ["x"], "p": ["q", "b"], "q": ["p"]}
    tasks = spark.createDataFrame([("j", k, deps, at(0)) for k, deps in graph.items()] + [("j", "old", [], datetime(2026, 11, 1))], TASKS)
    runs = spark.createDataFrame([("j", 1, at(1), at(5), "FAILED"), ("j", 2, at(6), at(7), "SUCCEEDED"), ("none", 3, at(1), at(2), "TIMED_OUT")], RUNS)
    states = [("a", 1, "FAILED"), ("a", 2, "SUCCEEDED"), ("b", 1, "SUCCEEDED"), ("b", 3, "FAILED"), ("c", 1, "SUCCEEDED"), ("d", 1, "SUCCEEDED")]
    states += [("x", 1, "SUCCEEDED"), ("y", 1, "SUCCEEDED"), ("p", 1, "SUCCEEDED"), ("q", 1, "SUCCEEDED"), ("z", 1, None)]
    attempts = [("j", 1, n, k, at(h), at(h + 1), state, 1) for n, (k, h, state) in enumerate(states)] + [("j", 2, 99, "a", at(6), at(7), "FAILED", 1)]
    found = analytics.repair_run_plan(runs, spark.createDataFrame(attempts, TASK_RUNS), tasks).collect()
    expected = {"b": ("FAILED", 1), "c": ("SUCCEEDED", 2), "e": (None, 1), "p": ("SUCCEEDED", None), "q": ("SUCCEEDED", None), "z": (None, 1)}
    assert {r.task_key: (r.last_state, r.step) for r in found} == expected
    assert len(found) == len(expected) and {(r.job_run_id, r.job_id) for r in found} == {(1, "j")}


def test_restated_sales_equal_a_recomputation_of_each_day(spark, odd):
    customers, orders = (read_table(spark, odd, f"landed_{e}") for e in ("customers", "orders"))
    found = defaultdict(dict)
    for r in reports.sales_as_reported(customers, orders).collect():
        assert r.order_month not in found[r.reported_on]
        found[r.reported_on][r.order_month] = (r.orders, r.total_amount)
    days = sorted(found)
    assert len(days) > 3
    for day in (days[0], days[len(days) // 3], days[len(days) // 2], days[-1]):
        c, o = (df.where(utc_date("_ingested_at") <= F.lit(day)) for df in (customers, orders))
        counted = sales.completed_orders_of_refined_customers(sales.refine_customers(c), sales.refine_orders(o))
        months = counted.groupBy(F.trunc("order_date", "month").alias("m")).agg(F.count("*").alias("n"), F.sum("amount").alias("t"))
        assert found[day] == {r.m: (r.n, r.t) for r in months.collect()}, day
