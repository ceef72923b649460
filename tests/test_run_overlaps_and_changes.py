"""Hand-worked cases: overlapping runs, usage by outcome, changes and lineage of the summary, plain decimal text."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions.columns import shortest_text
from strata.plans import monitoring, sales
from strata.sources.tables import TableStore, fresh_dir, read_table

SLICES = "job_id string, run_id long, period_start_time timestamp, period_end_time timestamp, result_state string"


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2026, 12, 1, hour, minute)


def test_overlaps_count_each_run_once(spark):
    """Job a: 1 to 3 o'clock, two runs within it, one that starts as it ends; job b: one after the other."""
    slices = [("a", 1, at(1), at(2), None), ("a", 1, at(2), at(3), "SUCCEEDED"), ("a", 1, at(2), at(3), "SUCCEEDED")]
    slices += [("a", 2, at(2), at(2, 30), "FAILED"), ("a", 3, at(2), at(2, 10), "FAILED"), ("a", 4, at(3), at(4), "SUCCEEDED")]
    slices += [("b", 5, at(1), at(2), "SUCCEEDED"), ("b", 6, at(2), at(3), "SUCCEEDED")]
    slices += [("c", 7, at(1), at(2), "SUCCEEDED"), ("c", 8, at(1, 30), at(1, 30), "FAILED")]
    names = spark.createDataFrame([("a", "old", at(0)), ("a", "new", at(1))], "job_id string, name string, change_time timestamp")
    found = monitoring.overlapping_job_runs(monitoring.collapse_job_runs(spark.createDataFrame(slices, SLICES)), names)
    assert sorted(map(tuple, found.collect())) == [("a", "new", 4, 2, 3), ("c", None, 2, 1, 1)]


def test_usage_is_split_by_time_and_adds_up(spark):
    slices = [("a", 1, at(1), at(4), "SUCCEEDED"), ("a", 1, at(1), at(4), "SUCCEEDED"), ("a", 2, at(5), at(6), None)]
    day, other = date(2026, 12, 1), date(2026, 12, 2)
    usage = [("r1", day, 8, ("a", None)), ("r1", day, 8, ("a", None)), ("r2", other, 5, ("a", None)), ("r3", day, 1, ("b", None)), ("r4", day, 9, (None, "p"))]
    usage = spark.createDataFrame(usage, "record_id string, usage_date date, usage_quantity int, usage_metadata struct<job_id: string, pipeline_id: string>")
    found = monitoring.job_usage_by_outcome(usage, spark.createDataFrame(slices, SLICES)).collect()
    assert sorted(map(tuple, found)) == [("a", "NO_RUN", 0, 5.0), ("a", "SUCCEEDED", 1, 6.0), ("a", "UNFINISHED", 1, 2.0), ("b", "NO_RUN", 0, 1.0)]


def test_changes_turn_the_old_summary_into_the_new(spark, odd):
    customers, orders = (read_table(spark, odd, f"landed_{e}") for e in ("customers", "orders"))
    known = F.col("_ingested_at") <= F.lit("2026-12-01 00:00:00").cast("timestamp")
    before = sales.customer_sales_summary(sales.refine_customers(customers.where(known)), sales.refine_orders(orders.where(known)))
    after = sales.customer_sales_summary(sales.refine_customers(customers), sales.refine_orders(orders))
    old, new = ({r.customer_id: tuple(r) for r in df.collect()} for df in (before, after))
    changes = sales.summary_changes(before, after).collect()
    applied = dict(old)
    for r in changes:
        assert (r.change == "added") == (r.customer_id not in old) and old.get(r.customer_id) != new.get(r.customer_id)
        applied.pop(r.customer_id, None)
        if r.change != "removed":
            applied[r.customer_id] = (r.customer_id, *r[2:9])
    assert applied == new and {r.change for r in changes} >= {"added", "updated"}
    assert sum(r.amount_change for r in changes) == sum(r[4] for r in new.values()) - sum(r[4] for r in old.values())


def test_lineage_adds_up_to_each_total(spark, odd):
    customers, orders = sales.refine_customers(read_table(spark, odd, "landed_customers")), sales.refine_orders(read_table(spark, odd, "landed_orders"))
    totals = {r.customer_id: r.total_amount for r in sales.customer_sales_summary(customers, orders).collect()}
    found: dict[str, Decimal] = {}
    for r in sales.summary_lineage(customers, orders).collect():
        found[r.customer_id] = found.get(r.customer_id, Decimal(0)) + r.amount
    assert found == totals


def test_a_dashboard_is_replaced_as_a_whole(spark, odd):
    root = fresh_dir(spark, "dashboard")
    for _ in range(2):
        monitoring.publish_monitoring_reports(spark, odd, root, name="Sales", as_of=monitoring.AS_OF)
    stored = TableStore(spark, root).read("monitoring_reports").groupBy("report").count().collect()
    assert {r.report: r["count"] for r in stored}["job_run_history"] == monitoring.run_job_run_history(spark, odd).count()
    assert len(stored) == 4


def test_plain_text_of_doubles(spark):
    values = {1e8: "100000000", 12.5: "12.5", 1e30: "1" + "0" * 30, -1e-12: "-0.000000000001", 0.05: "0.05", 0.0: "0", -3.0: "-3", 123456789.25: "123456789.25", float("nan"): None}
    found = spark.createDataFrame([(v,) for v in values], "x double").select(shortest_text("x")).collect()
    assert [r[0] for r in found] == list(values.values())
