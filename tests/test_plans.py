"""Physical plans: core jobs stay in the JVM, keep the map-side top-1, and push filters to the scan."""

from __future__ import annotations

import pytest

from strata.plans import checks, deliveries, monitoring, quality, reports, sales
from strata.sources.tables import read_table


def summary(spark, tables):
    customers = sales.refine_customers(read_table(spark, tables, "landed_customers"))
    return sales.customer_sales_summary(customers, sales.refine_orders(read_table(spark, tables, "landed_orders")))


JVM_ONLY = {
    "latest_order_versions": sales.run_latest_order_versions,
    "customer_sales_summary": summary,
    "rule_violation_counts": quality.run_rule_violation_counts,
    "quarantine_rates": checks.run_quarantine_rates,
    "reconcile_totals": checks.run_reconcile_totals,
    "delivery_calendar": deliveries.run_delivery_calendar,
    "completed_orders_missing_from_gold": reports.run_completed_orders_missing_from_gold,
    "job_run_history": monitoring.run_job_run_history,
    "task_run_summary": monitoring.run_task_run_summary,
    "dataflow_update_summary": monitoring.run_dataflow_update_summary,
    "usage_pivot_by_sku": monitoring.run_usage_pivot_by_sku,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_in_plan(spark, sf0001, name):
    plan = _plan(JVM_ONLY[name](spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_refined_tables_limit_before_the_shuffle(spark, sf0001):
    for df in (sales.run_latest_customer_versions(spark, sf0001), sales.run_latest_order_versions(spark, sf0001)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def test_trailing_window_reaches_the_scan(spark, sf0001):
    plan = _plan(monitoring.run_job_run_history(spark, sf0001))
    assert "PushedFilters: [IsNotNull(period_start_time), GreaterThanOrEqual(period_start_time" in plan


def test_summary_aggregates_orders_before_the_join(spark, sf0001):
    plan = _plan(summary(spark, sf0001))
    join_at = plan.find("Join")
    assert "partial_sum" in plan[join_at:], "orders must be partially aggregated below the join"
