"""Every batch report against its reference SQL, on the generated tables and on the odd copy."""

from __future__ import annotations

from decimal import Decimal

import pytest
from strata.plans import checks, deliveries, monitoring, quality, reports

QUERIES = {
    "rule_violation_counts": quality.run_rule_violation_counts,
    "order_status_warnings": quality.run_order_status_warnings,
    "order_quarantine": quality.run_order_quarantine,
    "layer_row_accounting": quality.run_layer_row_accounting,
    "batch_defect_counts": quality.run_batch_defect_counts,
    "duplicate_delivery_rows": quality.run_duplicate_delivery_rows,
    "key_quality_profile": quality.run_key_quality_profile,
    "bronze_column_profile": quality.run_bronze_column_profile,
    "quarantine_rates": checks.run_quarantine_rates,
    "reconcile_totals": checks.run_reconcile_totals,
    "delivery_calendar": deliveries.run_delivery_calendar,
    "order_status_mix_by_batch": deliveries.run_order_status_mix_by_batch,
    "late_order_deliveries": deliveries.run_late_order_deliveries,
    "quarantine_rate_by_batch": deliveries.run_quarantine_rate_by_batch,
    "quarantine_rate_anomalies": deliveries.run_quarantine_rate_anomalies,
    "completed_orders_missing_from_gold": reports.run_completed_orders_missing_from_gold,
    "customers_without_completed_orders": reports.run_customers_without_completed_orders,
    "segment_sales_summary": reports.run_segment_sales_summary,
    "daily_completed_sales": reports.run_daily_completed_sales,
    "top_customers_by_sales": reports.run_top_customers_by_sales,
    "customer_version_history": reports.run_customer_version_history,
    "order_status_transitions": reports.run_order_status_transitions,
    "job_run_history": monitoring.run_job_run_history,
    "job_run_history_once_per_job": monitoring.run_job_run_history_once_per_job,
    "task_duration_trend": monitoring.run_task_duration_trend,
    "daily_usage": monitoring.run_daily_usage,
    "dataflow_update_history": monitoring.run_dataflow_update_history,
    "current_job_names": monitoring.run_current_job_names,
    "job_run_summary": monitoring.run_job_run_summary,
    "task_run_summary": monitoring.run_task_run_summary,
    "job_failure_rates": monitoring.run_job_failure_rates,
    "consecutive_failure_streaks": monitoring.run_consecutive_failure_streaks,
    "usage_by_job_name": monitoring.run_usage_by_job_name,
    "usage_pivot_by_sku": monitoring.run_usage_pivot_by_sku,
    "dataflow_update_summary": monitoring.run_dataflow_update_summary,
    "delivery_lag_by_file": deliveries.run_delivery_lag_by_file,
    "usage_corrections_by_date": monitoring.run_usage_corrections_by_date,
    "pipeline_update_durations": monitoring.run_pipeline_update_durations,
    "delivery_preview": deliveries.run_delivery_preview,
    "usage_by_pipeline_name": monitoring.run_usage_by_pipeline_name,
    "segment_daily_sales": reports.run_segment_daily_sales,
}


def test_exported_files_keep_values_exactly(spark, odd):
    """Dated files read back with the ingest schema give the delivered order rows, spaces and case kept."""
    from strata.functions.columns import batch_date
    from strata.plans.sales import ORDER_COLUMNS
    from strata.sources import landing
    from strata.sources.tables import fresh_dir, read_table

    columns = [c for c in ORDER_COLUMNS if not c.startswith("_")]
    orders = read_table(spark, odd, "landed_orders").withColumn("batch_date", batch_date("_source_file"))
    folder = fresh_dir(spark, "export_test")
    landing.export_dated_csv(orders, folder, "orders", "batch_date", columns)
    back = spark.read.schema(landing.ORDER_SCHEMA).options(**landing.READ_OPTIONS).csv(landing.entity_glob(folder, "orders"))
    assert sorted(back.collect(), key=repr) == sorted(orders.select(*columns).collect(), key=repr)


def test_streaks_cross_partition_boundaries(spark):
    """A single job whose runs span many range partitions gives the same streaks as a sequential scan."""
    from datetime import datetime, timedelta

    from strata.plans import monitoring

    states = ["FAILED"] * 5 + ["SUCCEEDED"] + ["TIMED_OUT", "FAILED", "FAILED"] + ["CANCELLED"] + ["FAILED"] * 2 + ["SUCCEEDED"] + ["FAILED"] * 7
    start = datetime(2026, 10, 1)
    rows = [(i, "hot", start + timedelta(hours=i), s) for i, s in enumerate(states)]
    rows += [(100 + i, "other", start + timedelta(hours=i), "FAILED") for i in range(4)]
    summary = spark.createDataFrame(rows, "run_id long, job_id string, start_time timestamp, result_state string")
    got = sorted((r.job_id, r.first_run_id, r.runs) for r in monitoring.consecutive_failure_streaks(summary).collect())
    assert got == [("hot", 0, 5), ("hot", 6, 3), ("hot", 13, 7), ("other", 100, 4)]
    from strata.operators import sequences

    found = sequences.streaks(summary, "job_id", ["start_time", "run_id"], summary.result_state.isin("FAILED", "TIMED_OUT"), partitions=7)
    assert sorted((r.job_id, r._first.run_id, r.length) for r in found.collect() if r.length >= 3) == got


def test_sequence_helpers_stitch_partition_edges(spark):
    """One hot key spread over many range partitions: neighbours and running counts match a sequential scan."""
    from strata.operators import sequences

    rows = [("hot", i, f"s{i % 3}") for i in range(200)] + [("a", i, "x") for i in range(3)] + [("z", i, "y") for i in range(5)]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    r = sequences.ranged(df, "k", ["t"], partitions=9)
    assert r.where("k = 'hot'").select("_part").distinct().count() > 3
    got = sequences.running_count(sequences.neighbours(r, "k", ["t"], ["v"]), "k", ["t"]).collect()
    for row in got:
        assert row._count == row.t + 1
        assert (row._prev is None) == (row.t == 0)
        if row._prev is not None:
            assert row._prev.v == dict(((k, t), v) for k, t, v in rows)[(row.k, row.t - 1)]
        last = max(t for k, t, _ in rows if k == row.k)
        assert (row._next is None) == (row.t == last)


def test_segment_average_is_rounded_once(spark):
    """Made-up sums whose sixth decimal changes if the quotient is rounded before."""
    rows = [("a", Decimal("0.01"), 20001), ("b", Decimal("0.01"), 20000), ("c", Decimal("10.00"), 3)]
    got = reports.segment_sales_summary(spark.createDataFrame(rows, "segment string, total_amount decimal(20,2), order_count long"))
    assert {r.segment: float(r.avg_order_amount) for r in got.collect()} == {"a": 0.0, "b": 0.000001, "c": 3.333333}
