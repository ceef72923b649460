"""Graph and anomaly jobs against reference SQL; approximate jobs against exact answers and their error bounds."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows, reference_sql
from strata.operators import graph
from strata.plans import analytics

EXACT = {
    "task_dependency_levels": analytics.run_task_dependency_levels,
    "task_critical_path": analytics.run_task_critical_path,
    "task_duration_anomalies": analytics.run_task_duration_anomalies,
}


@pytest.mark.parametrize("name", sorted(EXACT))
def test_matches_reference_sql(spark, sf001, odd, name):
    for tables in (sf001, odd):
        assert_same_rows(EXACT[name](spark, tables), tables, reference_sql(name))


def test_levels_cycles_and_dangling(spark):
    rows = [
        ("j", "a", [], 1),
        ("j", "b", ["a"], 1),
        ("j", "c", ["a", "b", "ghost"], 1),
        ("j", "x", ["y"], 1),
        ("j", "y", ["x"], 1),
        ("j", "z", ["y", "a"], 1),
        ("j", "old", [], 0),
    ]
    tasks = spark.createDataFrame(rows, "job_id string, task_key string, depends_on_keys array<string>, t int").selectExpr(
        "job_id", "task_key", "depends_on_keys", "timestamp_seconds(t) AS change_time"
    )
    got = {r.task_key: (r.level, r.dangling) for r in analytics.task_dependency_levels(tasks).collect()}
    assert got == {"a": (0, 0), "b": (1, 0), "c": (2, 1), "x": (None, 0), "y": (None, 0), "z": (None, 0)}


def test_critical_path_small_run(spark):
    tasks = spark.createDataFrame(
        [("j", "a", []), ("j", "b", ["a"]), ("j", "c", ["a"]), ("j", "d", ["b", "c"]), ("j", "unused", [])],
        "job_id string, task_key string, depends_on_keys array<string>",
    ).selectExpr("*", "timestamp_seconds(0) AS change_time")
    summary = spark.createDataFrame(
        [(1, "j", 10, "a", 5), (2, "j", 10, "b", 1), (3, "j", 10, "c", 7), (4, "j", 10, "d", 2), (5, "j", 10, "extra", 20), (6, "j", 10, "b", None)],
        "run_id long, job_id string, job_run_id long, task_key string, execution_seconds long",
    )
    t = graph.latest_task_graph(tasks)
    result = graph.critical_paths(summary, graph.job_plans(t, graph.dependency_levels(t))).collect()
    assert [(r.job_run_id, r.total_seconds, r.critical_seconds) for r in result] == [(10, 35, 20)]


def _exact(tables, sql):
    return {r[0]: r[1:] for r in duckdb_rows(tables, sql)[1]}


def test_approx_daily_active_customers_within_5_percent(spark, sf001, odd):
    for tables in (sf001, odd):
        exact = _exact(tables, "SELECT order_date, count(DISTINCT customer_id) FROM landed_orders WHERE order_date IS NOT NULL GROUP BY 1")
        got = {r.order_date: r.approx_customers for r in analytics.run_approx_daily_active_customers(spark, tables).collect()}
        assert set(got) == set(exact)
        for d, (n,) in exact.items():
            assert abs(got[d] - n) <= 0.05 * n


def _rank_ok(values, got, q, n):
    below = sum(v < got for v in values)
    at_or_below = sum(v <= got for v in values)
    target = q * n
    return below - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_approx_task_quantiles_within_rank_error(spark, sf001):
    _, rows = duckdb_rows(
        sf001,
        "SELECT task_key, list(s ORDER BY s) FROM (SELECT run_id, min(task_key) AS task_key, sum(execution_duration_seconds) AS s "
        "FROM (SELECT DISTINCT * FROM task_runs) GROUP BY run_id) WHERE s IS NOT NULL GROUP BY 1",
    )
    exact = dict(rows)
    got = analytics.run_approx_task_duration_quantiles(spark, sf001).collect()
    assert {r.task_key for r in got} == set(exact)
    for r in got:
        values = exact[r.task_key]
        assert r.runs == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values and _rank_ok(values, v, q, len(values))


def test_approx_amount_quantiles_within_rank_error(spark, sf001):
    sql = reference_sql("refine_orders")
    _, rows = duckdb_rows(sf001, f"SELECT status, list(amount ORDER BY amount) FROM ({sql}) GROUP BY 1")
    exact = {k: v for k, v in rows}
    got = analytics.run_approx_order_amount_quantiles(spark, sf001).collect()
    assert {r.status for r in got} == set(exact)
    for r in got:
        values = exact[r.status]
        assert r.orders == len(values)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert v in values and _rank_ok(values, v, q, len(values))


def test_heavy_hitters_bounds(spark, sf001, odd):
    for tables in (sf001, odd):
        _, rows = duckdb_rows(tables, "SELECT customer_id, count(*), sum(count(*)) OVER () FROM landed_orders GROUP BY 1")
        total = rows[0][2]
        exact = {k: n for k, n, _ in rows if k is not None}
        got = {r.customer_id: r for r in analytics.run_heavy_hitter_customers(spark, tables).collect()}
        for k, n in exact.items():
            if n >= 0.01 * total:
                assert k in got
            if n < 0.009 * total:
                assert k not in got
        for k, r in got.items():
            assert abs(r.approx_rows - exact[k]) <= 0.001 * total
            assert abs(r.share - r.approx_rows / total) < 1e-12


def test_forecast_has_a_week_per_sku(spark, sf001):
    got = analytics.run_daily_usage_forecast(spark, sf001).collect()
    skus = {r.sku_name for r in got}
    assert skus and all(sum(1 for r in got if r.sku_name == s) == 7 for s in skus)
    assert all(r.forecast_usage >= 0 for r in got)


def test_forecast_recovers_an_exact_trend(spark):
    """Made-up usage on a straight line per sku: the forecast is the line continued, floored at zero."""
    from datetime import date, timedelta
    from decimal import Decimal

    from strata.plans import analytics

    start = date(2026, 11, 1)
    rows = []
    for day in range(40):
        rows.append((f"r{day}a", start + timedelta(days=day), "JOBS_COMPUTE", Decimal(10 + 2 * day), "ORIGINAL", ("1", None)))
        rows.append((f"r{day}b", start + timedelta(days=day), "SQL_COMPUTE", Decimal(max(0, 30 - day)), "ORIGINAL", (None, None)))
    usage = spark.createDataFrame(
        rows,
        "record_id string, usage_date date, sku_name string, usage_quantity decimal(18,2), record_type string, "
        "usage_metadata struct<job_id:string, pipeline_id:string>",
    )
    got = {(r.sku_name, r.forecast_date): r.forecast_usage for r in analytics.daily_usage_forecast(usage).collect()}
    last = start + timedelta(days=39)
    for h in range(1, 8):
        assert got[("JOBS_COMPUTE", last + timedelta(days=h))] == pytest.approx(10 + 2 * (39 + h))
        assert got[("SQL_COMPUTE", last + timedelta(days=h))] == 0.0
