"""Graph, approximate and anomaly jobs over the task, usage and order tables.

- Task graphs: the depth of every task in its job's latest dependency graph (cycles and what
  depends on them get no depth), per job run the longest chain of task execution times, and per
  failed run the tasks to repeat, in order.
- Approximate statistics that stay cheap at any size: distinct ordering customers per day,
  duration quantiles per task, amount quartiles per status, and customers holding a large share of
  all orders (the keys that would skew a join on ``customer_id``).
- Robust anomalies: task runs far from the median of the same task of the same job, measured in
  median absolute deviations.
- A short-term usage forecast per compute type from a linear trend over recent days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import graph, stats
from strata.plans import monitoring, sales
from strata.sources.tables import read_table


def task_dependency_levels(job_tasks: DataFrame) -> DataFrame:
    return graph.dependency_levels(graph.latest_task_graph(job_tasks))


def task_critical_path(task_runs: DataFrame, job_tasks: DataFrame) -> DataFrame:
    tasks = graph.latest_task_graph(job_tasks)
    plans = graph.job_plans(tasks, graph.dependency_levels(tasks))
    return graph.critical_paths(monitoring.collapse_task_runs(task_runs), plans)


def repair_run_plan(job_runs: DataFrame, task_runs: DataFrame, job_tasks: DataFrame) -> DataFrame:
    """For each failed or timed-out job run, the tasks to repeat and the step at which each can start.

    A task is repeated if its last attempt in the run didn't succeed, or if it depends on one that is
    repeated. Tasks of the same step can run side by side; those on a cycle or behind one have no step.
    Tasks that ran but are no longer in the job's graph have no dependencies.
    """
    runs = monitoring.collapse_job_runs(job_runs).where(F.col("result_state").isin(*monitoring.FAILED_STATES))
    runs = runs.select(F.col("run_id").alias("job_run_id"), "job_id").checkpoint()
    attempts = monitoring.collapse_task_runs(task_runs).join(runs, "job_run_id", "left_semi")
    last = attempts.groupBy("job_run_id", "task_key").agg(F.max(F.struct("start_time", "run_id", "result_state"))["result_state"].alias("last_state"))
    planned = runs.join(graph.latest_task_graph(job_tasks), "job_id").select("job_run_id", "task_key", "depends_on_keys")
    # The graph operators tell graphs apart by job_id; here every run has its own.
    tasks = planned.join(last, ["job_run_id", "task_key"], "full").withColumnRenamed("job_run_id", "job_id").checkpoint()
    _, edges, _ = graph.graph_edges(tasks)
    undone = tasks.where(~F.col("last_state").eqNullSafe(F.lit("SUCCEEDED")))
    repeated = tasks.join(graph.with_dependents(undone, edges.checkpoint()), ["job_id", "task_key"], "left_semi").checkpoint()
    steps = graph.dependency_levels(repeated).select(F.col("job_id").alias("job_run_id"), "task_key", (F.col("level") + 1).alias("step"))
    states = repeated.select(F.col("job_id").alias("job_run_id"), "task_key", "last_state")
    return states.join(steps, ["job_run_id", "task_key"]).join(runs, "job_run_id").select("job_run_id", "task_key", "job_id", "last_state", "step")


def approx_daily_active_customers(raw_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers per order date (HyperLogLog++, about 1% relative error)."""
    return stats.approx_distinct_per_group(raw_orders, "order_date", "customer_id", rsd).withColumnRenamed(
        "approx_distinct", "approx_customers"
    )


def approx_task_duration_quantiles(task_summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    timed = task_summary.where(F.col("execution_seconds").isNotNull())
    q = stats.approx_quantiles(timed, "task_key", "execution_seconds", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], accuracy)
    return q.select("task_key", F.col("n").alias("runs"), *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p90", "p99")])


def approx_order_amount_quantiles(refined_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = stats.approx_quantiles(refined_orders, "status", "amount", [0.25, 0.5, 0.75], ["p25", "p50", "p75"], accuracy)
    return q.select("status", F.col("n").alias("orders"), *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("p25", "p50", "p75")])


def heavy_hitter_customers(raw_orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    return stats.heavy_hitters(raw_orders, "customer_id", min_share)


def task_duration_anomalies(task_summary: DataFrame, min_runs: int = 10, k: float = 5.0) -> DataFrame:
    flagged = stats.robust_outliers(task_summary, ["job_id", "task_key"], "execution_seconds", min_runs, k)
    return flagged.select(
        "run_id",
        "job_id",
        "task_key",
        "execution_seconds",
        F.col("median_value").alias("median_seconds"),
        F.col("mad_value").alias("mad_seconds"),
    )


def daily_usage_forecast(usage: DataFrame, horizon: int = 7, history: int = 28) -> DataFrame:
    """Next ``horizon`` days of usage per sku from a linear trend over the last ``history`` days of the table.

    A record delivered twice (same ``record_id``) counts once; corrections count signed, as billed.
    """
    last = usage.agg(F.max("usage_date")).scalar()
    recent = usage.where(F.col("usage_date") > F.date_sub(last, history))
    daily = recent.dropDuplicates(["record_id"]).groupBy("sku_name", "usage_date").agg(F.sum("usage_quantity").alias("usage"))
    return stats.linear_forecast(daily, "sku_name", "usage_date", "usage", horizon, history).select(
        "sku_name", "forecast_date", F.col("forecast").alias("forecast_usage"), "slope", "days_seen"
    )


# Query jobs ----------------------------------------------------------------------------------


def run_task_dependency_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_dependency_levels(read_table(spark, tables_dir, "job_tasks"))


def run_task_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_critical_path(read_table(spark, tables_dir, "task_runs"), read_table(spark, tables_dir, "job_tasks"))


def run_approx_daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_daily_active_customers(read_table(spark, tables_dir, "landed_orders"))


def run_approx_task_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_task_duration_quantiles(monitoring.collapse_task_runs(read_table(spark, tables_dir, "task_runs")))


def run_approx_order_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_order_amount_quantiles(sales.refine_orders(read_table(spark, tables_dir, "landed_orders")))


def run_heavy_hitter_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_hitter_customers(read_table(spark, tables_dir, "landed_orders"))


def run_task_duration_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return task_duration_anomalies(monitoring.collapse_task_runs(read_table(spark, tables_dir, "task_runs")))


def run_daily_usage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_usage_forecast(read_table(spark, tables_dir, "usage_records"))


def run_repair_run_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_run_plan(*(read_table(spark, tables_dir, name) for name in ("job_runs", "task_runs", "job_tasks")))
