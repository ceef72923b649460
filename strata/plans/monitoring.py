"""Operational reports over job, task and pipeline timelines and compute usage records.

Timelines hold one row per hour slice of a run; only a run's last slice carries its final state.
``collapse`` turns slices into one row per run with a single aggregate: the final state is the
``max`` of ``struct(start, state)`` over slices that have a state, which Spark aggregates partially
in every map task, so a job with many runs does not load one reducer.

Name lookups (``job_names``, ``pipeline_names``) are small dimensions of a few rows per id. Joins to
them are semi joins or joins to distinct id sets; adaptive execution broadcasts them once their
measured size is under the broadcast threshold and falls back to a sort-merge join otherwise.
Cut-offs are compared on the raw timestamps so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import day, days_before, instant, utc_date
from strata.operators import sequences
from strata.sources.tables import TableStore, read_table, shared_dir

# Report time of the query jobs when none is given.
AS_OF = "2026-12-31T12:00:00+00:00"
AS_OF_DATE = "2026-12-31"
TRAILING_DAYS = 30
FAILED_STATES = ("FAILED", "TIMED_OUT")
SKUS = ("JOBS_COMPUTE", "PIPELINE_COMPUTE", "SQL_COMPUTE", "ALL_PURPOSE_COMPUTE")
# The jobs and pipeline whose usage the daily usage report follows.
WATCHED_JOB_IDS = ("900000000031337", "900000000062674", "900000000125348")
WATCHED_PIPELINE_IDS = ("5e1f0c2a-7b3d-4c8e-9a61-2f4b8d0c1e77",)


def cutoff(as_of: datetime | str | None, days: int) -> Column:
    """Inclusive start of a trailing window of ``days`` days ending at ``as_of``, by default now (no upper bound)."""
    return days_before(F.current_timestamp() if as_of is None else instant(as_of), days)


def matching(names: DataFrame, id_column: str, pattern: str) -> DataFrame:
    """Rows of a name history whose name matches a case-sensitive LIKE pattern (null names never match)."""
    return names.where(F.col("name").like(pattern))


def final_state(start: str = "period_start_time", state: str = "result_state") -> Column:
    """State of the latest slice that has one (ties: greatest state text); null when none has."""
    return F.max(F.when(F.col(state).isNotNull(), F.struct(F.col(start), F.col(state))))[state]


def current_names(names: DataFrame, id_column: str) -> DataFrame:
    """Per id, the name of its latest change, that change's time, and the number of distinct names seen.

    An id has a handful of name changes, so one hash partitioning by id serves the distinct count
    and the latest-change aggregate in a single shuffle.
    """
    return names.repartition(id_column).groupBy(id_column).agg(
        F.max(F.struct("change_time", "name")).alias("_latest"), F.count_distinct("name").alias("names_seen")
    ).select(id_column, F.col("_latest.name").alias("name"), F.col("_latest.change_time").alias("change_time"), "names_seen")


def run_history(
    runs: DataFrame,
    names: DataFrame,
    id_column: str,
    pattern: str,
    as_of: datetime | str | None,
    days: int,
    date_name: str,
    count_name: str,
    once_per_id: bool,
) -> DataFrame:
    """Daily count of finished timeline rows by state for ids with a matching name.

    With ``once_per_id=False`` a row counts once per distinct matching name of its id, so a renamed
    job counts twice; with ``True`` it counts once.
    """
    recent = runs.where((F.col("period_start_time") >= cutoff(as_of, days)) & F.col("result_state").isNotNull())
    wanted = matching(names, id_column, pattern)
    if once_per_id:
        joined = recent.join(wanted.select(id_column), id_column, "left_semi")
    else:
        joined = recent.join(wanted.select(id_column, "name").distinct(), id_column, "inner")
    return (
        joined.groupBy(utc_date("period_start_time").alias(date_name), "result_state")
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(date_name, "result_state")
    )


def job_run_history(
    job_runs: DataFrame,
    job_names: DataFrame,
    pattern: str = "%Sales%",
    as_of: datetime | str | None = None,
    days: int = TRAILING_DAYS,
    once_per_job: bool = False,
) -> DataFrame:
    return run_history(job_runs, job_names, "job_id", pattern, as_of, days, "run_date", "run_count", once_per_job)


def pipeline_update_history(
    updates: DataFrame, pipeline_names: DataFrame, pattern: str = "%Sales%", as_of: datetime | str | None = None, days: int = TRAILING_DAYS
) -> DataFrame:
    return run_history(updates, pipeline_names, "pipeline_id", pattern, as_of, days, "update_date", "update_count", True)


def task_duration_trend(
    task_runs: DataFrame,
    job_names: DataFrame,
    pattern: str = "%Sales%Orchestration%",
    as_of: datetime | str | None = None,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Every task run duration of matching jobs in the trailing window, unaggregated."""
    recent = task_runs.where(
        (F.col("period_start_time") >= cutoff(as_of, days)) & F.col("execution_duration_seconds").isNotNull()
    )
    jobs = matching(job_names, "job_id", pattern).select("job_id")
    return (
        recent.join(jobs, "job_id", "left_semi")
        .select(utc_date("period_start_time").alias("run_date"), "task_key", "execution_duration_seconds")
        .orderBy("run_date", "task_key", "execution_duration_seconds")
    )


def daily_usage(
    usage: DataFrame,
    job_ids: Sequence[str] = WATCHED_JOB_IDS,
    pipeline_ids: Sequence[str] = WATCHED_PIPELINE_IDS,
    as_of: date | str | None = None,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """Daily usage of the listed jobs or pipelines from ``as_of - days`` on, by default as of today (all record types, signed)."""
    listed = F.col("usage_metadata.job_id").isin(list(job_ids)) | F.col("usage_metadata.pipeline_id").isin(list(pipeline_ids))
    return (
        usage.where((F.col("usage_date") >= F.date_sub(utc_date(F.current_timestamp()) if as_of is None else day(as_of), days)) & listed)
        .groupBy("usage_date")
        .agg(F.sum("usage_quantity").cast("decimal(28,2)").alias("total_usage"))
        .orderBy("usage_date")
    )


def collapse_job_runs(job_runs: DataFrame) -> DataFrame:
    """One row per job run from its slices: job, start, end, whole-second duration, slices and final state.

    Hash-partitioning by ``run_id`` once serves both the distinct-slice count and the per-run
    aggregate, so the plan has a single shuffle (a run has few slices, so a map-side combine would
    save little).
    """
    runs = job_runs.repartition("run_id").groupBy("run_id").agg(
        F.min("job_id").alias("job_id"),
        F.min("period_start_time").alias("start_time"),
        F.max("period_end_time").alias("end_time"),
        F.count_distinct("period_start_time").alias("slices"),
        final_state().alias("result_state"),
    )
    seconds = F.floor((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(1_000_000)).cast("bigint")
    return runs.select("run_id", "job_id", "start_time", "end_time", seconds.alias("duration_seconds"), "slices", "result_state")


def collapse_task_runs(task_runs: DataFrame) -> DataFrame:
    """One row per task run from its slices, summing execution time over distinct slices.

    Rows equal in ``(run_id, period_start_time)`` are copies. Hash-partitioning by ``run_id`` once
    serves both the copy removal and the per-run aggregate, so the plan has a single shuffle.
    """
    slices = task_runs.repartition("run_id").dropDuplicates(["run_id", "period_start_time"])
    return slices.groupBy("run_id").agg(
        F.min("job_id").alias("job_id"),
        F.min("job_run_id").alias("job_run_id"),
        F.min("task_key").alias("task_key"),
        F.min("period_start_time").alias("start_time"),
        F.max("period_end_time").alias("end_time"),
        F.sum("execution_duration_seconds").cast("bigint").alias("execution_seconds"),
        final_state().alias("result_state"),
    )


def job_failure_rates(
    run_summary: DataFrame, job_names: DataFrame, as_of: datetime | str | None = None, days: int = TRAILING_DAYS
) -> DataFrame:
    """Per job, finished runs started in the trailing window and the share that failed or timed out."""
    recent = run_summary.where((F.col("start_time") >= cutoff(as_of, days)) & F.col("result_state").isNotNull())
    per_job = recent.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("result_state").isin(*FAILED_STATES)).alias("failed_runs")
    )
    names = current_names(job_names, "job_id").select("job_id", "name")
    return per_job.join(names, "job_id", "left").select(
        "job_id", "name", "runs", "failed_runs", (F.col("failed_runs") / F.col("runs")).alias("failure_rate")
    )


def consecutive_failure_streaks(run_summary: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of consecutive failed or timed-out runs of a job, of at least ``min_length``.

    Runs of a job are ordered by (start_time, run_id); any other final state ends a streak. The
    sequence work is split by range, so a job with a large share of all runs uses many tasks.
    """
    finished = run_summary.where(F.col("result_state").isNotNull())
    found = sequences.streaks(finished, "job_id", ["start_time", "run_id"], F.col("result_state").isin(*FAILED_STATES))
    return found.where(F.col("length") >= min_length).select(
        "job_id",
        F.col("_first.run_id").alias("first_run_id"),
        F.col("_first.start_time").alias("streak_start"),
        F.col("_last.start_time").alias("streak_end"),
        F.col("length").cast("bigint").alias("runs"),
    )


def usage_by_job_name(usage: DataFrame, job_names: DataFrame) -> DataFrame:
    """Total usage and record count per job id over all time, with the job's current name."""
    per_job = (
        usage.where(F.col("usage_metadata.job_id").isNotNull())
        .groupBy(F.col("usage_metadata.job_id").alias("job_id"))
        .agg(F.sum("usage_quantity").cast("decimal(28,2)").alias("total_usage"), F.count(F.lit(1)).alias("records"))
    )
    names = current_names(job_names, "job_id").select("job_id", "name")
    return per_job.join(names, "job_id", "left").select("job_id", "name", "total_usage", "records")


def usage_pivot_by_sku(usage: DataFrame, skus: Sequence[str] = SKUS) -> DataFrame:
    """Daily usage with one column per listed compute type and the day's total over all types."""
    zero = F.lit(0).cast("decimal(28,2)")
    columns = [
        F.coalesce(F.sum(F.when(F.col("sku_name") == sku, F.col("usage_quantity"))).cast("decimal(28,2)"), zero).alias(sku.lower())
        for sku in skus
    ]
    return usage.groupBy("usage_date").agg(*columns, F.sum("usage_quantity").cast("decimal(28,2)").alias("total"))


def dataflow_update_summary(
    updates: DataFrame, pipeline_names: DataFrame, as_of: datetime | str | None = None, days: int = TRAILING_DAYS
) -> DataFrame:
    """Per pipeline, updates started in the trailing window by final state, its latest state and current name."""
    per_update = updates.groupBy("update_id").agg(
        F.min("pipeline_id").alias("pipeline_id"),
        F.min("period_start_time").alias("start"),
        final_state().alias("state"),
    )
    recent = per_update.where(F.col("start") >= cutoff(as_of, days))
    per_pipeline = recent.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count_if(F.col("state") == "COMPLETED").alias("completed"),
        F.count_if(F.col("state") == "FAILED").alias("failed"),
        F.count_if(F.col("state") == "CANCELED").alias("canceled"),
        F.max(F.struct("start", "update_id", "state"))["state"].alias("last_state"),
    )
    names = current_names(pipeline_names, "pipeline_id").select("pipeline_id", "name")
    return per_pipeline.join(names, "pipeline_id", "left").select(
        "pipeline_id", "name", "updates", "completed", "failed", "canceled", "last_state"
    )


# Query jobs ----------------------------------------------------------------------------------


def run_job_run_history(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return job_run_history(read_table(spark, tables_dir, "job_runs"), read_table(spark, tables_dir, "job_names"), **({"as_of": AS_OF} | options))


def run_job_run_history_once_per_job(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return job_run_history(
        read_table(spark, tables_dir, "job_runs"), read_table(spark, tables_dir, "job_names"), once_per_job=True, **({"as_of": AS_OF} | options)
    )


def run_task_duration_trend(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return task_duration_trend(read_table(spark, tables_dir, "task_runs"), read_table(spark, tables_dir, "job_names"), **({"as_of": AS_OF} | options))


def run_daily_usage(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return daily_usage(read_table(spark, tables_dir, "usage_records"), **({"as_of": AS_OF_DATE} | options))


def run_dataflow_update_history(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return pipeline_update_history(read_table(spark, tables_dir, "pipeline_updates"), read_table(spark, tables_dir, "pipeline_names"), **({"as_of": AS_OF} | options))


def run_current_job_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_names(read_table(spark, tables_dir, "job_names"), "job_id")


def run_job_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapse_job_runs(read_table(spark, tables_dir, "job_runs"))


def run_task_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collapse_task_runs(read_table(spark, tables_dir, "task_runs"))


def run_job_failure_rates(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return job_failure_rates(collapse_job_runs(read_table(spark, tables_dir, "job_runs")), read_table(spark, tables_dir, "job_names"), **({"as_of": AS_OF} | options))


def run_consecutive_failure_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consecutive_failure_streaks(collapse_job_runs(read_table(spark, tables_dir, "job_runs")))


def run_usage_by_job_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_by_job_name(read_table(spark, tables_dir, "usage_records"), read_table(spark, tables_dir, "job_names"))


def run_usage_pivot_by_sku(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_pivot_by_sku(read_table(spark, tables_dir, "usage_records"))


def run_dataflow_update_summary(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    return dataflow_update_summary(read_table(spark, tables_dir, "pipeline_updates"), read_table(spark, tables_dir, "pipeline_names"), **({"as_of": AS_OF} | options))


def usage_corrections_by_date(usage: DataFrame) -> DataFrame:
    """Per usage date: quantity first billed, retracted and restated, the net, and the records corrected.

    Repeated record ids count once; the net equals the sum over all record types.
    """
    distinct = usage.dropDuplicates(["record_id"])
    zero = F.lit(0).cast("decimal(28,2)")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("record_type") == kind, F.col("usage_quantity"))).cast("decimal(28,2)"), zero)

    return distinct.groupBy("usage_date").agg(
        total("ORIGINAL").alias("original"),
        total("RETRACTION").alias("retracted"),
        total("RESTATEMENT").alias("restated"),
        F.sum("usage_quantity").cast("decimal(28,2)").alias("net"),
        F.count_if(F.col("record_type") == "RETRACTION").alias("corrections"),
    )


def pipeline_update_durations(updates: DataFrame, pipeline_names: DataFrame) -> DataFrame:
    """Per pipeline over all updates: finished updates, and their mean and longest duration in seconds."""
    per_update = updates.groupBy("update_id").agg(
        F.min("pipeline_id").alias("pipeline_id"),
        F.min("period_start_time").alias("start"),
        F.max("period_end_time").alias("end"),
        final_state().alias("state"),
    ).where(F.col("state").isNotNull())
    seconds = (F.unix_micros("end") - F.unix_micros("start")) / F.lit(1_000_000.0)
    per_pipeline = per_update.groupBy("pipeline_id").agg(
        F.count(F.lit(1)).alias("updates"), F.avg(seconds).alias("mean_seconds"), F.max(seconds).alias("max_seconds")
    )
    names = current_names(pipeline_names, "pipeline_id").select("pipeline_id", "name")
    return per_pipeline.join(names, "pipeline_id", "left").select("pipeline_id", "name", "updates", "mean_seconds", "max_seconds")


def run_usage_corrections_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_corrections_by_date(read_table(spark, tables_dir, "usage_records"))


def run_pipeline_update_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pipeline_update_durations(read_table(spark, tables_dir, "pipeline_updates"), read_table(spark, tables_dir, "pipeline_names"))


def usage_by_pipeline_name(usage: DataFrame, pipeline_names: DataFrame) -> DataFrame:
    """Total usage and record count per pipeline id over all time, with the pipeline's current name."""
    per_pipeline = (
        usage.where(F.col("usage_metadata.pipeline_id").isNotNull())
        .groupBy(F.col("usage_metadata.pipeline_id").alias("pipeline_id"))
        .agg(F.sum("usage_quantity").cast("decimal(28,2)").alias("total_usage"), F.count(F.lit(1)).alias("records"))
    )
    names = current_names(pipeline_names, "pipeline_id").select("pipeline_id", "name")
    return per_pipeline.join(names, "pipeline_id", "left").select("pipeline_id", "name", "total_usage", "records")


def run_usage_by_pipeline_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage_by_pipeline_name(read_table(spark, tables_dir, "usage_records"), read_table(spark, tables_dir, "pipeline_names"))


def overlapping_job_runs(run_summary: DataFrame, job_names: DataFrame) -> DataFrame:
    """Jobs with runs that started while another was going, how many did, and how many went on at once.

    A run goes on from its start up to, but not including, its end. Starts and ends are swept in order of
    time, ends first, with a running count of open runs. The sweep is split by range, so a job with a
    large share of all runs uses many tasks. A run of no length is never open, but may start within
    another.
    """
    lasting = (F.col("end_time") > F.col("start_time")).cast("int")
    starts = run_summary.select("job_id", F.col("start_time").alias("at"), F.lit(1).alias("starts"), "run_id", lasting.alias("change"))
    ends = run_summary.where(lasting == 1).select("job_id", F.col("end_time").alias("at"), F.lit(0).alias("starts"), "run_id", F.lit(-1).alias("change"))
    order = ["at", "starts", "run_id"]
    swept = sequences.running_sum(sequences.ranged(starts.union(ends), "job_id", order), "job_id", order, F.col("change"), "open")
    per_job = swept.groupBy("job_id").agg(
        F.sum("starts").alias("runs"),
        F.count_if((F.col("starts") == 1) & (F.col("open") > F.col("change"))).alias("overlapping_runs"),
        F.max("open").alias("peak_runs"),
    )
    names = current_names(job_names, "job_id").select("job_id", "name")
    return per_job.where("overlapping_runs > 0").join(names, "job_id", "left").select("job_id", "name", "runs", "overlapping_runs", "peak_runs")


def job_usage_by_outcome(usage: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Each job's usage by the final state of the runs that it went into.

    The usage of a date is split over the job's runs of that date in proportion to their time. Runs
    without a final state are ``UNFINISHED``; usage of dates without run time is ``NO_RUN``. Repeated
    records and slices count once. A job's rows add up to its usage.
    """
    records = usage.where(F.col("usage_metadata.job_id").isNotNull()).dropDuplicates(["record_id"])
    billed = records.groupBy(F.col("usage_metadata.job_id").alias("job_id"), F.col("usage_date").alias("date")).agg(F.sum("usage_quantity").alias("quantity"))
    length = F.greatest(F.unix_micros("period_end_time") - F.unix_micros("period_start_time"), F.lit(0))
    by_run = job_runs.repartition("run_id")
    slices = by_run.dropDuplicates(["run_id", "period_start_time"]).groupBy("run_id", utc_date("period_start_time").alias("date")).agg(F.sum(length).alias("time"))
    states = by_run.groupBy("run_id").agg(F.min("job_id").alias("job_id"), F.coalesce(final_state(), F.lit("UNFINISHED")).alias("outcome"))
    of_date = Window.partitionBy("job_id", "date")
    timed = slices.where("time > 0").join(states, "run_id").withColumn("share", F.col("time") / F.sum("time").over(of_date))
    split = billed.join(timed, ["job_id", "date"], "left")
    return split.groupBy("job_id", F.coalesce("outcome", F.lit("NO_RUN")).alias("outcome")).agg(
        F.count_distinct("run_id").alias("runs"), F.sum(F.col("quantity").cast("double") * F.coalesce("share", F.lit(1.0))).alias("usage")
    )


def monitoring_reports(
    tables: Callable[[str], DataFrame],
    name: str = "Sales",
    job_ids: Sequence[str] = WATCHED_JOB_IDS,
    pipeline_ids: Sequence[str] = WATCHED_PIPELINE_IDS,
    as_of: datetime | str | None = None,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """``report, report_date, series, value``: the rows of the four reports for names that hold ``name``, by default as of now.

    ``tables`` gives each log table by its name.
    """
    moment = datetime.fromisoformat(as_of.replace("Z", "+00:00")) if isinstance(as_of, str) else as_of or datetime.now(timezone.utc)
    moment = moment.replace(tzinfo=timezone.utc) if moment.tzinfo is None else moment.astimezone(timezone.utc)
    reports = {
        "job_run_history": job_run_history(tables("job_runs"), tables("job_names"), f"%{name}%", moment, days),
        "task_duration_trend": task_duration_trend(tables("task_runs"), tables("job_names"), f"%{name}%Orchestration%", moment, days),
        "daily_usage": daily_usage(tables("usage_records"), job_ids, pipeline_ids, moment.date(), days).select("usage_date", F.lit(None).cast("string"), "total_usage"),
        "dataflow_update_history": pipeline_update_history(tables("pipeline_updates"), tables("pipeline_names"), f"%{name}%", moment, days),
    }
    rows = [df.toDF("report_date", "series", "value").select(F.lit(r).alias("report"), "report_date", "series", F.col("value").cast("decimal(28,2)").alias("value")) for r, df in reports.items()]
    return reduce(DataFrame.union, rows)


def publish_monitoring_reports(spark: SparkSession, tables_dir: str, root: str, **options) -> DataFrame:
    """Store the four reports as the dashboard's one table under ``root``, in place of the rows stored before."""
    store = TableStore(spark, root)
    return spark.read.parquet(store.publish(monitoring_reports(lambda name: read_table(spark, tables_dir, name), **options), "monitoring_reports"))


def run_overlapping_job_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlapping_job_runs(collapse_job_runs(read_table(spark, tables_dir, "job_runs")), read_table(spark, tables_dir, "job_names"))


def run_job_usage_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_usage_by_outcome(read_table(spark, tables_dir, "usage_records"), read_table(spark, tables_dir, "job_runs"))


def run_inventory_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard of the inventory jobs, one of them and one pipeline watched for usage."""
    return publish_monitoring_reports(
        spark,
        tables_dir,
        f"{shared_dir(spark)}/dashboards/inventory",
        name="Inventory",
        job_ids=["900000000125348"],
        pipeline_ids=["0a9b8c7d-6e5f-4a3b-8c2d-1e0f9a8b7c6d"],
        as_of=AS_OF,
    )
