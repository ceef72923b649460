"""Delivery reports: what arrived per batch day, how late, with which statuses and how much of it is bad.

The batch date of a raw row is the ``yyyyMMdd`` in its source file name. Every report aggregates
raw rows first (with map-side partial aggregation) and only then works on the small per-day result;
windows run only over that per-day result, whose size is bounded by the calendar, not by the data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import batch_date, day, exact_rate, file_name, share, to_money, utc_date
from strata.plans.sales import ORDER_COLUMNS
from strata.sources.landing import delivery_preview, export_dated_csv, landed_dates
from strata.sources.tables import fresh_dir, read_table

LATE_AFTER_DAYS = 30


def delivery_calendar(tables: list[tuple[str, DataFrame]], start: date | str, end: date | str) -> DataFrame:
    """Per entity and day from ``start`` to ``end``: files, rows, files taken after the day's first run, and gaps."""
    per_file = None
    for entity, df in tables:
        files = df.groupBy("_source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.min("_ingested_at").alias("_taken_at")
        ).select(F.lit(entity).alias("entity"), batch_date("_source_file").alias("batch_date"), "rows", "_taken_at")
        per_file = files if per_file is None else per_file.unionByName(files)
    first_run = F.min("_taken_at").over(Window.partitionBy("entity", "batch_date"))
    per_day = (
        per_file.withColumn("_late", F.col("_taken_at") > first_run)
        .groupBy("entity", "batch_date")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("rows").alias("rows"),
            F.count_if("_late").alias("late_files"),
        )
    )
    entities = F.array(*[F.lit(e) for e, _ in tables])
    calendar = (
        per_day.sparkSession.range(1)
        .select(F.explode(entities).alias("entity"), F.explode(F.sequence(day(start), day(end))).alias("batch_date"))
    )
    return calendar.join(per_day, ["entity", "batch_date"], "left").select(
        "entity",
        "batch_date",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("late_files", F.lit(0)).cast("bigint").alias("late_files"),
        F.col("files").isNull().alias("missing"),
    )


def order_status_mix_by_batch(raw_orders: DataFrame) -> DataFrame:
    """Raw status values per batch day, with their share of the day's rows."""
    counts = raw_orders.groupBy(batch_date("_source_file").alias("batch_date"), "status").agg(
        F.count(F.lit(1)).alias("rows")
    )
    day_total = F.sum("rows").over(Window.partitionBy("batch_date"))
    return counts.select("batch_date", "status", "rows", share(F.col("rows"), day_total).alias("share"))


def late_order_deliveries(raw_orders: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per batch day: rows, rows dated long before the batch, dated after it, undated, and the largest lag."""
    lag = F.datediff(F.col("batch_date"), F.col("order_date"))
    return (
        raw_orders.select(batch_date("_source_file").alias("batch_date"), "order_date")
        .groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(lag > late_after_days).alias("late_rows"),
            F.count_if(lag < 0).alias("future_rows"),
            F.count_if(F.col("order_date").isNull()).alias("undated_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def quarantine_rate_by_batch(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per entity and batch day, the share of raw rows that break the entity's drop rule on their own."""

    def per_day(df: DataFrame, entity: str, bad) -> DataFrame:
        counts = df.groupBy(batch_date("_source_file").alias("batch_date")).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(bad, F.lit(True))).alias("failed")
        )
        return counts.select(
            F.lit(entity).alias("entity"), "batch_date", "rows", "failed", exact_rate(F.col("failed"), F.col("rows")).alias("rate")
        )

    bad_email = F.col("email").isNull() | (F.col("email") == "")
    money = to_money("amount")
    bad_amount = money.isNull() | (money <= 0)
    return per_day(raw_customers, "customers", bad_email).unionByName(per_day(raw_orders, "orders", bad_amount))


def quarantine_rate_anomalies(by_batch: DataFrame, history: int = 14, min_history: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Batch days whose rate exceeds mean + ``sigmas`` population deviations of up to ``history`` earlier days.

    The input has one row per batch day, so the single ordered window is bounded by the calendar.
    """
    past = Window.orderBy("batch_date").rowsBetween(-history, -1)
    scored = by_batch.select(
        "batch_date",
        "rate",
        F.count("rate").over(past).alias("_n"),
        F.avg("rate").over(past).alias("mean"),
        F.stddev_pop("rate").over(past).alias("stddev"),
    ).where(F.col("_n") >= min_history)
    threshold = F.col("mean") + F.lit(sigmas) * F.col("stddev")
    return scored.select(
        "batch_date", "rate", "mean", "stddev", threshold.alias("threshold"), (F.col("rate") > threshold).alias("anomaly")
    )


# Query jobs ----------------------------------------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "landed_customers"), read_table(spark, tables_dir, "landed_orders")


def run_delivery_calendar(spark: SparkSession, tables_dir: str, start: str = "2026-10-01", end: str = "2026-12-31") -> DataFrame:
    raw_c, raw_o = _landed(spark, tables_dir)
    return delivery_calendar([("customers", raw_c), ("orders", raw_o)], start, end)


def run_order_status_mix_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_mix_by_batch(read_table(spark, tables_dir, "landed_orders"))


def run_late_order_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_order_deliveries(read_table(spark, tables_dir, "landed_orders"))


def run_quarantine_rate_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_rate_by_batch(*_landed(spark, tables_dir))


def run_quarantine_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_c, raw_o = _landed(spark, tables_dir)
    orders = quarantine_rate_by_batch(raw_c, raw_o).where(F.col("entity") == "orders")
    return quarantine_rate_anomalies(orders)


def run_delivery_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    columns = [c for c in ORDER_COLUMNS if not c.startswith("_")]
    return delivery_preview(read_table(spark, tables_dir, "landed_orders"), columns, n)


def run_export_dated_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every batch date's orders as dated CSV files, write the first date again, and count what landed."""
    columns = [c for c in ORDER_COLUMNS if not c.startswith("_")]
    orders = read_table(spark, tables_dir, "landed_orders").withColumn("batch_date", batch_date("_source_file"))
    landing = fresh_dir(spark, "export")
    export_dated_csv(orders, landing, "orders", "batch_date", columns)
    first_day = orders.agg(F.min("batch_date")).scalar()
    export_dated_csv(orders.where(F.col("batch_date") == first_day), landing, "orders", "batch_date", columns)
    return landed_dates(landing, spark, "orders")


def delivery_lag_by_file(tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """Per delivered file: its batch date, when it was first taken, how many days after its batch date,
    and whether its name marks it as a late second file or a resend."""
    parts = []
    for entity, df in tables:
        per_file = df.groupBy("_source_file").agg(F.count(F.lit(1)).alias("rows"), F.min("_ingested_at").alias("first_taken_at"))
        name = file_name("_source_file")
        kind = F.when(name.rlike(r"_late\.[^.]*$"), F.lit("late")).when(name.rlike(r"_r\d+\.[^.]*$"), F.lit("resent")).otherwise(F.lit("regular"))
        parts.append(
            per_file.select(
                F.lit(entity).alias("entity"),
                "_source_file",
                batch_date("_source_file").alias("batch_date"),
                kind.alias("kind"),
                "rows",
                "first_taken_at",
                F.datediff(utc_date("first_taken_at"), batch_date("_source_file")).alias("lag_days"),
            )
        )
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def run_delivery_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_c, raw_o = _landed(spark, tables_dir)
    return delivery_lag_by_file([("customers", raw_c), ("orders", raw_o)])
