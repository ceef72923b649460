"""Sales reports derived from the refined tables and the summary, and change histories of raw rows.

Joins between orders and customers are semi or anti joins on ``customer_id`` or one-to-one joins
of pre-aggregated orders, so a customer holding a large share of all orders never meets a
one-to-many join. Spark's adaptive execution picks broadcast or sort-merge from the measured size of
the customer side and splits skewed partitions of the order side.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators import sequences
from strata.operators.dedup import latest_per_key
from strata.operators.expectations import apply_expectations
from strata.plans import sales
from strata.sources.tables import fresh_dir, read_table

TOP_K = 10


def customer_standing(raw_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id, _refined``: every delivered customer, and whether it is a refined one."""
    seen = raw_customers.select("customer_id", F.lit(False).alias("refined")).union(customers.select("customer_id", F.lit(True)))
    return seen.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("refined").alias("_refined"))


def completed_orders_missing_from_gold(known: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed refined orders whose customer is not a refined customer, with the reason.

    ``known`` is the stored ``customer_standing``. Read from a table, it is shuffled for this join alone, so
    that Spark can split a customer with very many orders; straight from its aggregate it can't.
    """
    reason = (
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("_refined").isNotNull(), F.lit("dropped_customer"))
        .otherwise(F.lit("unknown_customer"))
    )
    completed = orders.where(F.col("status") == sales.COMPLETED).join(known, "customer_id", "left")
    return completed.where(~F.coalesce("_refined", F.lit(False))).select("order_id", "customer_id", "amount", "order_date", reason.alias("reason"))


def customers_without_completed_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Refined customers with no completed refined order, with their number of refined orders."""
    per_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("refined_orders"), F.count_if(F.col("status") == sales.COMPLETED).alias("_completed"))
    )
    return (
        customers.join(per_customer, "customer_id", "left")
        .where(F.coalesce("_completed", F.lit(0)) == 0)
        .select("customer_id", "name", "email", "segment", F.coalesce("refined_orders", F.lit(0)).cast("bigint").alias("refined_orders"))
    )


def segment_sales_summary(summary: DataFrame) -> DataFrame:
    """Completed sales per normalised segment (exact text; null is its own group)."""
    per_segment = summary.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_amount").cast("decimal(30,2)").alias("total_amount"),
        F.sum("order_count").cast("bigint").alias("order_count"),
    )
    # Whole millionths, half up: a decimal quotient would be rounded twice.
    millionths = F.expr("(total_amount * 2000000 + order_count) div (2 * order_count)")
    return per_segment.select(
        "segment",
        "customers",
        "total_amount",
        "order_count",
        F.when(F.col("order_count") > 0, millionths.cast("decimal(38,0)") * F.lit(Decimal("0.000001"))).alias("avg_order_amount"),
    )


def _completed_per_customer_and_day(orders: DataFrame) -> DataFrame:
    counted = orders.where((F.col("status") == sales.COMPLETED) & F.col("customer_id").isNotNull())
    return counted.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_total"))


def daily_completed_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed sales per order date over exactly the orders the customer summary counts.

    Orders are summed per (customer, date) before they meet the customers, as in ``segment_daily_sales``.
    """
    joined = _completed_per_customer_and_day(orders).join(customers.select("customer_id"), "customer_id", "left_semi")
    return joined.groupBy("order_date").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("_total").cast("decimal(20,2)").alias("total_amount"),
    )


def top_customers_by_sales(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` customers with the highest completed sales, ranked 1 to ``k``.

    ``orderBy().limit()`` plans as a per-partition top-k and a final merge, so only ``k`` rows per
    partition move; the rank is numbered over those ``k`` rows alone.
    """
    order = [
        F.col("total_amount").desc(),
        F.col("customer_id").asc(),
        F.col("name").asc_nulls_first(),
        F.col("email").asc_nulls_first(),
        F.col("segment").asc_nulls_first(),
    ]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "customer_id",
        "name",
        "segment",
        "total_amount",
        "order_count",
    )


def customer_version_history(raw_customers: DataFrame) -> DataFrame:
    """Validity intervals of each customer's distinct consecutive (name, email, segment) values.

    Rows of a customer are ordered by the version order (ascending, nulls first); a row equal to the
    one before it in (name, email, segment) is not a new version. The sequence steps are split by
    range (``strata.operators.sequences``), so a customer with very many rows uses many tasks.
    """
    order = sales.CUSTOMER_VERSION_ORDER
    rows = sequences.ranged(
        raw_customers.where(F.col("customer_id").isNotNull()).select("customer_id", *order), "customer_id", order
    )
    values = F.struct("name", "email", "segment")
    changed = sequences.neighbours(rows, "customer_id", order, ["name", "email", "segment"]).where(
        F.col("_prev").isNull() | ~values.eqNullSafe(F.col("_prev"))
    ).drop("_prev", "_next")
    numbered = sequences.running_count(changed, "customer_id", order, name="version")
    linked = sequences.neighbours(numbered, "customer_id", order, ["_ingested_at"])
    return linked.select(
        "customer_id",
        F.col("version").cast("int").alias("version"),
        "name",
        "email",
        "segment",
        F.col("_ingested_at").alias("valid_from"),
        F.col("_next._ingested_at").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def order_status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Counts of status changes between neighbouring delivered versions of the same order."""
    order = sales.ORDER_VERSION_ORDER
    rows = sequences.ranged(raw_orders.where(F.col("order_id").isNotNull()).select("order_id", *order), "order_id", order)
    steps = sequences.neighbours(rows, "order_id", order, ["status"]).where(
        F.col("_prev").isNotNull() & ~F.col("_prev.status").eqNullSafe(F.col("status"))
    )
    return steps.groupBy(F.col("_prev.status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def _daily_states(shaped: DataFrame, key: str, rules: list) -> DataFrame:
    """Refined rows with the days ``_from`` to ``_until`` (excluded, null for still) on which each was its key's latest version.

    ``shaped`` has the last version of every key and day. The rules apply once the days are known, so a
    version that breaks them ends the one before it.
    """
    dated = shaped.withColumn("_from", utc_date("_ingested_at"))
    following = F.lead("_from").over(Window.partitionBy(key).orderBy("_from"))
    return apply_expectations(dated.withColumn("_until", following), rules)


def sales_as_reported(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Completed sales per order month as each day's refresh reported them, from the rows that had arrived by then.

    History is not recomputed for every day. Each order and each customer is refined once per day on
    which it was delivered, which gives the days on which it counted. Orders of a customer with the same
    month and days are summed, then cut to the customer's own days; what starts and ends on each day adds
    up to the reported totals. A day counts if any row arrived on it.
    """
    arrived = utc_date("_ingested_at")
    last = [
        latest_per_key(raw.select(*columns, arrived.alias("_day")), [key, "_day"], order)
        for raw, columns, key, order in (
            (raw_customers, sales.CUSTOMER_COLUMNS, "customer_id", sales.CUSTOMER_VERSION_ORDER),
            (raw_orders, sales.ORDER_COLUMNS, "order_id", sales.ORDER_VERSION_ORDER),
        )
    ]
    customers = _daily_states(sales.shape_customers(last[0]), "customer_id", sales.CUSTOMER_RULES)
    orders = _daily_states(sales.shape_orders(last[1]), "order_id", sales.ORDER_RULES)
    counted = orders.where((F.col("status") == sales.COMPLETED) & F.col("customer_id").isNotNull())
    month = F.trunc("order_date", "month").alias("order_month")
    sums = counted.groupBy("customer_id", month, "_from", "_until").agg(F.count("*").alias("orders"), F.sum("amount").alias("amount"))

    known = customers.select("customer_id", F.col("_from").alias("_since"), F.col("_until").alias("_to"))
    both = sums.join(known, "customer_id").select(
        "order_month", "orders", "amount", F.greatest("_from", "_since").alias("start"), F.least("_until", "_to").alias("end")
    )
    both = both.where("end is null or start < end")
    starts = both.select("order_month", F.col("start").alias("day"), "orders", "amount")
    ends = both.where("end is not null").select("order_month", F.col("end").alias("day"), -F.col("orders"), -F.col("amount"))
    steps = starts.union(ends).groupBy("order_month", "day").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))

    by_day = Window.partitionBy("order_month").orderBy("day")
    totals = steps.select(
        "order_month",
        "day",
        F.sum("orders").over(by_day).alias("orders"),
        F.sum("amount").over(by_day).cast("decimal(20,2)").alias("total_amount"),
        F.lead("day").over(by_day).alias("next"),
    )
    days = raw_customers.select(arrived.alias("reported_on")).union(raw_orders.select(arrived)).distinct()
    until = F.coalesce(F.date_sub("next", 1), days.agg(F.max("reported_on")).scalar())
    daily = totals.where("orders > 0").withColumn("_until", until).withColumn("reported_on", F.explode(F.sequence("day", "_until")))
    return daily.join(days, "reported_on", "left_semi").select("reported_on", "order_month", "orders", "total_amount")


# Query jobs ----------------------------------------------------------------------------------


def _refined(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    raw_c = read_table(spark, tables_dir, "landed_customers")
    raw_o = read_table(spark, tables_dir, "landed_orders")
    return raw_c, sales.refine_customers(raw_c), sales.refine_orders(raw_o)


def run_completed_orders_missing_from_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_customers, customers, orders = _refined(spark, tables_dir)
    path = fresh_dir(spark, "customer_standing")
    customer_standing(raw_customers, customers).write.parquet(path)
    return completed_orders_missing_from_gold(spark.read.parquet(path), orders)


def run_customers_without_completed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, customers, orders = _refined(spark, tables_dir)
    return customers_without_completed_orders(customers, orders)


def run_segment_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, customers, orders = _refined(spark, tables_dir)
    return segment_sales_summary(sales.customer_sales_summary(customers, orders))


def run_daily_completed_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, customers, orders = _refined(spark, tables_dir)
    return daily_completed_sales(customers, orders)


def run_top_customers_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, customers, orders = _refined(spark, tables_dir)
    return top_customers_by_sales(sales.customer_sales_summary(customers, orders))


def run_customer_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_version_history(read_table(spark, tables_dir, "landed_customers"))


def run_order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_transitions(read_table(spark, tables_dir, "landed_orders"))


def segment_daily_sales(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Completed sales per normalised segment and order date, over the orders the customer summary counts.

    Orders are summed per (customer, date) first, so the join to customers meets one row per
    customer and day, not every order of a large customer.
    """
    joined = _completed_per_customer_and_day(orders).join(customers.select("customer_id", "segment"), "customer_id", "inner")
    return joined.groupBy("segment", "order_date").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("_total").cast("decimal(20,2)").alias("total_amount"),
    )


def run_segment_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, customers, orders = _refined(spark, tables_dir)
    return segment_daily_sales(customers, orders)


def run_sales_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_as_reported(read_table(spark, tables_dir, "landed_customers"), read_table(spark, tables_dir, "landed_orders"))
