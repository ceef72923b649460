"""The customer and order pipeline: raw deliveries to refined tables to the per-customer summary.

Raw tables hold every delivered row with ``_source_file`` and ``_ingested_at``. Refining a table
keeps the latest version of each key (``strata.operators.dedup``), shapes its columns, and only then
applies the quality rules, so a key whose newest version is invalid disappears and an older valid
version never comes back.

The summary joins refined customers to their completed refined orders. Orders are summed per
customer **before** the join: the aggregate has a map-side partial step, so a customer holding a
large share of all orders is reduced in every map task, and the join that follows is one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import instant, normalise_label, to_money
from strata.operators.dedup import latest_per_key
from strata.operators.expectations import DROP, WARN, Expectation, apply_expectations, observed_counts
from strata.sources.logs import KeyedLog
from strata.sources.tables import TableStore, fresh_dir, read_table, shared_dir

ORDER_ROWS = (
    "order_id string, customer_id string, amount double, status string, order_date date, _source_file string, _ingested_at timestamp"
)
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "segment", "_source_file", "_ingested_at"]
ORDER_COLUMNS = ["order_id", "customer_id", "amount", "status", "order_date", "_source_file", "_ingested_at"]

# Version order of each raw table: newest arrival first, then the later file, then the remaining columns.
CUSTOMER_VERSION_ORDER = ["_ingested_at", "_source_file", "name", "email", "segment"]
ORDER_VERSION_ORDER = ["_ingested_at", "_source_file", "customer_id", "amount", "status", "order_date"]

# The expected order statuses; anything else (other case, spaces, null) is only warned about.
ORDER_STATUSES = ("completed", "pending", "cancelled")
COMPLETED = "completed"

CUSTOMER_RULES = (Expectation("valid_email", "email IS NOT NULL AND email != ''", DROP),)
ORDER_RULES = (
    Expectation("valid_amount", "amount > 0", DROP),
    Expectation("valid_status", "status IN ({})".format(", ".join(f"'{s}'" for s in ORDER_STATUSES)), WARN),
)

SUMMARY_COLUMNS = [
    "customer_id",
    "name",
    "email",
    "segment",
    "total_amount",
    "order_count",
    "avg_order_amount",
    "last_order_date",
]


def latest_customers(raw: DataFrame) -> DataFrame:
    """Latest delivered version of every customer (null ids form one group), unchanged."""
    return latest_per_key(raw.select(*CUSTOMER_COLUMNS), ["customer_id"], CUSTOMER_VERSION_ORDER)


def latest_orders(raw: DataFrame) -> DataFrame:
    """Latest delivered version of every order (null ids form one group), unchanged and untyped."""
    return latest_per_key(raw.select(*ORDER_COLUMNS), ["order_id"], ORDER_VERSION_ORDER)


def shape_customers(latest: DataFrame) -> DataFrame:
    return latest.select(
        "customer_id",
        "name",
        "email",
        normalise_label("segment").alias("segment"),
        "_source_file",
        "_ingested_at",
    )


def shape_orders(latest: DataFrame, keep_raw_amount: bool = False) -> DataFrame:
    extra = [F.col("amount").alias("_raw_amount")] if keep_raw_amount else []
    return latest.select(
        "order_id",
        "customer_id",
        to_money("amount").alias("amount"),
        "status",
        F.col("order_date").cast("date").alias("order_date"),
        "_source_file",
        "_ingested_at",
        *extra,
    )


def refine_customers(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Latest version per customer with a normalised segment; customers whose latest email is missing are dropped."""
    return apply_expectations(shape_customers(latest_customers(raw)), CUSTOMER_RULES, observation)


def refine_orders(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Latest version per order with a typed amount and date; non-positive or unreadable amounts drop the order."""
    return apply_expectations(shape_orders(latest_orders(raw)), ORDER_RULES, observation)


def completed_orders_per_customer(orders: DataFrame, counted: Sequence[str] = (COMPLETED,)) -> DataFrame:
    """Partial sums of completed orders (status in ``counted``) per non-null customer, ready to join one-to-one."""
    return (
        orders.where(F.col("status").isin(*counted) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("amount").alias("total_amount"),
            F.count("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("_orders"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def average(total: F.Column, n: F.Column, result: str = "decimal(14,6)") -> F.Column:
    """Decimal average ``total / n`` rounded half up, as Spark's ``avg`` computes it."""
    return F.when(n > 0, (total / n.cast("decimal(20,0)")).cast(result))


def customer_sales_summary(customers: DataFrame, orders: DataFrame, counted: Sequence[str] = (COMPLETED,)) -> DataFrame:
    """Per refined customer: total, count, average and latest date of their completed orders (status in ``counted``)."""
    per_customer = completed_orders_per_customer(orders, counted)
    return customers.join(per_customer, "customer_id", "inner").select(
        "customer_id",
        "name",
        "email",
        "segment",
        F.col("total_amount").cast("decimal(20,2)").alias("total_amount"),
        F.col("order_count").cast("bigint").alias("order_count"),
        average(F.col("total_amount"), F.col("_orders")).alias("avg_order_amount"),
        "last_order_date",
    )


def summary_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the summary ``before`` into ``after``: one row per customer added, removed or updated.

    Values are those of ``after``, null for a removed customer; ``amount_change`` is the difference of
    the totals, a missing one counting 0. Columns are compared exactly, null equal to null.
    """
    old = before.select("customer_id", F.struct(*SUMMARY_COLUMNS[1:]).alias("old"))
    new = after.select("customer_id", F.struct(*SUMMARY_COLUMNS[1:]).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("updated")
    zero = F.lit(0).cast("decimal(20,2)")
    return old.join(new, "customer_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "customer_id",
        change.alias("change"),
        "new.*",
        (F.coalesce("new.total_amount", zero) - F.coalesce("old.total_amount", zero)).cast("decimal(20,2)").alias("amount_change"),
    )


def summary_lineage(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per summary customer and delivered order file: the counted orders whose latest version came from it, and their sum.

    ``customer_file`` is where the customer's own latest version came from. Orders are summed before the
    join, so a customer with very many orders reaches it as one row for each file.
    """
    counted = orders.where((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull())
    by_file = counted.groupBy("customer_id", F.col("_source_file").alias("order_file")).agg(
        F.count("*").alias("orders"), F.sum("amount").cast("decimal(20,2)").alias("amount")
    )
    files = customers.select("customer_id", F.col("_source_file").alias("customer_file"))
    return by_file.join(files, "customer_id").select("customer_id", "order_file", "customer_file", "orders", "amount")


def completed_orders_of_refined_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Refined completed orders whose customer is a refined customer, each order once (a semi join)."""
    return orders.where(F.col("status") == COMPLETED).join(customers.select("customer_id"), "customer_id", "left_semi")


# Query jobs over stored input tables -----------------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "landed_customers"), read_table(spark, tables_dir, "landed_orders")


def _published(spark: SparkSession, df: DataFrame, name: str, counts=None) -> DataFrame:
    """Publish ``df``; with ``counts`` (a function run after the write) also publish its rule counts."""
    store = TableStore(spark, f"{shared_dir(spark)}/tables")
    version = store.publish(df, name)
    if counts is not None:
        store.publish(counts(), f"{name}_rule_counts")
    return spark.read.parquet(version)


def run_latest_customer_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_customers(read_table(spark, tables_dir, "landed_customers"))


def run_latest_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_orders(read_table(spark, tables_dir, "landed_orders"))


def run_refine_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the refined customer table and its rule counts (measured during the same write); return the table."""
    observation = Observation("refine_customers")
    refined = refine_customers(read_table(spark, tables_dir, "landed_customers"), observation)
    return _published(
        spark, refined, "silver_customers", lambda: observed_counts(spark, observation, CUSTOMER_RULES, "customers")
    )


def run_refine_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    observation = Observation("refine_orders")
    refined = refine_orders(read_table(spark, tables_dir, "landed_orders"), observation)
    return _published(spark, refined, "silver_orders", lambda: observed_counts(spark, observation, ORDER_RULES, "orders"))


def run_customer_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, orders = _raw(spark, tables_dir)
    summary = customer_sales_summary(refine_customers(customers), refine_orders(orders))
    return _published(spark, summary, "gold_customer_sales_summary")


def run_silver_orders_as_of(spark: SparkSession, tables_dir: str, as_of: datetime | str = "2026-11-15T00:00:00+00:00") -> DataFrame:
    """Refined orders as they stood after the last run at or before ``as_of``."""
    raw = read_table(spark, tables_dir, "landed_orders")
    return refine_orders(raw.where(F.col("_ingested_at") <= instant(as_of)))


def merge_versions(state: DataFrame, new_rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Upsert new rows into a latest-version state: a stored row is replaced only by a row that wins."""
    return latest_per_key(state.unionByName(new_rows), [key], order)


def run_merge_order_versions(spark: SparkSession, tables_dir: str, compact_every: int = 16) -> DataFrame:
    """Apply each delivery run's order rows, in arrival order, to a stored latest-version state.

    The raw rows are tagged with their run (a broadcast join with the list of run stamps, one row
    per run) and written once partitioned by run, each run in a few files, so each run then reads only
    its own folder. The state is a ``KeyedLog`` ranked by the version order: a run appends only its own
    rows, a stored row is displaced only by a row that wins, and snapshots of the winners, due at most
    every ``compact_every`` runs, bound what later reads scan. Writing a run again replaces that run's rows.
    """
    raw = read_table(spark, tables_dir, "landed_orders").select(*ORDER_COLUMNS)
    stamps = [r[0] for r in raw.select("_ingested_at").distinct().orderBy("_ingested_at").collect()]
    runs = spark.createDataFrame(list(enumerate(stamps)), "_run int, _ingested_at timestamp")
    work = fresh_dir(spark, "order_runs")
    tagged = raw.join(F.broadcast(runs), "_ingested_at").hint("rebalance", F.col("_run"))
    tagged.select("_run", *ORDER_COLUMNS).write.partitionBy("_run").parquet(f"{work}/runs")
    state = KeyedLog(f"{work}/state", ["order_id"], ORDER_VERSION_ORDER, compact_every)
    for run_id in range(len(stamps)):
        state.append(spark.read.schema(ORDER_ROWS).parquet(f"{work}/runs/_run={run_id}"), run_id)
    return state.read(spark, ORDER_ROWS).select(*ORDER_COLUMNS)


def run_customer_summary_changes(spark: SparkSession, tables_dir: str, since: datetime | str = "2026-12-24T00:00:00+00:00") -> DataFrame:
    """Changes of the customer summary since a consumer's last sync."""
    customers, orders = _raw(spark, tables_dir)
    known = F.col("_ingested_at") <= instant(since)
    before = customer_sales_summary(refine_customers(customers.where(known)), refine_orders(orders.where(known)))
    return summary_changes(before, customer_sales_summary(refine_customers(customers), refine_orders(orders)))


def run_summary_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers, orders = _raw(spark, tables_dir)
    return summary_lineage(refine_customers(customers), refine_orders(orders))
