"""Post-refresh checks: the summary is not empty, few raw rows are lost, and totals reconcile.

Each check is one lazy aggregate; the report is their union, so a single action computes every
check. Counts and totals of several tables are taken from one aggregate over a union of narrow
projections, never by joining one-row frames. Totals are compared as exact decimals and rates are
quotients of exact integers, so a one-cent gap always fails and 20 lost rows of 100 is exactly 20%.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import exact_rate
from strata.operators.expectations import apply_expectations, observed_counts
from strata.plans import sales
from strata.sources.tables import TableStore, fresh_dir, read_table

# Descriptions stored with the published tables.
TABLE_COMMENTS = {
    "silver_customers": "Refined customers: latest version per customer, segment normalised, valid email only",
    "silver_orders": "Refined orders: latest version per order, positive typed amounts only",
    "gold_customer_sales_summary": "Per customer: total, count, average and latest date of completed orders",
}

QUARANTINE_THRESHOLD = 0.20
TOTALS_TOLERANCE = Decimal("0.01")


def quarantine_rate(raw_rows: Column, refined_rows: Column) -> Column:
    """Share of raw rows missing from the refined table; 0.0 when there are no raw rows, never clamped."""
    return exact_rate(raw_rows - refined_rows, raw_rows)


def rate_below(rate: Column, threshold: float = QUARANTINE_THRESHOLD) -> Column:
    """Strictly below the threshold: a rate equal to it fails."""
    return rate < F.lit(threshold)


def totals_agree(a: Column, b: Column, tolerance: Decimal = TOTALS_TOLERANCE) -> Column:
    """Absolute difference strictly below the tolerance, in the inputs' own (decimal) arithmetic."""
    return F.abs(a - b) < F.lit(tolerance)


class ValidationError(RuntimeError):
    """Raised once after all checks ran, naming every failed check."""


def row_counts(entity: str, raw: DataFrame, refined: DataFrame) -> DataFrame:
    """``entity, raw_rows, refined_rows`` in one aggregate over both tables."""
    tagged = raw.select(F.lit(1).alias("_raw"), F.lit(0).alias("_refined")).unionByName(
        refined.select(F.lit(0).alias("_raw"), F.lit(1).alias("_refined"))
    )
    return tagged.agg(
        F.lit(entity).alias("entity"),
        F.coalesce(F.sum("_raw"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum("_refined"), F.lit(0)).cast("bigint").alias("refined_rows"),
    )


def quarantine_rates(pairs: Sequence[tuple[str, DataFrame, DataFrame]], threshold: float = QUARANTINE_THRESHOLD) -> DataFrame:
    """Per entity, the share of raw rows missing from the refined table; passes strictly below ``threshold``.

    The rate uses whole-table counts, so superseded versions count as lost; it is not clamped.
    """
    counts = reduce(DataFrame.unionByName, [row_counts(e, raw, refined) for e, raw, refined in pairs])
    rate = quarantine_rate(F.col("raw_rows"), F.col("refined_rows"))
    return counts.select(
        "entity",
        "raw_rows",
        "refined_rows",
        rate.alias("rate"),
        rate_below(rate, threshold).alias("passed"),
    )


def reconcile_totals(
    summary: DataFrame, customers: DataFrame, orders: DataFrame, tolerance: Decimal = TOTALS_TOLERANCE
) -> DataFrame:
    """One row: the summary's grand total against the completed refined orders of refined customers.

    Orders are summed per customer first, so a customer with very many orders meets the join as one row.
    """
    silver = sales.completed_orders_per_customer(orders).join(customers.select("customer_id"), "customer_id", "left_semi")
    tagged = summary.select(
        F.col("total_amount").cast("decimal(20,2)").alias("_gold"), F.lit(None).cast("decimal(20,2)").alias("_silver")
    ).unionByName(
        silver.select(F.lit(None).cast("decimal(20,2)").alias("_gold"), F.col("total_amount").cast("decimal(20,2)").alias("_silver"))
    )
    totals = tagged.agg(
        F.coalesce(F.sum("_gold"), F.lit(0).cast("decimal(30,2)")).cast("decimal(30,2)").alias("gold_total"),
        F.coalesce(F.sum("_silver"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias("silver_total"),
    )
    difference = F.abs(F.col("gold_total") - F.col("silver_total")).cast("decimal(31,2)")
    return totals.select(
        "gold_total",
        "silver_total",
        difference.alias("difference"),
        totals_agree(F.col("gold_total"), F.col("silver_total"), tolerance).alias("passed"),
    )


def _check(name: str, passed, detail) -> list:
    return [F.lit(name).alias("name"), passed.alias("passed"), detail.alias("detail")]


def validation_report(
    raw_customers: DataFrame,
    raw_orders: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    summary: DataFrame,
    threshold: float = QUARANTINE_THRESHOLD,
    tolerance: Decimal = TOTALS_TOLERANCE,
) -> DataFrame:
    """``name, passed, detail`` for the three checks: gold_not_empty, quarantine_rate, totals_reconcile."""
    gold_rows = summary.agg(F.count(F.lit(1)).alias("n"))
    not_empty = gold_rows.select(*_check("gold_not_empty", F.col("n") > 0, F.format_string("rows: %d", F.col("n"))))

    rates = quarantine_rates([("customers", raw_customers, customers), ("orders", raw_orders, orders)], threshold)
    text = F.format_string("%s: %.1f%% (%d -> %d)", "entity", F.col("rate") * 100, "raw_rows", "refined_rows")
    rate_check = rates.agg(
        F.bool_and("passed").alias("passed"), F.concat_ws(", ", F.sort_array(F.collect_list(text))).alias("detail")
    ).select(*_check("quarantine_rate", F.col("passed"), F.concat(F.col("detail"), F.lit(f" (threshold {threshold:.0%})"))))

    totals = reconcile_totals(summary, customers, orders, tolerance)
    totals_check = totals.select(
        *_check(
            "totals_reconcile",
            F.col("passed"),
            F.format_string(
                "gold: %s, silver: %s, difference: %s",
                F.col("gold_total").cast("string"),
                F.col("silver_total").cast("string"),
                F.col("difference").cast("string"),
            ),
        )
    )
    return not_empty.unionByName(rate_check).unionByName(totals_check)


def raise_on_failure(report: DataFrame) -> None:
    """Raise one ``ValidationError`` naming every failed check; the report itself has one row per check."""
    failed = report.where(~F.coalesce(F.col("passed"), F.lit(False))).select("name", "detail").collect()
    if failed:
        lines = "\n".join(f"  - {r['name']}: {r['detail']}" for r in failed)
        raise ValidationError(f"{len(failed)} check(s) failed:\n{lines}")


# Query jobs ----------------------------------------------------------------------------------


def run_quarantine_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_c = read_table(spark, tables_dir, "landed_customers")
    raw_o = read_table(spark, tables_dir, "landed_orders")
    return quarantine_rates([("customers", raw_c, sales.refine_customers(raw_c)), ("orders", raw_o, sales.refine_orders(raw_o))])


def run_reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_c = read_table(spark, tables_dir, "landed_customers")
    raw_o = read_table(spark, tables_dir, "landed_orders")
    customers, orders = sales.refine_customers(raw_c), sales.refine_orders(raw_o)
    return reconcile_totals(sales.customer_sales_summary(customers, orders), customers, orders)


def publish_layers(
    store: TableStore, raw_customers: DataFrame, raw_orders: DataFrame, already_latest: bool = False
) -> dict[str, DataFrame]:
    """Write the refined tables and their rule counts, then the summary computed from the stored refined tables.

    With ``already_latest`` the inputs are latest-version states (one row per key) rather than raw
    history, and only the shaping and rules are applied.
    """
    seen_c, seen_o = Observation("silver_customers"), Observation("silver_orders")
    if already_latest:
        refined_c = apply_expectations(sales.shape_customers(raw_customers), sales.CUSTOMER_RULES, seen_c)
        refined_o = apply_expectations(sales.shape_orders(raw_orders), sales.ORDER_RULES, seen_o)
    else:
        refined_c, refined_o = sales.refine_customers(raw_customers, seen_c), sales.refine_orders(raw_orders, seen_o)
    store.publish(refined_c, "silver_customers", TABLE_COMMENTS["silver_customers"])
    store.publish(refined_o, "silver_orders", TABLE_COMMENTS["silver_orders"])
    spark = raw_customers.sparkSession
    counts = observed_counts(spark, seen_c, sales.CUSTOMER_RULES, "customers").unionByName(
        observed_counts(spark, seen_o, sales.ORDER_RULES, "orders")
    )
    store.publish(counts, "rule_counts")
    customers, orders = store.read("silver_customers"), store.read("silver_orders")
    summary = sales.customer_sales_summary(customers, orders)
    store.publish(summary, "gold_customer_sales_summary", TABLE_COMMENTS["gold_customer_sales_summary"])
    return {"customers": customers, "orders": orders, "summary": store.read("gold_customer_sales_summary")}


def run_validate_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the refined and summary tables, check them, and fail after reporting when a check fails."""
    raw_c = read_table(spark, tables_dir, "landed_customers")
    raw_o = read_table(spark, tables_dir, "landed_orders")
    store = TableStore(spark, fresh_dir(spark, "validate"))
    layers = publish_layers(store, raw_c, raw_o)
    report = validation_report(raw_c, raw_o, layers["customers"], layers["orders"], layers["summary"])
    store.publish(report, "check_report")
    stored = store.read("check_report")
    raise_on_failure(stored)
    return stored
