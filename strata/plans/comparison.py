"""What changed rules would do: two environments built from the same raw tables, compared record by record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.expectations import DROP, Expectation, apply_expectations
from strata.plans import sales
from strata.sources.tables import TableStore, fresh_dir, read_table

KEYS = {"customers": "customer_id", "orders": "order_id", "summary": "customer_id"}


@dataclass(frozen=True)
class Rules:
    """Quality rules of the refined tables, and the order statuses that the summary counts."""

    customers: Sequence[Expectation] = sales.CUSTOMER_RULES
    orders: Sequence[Expectation] = sales.ORDER_RULES
    counted: Sequence[str] = (sales.COMPLETED,)


#: Rules on trial: blank emails are missing ones, unknown statuses drop the order, and pending orders count as sales.
STRICTER = Rules(
    customers=(Expectation("valid_email", "trim(email) != ''", DROP),),
    orders=tuple(Expectation(r.name, r.predicate, DROP) for r in sales.ORDER_RULES),
    counted=(sales.COMPLETED, "pending"),
)


def build_environment(spark: SparkSession, root: str, raw_customers: DataFrame, raw_orders: DataFrame, rules: Rules) -> TableStore:
    """Publish the refined tables and the summary under ``root`` by the given rules."""
    store = TableStore(spark, root)
    store.publish(apply_expectations(sales.shape_customers(sales.latest_customers(raw_customers)), rules.customers), "customers")
    store.publish(apply_expectations(sales.shape_orders(sales.latest_orders(raw_orders)), rules.orders), "orders")
    store.publish(sales.customer_sales_summary(store.read("customers"), store.read("orders"), rules.counted), "summary")
    return store


def table_differences(production: DataFrame, candidate: DataFrame, key: str) -> DataFrame:
    """``record_key, difference, changed_columns``: records on one side only, or with other values.

    Both tables hold each key once and have the same columns. Values are compared exactly; null equals
    null, in keys too.
    """
    columns = sorted(c for c in production.columns if c != key)
    old = production.select(F.col(key).alias("old_key"), F.struct(*columns).alias("old"))
    new = candidate.select(F.col(key).alias("new_key"), F.struct(*columns).alias("new"))
    both = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in columns]))
    kind = F.when(F.col("new").isNull(), "only_production").when(F.col("old").isNull(), "only_candidate").otherwise("changed")
    return both.select(
        F.coalesce("old_key", "new_key").alias("record_key"),
        kind.alias("difference"),
        F.when(kind == "changed", F.array_join(changed, ",")).alias("changed_columns"),
    )


def compare_environments(production: TableStore, candidate: TableStore) -> DataFrame:
    """``table_name, record_key, difference, changed_columns`` over all three stored tables."""
    found = None
    for name, key in KEYS.items():
        rows = table_differences(production.read(name), candidate.read(name), key).select(F.lit(name).alias("table_name"), "*")
        found = rows if found is None else found.union(rows)
    return found


def run_compare_environments(spark: SparkSession, tables_dir: str, trial: Rules = STRICTER) -> DataFrame:
    """Every record that the rules on trial would add, remove or change."""
    raw = [read_table(spark, tables_dir, f"landed_{entity}") for entity in ("customers", "orders")]
    production = build_environment(spark, fresh_dir(spark, "production"), *raw, Rules())
    return compare_environments(production, build_environment(spark, fresh_dir(spark, "trial"), *raw, trial))
