"""Quality reports over the raw and refined tables: rule counts, quarantined rows, row accounting,
planted-defect counts, repeated rows and column or key profiles.

Every report is a handful of aggregates with map-side partial steps; none collects rows of a group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.columns import exact_rate, shortest_text
from strata.operators.expectations import DROP, WARN, expectation_metrics, failures
from strata.plans import sales
from strata.sources.tables import TableStore, fresh_dir, read_table


def rule_violation_counts(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per rule, latest versions checked, passed and failed, all rules judged before any drop."""
    customers = sales.shape_customers(sales.latest_customers(raw_customers))
    orders = sales.shape_orders(sales.latest_orders(raw_orders))
    return expectation_metrics(customers, sales.CUSTOMER_RULES, "customers").unionByName(
        expectation_metrics(orders, sales.ORDER_RULES, "orders")
    )


def order_status_warnings(raw_orders: DataFrame) -> DataFrame:
    """Refined orders kept although their status breaks the warn-only status rule."""
    warned = failures(sales.refine_orders(raw_orders), sales.ORDER_RULES, actions=(WARN,))
    return warned.select(*[c for c in warned.columns if c != "rule"])


def order_quarantine(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Latest versions removed by a drop rule, with the rule and the raw value that broke it."""
    customers = failures(sales.shape_customers(sales.latest_customers(raw_customers)), sales.CUSTOMER_RULES, (DROP,))
    orders = failures(sales.shape_orders(sales.latest_orders(raw_orders), keep_raw_amount=True), sales.ORDER_RULES, (DROP,))
    return customers.select(
        F.lit("customers").alias("entity"),
        F.col("customer_id").alias("record_key"),
        "rule",
        F.col("email").alias("raw_value"),
        "_source_file",
        "_ingested_at",
    ).unionByName(
        orders.select(
            F.lit("orders").alias("entity"),
            F.col("order_id").alias("record_key"),
            "rule",
            shortest_text("_raw_amount").alias("raw_value"),
            "_source_file",
            "_ingested_at",
        )
    )


def layer_row_accounting(entity: str, raw: DataFrame, latest: DataFrame, refined: DataFrame) -> DataFrame:
    """Raw rows split into superseded, dropped and refined, from one aggregate over the three layers."""
    tagged = reduce(
        DataFrame.unionByName,
        [
            raw.select(F.lit(1).alias("_r"), F.lit(0).alias("_k"), F.lit(0).alias("_s")),
            latest.select(F.lit(0).alias("_r"), F.lit(1).alias("_k"), F.lit(0).alias("_s")),
            refined.select(F.lit(0).alias("_r"), F.lit(0).alias("_k"), F.lit(1).alias("_s")),
        ],
    )
    sums = tagged.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("_r", "_k", "_s")])
    return sums.select(
        F.lit(entity).alias("entity"),
        F.col("_r").alias("raw_rows"),
        F.col("_k").alias("keys"),
        (F.col("_r") - F.col("_k")).alias("superseded_rows"),
        (F.col("_k") - F.col("_s")).alias("dropped_rows"),
        F.col("_s").alias("refined_rows"),
    )


def batch_defect_counts(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Per delivered file, rows and rows with its entity's planted defect (missing email, negative amount)."""

    def per_file(df: DataFrame, entity: str, defect: str, predicate) -> DataFrame:
        counts = df.groupBy("_source_file").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(predicate, F.lit(False))).alias("defect_rows")
        )
        return counts.select(
            "_source_file",
            F.lit(entity).alias("entity"),
            "rows",
            F.lit(defect).alias("defect"),
            "defect_rows",
            exact_rate(F.col("defect_rows"), F.col("rows")).alias("defect_rate"),
        )

    missing_email = F.col("email").isNull() | (F.col("email") == "")
    return per_file(raw_customers, "customers", "missing_email", missing_email).unionByName(
        per_file(raw_orders, "orders", "negative_amount", F.col("amount") < 0)
    )


def duplicate_delivery_rows(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Files that delivered the same row more than once: rows, distinct rows and extra copies per file."""
    parts = []
    for entity, df in tables:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_file = copies.groupBy("_source_file").agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("distinct_rows")
        )
        parts.append(
            per_file.select(
                F.lit(entity).alias("entity"),
                "_source_file",
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            ).where(F.col("extra_copies") > 0)
        )
    return reduce(DataFrame.unionByName, parts)


def key_quality_profile(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per table: rows, null keys, distinct keys, keys on several rows and exact copy rows."""
    parts = []
    for name, df, key in tables:
        n = F.col("_n")
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).select(
            n.alias("rows"),
            F.when(F.col(key).isNull(), n).otherwise(0).alias("null_keys"),
            F.when(F.col(key).isNotNull(), 1).otherwise(0).alias("distinct_keys"),
            F.when(F.col(key).isNotNull() & (n > 1), 1).otherwise(0).alias("repeated_keys"),
            F.lit(0).alias("exact_copy_rows"),
        )
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).select(
            *[F.lit(0).alias(c) for c in ("rows", "null_keys", "distinct_keys", "repeated_keys")],
            (n - 1).alias("exact_copy_rows"),
        )
        sums = per_key.unionByName(copies).agg(
            *[
                F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                for c in ("rows", "null_keys", "distinct_keys", "repeated_keys", "exact_copy_rows")
            ]
        )
        parts.append(sums.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "*"))
    return reduce(DataFrame.unionByName, parts)


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: nulls, blank strings, distinct values and text lengths in code points."""
    aggs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        is_text = isinstance(field.dataType, StringType)
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            (F.count_if(F.trim(c) == "") if is_text else F.lit(None).cast("bigint")).alias(f"b{i}"),
            F.count_distinct(c).alias(f"d{i}"),
            (F.min(F.length(c)) if is_text else F.lit(None).cast("int")).alias(f"lo{i}"),
            (F.max(F.length(c)) if is_text else F.lit(None).cast("int")).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"b{i}").cast("bigint").alias("blanks"),
                F.col(f"d{i}").cast("bigint").alias("distinct_values"),
                F.col(f"lo{i}").cast("int").alias("min_length"),
                F.col(f"hi{i}").cast("int").alias("max_length"),
            )
            for i, field in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.lit(name).alias("table_name"), F.inline(rows))


# Query jobs ----------------------------------------------------------------------------------


def _landed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "landed_customers"), read_table(spark, tables_dir, "landed_orders")


def run_rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_violation_counts(*_landed(spark, tables_dir))


def run_order_status_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_status_warnings(read_table(spark, tables_dir, "landed_orders"))


def run_order_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined latest versions to their own table and return it."""
    store = TableStore(spark, fresh_dir(spark, "quarantine"))
    store.publish(order_quarantine(*_landed(spark, tables_dir)), "quarantine")
    return store.read("quarantine")


def run_layer_row_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_c, raw_o = _landed(spark, tables_dir)
    return layer_row_accounting(
        "customers", raw_c, sales.latest_customers(raw_c), sales.refine_customers(raw_c)
    ).unionByName(layer_row_accounting("orders", raw_o, sales.latest_orders(raw_o), sales.refine_orders(raw_o)))


def run_batch_defect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_defect_counts(*_landed(spark, tables_dir))


def run_duplicate_delivery_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_c, raw_o = _landed(spark, tables_dir)
    return duplicate_delivery_rows([("customers", raw_c), ("orders", raw_o)])


def run_key_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    specs = [
        ("landed_customers", "customer_id"),
        ("landed_orders", "order_id"),
        ("usage_records", "record_id"),
        ("job_runs", "run_id"),
    ]
    return key_quality_profile([(t, read_table(spark, tables_dir, t), k) for t, k in specs])


def run_bronze_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_c, raw_o = _landed(spark, tables_dir)
    return column_profile("landed_customers", raw_c).unionByName(column_profile("landed_orders", raw_o))
