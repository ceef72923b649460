"""Environments that begin from existing raw tables: taken over from an older system, pruned, or masked for tests.

Rows are copied with their provenance, and the files that they came from count as taken, so that the
next refresh goes on from there. Nothing is changed or deleted where the rows came from.
"""

from __future__ import annotations

import hmac
import os
import secrets
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import file_name
from strata.operators.dedup import latest_per_key
from strata.plans import sales
from strata.plans.refresh import ENTITY_SCHEMAS, LATEST_STATE, Environment
from strata.sources.landing import IngestPaths, raw_schema, save_schema
from strata.sources.tables import TableStore, fresh_dir, read_table


def _known_files(env: Environment, generation: str, entity: str) -> DataFrame:
    """Names of all files that were taken or copied, with or without rows left."""
    named = env.raw(generation, entity).select(file_name("_source_file").alias("_file"))
    return named.union(env.replaced_files(generation, entity).select("_file")).distinct()


def take_over(spark: SparkSession, root: str, customers: DataFrame, orders: DataFrame) -> Environment:
    """Copy the raw tables of another system into an environment, which is created if it is new.

    Files are matched by name: those that the environment has already are left out, so that a
    repeated call adds nothing, and the others are never ingested from the landing folder, except by a
    full refresh, which reads everything there again. The next refresh builds the refined tables.
    """
    env = Environment(spark, root)
    with TableStore(spark, env.root).lock():
        current = env.current_generation()
        generation = current or env.new_generation()
        for entity, rows in {"customers": customers, "orders": orders}.items():
            new = rows.withColumn("_file", file_name("_source_file")).join(_known_files(env, generation, entity), "_file", "left_anti")
            files = new.select("_file").distinct()
            if not files.isEmpty():
                env.replace_files(generation, entity, files, new, copied=True)
        if not current:
            env.commit(generation)
    return env


def without_superseded(raw: DataFrame, entity: str, keep_from: datetime) -> DataFrame:
    """The raw rows that later results need: all that arrived after ``keep_from``, and the latest version of each key before."""
    key, order = LATEST_STATE[entity]
    old = raw.where(F.col("_ingested_at") <= F.lit(keep_from))
    return latest_per_key(old, [key], order).unionByName(raw.where(F.col("_ingested_at") > F.lit(keep_from)))


def prune_history(spark: SparkSession, root: str, keep_from: datetime) -> DataFrame:
    """Drop versions that were superseded by ``keep_from``; ``entity, source_file, rows_before, rows_deleted``.

    Refined tables and summary as of ``keep_from`` or later stay the same. Both pruned tables are written
    to a new generation and become current at once. The folder of the old one isn't used any more,
    except by the returned counts, and may then be deleted.
    """
    env, counts = Environment(spark, root), []
    with TableStore(spark, env.root).lock():
        old, new = env.current_generation(), env.new_generation()
        if old is None:
            raise FileNotFoundError(f"no raw tables under {env.root}")
        for entity, schema in ENTITY_SCHEMAS.items():
            stored = raw_schema(spark, IngestPaths.under(old, entity), schema)
            if stored != schema:
                save_schema(spark, stored, IngestPaths.under(new, entity).schema_file)
            before = env.raw(old, entity)
            env.replace_files(new, entity, _known_files(env, old, entity), without_superseded(before, entity, keep_from), copied=True)
            left = env.raw(new, entity).groupBy("_source_file").agg(F.count("*").alias("left"))
            rows = before.groupBy("_source_file").agg(F.count("*").alias("rows_before")).join(left, "_source_file", "left")
            deleted = F.col("rows_before") - F.coalesce("left", F.lit(0))
            counts.append(rows.select(F.lit(entity).alias("entity"), F.col("_source_file").alias("source_file"), "rows_before", deleted.alias("rows_deleted")))
        env.commit(new)
    return counts[0].union(counts[1])


def masked(column: str, secret: str, before: str = "", after: str = "") -> Column:
    """A keyed replacement for each value of a column: equal for equal values, and different for others.

    Null, empty text and text of only spaces stay, so that quality rules treat the copy alike. The same
    secret gives the same replacements, in every table with a column of that name.
    """
    key = F.lit(hmac.digest(secret.encode(), column.encode(), "sha256").hex())
    value = F.col(column)
    digest = F.sha2(F.concat(key, F.sha2(F.concat(key, value), 256)), 256)
    return F.when(F.trim(value) == "", value).otherwise(F.concat(F.lit(before), F.substring(digest, 1, 32), F.lit(after))).alias(column)


def seed_test_environment(spark: SparkSession, root: str, customers: DataFrame, orders: DataFrame, secret: str) -> Environment:
    """Copy production's raw tables into a new environment with ids, names and e-mail addresses replaced."""
    people = {"customer_id": masked("customer_id", secret), "name": masked("name", secret, "Customer "), "email": masked("email", secret, after="@example.com")}
    copy = customers.select(*[people.get(c, F.col(c)) for c in sales.CUSTOMER_COLUMNS])
    return take_over(spark, root, copy, orders.select(*sales.ORDER_COLUMNS).withColumn("customer_id", people["customer_id"]))


def run_seed_test_environment(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The masked customer rows of a new test environment, each with the number of its customer's order rows.

    Without ``secret``, the environment variable ``MASKING_SECRET`` is used, or else a new secret for each run.
    """
    raw = [read_table(spark, tables_dir, f"landed_{entity}") for entity in ENTITY_SCHEMAS]
    secret = secret or os.environ.get("MASKING_SECRET") or secrets.token_hex(32)
    env = seed_test_environment(spark, fresh_dir(spark, "test-environment"), *raw, secret)
    customers, orders = (env.raw(env.current_generation(), entity) for entity in ENTITY_SCHEMAS)
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("order_rows"))
    return customers.join(counts, "customer_id", "left").select(*sales.CUSTOMER_COLUMNS, F.coalesce("order_rows", F.lit(0)).alias("order_rows"))
