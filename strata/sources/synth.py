"""Seeded synthetic deliveries: customer and order batches with planted defects, at any size.

Every value is a column expression of the row number from ``spark.range``. A uniform draw
``uniform(seed, batch_date, tag, id)`` is the first 32 bits of an MD5 of those four values, so a
batch is the same for a given seed and date however Spark partitions it, and it can be regenerated
on any cluster. Orders draw their customer from the same batch's customers by index, so no join or
collect is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMERS_PER_BATCH = 100
ORDERS_PER_BATCH = 500
# Planted defect rates of a batch: customers without an email, orders with a negative amount.
MISSING_EMAIL_RATE = 0.10
NEGATIVE_AMOUNT_RATE = 0.05
# Segment and status mixes, value and weight in the same order.
SEGMENTS = (("Enterprise", 0.3), ("SMB", 0.5), ("Startup", 0.2))
STATUSES = (("completed", 0.6), ("pending", 0.25), ("cancelled", 0.15))
# Amount ranges in currency units: normal orders, and the negative amounts of the defect.
AMOUNT_RANGE = (50.0, 5000.0)
NEGATIVE_RANGE = (-500.0, -10.0)
ORDER_DAYS_BACK = 30

# Invented name parts for generated people and mail domains.
FIRST_NAMES = (
    "Aiko", "Bram", "Cleo", "Dario", "Elin", "Farah", "Goran", "Hana", "Ivo", "Jana",
    "Kemal", "Lina", "Marek", "Nia", "Otto", "Pia", "Quinn", "Rosa", "Sami", "Tove",
    "Umar", "Vera", "Wim", "Xena", "Yuki", "Zora", "Arlo", "Bea", "Cyra", "Dov",
)
LAST_NAMES = (
    "Almqvist", "Brandt", "Castell", "Dunmore", "Eskola", "Ferrand", "Gallo", "Holm", "Ivers", "Jansen",
    "Kovac", "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov", "Quiroga", "Ramos", "Sato", "Tamm",
)
DOMAINS = ("example.com", "example.net", "example.org", "mail.example", "corp.example")


def uniform(seed: int, batch_date: date | str, tag: str, row: Column | None = None) -> Column:
    """A uniform value in [0, 1) hashed from (seed, batch date, tag, row id)."""
    row = F.col("id") if row is None else row
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(str(batch_date)), F.lit(tag), row.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def synthetic_id(row: Column, tag: str, seed: int, batch_date: date | str) -> Column:
    """A UUID-shaped key (8-4-4-4-12 hex digits) unique per (seed, batch date, tag, row)."""
    h = F.md5(F.concat_ws("|", F.lit("id"), F.lit(str(seed)), F.lit(str(batch_date)), F.lit(tag), row.cast("string")))
    return F.concat_ws("-", *[F.substring(h, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])


def pick(u: Column, values: Sequence[str]) -> Column:
    """A uniform choice from a list."""
    index = F.least(F.floor(u * F.lit(len(values))).cast("int"), F.lit(len(values) - 1)) + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), index)


def weighted_pick(u: Column, choices: Sequence[tuple[str, float]]) -> Column:
    """A choice by cumulative weights; the last value takes any remainder."""
    expr = None
    edge = 0.0
    for value, weight in choices[:-1]:
        edge += weight
        expr = (F.when(u < F.lit(edge), F.lit(value)) if expr is None else expr.when(u < F.lit(edge), F.lit(value)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def uniform_amount(u: Column, low: float, high: float) -> Column:
    """A uniform amount in [low, high] in whole cents."""
    cents = F.floor(u * F.lit(round((high - low) * 100) + 1)) + F.lit(round(low * 100))
    return (cents / F.lit(100.0)).cast("double")


def recent_date(u: Column, as_of: date | str, days: int) -> Column:
    """A date from ``days`` days before ``as_of`` to ``as_of``, inclusive."""
    offset = F.least(F.floor(u * F.lit(days + 1)).cast("int"), F.lit(days))
    return F.date_sub(F.lit(str(as_of)).cast("date"), offset)


def inject(u: Column, rate: float, bad: Column, good: Column) -> Column:
    """``bad`` for about ``rate`` of rows, else ``good``."""
    return F.when(u < F.lit(rate), bad).otherwise(good)


def _draws(seed: int, batch_date: date | str):
    def draw(tag: str) -> Column:
        return uniform(seed, batch_date, tag)

    return draw


def generate_customers(spark: SparkSession, n: int = CUSTOMERS_PER_BATCH, *, seed: int, batch_date: date | str) -> DataFrame:
    """One customer batch: ``customer_id, name, email, segment``; about 10% have an empty email."""
    u = _draws(seed, batch_date)
    first, last = pick(u("first"), FIRST_NAMES), pick(u("last"), LAST_NAMES)
    email = F.lower(F.concat(first, F.lit("."), last, F.lit("@"), pick(u("domain"), DOMAINS)))
    return spark.range(n).select(
        synthetic_id(F.col("id"), "customer", seed, batch_date).alias("customer_id"),
        F.concat_ws(" ", first, last).alias("name"),
        inject(u("email_defect"), MISSING_EMAIL_RATE, F.lit(""), email).alias("email"),
        weighted_pick(u("segment"), SEGMENTS).alias("segment"),
    )


def generate_orders(
    spark: SparkSession,
    n: int = ORDERS_PER_BATCH,
    n_customers: int = CUSTOMERS_PER_BATCH,
    *,
    seed: int,
    batch_date: date | str,
) -> DataFrame:
    """One order batch of the same seed and date's customers; about 5% have a negative amount."""
    u = _draws(seed, batch_date)
    parent = F.least(F.floor(u("customer") * F.lit(n_customers)), F.lit(n_customers - 1)).cast("bigint")
    good = uniform_amount(u("amount"), *AMOUNT_RANGE)
    bad = uniform_amount(u("negative_amount"), *NEGATIVE_RANGE)
    return spark.range(n).select(
        synthetic_id(F.col("id"), "order", seed, batch_date).alias("order_id"),
        synthetic_id(parent, "customer", seed, batch_date).alias("customer_id"),
        inject(u("amount_defect"), NEGATIVE_AMOUNT_RATE, bad, good).alias("amount"),
        weighted_pick(u("status"), STATUSES).alias("status"),
        recent_date(u("order_date"), batch_date, ORDER_DAYS_BACK).alias("order_date"),
    )


def defect_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """One row: all rows and the rows matching each named defect predicate."""
    return df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in predicates.items()])
