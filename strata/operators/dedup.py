"""Latest version per key.

A key's versions are ranked newest first by a list of columns, each compared descending with nulls
losing to any value. Identical rows tie completely, and any of them is the same answer.

The plan is ``row_number() OVER (PARTITION BY key ORDER BY ...) = 1``. Spark turns the filter into a
``WindowGroupLimit`` that runs once before the shuffle and once after it, so each map task sends at
most one row per key: a hot key (or the group of null keys) is cut down map-side instead of landing
whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import col


def newest_first(order_by: Sequence[str | Column]) -> list[Column]:
    """Descending sort keys with nulls last, so that a null loses to any value."""
    return [col(c).desc_nulls_last() for c in order_by]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    rank_column: str = "_version_rank",
) -> DataFrame:
    """One row per distinct ``keys`` (nulls form one group): the greatest row under ``order_by``."""
    window = Window.partitionBy(*keys).orderBy(*newest_first(order_by))
    return df.withColumn(rank_column, F.row_number().over(window)).where(F.col(rank_column) == 1).drop(rank_column)
