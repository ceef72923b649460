"""Approximate and robust statistics: distinct counts, quantiles, heavy hitters, outliers, trends.

- Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use Greenwald-Khanna
  sketches (``percentile_approx``); both are mergeable, so every map task summarises its rows and
  only the sketches are shuffled.
- Heavy hitters are counted exactly; map tasks count their own rows first.
- Robust outliers use the exact median (a value-to-count map per group, bounded by distinct
  values, not rows) and the median absolute deviation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per non-null ``group``."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.approx_count_distinct(value, rsd).cast("double").alias("approx_distinct"))
    )


def approx_quantiles(df: DataFrame, group: str, value: str, quantiles: Sequence[float], names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact row count and approximate quantiles of ``value``, each a value of the group.

    The rank error of each quantile is at most ``rows / accuracy``.
    """
    sketch = F.percentile_approx(value, list(quantiles), accuracy)
    per_group = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
    return per_group.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Non-null keys holding at least ``min_share`` of all rows, with their exact counts."""
    counts = df.groupBy(F.col(column).cast("string").alias(column)).count()
    total = df.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col(column).isNotNull() & (F.col("count") >= F.lit(min_share) * total)).select(
        column, F.col("count").cast("double").alias("approx_rows"), (F.col("count") / total).alias("share")
    )


def robust_outliers(df: DataFrame, groups: Sequence[str], value: str, min_rows: int = 10, k: float = 5.0) -> DataFrame:
    """Rows whose ``value`` is more than ``k`` median absolute deviations from their group's median.

    Groups with fewer than ``min_rows`` rows, and groups whose deviation is 0, are skipped.
    """
    present = df.where(F.col(value).isNotNull())
    centre = present.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"), F.median(value).alias("median_value")).where(
        F.col("_n") >= min_rows
    )
    deviation = present.join(centre, list(groups), "inner").withColumn(
        "_dev", F.abs(F.col(value).cast("double") - F.col("median_value"))
    )
    spread = deviation.groupBy(*groups).agg(F.median("_dev").alias("mad_value"))
    return deviation.join(spread, list(groups), "inner").where(
        (F.col("mad_value") > 0) & (F.col("_dev") > F.lit(k) * F.col("mad_value"))
    )


def linear_forecast(daily: DataFrame, group: str, date_col: str, value: str, horizon: int = 7, history: int = 28) -> DataFrame:
    """Per group, a least-squares line through the last ``history`` days of the table, extended ``horizon`` days ahead.

    Days without a row count as 0 inside the window; forecasts are floored at 0. The fit uses only
    sums over the group (one aggregate), so the work grows with groups, not with days.
    """
    window = daily.withColumn("_last", daily.agg(F.max(date_col)).scalar()).where(F.datediff("_last", date_col) < history)
    x = (F.lit(history - 1) - F.datediff("_last", date_col)).cast("double")
    y = F.col(value).cast("double")
    sums = window.groupBy(group, "_last").agg(F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"), F.count(F.lit(1)).alias("days_seen"))
    # Missing days add x to sum(x^2) and sum(x) with y = 0; use the full grid 0..history-1.
    n = float(history)
    grid_sx = n * (n - 1) / 2
    grid_sxx = (n - 1) * n * (2 * n - 1) / 6
    slope = (F.lit(n) * F.col("sxy") - F.lit(grid_sx) * F.col("sy")) / F.lit(n * grid_sxx - grid_sx**2)
    intercept = (F.col("sy") - slope * F.lit(grid_sx)) / F.lit(n)
    fitted = sums.select(group, "_last", "days_seen", slope.alias("slope"), intercept.alias("intercept"))
    ahead = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    prediction = F.col("intercept") + F.col("slope") * (F.lit(history - 1) + F.col("_h"))
    return ahead.select(
        group,
        F.date_add("_last", F.col("_h")).alias("forecast_date"),
        F.greatest(prediction, F.lit(0.0)).alias("forecast"),
        "slope",
        "days_seen",
    )
