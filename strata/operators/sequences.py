"""Ordered per-key sequences split across tasks, even for a key holding a large share of the rows.

A per-key window (``lag``, ``lead``, a running count) sends each key's whole sequence to one task.
Here rows are range-partitioned on (key, order) instead, so a hot key spans several consecutive
partitions, and every step is computed locally per (partition, key) and then stitched at the
partition edges:

- the neighbour of a partition's first (last) row is the last (first) row of the nearest non-empty
  partition before (after) it, taken from a table of one row per partition;
- a running count adds, per key, the counts of the earlier partitions holding that key. Only a
  partition's smallest and largest key can continue into another partition, so that table has at
  most two rows per partition and is broadcast.

The partitioned rows are checkpointed once, so every later step sees the same partition ids.
Keys must be non-null; callers drop or replace null keys first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"


def ranged(df: DataFrame, key: str, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned on (key, *order) ascending with nulls first, tagged with their partition id."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key, *order).withColumn(PART, F.spark_partition_id()).checkpoint()


def _local(key: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(PART, key).orderBy(*order)


def neighbours(rows: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of ``columns`` of the row before and after in the key's sequence.

    ``rows`` must come from ``ranged`` (a filtered subset keeps its partition ids). Either struct is
    null at the start or end of the key's sequence.
    """
    values = F.struct(*columns)
    local = rows.withColumn("_lp", F.lag(values).over(_local(key, order))).withColumn("_ln", F.lead(values).over(_local(key, order)))
    edge = F.struct(F.col(key).alias("k"), *[F.col(c) for c in order], values.alias("v"))
    per_part = rows.groupBy(PART).agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    across = Window.orderBy(PART)
    edges = per_part.select(
        PART,
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"),
    )
    joined = local.join(F.broadcast(edges), PART, "left")
    prev = F.when(F.col("_lp").isNotNull(), F.col("_lp")).when(F.col("_before.k").eqNullSafe(F.col(key)), F.col("_before.v"))
    nxt = F.when(F.col("_ln").isNotNull(), F.col("_ln")).when(F.col("_after.k").eqNullSafe(F.col(key)), F.col("_after.v"))
    return joined.withColumn("_prev", prev).withColumn("_next", nxt).drop("_lp", "_ln", "_before", "_after")


def running_sum(rows: DataFrame, key: str, order: Sequence[str], weight: Column, name: str = "_sum") -> DataFrame:
    """Add ``name``: the sum of a whole-numbered, possibly negative ``weight`` up to and including each row of the key."""
    within = _local(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    weighed = rows.withColumn("_weight", weight)
    edge_keys = rows.groupBy(PART).agg(F.min(key).alias("_lo"), F.max(key).alias("_hi")).select(
        F.explode(F.array("_lo", "_hi")).alias(key)
    ).distinct()
    totals = weighed.join(F.broadcast(edge_keys), key, "left_semi").groupBy(key, PART).agg(F.sum("_weight").alias("_n"))
    before = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = weighed.withColumn("_local", F.sum("_weight").over(within)).join(F.broadcast(offsets), [key, PART], "left")
    return joined.withColumn(name, F.col("_local") + F.coalesce("_offset", F.lit(0))).drop("_local", "_offset", "_weight")


def running_count(rows: DataFrame, key: str, order: Sequence[str], counted: Column | None = None, name: str = "_count") -> DataFrame:
    """Add ``name``: the number of counted rows up to and including each row in the key's sequence."""
    return running_sum(rows, key, order, F.when(counted, 1).otherwise(0) if counted is not None else F.lit(1), name)


def streaks(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    flagged: Column,
    partitions: int | None = None,
) -> DataFrame:
    """Per maximal streak of neighbouring flagged rows of a key: ``key``, ``_first`` and ``_last``
    (structs of ``order`` of its first and last row) and ``length``.

    A streak's identity is the number of unflagged rows before it in the key's sequence.
    """
    rows = ranged(df.select(key, *order, flagged.alias("_flag")), key, order, partitions)
    counted = running_count(rows, key, order, ~F.col("_flag"), "_breaks")
    position = F.struct(*order)
    return counted.where("_flag").groupBy(key, "_breaks").agg(
        F.min(position).alias("_first"), F.max(position).alias("_last"), F.count(F.lit(1)).alias("length")
    )
