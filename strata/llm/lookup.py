"""Choosing rows of large texts by a list of ids, and telling apart rows that share an id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Ids that may be sent to every executor, at 8 bytes each.
BROADCAST_IDS = 1_000_000


def with_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose key is in ``ids`` (one column, named as in ``rows``); with ``left_anti``, the others.

    Up to ``BROADCAST_IDS`` distinct ids are broadcast; more are joined by a shuffle of both sides.
    """
    found = ids.distinct().checkpoint()
    return rows.join(F.broadcast(found) if found.count() <= BROADCAST_IDS else found, found.columns[0], how)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, text, row`` for every row of ``docs``: an id of its own, its text, and all its columns as a struct.

    An id that stands on one row only is kept. Rows that share an id or have none get new ids below
    all others, so that a decision about one of them doesn't fall on another text.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.struct("*").alias("row"))
    shared = rows.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    least = min(0, rows.agg(F.min("doc_id")).first()[0] or 0)
    several = with_ids(rows, shared).union(rows.where("doc_id is null"))
    several = several.withColumn("doc_id", F.lit(least - 1) - F.monotonically_increasing_id()).checkpoint()
    return with_ids(rows.where("doc_id is not null"), shared, "left_anti").union(several)
