"""A bounded sample of labelled texts, for fitting the small numpy classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on, the longest text among them in characters, and
#: the characters of all of them together.
MOST_LABELLED, LONGEST, MOST_CHARACTERS = 3000, 100_000, 16_000_000


def held_out(doc_id: str, parts: int, remainder: int) -> Column:
    """Whether a document belongs to the part that isn't learned from, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_LABELLED) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels of at most ``most`` documents, drawn by a hash of their ids.

    Rows without an id or a label are left out, and so are texts beyond ``LONGEST`` characters and,
    in the order of the hashes, those that would take the sample beyond ``MOST_CHARACTERS``. Only the
    drawn ids are sent to the tasks that read the texts.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).dropna()
    drawn = known.groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST).join(F.broadcast(drawn), "doc_id").limit(most).checkpoint()
    so_far = Window.orderBy(F.xxhash64("doc_id"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    sizes = found.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("size")).withColumn("total", F.sum("size").over(so_far))
    kept = [r.doc_id for r in sizes.where(F.col("total") <= MOST_CHARACTERS).select("doc_id").collect()]
    rows = sorted((r.doc_id, r.text or "", r.label) for r in found.where(F.col("doc_id").isin(kept)).collect())
    return [r[1] for r in rows], [r[2] for r in rows]
