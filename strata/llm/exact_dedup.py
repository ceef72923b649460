"""Exact duplicates of texts, found with cuckoo-filter indexes over buckets of text digests.

The digest is the SHA-256 of the text's UTF-8 bytes after lower-casing A-Z; null counts as empty.
Documents are first counted per digest and salt, so that a text with very many copies reaches its
bucket as a few rows. Each task then takes the digests that begin with the same two bytes together, and
keeps their groups in an index: the filter answers most lookups of new texts, and a hit is verified on
the stored digests. So a task holds 1/65,536 of all texts' digests at most, whatever its share of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.lookup import with_ids
from strata.llm.words import slices, utf8
from strata.sources.tables import read_table

SALTS = 16
CELLS, KICKS = 4, 200
#: Leading bytes of a digest that are equal within one index.
SECTION = 2


class CuckooIndex:
    """A record for each live digest, with insertion and deletion.

    A digest may lie in two buckets of ``CELLS`` cells; each cell holds a 16-bit fingerprint, the digest
    itself, which is only looked at when the fingerprint fits, and its record. An insertion that moves
    more than ``KICKS`` entries doubles the buckets and places all stored digests anew.
    """

    def __init__(self, buckets: int = 4):
        self.size = 0
        self.buckets: list[list[tuple[int, bytes, Any]]] = [[] for _ in range(buckets)]

    def __iter__(self) -> Iterator[tuple[bytes, Any]]:
        return ((digest, record) for bucket in self.buckets for _, digest, record in bucket)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mask = len(self.buckets) - 1
        print_ = int.from_bytes(digest[8:10], "little") | 1
        first = int.from_bytes(digest[2:8], "little") & mask
        return print_, first, first ^ (print_ * 0x5BD1E995 & mask)

    def get(self, digest: bytes) -> Any:
        """The record of a digest; None if it isn't there."""
        print_, first, second = self._places(digest)
        for k in (first, second):
            for p, stored, record in self.buckets[k]:
                if p == print_ and stored == digest:
                    return record
        return None

    def add(self, digest: bytes, record: Any = True) -> bool:
        """Store a digest with its record; false if it is there already."""
        if self.get(digest) is not None:
            return False
        self._place(digest, record)
        self.size += 1
        return True

    def discard(self, digest: bytes) -> bool:
        """Remove a digest; false if it isn't there."""
        _, first, second = self._places(digest)
        for k in (first, second):
            for cell, (_, stored, _) in enumerate(self.buckets[k]):
                if stored == digest:
                    del self.buckets[k][cell]
                    self.size -= 1
                    return True
        return False

    def _place(self, digest: bytes, record: Any) -> None:
        for kick in range(KICKS):
            print_, first, second = self._places(digest)
            k = min(first, second, key=lambda b: len(self.buckets[b]))
            self.buckets[k].append((print_, digest, record))
            if len(self.buckets[k]) <= CELLS:
                return
            _, digest, record = self.buckets[k].pop(kick % CELLS)
        stored = [(digest, record), *self]
        self.buckets = [[] for _ in range(2 * len(self.buckets))]
        for entry in stored:
            self._place(*entry)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = utf8(batch.column(1))
        found = []
        for first, last in slices(offsets):
            part, start = data[offsets[first] : offsets[last]].tobytes(), offsets[first]
            for k in range(first, last):
                found.append(hashlib.sha256(part[offsets[k] - start : offsets[k + 1] - start].lower()).digest())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "digest"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, tuple, int]]:
    """Each live digest of the task with its last document and the number of its rows, from entries sorted by section.

    Entries with a negative number of rows take documents away; a digest without rows leaves the index.
    """
    index, section = CuckooIndex(), b""
    for batch in batches:
        for digest, doc, row, rows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if digest[:SECTION] != section:
                yield from ((d, *record) for d, record in index if record[1] > 0)
                index, section = CuckooIndex(), digest[:SECTION]
            order = (doc is not None, doc or 0, row)
            record = index.get(digest)
            if record is None:
                index.add(digest, [order, rows])
                continue
            record[:] = max(record[0], order), record[1] + rows
            if not record[1]:
                index.discard(digest)
    yield from ((d, *record) for d, record in index if record[1] > 0)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = _groups(batches)
    while part := list(islice(groups, 10_000)):
        ids = pa.array([order[1] if order[0] else None for _, order, _ in part], pa.int64())
        rows = (pa.array([order[2] for _, order, _ in part], pa.int64()), pa.array([n for _, _, n in part], pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array([d for d, _, _ in part], pa.binary()), ids, *rows], ["digest", "keep_id", "keep_row", "group_size"])


def _digested(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_digests, "doc_id long, digest binary")


def _indexed(digests: DataFrame, rows: Column) -> DataFrame:
    """``digest, keep_id, keep_row, group_size`` for each digest of ``doc_id, digest, row``; ``rows`` counts its rows."""
    order = F.struct(F.col("doc_id").isNotNull(), "doc_id", "row")
    counted = digests.groupBy("digest", (F.col("row") % SALTS).alias("salt")).agg(F.max(order).alias("last"), rows.alias("rows"))
    entries = counted.select("digest", "last.doc_id", "last.row", "rows").repartition("digest")
    sections = entries.sortWithinPartitions(F.substring("digest", 1, SECTION))
    return sections.mapInArrow(_index, "digest binary, keep_id long, keep_row long, group_size long")


def live_texts(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``text_sha256, n_docs`` for each text that ``docs`` still hold once the rows of ``removed`` are taken away.

    Both have ``doc_id, text``. Each row of ``removed`` takes away one row with an equal text, whatever its
    id; rows without such a text are ignored. New documents whose digest isn't here are new texts.
    """
    changes = _digested(docs).withColumn("change", F.lit(1)).union(_digested(removed).withColumn("change", F.lit(-1)))
    changes = changes.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    return _indexed(changes, F.sum("change")).select(F.lower(F.hex("digest")).alias("text_sha256"), F.col("group_size").alias("n_docs"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    Of equal texts the row with the largest ``doc_id`` stays; among rows that also share it, or have
    none, exactly one stays. Null and empty texts are equal. Other columns are ignored and an empty
    table gives an empty result.
    """
    digests = _digested(docs).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    best = _indexed(digests, F.count("*"))
    return digests.join(best, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any other columns) that stay, one of each text.

    Ids are enough to choose them, except where several rows share an id or have none: only for
    those are digests compared and repeated rows removed.
    """
    judged = exact_duplicates(docs).select("doc_id", "kept", "text_sha256").checkpoint()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.struct("*").alias("row"))
    shared = judged.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id").checkpoint()
    dropped = judged.where("not kept and doc_id is not null").select("doc_id")
    single = with_ids(with_ids(rows.where("doc_id is not null"), shared, "left_anti"), dropped, "left_anti")
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), 256)
    several = with_ids(rows.where("doc_id is not null"), shared).union(rows.where("doc_id is null")).withColumn("text_sha256", digest)
    stays = judged.where("kept").select("text_sha256", F.col("doc_id").alias("keep_id"))
    several = several.join(stays, "text_sha256").where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["text_sha256"])
    return single.select("row.*").union(several.select("row.*"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents, with the one that stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
