"""Short codes for vectors: product quantisation in exact integers, with bounds that skip most comparisons.

Components become whole numbers and vectors are cut into eight parts. Every part position has a
codebook of sixteen entries, which rounds of assigning and averaging fit to all vectors. A vector keeps
two bounds for each part: how far its entry is at most, and how near any other entry is at least,
each with the round in which it was exact. All past codebooks are kept, so a bound is carried on by
the distance between an entry's place then and now. That is less than the sum of its moves in
between, and where the bounds still don't part, distances are worked out anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.lookup import BROADCAST_IDS
from strata.sources.tables import Hdfs, fresh_dir, read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
BOUNDS = np.dtype([("code", "u1", PARTS), ("upper", "f4", PARTS), ("upper_round", "u1", PARTS), ("lower", "f4", PARTS), ("lower_round", "u1", PARTS)])
STORED = "vec_id long, label int, vector array<int>, bounds binary, totals array<long>"


def whole_parts(vectors: pa.Array, width: int) -> np.ndarray:
    """(vectors, parts, components) of a list array, in whole steps; short vectors end in zeros.

    Components are limited so that no squared distance of two vectors exceeds 64 bits.
    """
    ends = vectors.offsets.to_numpy()
    lengths = np.diff(ends)
    flat = vectors.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
    out, limit = np.zeros((len(vectors), width), np.int64), isqrt(2**60 // width)
    row = np.repeat(np.arange(len(vectors)), lengths)
    at = np.arange(len(flat)) - np.repeat(ends[:-1] - ends[0], lengths)
    out[row, at] = np.clip(np.floor(flat.astype(np.float64) * SCALE), -limit, limit)
    return out.reshape(len(vectors), PARTS, -1)


def assign(parts: np.ndarray, bounds: np.ndarray | None, books: list[np.ndarray]) -> np.ndarray:
    """The bounds of each vector for the newest of ``books``, whose shape is (parts, entries, components).

    ``code`` is the nearest entry of each part, the first of equally near ones.
    """
    now, first = len(books) - 1, bounds is None
    new = np.zeros(len(parts), BOUNDS) if first else bounds.copy()
    # Slightly enlarged, so that rounding never makes an entry's way shorter than it is.
    ways = None if first else np.stack([np.sqrt(((books[-1] - old) ** 2).sum(-1)) * (1 + 1e-12) for old in books])
    for part in range(PARTS):
        x, book, open_ = parts[:, part], books[-1][part], np.arange(len(parts))
        if not first:
            code = new["code"][:, part].astype(np.int64)
            way = ways[:, part]
            others = np.stack([np.delete(way, j, 1).max(1, initial=0) for j in range(len(book))], 1)
            lower = new["lower"][:, part] - others[new["lower_round"][:, part], code]
            open_ = np.flatnonzero(new["upper"][:, part] + way[new["upper_round"][:, part], code] >= lower)
            own = _root(((x[open_] - book[code[open_]]) ** 2).sum(-1), np.inf)
            new["upper"][open_, part], new["upper_round"][open_, part] = own, now
            open_ = open_[own >= lower[open_]]
        squares = np.stack([((x[open_] - entry) ** 2).sum(-1) for entry in book], 1)
        code, rows = squares.argmin(1), np.arange(len(open_))
        new["code"][open_, part] = code
        new["upper"][open_, part], new["upper_round"][open_, part] = _root(squares[rows, code], np.inf), now
        squares[rows, code] = np.iinfo(np.int64).max
        new["lower"][open_, part], new["lower_round"][open_, part] = _root(squares.min(1), 0), now
    return new


def _root(squares: np.ndarray, toward: float) -> np.ndarray:
    """Square roots as 32-bit floats, rounded towards infinity or zero."""
    return np.nextafter(np.sqrt(squares).astype(np.float32), np.float32(toward))


def _round(width: int, books: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign the vectors of a task anew, and add one row with its sums and counts for each entry."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, size = books[0].shape[1:]
        totals = np.zeros((PARTS, entries, size + 1), np.int64)
        schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int32()), ("vector", pa.list_(pa.int32())), ("bounds", pa.binary()), ("totals", pa.list_(pa.int64()))])
        for batch in batches:
            if not len(batch):
                continue
            parts, bounds = _stored(batch, width)
            bounds = assign(parts, bounds, books)
            for part in range(PARTS):
                np.add.at(totals[part, :, :size], bounds["code"][:, part], parts[:, part])
                totals[part, :, size] += np.bincount(bounds["code"][:, part], minlength=entries)
            flat, ends = pa.array(parts.ravel().astype(np.int32)), pa.array(np.arange(0, parts.size + 1, width, dtype=np.int32))
            state = pa.array([row.tobytes() for row in bounds], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.ListArray.from_arrays(ends, flat), state, pa.nulls(len(batch), pa.list_(pa.int64()))], schema=schema)
        yield pa.RecordBatch.from_pylist([{"totals": totals.ravel().tolist()}], schema=schema)

    return assigned


def _stored(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray | None]:
    if "bounds" not in batch.schema.names:
        return whole_parts(batch["vector"], width), None
    values = batch["vector"].flatten().to_numpy().astype(np.int64)
    return values.reshape(len(batch), PARTS, -1), np.frombuffer(b"".join(batch["bounds"].to_pylist()), BOUNDS)


def _final(books: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts, bounds = _stored(batch, 0)
                codes = assign(parts, bounds, books)["code"]
                error = ((parts - books[-1][np.arange(PARTS), codes]) ** 2).sum((1, 2))
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array([c.tobytes().hex() for c in codes]), pa.array(error)], ["vec_id", "label", "code", "error"])

    return coded


def fit_codes(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable row of ``vectors``, and the codebooks that codes point into.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Null vectors and those with null or
    non-finite components are left out. Codebooks begin as the parts of the sixteen vectors with the
    smallest ids (of all vectors, if there are fewer); an entry that no vector uses stays as it is.
    Shorter vectors count as if they ended in zeros, and components beyond about 2**27 steps (for 64
    components) as that. Repeated rows are coded each; other columns are ignored, and an empty table
    gives no rows and no entries. Each round is written to the shared folder and replaces the last.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    source = usable.where(F.col("vector").isNotNull() & finite)
    longest = source.agg(F.max(F.size("vector"))).first()[0]
    if longest is None:
        return spark.createDataFrame([], "vec_id long, label int, code string, error long"), np.zeros((PARTS, 0, 0), np.int64)
    width = PARTS * max(1, -(-longest // PARTS))
    first = [r.vector for r in source.orderBy("vec_id", "vector").limit(ENTRIES).collect()]
    books = [whole_parts(pa.array(first, pa.list_(pa.float64())), width).transpose(1, 0, 2)]
    fs, folder = Hdfs(spark), fresh_dir(spark, "vector-codes")
    for number in range(ROUNDS):
        source.mapInArrow(_round(width, books), STORED).write.parquet(f"{folder}/{number}")
        if number:
            fs.delete(f"{folder}/{number - 1}")
        stored = spark.read.parquet(f"{folder}/{number}")
        sums = stored.where("totals is not null").select(F.posexplode("totals").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
        totals = np.array([r.n for r in sorted(sums.collect())], np.int64).reshape(PARTS, len(first), -1)
        counts = totals[..., -1:]
        books.append(np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books[-1]))
        source = stored.where("totals is null").drop("totals")
    return source.mapInArrow(_final(books), "vec_id long, label int, code string, error long"), books[-1]


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, the errors summed over each label, and a digest of the codebooks."""
    codes, books = fit_codes(read_table(spark, tables_dir, "embeddings"))
    codes = codes.checkpoint()
    of_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    joined = codes.join(F.broadcast(of_label) if of_label.count() <= BROADCAST_IDS else of_label, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
