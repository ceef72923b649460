"""Similarity join of documents on their distinct five-word shingles.

Texts are compared by the Jaccard similarity of their shingle sets; two documents link at 0.75 or
more. The steps:

1. Documents with the same shingle set form a class; only its smallest id goes on.
2. Classes meet in buckets: equal minima of three hash functions in one of 40 bands. A pair at
   the threshold misses every bucket with a probability of 3e-10, and fewer the more alike it is.
3. Each shingle set becomes a point: its shingles are hashed into 256 groups and counted. The sum
   of the smaller counts of two points bounds their overlap from above, so most pairs are refuted
   without their sets. The rest are verified on the sets themselves.
4. Every class is first compared with the centres of its four fullest buckets. Classes that are
   still apart from others in their buckets are then offered the centres of all of them. That joins
   large groups of copies with few pairs for each class.
5. What is then still apart within a bucket is searched with an R-tree over the points, whose boxes
   keep the largest count of each group. Of the bucket's largest component, only as many copies are
   made as its other members need.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.lookup import with_ids, with_own_ids
from strata.llm.shuffles import freed_shuffles
from strata.llm.words import BASE, ORDER, mix, shingle_sets
from strata.sources.tables import read_table

BANDS, ROWS, GROUPS, PAGE, FANOUT = 40, 3, 256, 1000, 16
#: Centres that a class is offered in each attempt, as long as it is apart from others in its buckets.
CENTRES = (4, BANDS)
MULTIPLIERS = np.random.default_rng(5).integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def bands(shingles: np.ndarray) -> np.ndarray:
    """The bucket keys of a set: one for each band, from the minima of its hash functions."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    low = np.min([(high[k : k + 4096] * MULTIPLIERS).min(0) for k in range(0, len(high), 4096)], 0).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64) * BASE
    for column in low.reshape(BANDS, ROWS).T:
        key = mix(key * ORDER + column)
    return key.view(np.int64)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """The point of a set: how many of its shingles fall into each group."""
    return np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype(np.int32)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, keys = [], [], []
        for _, shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            keys.append(bands(shingles) if len(shingles) else np.zeros(0, np.int64))
        ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        flat = pa.array(np.concatenate(keys) if keys else np.zeros(0, np.int64))
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), flat)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands"])


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s for _, s in shingle_sets(batch.column(1))]
        ends = pa.array(np.concatenate([[0], np.cumsum([len(s) for s in found])]).astype(np.int32))
        sets = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)))
        counts = pa.array([group_counts(s).tobytes() for s in found], pa.binary())
        buckets = pa.array([bands(s).tobytes() if len(s) else b"" for s in found], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), counts, buckets, sets], ["node", "point", "buckets", "shingles"])


def tree_pairs(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i < j) of points whose overlap may reach the threshold, by descending an R-tree.

    ``points`` is a (points, groups) array of counts. Sets of a and b members need an overlap of
    3/7 (a + b) for a similarity of 0.75. A box bounds it by its largest counts and smallest set.
    """
    sizes = points.sum(1)
    order = np.lexsort((*points[:, :3].T, sizes))
    levels = [(points[order], sizes[order])]
    while len(levels[-1][0]) > FANOUT:
        counts, least = levels[-1]
        cuts = np.arange(0, len(counts), FANOUT)
        levels.append((np.maximum.reduceat(counts, cuts), np.minimum.reduceat(least, cuts)))
    top = len(levels[-1][0])
    query, box = np.repeat(np.arange(len(points)), top), np.tile(np.arange(top), len(points))
    for depth in range(len(levels) - 1, -1, -1):
        counts, least = levels[depth]
        keep = np.zeros(len(query), bool)
        for k in range(0, len(query), 1 << 14):
            q, b = query[k : k + (1 << 14)], box[k : k + (1 << 14)]
            bound = np.minimum(levels[0][0][q], counts[b]).sum(1)
            keep[k : k + (1 << 14)] = 7 * bound >= 3 * (levels[0][1][q] + least[b])
        query, box = query[keep], box[keep]
        if depth:
            query, box = np.repeat(query, FANOUT), (box[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            inside = (box < len(levels[depth - 1][0])) & ((box + 1) * FANOUT ** (depth - 1) > query)
            query, box = query[inside], box[inside]
    query, box = query[query < box], box[query < box]
    return np.minimum(order[query], order[box]), np.maximum(order[query], order[box])


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Groups of rows with equal first columns, from batches sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = (pa.concat_tables([rest, table]) if rest is not None else table).combine_chunks()
        if not len(table):
            continue
        columns = [table.column(k).to_numpy() for k in range(keys)]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for start, end in zip([0, *cuts[:-1]], cuts, strict=True) if len(cuts) else ():
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None and len(rest):
        yield rest


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in _whole_groups(batches, 3):
        nodes, parts, pages = (group.column(c).to_numpy() for c in ("node", "component_id", "page"))
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        if len(nodes) < 2 or (parts == parts[0]).all():
            continue
        data = b"".join(group.column("point").to_pylist())
        a, b = tree_pairs(np.frombuffer(data, np.int32).reshape(len(nodes), GROUPS))
        keep = (parts[a] != parts[b]) & (np.minimum(pages[a], pages[b]) == low) & (np.maximum(pages[a], pages[b]) == high)
        a, b = a[keep], b[keep]
        # Two classes may share many buckets; the first of them reports the pair.
        buckets = np.frombuffer(b"".join(group.column("buckets").to_pylist()), np.int64).reshape(len(nodes), BANDS)
        here = buckets[a, (buckets[a] == buckets[b]).argmax(1)] == group.column("band")[0].as_py()
        a, b = nodes[a[here]], nodes[b[here]]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.int32).reshape(-1, GROUPS) for k in (2, 3))
        keep = 7 * np.minimum(a, b).sum(1) >= 3 * (a.sum(1) + b.sum(1))
        yield batch.select(["a", "b"]).filter(pa.array(keep))


def _with(pairs: DataFrame, points: DataFrame, column: str) -> DataFrame:
    """``a, b, of_a, of_b``: stored pairs of classes with a column of each.

    Both sides of each join are shuffled as they are, so adaptive execution can split a crowded centre.
    """
    left = points.select(F.col("node").alias("a"), F.col(column).alias("of_a"))
    right = points.select(F.col("node").alias("b"), F.col(column).alias("of_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "of_a", "of_b")


def _verified(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs whose shingle sets really reach the threshold, after the points have refuted most others."""
    near = _with(pairs.checkpoint(), points, "point").mapInArrow(_bound, "a long, b long").checkpoint()
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return _with(near, points, "shingles").where(7 * shared >= 3 * (F.size("of_a") + F.size("of_b"))).select("a", "b").checkpoint()


def _apart(placed: DataFrame) -> DataFrame:
    """The rows (``band, node, component_id``) of buckets that hold more than one component."""
    ends = placed.groupBy("band").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"))
    return placed.join(ends.where("low < high").select("band"), "band", "left_semi").checkpoint()


def _offers(apart: DataFrame, most: int) -> DataFrame:
    """``a, b``: for every class, the centres of its fullest buckets, at most ``most``, that are in other components.

    A bucket's centre is its member with the smallest hash; every value of ``most`` hashes anew.
    """
    chosen = F.min_by(F.struct("node", "component_id"), F.xxhash64("node", F.lit(most)))
    centres = apart.groupBy("band").agg(chosen.alias("centre"), F.count("*").alias("members"))
    offers = apart.join(centres, "band").where(F.col("component_id") != F.col("centre.component_id"))
    ranked = F.sort_array(F.collect_set(F.struct("members", "centre.node")), asc=False)
    of_node = offers.groupBy(F.col("node").alias("b")).agg(F.slice(ranked, 1, most).alias("best"))
    return of_node.select(F.explode("best.node").alias("a"), "b").distinct()


def _tiles(apart: DataFrame) -> DataFrame:
    """Rows of each bucket dealt to tiles in which all members of different components meet.

    Members outside the bucket's largest component are the others. Both sides are cut into pages;
    each page of others meets every page of either side. The pages of the largest component have
    negative numbers and never meet each other, so a bucket with few others makes few copies.
    """
    sizes = apart.groupBy("band", "component_id").agg(F.count("*").alias("rows"))
    mains = sizes.groupBy("band").agg(F.max_by("component_id", F.struct("rows", "component_id")).alias("main"), F.max("rows").alias("inside"), F.sum("rows").alias("rows"))
    mains = mains.select("band", "main", F.ceil(F.col("inside") / PAGE).alias("pages"), F.ceil((F.col("rows") - F.col("inside")) / PAGE).alias("others"))
    key, inside = F.xxhash64("node"), F.col("component_id") == F.col("main")
    page = F.when(inside, -1 - F.pmod(key, "pages")).otherwise(F.pmod(key, "others"))
    met = F.when(inside, F.sequence(F.lit(0).cast("long"), F.col("others") - 1)).otherwise(F.sequence(-F.col("pages"), F.col("others") - 1))
    dealt = apart.join(mains, "band").withColumn("page", page).withColumn("other", F.explode(met))
    return dealt.select("band", F.least("page", "other").alias("low"), F.greatest("page", "other").alias("high"), "node", "component_id", "page")


def _tree_search(apart: DataFrame, points: DataFrame) -> DataFrame:
    """Every pair of classes in different components of a bucket that their points don't refute."""
    tiles = _tiles(apart).join(points.select("node", "point", "buckets"), "node")
    tiles = tiles.select("band", "low", "high", "node", "component_id", "page", "point", "buckets")
    tiles = tiles.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    return tiles.mapInArrow(_search, "a long, b long").distinct()


def _joined_classes(texts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The sketch of every text, the classes of equal shingle sets, and the component of each linked class."""
    sketches = texts.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, bands array<long>").checkpoint()
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    keys = classes.select("node", F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.count("*").alias("members")).where("members > 1").select("band")
    apart = keys.join(crowded, "band", "left_semi").withColumn("component_id", F.col("node")).checkpoint()
    points = with_ids(texts, apart.select(F.col("node").alias("doc_id")))
    points = points.mapInArrow(_points, "node long, point binary, buckets binary, shingles array<long>").checkpoint()

    links = apart.selectExpr("node a", "node b").where("false")
    groups = links.toDF("node", "component_id")
    for most in (*CENTRES, None):
        if apart.isEmpty():
            break
        found = _verified(_offers(apart, most) if most else _tree_search(apart, points), points)
        if found.isEmpty():
            continue
        links = links.union(found)
        groups = connected_components(links)
        if most:
            placed = apart.drop("component_id").join(groups, "node", "left")
            apart = _apart(placed.select("band", "node", F.coalesce("component_id", "node").alias("component_id")))
    return sketches, classes, groups


def ngram_jaccard_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document itself included.
    Documents with fewer than five words have one shingle, all their words. Null, empty and blank
    texts have no shingle and link with nothing; rows without a ``doc_id`` are compared with
    nothing and keep a null ``component_id``. Repeated ids keep one row for each text row.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    with freed_shuffles(docs.sparkSession):
        sketches, classes, groups = _joined_classes(texts)
    of_class = classes.select("digest", "node").join(groups, "node", "left")
    of_class = of_class.select("digest", F.coalesce("component_id", "node").alias("component_id"))
    labelled = sketches.withColumn("digest", F.when(F.col("n_shingles") > 0, F.col("digest")))
    return labelled.join(of_class, "digest", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text`` and any other columns), one of each group of near duplicates.

    The smallest id of a group stays. Rows that share an id or have none are judged each by its own text.
    """
    rows = with_own_ids(docs)
    return with_ids(rows, ngram_jaccard_groups(rows).where("doc_id <> component_id").select("doc_id"), "left_anti").select("row.*")


def run_ngram_jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return ngram_jaccard_groups(read_table(spark, tables_dir, "documents"))
