"""A Merkle manifest of a document table: one root, and for each document a proof that it belongs to it.

A node is the SHA-256 of up to three consecutive nodes below it. Each source has a tree over its
documents by id, and the roots of all sources have one tree above them. Trees are built in blocks:
aligned subtrees of 729 leaves, whose roots are the leaves of the next, smaller, run of blocks. So any
number of documents needs only a few runs, and no task holds more than a block at a time.

A block keeps its nodes in van Emde Boas order: the upper half of its levels comes first, then each
subtree below, and every part is laid out likewise. Addresses follow from a node's depth and place, so
that both building and reading of siblings stay within nearby memory at every scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sequences import ranged, running_count

RUN, HEIGHT = 3, 6
LEAVES = RUN**HEIGHT
DIGEST = 64
PATH = "array<struct<left: binary, right: binary>>"


def _nodes(levels: int) -> int:
    return (RUN**levels - 1) // (RUN - 1)


@cache
def addresses(depth: int, levels: int) -> np.ndarray:
    """Addresses of all nodes at a depth, left to right, in a tree of so many levels."""
    if levels == 1:
        return np.zeros(1, np.int64)
    top = levels // 2
    if depth < top:
        return addresses(depth, top)
    inner = addresses(depth - top, levels - top)
    return (_nodes(top) + np.arange(RUN**top)[:, None] * _nodes(levels - top) + inner).ravel()


def node_hash(*parts: bytes) -> bytes:
    return sha256(b"".join(parts)).hexdigest().encode()


class Block:
    """The nodes over some leaves, as hex digests in van Emde Boas order."""

    def __init__(self, count: int, height: int, nodes: bytearray | bytes):
        self.count, self.height, self.nodes = count, height, nodes

    @classmethod
    def build(cls, leaves: list[bytes], height: int) -> Block:
        block = cls(len(leaves), height, bytearray(DIGEST * _nodes(height + 1)))
        level = leaves
        for depth in range(height, -1, -1):
            for address, digest in zip(addresses(depth, height + 1).tolist(), level, strict=False):
                block.nodes[address * DIGEST : (address + 1) * DIGEST] = digest
            level = [node_hash(*level[k : k + RUN]) for k in range(0, len(level), RUN)]
        return block

    def level(self, depth: int) -> list[bytes]:
        count = -(-self.count // RUN ** (self.height - depth))
        return [bytes(self.nodes[a * DIGEST : (a + 1) * DIGEST]) for a in addresses(depth, self.height + 1)[:count].tolist()]

    def paths(self) -> Iterator[list[tuple[bytes, bytes]]]:
        """For each leaf, the siblings to its left and right at every level upwards."""
        levels = [self.level(depth) for depth in range(self.height, 0, -1)]
        for leaf in range(self.count):
            path, at = [], leaf
            for nodes in levels:
                first = at - at % RUN
                path.append((b"".join(nodes[first:at]), b"".join(nodes[at + 1 : first + RUN])))
                at //= RUN
            yield path


def folded(digest: bytes, path: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for left, right in path:
        digest = node_hash(left, digest, right)
    return digest


def _height(block: int, count: int) -> int:
    """All blocks of a larger tree are equally high; a tree that is one block is as low as it can be."""
    return HEIGHT if block else next(h for h in range(HEIGHT + 1) if RUN**h >= count)


def _build(group: pa.Table) -> pa.Table:
    group = group.sort_by("rank")
    number, leaves = group["rank"][0].as_py() // LEAVES, group["digest"].to_pylist()
    block = Block.build(leaves, _height(number, len(leaves)))
    row = {"key": group["key"][0].as_py(), "block": number, "count": block.count, "nodes": bytes(block.nodes), "root": block.level(0)[0]}
    return pa.Table.from_pylist([row | {"ids": group["id"].to_pylist(), "received": group["received"].to_pylist()}], schema=BLOCK_SCHEMA)


BLOCK_ROW = "key string, block long, count int, nodes binary, root binary, ids array<string>, received array<binary>"
BLOCK_SCHEMA = pa.schema(
    [("key", pa.string()), ("block", pa.int64()), ("count", pa.int32()), ("nodes", pa.binary()), ("root", pa.binary())]
    + [("ids", pa.list_(pa.string())), ("received", pa.list_(pa.binary()))]
)


def _ranked(leaves: DataFrame) -> DataFrame:
    """Leaves (``key, order, digest, id, received``) with their place in their tree; a large tree is spread over tasks."""
    return running_count(ranged(leaves, "key", ["order", "digest"]), "key", ["order", "digest"], name="rank").withColumn("rank", F.col("rank") - 1)


def _forest(leaves: DataFrame) -> list[DataFrame]:
    """Runs of blocks over ranked leaves, lowest first, until every tree is one block."""
    runs = []
    while True:
        rows = leaves.select("key", "rank", F.floor(F.col("rank") / LEAVES).alias("block"), "digest", "id", "received")
        runs.append(rows.groupBy("key", "block").applyInArrow(_build, BLOCK_ROW).checkpoint())
        if runs[-1].where("block > 0").isEmpty():
            return runs
        leaves = runs[-1].select("key", F.col("block").alias("rank"), F.col("root").alias("digest"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("binary").alias("received"))


ABOVE = f"key string, block long, path {PATH}, subroot binary, top binary"


def _step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks with the path above each to the paths above their leaves."""
    for batch in batches:
        for row in batch.to_pylist():
            above = row["path"]
            found = []
            for k, path in enumerate(Block(row["count"], _height(row["block"], row["count"]), row["nodes"]).paths()):
                whole = [{"left": left, "right": right} for left, right in path] + above
                found.append({"key": row["ids"][k] or row["key"], "block": row["block"] * LEAVES + k, "path": whole, "subroot": row["subroot"], "top": row["top"]})
            yield pa.RecordBatch.from_pylist(found, schema=ABOVE_SCHEMA)


ABOVE_SCHEMA = pa.schema(
    [("key", pa.string()), ("block", pa.int64()), ("path", pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())])))]
    + [("subroot", pa.binary()), ("top", pa.binary())]
)


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block = Block(row["count"], _height(row["block"], row["count"]), row["nodes"])
            above = [(step["left"], step["right"]) for step in row["path"]]
            rest, root, found = b"".join(a + b for a, b in above), row["top"], []
            for doc, leaf, received, path in zip(row["ids"], block.level(block.height), row["received"], block.paths(), strict=True):
                reached = folded(folded(received, path), above)
                proof = node_hash(*(a + b for a, b in path), rest)
                found.append((doc and int(doc), leaf, row["subroot"], root, proof, reached, reached == root))
            names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
            columns = [pa.array([f[0] for f in found], pa.int64())]
            columns += [pa.array([f[k].decode() for f in found], pa.string()) for k in range(1, 6)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([f[6] for f in found], pa.bool_())], names)


def document_digest(doc_id: Column, source: Column, lang: Column, n_chars: Column, text: Column) -> Column:
    """SHA-256 of a document's columns: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""

    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))

    return F.sha2(F.concat(*map(part, (doc_id, source, lang, n_chars, text))), 256).cast("binary")


def verified_manifest(docs: DataFrame, received_text: str | None = None) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified`` for every row of ``docs``.

    ``docs`` has ``doc_id, source, lang, n_chars, text``; other columns are ignored. ``subroot`` is the
    root of the document's source, and ``proof_sha256`` the digest of all siblings up to ``root``.
    ``received_text`` names a column with the text as it is held elsewhere (by default ``text``):
    ``folded_root`` is the root that this text leads to with the original siblings, and ``verified``
    says whether it is ``root``. Documents of a source are in order of ``doc_id``, null first, and
    those that share one in order of their digests. Sources are in order of their UTF-8 bytes, null
    first. An empty table gives an empty result.
    """
    rest = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        F.when(F.col("source").isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col("source").cast("string"))).alias("key"),
        F.col("doc_id").cast("long").alias("order"),
        document_digest(*rest, F.col("text")).alias("digest"),
        F.col("doc_id").cast("string").alias("id"),
        document_digest(*rest, F.col(received_text or "text")).alias("received"),
    ).checkpoint()
    trees = _forest(_ranked(leaves))
    roots = trees[-1].select(F.lit("").alias("key"), F.col("key").alias("order"), F.col("root").alias("digest"), F.col("key").alias("id"), F.lit(None).cast("binary").alias("received"))
    sources = _forest(_ranked(roots))
    above = sources[-1].select("key", "block", F.lit(None).cast("binary").alias("subroot"), F.col("root").alias("top"), F.array().cast(PATH).alias("path"))
    for blocks in reversed(sources):
        above = blocks.join(above, ["key", "block"]).mapInArrow(_step, ABOVE).checkpoint()
    above = above.drop("block", "subroot").join(trees[-1].select("key", F.col("root").alias("subroot")), "key").withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(trees[1:]):
        above = blocks.join(above, ["key", "block"]).mapInArrow(_step, ABOVE).checkpoint()
    result = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return trees[0].join(above, ["key", "block"]).mapInArrow(_proofs, result)
