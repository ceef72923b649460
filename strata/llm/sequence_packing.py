"""Packing documents into training sequences of several lengths, without padding.

A document's tokens are first cut into whole sequences of the longest context. What is left of it goes
to the tier of the shortest context that holds it, where it opens a sequence. The gap behind it is
filled with the longest documents of shorter tiers that fit, and then with the beginning of one more,
whose rest stays in its tier. So a sequence cuts one document at most, and is full.

Every task packs the documents that it tokenises; only what doesn't fill a sequence waits for the next
documents, and at the task's end becomes sequences of ever shorter powers of two. Sequences of a tier
are dealt to steps of equally many tokens, so that the costs of attention are alike in all of them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.token_trees import PRE_TOKENS
from strata.sources.tables import read_table

LONGEST = 2048
#: Tokens after every document.
END = 1
#: Tokens of a training step, and those that are packed together.
STEP, POOL = 16_384, 1 << 21
#: Characters that are tokenised at once, at least; a longer text is cut where a word begins.
PIECE = 1 << 18
#: A document's place, the place of its first token here, and the number of tokens.
Piece = tuple[int, int, int]


class Tiers:
    """Remaining parts of documents by length; a mask of the lengths in use finds the longest that fits."""

    def __init__(self) -> None:
        self.of: dict[int, list[Piece]] = {}
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        self.of.setdefault(piece[2], []).append(piece)
        self.lengths |= 1 << piece[2]

    def take(self, length: int) -> Piece:
        piece = self.of[length].pop()
        if not self.of[length]:
            self.lengths ^= 1 << length
        return piece

    def longest(self, most: int = LONGEST) -> int:
        """The greatest length in use up to ``most``, or 0."""
        return max(0, (self.lengths & ((2 << most) - 1)).bit_length() - 1)

    def shortest(self) -> int:
        return (self.lengths & -self.lengths).bit_length() - 1


def pack(lengths: list[int]) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences for documents of so many tokens, and the parts that don't fill one."""
    tiers, full = Tiers(), []
    for doc, length in enumerate(lengths):
        whole = length - length % LONGEST
        full += [[(doc, start, LONGEST)] for start in range(0, whole, LONGEST)]
        if length > whole:
            tiers.add((doc, whole, length - whole))
    while tiers.lengths:
        first = tiers.take(tiers.longest())
        sequence, gap = [first], (1 << (first[2] - 1).bit_length()) - first[2]
        while gap and tiers.lengths:
            fits = tiers.longest(gap)
            doc, start, length = tiers.take(fits or tiers.shortest())
            if length > gap:
                tiers.add((doc, start + gap, length - gap))
            sequence.append((doc, start, min(length, gap)))
            gap -= sequence[-1][2]
        if gap:
            return full, sequence
        full.append(sequence)
    return full, []


def in_powers(pieces: list[Piece]) -> list[list[Piece]]:
    """The last pieces of a task as sequences whose lengths are different powers of two."""
    total, found = sum(length for *_, length in pieces), []
    waiting = pieces[::-1]
    for size in (1 << k for k in range(total.bit_length() - 1, -1, -1) if total >> k & 1):
        sequence = []
        while size:
            doc, start, length = waiting.pop()
            taken = min(length, size)
            sequence.append((doc, start, taken))
            if taken < length:
                waiting.append((doc, start + taken, length - taken))
            size -= taken
        found.append(sequence)
    return found


def steps(sequences: list[list[Piece]]) -> list[int]:
    """The step of each sequence: one tier each, equally many tokens, and the costs of attention dealt evenly."""
    sizes = [sum(length for *_, length in s) for s in sequences]
    costs = [sum(length**2 for *_, length in s) for s in sequences]
    found, used = [0] * len(sequences), 0
    for size in sorted(set(sizes), reverse=True):
        order = sorted((k for k, s in enumerate(sizes) if s == size), key=lambda k: -costs[k])
        groups = -(-len(order) * size // STEP)
        for place, k in enumerate(order):
            turn, at = divmod(place, groups)
            found[k] = used + (groups - 1 - at if turn % 2 else at)
        used += groups
    return found


@cache
def _encoding(name: str) -> tiktoken.Encoding:
    """The byte-level BPE of a rank file, whose end-of-text token is the next free id."""
    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def text_pieces(text: str) -> list[str]:
    """A long text in pieces that end where a letter follows a space that follows a letter or digit; no token crosses that."""
    found, start = [], 0
    while len(text) - start > PIECE:
        cut = start + PIECE
        while cut < len(text) - 1 and not (text[cut - 1].isalnum() and text[cut] == " " and text[cut + 1].isalpha()):
            cut += 1
        if cut >= len(text) - 1:
            break
        found.append(text[start:cut])
        start = cut
    return [*found, text[start:]]


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    ids = [encoding.encode_to_numpy(piece, allowed_special="all") for piece in text_pieces(text)]
    return np.concatenate([*ids, [END]]).astype("<u4")


SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, context int, step long"


class _Packer:
    """Documents of one task that wait to be packed, and the numbers of sequences and steps given so far."""

    def __init__(self, task: int):
        self.docs: list[tuple[int | None, np.ndarray, int, int]] = []
        self.waiting, self.sequence, self.step = 0, task << 40, task << 40

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, ids, 0, len(ids)))
        self.waiting += len(ids)

    def packed(self, last: bool) -> pa.RecordBatch:
        full, rest = pack([len(ids) for _, ids, _, _ in self.docs])
        if last:
            full, rest = full + in_powers(rest), []
        rows = []
        for pieces, step in zip(full, steps(full), strict=True):
            offset, size = 0, sum(length for *_, length in pieces)
            for doc, start, length in pieces:
                doc_id, ids, before, tokens = self.docs[doc]
                digest = crc32(ids[start : start + length].tobytes())
                rows.append((doc_id, before + start, length, digest, tokens, self.sequence, offset, size, self.step + step))
                offset += length
            self.sequence += 1
        self.step += 1 + max((r[-1] - self.step for r in rows), default=-1)
        self.docs = [(self.docs[d][0], self.docs[d][1][s : s + n], self.docs[d][2] + s, self.docs[d][3]) for d, s, n in rest]
        self.waiting = sum(n for *_, n in rest)
        kinds = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 9, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in SCHEMA.split(", ")])


def _pack_task(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = _encoding(name), _Packer(TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                packer.add(doc_id.as_py(), token_ids(encoding, text.as_py() or ""))
                if packer.waiting >= POOL:
                    yield packer.packed(last=False)
        yield packer.packed(last=True)

    return packed


def pack_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """The pieces of all rows of ``docs`` (``doc_id, text``) and where they lie in training sequences.

    Every token of a text, and the end token after it, is in exactly one piece: ``start`` tokens of the
    document are before it, and it lies at ``offset`` of sequence ``sequence_id``, whose length
    ``context`` is 2048 or a smaller power of two. ``ids_crc32`` is the digest of its ids as
    little-endian 32-bit numbers, ``doc_tokens`` the length of its document, and ``step`` a group of
    sequences of one length to train on together. Null and empty texts have the end token only;
    repeated rows are packed each. Other columns are ignored, and an empty table gives no rows.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_pack_task(os.path.basename(rank_file)), SCHEMA)


def run_packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
