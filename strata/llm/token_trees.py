"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves at places where white space follows another character. No pre-token of the
encoding crosses such a place, so the tokens of a text are those of its leaves. A tree of sums over
the leaves holds characters and tokens. An edit encodes only the leaves that it touches, and their
neighbours if the place between them is no longer a safe cut, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

#: How these public rank files split a text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 256
CUT = re.compile(r"(?<=\S)(?=[ \t\n\r])")


def leaves(text: str) -> list[str]:
    """The text in pieces of 256 characters or more, each ending at a safe cut."""
    found, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        found.append(text[start:end])
        start = end
    return found


class TokenTree:
    """The token count of one text under edits; ``count`` gives the tokens of a string."""

    def __init__(self, text: str, count: Callable[[str], int]):
        self.count = count
        self.leaves = leaves(text) or [""]
        self.width = 1 << (len(self.leaves) - 1).bit_length()
        self.leaves += [""] * (self.width - len(self.leaves))
        self.chars = [0] * self.width + [len(leaf) for leaf in self.leaves]
        self.tokens = [0] * self.width + [count(leaf) if leaf else 0 for leaf in self.leaves]
        for node in range(self.width - 1, 0, -1):
            self._add_up(node)

    def _add_up(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.leaves)

    def _find(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and the character's place in it."""
        node = 1
        while node < self.width:
            node *= 2
            if at >= self.chars[node] and self.chars[node + 1]:
                at -= self.chars[node]
                node += 1
        return node - self.width, at

    def _put(self, k: int, leaf: str) -> None:
        self.leaves[k] = leaf
        node = k + self.width
        self.chars[node], self.tokens[node] = len(leaf), self.count(leaf) if leaf else 0
        while node > 1:
            node //= 2
            self._add_up(node)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` up to ``end``."""
        first, left = self._find(start)
        last, right = self._find(end - 1) if end > start else (first, left - 1)
        merged = self.leaves[first][:left] + new + self.leaves[last][right + 1 :]
        touched, low, high = [*range(first, last + 1)], start - left, end + len(self.leaves[last]) - right - 1
        while low > 0:
            before = self._find(low - 1)[0]
            if CUT.search(self.leaves[before][-1] + merged[:1]):
                break
            merged, low = self.leaves[before] + merged, low - len(self.leaves[before])
            touched.append(before)
        while high < self.chars[1]:
            after = self._find(high)[0]
            if CUT.search(merged[-1:] + self.leaves[after][0]):
                break
            merged, high = merged + self.leaves[after], high + len(self.leaves[after])
            touched.append(after)
        for k in touched:
            if k != first and self.leaves[k]:
                self._put(k, "")
        self._put(first, merged)


@cache
def _encoding(name: str) -> tiktoken.Encoding:
    with open(SparkFiles.get(name), "rb") as lines:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def repeated_lines(text: str) -> list[tuple[int, int]]:
    """Start and end of every line, with its line feed, that occurred before in the text; blank lines stay."""
    seen: set[str] = set()
    found, start = [], 0
    for line in text.split("\n"):
        end = min(start + len(line) + 1, len(text))
        if line.strip():
            if line in seen:
                found.append((start, end))
            seen.add(line)
        start = end
    return found


def _counter(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(name)

        def count(text: str) -> int:
            return len(encoding.encode_ordinary(text))

        for batch in batches:
            rows = []
            for text, edits in zip(batch.column(1), batch.column(2), strict=True):
                text, edits = text.as_py() or "", edits.as_py()
                tree = TokenTree(text, count)
                whole = tree.total
                edits = [(s, e, "") for s, e in repeated_lines(text)] if edits is None else [(e["start"], e["end"], e["new"] or "") for e in edits]
                for start, end, new in sorted(edits, reverse=True):
                    tree.replace(start, end, new)
                rows.append((whole, tree.total, len(edits)))
            columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_tokens", "n_tokens_edited", "n_edits"])

    return counted


def edited_token_counts(docs: DataFrame, rank_file: str, edits: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, n_tokens_edited, n_edits`` for every row of ``docs`` (``doc_id, text``).

    ``edits`` names a column of type ``array<struct<start: int, end: int, new: string>>``: characters
    from ``start`` up to ``end`` of the original text are replaced by ``new``; edits don't overlap.
    Without that column, or where it is null, the edits remove the lines that repeat an earlier line
    of the same text. Null and empty texts have 0 tokens. Other columns are ignored, and an empty
    table gives an empty result.
    """
    docs.sparkSession.sparkContext.addFile(rank_file)
    changes = (F.col(edits) if edits else F.lit(None)).cast("array<struct<start: int, end: int, new: string>>")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), changes.alias("edits"))
    return texts.mapInArrow(_counter(os.path.basename(rank_file)), "doc_id long, n_tokens long, n_tokens_edited long, n_edits long")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents, as they are and without their repeated lines."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return edited_token_counts(read_table(spark, tables_dir, "documents"), ranks)
