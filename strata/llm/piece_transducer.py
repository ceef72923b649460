"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer of a vocabulary has three parts: the model's normaliser (often just a space before the
text, and spaces written as U+2581), an arc for each piece, and arcs that spell a character outside the
vocabulary in bytes. Composed with an input, its states are positions in the text with the piece that
led there.

For a unigram vocabulary the weight of an arc is the negative log probability of its piece, and the
arcs that end at each position are relaxed in turn.

For a merge vocabulary the weight of an arc is 0 if merging would leave the two neighbouring pieces
apart, and infinite if it would join or split them otherwise. Every prefix then has exactly one path
of finite weight, which is the shortest in the tropical semiring and equals the merged encoding.
Where no piece has a space after another character, a line break, or a comma or the like after a
letter, words are composed one by one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from strata.sources.tables import read_table

SPACE = "▁"
#: Encoded words and judged pairs that a task remembers; a full memory is emptied.
REMEMBERED, LONGEST_KEPT = 400_000, 64
NEVER = float("inf")
#: Weight of a character outside a unigram vocabulary, beyond that of its least probable piece.
UNKNOWN_PENALTY = 10.0
LETTERS = "A-Za-z\u00c0-\u024f"
#: Ranks at which the outer part of a piece changes while it is merged, with the new part.
Edge = list[tuple[float, str]]
ENCODED = "doc_id long, n_tokens long, token_ids array<int>, decoded string"


class Memory(dict):
    """Results of a function by argument; a full memory is emptied, and long strings aren't kept."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(key) <= LONGEST_KEPT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class PieceTransducer:
    """Encodes and decodes with the pieces of a SentencePiece merge or unigram model that has byte fallback.

    Other models are refused, and so are unigram models with user-defined or unused pieces.
    """

    def __init__(self, model_file: str):
        self.model = model = SentencePieceProcessor(model_file=model_file)
        stored = ModelProto.FromString(model.serialized_model_proto())
        unigram = stored.trainer_spec.model_type == TrainerSpec.UNIGRAM
        special = {ModelProto.SentencePiece.USER_DEFINED, ModelProto.SentencePiece.UNUSED}
        if not stored.trainer_spec.byte_fallback or not (unigram or stored.trainer_spec.model_type == TrainerSpec.BPE):
            raise ValueError(f"{model_file} is no merge or unigram model with byte fallback")
        if unigram and special.intersection(piece.type for piece in stored.pieces):
            raise ValueError(f"{model_file} has user-defined or unused pieces")
        rules = stored.normalizer_spec
        self.dummy_prefix = int(rules.add_dummy_prefix)
        self.only_spaces = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        self.bytes = {i: int(self.texts[i][3:5], 16) for i in ids if model.is_byte(i)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        self.silent = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        self.pieces = {self.texts[i]: i for i in ids if i not in self.bytes and i not in self.silent}
        self.ranks = {piece: -model.get_score(i) for piece, i in self.pieces.items()}
        self.arcs = ahocorasick.Automaton()
        for piece in self.pieces:
            self.arcs.add_word(piece, piece)
        self.arcs.make_automaton()
        walls = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self.pieces)) or SPACE
        follow = {c for piece in self.pieces for c in re.findall(f"(?<=[{LETTERS}]).", piece)}
        marks = "".join(c for c in ".,;:!?" if c not in follow) or SPACE
        self.word = re.compile(f"{SPACE}*[{LETTERS}]+(?=[{marks}])|{SPACE}*[^{SPACE}{walls}]+|{SPACE}+|[{walls}]+")
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.pieces):
            self.word = re.compile("(?s:.+)")
        self.leading = self.lightest if unigram else self.merged
        self.unknown = max(self.ranks.values()) + UNKNOWN_PENALTY
        self.words = Memory(self.composed)
        self.edges = Memory(self.grown)
        self.pairs = Memory(self.judged)

    def merges(self, text: str) -> Iterator[tuple[float, list[str]]]:
        """Rank of each merge of a short string and the parts it leaves, best rank first and leftmost among equals."""
        parts = list(text)
        yield -1.0, parts
        while joined := [(self.ranks[p], k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.ranks]:
            rank, k = min(joined)
            parts = [*parts[:k], parts[k] + parts[k + 1], *parts[k + 2 :]]
            yield rank, parts

    def grown(self, piece: str) -> tuple[Edge, Edge] | None:
        """How the first and the last part of a piece grow while it is merged.

        None if its characters don't merge to the piece, or not in the order of their ranks.
        """
        first, last, before = [], [], -1.0
        for rank, parts in self.merges(piece):
            if rank < before:
                return None
            before = rank
            if not first or parts[0] != first[-1][1]:
                first.append((rank, parts[0]))
            if not last or parts[-1] != last[-1][1]:
                last.append((rank, parts[-1]))
        return (first, last) if len(parts) == 1 else None

    def judged(self, pair: tuple[str, str]) -> bool:
        """Whether the arc of a piece after another has weight 0: no merge across their border comes first."""
        left, right = self.edges[pair[0]], self.edges[pair[1]]
        if left is None or right is None:
            *_, (_, parts) = self.merges(pair[0] + pair[1])
            return parts == list(pair)
        ends, begins = left[1], right[0]
        i = j = 0
        while True:
            across = self.ranks.get(ends[i][1] + begins[j][1], NEVER)
            of_left = ends[i + 1][0] if i + 1 < len(ends) else NEVER
            of_right = begins[j + 1][0] if j + 1 < len(begins) else NEVER
            if across < of_left and across <= of_right:
                return False
            if of_left == of_right == NEVER:
                return True
            if of_left <= of_right:
                i += 1
            else:
                j += 1

    def lightest(self, word: str) -> list[str]:
        """The piece that leads to each position on its path of least total weight; of equal ones, the longest."""
        ending = [[] if character in self.pieces else [character] for character in word]
        for end, piece in self.arcs.iter(word):
            ending[end].append(piece)
        weights, led = [0.0], []
        for end, pieces in enumerate(ending, 1):
            weight, _, piece = min((weights[end - len(p)] + self.ranks.get(p, self.unknown), -len(p), p) for p in pieces)
            weights.append(weight)
            led.append(piece)
        return led

    def merged(self, word: str) -> list[str]:
        """The piece that leads to each position on its only path of finite weight."""
        led, pairs = list(word), self.pairs
        reached = -1
        for end, piece in self.arcs.iter(word):
            if end > reached:
                start = end - len(piece)
                if self.edges[piece] is not None if start < 0 else pairs[led[start], piece]:
                    led[end], reached = piece, end
        return led

    def composed(self, word: str) -> tuple[int, ...]:
        """Piece ids on the shortest path through a word, with the bytes of characters outside the vocabulary."""
        led, found, end = self.leading(word), [], len(word)
        while end:
            found.append(led[end - 1])
            end -= len(led[end - 1])
        ids = []
        for piece in reversed(found):
            known = self.pieces.get(piece)
            ids += [known] if known is not None else [self.byte_ids[b] for b in piece.encode()]
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Piece ids of a text; null and empty texts have none."""
        if not text:
            return []
        words = self.word.findall(SPACE + text.replace(" ", SPACE) if self.only_spaces else self.model.normalize(text))
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; U+2581 comes back as a space, and bytes that aren't UTF-8 as U+FFFD."""
        if self.bytes.keys().isdisjoint(ids):
            return "".join([self.texts[i] for i in ids if i not in self.silent]).replace(SPACE, " ")[self.dummy_prefix :]
        data = b"".join(bytes([self.bytes[i]]) if i in self.bytes else self.texts[i].encode() for i in ids if i not in self.silent)
        return data.decode("utf-8", "replace").replace(SPACE, " ")[self.dummy_prefix :]


@cache
def _loaded(name: str) -> PieceTransducer:
    return PieceTransducer(SparkFiles.get(name))


def _encoder(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _loaded(name)
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                ids = [transducer.encode(text.as_py()) for text in part.column(1)]
                columns = [pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32())), pa.array(map(transducer.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "n_tokens", "token_ids", "decoded"])

    return encoded


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_tokens, token_ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``decoded`` is the text that the ids give back: the text as the model normalises it, except that
    U+2581 becomes a space and null becomes empty. Repeated rows are encoded each; other columns are ignored and an
    empty table gives an empty result. The model file is sent to the executors through Spark.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encoder(model_file.rsplit("/", 1)[-1]), ENCODED)


def default_model() -> str:
    """The SentencePiece model in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of all documents, with the texts that they decode to."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), default_model())
