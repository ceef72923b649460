"""Languages of documents as mixtures, estimated from byte n-grams.

For every language, the labelled documents give a distribution over hashed n-grams of one to three
bytes of lower-cased text. Expectation-maximisation then finds in which proportions the languages
explain a document's n-grams. Sets of its one, two and three strongest languages are compared by
likelihood with a penalty for each further language, as long as the last has a share of at least 2%; the strongest of the chosen set is predicted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.samples import held_out
from strata.llm.words import LOWER, slices, utf8
from strata.sources.tables import read_table

SLOTS = 2048
ROUNDS = 12
LARGEST_SET = 3
LEAST_SHARE = 0.02
UNKNOWN = "und"

LETTERS = LOWER.copy()
LETTERS[:65] = LETTERS[91:97] = LETTERS[123:128] = 32
ASCII_LETTER = np.zeros(256, bool)
ASCII_LETTER[65:91] = ASCII_LETTER[97:123] = True


def ngram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(texts, SLOTS) counts of hashed n-grams; everything but letters counts as a space."""
    texts = len(offsets) - 1
    if not len(data):
        return np.zeros((texts, SLOTS), np.float32)
    letter = LETTERS[data].astype(np.uint32)
    accent = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    letter[1:][accent] += 32
    row = np.repeat(np.arange(texts, dtype=np.int64) * SLOTS, np.diff(offsets))
    before = np.concatenate([[32], letter[:-1]]).astype(np.uint32)
    earlier = np.concatenate([[32], before[:-1]]).astype(np.uint32)
    pair = letter * np.uint32(0x9E3779B1) + before * np.uint32(0x85EBCA6B)
    counts = np.zeros(texts * SLOTS, np.int64)
    useful = (letter != 32) | (before != 32)
    for gram in (pair, pair + earlier * np.uint32(0xC2B2AE35) + np.uint32(77)):
        slot = ((gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(21)).astype(np.int64)
        counts += np.bincount((row + slot)[useful], minlength=texts * SLOTS)
    return counts.reshape(texts, SLOTS).astype(np.float32)


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        names = np.array(batch.column(1).to_pylist(), object)
        for first, last in slices(offsets):
            part = offsets[first : last + 1]
            counts = ngram_counts(data[part[0] : part[-1]], part - part[0])
            for name in set(names[first:last]):
                total[name] = total.get(name, 0) + counts[names[first:last] == name].sum(0, dtype=np.float64)
    for name, counts in total.items():
        slots = np.flatnonzero(counts)
        columns = [pa.array([name] * len(slots)), pa.array(slots.astype(np.int32)), pa.array(counts[slots].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "slot", "n"])


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names, and for each the probability of every n-gram slot, from all rows of ``text, lang``.

    The model has ``SLOTS`` numbers for each language, however large the input.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("lang is not null")
    counted = rows.mapInArrow(_language_counts, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    names = sorted(found["lang"].unique())
    counts = np.full((len(names), SLOTS), 0.5)
    counts[np.searchsorted(names, found["lang"]), found["slot"]] += found["n"] if len(found) else 0
    return names, (counts / counts.sum(1, keepdims=True)).astype(np.float32)


def mixtures(counts: np.ndarray, likelihood: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each document, and the log likelihood they reach."""
    weights = allowed / allowed.sum(1, keepdims=True)
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    for _ in range(ROUNDS):
        weights = weights * ((counts / np.maximum(weights @ likelihood, 1e-12)) @ likelihood.T) / total
        weights = np.maximum(weights, 1e-9 * allowed)
        weights /= weights.sum(1, keepdims=True)
    return weights, (counts * np.log(np.maximum(weights @ likelihood, 1e-12))).sum(1)


def detect(counts: np.ndarray, likelihood: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest language of each document's chosen set, and its share of the whole mixture."""
    languages = len(likelihood)
    full, _ = mixtures(counts, likelihood, np.ones((len(counts), languages), np.float32))
    order = np.argsort(-full, 1, kind="stable")
    single = counts @ np.log(likelihood).T
    first = single.argmax(1)
    best, reached = first.copy(), single.max(1)
    penalty = np.log(np.maximum(counts.sum(1), 2))
    for size in range(2, min(LARGEST_SET, languages) + 1):
        rows = np.flatnonzero(full[np.arange(len(full)), order[:, size - 1]] >= LEAST_SHARE)
        if not len(rows):
            break
        allowed = np.zeros((len(rows), languages), np.float32)
        np.put_along_axis(allowed, order[rows, :size], 1, 1)
        weights, score = mixtures(counts[rows], likelihood, allowed)
        score -= penalty[rows] * (size - 1)
        better = score > reached[rows]
        best[rows[better]], reached[rows[better]] = weights[better].argmax(1), score[better]
    return best, full[np.arange(len(full)), best]


def _detector(names: list[str], likelihood: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            data, offsets = utf8(texts)
            langs, scores = [], []
            for first, last in slices(offsets, 1 << 19):
                part = offsets[first : last + 1]
                own = data[part[0] : part[-1]]
                seen = np.concatenate([[0], np.cumsum(ASCII_LETTER[own])])[part - part[0]]
                lettered = np.diff(seen) > 0
                for k in np.flatnonzero(~lettered):
                    lettered[k] = any(c.isalpha() for c in texts[first + int(k)].as_py() or "")
                for group in range(0, last - first, 256):
                    ends = part[group : group + 257]
                    if names:
                        best, score = detect(ngram_counts(data[ends[0] : ends[-1]], ends - ends[0]), likelihood)
                    else:
                        best, score = np.zeros(len(ends) - 1, int), np.zeros(len(ends) - 1)
                    known = lettered[group : group + 256] & bool(names)
                    langs += [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
                    scores += np.where(known, np.clip(score, 0, 1), 0.0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return predicted


def keep_known_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """The rows of ``docs`` (``text`` and any other columns) whose text has a recognised language.

    When no language was learned, all texts with a letter are kept.
    """
    detector = _detector(*model)
    learned = bool(model[0])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not learned:
                texts = batch.column(batch.schema.names.index("text"))
                yield batch.filter(pa.array([any(map(str.isalpha, text.as_py() or "")) for text in texts], pa.bool_()))
                continue
            rows = pa.record_batch([pa.nulls(len(batch)), batch.column(batch.schema.names.index("text"))], ["doc_id", "text"])
            for found in detector(iter([rows])):
                yield batch.filter(pc.not_equal(found.column(1), UNKNOWN))

    return docs.mapInArrow(kept, docs.schema)


def detect_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs`` (``doc_id, text``), from its whole text.

    ``score`` is the share of the predicted language in the document's mixture. A text that is null
    or has no letter, and any text when no language was learned, gives ``und`` with score 0. Other
    columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_detector(*model), "doc_id long, lang_pred string, score double")


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    found = detect_languages(docs, fit_languages(docs.where(~held_out("doc_id", 5, 0))))
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "lang_pred", "score")
