"""Text quality from a convolutional network over bytes.

Learned filters look at every run of six bytes. A text is covered by chunks of 256 bytes that overlap
by half; each filter's strongest answer in a chunk stands for the chunk. The means and the maxima of
the chunks are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.adam import Adam, sigmoid
from strata.llm.samples import held_out, labelled_sample
from strata.llm.words import utf8
from strata.sources.tables import read_table

WIDTH, INPUTS, FILTERS, HALF_CHUNK = 6, 6, 12, 128
#: Bytes whose answers are held in memory at once.
PART = 1 << 16
PASSES, BATCH, RATE, DECAY = 5, 16, 0.01, 1e-4
Network = dict[str, np.ndarray]


def new_network() -> Network:
    rng = np.random.default_rng(1)
    return {
        "bytes": rng.normal(0, 0.5, (256, INPUTS)).astype(np.float32),
        "filters": rng.normal(0, 0.25, (WIDTH * INPUTS, FILTERS)).astype(np.float32),
        "bias": np.zeros(FILTERS, np.float32),
        "out": rng.normal(0, 0.1, 2 * FILTERS).astype(np.float32),
        "out_bias": np.zeros(1, np.float32),
    }


def chunk_maxima(network: Network, data: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """(chunks, filters) strongest answers, and on request where in the text each begins."""
    data = np.concatenate([data, np.zeros(WIDTH - 1, np.uint8)]) if len(data) else np.zeros(WIDTH, np.uint8)
    count = len(data) - WIDTH + 1
    halves, found = [], []
    for start in range(0, count, PART):
        inputs = network["bytes"][data[start : min(start + PART, count) + WIDTH - 1]]
        answers = sliding_window_view(inputs.ravel(), WIDTH * INPUTS)[::INPUTS] @ network["filters"]
        cuts = np.arange(0, len(answers), HALF_CHUNK)
        halves.append(np.maximum.reduceat(answers, cuts))
        if places:
            found += [start + cut + answers[cut : cut + HALF_CHUNK].argmax(0) for cut in cuts]
    best = np.concatenate(halves)
    where = np.array(found) if places else None
    if len(best) > 1:
        if places:
            where = np.where(best[:-1] >= best[1:], where[:-1], where[1:])
        best = np.maximum(best[:-1], best[1:])
    return np.maximum(best + network["bias"], 0), where


def probability(network: Network, data: np.ndarray) -> float:
    """Probability that a text, given as bytes, is of label 1."""
    best, _ = chunk_maxima(network, data)
    return float(sigmoid(np.concatenate([best.mean(0), best.max(0)]) @ network["out"] + network["out_bias"])[0])


def _gradients(network: Network, data: np.ndarray, label: int) -> Network:
    best, where = chunk_maxima(network, data, places=True)
    pooled = np.concatenate([best.mean(0), best.max(0)])
    error = sigmoid(pooled @ network["out"] + network["out_bias"]) - label
    answers = np.repeat(network["out"][None, :FILTERS] / len(best), len(best), 0)
    answers[best.argmax(0), np.arange(FILTERS)] += network["out"][FILTERS:]
    answers *= error * (best > 0)
    padded = np.concatenate([data, np.zeros(WIDTH, np.uint8)])
    runs = padded[where[..., None] + np.arange(WIDTH)]
    inputs = network["bytes"][runs].reshape(*where.shape, WIDTH * INPUTS)
    of_bytes = np.zeros_like(network["bytes"])
    np.add.at(of_bytes, runs, (answers[..., None] * network["filters"].T).reshape(*runs.shape, INPUTS))
    return {"bytes": of_bytes, "filters": np.einsum("cf,cfi->if", answers, inputs), "bias": answers.sum(0), "out": error * pooled, "out_bias": error}


def fit_network(texts: list[str], labels: list[int]) -> Network:
    """A network trained on whole texts; without texts it answers about one half."""
    network, rng = new_network(), np.random.default_rng(2)
    steps, data = Adam(network, RATE), [np.frombuffer(t.encode(), np.uint8) for t in texts]
    for _ in range(PASSES):
        order = rng.permutation(len(data))
        for k in range(0, len(order), BATCH):
            some = [_gradients(network, data[i], labels[i]) for i in order[k : k + BATCH]]
            steps.step({name: sum(g[name] for g in some) / len(some) + DECAY * network[name] for name in network})
    return network


def _scorer(network: Network) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = utf8(batch.column(1))
            scores = [probability(network, data[ends[k] : ends[k + 1]]) for k in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return scored


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``), from its whole text.

    Null counts as empty, and an empty text is scored as a single zero byte. Repeated rows get equal
    scores; other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scorer(network), "doc_id long, score double")


def run_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned from the labelled ones outside the held-out fifth."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scores = score_quality(docs, fit_network(*labelled_sample(docs, labels.where(~held_out("doc_id", 5, 0)), "quality")))
    return scores.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
