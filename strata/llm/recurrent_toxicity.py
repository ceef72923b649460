"""Toxicity from a bidirectional gated recurrent network with attention pooling.

Each word enters as learned vectors of the word and of its first six bytes, which inflected and
compound words share, if the labelled texts hold them often enough, and as its counts of characters.
Characters are counted only for the windows at hand, so that memory doesn't follow the texts. Windows of twelve words that overlap by half are read in both directions;
attention weighs their states into one probability. A text is as toxic as its worst window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.adam import Adam, sigmoid
from strata.llm.language_mixture import LETTERS
from strata.llm.samples import held_out, labelled_sample
from strata.llm.words import BASE, mix, slices, utf8, word_begins, word_hashes
from strata.sources.tables import read_table

WINDOW, STEP, OWN, CHARACTERS, STATES = 12, 6, 4, 32, 6
BEGINNING = 6
#: Labelled texts that must hold a word or beginning before it gets a vector of its own.
LEAST_TEXTS = 5
#: Texts with the usual share of toxic ones that are added to a word's own when its vector begins.
PRIOR = 5
PASSES, BATCH, RATE, DECAY = 12, 64, 0.01, 1e-3
Network = dict[str, np.ndarray]


class Words(NamedTuple):
    """The runs of letters of some texts: two hashes (word, beginning) each, their places, and each text's first."""

    letters: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    firsts: np.ndarray

    def characters(self, which: np.ndarray) -> np.ndarray:
        """Character counts of the words ``which``; only they take memory, not all words."""
        lengths = self.lengths[which]
        word = np.repeat(np.arange(len(which)), lengths)
        at = np.arange(len(word)) + np.repeat(self.starts[which] - np.cumsum(lengths) + lengths, lengths)
        counts = np.bincount(word * CHARACTERS + self.letters[at] % CHARACTERS, minlength=len(which) * CHARACTERS)
        return counts.reshape(-1, CHARACTERS).astype(np.float32)


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    letters = LETTERS[data]
    inside = letters != 32
    hashes, firsts = word_hashes(letters, offsets)
    starts = word_begins(letters, offsets, inside)
    lengths = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else starts
    beginnings = np.full(len(hashes), 1, np.uint64)
    for k in range(BEGINNING):
        letter = np.where(k < lengths, letters[np.minimum(starts + k, len(data) - 1)], 0) if len(starts) else starts
        beginnings = beginnings * BASE + letter.astype(np.uint64)
    return Words(letters, np.stack([hashes, mix(beginnings)], 1), starts, lengths, firsts)


def window_starts(firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of each window and the text it belongs to; the last window of a text may be short."""
    counts = np.diff(firsts)
    windows = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STEP)), 0)
    text = np.repeat(np.arange(len(counts)), windows)
    return firsts[text] + STEP * (np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)), text


def _inputs(network: Network, own: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return np.concatenate([network["own"][own].sum(-2), characters @ network["characters"]], -1)


def _read(network: Network, side: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each word of (windows, words, inputs), and what the gradient needs of each step."""
    state, out, kept = np.zeros((len(x), STATES), np.float32), np.zeros((*x.shape[:2], STATES), np.float32), []
    given = x @ network[f"in_{side}"] + network[f"bias_{side}"]
    for t in range(x.shape[1]) if side == "right" else range(x.shape[1] - 1, -1, -1):
        gates = sigmoid(given[:, t, : 2 * STATES] + state @ network[f"gates_{side}"])
        update, reset = gates[:, :STATES] * there[:, t, None], gates[:, STATES:]
        new = np.tanh(given[:, t, 2 * STATES :] + (reset * state) @ network[f"state_{side}"])
        kept.append((t, state, gates, new))
        state = state + update * (new - state)
        out[:, t] = state
    return out, kept


def _attend(network: Network, states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    weights = np.where(there, np.exp(np.clip(states @ network["attention"], -30, 30)), 0)
    weights /= weights.sum(1, keepdims=True)
    pooled = np.einsum("wt,wts->ws", weights, states)
    return sigmoid(pooled @ network["out"] + network["out_bias"]), weights, pooled


def window_scores(network: Network, x: np.ndarray, there: np.ndarray) -> np.ndarray:
    states = np.concatenate([_read(network, side, x, there)[0] for side in ("right", "left")], -1)
    return _attend(network, states, there)[0]


def _gradients(network: Network, own: np.ndarray, characters: np.ndarray, there: np.ndarray, labels: np.ndarray) -> Network:
    x = _inputs(network, own, characters)
    read = {side: _read(network, side, x, there) for side in ("right", "left")}
    states = np.concatenate([read["right"][0], read["left"][0]], -1)
    score, weights, pooled = _attend(network, states, there)
    error = (score - labels) / len(labels)
    found = {"out": error @ pooled, "out_bias": error.sum(keepdims=True)}
    of_pooled = error[:, None] * network["out"]
    of_weights = np.einsum("ws,wts->wt", of_pooled, states)
    of_logits = weights * (of_weights - (weights * of_weights).sum(1, keepdims=True))
    found["attention"] = np.einsum("wt,wts->s", of_logits, states)
    of_states = weights[..., None] * of_pooled[:, None] + of_logits[..., None] * network["attention"]
    of_x = np.zeros_like(x)
    for side, part in (("right", slice(0, STATES)), ("left", slice(STATES, 2 * STATES))):
        gates_in, state_in = network[f"gates_{side}"], network[f"state_{side}"]
        of_gates, of_state = np.zeros_like(gates_in), np.zeros_like(state_in)
        of_given, carried = np.zeros((*x.shape[:2], 3 * STATES), np.float32), 0
        for t, before, gates, new in reversed(read[side][1]):
            carried = carried + of_states[:, t, part]
            update, reset, on = gates[:, :STATES], gates[:, STATES:], there[:, t, None]
            of_new = carried * update * on * (1 - new * new)
            of_reset_state = of_new @ state_in.T
            of_both = np.concatenate([carried * (new - before) * on, of_reset_state * before], -1) * gates * (1 - gates)
            of_given[:, t] = np.concatenate([of_both, of_new], -1)
            of_state += (reset * before).T @ of_new
            of_gates += before.T @ of_both
            carried = carried * (1 - update * on) + of_reset_state * reset + of_both @ gates_in.T
        found |= {f"gates_{side}": of_gates, f"state_{side}": of_state, f"bias_{side}": of_given.sum((0, 1))}
        found[f"in_{side}"] = np.einsum("wti,wtg->ig", x, of_given)
        of_x += of_given @ network[f"in_{side}"].T
    found["own"] = np.zeros_like(network["own"])
    np.add.at(found["own"], own, of_x[..., None, :OWN])
    found["characters"] = np.einsum("wtc,wti->ci", characters, of_x[..., OWN:])
    return found


def _places(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes of windows, and which of them lie in the window's text."""
    at = starts[:, None] + np.arange(WINDOW)
    there = at < ends[:, None]
    return np.where(there, at, starts[:, None]), there


def fit_network(texts: list[str], labels: list[int]) -> tuple[np.ndarray, Network]:
    """Hashes of the known words and a network trained on windows of the labelled texts.

    A word's vector starts from how much likelier it is in toxic texts. Of each text, the window with
    the most such words is learned from, and of clean texts also two others.
    """
    rng, toxic = np.random.default_rng(3), np.array(labels, bool)
    words = read_words(*utf8(pa.array(texts, pa.large_string())))
    hashes, firsts = words.hashes, words.firsts
    held, text_of = hashes.ravel(), np.repeat(np.arange(len(texts)), 2 * np.diff(firsts))
    order = np.lexsort((text_of, held))
    held, text_of = held[order], text_of[order]
    once = np.ones(len(order), bool)
    once[1:] = (held[1:] != held[:-1]) | (text_of[1:] != text_of[:-1])
    known, which, counts = np.unique(held[once], return_inverse=True, return_counts=True)
    bad = np.bincount(which, toxic[text_of[once]], len(known))
    usual = (toxic.sum() + 1) / (len(toxic) + 2)
    rate = (bad + PRIOR * usual) / (counts + PRIOR)
    odds = np.log(rate / (1 - rate)) - np.log(usual / (1 - usual))
    odds, known = odds[counts >= LEAST_TEXTS], known[counts >= LEAST_TEXTS]
    inputs = OWN + 4
    network = {"own": rng.normal(0, 0.05, (len(known) + 1, OWN)), "characters": rng.normal(0, 0.05, (CHARACTERS, 4))}
    network["own"][1:, 0] = np.maximum(odds, 0) / 2
    network["own"][0] = 0
    for side in ("right", "left"):
        network |= {f"in_{side}": rng.normal(0, 0.4, (inputs, 3 * STATES)), f"bias_{side}": np.zeros(3 * STATES)}
        network |= {f"gates_{side}": rng.normal(0, 0.3, (STATES, 2 * STATES)), f"state_{side}": rng.normal(0, 0.3, (STATES, STATES))}
    network |= {"attention": rng.normal(0, 0.3, 2 * STATES), "out": rng.normal(0, 0.3, 2 * STATES), "out_bias": np.full(1, -1.0)}
    network = {name: values.astype(np.float32) for name, values in network.items()}
    if not len(hashes):
        return known, network

    own = own_words(known, hashes)
    starts, text = window_starts(firsts)
    at, there = _places(starts, firsts[text + 1])
    strength = (network["own"][own[at], 0].sum(-1) * there).sum(1)
    order = np.lexsort((-strength, text))
    first = np.concatenate([[True], text[order][1:] != text[order][:-1]])
    others = order[~first & ~toxic[text[order]]]
    chosen = np.concatenate([order[first], rng.permutation(others)[: 2 * len(texts)]])
    steps = Adam(network, RATE)
    read, place = np.unique(at[chosen], return_inverse=True)
    own, characters, place = own[read], words.characters(read), place.reshape(-1, WINDOW)
    there, wanted = there[chosen], toxic[text[chosen]].astype(np.float32)
    for _ in range(PASSES):
        mixed = rng.permutation(len(chosen))
        for k in range(0, len(mixed), BATCH):
            some = mixed[k : k + BATCH]
            found = _gradients(network, own[place[some]], characters[place[some]], there[some], wanted[some])
            found["own"][0] = 0
            steps.step({name: value + DECAY * network[name] for name, value in found.items()})
    return known, network


def own_words(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Row of each word's own vector; row 0 is for unknown words."""
    if not len(known):
        return np.zeros(hashes.shape, np.int64)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, place + 1, 0)


def text_scores(model: tuple[np.ndarray, Network], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The highest window score of each text; 0 for a text without letters."""
    known, network = model
    words = read_words(data, offsets)
    starts, text = window_starts(words.firsts)
    worst = np.zeros(len(offsets) - 1)
    for k in range(0, len(starts), 4096):
        at, there = _places(starts[k : k + 4096], words.firsts[text[k : k + 4096] + 1])
        read = np.arange(at.min(), at.max() + 1)
        x = _inputs(network, own_words(known, words.hashes[read]), words.characters(read))
        np.maximum.at(worst, text[k : k + 4096], window_scores(network, x[at - read[0]], there))
    return worst


def _scorer(model: tuple[np.ndarray, Network]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            scores = [np.zeros(0)]
            for first, last in slices(offsets):
                part = offsets[first : last + 1]
                scores.append(text_scores(model, data[part[0] : part[-1]], part - part[0]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(scores), pa.float64())], ["doc_id", "score"])

    return scored


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, Network]) -> DataFrame:
    """``doc_id, score`` for every row of ``docs`` (``doc_id, text``), from all windows of its text.

    Null, empty and letterless texts score 0. Repeated rows get equal scores; other columns are
    ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_scorer(model), "doc_id long, score double")


def run_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out third."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scores = score_toxicity(docs, fit_network(*labelled_sample(docs, labels.where(~held_out("doc_id", 3, 1)), "toxic")))
    return scores.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
