"""Words and word shingles of whole batches of texts, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return; letters A-Z count as a-z. Texts are handled as UTF-8 bytes, so no text is decoded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
ORDER = np.uint64(0xD6E8FEB86659FD93)
BYTE_VALUES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
BYTE_VALUES[SPACES] = 0
#: Words are hashed in blocks of 2 to the power of this many bytes.
BLOCK = 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset at which each begins, plus the end; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `size` bytes, so that temporary arrays stay small; a longer text is alone."""
    first, count = 0, len(offsets) - 1
    while first < count:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def word_begins(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Where the runs of marked bytes begin; a run never goes on into the next text."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    return np.flatnonzero(begins)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word in order, and for each text the index of its first word, plus the end.

    The bytes are summed up block by block, so that a text of any length needs little memory besides
    its words.
    """
    starts = word_begins(data, offsets, ~SPACES[data])
    sums = np.zeros(len(starts), np.uint64)
    powers, inverses = _powers(int(BASE), BLOCK), _powers(int(INVERSE), BLOCK)
    for at in range(0, len(data) if len(starts) else 0, 1 << BLOCK):
        first = max(0, int(np.searchsorted(starts, at, "right")) - 1)
        last = int(np.searchsorted(starts, at + (1 << BLOCK)))
        if first == last:
            continue
        cuts = np.maximum(starts[first:last] - at, 0)
        part = BYTE_VALUES[data[at : at + (1 << BLOCK)]]
        part = np.add.reduceat(part * powers[: len(part)], cuts) * inverses[cuts]
        if starts[first] < at:
            part[:1] *= np.uint64(pow(int(BASE), at - int(starts[first]), 2**64))
        sums[first:last] += part
    return mix(sums), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of `width` words of a text, and where each text's runs begin, plus the end.

    A text with fewer words has one run, all of its words; a text without words has none.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    if not begins[-1]:
        return np.zeros(0, np.uint64), begins
    at = np.arange(begins[-1]) + np.repeat(firsts[:-1] - begins[:-1], runs)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = padded[at].copy()
    short = np.repeat(np.where(counts < width, counts, width), runs)
    any_short = bool((short < width).any())
    for k in range(1, width):
        term = padded[at + k]
        total = total * ORDER + (np.where(short > k, term, np.uint64(0)) if any_short else term)
    return mix(total), begins


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """(position, sorted distinct shingle hashes) for every text."""
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        part = offsets[first : last + 1]
        shingles, begins = shingle_hashes(*word_hashes(data[part[0] : part[-1]], part - part[0]), width)
        for k in range(last - first):
            own = np.sort(shingles[begins[k] : begins[k + 1]])
            yield first + k, own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own
