"""The similarity join against a comparison of all pairs, and its defined results for odd rows."""

from __future__ import annotations

import random
import re
import string

import numpy as np

from strata.llm.ngram_join import GROUPS, PAGE, _tiles, ngram_jaccard_groups, tree_pairs

SCHEMA = "doc_id long, text string, band string, node long, digest string"


def shingles(text: str | None) -> frozenset:
    lowered = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def all_pairs(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {i: new if p == old else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    out = list(words)
    for _ in range(edits):
        out[rng.randrange(len(out))] = "w" + str(rng.randrange(10**6))
    return " ".join(out)


def joined(spark, rows):
    docs = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_jaccard_groups(docs).collect()}


def test_matches_all_pairs(spark):
    """Invented texts: families of copies with one to twelve changed words, around the threshold."""
    rng = random.Random(4)
    rows, number = [], 0
    for _ in range(12):
        base = ["w" + str(rng.randrange(500)) for _ in range(rng.choice([3, 6, 40, 150]))]
        for _ in range(9):
            rows.append((number, edited(rng, base, rng.randrange(0, max(2, len(base) // 12)))))
            number += 1
    rows += [(number, None), (number + 1, ""), (number + 2, " \t\n"), (number + 3, "One two"), (number + 4, "one  TWO\n"), (number + 5, "É é"), (number + 6, "é é")]
    assert joined(spark, rows) == all_pairs(rows)


def test_empty_table_and_missing_ids(spark):
    assert joined(spark, []) == {}
    assert joined(spark, [(None, "a b c d e f"), (3, "a b c d e f"), (5, "a b c d e f")]) == {None: (2, None), 3: (2, 3), 5: (2, 3)}


def test_tree_finds_every_pair_within_the_bound():
    rng = np.random.default_rng(2)
    base = rng.poisson(1.5, (40, GROUPS))
    points = np.concatenate([base, base + (rng.random(base.shape) < 0.1), rng.poisson(1.5, (500, GROUPS))]).astype(np.int32)
    sizes = points.sum(1)
    expected = {
        (a, b)
        for a in range(len(points))
        for b in np.flatnonzero(7 * np.minimum(points[a], points).sum(1) >= 3 * (sizes[a] + sizes)).tolist()
        if a < b
    }
    assert set(zip(*(x.tolist() for x in tree_pairs(points)), strict=True)) == expected


def test_a_crowded_bucket_is_dealt_in_proportion_to_its_members(spark):
    """One bucket of 20,000 linked classes and one outsider: few copies, and the outsider meets every member."""
    rows = spark.range(20_001).selectExpr("7L band", "id node", "if(id = 20000, id, 0L) component_id")
    tiles = _tiles(rows).checkpoint()
    assert tiles.count() <= 20_001 + 20_000 // PAGE + 1
    outsider = tiles.where("node = 20000").select("low", "high")
    met = tiles.where("node <> 20000").join(outsider, ["low", "high"])
    assert met.select("node").distinct().count() == 20_000
