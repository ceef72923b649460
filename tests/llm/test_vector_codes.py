"""Vector codes against a plain fit without bounds, and their defined results for odd rows."""

from __future__ import annotations

import math

import numpy as np

from strata.llm.vector_codes import ENTRIES, PARTS, ROUNDS, fit_codes

SCHEMA = "vec_id long, embedding array<double>, label int, vector string, totals int"


def plain_fit(rows):
    """Codes, errors and codebooks with every distance worked out in Python integers."""
    whole = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(rows)}
    size = len(next(iter(whole.values()))) // PARTS
    cut = {i: [v[p * size : (p + 1) * size] for p in range(PARTS)] for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:ENTRIES]] for p in range(PARTS)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry, strict=True)), k) for k, entry in enumerate(books[p]))

    for _ in range(ROUNDS):
        for p in range(PARTS):
            of = [[] for _ in books[p]]
            for parts in cut.values():
                of[nearest(p, parts[p])[1]].append(parts[p])
            books[p] = [[sum(c) // len(members) for c in zip(*members, strict=True)] if members else old for members, old in zip(of, books[p], strict=True)]
    found = {i: [nearest(p, parts[p]) for p in range(PARTS)] for i, parts in cut.items()}
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_codes_match_a_plain_fit(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(0, 0.3, (9, 24))
    rows = [(i, (centres[i % 9] + rng.normal(0, 0.1, 24)).round(3).tolist()) for i in range(400)]
    rows += [(400 + i, rows[i][1]) for i in range(20)]
    odd = [(900, None), (901, [math.nan] * 24), (902, [None] * 24), (903, [math.inf] * 24)]
    table = spark.createDataFrame([(i, v, None, "x", 1) for i, v in rows + odd], SCHEMA).repartition(5)
    codes, books = fit_codes(table)
    expected, expected_books = plain_fit(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert books.tolist() == expected_books


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 8, 1, "", 1), (1, [0.5] * 8, 1, "", 1), (2, [1.0], 1, "", 1), (3, [1e30] * 8, 1, "", 1)], SCHEMA)
    codes, books = fit_codes(few)
    assert books.shape == (8, 4, 1) and [r.error for r in codes.collect()] == [0] * 4
    assert fit_codes(few.where("vec_id > 5"))[0].count() == 0
