"""Manifests against a plain tree in Python, over one and several blocks."""

from __future__ import annotations

from hashlib import sha256

import pytest

from strata.llm import merkle_manifest
from strata.llm.merkle_manifest import _nodes, addresses, verified_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, other string, key string, rank int"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the lowest level up."""
    siblings, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, place in enumerate(at):
            first = place - place % 3
            siblings[k] += nodes[first:place] + nodes[place + 1 : first + 3]
        nodes, at = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], siblings


def test_addresses_are_a_permutation():
    for levels in range(1, 8):
        found = [a for depth in range(levels) for a in addresses(depth, levels).tolist()]
        assert sorted(found) == list(range(_nodes(levels)))


def test_manifest_matches_a_plain_tree(spark):
    """Made-up documents: one source with three blocks, small ones, one without a name; every fifth text was changed."""
    names = ["big"] * 1500 + ["", "é", "z", "z"] + [None] * 4 + [f"s{k}" for k in range(11)]
    docs = [(10 * k % 1519, name, None if k % 3 else "en", k, f"text {k}" if k % 4 else None) for k, name in enumerate(names)]
    found = verified_manifest(spark.createDataFrame([(*d, "x" if d[0] % 5 == 0 else d[4], "k", 1) for d in docs], SCHEMA), "other").collect()

    sources = sorted({d[1] for d in docs}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf(d) for d in sorted((d for d in docs if d[1] == s), key=lambda d: d[0])]) for s in sources}
    root, above = plain_tree([trees[s][0] for s in sources])
    expected = set()
    for s, rest in zip(sources, above, strict=True):
        own = sorted((d for d in docs if d[1] == s), key=lambda d: d[0])
        expected |= {(d[0], leaf(d), trees[s][0], root, digest(*path, *rest), d[0] % 5 != 0) for d, path in zip(own, trees[s][1], strict=True)}
    assert {tuple(r)[:5] + (r.verified,) for r in found} == expected and len(found) == len(docs)
    assert all((r.folded_root == root) == r.verified for r in found)


@pytest.mark.parametrize("rows", [0, 1])
def test_tables_of_one_row_or_none(spark, rows):
    found = verified_manifest(spark.createDataFrame([(None, None, None, None, None, "", "", 1)][:rows], SCHEMA)).collect()
    assert [(r.leaf, r.subroot, r.root, r.verified) for r in found] == [(leaf([None] * 5),) * 3 + (True,)] * rows
    assert merkle_manifest.LEAVES == 729
