"""Exact duplicates against grouping in Python, benchmark items hidden in texts, and held-out languages."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from strata.llm.decontamination import contaminated
from strata.llm.exact_dedup import CuckooIndex, exact_duplicates, live_texts
from strata.llm.language_mixture import detect_languages, fit_languages, keep_known_languages, run_document_languages
from strata.sources.tables import read_table

SCHEMA = "doc_id long, text string, window string, digest string"
ITEM = "A farmer named Alice sells 12 baskets of ripe apples and then buys 30 more baskets from a neighbour. How many baskets of apples does Alice have at the end of the day?"


def test_cuckoo_index_follows_insertions_and_deletions():
    rng, index, live = random.Random(1), CuckooIndex(2), set()
    for _ in range(20_000):
        digest = hashlib.sha256(str(rng.randrange(3000)).encode()).digest()
        if rng.random() < 0.6:
            assert index.add(digest) == (digest not in live)
            live.add(digest)
        else:
            assert index.discard(digest) == (digest in live)
            live.discard(digest)
        assert (index.get(digest) is not None) == (digest in live)
    assert index.size == len(live) and {d for d, _ in index} == live


def test_exact_duplicates_match_grouping(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "Straße", "STRAßE", "É", "é", "x" * 200_000, *("Word " * k for k in range(1, 9))]
    rows = [(k, rng.choice(texts)) for k in range(400)]
    groups = defaultdict(list)
    for doc, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        groups[hashlib.sha256(lowered.encode()).hexdigest()].append(doc)
    expected = {(d, max(g), len(g), d == max(g), digest) for digest, g in groups.items() for d in g}
    found = exact_duplicates(spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA)).collect()
    assert len(found) == len(rows) and {tuple(r)[:5] for r in found} == expected
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_removed_documents_leave_the_index(spark):
    rng = random.Random(4)
    docs = [(k, f"Text {rng.randrange(150)}") for k in range(900)] + [(900, None), (901, "")]
    removed = rng.sample(docs[:900], 700) + [(5, "never held"), (900, "")]
    left = Counter((t or "").lower() for _, t in docs)
    left.subtract((t or "").lower() for _, t in removed)
    found = live_texts(*(spark.createDataFrame(rows, "doc_id long, text string") for rows in (docs, removed))).collect()
    assert {tuple(r) for r in found} == {(hashlib.sha256(t.encode()).hexdigest(), n) for t, n in left.items() if n > 0}
    assert len(found) < 151


def test_items_are_found_with_other_values_but_not_by_chance(spark):
    """Invented texts: an item as it is, with consistent new values, with mixed-up values, and unrelated ones."""
    filler = "the river runs slowly past the old mill and nobody counts the hours "
    other = ITEM.replace("Alice", "Bertha").replace("12", "45").replace("30", "7")
    texts = {
        1: filler * 20 + ITEM + " " + filler * 20,
        2: filler + other,
        3: filler + other.replace("does Bertha", "does Carol"),
        4: filler * 50,
        5: None,
        6: "",
        7: ITEM,
    }
    docs = spark.createDataFrame([(k, t, "w", None) for k, t in texts.items()] + [(1, texts[1], "w", None)], SCHEMA)
    items = spark.createDataFrame([(9, ITEM, 1), (9, ITEM, 2), (10, None, 1), (11, "", 1)], "item_id long, text string, doc_id int")
    found = {(r.doc_id, r.item_id, r.changed_values > 0) for r in contaminated(docs, items).collect()}
    assert found == {(1, 9, False), (2, 9, True), (7, 9, False)}
    assert contaminated(docs.limit(0), items).count() == 0
    assert contaminated(docs, items.limit(0)).count() == 0


def test_items_are_found_in_any_case_with_edits_and_when_short(spark):
    """Invented texts: copies in capitals, with a word put in or left out, of half an item, and of short items at any word."""
    filler = "the river runs slowly past the old mill and nobody counts the hours "
    tokens = ITEM.split()
    middle = len(tokens) // 2
    copies = [
        ITEM.upper(),
        ITEM.title(),
        " ".join([*tokens[:middle], "really", *tokens[middle:]]),
        " ".join([*tokens[:middle], *tokens[middle + 1 :]]),
        " ".join(tokens[:middle]),
    ]
    short = {20: "What is the capital of France?", 21: "Who wrote Faust?", 22: "What is 12 + 35 * 4 - 18 / 6 ?"}
    rows = [(k, filler + copy + " " + filler) for k, copy in enumerate(copies)]
    rows += [(100 * item + k, "so " * k + text + " " + filler) for item, text in short.items() for k in range(4)]
    items = spark.createDataFrame([(9, ITEM), *short.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == {(k, 9) for k in range(len(copies))} | {(100 * item + k, item) for item in short for k in range(4)}


def test_languages_of_held_out_documents(spark, sf001):
    langs = {r.doc_id: r.lang for r in read_table(spark, sf001, "documents").select("doc_id", "lang").collect()}
    judged = [r for r in run_document_languages(spark, sf001).collect() if r.held_out and r.lang_pred != "und" and langs[r.doc_id]]
    assert len(judged) > 100
    assert sum(r.lang_pred == langs[r.doc_id] for r in judged) >= 0.95 * len(judged)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "w", "d"), (2, "", "w", "d"), (None, "12 !?", "w", "d"), (4, "some words", "w", "d")], SCHEMA)
    model = fit_languages(spark.createDataFrame([("some words", "aa"), ("andere sache", "bb"), (None, "bb"), ("x", None)], "text string, lang string"))
    assert [(r.doc_id, r.lang_pred) for r in detect_languages(docs, model).collect()] == [(1, "und"), (2, "und"), (None, "und"), (4, "aa")]
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in detect_languages(docs, nothing).collect()} == {"und"}
    assert detect_languages(docs.limit(0), model).count() == 0


def test_texts_without_any_language_label_are_kept(spark):
    rows = [(1, "some words", None), (2, "12 !?", None), (3, None, None), (4, "", None), (5, "日本", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert [r.doc_id for r in keep_known_languages(docs, fit_languages(docs)).collect()] == [1, 5]
