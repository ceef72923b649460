"""Every stage of the corpus pipeline on rows with repeated and missing ids and clashing column names."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, keep_id string, text_sha256 string, row int"
LONG = "the old mill by the river grinds corn every autumn while the miller watches the water and counts the sacks of flour that leave on carts before the first snow closes the road to {}"
ITEM = "A baker sells 12 loaves in the morning and 30 loaves in the evening. How many loaves does she sell in a day?"


def rows(spark, texts):
    """Invented documents: pairs of an id and a text."""
    return spark.createDataFrame([(i, t, "en", "k", "s", n) for n, (i, t) in enumerate(texts)], SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "keep_id", "text_sha256", "row"]
    assert all((r.keep_id, r.text_sha256) == ("k", "s") for r in df.collect())
    return sorted(r.row for r in df.collect())


def test_language_stage_drops_only_texts_without_letters(spark):
    docs = rows(spark, [(1, "plain words in a row"), (1, None), (None, "more plain words here"), (2, "12 + 3 = ?"), (3, "")])
    assert kept(corpus_pipeline.known_languages(spark, docs, "")) == [0, 2]


def test_exact_stage_keeps_one_of_each_text(spark):
    docs = rows(spark, [(1, "One text"), (7, "ONE text"), (7, "another"), (None, "third"), (None, "third"), (None, None), (8, "")])
    assert kept(corpus_pipeline.distinct_texts(spark, docs, ""))[:2] == [1, 2]
    assert len(kept(corpus_pipeline.distinct_texts(spark, docs, ""))) == 4


def test_similarity_stage_judges_rows_with_one_id_by_their_own_text(spark):
    docs = rows(spark, [(1, LONG.format("town")), (5, LONG.format("church")), (5, "an unrelated text"), (None, "another one"), (9, None)])
    found = kept(corpus_pipeline.distinct_contents(spark, docs, ""))
    assert len(found) == 4 and {2, 3, 4} < set(found)


def test_benchmark_stage_ignores_single_words(spark, tmp_path):
    spark.createDataFrame([(1, "Yes"), (2, ITEM), (3, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = rows(spark, [(1, "he said yes to the offer"), (2, "see: " + ITEM), (2, "an unrelated text"), (None, "and " + ITEM), (None, None)])
    assert kept(corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))) == [0, 2, 4]


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:3]])
def test_stages_accept_empty_tables(spark, stage):
    assert kept(stage(spark, rows(spark, []), "")) == []
