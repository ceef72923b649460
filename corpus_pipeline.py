"""From raw documents to token ids: the stages that prepare a text corpus for training.

Every stage reads what its predecessor kept and writes Parquet to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontamination import without_items
from strata.llm.exact_dedup import without_exact_duplicates
from strata.llm.language_mixture import fit_languages, keep_known_languages
from strata.llm.ngram_join import without_near_duplicates
from strata.llm.piece_transducer import default_model, encode_pieces
from strata.sources.tables import fresh_dir, read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised, or all if none has a label; those without text or letters go."""
    return keep_known_languages(docs, fit_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id."""
    return without_exact_duplicates(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return without_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item long enough to be telling."""
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_contents),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = fresh_dir(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
