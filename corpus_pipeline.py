"""Clean, deduplicate, mix and pack a text corpus in one run.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is written as
Parquet and read back as the next stage's documents. All but the last return the columns
of ``documents``; the last one returns training sequences. ``folder`` holds the tables
beside the documents, such as ``labels``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import corpus, language, line_dedup, mixing, packing, simhash


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the corpus's languages."""
    return language.in_known_language(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated line runs."""
    return line_dedup.without_repeated_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each(docs)


def target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that bring the corpus to its target shares."""
    return mixing.mixed(docs, corpus.read(spark, folder, "labels"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences, with their token ids."""
    return packing.pack(docs, corpus.tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("line_dedup", unrepeated_lines),
    ("near_duplicates", distinct_documents),
    ("mix", target_mix),
    ("pack", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = corpus.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = corpus.stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
