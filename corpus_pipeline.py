"""Prepare a table of documents for training: from raw texts to packed sequences.

Stages run in order. Each takes (spark, documents, table folder) and returns what it keeps,
which is written as Parquet before the next stage reads it. All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import contamination, exact_dedup, jaccard_join, language, queries
from tablewright.llm.frames import stored
from tablewright.sources.files import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; the model learns from their own ``lang``."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of similar texts."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is taken from benchmark items."""
    return contamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's token pieces in training sequences.

    Executors have less memory to spare here than in a job of its own, so workers remember fewer units.
    """
    return queries.pack_documents(docs, remembered=200_000)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_copies),
    ("near-duplicate join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the last stage's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
