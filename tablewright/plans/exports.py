"""Jobs that start from a CSV export with a header line.

Every column is read as text and an empty field as NULL. Fields may hold commas, doubled
quotes and line breaks; options of Spark's CSV reader change that dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import catalog, words
from tablewright.sources.files import EXPORT_DIALECT, read_csv
from tablewright.sources.store import StoreSettings


def read_export(spark: SparkSession, path: str, store: StoreSettings | None = None, **options: str) -> DataFrame:
    """The rows of a CSV export, every column as text."""
    return read_csv(spark, path, store=store, **{**EXPORT_DIALECT, **options})


def count_exported_words(
    spark: SparkSession, path: str, column: str = "lyrics", store: StoreSettings | None = None, **options: str
) -> DataFrame:
    """Space-separated tokens of a text column, most frequent first."""
    return words.column_word_count(read_export(spark, path, store, **options), column)


def top_exported_words(
    spark: SparkSession,
    path: str,
    column: str = "lyrics",
    k: int = 20,
    store: StoreSettings | None = None,
    **options: str,
) -> DataFrame:
    """The ``k`` most frequent words of a text column that are not stop words."""
    return words.top_content_words(read_export(spark, path, store, **options), column, k)


def clean_exported_books(
    spark: SparkSession, path: str, store: StoreSettings | None = None, **options: str
) -> DataFrame:
    """The cleaned catalog."""
    return catalog.clean_books(read_export(spark, path, store, **options))


def clean_exported_ratings(
    spark: SparkSession, path: str, store: StoreSettings | None = None, **options: str
) -> DataFrame:
    """Every rating row without its rater."""
    return catalog.clean_ratings(read_export(spark, path, store, **options))
