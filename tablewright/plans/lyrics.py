"""Chart-lyrics jobs over a folder holding ``lyrics.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import catalog as cat
from tablewright.operators import lyrics as ly
from tablewright.operators import words
from tablewright.sources.files import read_table


def _lyrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lyrics")


def lyrics_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw space-separated lyric tokens, most frequent first."""
    return words.column_word_count(_lyrics(spark, base_dir), "lyrics")


def lyrics_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent lower-cased lyric words that are not stop words."""
    return words.top_content_words(_lyrics(spark, base_dir), "lyrics", k=20)


def lyrics_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each song's token array and the array without stop words."""
    return ly.lyrics_tokens(_lyrics(spark, base_dir))


def lyrics_token_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cleaned lyric token with its position."""
    return ly.lyrics_token_rows(_lyrics(spark, base_dir))


def lyrics_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per lyrics column, one pass."""
    return cat.missing_profile(_lyrics(spark, base_dir))


def lyrics_top_words_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent content words of each chart year."""
    return ly.top_words_by_year(_lyrics(spark, base_dir), k=10)


def artist_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per artist: songs, tokens, distinct words and type-token ratio."""
    return ly.artist_vocabulary(_lyrics(spark, base_dir))


def word_song_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per content word: songs containing it and total occurrences."""
    return ly.word_song_frequency(_lyrics(spark, base_dir))


def lyrics_tfidf_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most characteristic words of every song by tf-idf."""
    return ly.tfidf_keywords(_lyrics(spark, base_dir), k=5)


def word_first_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last chart year of every content word."""
    return ly.word_first_year(_lyrics(spark, base_dir))


def repeated_songs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Songs charting in more than one year."""
    return ly.repeated_songs(_lyrics(spark, base_dir))


def lyrics_bigram_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent word pairs of the lyrics with their counts."""
    return ly.bigram_counts(_lyrics(spark, base_dir))


def approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated size of the lyric vocabulary."""
    return ly.approx_distinct_words(_lyrics(spark, base_dir))
