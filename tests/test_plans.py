"""Physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pyspark.sql import functions as F

from tablewright.__main__ import jobs
from tablewright.operators import catalog as cat
from tablewright.operators import words
from tablewright.plans import catalog, lyrics
from tablewright.sources import read_table
# The pair lines of this job are Python's repr, rendered after aggregation.
ARROW_UDF_JOBS = {"file_word_count_to_store"}


def plan_text(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(catalog.book_mean_rating(spark, sf001))
    assert read_schemas(plan) == ["struct<book_id:string,rating:string>"]
    plan = plan_text(catalog.ratings_per_book(spark, sf001))
    assert read_schemas(plan) == ["struct<book_id:string>"]
    plan = plan_text(lyrics.repeated_songs(spark, sf001))
    assert all("source" not in s for s in read_schemas(plan))


def test_ratings_are_reduced_before_the_catalog_join(spark, sf001):
    books = read_table(spark, sf001, "books")
    ratings = read_table(spark, sf001, "ratings")
    plan = plan_text(cat.book_ratings_report(books, ratings))
    # A partial aggregate of the ratings sits below the shuffle that feeds the join.
    assert "partial_count" in plan and "partial_sum" in plan
    simple = plan_text(cat.book_ratings_report(books, ratings), "simple")
    join_at = simple.find("Join")
    assert join_at > 0 and "HashAggregate(keys=[book_id" in simple[join_at:]


def test_top_k_operators(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(catalog.top_rated_books(spark, sf001))
    assert "TakeOrderedAndProject" in plan_text(lyrics.lyrics_top_words(spark, sf001))
    assert "WindowGroupLimit" in plan_text(catalog.top_books_per_language(spark, sf001))
    assert "WindowGroupLimit" in plan_text(lyrics.lyrics_top_words_by_year(spark, sf001))


def test_profiles_are_single_pass(spark, sf001):
    plan = plan_text(catalog.books_cleaning_audit(spark, sf001), "simple")
    assert plan.count("FileScan parquet") == 1
    plan = plan_text(catalog.books_missing_profile(spark, sf001), "simple")
    assert plan.count("FileScan parquet") == 1


def test_sampling_by_language_keeps_ratings_apart_from_languages(spark, sf001):
    # One language may hold most ratings, so they must not be gathered by it.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(catalog.stratified_rating_sample(spark, sf001), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin [language_code" not in plan
    assert "ShuffledHashJoin [book_id" in plan


def grouped_before_they_meet(df) -> bool:
    """Whether tasks group the rows that they read, before rows of a group are brought together."""
    return "Aggregate" in plan_text(df, "simple").rsplit("Exchange", 1)[1]


def test_duplicate_rows_meet_before_they_are_counted(spark, sf001):
    assert not grouped_before_they_meet(catalog.duplicate_rating_rows(spark, sf001))


def test_words_of_a_line_meet_before_places_are_gathered(spark):
    lines = spark.createDataFrame([(1, "a", 1, "so it is so")], "line_id long, file_name string, line_no int, value string")
    index = words.positional_index(lines)
    assert not grouped_before_they_meet(index)
    found = words.find_phrases(index.localCheckpoint(), ["it is", "so"])
    assert plan_text(found, "simple").count("Exchange hashpartitioning") == 1
    assert sorted((row["phrase"], row["n_matches"]) for row in found.collect()) == [("it is", 1), ("so", 2)]


LINES = "line_id long, file_name string, line_no int, value string"


def rows_by_task(df) -> list[int]:
    return [row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()]


def test_more_text_is_indexed_and_searched_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(words, "INDEXED_BYTES", 60)
    monkeypatch.setattr(words, "COMPARED_WORDS", 40)
    lines = spark.createDataFrame([(n, "a", n, "so it is so it was") for n in range(200)], LINES)
    index = words.positional_index(lines)
    # Lines are dealt out before they are split into words.
    assert "Generate" not in plan_text(index, "simple").rsplit("Exchange", 1)[1]
    sizes = rows_by_task(index)
    assert sum(sizes) == 800 and max(sizes) <= 60
    found = words.find_phrases(index.localCheckpoint(), ["so it"])
    sizes = rows_by_task(found)
    assert sum(sizes) == 200 and max(sizes) <= 60
    assert {row["n_matches"] for row in found.collect()} == {2}


def test_places_of_repeated_empty_and_unnumbered_lines(spark):
    rows = [(1, "a", 1, "so it so"), (1, "a", 1, "so it so"), (1, "b", 1, "it"), (2, "a", 2, None), (3, "a", 3, " \t"), (None, None, None, "So it")]
    index = words.positional_index(spark.createDataFrame(rows, LINES)).localCheckpoint()
    assert {(r["word"], r["line_id"], r["file_name"], *sorted(r["places"])) for r in index.collect()} == {
        ("so", 1, "a", 0, 0, 2, 2), ("it", 1, "a", 1, 1), ("it", 1, "b", 0), ("so", None, None, 0), ("it", None, None, 1)
    }
    assert index.count() == 5
    found = words.find_phrases(index, ["so it"]).where("line_id is null")
    assert [tuple(r) for r in found.collect()] == [("so it", None, None, None, 1)]
    assert words.positional_index(spark.createDataFrame([], LINES)).count() == 0


def test_more_text_is_indexed_by_word_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(words, "INDEXED_BYTES", 60)
    lines = spark.createDataFrame([(n, f"file {n}", 1, "so it is so") for n in range(200)], LINES)
    index = words.word_index(lines)
    sizes = rows_by_task(index)
    assert sum(sizes) == 600 and max(sizes) <= 60


def test_a_word_all_over_a_large_file_is_one_row(spark):
    n = 2 * words.PAGE_LINES + 5
    lines = spark.createDataFrame([(i, "a", n - i, "so it so" if i % 2 else "so") for i in range(n)], LINES)
    index = {row["word"]: row for row in words.word_index(lines).collect()}
    assert index["so"]["line_nos"] == list(range(1, n + 1)) and index["so"]["n_occurrences"] == n + n // 2
    assert index["it"]["line_nos"] == sorted(n - i for i in range(1, n, 2)) and index["it"]["n_occurrences"] == n // 2


def test_words_of_repeated_empty_and_unnumbered_lines(spark):
    rows = [(1, "a", 1, "so it"), (1, "a", 1, "so it"), (2, "a", 2, None), (3, "a", -3, "So"), (4, "a", None, "so"), (5, None, None, "it"), (6, "b", 1, " \t")]
    index = words.word_index(spark.createDataFrame(rows, LINES))
    assert sorted(tuple(r) for r in index.where("file_name is not null").collect()) == [("it", "a", [1], 2), ("so", "a", [-3, 1], 4)]
    assert [tuple(r) for r in index.where("file_name is null").collect()] == [("it", None, [], 1)]
    assert words.word_index(spark.createDataFrame([], LINES)).count() == 0
