"""Laws and tolerances of catalog and rating jobs that no single SQL statement states."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablewright.functions import finite_value, normalize_language
from tablewright.operators import catalog as cat
from tablewright.operators.sql import sql_over_tables
from tablewright.plans import catalog as plans
from tablewright.plans import exports
from tablewright.sources import read_table, write_csv
from tests.conftest import normalize, rows_multiset


def test_rejected_plus_kept_is_books(spark, odd):
    books = read_table(spark, odd, "books")
    rejected = cat.rejected_books(books).drop("reason")
    kept = cat.kept_books(books)
    assert rows_multiset(rejected.unionByName(kept).collect()) == rows_multiset(books.collect())


def test_orphans_plus_matched_is_ratings(spark, odd):
    books, ratings = read_table(spark, odd, "books"), read_table(spark, odd, "ratings")
    orphans = cat.orphan_ratings(books, ratings).drop("reason")
    clean_ids = cat.clean_books(books).select("book_id").distinct()
    matched = ratings.join(clean_ids, "book_id", "left_semi")
    assert orphans.count() + matched.count() == ratings.count()
    reasons = {r[0] for r in cat.orphan_ratings(books, ratings).select("reason").distinct().collect()}
    assert reasons <= {"null_book_id", "dropped_book", "unknown_book"}


def test_cleaning_is_idempotent(spark, odd):
    cleaned = cat.clean_books(read_table(spark, odd, "books"))
    again = cleaned.withColumn("language_code", normalize_language("language_code")).dropna(
        subset=["original_title", "original_publication_year"]
    )
    assert rows_multiset(again.collect()) == rows_multiset(cleaned.collect())
    assert cleaned.where(F.length("language_code") != 3).count() == 0
    assert cleaned.where(F.col("isbn").isNull() | F.col("language_code").isNull()).count() == 0


def test_report_order_and_top_rows(spark, sf001):
    report = plans.book_ratings_report(spark, sf001).collect()
    ratings = [r["rating"] for r in report]
    nan_first = [r for r in ratings if r is not None and math.isnan(r)]
    assert ratings[: len(nan_first)] == nan_first
    rest = [r for r in ratings[len(nan_first):] if r is not None]
    assert rest == sorted(rest, reverse=True)
    top = plans.top_rated_books(spark, sf001).collect()
    assert len(top) == 10

    def key(r):
        return (
            0 if r["rating"] is not None and math.isnan(r["rating"]) else 1,
            -(r["rating"] if r["rating"] is not None else -math.inf),
            (r["id"] is None, r["id"] or 0),
            r["title"] is not None, r["title"] or "", r["authors"] is not None, r["authors"] or "",
            r["isbn"] is not None, r["isbn"] or "", r["language_code"] is not None, r["language_code"] or "",
            r["year"] is not None, r["year"] or 0,
        )

    assert [normalize(tuple(r)) for r in top] == [normalize(tuple(r)) for r in sorted(report, key=key)[:10]]


def test_report_written_with_success_marker_and_replaced(spark, sf001, tmp_path):
    import os

    from tablewright.sources.commits import published_path

    dst = str(tmp_path / "report")
    base = sf001.rstrip("/")
    first = plans.run_rating_report(spark, f"{base}/books.parquet", f"{base}/ratings.parquet", dst, "parquet")
    rows = rows_multiset(first.collect())
    assert os.path.exists(os.path.join(published_path(spark, dst), "_SUCCESS"))
    again = plans.run_rating_report(spark, f"{base}/books.parquet", f"{base}/ratings.parquet", dst, "parquet")
    assert rows_multiset(again.collect()) == rows


def test_report_from_csv_exports(spark, tmp_path):
    # Made-up catalog and ratings rows for the test, with the awkward cases.
    books = spark.createDataFrame(
        [("1", "7", "T1", "1997.0", "A, B", "eng", None), ("2", "7", "T1", "1997.0", "A, B", "eng", None),
         ("3", "8", "T2", " 2001.0", "C", "en-US", "123"), ("4", "8", "T2b", "2002", "C", "fr", "123"),
         ("5", "9", None, "1999", "D", None, None), ("6", "07", "T3", "unknown", "E", "ENG", "9")],
        "id string, book_id string, original_title string, original_publication_year string, authors string, "
        "language_code string, isbn string",
    )
    ratings = spark.createDataFrame(
        [("7", "u1", "4"), ("7", "u2", "5"), ("8", "u1", " 5"), ("8", "u3", "n/a"), ("9", "u1", "3"),
         ("07", "u1", "NaN"), ("7", "u3", "4.0"), (None, "u4", "5"), ("10", "u1", "1")],
        "book_id string, user_id string, rating string",
    )
    write_csv(books, str(tmp_path / "books"))
    write_csv(ratings, str(tmp_path / "ratings"))
    got = plans.run_rating_report(spark, str(tmp_path / "books"), str(tmp_path / "ratings"), str(tmp_path / "out"))
    rows = {(r["id"], r["title"]): r for r in got.collect()}
    assert len(rows) == 4
    assert rows[(7, "T1")]["rating"] == 4.33 and rows[(7, "T1")]["year"] == 1997
    assert rows[(8, "T2")]["rating"] == 5.0 and rows[(8, "T2")]["year"] == 2001
    assert rows[(8, "T2b")]["language_code"] == "und" and rows[(8, "T2")]["language_code"] == "eng"
    assert math.isnan(rows[(7, "T3")]["rating"]) and rows[(7, "T3")]["year"] is None
    assert got.first()["title"] == "T3"  # NaN sorts first


def test_half_up_rounding(spark):
    books = spark.createDataFrame([("1", "x", "2000", "A", "eng", "1")],
                                  "book_id string, original_title string, original_publication_year string, "
                                  "authors string, language_code string, isbn string")
    ratings = spark.createDataFrame([("1", str(v)) for v in [1] + [1] * 38 + [2]], "book_id string, rating string")
    # 41 / 40 = 1.025 rounds half up to 1.03.
    assert cat.book_ratings_report(books, ratings).first()["rating"] == 1.03


def test_catalog_preview_counts(spark, odd):
    books = read_table(spark, odd, "books")
    total = books.count()
    all_rows = rows_multiset(books.collect())
    for n in (0, 2, 10, 20):
        got = plans.catalog_preview(spark, odd, n).collect()
        assert len(got) == min(n, total)
        assert not rows_multiset(got) - all_rows


def test_approx_distinct_raters_within_bound(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    exact = ratings.where(F.col("book_id").isNotNull()).groupBy("book_id").agg(
        F.count_distinct("user_id").alias("exact"))
    got = cat.approx_raters_per_book(ratings).join(exact, "book_id")
    bad = got.where(F.abs(F.col("approx_raters") - F.col("exact")) > 0.05 * F.col("exact") + 1)
    assert bad.count() == 0


def test_approx_quantiles_rank_error(spark, sf001):
    books, ratings = read_table(spark, sf001, "books"), read_table(spark, sf001, "ratings")
    got = {r["language_code"]: r for r in cat.approx_rating_quantiles(books, ratings).collect()}
    values = cat.language_values(books, ratings).groupBy("language_code").agg(F.collect_list("value").alias("vs"))
    for row in values.collect():
        vs = sorted(row["vs"])
        q = got[row["language_code"]]
        assert q["n_valid"] == len(vs)
        for p, est in ((0.25, q["q25"]), (0.5, q["q50"]), (0.75, q["q75"])):
            assert est in vs
            assert sum(v <= est for v in vs) >= (p - 0.01) * len(vs)
            assert sum(v >= est for v in vs) >= (1 - p - 0.01) * len(vs)


def test_month_folders(spark, sf001):
    got = plans.ratings_month_folders(spark, sf001)
    ratings = read_table(spark, sf001, "ratings")
    assert rows_multiset(got.drop("month").collect()) == rows_multiset(ratings.collect())
    month = got.first()["month"]
    one = got.where(F.col("month") == month)
    utc_month = F.date_format(F.to_utc_timestamp("rated_at", "UTC"), "yyyy-MM")
    assert one.where(utc_month != month).count() == 0


def test_sql_over_tables_matches_dataframe_plan(spark, sf001):
    books, ratings = read_table(spark, sf001, "books"), read_table(spark, sf001, "ratings")
    clean = cat.clean_books(books)
    parsed = cat.clean_ratings(ratings).withColumn("v", finite_value("rating"))
    query = """
        WITH r AS (SELECT book_id, count(v) AS n_valid FROM {ratings} GROUP BY book_id)
        SELECT b.book_id, b.original_title, r.n_valid
        FROM (SELECT DISTINCT * FROM {books}) b, r WHERE b.book_id = r.book_id
    """
    got = sql_over_tables(spark, query, books=clean, ratings=parsed)
    want = cat.rated_catalog(books, ratings).select("book_id", "original_title", "n_valid")
    assert rows_multiset(got.collect()) == rows_multiset(want.collect())


def test_rated_catalog_statement_equals_report(spark, sf001, odd):
    for folder in (sf001, odd):
        report = cat.book_ratings_report(read_table(spark, folder, "books"), read_table(spark, folder, "ratings"))
        assert rows_multiset(plans.named_table_sql(spark, folder).collect()) == rows_multiset(report.collect())


def test_statement_leaves_session_views_alone(spark):
    spark.range(3).createOrReplaceTempView("books")
    given = spark.createDataFrame([("a",)], "title string")
    assert sql_over_tables(spark, "SELECT title FROM {books}", books=given).first()["title"] == "a"
    assert spark.table("books").count() == 3
    spark.catalog.dropTempView("books")


def test_jobs_over_csv_exports(spark, tmp_path):
    # Made-up songs, with quotes and a line break inside a field.
    songs = spark.createDataFrame([("1", 'say "la", la\nla'), ("2", None)], "song_id string, lyrics string")
    write_csv(songs, str(tmp_path / "songs"))
    counts = {r["word"]: r["count"] for r in exports.count_exported_words(spark, str(tmp_path / "songs")).collect()}
    assert counts == {"say": 1, '"la",': 1, "la\nla": 1}
    top = exports.top_exported_words(spark, str(tmp_path / "songs")).collect()
    assert [tuple(r) for r in top] == [("la", 2), ('"la",', 1), ("say", 1)]
