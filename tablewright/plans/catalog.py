"""Book-catalog and rating jobs over a folder of tables.

Each function takes a session and the folder holding ``books.parquet`` and
``ratings.parquet`` and returns the job's result as a DataFrame. Jobs whose purpose is
to leave a table behind (the rating report, quarantine tables, month folders) publish
it under the session's shared output folder and return what was published, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.catalog import normalize_language, utc_month
from tablewright.functions.parsing import lenient_int
from tablewright.operators import catalog as cat
from tablewright.operators import sampling
from tablewright.operators.sql import RATED_CATALOG, sql_over_tables
from tablewright.plans.exports import read_export
from tablewright.sources.commits import publish, read_published
from tablewright.sources.files import read_parquet, read_table
from tablewright.sources.store import StoreSettings
from tablewright.sources.workspace import output_path


def _books(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "books")


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ratings")


# --- the rating report and its end-to-end job ---------------------------------------

def run_rating_report(
    spark: SparkSession,
    books_path: str,
    ratings_path: str,
    dst: str,
    input_format: str = "csv",
    src_store: StoreSettings | None = None,
    dst_store: StoreSettings | None = None,
    **options: str,
) -> DataFrame:
    """Read the catalog and ratings exports, build the report and save it as Parquet.

    CSV inputs are read with a header and every column as text; ``options`` go to the
    reader. Source and destination may be different stores. The report is
    published as the newest version of the destination (Parquet with a _SUCCESS
    marker); readers of the destination see only that version, a rerun publishes an
    equal one, and a stopped run publishes nothing. Returns the saved report, read
    back and in report order.
    """
    if input_format == "csv":
        books = read_export(spark, books_path, src_store, **options)
        ratings = read_export(spark, ratings_path, src_store, **options)
    else:
        books = read_parquet(spark, books_path, store=src_store)
        ratings = read_parquet(spark, ratings_path, store=src_store)
    report = cat.book_ratings_report(books, cat.clean_ratings(ratings))
    publish(report, dst, store=dst_store)
    return read_published(spark, dst, store=dst_store).orderBy(F.desc_nulls_last("rating"))


def book_ratings_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rated catalog: mean rating per cleaned book, best first, saved as Parquet."""
    return run_rating_report(
        spark,
        f"{base_dir.rstrip('/')}/books.parquet",
        f"{base_dir.rstrip('/')}/ratings.parquet",
        output_path(spark, "book_ratings_report"),
        input_format="parquet",
    )


def top_rated_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-rated books of the report under a fixed tie order."""
    return cat.top_rated_books(_books(spark, base_dir), _ratings(spark, base_dir))


def named_table_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rated catalog from one SQL statement over the cleaned tables."""
    books, ratings = cat.clean_books(_books(spark, base_dir)), cat.clean_ratings(_ratings(spark, base_dir))
    return sql_over_tables(spark, RATED_CATALOG, books=books, ratings=ratings)


# --- cleaning and profiling ---------------------------------------------------------

def clean_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned catalog."""
    return cat.clean_books(_books(spark, base_dir))


def clean_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row without user_id."""
    return cat.clean_ratings(_ratings(spark, base_dir))


def books_cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing counts and language codes of the catalog before and after cleaning."""
    return cat.cleaning_audit(_books(spark, base_dir))


def books_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per catalog column, one pass."""
    return cat.missing_profile(_books(spark, base_dir))


def ratings_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per ratings column, one pass."""
    return cat.missing_profile(_ratings(spark, base_dir))


def book_language_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw language codes with normalised code and row count."""
    return cat.language_codes(_books(spark, base_dir))


def normalized_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog row's id, raw language code and three-letter code."""
    books = _books(spark, base_dir)
    return books.select("id", "language_code", normalize_language("language_code").alias("normalized"))


def publication_year_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog row's publication-year text read leniently as an int."""
    books = _books(spark, base_dir)
    return books.select("id", "original_publication_year", lenient_int("original_publication_year").alias("year"))


def catalog_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Any ``n`` raw catalog rows, unsorted."""
    return _books(spark, base_dir).limit(n)


def conflicting_book_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book ids with more than one differing record."""
    return cat.conflicting_book_ids(_books(spark, base_dir))


def book_edition_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Book ids that are editions of one work."""
    return cat.edition_groups(_books(spark, base_dir))


def rejected_books(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog rows dropped by cleaning with their reason, saved as a quarantine table."""
    dst = output_path(spark, "quarantine", "rejected_books")
    publish(cat.rejected_books(_books(spark, base_dir)), dst)
    return read_published(spark, dst)


# --- ratings ------------------------------------------------------------------------

def rating_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating's text read leniently as a number."""
    return cat.parsed_ratings(_ratings(spark, base_dir))


def invalid_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows that are not 1-5 stars with the reason, saved as a quarantine table."""
    dst = output_path(spark, "quarantine", "invalid_ratings")
    publish(cat.invalid_ratings(_ratings(spark, base_dir)), dst)
    return read_published(spark, dst)


def orphan_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings matching no cleaned book with the reason, saved beside the report."""
    dst = output_path(spark, "quarantine", "orphan_ratings")
    publish(cat.orphan_ratings(_books(spark, base_dir), _ratings(spark, base_dir)), dst)
    return read_published(spark, dst)


def duplicate_rating_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows delivered more than once with their number of copies."""
    return cat.duplicate_rows(_ratings(spark, base_dir))


def book_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per book id: rows, readable values and their mean, straight from the ratings."""
    return cat.book_mean_rating(_ratings(spark, base_dir))


def ratings_per_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating rows per book id."""
    return cat.ratings_per_book(_ratings(spark, base_dir))


def rating_histogram_per_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """One- to five-star counts and other values per book id."""
    return cat.rating_histogram(_ratings(spark, base_dir))


def ratings_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rater profiles."""
    return cat.ratings_per_user(_ratings(spark, base_dir))


def rating_trend_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating volume and mean per UTC calendar month."""
    return cat.rating_trend_by_month(_ratings(spark, base_dir))


def five_star_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of rating rows that give five stars."""
    return cat.five_star_share(_ratings(spark, base_dir))


def approx_distinct_raters_per_book(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per book: exact rows and estimated distinct raters."""
    return cat.approx_raters_per_book(_ratings(spark, base_dir))


def rater_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each month's new raters who rate again in later months."""
    return cat.rater_retention(_ratings(spark, base_dir))


def ratings_month_folders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw ratings saved as Parquet in one folder per UTC month (month=yyyy-MM), read back."""
    ratings = _ratings(spark, base_dir)
    dst = output_path(spark, "ratings_by_month")
    return write_month_folders(ratings, dst)


def write_month_folders(ratings: DataFrame, dst: str, store: StoreSettings | None = None) -> DataFrame:
    """Publish ratings partitioned by UTC month of rating time; return the dataset read back.

    Each published version holds one ``month=yyyy-MM`` folder per month; a rerun
    publishes a new whole version, which readers then see instead of the old one.

    Rows are first brought together by month, so that a month has few files; a month with
    very many rows is split over several tasks.
    """
    month = F.date_format(utc_month("rated_at"), "yyyy-MM")
    publish(ratings.withColumn("month", month).hint("rebalance", "month"), dst, partition_by=["month"], store=store)
    schema = "book_id string, user_id string, rating string, rated_at timestamp, month string"
    return read_published(ratings.sparkSession, dst, schema=schema, store=store)


# --- joins with the catalog ----------------------------------------------------------

def ratings_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating volume and mean per normalised language."""
    return cat.ratings_by_language(_books(spark, base_dir), _ratings(spark, base_dir))


def ratings_by_author(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating volume and mean per author, co-authors credited."""
    return cat.ratings_by_author(_books(spark, base_dir), _ratings(spark, base_dir))


def ratings_by_decade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating volume and mean per decade of first publication."""
    return cat.ratings_by_decade(_books(spark, base_dir), _ratings(spark, base_dir))


def top_books_per_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best books per language among books with at least ten valid ratings."""
    return cat.top_books_per_language(_books(spark, base_dir), _ratings(spark, base_dir))


def approx_rating_quantiles_by_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate rating quartiles per normalised language."""
    return cat.approx_rating_quantiles(_books(spark, base_dir), _ratings(spark, base_dir))


# --- sampling -----------------------------------------------------------------------
# Sampling jobs draw straight after the scan, so a re-run task reads its split in the
# same order and draws the same numbers.

def sampled_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating estimated from a one-percent sample."""
    return sampling.sampled_mean_rating(_ratings(spark, base_dir))


def stratified_rating_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """About a thousand rating rows per book language."""
    return sampling.stratified_rating_sample(_books(spark, base_dir), _ratings(spark, base_dir))


def unit_square_draws(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with two independent uniform draws x and y."""
    return sampling.uniform_draws(_ratings(spark, base_dir))


def rating_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users' changing ratings of a book as periods, to read what stood at any moment."""
    return cat.rating_periods(_ratings(spark, base_dir))
