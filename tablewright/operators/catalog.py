"""Cleaning, profiling and rating aggregation for the book catalog and its ratings.

Ratings are by far the larger table and are skewed: one popular book can hold a tenth
of all rows. Every operator here therefore aggregates ratings per ``book_id`` first
(partial aggregation on the map side collapses a hot key to one row per task) and only
then joins the catalog, whose size is proportional to the number of books.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.catalog import normalize_language, utc_date, utc_month
from tablewright.functions.parsing import finite, finite_value, is_missing, lenient_int, parse_number, star_value
from tablewright.operators.components import connected_components

# Catalog columns the rating report does not use.
BOOK_DROP_COLUMNS = (
    "id", "best_book_id", "work_id", "books_count", "isbn13", "title", "image_url", "small_image_url",
)
# A catalog row without either of these is unusable.
BOOK_REQUIRED_COLUMNS = ("original_title", "original_publication_year")
# The distinct-row key of a cleaned catalog row.
CLEAN_BOOK_COLUMNS = (
    "book_id", "isbn", "authors", "original_publication_year", "original_title", "language_code",
)


# --- cleaning -----------------------------------------------------------------------

def kept_books(books: DataFrame) -> DataFrame:
    """Catalog rows that survive cleaning, all columns still present and unchanged."""
    return books.dropna(how="any", subset=list(BOOK_REQUIRED_COLUMNS))


def clean_books(books: DataFrame) -> DataFrame:
    """Drop unused columns, require title and year, fill a NULL ISBN with '0', fold languages.

    'NaN', '' and padded texts count as present. Repeated rows stay repeated. The
    result has no NULL isbn, title, year or language, every language code has three
    characters, and cleaning it again changes nothing. No shuffle.
    """
    return (
        kept_books(books)
        .drop(*BOOK_DROP_COLUMNS)
        .fillna("0", subset=["isbn"])
        .withColumn("language_code", normalize_language("language_code"))
    )


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Remove rater identity: every rating row, unchanged, without ``user_id``."""
    return ratings.drop("user_id")


def rejected_books(books: DataFrame) -> DataFrame:
    """Catalog rows cleaning drops, all columns unchanged, with the reason."""
    reason = (
        F.when(F.col("original_title").isNull(), F.lit("missing_title"))
        .when(F.col("original_publication_year").isNull(), F.lit("missing_year"))
    )
    return books.withColumn("reason", reason).where(F.col("reason").isNotNull())


# --- profiling ----------------------------------------------------------------------

def missing_counts(df: DataFrame) -> list[Column]:
    """One ``count_if(missing)`` per column, aliased to the column name."""
    return [F.count_if(is_missing(f.name, f.dataType.simpleString())).alias(f.name) for f in df.schema.fields]


def missing_profile(df: DataFrame) -> DataFrame:
    """Count missing values of every column in one pass: one row, one bigint per column.

    Text is missing when NULL or when it reads NaN ignoring case and surrounding space;
    other types when NULL. An empty table gives a row of zeros.
    """
    return df.agg(*missing_counts(df))


def cleaning_audit(books: DataFrame) -> DataFrame:
    """Missing counts per column and distinct language codes, before and after cleaning.

    Both stages come from a single scan and a single aggregation: the "after" counts
    are conditional on the row surviving cleaning and use the cleaned values. Returns
    one row per (stage, column) with ``distinct_values`` filled for language_code only.
    """
    kept = F.col("original_title").isNotNull() & F.col("original_publication_year").isNotNull()
    cleaned = {
        "book_id": F.col("book_id"),
        "isbn": F.coalesce(F.col("isbn"), F.lit("0")),
        "authors": F.col("authors"),
        "original_publication_year": F.col("original_publication_year"),
        "original_title": F.col("original_title"),
        "language_code": normalize_language("language_code"),
    }
    before_cols = books.columns
    aggs = [F.count_if(is_missing(c)).alias(f"b_{i}") for i, c in enumerate(before_cols)]
    aggs += [F.count_if(kept & is_missing(e)).alias(f"a_{i}") for i, e in enumerate(cleaned.values())]
    aggs += [
        F.array_sort(F.collect_set("language_code")).alias("b_langs"),
        F.array_sort(F.collect_set(F.when(kept, cleaned["language_code"]))).alias("a_langs"),
    ]
    one = books.agg(*aggs)
    entries = [
        F.struct(F.lit("before").alias("stage"), F.lit(c).alias("column_name"), F.col(f"b_{i}").alias("n_missing"),
                 (F.col("b_langs") if c == "language_code" else F.lit(None).cast("array<string>")).alias("distinct_values"))
        for i, c in enumerate(before_cols)
    ] + [
        F.struct(F.lit("after").alias("stage"), F.lit(c).alias("column_name"), F.col(f"a_{i}").alias("n_missing"),
                 (F.col("a_langs") if c == "language_code" else F.lit(None).cast("array<string>")).alias("distinct_values"))
        for i, c in enumerate(cleaned)
    ]
    return one.select(F.inline(F.array(*entries)))


def language_codes(books: DataFrame) -> DataFrame:
    """Distinct raw language codes (NULL as its own row) with normalised code and row count."""
    return (
        books.groupBy("language_code")
        .agg(F.count("*").alias("n_rows"))
        .select("language_code", normalize_language("language_code").alias("normalized"), "n_rows")
    )


def conflicting_book_ids(books: DataFrame) -> DataFrame:
    """Book ids whose rows, ignoring ``id``, are not all identical (NULL equals NULL).

    Rows are first collapsed to distinct variants with their multiplicity, so the
    per-id step sees one row per variant, not per copy.
    """
    content = [c for c in books.columns if c != "id"]
    variants = books.groupBy(*content).agg(F.count("*").alias("_n"))
    return (
        variants.groupBy("book_id")
        .agg(
            F.sum("_n").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.array_sort(F.collect_set("original_title")).alias("titles"),
        )
        .where(F.col("n_variants") > 1)
    )


# --- ratings, per row ---------------------------------------------------------------

def parsed_ratings(ratings: DataFrame) -> DataFrame:
    """book_id, user_id, rating and ``rating_value``: the text read leniently as a number."""
    return ratings.select("book_id", "user_id", "rating", parse_number("rating").alias("rating_value"))


def invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows whose value is not a 1-5 star, with reason missing/not_numeric/out_of_range."""
    v = F.col("_v")
    reason = (
        F.when(F.col("rating").isNull(), F.lit("missing"))
        .when(v.isNull(), F.lit("not_numeric"))
        .when(~v.isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit("out_of_range"))
    )
    return (
        ratings.withColumn("_v", finite_value("rating"))
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .drop("_v")
    )


def duplicate_rows(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Distinct rows that occur more than once (NULL equal to NULL), with their count.

    Copies are rare, so rows are brought together before they are counted: counting within each
    task first would hold nearly every row of its input in memory.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count("*").alias(copies)).where(F.col(copies) > 1)


def book_status(books: DataFrame) -> DataFrame:
    """One row per raw book_id: whether any of its rows survives cleaning."""
    kept = F.col("original_title").isNotNull() & F.col("original_publication_year").isNotNull()
    return books.groupBy("book_id").agg(F.max(kept).alias("has_clean_row"))


def orphan_ratings(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows matching no cleaned book, with reason null_book_id/dropped_book/unknown_book.

    The per-book status has one row per catalog id; it is broadcast when its size is
    proven small, otherwise joined by shuffle (adaptive execution splits the hot book).
    """
    status = book_status(books).where(F.col("book_id").isNotNull())
    joined = ratings.join(status, "book_id", "left")
    reason = (
        F.when(F.col("book_id").isNull(), F.lit("null_book_id"))
        .when(F.col("has_clean_row").isNull(), F.lit("unknown_book"))
        .when(~F.col("has_clean_row"), F.lit("dropped_book"))
    )
    return joined.select(*ratings.columns, reason.alias("reason")).where(F.col("reason").isNotNull())


# --- ratings, aggregated ------------------------------------------------------------

def book_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per non-NULL book_id: rows, finite values, their sum; and readable values incl. NaN.

    ``n_ratings`` counts rows, ``n_valid``/``sum_value`` use finite readings only,
    ``n_read``/``sum_read`` count every reading including NaN and infinities. The
    rating text is parsed once per row, in the projection below the aggregate.
    """
    values = (
        ratings.where(F.col("book_id").isNotNull())
        .select("book_id", parse_number("rating").alias("_read"))
        .withColumn("_value", finite("_read"))
    )
    return values.groupBy("book_id").agg(
        F.count("*").alias("n_ratings"),
        F.count("_value").alias("n_valid"),
        F.sum("_value").alias("sum_value"),
        F.count("_read").alias("n_read"),
        F.sum("_read").alias("sum_read"),
    )


def book_mean_rating(ratings: DataFrame) -> DataFrame:
    """Per book_id: rows, readable values and their unrounded mean (NaN if any reads NaN)."""
    return book_rating_stats(ratings).select(
        "book_id",
        "n_ratings",
        F.col("n_read").alias("n_valid"),
        F.try_divide("sum_read", "n_read").alias("mean_rating"),
    )


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per book_id: counts of ratings reading 1..5 and of every other row."""
    values = ratings.where(F.col("book_id").isNotNull()).select("book_id", parse_number("rating").alias("_v"))
    stars = [F.count_if(F.col("_v") == float(k)).alias(f"n{k}") for k in range(1, 6)]
    return (
        values.groupBy("book_id")
        .agg(*stars, F.count("*").alias("_n"))
        .select("book_id", *[f"n{k}" for k in range(1, 6)],
                (F.col("_n") - sum(F.col(f"n{k}") for k in range(1, 6))).alias("n_other"))
    )


def _merge_stats(dim: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Sum per-book stats over the books of each ``key`` value of a (book_id, key) table."""
    return (
        dim.join(stats, "book_id")
        .groupBy(key)
        .agg(
            F.count("*").alias("n_books"),
            F.sum("n_ratings").alias("n_ratings"),
            F.sum("n_valid").alias("n_valid"),
            F.try_divide(F.sum("sum_value"), F.sum("n_valid")).alias("mean_rating"),
        )
    )


def ratings_by_language(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating volume and mean per normalised language; a rating counts once per language."""
    dim = clean_books(books).select("book_id", "language_code").distinct()
    return _merge_stats(dim, book_rating_stats(ratings), "language_code")


def book_authors(books: DataFrame) -> DataFrame:
    """Distinct (book_id, author) of cleaned rows; authors split at ', ' and trimmed."""
    part = F.regexp_replace(F.col("_a"), r"^\s+|\s+$", "")
    return (
        clean_books(books)
        .where(F.col("authors").isNotNull())
        .select("book_id", F.explode(F.split("authors", ", ", -1)).alias("_a"))
        .select("book_id", part.alias("author"))
        .where(F.col("author") != "")
        .distinct()
    )


def ratings_by_author(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating volume and mean per author, every co-author credited once per rating."""
    return _merge_stats(book_authors(books), book_rating_stats(ratings), "author")


def ratings_by_decade(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating volume and mean per decade of first publication (floor(year/10)*10)."""
    year = lenient_int("original_publication_year")
    dim = (
        clean_books(books)
        .select("book_id", (F.floor(year / 10) * 10).cast("int").alias("decade"))
        .where(F.col("decade").isNotNull())
        .distinct()
    )
    return _merge_stats(dim, book_rating_stats(ratings), "decade")


def rated_catalog(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct cleaned catalog rows joined with their book's rating stats.

    Equal to joining every rating row and grouping on the six catalog columns, but the
    ratings are reduced to one row per book before the join.
    """
    catalog = clean_books(books).select(*CLEAN_BOOK_COLUMNS).distinct()
    return catalog.join(book_rating_stats(ratings), "book_id")


def book_ratings_report(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each cleaned catalog book with ratings, its mean rating to two decimals, best first.

    Columns id, title, authors, year, rating, language_code, isbn. The mean counts every
    matching row whose text reads as a number (NaN makes it NaN); ids and years are read
    leniently as ints. Sorted by rating descending, NaN first and NULL last.
    """
    return (
        rated_catalog(books, ratings)
        .select(
            lenient_int("book_id").alias("id"),
            F.col("original_title").alias("title"),
            "authors",
            lenient_int("original_publication_year").alias("year"),
            F.round(F.try_divide("sum_read", "n_read"), 2).alias("rating"),
            "language_code",
            "isbn",
        )
        .orderBy(F.desc_nulls_last("rating"))
    )


def report_order(rating: str = "rating") -> list[Column]:
    """The fixed total order of the report used to pick the top rows."""
    return [
        F.desc_nulls_last(rating),
        F.asc_nulls_last("id"),
        F.asc_nulls_first("title"),
        F.asc_nulls_first("authors"),
        F.asc_nulls_first("isbn"),
        F.asc_nulls_first("language_code"),
        F.asc_nulls_first("year"),
    ]


def top_rated_books(books: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` report rows under a fixed tie order (planned as a top-k, no full sort)."""
    report = book_ratings_report(books, ratings)
    return report.orderBy(*report_order()).limit(k)


def top_books_per_language(books: DataFrame, ratings: DataFrame, k: int = 5, min_ratings: int = 10) -> DataFrame:
    """The ``k`` best books of each language among groups with at least ``min_ratings`` values.

    The rank filter right after the window lets Spark keep only the top rows per
    language on each task before the shuffle (a partial window group limit).
    """
    groups = rated_catalog(books, ratings).where(F.col("n_valid") >= min_ratings)
    ranked = groups.select(
        "language_code",
        lenient_int("book_id").alias("id"),
        F.col("original_title").alias("title"),
        "authors",
        "isbn",
        (F.col("sum_value") / F.col("n_valid")).alias("rating"),
        F.col("n_valid").alias("n_ratings"),
    )
    w = Window.partitionBy("language_code").orderBy(
        F.desc("rating"), F.desc("n_ratings"), F.asc_nulls_last("id"), F.asc("title"),
        F.asc_nulls_first("authors"), F.asc_nulls_first("isbn"),
    )
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("language_code", "rank", "id", "title", "rating", "n_ratings")
    )


def ratings_per_book(ratings: DataFrame) -> DataFrame:
    """Rows per book_id, NULL as its own group; exposes the popularity skew."""
    return ratings.groupBy("book_id").count()


def _two_level_stats(ratings: DataFrame, key: Column | str, key_name: str, extra: list[Column]) -> DataFrame:
    """Stats per key with a distinct count of book ids, without an Expand of the input.

    Rows are first reduced per (key, book_id), then per key.
    """
    k = F.col(key) if isinstance(key, str) else key
    rows = ratings.select(k.alias(key_name), "book_id", "rated_at", finite_value("rating").alias("_v"))
    first = rows.groupBy(key_name, "book_id").agg(
        F.count("*").alias("_n"),
        F.count("_v").alias("_nv"),
        F.sum("_v").alias("_sv"),
        F.min("rated_at").alias("_first"),
        F.max("rated_at").alias("_last"),
    )
    return first.groupBy(key_name).agg(
        F.sum("_n").alias("n_ratings"),
        F.count("book_id").alias("n_books"),
        *extra,
        F.sum("_nv").alias("n_valid"),
        F.try_divide(F.sum("_sv"), F.sum("_nv")).alias("mean_rating"),
    )


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Per rater: rows, distinct books, first and last rating time, valid values and mean."""
    return _two_level_stats(
        ratings, "user_id", "user_id",
        [F.min("_first").alias("first_rated_at"), F.max("_last").alias("last_rated_at")],
    ).select("user_id", "n_ratings", "n_books", "first_rated_at", "last_rated_at", "n_valid", "mean_rating")


def rating_trend_by_month(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month of rating time: rows, distinct books, valid values and mean."""
    return _two_level_stats(ratings, utc_month("rated_at"), "month", []).select(
        "month", "n_ratings", "n_books", "n_valid", "mean_rating"
    )


def daily_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per UTC day of rating time: rows, valid values and their mean."""
    rows = ratings.select(utc_date("rated_at").alias("day"), finite_value("rating").alias("_v"))
    return rows.groupBy("day").agg(
        F.count("*").alias("n_ratings"),
        F.count("_v").alias("n_valid"),
        F.avg("_v").alias("mean_rating"),
    )


def five_star_share(ratings: DataFrame) -> DataFrame:
    """Rows, rows reading exactly 5, and their share (NULL for an empty table)."""
    return ratings.agg(
        F.count("*").alias("n"),
        F.count_if(parse_number("rating") == 5.0).alias("hits"),
    ).select("n", "hits", F.try_divide(F.col("hits").cast("double"), F.col("n")).alias("share"))


def approx_raters_per_book(ratings: DataFrame, bits: int = 14) -> DataFrame:
    """Per book_id: exact rows and a HyperLogLog estimate of distinct raters.

    Sketches merge on the map side, so the popular book costs one sketch per task. A sketch
    takes ``2 ** bits`` bytes at most, and little more than its raters while they are few.
    """
    raters = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(bits)))
    return (
        ratings.where(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count("*").alias("n_ratings"), raters.alias("approx_raters"))
    )


def rater_retention(ratings: DataFrame) -> DataFrame:
    """How many of each month's new raters rate again, by months since their first rating.

    A user belongs to the UTC month of their earliest ``rated_at``. ``n_users`` of the
    ``cohort_size`` users have a row ``months_since`` months later; months without any give
    no row. One shuffle by user, after repeats within a month are gone from each task.
    """
    active = ratings.select("user_id", utc_month("rated_at").alias("month"))
    users = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    counts = (
        users.select("cohort_month", F.explode("months").alias("month"))
        .groupBy("cohort_month", since)
        .agg(F.count("*").alias("n_users"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_users") / F.col("cohort_size"))


def edition_groups(books: DataFrame) -> DataFrame:
    """Each book id with its group of editions of one work, and the group's size.

    Ids belong together that a row names as ``book_id`` and ``best_book_id``, or whose rows
    share a ``work_id``, over any number of such links; NULL and '' link nothing. A group is
    named by its smallest ``book_id``. Every id of a work is linked with the smallest one
    only, so a work with many editions makes no pairs.
    """
    works = books.where("work_id != ''").select("work_id", "book_id").distinct()
    first = works.groupBy("work_id").agg(F.min("book_id").alias("b"))
    links = books.where("best_book_id != ''").select(F.col("book_id").alias("a"), F.col("best_book_id").alias("b"))
    links = links.union(works.join(first, "work_id").select("book_id", "b"))
    ids = books.select("book_id").distinct()
    placed = ids.join(connected_components(links), F.col("book_id") == F.col("node"), "left").select(
        "book_id", F.coalesce("component", "book_id").alias("component")
    )
    groups = placed.groupBy("component").agg(
        F.min("book_id").alias("edition_group"), F.count("*").alias("n_editions")
    )
    return placed.join(groups, "component").select("book_id", "edition_group", "n_editions")


def language_values(books: DataFrame, ratings: DataFrame) -> DataFrame:
    """(language_code, value) for every rating of a cleaned book, once per language.

    Only finite readings are kept. The (book_id, language) dimension is broadcast when
    provably small, so the skewed ratings are never shuffled for this join.
    """
    dim = clean_books(books).select("book_id", "language_code").distinct()
    values = ratings.select("book_id", finite_value("rating").alias("value")).where(F.col("value").isNotNull())
    return values.join(dim, "book_id").select("language_code", "value")


def approx_rating_quantiles(books: DataFrame, ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per language: exact count of values and approximate quartiles (Greenwald-Khanna sketch)."""
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return (
        language_values(books, ratings)
        .groupBy("language_code")
        .agg(F.count("*").alias("n_valid"), q.alias("_q"))
        .select("language_code", "n_valid",
                F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
    )


def rating_periods(ratings: DataFrame) -> DataFrame:
    """The periods during which a user's rating of a book stood: ``stars``, ``valid_from``, ``valid_to``.

    A 1-5 star value holds until the same user's next one for the book; of several at one moment
    the highest holds. Values that follow each other unchanged are one period. ``valid_to`` is
    excluded, and null for the period that still stands.
    """
    used = ratings.where(F.col("book_id").isNotNull()).select(
        "user_id", "book_id", "rated_at", star_value("rating").cast("int").alias("stars")
    )
    moments = used.where("stars is not null").groupBy("user_id", "book_id", "rated_at").agg(F.max("stars").alias("stars"))
    in_order = Window.partitionBy("user_id", "book_id").orderBy("rated_at")
    changes = moments.withColumn("before", F.lag("stars").over(in_order)).where("before is null or before != stars")
    return changes.select(
        "user_id", "book_id", "stars", F.col("rated_at").alias("valid_from"), F.lead("rated_at").over(in_order).alias("valid_to")
    )
