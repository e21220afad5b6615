"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_tables(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Run one SQL statement over the tables that it names in braces, as in ``FROM {books}``.

    The statement may use CTEs, comma joins, aliases and ``*``; Catalyst plans it the
    same way as the equivalent DataFrame calls. Tables and views of the session keep their
    names and rows, also where a table given here has the same name. Other braces in the
    statement are doubled.
    """
    return spark.sql(statement, **tables)


# The rated catalog in one statement, over cleaned books and ratings: the mean of each book's
# readable ratings, best first. Numbers are read from text; what is unreadable gives NULL.
RATED_CATALOG = r"""
WITH readings AS (
  SELECT book_id,
         CASE WHEN rating RLIKE r'^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$' THEN try_cast(rating AS DOUBLE)
              WHEN rating RLIKE r'^\s*[+-]?(?i)nan\s*$' THEN DOUBLE('NaN')
              WHEN rating RLIKE r'^\s*-(?i)(inf|infinity)\s*$' THEN DOUBLE('-Infinity')
              WHEN rating RLIKE r'^\s*[+]?(?i)(inf|infinity)\s*$' THEN DOUBLE('Infinity') END AS value
  FROM {ratings}),
means AS (
  SELECT book_id, round(try_divide(sum(value), count(value)), 2) AS rating FROM readings GROUP BY book_id),
catalog AS (
  SELECT DISTINCT book_id, isbn, authors, original_publication_year, original_title, language_code FROM {books}),
whole AS (
  SELECT *, r'^\s*[+-]?(\d+\.?\d*|\.\d*)\s*$' AS number, r'^\s*([+-]?\d*)' AS digits FROM catalog)
SELECT CASE WHEN w.book_id RLIKE number
            THEN try_cast(regexp_replace(regexp_extract(w.book_id, digits, 1), r'^([+-]?)$', '0') AS INT) END AS id,
       original_title AS title,
       authors,
       CASE WHEN original_publication_year RLIKE number
            THEN try_cast(regexp_replace(regexp_extract(original_publication_year, digits, 1), r'^([+-]?)$', '0') AS INT) END AS year,
       rating,
       language_code,
       isbn
FROM whole w, means m
WHERE w.book_id = m.book_id
ORDER BY rating DESC NULLS LAST
"""
