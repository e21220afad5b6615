"""Column rules for the book catalog: language normalisation and date buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags folded into the three-letter code "eng".
ENGLISH_TAGS = ("en", "en-CA", "en-GB", "en-US")
# Code for a missing or malformed language.
UNKNOWN_LANGUAGE = "und"


def normalize_language(
    c: str | Column,
    aliases: tuple[str, ...] = ENGLISH_TAGS,
    target: str = "eng",
    width: int = 3,
    unknown: str = UNKNOWN_LANGUAGE,
) -> Column:
    """Fold English tags into 'eng'; NULL or a code not 3 characters long becomes 'und'.

    Exact and case-sensitive: 'ENG' and 'fre' stay, 'fr' and 'en-AU' give 'und'.
    Idempotent, and every result has ``width`` characters.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isin(list(aliases)), F.lit(target))
        .when(c.isNull() | (F.length(c) != width), F.lit(unknown))
        .otherwise(c)
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
