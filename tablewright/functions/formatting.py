"""Renderings of (word, count) pairs as text lines for reports and saved files."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def count_line(word: str | Column, count: str | Column) -> Column:
    """'word: 3' -- the word as is, a colon, a space and the count; ': 57' for ''."""
    return F.format_string("%s: %d", word, count)


def plain_pair_line(word: str | Column, count: str | Column) -> Column:
    """'(word,3)' with no quoting, spacing or escaping, so 'a,' gives '(a,,3)'."""
    return F.format_string("(%s,%d)", word, count)


@F.pandas_udf(StringType())
def _python_repr(words: pd.Series) -> pd.Series:
    return words.map(lambda w: None if w is None else repr(w))


def quoted_pair_line(word: str | Column, count: str | Column) -> Column:
    """A pair printed as a Python tuple: ('a', 2), ('', 2), ("it's", 2).

    The quoting and escaping rules (quote choice, backslashes, tabs, non-printable
    characters as \\x / \\u escapes) are exactly Python's ``repr`` of a string, so the
    word is rendered by ``repr`` in an Arrow-batched pandas UDF. Callers apply it after
    aggregation, where there is one row per distinct word.
    """
    word = F.col(word) if isinstance(word, str) else word
    count = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("("), _python_repr(word), F.lit(", "), count.cast("string"), F.lit(")"))
