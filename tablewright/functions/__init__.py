"""Column functions: lenient parsing, tokenisers, catalog rules and line formats."""

from tablewright.functions.catalog import (
    ENGLISH_TAGS,
    UNKNOWN_LANGUAGE,
    normalize_language,
    utc_date,
    utc_month,
)
from tablewright.functions.formatting import count_line, plain_pair_line, quoted_pair_line
from tablewright.functions.parsing import (
    finite_value,
    is_missing,
    lenient_int,
    parse_number,
    star_value,
)
from tablewright.functions.text import (
    ENGLISH_STOP_WORDS,
    content_words,
    is_stop_word,
    remove_stop_words,
    split_drop_trailing,
    split_keep_trailing,
    tokenize,
    words,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "ENGLISH_TAGS",
    "UNKNOWN_LANGUAGE",
    "content_words",
    "count_line",
    "finite_value",
    "is_missing",
    "is_stop_word",
    "lenient_int",
    "normalize_language",
    "parse_number",
    "plain_pair_line",
    "quoted_pair_line",
    "remove_stop_words",
    "split_drop_trailing",
    "split_keep_trailing",
    "star_value",
    "tokenize",
    "utc_date",
    "utc_month",
    "words",
]
