"""Tokenisers and stop-word removal as Column expressions.

Three tokenisation rules are in use, and all of them count the empty string as a word:

* :func:`split_keep_trailing` splits at every single space and keeps every empty token
  (what Python's ``str.split(' ')`` does).
* :func:`split_drop_trailing` ignores the trailing run of spaces first (what Java's
  ``String.split`` does).
* :func:`tokenize` lower-cases and splits at each ASCII white-space character, dropping
  trailing empty tokens (what ``pyspark.ml.feature.Tokenizer`` does).

All are JVM-side expressions; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default English stop words, as returned by
# pyspark.ml.feature.StopWordsRemover.loadDefaultStopWords("english"), in that order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers",
    "herself", "it", "its", "itself", "they", "them", "their", "theirs", "themselves",
    "what", "which", "who", "whom", "this", "that", "these", "those", "am", "is", "are",
    "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does",
    "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until",
    "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here",
    "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now",
    "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't",
    "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could",
    "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
)

# The ASCII white-space characters of Java's \s: space, tab, newline, vertical tab,
# form feed and carriage return.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_trailing(c: str | Column) -> Column:
    """Split at every single U+0020 space, keeping every empty token.

    '' gives [''], ' ' gives ['', ''], 'a  b' gives ['a', '', 'b']. NULL gives NULL.
    """
    return F.split(_col(c), " ", -1)


def _split_java(c: Column, sep: str) -> Column:
    # Java's String.split: trailing empty tokens go, but an input without any
    # separator (including '') comes back whole.
    stripped = F.regexp_replace(c, f"(?<!{sep}){sep}++\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def split_drop_trailing(c: str | Column) -> Column:
    """Split at single spaces after dropping the trailing run of spaces.

    '' gives [''], text of only spaces gives [], ' a' gives ['', 'a'] and 'a  ' gives
    ['a']. Only U+0020 separates.
    """
    return _split_java(_col(c), " ")


def tokenize(c: str | Column) -> Column:
    """Lower-case, then split at each ASCII white-space character, trailing empties dropped.

    Equals ``pyspark.ml.feature.Tokenizer`` on non-NULL input; NULL gives NULL.
    Punctuation stays part of the token.
    """
    return _split_java(F.lower(_col(c)), ASCII_WHITESPACE)


def is_stop_word(word: str | Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """True when the token is a stop word, ignoring case. NULL tokens are not."""
    w = _col(word)
    return w.isNotNull() & F.lower(w).isin(list({s.lower() for s in stop_words}))


def remove_stop_words(tokens: str | Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, ignoring case; order, repeats and '' stay.

    Equals ``pyspark.ml.feature.StopWordsRemover`` with its defaults.
    """
    return F.filter(_col(tokens), lambda t: ~is_stop_word(t, stop_words))


def content_words(c: str | Column) -> Column:
    """Tokens of :func:`tokenize` without stop words and without empty tokens."""
    return F.filter(tokenize(c), lambda t: (t != "") & ~is_stop_word(t))


def words(c: str | Column) -> Column:
    """Tokens of :func:`tokenize` without empty tokens; stop words stay."""
    return F.filter(tokenize(c), lambda t: t != "")
