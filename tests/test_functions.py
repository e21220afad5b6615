"""Edge cases of the column functions, checked on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tablewright.functions import (
    ENGLISH_STOP_WORDS,
    count_line,
    finite_value,
    is_missing,
    lenient_int,
    normalize_language,
    parse_number,
    plain_pair_line,
    quoted_pair_line,
    remove_stop_words,
    split_drop_trailing,
    split_keep_trailing,
    star_value,
    tokenize,
)


def one_col(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"c {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("c"))).collect()]


def test_stop_words_equal_spark_default(spark):
    from pyspark.ml.feature import StopWordsRemover

    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert "don't" in ENGLISH_STOP_WORDS and "dont" not in ENGLISH_STOP_WORDS
    assert "don’t" not in ENGLISH_STOP_WORDS


def test_split_keep_trailing(spark):
    got = one_col(spark, ["a  b", " a", "a  ", "", " ", "A\tb\nC", None, "x y"], split_keep_trailing)
    assert got == [["a", "", "b"], ["", "a"], ["a", "", ""], [""], ["", ""], ["A\tb\nC"], None, ["x y"]]


def test_split_drop_trailing(spark):
    got = one_col(spark, ["a  b", " a", "a  ", "", " ", "   ", "A\tb\nC", None], split_drop_trailing)
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], [], ["A\tb\nC"], None]


def test_split_drop_trailing_is_keep_trailing_without_trailing_empties(spark):
    values = ["a b  ", "  a", "x", "a\t ", " \t "]
    keep = one_col(spark, values, split_keep_trailing)
    drop = one_col(spark, values, split_drop_trailing)
    for k, d in zip(keep, drop):
        while k and k[-1] == "":
            k = k[:-1]
        assert d == k


def test_tokenize_matches_ml_tokenizer(spark):
    from pyspark.ml.feature import Tokenizer

    # Made-up lyric lines with awkward white space for the test.
    values = ["a  b", " a", "a  ", "", " ", "A\tb\nC", "Love, Don't stop", "x\x0by\fz\r"]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    want = [r[0] for r in Tokenizer(inputCol="c", outputCol="t").transform(df).select("t").collect()]
    got = [r[0] for r in df.select(tokenize("c")).collect()]
    assert got == want
    assert got[5] == ["a", "b", "c"]


def test_remove_stop_words_matches_ml_remover(spark):
    from pyspark.ml.feature import StopWordsRemover

    rows = [(["The", "x", "x", "", "the,", None],), (["I", "don't", "dont", "don’t", "WOULD"],), ([],)]
    df = spark.createDataFrame(rows, "t array<string>")
    want = [r[0] for r in StopWordsRemover(inputCol="t", outputCol="o").transform(df).select("o").collect()]
    got = [r[0] for r in df.select(remove_stop_words("t")).collect()]
    assert got == want
    assert got[0] == ["x", "x", "", "the,", None]


@pytest.mark.parametrize(
    "text,year",
    [("1999.0", 1999), ("-7.9", -7), (".5", 0), ("-.5", 0), ("5.", 5), (".", 0), (" 12 ", 12), ("\t3\n", 3),
     ("+4", 4), ("007", 7), ("2147483647.9", 2147483647), (" 1997.0", 1997), ("-412.9", -412),
     ("1e3", None), ("3000000000", None), ("abc", None), ("", None), ("-", None), ("NaN", None),
     ("1.2.3", None), (None, None), ("unknown", None)],
)
def test_lenient_int(spark, text, year):
    assert one_col(spark, [text], lenient_int) == [year]


def test_parse_number(spark):
    values = ["4.0", " 5", "0", "NaN", "-nan", "Infinity", "-inf", "+INF", "1e3", ".5", "5d", "0x10", "n/a", "five", "", None, "4.5"]
    got = one_col(spark, values, parse_number)
    assert got[:2] == [4.0, 5.0] and got[2] == 0.0
    assert math.isnan(got[3]) and math.isnan(got[4])
    assert got[5:8] == [math.inf, -math.inf, math.inf]
    assert got[8:10] == [1000.0, 0.5]
    assert got[10:16] == [None] * 6
    assert got[16] == 4.5


def test_finite_and_star_values(spark):
    values = ["4.0", " 5", "0", "NaN", "inf", "4.5", "five", None, "1e0"]
    assert one_col(spark, values, finite_value) == [4.0, 5.0, 0.0, None, None, 4.5, None, None, 1.0]
    assert one_col(spark, values, star_value) == [4.0, 5.0, None, None, None, None, None, None, 1.0]


def test_is_missing(spark):
    values = [None, "NaN", " nan ", "NAN\t", "", "unknown", "n/a", "nan x"]
    assert one_col(spark, values, is_missing) == [True, True, True, True, False, False, False, False]
    assert one_col(spark, [None, 1.0, float("nan")], lambda c: is_missing(c, "double"), "double") == [True, False, True]


def test_normalize_language(spark):
    values = ["en-GB", "en-AU", "fr", None, "ENG", "fre", "en", "en-US", "en-CA", "", "zh-CN", "eng"]
    want = ["eng", "und", "und", "und", "ENG", "fre", "eng", "eng", "eng", "und", "und", "eng"]
    got = one_col(spark, values, normalize_language)
    assert got == want
    assert one_col(spark, got, normalize_language) == got


def test_pair_lines(spark):
    # Made-up words covering quotes, backslashes, tabs and a no-break space.
    words_ = ["a", "", "it's", 'say "hi"', "both'\"", "back\\slash", "tab\there", "nb sp", "curly’s"]
    df = spark.createDataFrame([(w, 2) for w in words_], "word string, count bigint")
    quoted = [r[0] for r in df.select(quoted_pair_line("word", "count")).collect()]
    assert quoted == [repr((w, 2)) for w in words_]
    assert quoted[:3] == ["('a', 2)", "('', 2)", "(\"it's\", 2)"]
    plain = [r[0] for r in df.select(plain_pair_line("word", "count")).collect()]
    assert plain[0] == "(a,2)" and plain[1] == "(,2)"
    lines = [r[0] for r in df.select(count_line("word", "count")).collect()]
    assert lines[0] == "a: 2" and lines[1] == ": 2"
