"""Laws and tolerances of the lyric jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.functions import words
from tablewright.operators import words as w
from tablewright.sources import read_table


def test_raw_word_count_law(spark, odd):
    lyrics = read_table(spark, odd, "lyrics")
    total = w.column_word_count(lyrics, "lyrics").agg(F.sum("count")).first()[0]
    spaces = lyrics.agg(F.sum(F.length("lyrics") - F.length(F.regexp_replace("lyrics", " ", "")))).first()[0]
    assert total == spaces + lyrics.where(F.col("lyrics").isNotNull()).count()


def test_top_words_ignore_ascii_case(spark, odd):
    lyrics = read_table(spark, odd, "lyrics")
    upper = lyrics.withColumn("lyrics", F.translate("lyrics", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    assert w.top_content_words(upper, "lyrics").collect() == w.top_content_words(lyrics, "lyrics").collect()
