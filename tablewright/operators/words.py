"""Word counts over text lines and text columns.

All counts explode token arrays and group by word: the partial aggregate on each task
combines repeats before the shuffle, so a very common word ("", "the") costs one row
per task, never one row per occurrence across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.formatting import count_line, plain_pair_line, quoted_pair_line
from tablewright.functions.text import (
    ASCII_WHITESPACE,
    is_stop_word,
    split_drop_trailing,
    split_keep_trailing,
    tokenize,
)

# A task indexes about so many bytes of text, whose words take some twenty times as much memory.
INDEXED_BYTES = 2 << 20
# Words are gathered within so many lines of a file before the whole file.
PAGE_LINES = 500
# A task compares the places of about so many words with those of phrases.
COMPARED_WORDS = 100_000


def count_tokens(df: DataFrame, tokens: Column, keys: tuple[str, ...] = (), out: str = "word") -> DataFrame:
    """Occurrences of each token (per ``keys``): explode, then group and count."""
    return (
        df.select(*keys, F.explode(tokens).alias(out))
        .groupBy(*keys, out)
        .agg(F.count("*").alias("count"))
    )


def column_word_count(df: DataFrame, col: str) -> DataFrame:
    """Raw space-separated tokens of a text column, most frequent first (empty token included)."""
    return count_tokens(df, split_keep_trailing(col)).orderBy(F.desc("count"))


def top_content_words(df: DataFrame, col: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent lower-cased tokens that are not stop words, ties by word.

    Stop words are filtered after the explode, inside generated code, rather than with
    a per-row array filter.
    """
    words = df.select(F.explode(tokenize(col)).alias("word")).where(~is_stop_word("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("word")).limit(k)


def top_k_per_group(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """Rank rows within ``group`` by ``order`` and keep ranks 1..k (column ``rank``).

    The rank filter directly after the window lets Spark insert a partial group limit
    before the shuffle, so each task forwards at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def file_word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Words of text lines split at every single space; a blank line is one empty word."""
    return count_tokens(lines, split_keep_trailing(col))


def word_count_per_file(lines: DataFrame, col: str = "value") -> DataFrame:
    """Word counts of each file separately (file_name, word, count)."""
    return count_tokens(lines, split_keep_trailing(col), keys=("file_name",))


def trimmed_word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """Word counts after dropping each line's trailing spaces, with the '(word,n)' line."""
    counts = count_tokens(lines, split_drop_trailing(col))
    return counts.select("word", "count", plain_pair_line("word", "count").alias("line"))


def quoted_word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """File word counts with the saved line, the pair printed as a Python tuple."""
    counts = file_word_count(lines, col)
    return counts.select("word", "count", quoted_pair_line("word", "count").alias("line"))


def word_count_lines(counts: DataFrame) -> DataFrame:
    """Report lines 'word: count' of a (word, count) table."""
    return counts.select(count_line("word", "count").alias("line"))


def file_line_stats(lines: DataFrame) -> DataFrame:
    """Per file: arrival time, lines, blank lines, space-split words, characters, longest line.

    Words per line are the number of spaces plus one, computed without building arrays.
    """
    n_len = F.length("value")
    spaces = n_len - F.length(F.regexp_replace("value", " ", ""))
    return lines.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col("value") == "").alias("n_blank"),
        F.sum(spaces + 1).alias("n_words"),
        F.sum(n_len).alias("n_chars"),
        F.max(n_len).alias("max_line_chars"),
    )


def word_index(lines: DataFrame) -> DataFrame:
    """For every lower-cased word and file: the lines that hold it, and how often it occurs.

    Words are separated by ASCII white space; punctuation stays. They are first gathered within pages of a
    file, so that few rows are left of a word found all over a large one. Rows come in ranges of words and files.
    """
    tasks = tasks_for(text_bytes(lines), INDEXED_BYTES, lines)
    number = F.col("line_no").cast("int")
    paged = lines.select("file_name", number.alias("line_no"), F.floor(number / PAGE_LINES).alias("page"), "value")
    found = (
        paged.repartition(tasks, "file_name", "page")
        .select("file_name", "page", "line_no", F.explode(F.split(F.lower("value"), ASCII_WHITESPACE)).alias("word"))
        .where("word != ''")
    )
    on_page = found.groupBy("word", "file_name", "page").agg(F.collect_set("line_no").alias("on_page"), F.count("*").alias("n"))
    line_nos = F.sort_array(F.flatten(F.collect_list("on_page"))).alias("line_nos")
    in_file = on_page.repartition(tasks, "word", "file_name").groupBy("word", "file_name").agg(line_nos, F.sum("n").alias("n_occurrences"))
    return in_file.repartitionByRange(tasks, "word", "file_name")


def approx_top_words(lines: DataFrame, k: int = 20, col: str = "value") -> DataFrame:
    """The ``k`` most frequent non-empty space-separated words with their counts.

    Counts are exact: a partial hash aggregate per task bounds memory (it spills to
    disk under pressure) and the final top-k is a bounded heap, not a full sort.
    """
    words = lines.select(F.explode(split_keep_trailing(col)).alias("word")).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count("*").alias("est_count"))
    return counts.orderBy(F.desc("est_count"), F.asc("word")).limit(k)


__all__ = [
    "approx_top_words",
    "column_word_count",
    "count_tokens",
    "file_line_stats",
    "file_word_count",
    "quoted_word_count",
    "top_content_words",
    "top_k_per_group",
    "trimmed_word_count",
    "word_index",
    "word_count_lines",
    "word_count_per_file",
]


def lower_words(text: str | Column) -> Column:
    """Lower-cased words between ASCII white space, without empty ones."""
    return F.filter(F.split(F.lower(text), ASCII_WHITESPACE), lambda word: word != "")


def tasks_for(amount: int, share: int, df: DataFrame) -> int:
    """How many tasks take ``amount`` in parts of about ``share``; no fewer than can run at once."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-amount // share))


def text_bytes(lines: DataFrame) -> int:
    """Bytes of text in all ``lines``."""
    return lines.agg(F.sum(F.octet_length("value"))).first()[0] or 0


def positional_index(lines: DataFrame) -> DataFrame:
    """``word, line_id, file_name, line_no, places``: where in a line each of its words stands.

    Lines are dealt out before they are split, since their words take much more memory than their text. Words
    then go to ranges of words and lines, and their places are gathered there.
    """
    tasks = tasks_for(text_bytes(lines), INDEXED_BYTES, lines)
    line = ("line_id", "file_name", "line_no")
    text = lines.select(*line, "value").repartition(tasks, *line)
    placed = text.select(*line, F.posexplode(lower_words("value")).alias("place", "word"))
    return placed.repartitionByRange(tasks, "word", "line_id").groupBy("word", *line).agg(F.collect_list("place").alias("places"))


def find_phrases(index: DataFrame, phrases: list[str]) -> DataFrame:
    """Lines that contain any of the ``phrases``, and how many times: ``phrase, line_id, file_name, line_no, n_matches``.

    ``index`` is that of :func:`positional_index`; only the rows of the phrases' words are read. A
    phrase begins at a place if each of its words stands as far behind it as in the phrase. The
    index keeps the words of a line apart, so they are brought together by line before places are compared,
    in more tasks where the phrases' words are more frequent.
    """
    given = index.sparkSession.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    parts = given.select("phrase", F.size(lower_words("phrase")).alias("n"), F.posexplode(lower_words("phrase")).alias("behind", "word"))
    wanted = [row["word"] for row in parts.select("word").distinct().collect()]
    line = ("phrase", "line_id", "file_name", "line_no")
    places = index.where(F.col("word").isin(wanted)).join(F.broadcast(parts), "word")
    by_line = places.repartition(tasks_for(places.count(), COMPARED_WORDS, index), *line)
    starts = by_line.select(*line, "n", "behind", F.explode("places").alias("place")).groupBy(*line, "n", (F.col("place") - F.col("behind")).alias("start"))
    whole = starts.agg(F.count("*").alias("found")).where("found = n")
    return whole.groupBy(*line).agg(F.count("*").alias("n_matches"))
