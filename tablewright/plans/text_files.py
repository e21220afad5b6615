"""Word counts and file statistics over landed text lines.

The jobs accept either a table of lines (``text_lines.parquet``: file_name, line_no,
value, ...) or a folder of raw text files read with
:func:`tablewright.sources.read_text_lines`; both give one row per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import split_drop_trailing, split_keep_trailing
from tablewright.operators import words
from tablewright.sources.files import (
    read_parquet,
    read_table,
    read_text_lines,
    write_text_lines,
)
from tablewright.sources.commits import publish, read_published
from tablewright.sources.store import StoreSettings, resolve_path
from tablewright.sources.workspace import checkpoint_shared, output_path


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def space_split_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line split at every single space, empty tokens kept."""
    return _lines(spark, base_dir).select("line_id", split_keep_trailing("value").alias("tokens"))


def trimmed_split_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line split at single spaces after dropping trailing spaces."""
    return _lines(spark, base_dir).select("line_id", split_drop_trailing("value").alias("tokens"))


def file_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over all lines of all files."""
    return words.file_word_count(_lines(spark, base_dir))


def word_count_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The file word counts rendered as 'word: count' lines."""
    return words.word_count_lines(words.file_word_count(_lines(spark, base_dir)))


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of each file."""
    return words.word_count_per_file(_lines(spark, base_dir))


def file_line_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, blank lines, words, characters and longest line of every file."""
    return words.file_line_stats(_lines(spark, base_dir))


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent non-empty words of all files."""
    return words.approx_top_words(_lines(spark, base_dir), k=20)


def file_word_count_to_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts, saved as a folder of tuple lines; every pair with its line."""
    counts = words.quoted_word_count(_lines(spark, base_dir))
    return save_word_counts(counts, output_path(spark, "file_word_count", fresh=True))


def file_word_count_trimmed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts ignoring trailing spaces, saved as '(word,count)' lines; every pair with its line."""
    counts = words.trimmed_word_count(_lines(spark, base_dir))
    return save_word_counts(counts, output_path(spark, "file_word_count_trimmed", fresh=True))


def text_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word, the files and lines that contain it, from the saved index."""
    dst = output_path(spark, "text_search_index", fresh=True)
    save_word_index(_lines(spark, base_dir), dst)
    return read_published(spark, dst)


def save_word_index(lines: DataFrame, dst: str, store: StoreSettings | None = None) -> str:
    """Publish the word index of text lines at ``dst``, in ranges of words.

    A look-up (``where word = ...``) opens only the part of one file that may hold the word.
    """
    index = words.word_index(lines).sortWithinPartitions("word", "file_name")
    return publish(index, dst, store=store)


def save_word_counts(counts: DataFrame, dst: str, store: StoreSettings | None = None) -> DataFrame:
    """Save the ``line`` of every pair as a folder of text files; fails when ``dst`` exists."""
    counts = checkpoint_shared(counts)
    write_text_lines(counts.select("line"), dst, store=store)
    return counts


# --- end-to-end jobs between stores -------------------------------------------------

def run_word_count_to_store(
    spark: SparkSession,
    src: str,
    dst: str,
    default_root: str | None = None,
    src_store: StoreSettings | None = None,
    dst_store: StoreSettings | None = None,
    trimmed: bool = False,
) -> DataFrame:
    """Count the words of the text files under ``src`` and save one line per pair at ``dst``.

    Bare paths resolve against ``default_root``, so the source and destination may sit
    on different stores. The save fails, writing nothing, when ``dst`` exists. Pairs are
    saved as Python tuples, or with ``trimmed`` (trailing spaces ignored) as plain
    ``(word,count)``. Returns the counts with their report line 'word: count'.
    """
    src, dst = resolve_path(src, default_root), resolve_path(dst, default_root)
    lines = read_text_lines(spark, src, store=src_store, with_file=False)
    counts = words.trimmed_word_count(lines) if trimmed else words.quoted_word_count(lines)
    counts = save_word_counts(counts, dst, dst_store)
    return counts.select("word", "count", "line", words.count_line("word", "count").alias("report"))


def copy_dataset(
    spark: SparkSession,
    src: str,
    dst: str,
    default_root: str | None = None,
    src_store: StoreSettings | None = None,
    dst_store: StoreSettings | None = None,
) -> DataFrame:
    """Copy a Parquet dataset from one store or filesystem to another.

    Bare paths resolve against ``default_root``. The copy is published as the newest
    version of the destination (with a _SUCCESS marker), which readers then see in
    place of any earlier copy; a second run leaves them seeing equal rows. Returns the
    rows read back from the destination.
    """
    src, dst = resolve_path(src, default_root), resolve_path(dst, default_root)
    publish(read_parquet(spark, src, store=src_store), dst, store=dst_store)
    return read_published(spark, dst, store=dst_store)


def compact_dataset(
    spark: SparkSession,
    src: str,
    dst: str,
    file_bytes: int = 128 << 20,
    schema: str | None = None,
    store: StoreSettings | None = None,
) -> DataFrame:
    """Write the rows of a Parquet dataset anew, in files of about ``file_bytes``; they are read back.

    The number of files follows from the data, not from the files that held them: rows are measured as
    text, and how well they compress on about one file's worth of them, chosen by hash, which is stored
    beside other job outputs. The result is published as the newest version of ``dst``, so that readers see
    all of it or none. ``src`` stays as it is.
    """
    rows = read_parquet(spark, src, schema=schema, store=store)
    as_text = F.to_json(F.struct("*"))
    text_bytes = F.sum(F.octet_length(as_text))
    size = rows.agg(text_bytes).first()[0] or 0
    files = 1
    if size > file_bytes:
        slots = 1_000_000
        chosen = F.pmod(F.xxhash64(as_text), F.lit(slots)) < F.lit(max(1, file_bytes * slots // size))
        trial = output_path(spark, "compaction_trial", fresh=True)
        rows.where(chosen).repartition(1).write.parquet(trial)
        stored = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(trial).agg(F.sum("length"))
        tried = spark.read.parquet(trial).agg(text_bytes).first()[0]
        packed = stored.first()[0] / tried if tried else 1.0
        files = max(1, round(size * packed / file_bytes))
    publish(rows.repartition(files), dst, store=store)
    return read_published(spark, dst, store=store)


__all__ = [
    "approx_top_words",
    "compact_dataset",
    "copy_dataset",
    "file_line_stats",
    "file_word_count",
    "file_word_count_to_store",
    "file_word_count_trimmed",
    "run_word_count_to_store",
    "save_word_counts",
    "save_word_index",
    "space_split_tokens",
    "text_search_index",
    "trimmed_split_tokens",
    "word_count_lines",
    "word_count_per_file",
]


def save_positional_index(lines: DataFrame, dst: str) -> DataFrame:
    """Save where every word stands as the newest version of ``dst``, sorted by word; read back.

    A search for a few words reads the parts of the files that hold them.
    """
    index = words.positional_index(lines).sortWithinPartitions("word", "line_id")
    publish(index, dst)
    return read_published(lines.sparkSession, dst)


def phrase_search(
    spark: SparkSession, base_dir: str, phrases: Sequence[str] = ("in the", "you know", "my heart", "I love you", "the the")
) -> DataFrame:
    """The lines of the landed files that contain given phrases, from a saved index."""
    lines = read_table(spark, base_dir, "text_lines")
    index = save_positional_index(lines, output_path(spark, "phrase_search", fresh=True))
    return words.find_phrases(index, list(phrases))
