"""Exact duplicates by progressive refinement, in DataFrame operations only.

Texts are equal when they are identical after every run of ASCII white space is replaced
by one space. Rows are first grouped by length and by a hash of the first characters, two
numbers that cost little. Only texts that share both with another text are hashed in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import stored


def normalized(text: str = "text") -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def _by_beginning(
    documents: DataFrame, carried: Column, prefix_chars: int = 256, slots: int = 1 << 18
) -> tuple[DataFrame, DataFrame]:
    """Normalized texts with what is ``carried`` along, and the slots of those that may have an equal.

    Lengths and beginnings that occur twice are marked in a table of at most ``slots`` numbers,
    which every task gets; it lets a few single texts through.
    """
    texts = documents.select(carried.alias("carried"), normalized().alias("text")).select(
        "carried",
        "text",
        F.length("text").alias("chars"),
        F.xxhash64(F.substring("text", 1, prefix_chars)).alias("beginning"),
    )
    slot = F.pmod(F.xxhash64("chars", "beginning"), F.lit(slots)).cast("int").alias("slot")
    shared = texts.groupBy("chars", "beginning").count().where("count > 1").select(slot).distinct()
    return texts.withColumn("slot", slot), F.broadcast(shared)


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """Groups of two or more equal texts: ``text_sha256``, ``keep_id``, ``group_size``.

    ``keep_id`` is the smallest ``doc_id`` of the group. Null and empty texts are equal to each
    other. Rows repeated with the same id count as rows.
    """
    texts, shared = _by_beginning(documents, F.col("doc_id"))
    return (
        texts.join(shared, "slot", "left_semi")
        .select(F.col("carried").alias("doc_id"), "chars", "beginning", F.sha2("text", 256).alias("text_sha256"))
        .groupBy("chars", "beginning", "text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("text_sha256", "keep_id", "group_size")
    )


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """For every row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    A row without an equal is a group of its own. The digest of every row finds its group;
    a large group's rows are an ordinary skewed join side, which Spark splits. Of rows that are
    equal in id and text, only the first is kept.
    """
    digest = F.sha2(normalized(), 256).alias("text_sha256")
    digests = stored(documents.select("doc_id", digest, F.monotonically_increasing_id().alias("number")))
    repeated = digests.groupBy("doc_id", "text_sha256").agg(F.count("*").alias("n"), F.min("number").alias("first"))
    repeated = repeated.where("n > 1").select(F.col("doc_id").alias("own"), F.col("text_sha256").alias("digest"), "first")
    same = F.col("doc_id").eqNullSafe(F.col("own")) & (F.col("text_sha256") == F.col("digest"))
    keep = F.coalesce("keep_id", "doc_id")
    is_first = F.coalesce(F.col("number") == F.col("first"), F.lit(True))
    found = digests.join(repeated, same, "left").join(duplicate_groups(documents), "text_sha256", "left")
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep.eqNullSafe(F.col("doc_id")) & is_first).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, that with the smallest ``doc_id``; same columns.

    A row without an id stays only where no equal text has one.
    """
    texts, shared = _by_beginning(documents, F.struct(*documents.columns))
    doc_id = F.col("carried.doc_id")
    first = (
        texts.join(shared, "slot", "left_semi")
        .groupBy("chars", "beginning", F.sha2("text", 256))
        .agg(F.min_by("carried", F.struct(doc_id.isNull(), doc_id)).alias("carried"))
    )
    single = texts.join(shared, "slot", "left_anti")
    return single.select("carried.*").union(first.select("carried.*"))
