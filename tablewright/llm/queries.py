"""The corpus operators over whole tables: each function takes (spark, table folder).

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ...) and ``benchmark``
(``item_id``, ``text``). Those over conversations take the rows of their turns instead. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    chat_format,
    contamination,
    conversation_repair,
    exact_dedup,
    jaccard_join,
    language,
    language_model,
    packing,
    repeats,
    secrets,
    sharding,
    token_alignment,
    tokens,
)
from tablewright.llm.frames import fold_of, stored
from tablewright.llm.ordered import digest_groups, together
from tablewright.sources.files import read_table

SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 512
END_OF_DOCUMENT = 1
SHARD_BYTES = 1 << 20


def _documents(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "documents").select("doc_id", "text", *columns)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it is over the limit."""
    counted, found = tokens.count_tokens(_documents(spark, base_dir), tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", f"{found}.*").withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def exact_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the row that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(_documents(spark, base_dir))


def pack_documents(documents: DataFrame, remembered: int = tokens.REMEMBERED) -> DataFrame:
    """Token pieces of these documents, with a checksum of their ids, in sequences."""
    file = tokenizer_file("word_bpe_49k.json")
    pieces = tokens.token_pieces(documents, file, END_OF_DOCUMENT, SEQUENCE_TOKENS, remembered)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 4096 tokens."""
    return pack_documents(_documents(spark, base_dir))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; one fold of five is never learned from."""
    documents = _documents(spark, base_dir, "lang").withColumn("held_out", fold_of() == 0)
    model = language.fit_language_model(documents.where("not held_out"))
    scored, found = language.predict_language(documents.drop("lang"), model)
    return scored.select("doc_id", "held_out", f"{found}.*")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is passages of benchmark items, and of which items."""
    benchmark = read_table(spark, base_dir, "benchmark")
    searched, found = contamination.find_contamination(_documents(spark, base_dir), benchmark)
    items = F.col(found)["items"]
    return searched.select(
        "doc_id",
        F.col(found)["n_words"].alias("n_words"),
        contamination.hit_words(F.col(found)["spans"]).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.is_contaminated(found).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    found = secrets.find_secrets(_documents(spark, base_dir))
    return found.select(
        "doc_id",
        *[secrets.count_kind("base", kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS],
        F.sha2(secrets.describe("base"), 256).alias("base_sha256"),
        secrets.describe("spans").alias("spans"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of every document, with shards of at most a mebibyte of text."""
    return sharding.assign_shards(_documents(spark, base_dir), SHARD_BYTES)


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier in the corpus."""
    cut = repeats.remove_repeats(_documents(spark, base_dir))
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return jaccard_join.near_duplicates(_documents(spark, base_dir))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document; one fold of five is never learned from."""
    documents = _documents(spark, base_dir).withColumn("held_out", fold_of() == 1)
    scores, train_tokens = language_model.score_documents(documents, documents.where("not held_out"))
    columns = ("doc_id", "held_out", "n_tokens", "n_known")
    return scores.select(*columns, F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def formatted_conversations(records: list[DataFrame]) -> DataFrame:
    """Digests of conversations formatted for training, read back from the formatted text.

    Each table of ``records`` may have a layout of its own, beside ``conv_id`` and ``turn``. A
    conversation's turns are sorted by ``turn``, whichever table they come from.
    """
    turns = reduce(DataFrame.union, [chat_format.canonical_turns(r, "conv_id", "turn") for r in records])
    formatted = chat_format.format_turns(together(turns, "conv_id", "turn", "part", "role", "text"))
    read = chat_format.read_turns(formatted.select("conv_id", "formatted", "loss"))
    said = F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("turns")
    parts = read.select("conv_id", said, F.col("learned").alias("loss"), "formatted")
    digests = digest_groups(parts, "conv_id", ["turns", "loss", "formatted"])
    return digests.select(
        "conv_id", F.col("n_rows").alias("n_turns"), "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"
    )


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of all ``conversations``.

    One without turns has no faults, no edits and an empty text.
    """
    rows = conversation_repair.filled(turns)
    plans = stored(conversation_repair.plan_repairs(rows))
    repaired = conversation_repair.repair_turns(rows, plans)
    line = F.concat(F.when(F.col("position") > 0, "\n").otherwise(""), "role", F.lit(":"), "text")
    digests = digest_groups(repaired.select("conv_id", line.alias("repaired")), "conv_id", ["repaired"])
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    wanted = conversations.select(F.col("conv_id").alias("wanted")).distinct()
    found = plans.join(digests.withColumnRenamed("conv_id", "own"), F.col("conv_id").eqNullSafe(F.col("own")), "left")
    return wanted.join(found, F.col("wanted").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("wanted").alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def document_alignments(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer correspond in every document."""
    files = [tokenizer_file(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned, found = token_alignment.align_tokens(_documents(spark, base_dir), *files)
    digest = F.when(F.col(f"{found}.groups") == "", "").otherwise(F.sha2(f"{found}.groups", 256))
    numbers = [f"{found}.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")]
    rows = stored(aligned.select("doc_id", *numbers, digest.alias("groups_sha256"), f"{found}.links"))
    return token_alignment.score_links(rows).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
