"""Shards of documents under a byte limit, by extendible hashing.

A shard is a prefix of the bits of a row's hash. The directory starts with as many prefixes
as the total size asks for; a shard over the limit is split on the next bit, and only its
rows are looked at again.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import free_name, numbered, stored

HASH_BITS = 64


def _prefix(depth: int) -> Column:
    """The first ``depth`` bits of the hash, as text of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), 1, depth)


def assign_shards(documents: DataFrame, limit_bytes: int, key: str = "doc_id") -> DataFrame:
    """For every row: ``key`` (its id), ``n_bytes``, ``shard`` and ``shard_bytes``.

    ``n_bytes`` is the text's size in UTF-8 (0 for null), ``shard`` the shard's bits and
    ``shard_bytes`` the sum over its rows, at most ``limit_bytes``. Rows that agree in id and
    text cannot be told apart by any bit: a shard that holds nothing else may be larger, as
    may one with a single larger text.
    """
    rows = stored(
        documents.select(
            key,
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            F.xxhash64(key, "text").alias("hash"),
        )
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = max(0, int(log2(max(total, 1) / limit_bytes))) if total > limit_bytes else 0
    placed = []
    while True:
        rows = rows.withColumn("shard", _prefix(depth))
        shards = stored(
            rows.groupBy("shard").agg(
                F.sum("n_bytes").alias("shard_bytes"), (F.min("hash") != F.max("hash")).alias("can_split")
            )
        )
        over = (F.col("shard_bytes") > limit_bytes) & F.col("can_split")
        placed.append(rows.join(shards.where(~over), "shard").select(key, "n_bytes", "shard", "shard_bytes"))
        split = shards.where(over)
        if split.isEmpty():
            return reduce(DataFrame.unionAll, placed)
        rows = stored(rows.join(split, "shard", "left_semi").select(key, "n_bytes", "hash"))
        depth += 1


def write_shards(documents: DataFrame, limit_bytes: int, path: str) -> None:
    """Write the documents in shards of at most ``limit_bytes`` of text, each in a folder of its own.

    Every row is written once, whatever its id. The folders are named by a column ``shard``, with
    underscores in front if the documents have one of that name.
    """
    number, folder = free_name(documents, "number"), free_name(documents, "shard")
    rows = numbered(documents, number)
    shards = assign_shards(rows, limit_bytes, number).select(number, F.col("shard").alias(folder))
    rows.join(shards, number).drop(number).repartition(folder).write.partitionBy(folder).parquet(path)
