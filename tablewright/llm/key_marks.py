"""Which 64-bit keys of a corpus occur more than once, as a bitmap of fixed size.

Tasks send their keys, packed by the first bits, to one group for each of these. What comes
back is one bit for each range of keys: a clear bit proves that a key occurs once, so most
rows need not be compared at all. A set bit proves nothing; what follows has to be exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.workers import group_task

# A bitmap of 2**MARK_BITS bits: 16 MiB.
MARK_BITS = 27
PACKED = "bucket long, keys binary"
# A task sends its keys on when it has so many.
HELD = 1 << 22


def bucket_bits(spark: SparkSession) -> int:
    """Bits for a few groups to each shuffle partition, so that groups shrink as these grow."""
    return min(20, max(8, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2))


def by_bucket(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """The buckets of sorted keys, with the place of each bucket's keys."""
    bucket = keys >> np.uint64(64 - bits)
    edges = np.r_[0, np.flatnonzero(bucket[1:] != bucket[:-1]) + 1, len(bucket)]
    for first, last in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if last > first:
            yield int(bucket[first]), slice(first, last)


def pack_keys(parts: Iterable[tuple[np.ndarray, np.ndarray | None]], bits: int) -> Iterator[pa.RecordBatch]:
    """Keys by bucket: 32 bits after the bucket's, each followed by its tag if there are tags.

    A key counts as repeated when it comes twice, or with tags when it comes with two of them.
    """

    def send(held: list[tuple[np.ndarray, np.ndarray | None]]) -> pa.RecordBatch:
        keys = np.concatenate([k for k, _ in held])
        order = np.argsort(keys)
        keys = keys[order]
        short = ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4")
        if held[0][1] is None:
            again = np.r_[False, False, (keys[2:] == keys[:-2])] if len(keys) > 1 else np.zeros(len(keys), bool)
            keys, packed = keys[~again], short[~again]
        else:
            tags = np.concatenate([t for _, t in held])[order]
            packed = (short.astype(np.uint64) << np.uint64(32)) | (tags & np.uint64(0xFFFFFFFF))
        buckets, data = [], []
        for bucket, place in by_bucket(keys, bits):
            buckets.append(bucket)
            data.append((packed[place] if held[0][1] is None else np.unique(packed[place])).tobytes())
        return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(data, pa.binary())], ["bucket", "keys"])

    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > HELD:
            yield send(held)
            held, size = [], 0
    if size:
        yield send(held)


def set_bits(slots: np.ndarray, bits: int) -> bytes:
    """The bitmap of one bucket."""
    marks = np.zeros(1 << (MARK_BITS - bits), bool)
    marks[slots] = True
    return np.packbits(marks, bitorder="little").tobytes()


def collect_marks(fragments: DataFrame, bits: int) -> np.ndarray:
    """The whole bitmap from rows of ``bucket`` and ``marks``."""
    size = 1 << (MARK_BITS - bits - 3)
    whole = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for row in fragments.select("bucket", "marks").collect():
        whole[row["bucket"] * size : (row["bucket"] + 1) * size] |= np.frombuffer(row["marks"], np.uint8)
    return whole


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - MARK_BITS)
    return (marks[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def repeated_keys(packed: DataFrame, bits: int, tagged: bool) -> np.ndarray:
    """The bitmap of the keys in ``packed`` that are repeated."""

    def find(rows: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, "<u8" if tagged else "<u4") for x in rows.column("keys").to_pylist()]
        keys = np.concatenate(parts)
        keys = np.unique(keys) >> np.uint64(32) if tagged else np.sort(keys)
        repeated = keys[1:][keys[1:] == keys[:-1]].astype(np.uint64)
        marks = set_bits((repeated >> np.uint64(32 - (MARK_BITS - bits))).astype(np.int64), bits)
        return pa.table({"bucket": rows.column("bucket").slice(0, 1), "marks": pa.array([marks], pa.binary())})

    return collect_marks(packed.groupBy("bucket").applyInArrow(group_task(find), "bucket long, marks binary"), bits)
