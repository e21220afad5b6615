"""Packing of token pieces into training sequences of a fixed length.

Sum-of-squares packing: of all open sequences, a piece goes where the squared counts of
open sequences with the same room left become smallest. Pieces come longest first, so the
short ones fill the room that the long ones leave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.workers import task


class OpenSequences:
    """The open sequences of one task by the room they have left."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.count = np.zeros(capacity + 1, np.int64)  # by room; 0 and capacity stay 0
        self.at: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and the piece's offset in it."""
        count, capacity = self.count, self.capacity
        # How the sum of squares changes when room r shrinks to r - length. A full sequence
        # is not open, and neither is a new one.
        change = 2 * count[: capacity - length + 1] + 1
        change[0] = 0
        change[:-1] += np.where(count[length:capacity] > 0, 1 - 2 * count[length:capacity], 1 << 40)
        room = length + int(change.argmin())
        if room == capacity:
            number, self.made = self.made, self.made + 1
        else:
            number = self.at[room].pop()
            count[room] -= 1
        if room > length:
            self.at[room - length].append(number)
            count[room - length] += 1
        return number, capacity - room


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their sequence and place in it.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other columns are
    carried along. Pieces are dealt out by a hash, in partitions that Spark sizes by bytes, and
    each partition is packed for itself; the order within it is fixed, so a task that runs again
    gives the same sequences. Sequences have no gaps, and their numbers have no meaning.
    """
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity)
        base = TaskContext.get().partitionId() << 40
        for rows in batches:
            places = [sequences.place(n) for n in rows.column("length").to_pylist()]
            number, offset = np.array(places, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(number + base), pa.array(offset)], schema.names
            )

    dealt = pieces.repartition(F.xxhash64("doc_id", "piece"))
    return dealt.sortWithinPartitions(F.desc("length"), "doc_id", "piece").mapInArrow(task(run), schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``length`` and ``ids`` (binary)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id",
        "length",
        F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["ids"])), "")).alias("ids"),
    )
