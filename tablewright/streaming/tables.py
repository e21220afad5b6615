"""Stored tables that are updated batch by batch and survive restarts.

All layouts sit on the append-only commit log of :mod:`tablewright.sources.commits`,
so nothing is ever deleted or overwritten:

* A **snapshot table** keeps one complete version per merge under
  ``<root>/version=<n>``, numbered in the order of the merges. The log names the batch that
  each version added. A batch that is named there is skipped, so merging it again changes
  nothing, and a stop during a merge leaves the previous version as the newest one.
* A **batch log** keeps the rows emitted by each micro-batch under
  ``<root>/batch_id=<id>``. A micro-batch replayed after a restart finds its id
  committed and writes nothing.
* A **running table** is a batch log of rows that replace earlier ones with the same key.
  Every so many batches the current rows are folded into one snapshot, and readers open
  only that snapshot and the batches after it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.commits import (
    CHECKPOINT_EVERY,
    checkpoint_log,
    commit_log,
    commit_write,
    committed,
    read_committed,
)

FOLD_EVERY = 16


def read_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The latest committed version, or an empty table."""
    versions = committed(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    return read_committed(spark, root, "version", schema, keys=[max(versions)]).drop("version")


def merge_into_snapshot(
    spark: SparkSession,
    root: str,
    batch_id: int,
    updates: DataFrame,
    schema: str,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> bool:
    """Commit a new version: the latest one merged with ``updates``.

    ``combine(previous, updates)`` returns the new full table; both inputs have
    ``schema``. Batches may come in any order, from one writer at a time. Returns False
    when ``batch_id`` was merged before.
    """
    log = commit_log(spark, root)
    if batch_id in {entry["batch"] for entry in log}:
        return False
    version = max((entry["key"] for entry in log), default=-1) + 1
    commit_write(combine(read_snapshot(spark, root, schema), updates), root, version, "version", batch=batch_id)
    if len(log) % CHECKPOINT_EVERY == CHECKPOINT_EVERY - 1:
        checkpoint_log(spark, root)
    return True


def write_batch(df: DataFrame, root: str, batch_id: int) -> bool:
    """Store one micro-batch's rows once; a replay of a committed batch writes nothing."""
    return BatchLog(root).write(df, batch_id)


class BatchLog:
    """A batch log written by one running query.

    The committed batch ids are read from the commit log once, when the first batch
    arrives, and then kept up to date in memory, so each micro-batch costs one data
    write and one log entry. A restarted query builds a new instance and reads the log
    again, so replayed batches are still recognised.
    """

    def __init__(self, root: str):
        self.root = root
        self._done: set[int] | None = None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        if self._done is None:
            self._done = set(committed(df.sparkSession, self.root))
        if batch_id in self._done:
            return False
        commit_write(df, self.root, batch_id, "batch_id")
        self._done.add(batch_id)
        if len(self._done) % CHECKPOINT_EVERY == 0:
            checkpoint_log(df.sparkSession, self.root)
        return True


class RunningTable(BatchLog):
    """A batch log whose rows replace earlier ones with equal ``keys``, folded regularly."""

    def __init__(self, root: str, schema: str, keys: Sequence[str], fold_every: int = FOLD_EVERY):
        super().__init__(root)
        self.schema, self.keys, self.fold_every = schema, list(keys), fold_every
        self._folded: int | None = None

    def write(self, df: DataFrame, batch_id: int) -> bool:
        written = super().write(df, batch_id)
        spark = df.sparkSession
        if self._folded is None:
            self._folded = max(committed(spark, folded_root(self.root)), default=-1)
        if written and batch_id - self._folded >= self.fold_every:
            rows = read_latest_rows(spark, self.root, self.schema, self.keys)
            commit_write(rows, folded_root(self.root), batch_id, "batch_id")
            self._folded = batch_id
        return written


def folded_root(root: str) -> str:
    """Where the folded rows of a running table lie."""
    return f"{root.rstrip('/')}/_folded"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Every committed micro-batch's rows with their ``batch_id`` (empty if none yet)."""
    return read_committed(spark, root, "batch_id", schema)


def read_latest_rows(spark: SparkSession, root: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the row stored by the highest batch (last writer wins)."""
    folded = max(committed(spark, folded_root(root)), default=-1)
    newer = [batch for batch in committed(spark, root) if batch > folded]
    rows = read_committed(spark, root, "batch_id", schema, keys=newer)
    if folded >= 0:
        rows = rows.unionByName(read_committed(spark, folded_root(root), "batch_id", schema, keys=[folded]))
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return rows.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
