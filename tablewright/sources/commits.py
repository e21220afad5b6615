"""Append-only stored outputs with a commit log.

Nothing stored here is ever deleted or overwritten. Every write goes to a new attempt
folder ``<root>/<label>=<key>/attempt=<id>``; once Spark's job commit has finished, a
one-row entry naming the attempt is added under ``<root>/_commits``. Readers take,
per key, the latest committed attempt:

* "Replacing" a dataset publishes a new version (a larger key); readers see only the
  newest, and earlier versions stay until an operator removes them.
* A batch that is written again after a restart finds its key committed and is
  skipped, so replays neither duplicate nor lose rows.
* An attempt that stopped half-way has no commit entry and is never read.
* Every so many entries, the whole log is written again as one file under
  ``<root>/_checkpoints``, and readers open only that and the entries after it.

The hidden ``_commits`` folder keeps the layout readable as a plain Parquet dataset too.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from tablewright.sources.store import StoreSettings

LOG_SCHEMA = "key long, attempt string, batch long"
CHECKPOINT_EVERY = 64


def _opts(store: StoreSettings | None) -> dict[str, str]:
    return store.options() if store is not None else {}


def attempt_path(root: str, label: str, key: int, attempt: str) -> str:
    return f"{root.rstrip('/')}/{label}={key}/attempt={attempt}"


def commit_write(
    df: DataFrame,
    root: str,
    key: int,
    label: str = "version",
    partition_by: list[str] | None = None,
    store: StoreSettings | None = None,
    batch: int | None = None,
) -> str:
    """Write ``df`` as a new attempt of ``key`` under ``root`` and log it; returns its path.

    The log entry also names the ``batch`` of input rows that the attempt added, if any.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = attempt_path(root, label, key, attempt)
    writer = df.write.mode("errorifexists").options(**_opts(store))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    entry = df.sparkSession.createDataFrame([(int(key), attempt, batch)], LOG_SCHEMA).coalesce(1)
    entry.write.mode("errorifexists").options(**_opts(store)).json(f"{root.rstrip('/')}/_commits/{key}-{attempt}")
    return path


def _listed(spark: SparkSession, pattern: str, store: StoreSettings | None) -> list[str]:
    """The paths that match ``pattern``; none where its folder does not exist. Nothing is opened."""
    context = spark.sparkContext
    settings = context._jvm.org.apache.hadoop.conf.Configuration(context._jsc.hadoopConfiguration())
    for name, value in _opts(store).items():
        settings.set(name, value)
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    return [str(found.getPath().toString()) for found in path.getFileSystem(settings).globStatus(path) or []]


def _log_entries(spark: SparkSession, root: str, store: StoreSettings | None) -> tuple[list[Row], list[Row]]:
    """All entries of the log: those of its newest checkpoint, and those that are newer.

    A checkpoint counts once its job is committed. Entries are told apart by their attempt, so one
    that a slow writer added behind others is found too.
    """
    root = root.rstrip("/")
    folded: list[Row] = []
    checkpoints = sorted(_listed(spark, f"{root}/_checkpoints/*/_SUCCESS", store))
    if checkpoints:
        path = checkpoints[-1].removesuffix("/_SUCCESS")
        folded = spark.read.schema(LOG_SCHEMA).options(**_opts(store)).parquet(path).collect()
    known = {f"{entry['key']}-{entry['attempt']}" for entry in folded}
    newer = [path for path in _listed(spark, f"{root}/_commits/*", store) if path.rsplit("/", 1)[1] not in known]
    if not newer:
        return folded, []
    entries = spark.read.schema(LOG_SCHEMA).options(**_opts(store)).json(newer)
    return folded, entries.where("key is not null").collect()


def commit_log(spark: SparkSession, root: str, store: StoreSettings | None = None) -> list[Row]:
    """The latest attempt of every committed key: one small row per key, none before the first commit.

    One file holds all entries up to the newest checkpoint (:func:`checkpoint_log`).
    """
    folded, newer = _log_entries(spark, root, store)
    latest: dict[int, Row] = {}
    for entry in [*folded, *newer]:
        if entry["key"] not in latest or latest[entry["key"]]["attempt"] < entry["attempt"]:
            latest[entry["key"]] = entry
    return list(latest.values())


def checkpoint_log(spark: SparkSession, root: str, store: StoreSettings | None = None) -> None:
    """Write the whole log as one file if ``CHECKPOINT_EVERY`` entries or more came since the last time.

    Writers that go on for long call this now and then, so that readers open a bounded number of files.
    """
    folded, newer = _log_entries(spark, root, store)
    if len(newer) < CHECKPOINT_EVERY:
        return
    entries = sorted([*folded, *newer], key=lambda entry: entry["attempt"])
    path = f"{root.rstrip('/')}/_checkpoints/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    whole = spark.createDataFrame([tuple(entry) for entry in entries], LOG_SCHEMA).coalesce(1)
    whole.write.mode("errorifexists").options(**_opts(store)).parquet(path)


def committed(spark: SparkSession, root: str, store: StoreSettings | None = None) -> dict[int, str]:
    """Committed keys with their latest attempt."""
    return {entry["key"]: entry["attempt"] for entry in commit_log(spark, root, store)}


def read_committed(
    spark: SparkSession,
    root: str,
    label: str,
    schema: str,
    keys: list[int] | None = None,
    store: StoreSettings | None = None,
) -> DataFrame:
    """The rows of every committed key (or of ``keys``), with the key as column ``label``."""
    done = committed(spark, root, store)
    chosen = sorted(done) if keys is None else [k for k in keys if k in done]
    if not chosen:
        return spark.createDataFrame([], f"{schema}, {label} long")
    paths = [attempt_path(root, label, k, done[k]) for k in chosen]
    df = spark.read.schema(f"{schema}, {label} long").options(basePath=root.rstrip("/"), **_opts(store)).parquet(*paths)
    return df.drop("attempt") if "attempt" in df.columns else df


def publish(
    df: DataFrame, dst: str, partition_by: list[str] | None = None, store: StoreSettings | None = None
) -> str:
    """Publish ``df`` as the newest version of the dataset at ``dst`` (nothing is deleted).

    The version folder holds Snappy Parquet parts and a _SUCCESS marker.
    """
    return commit_write(df, dst, time.time_ns(), "version", partition_by, store)


def read_published(
    spark: SparkSession, dst: str, schema: str | None = None, store: StoreSettings | None = None
) -> DataFrame:
    """The newest published version of the dataset at ``dst``."""
    done = committed(spark, dst, store)
    if not done:
        raise FileNotFoundError(f"nothing published at {dst}")
    key = max(done)
    reader = spark.read.options(**_opts(store))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(attempt_path(dst, "version", key, done[key]))


def published_path(spark: SparkSession, dst: str, store: StoreSettings | None = None) -> str:
    """Folder of the newest published version of ``dst``."""
    done = committed(spark, dst, store)
    key = max(done)
    return attempt_path(dst, "version", key, done[key])
