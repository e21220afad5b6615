"""Running word counts over text files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.text import split_keep_trailing
from tablewright.streaming.tables import RunningTable, read_latest_rows

WORD_COUNT_SCHEMA = "word string, count bigint"


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Lines of the text files landing under ``folder``; each file is read whole, once.

    Lines end at a line feed only. Files are taken in arrival order, at most
    ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def running_word_counts(lines: DataFrame, col: str = "value") -> DataFrame:
    """Total occurrences of every space-separated word over all lines seen so far."""
    return lines.select(F.explode(split_keep_trailing(col)).alias("word")).groupBy("word").agg(
        F.count("*").alias("count")
    )


def start_file_word_count(
    lines: DataFrame, table_root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep running totals in the checkpointed state store and publish updated words per batch.

    Only words whose totals changed are committed, under the micro-batch id, so a
    batch replayed after a restart is not stored twice.
    """

    log = RunningTable(table_root, WORD_COUNT_SCHEMA, ["word"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)

    writer = (
        running_word_counts(lines)
        .writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_word_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """The current total of every word."""
    return read_latest_rows(spark, table_root, WORD_COUNT_SCHEMA, ["word"])
