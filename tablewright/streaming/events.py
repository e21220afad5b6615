"""Matches between two live streams of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = "event_id long, user_id long, ts timestamp_ntz"
MATCH_SCHEMA = "view_id long, click_id long, user_id long, view_ts timestamp_ntz, click_ts timestamp_ntz"


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Events as a stream of the Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _remembered(events: DataFrame, side: str, lateness: str) -> DataFrame:
    """A stream's distinct rows, its columns named for ``side``, remembered for ``lateness`` of event time."""
    # Event times carry no zone. As text with one, they become moments whatever the session's zone is.
    moment = F.concat(F.col("ts").cast("string"), F.lit("+00:00")).cast("timestamp")
    named = events.where("user_id is not null and ts is not null").select(
        F.col("event_id").alias(f"{side}_id"),
        F.col("user_id").alias(f"{side}_user"),
        F.col("ts").alias(f"{side}_ts"),
        moment.alias(f"{side}_time"),
    )
    return named.withWatermark(f"{side}_time", lateness).dropDuplicates([f"{side}_id", f"{side}_user", f"{side}_time"])


def clicks_after_views(views: DataFrame, clicks: DataFrame, lateness: str = "31 days 1 second") -> DataFrame:
    """Every click with every view of the same user at most 24 hours before it, once each.

    Either stream may run ahead: rows are kept until the slower one is past what could match them.
    A row may come ``lateness`` after the latest of its stream. Views and clicks meet by user and
    day, so that a very busy user's are spread over tasks.
    """
    views, clicks = _remembered(views, "view", lateness), _remembered(clicks, "click", lateness)
    day = F.col("view_ts").cast("date")
    views = views.withColumn("view_day", F.explode(F.array(day, F.date_add(day, 1))))
    clicks = clicks.withColumn("click_day", F.col("click_ts").cast("date"))
    close = F.expr(
        "view_user = click_user and view_day = click_day "
        "and click_time > view_time and click_time <= view_time + interval 24 hours"
    )
    return views.join(clicks, close).select("view_id", "click_id", F.col("view_user").alias("user_id"), "view_ts", "click_ts")


def start_clicks_after_views(
    views: DataFrame, clicks: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each match to a Parquet table as soon as both of its rows have arrived.

    Progress and waiting rows are in ``checkpoint``; a query started again goes on from there, and its
    file sink neither loses nor repeats a match.
    """
    writer = clicks_after_views(views, clicks).writeStream.format("parquet").option("path", out_path)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_matches(spark: SparkSession, out_path: str) -> DataFrame:
    """All matches written so far."""
    return spark.read.schema(MATCH_SCHEMA).parquet(out_path)
