"""Jobs over the events of users: visits, and the click that a purchase is credited to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import events
from tablewright.sources.files import read_table


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's visits, ended by six hours without an event, with their purchases."""
    return events.user_visits(read_table(spark, base_dir, "events"))


def purchase_last_click(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every purchase with the same user's latest click before it, however long ago."""
    return events.latest_before(read_table(spark, base_dir, "events"), "purchase", "click").select(
        F.col("event_id").alias("purchase_id"),
        "user_id",
        F.col("ts").alias("purchase_ts"),
        F.col("found.event_id").alias("click_id"),
        F.col("found.ts").alias("click_ts"),
    )
