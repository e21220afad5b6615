"""Events of users in order of time: visits, and what came last before an event.

A user may have a large part of all events. Rows are therefore sorted by user and day, and what
a day hands on to later ones is one small row for each, so that no task sorts all of a user's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ("event_id", "user_id", "ts", "event_type")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row for all that agree in id, user, time and type; null equals null."""
    return events.select(*COLUMNS).distinct()


def user_visits(events: DataFrame, pause_seconds: int = 6 * 3600) -> DataFrame:
    """Visits of each user: ``visit_start``, ``visit_end``, ``n_events`` and ``n_purchases``.

    An event more than ``pause_seconds`` after the user's previous one begins a new visit. Events
    without a user or a time are left out.
    """
    rows = distinct_events(events).where("user_id is not null and ts is not null").withColumn("day", F.to_date("ts"))
    in_day = Window.partitionBy("user_id", "day").orderBy("ts")
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    latest = rows.groupBy("user_id", "day").agg(F.max("ts").alias("last"))
    latest = latest.select("user_id", "day", F.max("last").over(earlier_days).alias("day_before"))
    before = F.coalesce(F.lag("ts").over(in_day), "day_before")
    pause = F.make_dt_interval(secs=F.lit(pause_seconds))
    started = rows.join(latest, ["user_id", "day"]).withColumn("before", before)
    started = started.withColumn("start", F.when(F.col("before").isNull() | (F.col("ts") > F.col("before") + pause), F.col("ts")))
    # A visit is named by its start, which for the first events of a day may lie on an earlier one.
    opened = started.groupBy("user_id", "day").agg(F.max("start").alias("opened"))
    opened = opened.select("user_id", "day", F.max("opened").over(earlier_days).alias("open_visit"))
    visit = F.coalesce(F.max("start").over(in_day), "open_visit")
    return (
        started.join(opened, ["user_id", "day"])
        .withColumn("visit_start", visit)
        .groupBy("user_id", "visit_start")
        .agg(
            F.max("ts").alias("visit_end"),
            F.count("*").alias("n_events"),
            F.count_if(F.col("event_type") == "purchase").alias("n_purchases"),
        )
    )


def latest_before(events: DataFrame, wanted: str, earlier: str) -> DataFrame:
    """Every event of type ``wanted`` with the same user's latest one of type ``earlier`` before it.

    Columns: ``event_id, user_id, ts`` and ``found``, the ``ts`` and ``event_id`` of the other,
    null if there is none. It has to come strictly before; of several at one moment, the greatest id
    is taken. An event without a user or a time finds nothing.
    """
    rows = distinct_events(events).where(F.col("event_type").isin(wanted, earlier)).withColumn("day", F.to_date("ts"))
    is_wanted = F.col("event_type") == wanted
    rows = rows.withColumn("own", F.when(~is_wanted, F.struct("ts", "event_id")))
    dated = rows.where("user_id is not null and ts is not null")
    # Rows at the same moment are peers of each other, so the range ends before them.
    moment = F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col("ts"))
    in_day = Window.partitionBy("user_id", "day").orderBy(moment).rangeBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = dated.groupBy("user_id", "day").agg(F.max("own").alias("last"))
    by_day = by_day.select("user_id", "day", F.max("last").over(earlier_days).alias("days_before"))
    found = (
        dated.withColumn("today", F.max("own").over(in_day))
        .where(is_wanted)
        .join(by_day, ["user_id", "day"])
        .select("event_id", "user_id", "ts", F.coalesce("today", "days_before").alias("found"))
    )
    undated = rows.where(is_wanted & (F.col("user_id").isNull() | F.col("ts").isNull()))
    return found.union(undated.select("event_id", "user_id", "ts", F.lit(None).alias("found")))
