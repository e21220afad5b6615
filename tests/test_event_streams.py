"""Matches of two streams equal the same match over whole tables, in any order and after a stop."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tablewright.streaming import events as se

T0 = datetime(2023, 3, 20)


def made_up_events(seed, n=150):
    chance = random.Random(seed)
    rows = [(seed * 1000 + i, chance.randrange(6), T0 + timedelta(hours=chance.randrange(20 * 24))) for i in range(n)]
    rows += [(seed * 1000 + 500, None, T0), (seed * 1000 + 501, 1, None), (None, 2, T0 + timedelta(hours=5 * seed))]
    rows += rows[::10]
    chance.shuffle(rows)
    return rows


def matches(views, clicks):
    return {
        (v[0], c[0], v[1], v[2], c[2])
        for v in views
        for c in clicks
        if None not in (v[1], v[2], c[2]) and v[1] == c[1] and v[2] < c[2] <= v[2] + timedelta(hours=24)
    }


def land(spark, rows, folder, first, files):
    for i in range(files):
        spark.createDataFrame(rows[i::files], se.EVENT_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={first + i}")


@pytest.mark.parametrize("zone", ["UTC", "Europe/Berlin"])
def test_matches_after_a_stop(spark, tmp_path, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", zone)
    views, clicks = made_up_events(1), made_up_events(2)

    def run():
        streams = [se.event_stream(session, f"{tmp_path}/{side}/*") for side in ("views", "clicks")]
        se.start_clicks_after_views(*streams, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()

    # The views run ahead; most clicks come after a stop.
    land(session, views[:120], f"{tmp_path}/views", 0, 2)
    land(session, clicks[:10], f"{tmp_path}/clicks", 0, 1)
    run()
    land(session, views[120:], f"{tmp_path}/views", 2, 1)
    land(session, clicks[10:], f"{tmp_path}/clicks", 1, 2)
    run()
    got = [tuple(r) for r in se.read_matches(session, f"{tmp_path}/out").collect()]
    assert len(got) == len(set(got))
    assert set(got) == matches(views, clicks)
