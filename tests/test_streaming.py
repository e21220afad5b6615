"""Streaming and incremental jobs: results equal the batch computation, and a stop and
restart neither loses nor repeats rows. Inputs are small rows built here."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timedelta

from tablewright.operators import catalog as cat
from tablewright.operators import words
from tablewright.streaming import files as sfiles
from tablewright.streaming.tables import RunningTable, read_latest_rows
from tests.conftest import rows_multiset

T0 = datetime(2022, 3, 1, 12, 0, 0)


def rating_rows():
    """Rows in rating-time order with late rows (up to 30 days), exact repeats and odd values."""
    rows = []
    for i in range(120):
        t = T0 + timedelta(hours=7 * i)
        rating = ["4", "5", " 5", "4.0", "n/a", None, "NaN", "0", "3", "five"][i % 10]
        book = None if i % 37 == 0 else str(i % 9)
        rows.append((book, f"u{i % 13}", rating, t))
        if i % 11 == 0:
            rows.append((book, f"u{i % 13}", rating, t))  # redelivered copy
        if i % 17 == 0:
            rows.append((str(i % 5), "late", "2", t - timedelta(days=29, hours=23)))
    return rows


def test_running_table_reads_only_recent_batches(spark):
    root = tempfile.mkdtemp(prefix="tw-running-") + "/t"
    table = RunningTable(root, "k string, n long", ["k"], fold_every=3)
    for batch in range(8):
        table.write(spark.createDataFrame([("all", batch), (f"only {batch}", batch)], "k string, n long"), batch)
    latest = read_latest_rows(spark, root, "k string, n long", ["k"])
    assert rows_multiset(latest.collect()) == rows_multiset([("all", 7), *[(f"only {b}", b) for b in range(8)]])
    opened = {path.split("batch_id=")[1].split("/")[0] for path in latest.inputFiles()}
    assert opened == {"5", "6", "7"}


def test_file_word_count_stream_resumes(spark):
    base = tempfile.mkdtemp(prefix="tw-words-")
    landing = f"{base}/landing"
    os.makedirs(landing)
    # Made-up text files for the test.
    texts = {"a.txt": "the cat  sat\n\nthe end \n", "b.txt": "Cat\tdog\n", "c.txt": "\n\n"}
    for name in ["a.txt", "b.txt"]:
        with open(f"{landing}/{name}", "w") as fh:
            fh.write(texts[name])
    sfiles.start_file_word_count(sfiles.text_stream(spark, landing), f"{base}/t", f"{base}/ck").awaitTermination()
    with open(f"{landing}/c.txt", "w") as fh:
        fh.write(texts["c.txt"])
    sfiles.start_file_word_count(sfiles.text_stream(spark, landing), f"{base}/t", f"{base}/ck").awaitTermination()
    got = sfiles.read_word_counts(spark, f"{base}/t")
    lines = [(line,) for t in texts.values() for line in t.split("\n")[:-1]]
    want = words.file_word_count(spark.createDataFrame(lines, "value string"))
    assert rows_multiset(got.collect()) == rows_multiset(want.collect())
