"""Readers, writers, store settings and the word-count sinks, on files written here."""

from __future__ import annotations

import contextlib
import io
import json
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tablewright.operators import words
from tablewright.plans import text_files
from tablewright.sources import (
    EXPORT_DIALECT,
    StoreSettings,
    publish,
    read_published,
    read_csv,
    read_table,
    read_text_lines,
    resolve_path,
    write_csv,
    write_parquet,
    write_text_lines,
)
from tablewright.sources import commits
from tests.conftest import rows_multiset


def test_csv_reader_defaults(spark, tmp_path):
    path = tmp_path / "b.csv"
    # Made-up export with empty, quoted-empty, short and long rows.
    path.write_text('a,b,c\n1,,""\n2,x\n3,y,z,extra\n')
    rows = read_csv(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("1", None, None), ("2", "x", None), ("3", "y", "z")]
    assert read_csv(spark, str(path)).schema.simpleString() == "struct<a:string,b:string,c:string>"


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up values with commas, quotes, line breaks, tabs and padding.
    values = [("a,b", ' "q" ', "line\nbreak", "\ttab", None), ("", "x", "y", "  ", "é ’")]
    df = spark.createDataFrame(values, "c1 string, c2 string, c3 string, c4 string, c5 string")
    write_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), **EXPORT_DIALECT)
    want = [tuple(None if v == "" else v for v in row) for row in values]
    assert rows_multiset(back.collect()) == rows_multiset(want)


def test_csv_typed_load_widens_to_source_types(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, "a"), (3, None, "b")], "song_id bigint, rank int, name string")
    write_csv(df, str(tmp_path / "t"))
    back = read_csv(spark, str(tmp_path / "t"), infer_types=True, widen_to=df.schema, **EXPORT_DIALECT)
    assert back.schema.simpleString() == "struct<song_id:bigint,rank:int,name:string>"
    assert rows_multiset(back.collect()) == rows_multiset(df.collect())


def test_text_lines_reader(spark, tmp_path):
    folder = tmp_path / "landing"
    (folder / "sub").mkdir(parents=True)
    # Made-up text files: blank lines, trailing spaces, a carriage return, no-break space.
    (folder / "sub" / "a.txt").write_bytes("one  \n\ntwo\r\n".encode())
    (folder / "b.txt").write_bytes("x\u00a0y\n".encode())
    rows = read_text_lines(spark, str(folder)).collect()
    assert rows_multiset(rows) == rows_multiset(
        [("sub/a.txt", "one  "), ("sub/a.txt", ""), ("sub/a.txt", "two\r"), ("b.txt", "x\u00a0y")]
    )


def test_text_sink_refuses_existing_destination(spark, tmp_path):
    lines = spark.createDataFrame([("a",)], "line string")
    write_text_lines(lines, str(tmp_path / "o"))
    with pytest.raises(AnalysisException):
        write_text_lines(lines, str(tmp_path / "o"))


def test_parquet_sink_refuses_existing_destination(spark, tmp_path):
    write_parquet(spark.range(5), str(tmp_path / "p"))
    assert os.path.exists(tmp_path / "p" / "_SUCCESS")
    with pytest.raises(AnalysisException):
        write_parquet(spark.range(3), str(tmp_path / "p"))


def test_publishing_replaces_without_deleting(spark, tmp_path):
    dst = str(tmp_path / "d")
    first = publish(spark.range(5), dst)
    second = publish(spark.range(3), dst)
    assert read_published(spark, dst).count() == 3
    assert os.path.exists(os.path.join(first, "_SUCCESS")) and os.path.exists(os.path.join(second, "_SUCCESS"))
    assert spark.read.parquet(first).count() == 5


def test_committed_batches_are_written_once(spark, tmp_path):
    from tablewright.streaming.tables import read_batches, write_batch

    root = str(tmp_path / "log")
    assert write_batch(spark.createDataFrame([(1,)], "x long"), root, 0)
    assert not write_batch(spark.createDataFrame([(2,)], "x long"), root, 0)
    assert write_batch(spark.createDataFrame([(3,)], "x long"), root, 1)
    assert sorted(tuple(r) for r in read_batches(spark, root, "x long").collect()) == [(1, 0), (3, 1)]


def test_store_settings_hide_credentials():
    # Made-up credentials for the test.
    s = StoreSettings(endpoint="https://s3.example.test", access_key="AKIAEXAMPLE", secret_key="s3cr3t", bucket="b")
    assert "s3cr3t" not in repr(s) and "AKIAEXAMPLE" not in str(s)
    opts = s.options()
    assert opts["fs.s3a.bucket.b.endpoint"] == "https://s3.example.test"
    assert opts["fs.s3a.bucket.b.path.style.access"] == "true"
    assert opts["fs.s3a.bucket.b.secret.key"] == "s3cr3t"


def test_resolve_path():
    assert resolve_path("s3a://x/y", "s3a://root") == "s3a://x/y"
    assert resolve_path("file:/tmp/x", "s3a://root") == "file:/tmp/x"
    assert resolve_path("a/b", "s3a://root/base/") == "s3a://root/base/a/b"
    assert resolve_path("/a/b", "s3a://root") == "s3a://root/a/b"
    assert resolve_path("a", None) == "a"


def test_word_count_job_between_stores(spark, tmp_path):
    src_root, dst_root = tmp_path / "store_a", tmp_path / "store_b"
    (src_root / "texts").mkdir(parents=True)
    # Made-up speech lines for the test.
    (src_root / "texts" / "s.txt").write_text("it's a  test \n\nsay \"hi\"\ttab\n")
    out = text_files.run_word_count_to_store(spark, "texts", "counts", default_root=f"file://{src_root}",
                                             dst_store=None)
    got = {r["word"]: (r["count"], r["line"], r["report"]) for r in out.collect()}
    assert got[""][0] == 3 and got[""][1] == "('', 3)" and got[""][2] == ": 3"
    assert got["it's"][1] == "(\"it's\", 1)"
    saved = spark.read.text(f"file://{src_root}/counts").collect()
    assert sorted(r[0] for r in saved) == sorted(v[1] for v in got.values())
    trimmed = text_files.run_word_count_to_store(spark, f"file://{src_root}/texts", f"file://{dst_root}/c2",
                                                 trimmed=True)
    tgot = {r["word"]: r["line"] for r in trimmed.collect()}
    assert tgot[""] == "(,2)"


def test_quoted_lines_equal_python_repr(spark, sf001):
    counts = words.quoted_word_count(read_table(spark, sf001, "text_lines")).collect()
    assert all(r["line"] == repr((r["word"], r["count"])) for r in counts)


def test_file_word_count_law(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    total = words.file_word_count(lines).agg(F.sum("count")).first()[0]
    spaces = lines.agg(F.sum(F.length("value") - F.length(F.regexp_replace("value", " ", "")))).first()[0]
    assert total == lines.count() + spaces
    per_file = words.word_count_per_file(lines).groupBy("word").agg(F.sum("count").alias("count"))
    assert rows_multiset(per_file.collect()) == rows_multiset(words.file_word_count(lines).collect())


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_plus_in_file_names(spark, tmp_path):
    (tmp_path / "c++ notes.txt").write_text("a line\n")
    assert [tuple(r) for r in read_text_lines(spark, str(tmp_path)).collect()] == [("c++ notes.txt", "a line")]


def test_file_names_under_a_repeated_folder_name(spark, tmp_path):
    folder = tmp_path / "logs" / "logs"
    (folder / "logs").mkdir(parents=True)
    (folder / "logs" / "a.txt").write_text("x\n")
    for given in (str(folder), f"file://{folder}/"):
        assert [r["file_name"] for r in read_text_lines(spark, given).collect()] == ["logs/a.txt"]


def test_saved_word_counts_refuse_an_existing_folder(spark, tmp_path):
    counts = words.trimmed_word_count(spark.createDataFrame([("a b a ",)], "value string"))
    text_files.save_word_counts(counts, str(tmp_path / "out"))
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "out")).collect()) == ["(a,2)", "(b,1)"]
    with pytest.raises(AnalysisException):
        text_files.save_word_counts(counts, str(tmp_path / "out"))


def test_word_index_prunes_by_word(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "a  B\ta"), ("f", 2, "b,"), ("g", 1, "b")], "file_name string, line_no int, value string")
    index = words.word_index(lines)
    assert rows_multiset(index.collect()) == rows_multiset(
        [("a", "f", [1], 2), ("b", "f", [1], 1), ("b,", "f", [2], 1), ("b", "g", [1], 1)]
    )
    text_files.save_word_index(lines, str(tmp_path / "index"))
    found = read_published(spark, str(tmp_path / "index")).where("word = 'b'")
    assert {(r["file_name"], *r["line_nos"]) for r in found.collect()} == {("f", 1), ("g", 1)}
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,b)]" in plan_text(found)


def test_a_long_commit_log_is_read_from_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "CHECKPOINT_EVERY", 5)
    root = str(tmp_path / "log")
    assert commits.commit_log(spark, root) == []
    log = tmp_path / "log" / "_commits"
    # Entries as writers leave them, one of which committed its key a second time.
    for number in range(23):
        key, attempt = number % 22, f"{number:020d}-made"
        entry = log / f"{key}-{attempt}"
        entry.mkdir(parents=True)
        (entry / "part-0.json").write_text(json.dumps({"key": key, "attempt": attempt, "batch": number}))
        if number % 4 == 0:
            commits.checkpoint_log(spark, root)
    folded, newer = commits._log_entries(spark, root, None)
    assert len(folded) + len(newer) == 23 and len(newer) < 2 * 5
    found = {entry["key"]: entry["batch"] for entry in commits.commit_log(spark, root)}
    assert found == {**{key: key for key in range(22)}, 0: 22}
    # A late entry with an older attempt than the checkpoint's is found as well.
    late = log / "99-00000000000000000001-late"
    late.mkdir()
    (late / "part-0.json").write_text(json.dumps({"key": 99, "attempt": "00000000000000000001-late", "batch": None}))
    assert commits.committed(spark, root)[99] == "00000000000000000001-late"


def test_compaction_depends_on_the_data_alone(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "if(id % 7 = 0, null, sha2(cast(id as string), 256)) as value")
    rows.repartition(40).write.parquet(f"{tmp_path}/many")
    rows.repartition(3).write.parquet(f"{tmp_path}/few")
    few = text_files.compact_dataset(spark, f"{tmp_path}/many", f"{tmp_path}/a", file_bytes=200_000)
    again = text_files.compact_dataset(spark, f"{tmp_path}/few", f"{tmp_path}/b", file_bytes=200_000)
    assert rows_multiset(few.collect()) == rows_multiset(rows.collect()) == rows_multiset(again.collect())
    sizes = [os.path.getsize(path.removeprefix("file://")) for path in few.inputFiles()]
    assert len(sizes) == len(again.inputFiles()) > 3
    assert all(100_000 < size < 400_000 for size in sizes)
    one = text_files.compact_dataset(spark, f"{tmp_path}/many", f"{tmp_path}/a")
    assert len(one.inputFiles()) == 1 and one.count() == 20_000


def test_compaction_of_no_rows(spark, tmp_path):
    spark.range(0).write.parquet(f"{tmp_path}/none")
    assert text_files.compact_dataset(spark, f"{tmp_path}/none", f"{tmp_path}/out").collect() == []
