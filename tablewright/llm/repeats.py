"""Passages of ``THRESHOLD`` bytes or more that occur earlier in the corpus, found and removed.

A suffix array would order all suffixes. Here suffixes are ordered only through their first
``THRESHOLD`` bytes, by radix passes from the most significant digit on; a group that is down
to one suffix is left out of the next pass, and groups that are left at the end are exactly
the repeated windows.

The digits are chosen so that neighbouring suffixes share them. The first is the smallest
hash of ``ANCHOR`` bytes within the window, which some thirty suffixes in a row have in
common, so that one record stands for a run of them. The second is the whole content of the
run: where it is equal, all its windows are. Only runs that agree in the first digit and not
in the second are taken apart into single windows, the last digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm import key_marks
from tablewright.llm.frames import annotate, numbered, stored
from tablewright.llm.text_arrays import flat_bytes, mix, prefix_sums, slices
from tablewright.llm.workers import group_task, task

THRESHOLD = 100
ANCHOR = 69
ANCHORS = THRESHOLD - ANCHOR + 1  # in a window; a power of two
# Small slices keep the arrays of a text's windows in the processor's cache.
SLICE = 1 << 18
HELD = 1 << 20
# A text's place in the order is ``doc``, and among texts that share it ``row``, which no two share.
RECORD = np.dtype(
    [("key", "<u8"), ("content", "<u8"), ("doc", "<i8"), ("row", "<i8"), ("start", "<i8"), ("windows", "<i4"), ("loops", "<i4")]
)
SPANS = "bucket long, row long, first long, last long, marks binary"


class Runs:
    """Runs of windows with the same first digit, in the texts of a slice of rows."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        data, offsets = flat_bytes(rows.column("text"))
        self.sums, self.down = prefix_sums(data)
        least = np.zeros(0, np.uint64)
        loops = np.zeros(2, np.int64)
        if len(data) >= THRESHOLD:
            n = len(data) - ANCHOR + 1
            least = mix((self.sums[ANCHOR:] - self.sums[:n]) * self.down[:n])
            loops = self._loops(least)
            reach = 1
            while reach < ANCHORS:
                least = np.minimum(least[:-reach], least[reach:])
                reach *= 2
        windows = np.maximum(np.diff(offsets) - THRESHOLD + 1, 0)
        begins = np.zeros(len(least) + 1, bool)
        inside = np.zeros(len(least) + 1, np.int8)
        own = np.flatnonzero(windows)
        begins[offsets[own]] = True
        np.add.at(inside, offsets[own], 1)
        np.add.at(inside, offsets[own] + windows[own], -1)
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        begins = begins[:-1]
        begins[1:] |= (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        edges = np.r_[np.flatnonzero(begins), len(least)]
        first, windows = edges[:-1], np.diff(edges)
        kept = inside[first] if len(first) else np.zeros(0, bool)
        self.first, self.windows = first[kept], windows[kept]
        # The smallest of many hashes is a small number: mixed again, keys spread over all buckets.
        self.key = mix(least[self.first])
        # Whether windows of the run may be equal to each other.
        after = np.minimum((self.first + self.windows + ANCHORS - 2) // ANCHORS + 1, len(loops) - 1)
        self.loops = loops[after] > loops[np.minimum(-(-self.first // ANCHORS), after)]
        text = np.searchsorted(offsets, self.first, "right") - 1
        self.doc, self.row = (rows.column(k).to_numpy(zero_copy_only=False).astype(np.int64)[text] for k in ("key", "row"))
        self.start = self.first - offsets[text]

    @staticmethod
    def _loops(anchors: np.ndarray) -> np.ndarray:
        """How many of the places 0, ANCHORS, 2 * ANCHORS ... before each begin a short loop.

        Equal windows in one run are at most ANCHORS bytes apart, so the text repeats itself
        over a stretch that has one of these places in it.
        """
        sample = anchors[::ANCHORS]
        found = np.zeros(len(sample), bool)
        for period in range(1, ANCHORS + 1):
            shifted = anchors[period::ANCHORS]
            found[: len(shifted)] |= sample[: len(shifted)] == shifted
        return np.r_[0, np.cumsum(found)]

    def hashes(self, at: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        return mix((self.sums[at + length] - self.sums[at]) * self.down[at])

    def records(self, chosen: np.ndarray) -> np.ndarray:
        """One record for each chosen run."""
        out = np.zeros(int(chosen.sum()), RECORD)
        for name in ("key", "doc", "row", "start"):
            out[name] = getattr(self, name)[chosen]
        out["windows"], out["loops"] = self.windows[chosen], self.loops[chosen]
        size = self.windows[chosen] + THRESHOLD - 1
        out["content"] = mix(self.hashes(self.first[chosen], size) + size.astype(np.uint64))
        return out

    def taken_apart(self, records: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """One record for each window of the chosen runs."""
        n = records["windows"]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out = np.repeat(records, n)
        out["content"] = self.hashes(np.repeat(self.first[chosen], n) + step, THRESHOLD)
        out["start"] += step
        out["windows"], out["loops"] = 1, 0
        return out


def _later(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records in order of digits and place, and which have an earlier equal."""
    records = records[np.lexsort([records[k] for k in ("start", "row", "doc", "content", "key")])]
    new = np.ones(len(records), bool)
    new[1:] = (records["key"][1:] != records["key"][:-1]) | (records["content"][1:] != records["content"][:-1])
    head = records[np.maximum.accumulate(np.where(new, np.arange(len(records)), 0))]
    return records, (records["row"] != head["row"]) | (records["start"] != head["start"])


def _place(records: np.ndarray, bits: int) -> np.ndarray:
    """A key for one run at its place, in the same bucket as its first digit."""
    own = mix(records["content"] + mix(records["row"].astype(np.uint64) * np.uint64(3) + records["start"].astype(np.uint64)))
    top = np.uint64(64 - bits)
    return (records["key"] >> top << top) | (own >> np.uint64(bits))


def _send(held: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """Records by bucket. Those with an earlier equal among them are settled: they go apart,
    spread over buckets below zero, so that a passage in very many texts fills no bucket."""
    records, later = _later(np.concatenate(held))
    buckets, data = [], []
    for bucket, place in key_marks.by_bucket(records["key"], bits):
        part, done = records[place], later[place]
        for number, chosen in ((bucket, part[~done]), (-1 - bucket, part[done])):
            if len(chosen):
                buckets.append(number)
                data.append(chosen.tobytes())
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array(data, pa.binary())], ["bucket", "keys"])


def _sent(parts: Iterator[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size > HELD:
            yield _send(held, bits)
            held, size = [], 0
    if size:
        yield _send(held, bits)


def _settle(bits: int):
    """For one bucket of records: spans with an earlier equal, and marks of runs to take apart."""

    def settle(rows: pa.Table) -> pa.Table:
        bucket = rows.column("bucket")[0].as_py()
        records = np.concatenate([np.frombuffer(x, RECORD) for x in rows.column("keys").to_pylist()])
        marks = None
        if bucket < 0:
            later = np.ones(len(records), bool)
        else:
            records, later = _later(records)
            heads = records[~later]
            same = heads["key"][1:] == heads["key"][:-1]
            apart = (np.r_[False, same] | np.r_[same, False])[: len(heads)] | (heads["loops"] > 0)
            slots = (_place(heads[apart], bits) << np.uint64(bits)) >> np.uint64(64 - key_marks.MARK_BITS + bits)
            marks = key_marks.set_bits(slots.astype(np.int64), bits)
        gone = records[later]
        gone = gone[np.lexsort((gone["start"], gone["row"]))]
        first, last = gone["start"], gone["start"] + gone["windows"] + THRESHOLD - 1
        new = np.ones(len(gone), bool)
        new[1:] = (gone["row"][1:] != gone["row"][:-1]) | (first[1:] > last[:-1])
        begin = np.flatnonzero(new)
        end = np.r_[begin[1:], len(gone)][: len(begin)] - 1
        extra = 1 if marks is not None else 0
        spans = [gone["row"][begin], first[begin], last[end]]
        return pa.table(
            {
                "bucket": pa.array(np.full(len(begin) + extra, bucket)),
                **{k: pa.array([*v.tolist(), *[None] * extra], pa.int64()) for k, v in zip(("row", "first", "last"), spans, strict=True)},
                "marks": pa.array([None] * len(begin) + [marks] * extra, pa.binary()),
            }
        )

    return settle


def repeated_spans(documents: DataFrame) -> DataFrame:
    """Spans (``row``, ``first``, ``last`` exclusive, in bytes) that windows starting earlier cover.

    ``documents`` has ``text``, ``key``, a whole number that orders the texts, and ``row``, one
    that no two rows share and that orders texts with the same key.
    """
    spark = documents.sparkSession
    bits = key_marks.bucket_bits(spark)

    def first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (Runs(rows) for rows in slices(batches, size=SLICE))
        keys = (np.r_[r.key, r.key[r.loops]] for r in runs)
        return key_marks.pack_keys(((k, None) for k in keys), bits)

    packed = documents.mapInArrow(task(first_digits), key_marks.PACKED)
    shared = spark.sparkContext.broadcast(key_marks.repeated_keys(packed, bits, tagged=False))

    def run_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (Runs(rows) for rows in slices(batches, size=SLICE))
        return _sent((r.records(key_marks.is_marked(shared.value, r.key)) for r in runs), bits)

    whole = stored(documents.mapInArrow(task(run_records), key_marks.PACKED).groupBy("bucket").applyInArrow(group_task(_settle(bits)), SPANS))
    places = spark.sparkContext.broadcast(key_marks.collect_marks(whole.where("marks is not null"), bits))

    def window_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[np.ndarray]:
            for rows in slices(batches, size=SLICE):
                runs = Runs(rows)
                chosen = np.flatnonzero(key_marks.is_marked(shared.value, runs.key))
                mask = np.zeros(len(runs.key), bool)
                mask[chosen] = True
                records = runs.records(mask)
                open_runs = key_marks.is_marked(places.value, _place(records, bits))
                yield runs.taken_apart(records[open_runs], chosen[open_runs])

        return _sent(parts(), bits)

    single = documents.mapInArrow(task(window_records), key_marks.PACKED).groupBy("bucket").applyInArrow(group_task(_settle(bits)), SPANS)
    return whole.union(single).where("row is not null").select("row", "first", "last")


def remove_repeats(documents: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    Removed is each byte of the UTF-8 text that lies in ``THRESHOLD`` bytes which also start
    earlier: in a text with a smaller ``doc_id``, or earlier in the same text. Spans (``first``,
    ``last`` exclusive) are the longest removed stretches. ``kept`` may part a character, so it is
    binary. Null is empty. Rows without an id come first; rows that share an id are texts of their
    own, in the order in which they are read.
    """
    documents = numbered(
        documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("key"), "text"), "row"
    )
    spans = repeated_spans(documents.select("key", "row", "text"))
    spans = spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("removed"))

    def cut(rows: pa.RecordBatch) -> tuple[pa.Array, ...]:
        data, offsets = flat_bytes(rows.column("text"))
        found = rows.column("removed")
        lists, kept = [], []
        for i, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            text = data[begin:end]
            merged: list[dict[str, int]] = []
            if found[i].is_valid:
                values = found[i].values
                first, last = (values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                order = np.argsort(first)
                first, last = first[order], np.maximum.accumulate(last[order])
                new = np.flatnonzero(np.r_[True, first[1:] > last[:-1]])
                merged = [
                    {"first": int(a), "last": int(b)}
                    for a, b in zip(first[new], last[np.r_[new[1:], len(first)] - 1], strict=True)
                ]
                stay = np.ones(len(text), bool)
                for span in merged:
                    stay[span["first"] : span["last"]] = False
                text = text[stay]
            lists.append(merged)
            kept.append(text.tobytes())
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        return pa.array(np.diff(offsets)), pa.array(lists, kind), pa.array(kept, pa.binary())

    joined = documents.join(spans, "row", "left")
    cut_rows, name = annotate(joined, "n_bytes long, spans array<struct<first:long,last:long>>, kept binary", cut)
    return cut_rows.select("doc_id", f"{name}.*")
