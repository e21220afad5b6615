"""Rows that belong together, read one after another: no group is ever held as a whole."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from tablewright.llm.workers import task


def together(rows: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """The rows of each ``key`` in one partition, one after another, sorted by ``order``.

    What a projection, a filter or ``mapInArrow`` makes of them is in the same order.
    """
    return rows.repartition(key).sortWithinPartitions(key, *order)


def digest_groups(rows: DataFrame, key: str, parts: list[str]) -> DataFrame:
    """For every run of rows with the same ``key``: the rows, and a digest of each text column.

    ``rows`` come from :func:`together`. For each column of ``parts`` there is ``<part>_sha256``,
    the lowercase hex digest of its texts one after another in UTF-8, and ``<part>_chars``, their
    characters. Null adds nothing. One row's texts are held at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, n, hashes, chars = None, 0, [], []

        def row() -> list:
            return [current, n, *[x for h, c in zip(hashes, chars, strict=True) for x in (h.hexdigest(), c)]]

        for batch in batches:
            done = []
            for own, *texts in zip(*[batch.column(c).to_pylist() for c in (key, *parts)], strict=True):
                if not n or own != current:
                    if n:
                        done.append(row())
                    current, n, hashes, chars = own, 0, [hashlib.sha256() for _ in parts], [0] * len(parts)
                n += 1
                for i, text in enumerate(texts):
                    if text:
                        hashes[i].update(text.encode())
                        chars[i] += len(text)
            if done:
                yield table(done)
        if n:
            yield table([row()])

    digests = [T.StructField(f"{p}{end}", kind) for p in parts for end, kind in (("_sha256", T.StringType()), ("_chars", T.LongType()))]
    schema = T.StructType([rows.schema[key], T.StructField("n_rows", T.LongType()), *digests])
    names = schema.names

    def table(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*done, strict=True))
        kinds = [None, pa.int64(), *[k for _ in parts for k in (pa.string(), pa.int64())]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return rows.select(key, *parts).mapInArrow(task(run), schema)
