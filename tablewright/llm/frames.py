"""DataFrame helpers of the corpus operators: added columns, stored results, key sketches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tablewright.llm.text_arrays import SLICE_BYTES, slices
from tablewright.llm.workers import task
from tablewright.sources.workspace import output_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder of the cluster and read from there.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    path = output_path(df.sparkSession, "corpus", fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a number for each row that no other has, stored so that it stays the same.

    Rows can then be told apart where their ids are missing or repeated.
    """
    return stored(df.withColumn(name, F.monotonically_increasing_id()))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def annotate(
    documents: DataFrame,
    fields: str,
    compute: Callable[[pa.RecordBatch], Iterable[pa.Array]],
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
    uses: Callable | None = None,
) -> tuple[DataFrame, str]:
    """``documents`` with one more struct column, and that column's name.

    ``compute`` gets slices of rows, of about ``slice_bytes`` in the column ``sized_by``, and
    returns one Arrow array for each field. It may keep results of ``uses`` for later tasks. Every
    input column is carried along, so nothing has to be joined back.
    """
    added = T._parse_datatype_string(fields)
    name = free_name(documents, "found")
    arrow = [pa.field(f.name, to_arrow_type(f.dataType)) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, sized_by, slice_bytes):
            made = [a.cast(f.type) for a, f in zip(compute(rows), arrow, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.StructArray.from_arrays(made, fields=arrow)], [*rows.schema.names, name]
            )

    return documents.mapInArrow(task(run, uses), T.StructType([*documents.schema.fields, T.StructField(name, added)])), name


def fold_of(doc_id: str = "doc_id", folds: int = 5):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds`` (0 without an id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))
