"""Readers and writers for CSV, text and Parquet datasets.

Every function takes its locations as arguments and optional object-store settings,
which travel as per-relation options (see :mod:`tablewright.sources.store`).
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tablewright.sources.store import StoreSettings

# CSV dialect that round-trips any text: quotes are doubled inside quoted fields,
# records may span lines, and white space around values is kept.
EXPORT_DIALECT = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _store_options(store: StoreSettings | None) -> dict[str, str]:
    return store.options() if store is not None else {}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession,
    path: str,
    infer_types: bool = False,
    store: StoreSettings | None = None,
    widen_to: StructType | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with a header line.

    Without ``infer_types`` every column is a string and an empty or quoted-empty
    field reads as NULL. With it, Spark infers column types from the values in one
    extra pass. ``widen_to`` names a schema whose 64-bit integer columns win over a
    narrower inferred int. Other options (for example :data:`EXPORT_DIALECT`) pass
    through to Spark's CSV reader.
    """
    reader = spark.read.options(header="true", **_store_options(store), **options)
    if infer_types:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    if widen_to is not None:
        wanted = {f.name: f.dataType for f in widen_to.fields}
        df = df.select(
            *[
                F.col(f.name).cast(LongType()).alias(f.name)
                if isinstance(f.dataType, IntegerType) and isinstance(wanted.get(f.name), LongType)
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    return df


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    store: StoreSettings | None = None,
    **options: str,
) -> None:
    """Write a folder of CSV files with a header; NULL becomes an empty field.

    Uses :data:`EXPORT_DIALECT` so that commas, quotes, tabs, line breaks and
    surrounding spaces inside values survive a read with the same dialect.
    """
    opts = {**EXPORT_DIALECT, **options}
    df.write.mode(mode).options(header="true", **_store_options(store), **opts).csv(path)


def read_text_lines(
    spark: SparkSession,
    folder: str,
    store: StoreSettings | None = None,
    with_file: bool = True,
) -> DataFrame:
    """Read every text file under ``folder`` as one row per line.

    Lines end at a line feed only, so a carriage return stays in the value; blank lines
    give '' and there is no extra row after a final line feed. With ``with_file`` the
    row also carries ``file_name``, the file's path relative to ``folder``.
    """
    df = (
        spark.read.options(lineSep="\n", recursiveFileLookup="true", **_store_options(store))
        .text(folder)
    )
    if not with_file:
        return df
    base = _path_part(folder)
    path = F.regexp_replace(F.col("_metadata.file_path"), URI_START, "")
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    inside = path.substr(F.lit(len(base) + 1), F.length(path))
    return df.select(F.when(path.startswith(base), inside).otherwise(path).alias("file_name"), "value")


# Scheme and authority of a URI.
URI_START = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def _path_part(folder: str) -> str:
    """The path of a folder URI without scheme and authority, absolute and with a slash at its end."""
    path = re.sub(URI_START, "", folder) if re.match(URI_START, folder) else os.path.abspath(folder)
    return f"/{path.strip('/')}/".replace("//", "/")


def write_text_lines(
    lines: DataFrame,
    path: str,
    store: StoreSettings | None = None,
    mode: str = "errorifexists",
) -> None:
    """Save a one-column DataFrame of strings as a folder of text files.

    The default mode fails before writing anything when the destination exists.
    """
    lines.write.mode(mode).options(**_store_options(store)).text(path)


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: list[str] | None = None,
    store: StoreSettings | None = None,
) -> None:
    """Write Snappy Parquet parts and a _SUCCESS marker to a new folder.

    Fails when ``path`` exists. To replace a dataset, publish a new version with
    :func:`tablewright.sources.commits.publish` instead.
    """
    writer = df.write.mode(mode).options(**_store_options(store))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(
    spark: SparkSession,
    path: str,
    store: StoreSettings | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a Parquet dataset, optionally with a fixed schema (partition columns included)."""
    reader = spark.read.options(**_store_options(store))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
