"""Sources and sinks: Parquet tables, CSV exports, text folders, object stores."""

from tablewright.sources.files import (
    EXPORT_DIALECT,
    read_csv,
    read_parquet,
    read_table,
    read_text_lines,
    write_csv,
    write_parquet,
    write_text_lines,
)
from tablewright.sources.commits import commit_write, committed, publish, read_committed, read_published
from tablewright.sources.store import StoreSettings, bucket_of, has_scheme, resolve_path
from tablewright.sources.workspace import checkpoint_shared, output_path, work_root

__all__ = [
    "EXPORT_DIALECT",
    "StoreSettings",
    "bucket_of",
    "checkpoint_shared",
    "commit_write",
    "committed",
    "has_scheme",
    "output_path",
    "publish",
    "read_csv",
    "read_committed",
    "read_parquet",
    "read_published",
    "read_table",
    "read_text_lines",
    "resolve_path",
    "work_root",
    "write_csv",
    "write_parquet",
    "write_text_lines",
]
