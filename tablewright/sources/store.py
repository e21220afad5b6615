"""Object-store settings and path resolution for S3-compatible stores.

Settings are passed as per-read and per-write options (``fs.s3a.*`` keys), which Spark
merges into the Hadoop configuration of that one relation. The session is left alone,
so a single job can read from one store and write to another. Bucket-scoped keys
(``fs.s3a.bucket.<bucket>.*``) let two stores with different endpoints coexist.
"""

from __future__ import annotations

import posixpath
import re
from dataclasses import dataclass, field

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")


@dataclass(frozen=True)
class StoreSettings:
    """Access settings of one S3-compatible store.

    ``access_key`` and ``secret_key`` never appear in ``repr`` or ``str``; Spark also
    redacts option keys containing "secret" or "access.key" from plans and logs. When
    both keys are None, Hadoop's default credential provider chain is used.
    """

    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True
    bucket: str | None = None
    filesystem: str = "org.apache.hadoop.fs.s3a.S3AFileSystem"

    def __str__(self) -> str:
        return repr(self)

    def options(self) -> dict[str, str]:
        """Hadoop options for readers and writers, scoped to ``bucket`` when given."""
        prefix = f"fs.s3a.bucket.{self.bucket}." if self.bucket else "fs.s3a."
        opts = {"fs.s3a.impl": self.filesystem, prefix + "path.style.access": str(self.path_style).lower()}
        if self.endpoint:
            opts[prefix + "endpoint"] = self.endpoint
        if self.access_key is not None:
            opts[prefix + "access.key"] = self.access_key
        if self.secret_key is not None:
            opts[prefix + "secret.key"] = self.secret_key
        return opts


def has_scheme(path: str) -> bool:
    """True for an absolute URI such as ``s3a://bucket/x`` or ``file:/tmp/x``."""
    return bool(_SCHEME.match(path))


def resolve_path(path: str, default_root: str | None = None) -> str:
    """Resolve a bare path against the caller's default store root.

    A path with a scheme is returned unchanged. A bare path is joined to
    ``default_root`` (for example ``s3a://bucket/base``); without a root it is left
    to Spark, which resolves it against ``fs.defaultFS``.
    """
    if has_scheme(path) or default_root is None:
        return path
    root = default_root.rstrip("/")
    return f"{root}/{posixpath.normpath(path).lstrip('/')}"


def bucket_of(path: str) -> str | None:
    """The bucket of an ``s3a://bucket/...`` path, else None."""
    m = re.match(r"^s3a?://([^/]+)", path)
    return m.group(1) if m else None
