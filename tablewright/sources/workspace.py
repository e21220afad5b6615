"""Shared folders for job outputs and lineage cuts.

Jobs that must leave a table behind (reports, quarantine tables, copies) write under
the folder the cluster names in ``spark.checkpoint.dir``, which is shared by every
executor. A machine-local temporary folder is used only for a local-mode session that
names none, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions if unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tablewright-")
        sc.setCheckpointDir(root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for one job's output under the shared root, scoped to this application.

    With ``fresh`` a unique leaf is added, for sinks that refuse an existing path.
    """
    leaf = [uuid.uuid4().hex] if fresh else []
    return "/".join([work_root(spark), "tablewright", spark.sparkContext.applicationId, *parts, *leaf])


def checkpoint_shared(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read several times (model fitting, a write followed by a
    report): later reads come from the shared copy instead of recomputing the plan,
    and a lost executor recovers from that copy rather than from the whole lineage.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
