"""Session-level settings and the shared work folder.

Operators never change the caller's session.  Jobs that must write (exports,
checkpoints, streaming state, fitted models) place their output under the
shared folder that the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings a job runner should use for these workloads.  Adaptive execution
# re-plans joins and coalesces shuffle partitions at run time and splits skewed
# sort-merge join partitions; the session time zone is pinned so that
# timestamp_ntz columns never shift; streaming state (one running total per
# customer) lives in RocksDB, off the JVM heap; unreferenced checkpoints are
# cleaned up.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    The folder comes from ``spark.checkpoint.dir`` (or one already set with
    ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    that setting gets a fresh folder of its own; a cluster session without it
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="salescope-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


# Version of the layout of job outputs and streaming checkpoints; a new layout
# starts from fresh folders instead of resuming from incompatible ones.
OUTPUT_LAYOUT = "2"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under ``<checkpoint root>/salescope/v<layout>`` for a job's own output."""
    root = f"{checkpoint_root(spark)}/salescope/v{OUTPUT_LAYOUT}"
    return "/".join([root, *[p.strip("/") for p in parts]])


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` URI or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)
