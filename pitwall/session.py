"""Where jobs keep the tables they write.

Stored tables, staging copies and stream checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``. Only when a session has
none (a laptop or a test) is a fresh local folder set as the checkpoint
directory, so the same code runs unchanged on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a fresh local folder if unset.

    A local folder is only taken for a local-mode session; a cluster session
    without ``spark.checkpoint.dir`` is an error, since executors on other
    machines could not see a folder on the driver's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="pitwall-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A folder nobody else uses, under the shared root, for one job run."""
    return f"{shared_root(spark)}/pitwall/{purpose}-{uuid.uuid4().hex[:12]}"
