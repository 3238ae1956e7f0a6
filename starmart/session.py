"""Session helpers: where jobs may write intermediate and output tables.

Jobs never pick a machine-local folder on a cluster. Work files go under the
shared folder named by ``spark.checkpoint.dir``; only a local-mode session
without that setting gets a private temporary folder (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """Return the shared folder of ``spark.checkpoint.dir``.

    A folder set with ``SparkContext.setCheckpointDir`` counts as well. If
    neither is set and the session runs in local mode, a private temporary
    folder is created and registered as the checkpoint folder. On a cluster
    a missing setting is an error, because a machine-local folder is not
    visible to every executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="starmart-work-")
        sc.setCheckpointDir(path)
        return path
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession) -> str:
    """The shared work folder of this session (created once per session)."""
    existing = spark.conf.get("spark.starmart.workDir", None)
    if existing:
        return existing
    path = shared_work_dir(spark)
    spark.conf.set("spark.starmart.workDir", path)
    return path


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{work_dir(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"
