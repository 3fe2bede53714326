"""Where jobs put what they write.

Stores, stream checkpoints and job outputs live under the shared folder the
cluster names in ``spark.checkpoint.dir``. On a local master without that
setting a private temporary folder is used instead; on a cluster the setting
is required, because a machine-local folder would not survive the loss of
the executor that wrote it.
"""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on local masters if missing."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        return configured.rstrip("/")
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a folder shared by the cluster"
            )
        configured = tempfile.mkdtemp(prefix="cohort-stats-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def written(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, computed once, written under the shared root and read back.

    The table outlives lost executors, and Spark knows its exact size.
    """
    path = fresh_path(frame.sparkSession, label)
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def current_year() -> int:
    """The clock's year, the default as-of year of the reports."""
    return datetime.date.today().year


def resolve_year(as_of_year: int | None) -> int:
    return current_year() if as_of_year is None else int(as_of_year)
