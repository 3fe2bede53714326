"""Intermediate results in the cluster's shared folder."""

from __future__ import annotations

import atexit
import gc

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cohort_stats.session import fresh_path

#: Folders of the tables that :func:`written` has made in this run.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _remove(spark: SparkSession, path: str) -> None:
    try:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    except Exception:  # the JVM may have ended first
        return


def written(frame: DataFrame) -> DataFrame:
    """The same rows, computed once and read from a table of their own.

    The table survives the loss of executors and goes when the program ends.
    Shuffle files of finished steps stay on the executors until the driver's
    JVM collects its garbage, so that is asked for here: afterwards, and once
    more before the next step, as events of the last one may still hold plans.
    """
    spark = frame.sparkSession
    spark._jvm.System.gc()
    path = fresh_path(spark, "intermediate")
    frame.write.parquet(path)
    atexit.register(_remove, spark, path)
    gc.collect()
    spark._jvm.System.gc()
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Deletes tables of :func:`written` that no later step reads."""
    for table in tables:
        _remove(table.sparkSession, _folders.pop(table))
