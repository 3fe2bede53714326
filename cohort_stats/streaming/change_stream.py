"""Fact stores kept current from a change log that arrives as a stream.

After every micro-batch the stores on disk hold the latest change of each key
seen so far: the batch rewrites the parts of the store that its keys lie in
(see :mod:`cohort_stats.sources.parted_store`). The highest sequence number
decides, so late and repeated deliveries change nothing, and neither does a
batch that runs again after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cohort_stats.operators.changes import KEY, RECORD
from cohort_stats.schemas import FACT_CHANGES
from cohort_stats.sources.parted_store import PartedStore


def fact_store(spark: SparkSession, path: str) -> PartedStore:
    """The store at ``path`` of all fact collections, ``metric`` naming the collection."""
    return PartedStore(spark, path, T.StructType([FACT_CHANGES[c] for c in [*KEY, *RECORD]]), KEY)


def start_change_stream(
    changes: DataFrame,
    store: PartedStore,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start applying streamed changes to a store that has been filled."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.upsert(batch)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_path)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def compact(stores: DataFrame, path: str) -> DataFrame:
    """Write the stores out as new base collections and read them back."""
    stores.write.mode("errorifexists").partitionBy("metric").parquet(path)
    spark = stores.sparkSession
    return spark.read.parquet(path).select(*KEY, *RECORD).withColumn(
        "id", F.col("id").cast("long")
    )
