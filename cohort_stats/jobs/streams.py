"""Streaming jobs over the fact tables of a data folder.

Both jobs read their input folder as a stream of Parquet files, run until
everything available is consumed (``availableNow``), and return the state
they published. Checkpoints and outputs go to a new folder under the shared
checkpoint folder unless ``work_path`` names one; pointing a later run at
the same ``work_path`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_stats.functions.bands import COMPAT
from cohort_stats.functions.dates import LENIENT
from cohort_stats.jobs import tables
from cohort_stats.operators.facts import tag_metrics
from cohort_stats.schemas import FACT_CHANGES, FACTS
from cohort_stats.session import fresh_path, resolve_year
from cohort_stats.streaming import change_stream, report_stream
from cohort_stats.streaming.sources import parquet_stream


def age_band_report_stream(
    spark: SparkSession,
    data_dir: str,
    as_of_year: int | None = None,
    work_path: str | None = None,
    max_files_per_trigger: int | None = None,
    method: str = "recompute",
) -> DataFrame:
    """The report kept current while salary and trips facts stream in.

    ``method`` chooses between a recompute from all per-person totals after
    each batch, within the JVM (``recompute``), and per-batch work in
    proportion to the people a batch touches (``incremental``).
    """
    work = work_path or fresh_path(spark, "report-stream")
    streams = {
        metric: parquet_stream(spark, data_dir, FACTS, f"{metric}.parquet", max_files_per_trigger)
        for metric in ("salary", "trips")
    }
    query = report_stream.start_report_stream(
        tables.people(spark, data_dir),
        streams,
        resolve_year(as_of_year),
        output_path=f"{work}/out",
        checkpoint_path=f"{work}/checkpoint",
        bands=COMPAT,
        policy=LENIENT,
        method=method,
    )
    query.awaitTermination()
    return report_stream.latest_report(spark, f"{work}/out")


def fact_change_stream_upsert(
    spark: SparkSession,
    data_dir: str,
    work_path: str | None = None,
    max_files_per_trigger: int | None = None,
    parts: int | None = None,
) -> DataFrame:
    """The fact stores after the streamed change log has been applied.

    The stores lie in ``<work_path>/stores`` and are current after every
    micro-batch. ``parts`` is the number of parts they are split into when
    they are first filled; by default it follows from the number of facts.
    """
    work = work_path or fresh_path(spark, "change-stream")
    store = change_stream.fact_store(spark, f"{work}/stores")
    if store.version() is None:
        store.fill(tag_metrics(tables.metric_facts(spark, data_dir)), parts)
    changes = parquet_stream(
        spark, data_dir, FACT_CHANGES, "fact_changes.parquet", max_files_per_trigger
    )
    query = change_stream.start_change_stream(changes, store, f"{work}/checkpoint")
    query.awaitTermination()
    return store.read()


def fact_store_compaction(
    spark: SparkSession, data_dir: str, work_path: str | None = None
) -> DataFrame:
    """Fold the streamed change log into a new base of the fact stores.

    Runs the change stream, then writes the stores as they stand as new base
    collections, partitioned by metric, and reads them back. Unlike the
    stores, these hold one version only.
    """
    work = work_path or fresh_path(spark, "change-compaction")
    merged = fact_change_stream_upsert(spark, data_dir, work_path=work)
    return change_stream.compact(merged, f"{work}/compacted")
