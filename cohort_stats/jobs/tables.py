"""Where jobs find their input tables.

A job reads named tables from a data folder holding one Parquet table per
name (``<folder>/<name>.parquet``). Fact collections are chosen by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohort_stats.sources import readers


def people(spark: SparkSession, data_dir: str, name: str = "citizens") -> DataFrame:
    return readers.read_people(spark, readers.table_path(data_dir, name))


def people_text(spark: SparkSession, data_dir: str, name: str = "citizens_text") -> DataFrame:
    return readers.read_table(
        spark, readers.table_path(data_dir, name), readers.schemas.PEOPLE_TEXT
    )


def facts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return readers.read_facts(spark, readers.table_path(data_dir, name))


def metric_facts(
    spark: SparkSession, data_dir: str, salary: str = "salary", trips: str = "trips"
) -> dict[str, DataFrame]:
    """The two fact collections of the report, keyed by metric name."""
    return {"salary": facts(spark, data_dir, salary), "trips": facts(spark, data_dir, trips)}


def fact_changes(spark: SparkSession, data_dir: str, name: str = "fact_changes") -> DataFrame:
    return readers.read_fact_changes(spark, readers.table_path(data_dir, name))


def text_pairs(spark: SparkSession, data_dir: str, name: str = "kv_pairs") -> DataFrame:
    return readers.read_text_pairs(spark, readers.table_path(data_dir, name))


def record_pairs(spark: SparkSession, data_dir: str, name: str = "fact_pairs") -> DataFrame:
    return readers.read_record_pairs(spark, readers.table_path(data_dir, name))


def key_lookups(spark: SparkSession, data_dir: str, name: str = "key_lookups") -> DataFrame:
    return readers.read_key_lookups(spark, readers.table_path(data_dir, name))


def age_bands(spark: SparkSession, data_dir: str, name: str = "age_bands") -> DataFrame:
    return readers.read_age_bands(spark, readers.table_path(data_dir, name))
