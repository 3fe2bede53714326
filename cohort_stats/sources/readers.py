"""Readers for people, facts and the keyed tables.

Every reader applies a declared schema: there is no inference pass, columns
are bound by name, and Catalyst prunes the scan to the columns a query uses
and pushes its filters into the Parquet reader.

Tables live in a folder as ``<folder>/<name>.parquet``; ``table_path``
builds that location so jobs can choose a collection by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohort_stats import schemas

PEOPLE_FORMATS = ("parquet", "json", "csv")


def table_path(folder: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet table read with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_people(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """People ``(passport BIGINT, birth_date STRING)`` from Parquet or JSON lines.

    JSON lines are read with the declared schema, never inferred; a missing
    field reads as null. For people delivered as CSV text use
    :func:`read_people_text` and convert with
    :func:`cohort_stats.operators.people.people_from_text`.
    """
    if fmt == "parquet":
        return read_table(spark, path, schemas.PEOPLE)
    if fmt == "json":
        return spark.read.schema(schemas.PEOPLE).option("mode", "PERMISSIVE").json(path)
    raise ValueError(f"people are read from parquet or json, not {fmt!r}")


def read_people_text(spark: SparkSession, path: str) -> DataFrame:
    """People from a CSV file with a header line; every column stays text.

    White space, empty text and nulls come back as written: the reader does
    not trim, and only an unquoted empty field reads as null.
    """
    return (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("enforceSchema", False)
        .schema(schemas.PEOPLE_TEXT)
        .csv(path)
    )


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """A fact collection with its declared columns."""
    return read_table(spark, path, schemas.FACTS)


def read_fact_changes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.FACT_CHANGES)


def read_text_pairs(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.TEXT_PAIRS)


def read_record_pairs(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.RECORD_PAIRS)


def read_key_lookups(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.KEY_LOOKUPS)


def read_age_bands(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.AGE_BANDS)
