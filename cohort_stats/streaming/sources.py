"""Streaming sources: folders of Parquet files read as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    table: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of the Parquet files arriving in ``folder``, oldest files first.

    ``table`` names one table of a folder that holds several: a single file
    or a folder of part files. ``max_files_per_trigger`` bounds the size of a
    micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # Streams refuse the plain path of a single file, but take a pattern that matches it.
    return reader.parquet(f"{folder}/{table[:-1]}[{table[-1]}]" if table else folder)
