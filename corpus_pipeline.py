"""Prepares a table of documents for training a language model, stage by stage.

Each stage of ``STAGES`` takes the documents that the one before has kept and
returns them with its own decisions applied. ``run`` applies all stages and
writes each result as Parquet under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_stats.llm import decontamination, language_id, line_dedup, near_duplicates, sentencepiece_codec
from cohort_stats.session import fresh_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no known language: without letters, or strange to every learned language."""
    models = language_id.learn_languages(docs)
    found = language_id.identify_languages(docs, models)
    return found.where("NOT lang_rejected").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that nearly repeat an earlier line. A document of which no word is left goes."""
    found = line_dedup.without_repeated_lines(docs)
    found = found.where((F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return found.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("NOT kept").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more are passages of benchmark items."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.find_benchmark_passages(docs, items).where(~decontamination.is_contaminated()).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the ids of every text and checks that they decode to it."""
    return sentencepiece_codec.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language_identification", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder and returns the last result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = fresh_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        done = stage(spark, docs, sf_dir)
        done.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(done.schema).parquet(f"{folder}/{name}")
    return docs
