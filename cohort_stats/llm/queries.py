"""Jobs that apply the operators to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_stats.llm import (
    chat_format,
    decontamination,
    language_id,
    line_dedup,
    near_duplicates,
    repeated_passages,
    sentencepiece_codec,
    shingle_join,
    token_files,
    toxicity,
    whitening,
)
from cohort_stats.session import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds of labelled documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held = language_id.held_out(F.col("doc_id"), 4, 2)
    models = language_id.learn_languages(docs.where(~held))
    found = language_id.identify_languages(docs, models, keep=["doc_id"])
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "lang_rejected")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document consists of passages of benchmark items, and of which."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        decontamination.n_hit().alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, over shingles of four words."""
    docs = table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, words=4).withColumnRenamed("id", "doc_id")


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes the corpus as token ids, reads the files back and returns a digest of every document's ids."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer, path, end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = sentencepiece_codec.encode_pieces(table(spark, data_dir, "documents"), model, keep=["doc_id"])
    return found.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "round_trip")


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training text from the view of each participant."""
    return chat_format.participant_views(table(spark, data_dir, "conversations")).withColumnRenamed("dialogue_id", "conv_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four of five folds of the labelled documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    held = language_id.held_out(F.col("doc_id"), 5, 0)
    model = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels").where(~held))
    found = toxicity.score_toxicity(docs, model).withColumnRenamed("key", "doc_id")
    return found.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = repeated_passages.without_repeated_passages(docs, keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the four strongest components, scaled to variance one."""
    rows = whitening.counted(table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return whitening.whiten(rows, whitening.fit_whitening(rows), keep=["vec_id"])


def joined_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document among those whose sets of shingles overlap by 85 percent or more."""
    return shingle_join.joined_documents(table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
