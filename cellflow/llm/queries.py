"""The corpus jobs over a data folder: each reads its tables and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm import (
    centroid_clusters, language_id, line_runs, merkle, mixing, near_duplicates, packing, personal_data,
    quality, resampling, secret_scan, vector_links,
)
from cellflow.llm.frames import in_fold, read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one in five documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", in_fold().alias("held_out"))
    model = language_id.train(docs.where("NOT held_out").select(F.col("doc_id").alias("key"), "text", "lang"))
    return language_id.with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4).drop("node")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy of it."""
    return merkle.edited_copies(read_table(spark, data_dir, "documents"))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings by cosine."""
    return vector_links.vector_links(read_table(spark, data_dir, "embeddings"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = read_table(spark, data_dir, "documents")
    return secret_scan.with_secrets(docs, secret_scan.train(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; one in five documents is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", in_fold().alias("held_out"))
    model = quality.train(docs.where("NOT held_out").select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    scored = quality.with_quality(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that disclose it."""
    return personal_data.personal_data(read_table(spark, data_dir, "documents")).drop("key")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, by k-means over whole numbers."""
    return centroid_clusters.clustered(read_table(spark, data_dir, "embeddings"))


def target_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely every document resembles the benchmark texts, and which ones a weighted draw takes."""
    return resampling.resampled(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because others share them, and a digest of what it keeps."""
    kept = line_runs.without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
