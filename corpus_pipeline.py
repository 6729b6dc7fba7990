"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept.  All but the
last return the columns of ``documents``; the last returns the place of every
document's tokens in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm import language_id, mixing, near_duplicates, packing, personal_data
from cellflow.llm.frames import read_table, settled

#: A text whose most likely language has less than this calibrated probability is in none of them.
MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages; texts without letters go.

    Repeated rows stay or go together, and no column is changed.
    If no document has a language to learn from, none can be judged and all stay.
    """
    model = language_id.train(docs.select(F.col("doc_id").alias("key"), "text", "lang"))
    if not model.languages:
        return docs
    found = language_id.language(F.col("text"), model)
    return docs.where((found["lang_pred"] != language_id.UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SCORE))


def one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data, and terms that disclose it, masked; repeated rows stay repeated."""
    return personal_data.masked(docs)


def weighted_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents mixed to the sources' target weights; a row per document and pass."""
    return mixing.mixed(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, packed; repeated rows as often as they occur."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_per_group),
    ("personal_data", without_personal_data),
    ("mix", weighted_mix),
    ("pack", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next one reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = settled(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
