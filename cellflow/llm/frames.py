"""Small helpers shared by the corpus jobs: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, through Spark's own file systems."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def settled(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps read the files, so a lost executor never has to repeat what
    came before, and rows that several steps use are computed once.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(doc_id: str = "doc_id", folds: int = 5):
    """True for documents held out of training: crc32 of the id as text, modulo ``folds``, is 0.

    A document without an id is held out too, so nothing is learnt from it.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(True))
