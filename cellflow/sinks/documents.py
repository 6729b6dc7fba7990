"""A keyed document collection kept as append-only Parquet batches.

Each micro-batch is written to its own folder, named by the job's checkpoint
and the batch id, and replaces that folder if the batch is replayed.  A job
with another checkpoint never touches it.  Reading the collection keeps, per
document key, the version written last, so replays and reruns update
documents instead of duplicating them (merge-on-read).  :func:`compact` rewrites the collection as one version per
key when the batch folders pile up.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

JOB_COLUMN, BATCH_COLUMN = "_job", "_batch"


def batch_folder(root: str, checkpoint: str, batch_id: int) -> str:
    """Where the job that keeps ``checkpoint`` writes one micro-batch under ``root``."""
    job = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/{JOB_COLUMN}=job-{job}/{BATCH_COLUMN}={batch_id}"


def write_batch(docs: DataFrame, collection: str, checkpoint: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) the documents of one micro-batch."""
    docs.write.mode("overwrite").parquet(batch_folder(collection, checkpoint, batch_id))


def read_collection(spark: SparkSession, collection: str, keys: list[str]) -> DataFrame:
    """Current documents: the newest version of each key."""
    raw = spark.read.parquet(collection)
    written = F.col("_metadata.file_modification_time")
    newest = Window.partitionBy(*keys).orderBy(written.desc(), F.col(BATCH_COLUMN).desc())
    columns = [c for c in raw.columns if c not in (JOB_COLUMN, BATCH_COLUMN)]
    return raw.select(*columns, F.row_number().over(newest).alias("_v")).where(F.col("_v") == 1).select(*columns)


def compact(spark: SparkSession, collection: str, keys: list[str], target: str) -> None:
    """Write the current documents of ``collection`` to ``target`` as one version per key."""
    read_collection(spark, collection, keys).write.mode("errorifexists").parquet(target)
