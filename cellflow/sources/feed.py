"""The tower feed as a table or as a stream.

A captured feed table has one row per message: ``sequence_number``,
``partition_id``, ``byte_offset``, ``enqueued_time``, ``partition_key`` and
the binary ``body``.  A live bus (Kafka) is mapped onto the same columns so
every downstream transform sees one shape.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.schemas import FEED_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (Parquet) from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, name: str = "cdr_feed") -> DataFrame:
    """The captured feed table as a batch DataFrame."""
    return read_table(spark, data_dir, name)


def _kafka_to_feed(raw: DataFrame) -> DataFrame:
    # Kafka offsets play the role of sequence numbers; the record key is the
    # producer's routing key.
    return raw.select(
        F.col("offset").alias("sequence_number"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("byte_offset"),
        F.col("timestamp").alias("enqueued_time"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("value").alias("body"),
    )


def read_event_stream(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    start_time: datetime | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to the feed and return a streaming frame in the feed layout.

    * ``fmt="parquet"`` (or another file format): ``path`` is a folder of
      captured feed files, or one file, which is watched through its folder with
      a name filter.  New files become new micro-batches.
    * ``fmt="kafka"``: ``options`` are passed to the Kafka source.

    ``start_time`` starts the stream at the first message that arrived at or
    after that instant instead of the beginning: a Kafka ``startingTimestamp``
    or, for files, a filter on ``enqueued_time`` (checked before decoding, so
    skipped messages cost no parsing).  Offsets of a running query are then
    kept in its checkpoint, one checkpoint per named consumer; on a restart pass
    the time that :func:`first_start_time` saved.
    """
    options = dict(options or {})
    if fmt == "kafka":
        if start_time is not None:
            options.setdefault("startingTimestamp", str(_epoch_millis(start_time)))
        elif "startingOffsets" not in options:
            options["startingOffsets"] = "latest"
        raw = spark.readStream.format("kafka").options(**options).load()
        return _kafka_to_feed(raw)

    if path is None:
        raise ValueError("a file-based feed stream needs a path")
    reader = spark.readStream.format(fmt).schema(FEED_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    target = path.rstrip("/")
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(location) and files.getFileStatus(location).isFile():
        # A single file: watch its folder, restricted to that file name.
        folder, name = target.rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        target = folder
    stream = reader.load(target)
    if start_time is not None:
        stream = stream.where(F.col("enqueued_time") >= F.lit(_as_timestamp(start_time)))
    return stream


def first_start_time(spark: SparkSession, checkpoint: str, start_time: datetime | str) -> datetime:
    """The start time of the first run that used ``checkpoint``; saved beside it on that run.

    A consumer that restarts resumes its checkpoint.  Filtering by a later
    start time then would skip the messages that arrived while it was down.
    """
    saved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint.rstrip('/')}-start-time")
    files = saved.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(saved):
        # Renamed into place, so a run that is cut off leaves no half-written time.
        draft = saved.suffix(f".{uuid.uuid4().hex}")
        out = files.create(draft)
        out.writeUTF(_as_timestamp(start_time).isoformat())
        out.close()
        if not files.rename(draft, saved) and not files.exists(saved):
            raise OSError(f"the start time could not be saved as {saved}")
    kept = files.open(saved)
    try:
        return datetime.fromisoformat(kept.readUTF())
    finally:
        kept.close()


def _as_timestamp(value: datetime | str):
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(value.replace("Z", "+00:00"))


def _epoch_millis(value: datetime | str) -> int:
    return int(_as_timestamp(value).timestamp() * 1000)
