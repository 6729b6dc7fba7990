"""The hourly capture archive of the feed.

The bus captures the feed into one folder per arrival hour,
``<root>/yyyy/MM/dd/HH/<namespace>/<feed>/*/*/*.avro``.  An hour is chosen by
arrival time, not event time, so an hour's files can hold events of earlier
hours.  Reading a missing hour fails rather than returning nothing, so a job
can never replace good output with an empty result.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.timeutil import utc_hour_parts
from cellflow.sinks.files import list_files, remove_own_folder, rename_over, staging_folder

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


class EmptyHourError(RuntimeError):
    """Raised when an archive hour holds no messages."""


def truncate_to_hour(instant: str | datetime) -> datetime:
    """Parse an ISO-8601 instant and truncate it to its UTC hour."""
    if isinstance(instant, str):
        value = datetime.fromisoformat(instant.strip().replace("Z", "+00:00"))
    else:
        value = instant
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def hour_label(hour: datetime) -> str:
    """``yyyyMMddHH`` label of a UTC hour."""
    return hour.strftime("%Y%m%d%H")


def read_capture(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Scan archived messages.  Avro by default (short name, then class name)."""
    if fmt is not None:
        return spark.read.format(fmt).load(path)
    last_error = None
    for candidate in AVRO_FORMATS:
        try:
            return spark.read.format(candidate).load(path)
        except Exception as exc:  # the short name is not registered everywhere
            last_error = exc
            if "PATH_NOT_FOUND" in str(exc):
                raise
    raise last_error


def capture_hour_glob(root: str, hour: datetime, namespace: str, feed: str) -> str:
    """The archive glob of one arrival hour."""
    return (
        f"{root.rstrip('/')}/{hour:%Y}/{hour:%m}/{hour:%d}/{hour:%H}/"
        f"{namespace}/{feed}/*/*/*.avro"
    )


def read_capture_hour(
    spark: SparkSession,
    instant: str | datetime,
    root: str | None = None,
    namespace: str | None = None,
    feed: str | None = None,
    table: DataFrame | None = None,
) -> DataFrame:
    """Messages that arrived in the UTC hour of ``instant``.

    Either scan the hour's folder of an Avro archive (``root``, ``namespace``,
    ``feed``) or, for a feed kept as one table, filter ``table`` on
    ``enqueued_time``; the filter reaches the Parquet scan, which skips row
    groups outside the hour.  Raises :class:`EmptyHourError` when the hour has
    no messages.
    """
    hour = truncate_to_hour(instant)
    if table is not None:
        selected = table.where(
            (F.col("enqueued_time") >= F.lit(hour)) & (F.col("enqueued_time") < F.lit(hour + timedelta(hours=1)))
        )
    else:
        if root is None or namespace is None or feed is None:
            raise ValueError("give either table, or root, namespace and feed")
        selected = read_capture(spark, capture_hour_glob(root, hour, namespace, feed))
    if selected.isEmpty():
        raise EmptyHourError(f"no messages arrived in hour {hour.isoformat()}")
    return selected


def write_capture(feed: DataFrame, root: str, namespace: str, name: str) -> None:
    """Store messages as Avro files in the folders of their UTC arrival hours.

    The archive only grows: each call adds its messages, and storing some
    twice keeps them twice.  Every column keeps its exact value.  Files appear
    in an hour's folder one by one once all hours are written.  A message
    without an arrival time belongs to no hour, so it is an error.
    """
    spark = feed.sparkSession
    staging = staging_folder(root, "capture")
    hour = [part.alias(f"_{i}") for i, part in enumerate(utc_hour_parts("enqueued_time"))]
    arrived = F.when(F.col("enqueued_time").isNull(), F.raise_error(F.lit("a message has no arrival time")).cast("timestamp"))
    rows = feed.withColumn("enqueued_time", F.coalesce("enqueued_time", arrived)).select("*", *hour)
    keys = [f"_{i}" for i in range(len(hour))]
    rows.hint("rebalance", *keys).write.partitionBy(*keys).format(AVRO_FORMATS[-1]).save(staging)
    for i, part in enumerate(list_files(spark, f"{staging}/_0=*/_1=*/_2=*/_3=*/part-*")):
        year, month, day, hour_of_day = (int(step.partition("=")[2]) for step in part.split("/")[-5:-1])
        start = datetime(year, month, day, hour_of_day, tzinfo=timezone.utc)
        folder = capture_hour_glob(root, start, namespace, name).removesuffix("/*/*/*.avro")
        rename_over(spark, part, f"{folder}/{staging.rsplit('-', 1)[-1]}/{i}/messages.avro")
    remove_own_folder(spark, staging)
