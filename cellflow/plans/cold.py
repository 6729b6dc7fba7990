"""The hourly (cold) path: summarise each arrival hour of the feed.

The archive is cut by arrival time, so an hour's summary covers the messages
that *arrived* in it, whatever their event time; no event-time filter is
applied.  One hour is published as ``yyyyMMddHH_consolidated.parquet``;
a backfill computes every hour in one job (the arrival hour is just another
grouping key), and an hour-partitioned table can be maintained by replacing
one hour's partition per run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.decode import decode_cdrs
from cellflow.functions.timeutil import utc_hour_parts
from cellflow.operators.summaries import stamp_hour, subscriber_summary
from cellflow.plans.tables import Tables
from cellflow.schemas import DECODED_COLUMNS, HOUR_COLUMNS, SUMMARY_COLUMNS
from cellflow.session import new_work_dir
from cellflow.sinks.files import list_files, publish_single_file, remove_own_folder, rename_over, replace_hour, staging_folder, write_hour_partitions
from cellflow.sources.capture import hour_label, read_capture_hour, truncate_to_hour

CONSOLIDATED_SUFFIX = "_consolidated.parquet"


def earliest_arrival_hour(feed: DataFrame) -> datetime:
    """The first UTC arrival hour present in the feed (a one-row aggregate).

    Read as epoch seconds, so the answer does not depend on the time zone of
    the Python process that receives it.
    """
    first = feed.agg(F.min(F.unix_seconds("enqueued_time"))).first()[0]
    if first is None:
        raise ValueError("the feed is empty")
    return truncate_to_hour(datetime.fromtimestamp(first, timezone.utc))


def capture_hour_cdrs(feed: DataFrame, instant) -> DataFrame:
    """Decoded CDRs of the messages that arrived in the UTC hour of ``instant``.

    Fails when that hour has no messages.
    """
    rows = read_capture_hour(feed.sparkSession, instant, table=feed)
    return decode_cdrs(rows)


def hourly_summary(feed: DataFrame, subscribers: DataFrame, specials: DataFrame, instant) -> DataFrame:
    """The subscriber summary of one arrival hour, Year/Month/Day/Hour prepended."""
    hour = truncate_to_hour(instant)
    return stamp_hour(subscriber_summary(capture_hour_cdrs(feed, hour), subscribers, specials), hour)


def publish_hourly_summary(
    feed: DataFrame, subscribers: DataFrame, specials: DataFrame, instant, out_root: str
) -> str:
    """Summarise one arrival hour and publish it as ``<out_root>/yyyyMMddHH_consolidated.parquet``.

    A rerun of the hour replaces the file by rename.  Returns the file path.
    """
    spark = feed.sparkSession
    hour = truncate_to_hour(instant)
    label = hour_label(hour)
    summary = hourly_summary(feed, subscribers, specials, hour)
    target = f"{out_root.rstrip('/')}/{label}{CONSOLIDATED_SUFFIX}"
    return publish_single_file(spark, summary, target, staging_folder(out_root, label))


def publish_hourly_summary_from_archive(
    spark: SparkSession,
    capture_root: str,
    namespace: str,
    feed_name: str,
    subscribers: DataFrame,
    specials: DataFrame,
    instant,
    out_root: str,
) -> str:
    """The hourly job over the capture archive: scan only the hour's Avro folder, summarise, publish.

    Fails when the hour's folder is missing or empty.  Returns the published file.
    """
    hour = truncate_to_hour(instant)
    rows = read_capture_hour(spark, hour, root=capture_root, namespace=namespace, feed=feed_name)
    summary = stamp_hour(subscriber_summary(decode_cdrs(rows), subscribers, specials), hour)
    label = hour_label(hour)
    target = f"{out_root.rstrip('/')}/{label}{CONSOLIDATED_SUFFIX}"
    return publish_single_file(spark, summary, target, staging_folder(out_root, label))


def all_hours_summary(feed: DataFrame, subscribers: DataFrame, specials: DataFrame) -> DataFrame:
    """Every arrival hour's subscriber summary in one job; rows are never merged across hours."""
    cdrs = decode_cdrs(feed).select(*utc_hour_parts("enqueued_time"), "*")
    return subscriber_summary(cdrs, subscribers, specials, extra_keys=HOUR_COLUMNS)


def publish_all_hours(feed: DataFrame, subscribers: DataFrame, specials: DataFrame, out_root: str) -> list[str]:
    """Backfill: one ``yyyyMMddHH_consolidated.parquet`` per arrival hour, all hours in parallel.

    The summary is shuffled by hour so each hour lands in one task and is
    written as one file; the files are then renamed into place.  An hour whose
    messages give no summary row gets a file without rows.
    """
    spark = feed.sparkSession
    summary = all_hours_summary(feed, subscribers, specials)
    keyed = summary.select("*", *[F.col(c).alias(f"_{c}") for c in HOUR_COLUMNS])
    staging = staging_folder(out_root, "backfill")
    by_hour = [f"_{c}" for c in HOUR_COLUMNS]
    one_file = {"maxRecordsPerFile": "0"}
    keyed.repartition(*by_hour).write.options(**one_file).mode("errorifexists").partitionBy(*by_hour).parquet(staging)
    published = []
    for part in list_files(spark, f"{staging}/_Year=*/_Month=*/_Day=*/_Hour=*/part-*"):
        fields = dict(seg.split("=", 1) for seg in part.split("/") if seg.startswith("_") and "=" in seg)
        label = f"{int(fields['_Year']):04d}{int(fields['_Month']):02d}{int(fields['_Day']):02d}{int(fields['_Hour']):02d}"
        target = f"{out_root.rstrip('/')}/{label}{CONSOLIDATED_SUFFIX}"
        if target in published:
            raise RuntimeError(f"more than one part file for {target}")
        rename_over(spark, part, target)
        published.append(target)
    remove_own_folder(spark, staging)
    for hour in feed.select(*utc_hour_parts("enqueued_time")).distinct().collect():  # one row per hour
        label = "{:04d}{:02d}{:02d}{:02d}".format(*hour) if None not in hour else None
        target = f"{out_root.rstrip('/')}/{label}{CONSOLIDATED_SUFFIX}"
        if label and target not in published:
            published.append(publish_single_file(spark, summary.limit(0), target, staging_folder(out_root, label)))
    return published


def write_hour_into_table(
    feed: DataFrame, subscribers: DataFrame, specials: DataFrame, instant, table_root: str
) -> None:
    """Replace one arrival hour's partition of an hour-partitioned summary table.

    An hour whose messages give no summary row ends empty.
    """
    hour = truncate_to_hour(instant)
    parts = dict(zip(HOUR_COLUMNS, (hour.year, hour.month, hour.day, hour.hour)))
    replace_hour(hourly_summary(feed, subscribers, specials, hour), table_root, parts)


def write_all_hours_into_table(feed: DataFrame, subscribers: DataFrame, specials: DataFrame, table_root: str) -> None:
    """Replace every arrival hour present in the feed, in one job."""
    write_hour_partitions(all_hours_summary(feed, subscribers, specials), table_root, HOUR_COLUMNS)


def read_hour_table(spark: SparkSession, table_root: str) -> DataFrame:
    """An hour-partitioned summary table with the hour columns in front."""
    return spark.read.parquet(table_root).select(*HOUR_COLUMNS, *SUMMARY_COLUMNS)


def persist_cdrs_by_hour(feed: DataFrame, table_root: str, instant=None) -> None:
    """Write decoded CDRs partitioned by arrival Year/Month/Day/Hour.

    With ``instant`` only that arrival hour is (re)written; other hours stay.
    """
    rows = feed if instant is None else read_capture_hour(feed.sparkSession, instant, table=feed)
    decoded = decode_cdrs(rows).select(*utc_hour_parts("enqueued_time"), *DECODED_COLUMNS)
    write_hour_partitions(decoded, table_root, HOUR_COLUMNS)


# ---- registered jobs (spark, data_dir) --------------------------------------

def capture_hour_cdrs_job(spark: SparkSession, data_dir: str, instant=None) -> DataFrame:
    """One arrival hour of the feed, decoded (default: the earliest arrival hour)."""
    feed = Tables(spark, data_dir).feed()
    return capture_hour_cdrs(feed, instant or earliest_arrival_hour(feed))


def cold_hourly_subscriber_summary(spark: SparkSession, data_dir: str, instant=None) -> DataFrame:
    """Publish one arrival hour's summary file and read it back (default: earliest arrival hour)."""
    t = Tables(spark, data_dir)
    feed = t.feed()
    out_root = new_work_dir(spark, "hourly-summary")
    path = publish_hourly_summary(feed, t.subscribers(), t.specials(), instant or earliest_arrival_hour(feed), out_root)
    return spark.read.parquet(path)


def cold_hourly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one summary file per arrival hour and read them all back."""
    t = Tables(spark, data_dir)
    out_root = new_work_dir(spark, "hourly-backfill")
    publish_all_hours(t.feed(), t.subscribers(), t.specials(), out_root)
    return spark.read.parquet(f"{out_root}/*{CONSOLIDATED_SUFFIX}")


def hourly_summary_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an hour-partitioned summary table: fill every hour, rerun the first, read it back."""
    t = Tables(spark, data_dir)
    feed = t.feed()
    table_root = new_work_dir(spark, "hourly-table")
    write_all_hours_into_table(feed, t.subscribers(), t.specials(), table_root)
    write_hour_into_table(feed, t.subscribers(), t.specials(), earliest_arrival_hour(feed), table_root)
    return read_hour_table(spark, table_root)


def persist_hourly_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist decoded CDRs by arrival hour, rerun the first hour, read the table back."""
    feed = Tables(spark, data_dir).feed()
    table_root = new_work_dir(spark, "hourly-cdrs")
    persist_cdrs_by_hour(feed, table_root)
    persist_cdrs_by_hour(feed, table_root, earliest_arrival_hour(feed))
    return spark.read.parquet(table_root).select(*HOUR_COLUMNS, *DECODED_COLUMNS)
