"""Jobs that keep cleaned records, bills and usage facts as tables.

Each writes its tables to a fresh folder under the session's
``spark.checkpoint.dir`` and returns the main one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.timeutil import utc_hour_start
from cellflow.operators import billing, conform, summaries, warehouse
from cellflow.plans.cold import all_hours_summary, earliest_arrival_hour, hourly_summary, publish_hourly_summary_from_archive
from cellflow.plans.tables import Tables
from cellflow.schemas import HOUR_COLUMNS, SUMMARY_COLUMNS
from cellflow.session import new_work_dir
from cellflow.sinks.files import replace_hour, write_hour_partitions
from cellflow.sources.capture import truncate_to_hour, write_capture
from cellflow.sources.dimensions import read_dimension, write_json_list


def conformed_cdrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message once, with numbers, tower codes, billing types and websites in one spelling."""
    return conform.conform_cdrs(conform.once_per_body(Tables(spark, data_dir).feed()))


def subscriber_billing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bill per listed subscriber; records that nobody can be billed for are set aside with a reason."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "billing-run")
    conformed_cdrs(spark, data_dir).write.parquet(f"{work}/cdrs")
    cdrs = spark.read.parquet(f"{work}/cdrs")
    billing.unbillable_cdrs(cdrs, t.subscribers()).write.parquet(f"{work}/set-aside")
    billing.subscriber_bills(cdrs, t.subscribers(), t.specials()).write.parquet(f"{work}/bills")
    return spark.read.parquet(f"{work}/bills")


def load_usage_hour(feed: DataFrame, subscribers: DataFrame, specials: DataFrame, versions: DataFrame, instant, table: str) -> None:
    """Load one arrival hour into the fact table again; other hours stay as they are."""
    hour = truncate_to_hour(instant)
    facts = warehouse.with_plan_in_force(hourly_summary(feed, subscribers, specials, hour), versions)
    replace_hour(facts, table, dict(zip(HOUR_COLUMNS, (hour.year, hour.month, hour.day, hour.hour))))


def warehouse_usage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly usage facts with the subscriber's plan in force: all hours loaded, then the first one again."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "usage-warehouse")
    warehouse.subscriber_versions(t.subscribers()).write.parquet(f"{work}/subscriber-versions")
    versions = spark.read.parquet(f"{work}/subscriber-versions")
    facts = all_hours_summary(t.feed(), t.subscribers(), t.specials())
    write_hour_partitions(warehouse.with_plan_in_force(facts, versions), f"{work}/usage", HOUR_COLUMNS)
    load_usage_hour(t.feed(), t.subscribers(), t.specials(), versions, earliest_arrival_hour(t.feed()), f"{work}/usage")
    return spark.read.parquet(f"{work}/usage").select(*HOUR_COLUMNS, *SUMMARY_COLUMNS, "PlanSince", "Plan", "Segment")


def busiest_arrival_hour(feed: DataFrame) -> datetime:
    """The UTC hour in which most messages arrived, the earliest of several."""
    hours = feed.groupBy(F.unix_seconds(utc_hour_start("enqueued_time")).alias("start")).count()
    first = hours.orderBy(F.desc("count"), "start").first()
    if first is None:
        raise ValueError("the feed is empty")
    return truncate_to_hour(datetime.fromtimestamp(first["start"]).astimezone())


def hourly_summary_from_archive(spark: SparkSession, data_dir: str, instant=None) -> DataFrame:
    """The summary of one arrival hour from the archive as stored (default: the busiest hour).

    The feed is archived as Avro by arrival hour and the reference lists as
    multi-line JSON; the hourly job then reads the hour's folder and the lists.
    An hour without a folder is an error.
    """
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "archive")
    write_capture(t.feed(), f"{work}/capture", "telecom", "cdrs")
    lists = {}
    for name, rows in (("subscribers", t.subscribers()), ("dataspecials", t.specials())):
        write_json_list(rows, f"{work}/{name}.json")
        lists[name] = read_dimension(spark, f"{work}/{name}.json", rows.schema)
    path = publish_hourly_summary_from_archive(
        spark, f"{work}/capture", "telecom", "cdrs", lists["subscribers"], lists["dataspecials"],
        instant or busiest_arrival_hour(t.feed()), f"{work}/summaries",
    )
    return spark.read.parquet(path)


def hourly_summary_late_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour, the summary rows of earlier event hours that its late records change."""
    t = Tables(spark, data_dir)
    return summaries.late_corrections(t.cdrs(), t.subscribers(), t.specials())
