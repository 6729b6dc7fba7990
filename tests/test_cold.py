"""Hourly publishing: reruns replace, empty hours fail, partition overwrite touches one hour."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cellflow.plans import cold
from cellflow.sources.capture import EmptyHourError
from helpers import cdr, feed_frame

A, B = "0700000001", "0700000002"
H1 = dt.datetime(2024, 1, 1, 1)
H2 = dt.datetime(2024, 1, 1, 2)


@pytest.fixture()
def lists(spark):
    subs = spark.createDataFrame([(A,)], "SubscriberNumber string")
    specials = spark.createDataFrame([], "uri string, offer string, costpermb double")
    return subs, specials


def two_hours(spark, calls_in_h1):
    first = feed_frame(spark, [cdr("T1", m, "call", A, B, 10) for m in range(calls_in_h1)], arrival=H1)
    second = feed_frame(spark, [cdr("T1", 61, "call", A, B, 7)], arrival=H2, partition=1)
    return first.unionByName(second)


def test_rerun_replaces_the_hour_file(spark, scratch, lists):
    subs, specials = lists
    path = cold.publish_hourly_summary(two_hours(spark, 3), subs, specials, "2024-01-01T01:30:00Z", scratch)
    assert path.endswith("/2024010101_consolidated.parquet")
    assert spark.read.parquet(path).first().CallDuration == 30
    cold.publish_hourly_summary(two_hours(spark, 1), subs, specials, "2024-01-01T01:59:59Z", scratch)
    rows = spark.read.parquet(path).collect()
    assert [(r.Year, r.Month, r.Day, r.Hour, r.CallDuration) for r in rows] == [(2024, 1, 1, 1, 10)]
    assert sorted(f for f in os.listdir(scratch) if f.endswith(".parquet")) == ["2024010101_consolidated.parquet"]


def test_empty_hour_fails(spark, scratch, lists):
    subs, specials = lists
    with pytest.raises(EmptyHourError):
        cold.publish_hourly_summary(two_hours(spark, 2), subs, specials, "2024-01-01T05:00:00Z", scratch)
    assert not [f for f in os.listdir(scratch) if f.endswith(".parquet")]


def test_backfill_writes_one_file_per_hour(spark, scratch, lists):
    subs, specials = lists
    published = cold.publish_all_hours(two_hours(spark, 2), subs, specials, scratch)
    assert sorted(os.path.basename(p) for p in published) == [
        "2024010101_consolidated.parquet", "2024010102_consolidated.parquet"]
    got = sorted((r.Hour, r.CallDuration) for r in spark.read.parquet(f"{scratch}/*_consolidated.parquet").collect())
    assert got == [(1, 20), (2, 7)]


def test_partition_overwrite_touches_one_hour(spark, scratch, lists):
    subs, specials = lists
    table = f"{scratch}/table"
    cold.write_all_hours_into_table(two_hours(spark, 3), subs, specials, table)
    smaller = two_hours(spark, 1).where(F.col("partition_id") == 0)
    cold.write_hour_into_table(smaller, subs, specials, H1, table)
    cold.write_hour_into_table(smaller, subs, specials, H1, table)
    got = sorted((r.Hour, r.CallDuration) for r in cold.read_hour_table(spark, table).collect())
    assert got == [(1, 10), (2, 7)]


def test_persisted_cdrs_rerun_one_hour(spark, scratch):
    table = f"{scratch}/cdrs"
    feed = two_hours(spark, 3)
    cold.persist_cdrs_by_hour(feed, table)
    cold.persist_cdrs_by_hour(feed, table, "2024-01-01T02:00:00Z")
    got = spark.read.parquet(table).groupBy("Hour").count().collect()
    assert sorted(tuple(r) for r in got) == [(1, 3), (2, 1)]


def test_reports_over_a_decoded_table_match(spark, scratch, data_root):
    from cellflow.operators import summaries
    from cellflow.plans.tables import Tables

    data = f"{data_root}/odd"
    direct = Tables(spark, data)
    cold.persist_cdrs_by_hour(direct.feed(), f"{scratch}/decoded")
    via_table = Tables(spark, data, decoded=f"{scratch}/decoded")
    a = summaries.subscriber_summary(direct.cdrs(), direct.subscribers(), direct.specials())
    b = summaries.subscriber_summary(via_table.cdrs(), via_table.subscribers(), via_table.specials())
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = via_table.cdrs()._jdf.queryExecution().executedPlan().toString()
    assert "from_json" not in plan
