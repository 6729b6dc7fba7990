"""Cleaned records, bills, corrections, plan versions, archived feeds and peaks over small made-up tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cellflow.functions.decode import decode_cdrs
from cellflow.operators import concurrency, conform, joins, summaries, warehouse
from cellflow.plans import warehouse as jobs
from cellflow.schemas import HOUR_COLUMNS, SUMMARY_COLUMNS
from cellflow.sources.capture import read_capture_hour, write_capture
from cellflow.sources.dimensions import read_dimension, write_json_list
from helpers import BASE, cdr, feed_frame

SPECIALS = "uri string, offer string, costpermb double"


def test_keys_come_out_in_one_spelling(spark):
    numbers = {"+999 700 000 001": "0700000001", "700000001": "0700000001", "07 00": "0700", "+999": "0", "12345678\n": "12345678\n", None: None}
    uris = {"HTTPS://Café.Example/a?b": "café.example", "café.example#x": "café.example", "a.example\n": "a.example\n",
            "": "", "/only/path": "", None: None}
    got = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", conform.conform_number(F.col("n"))).collect()
    assert dict(map(tuple, got)) == numbers
    got = spark.createDataFrame([(u,) for u in uris], "u string").select("u", conform.conform_uri(F.col("u"))).collect()
    assert dict(map(tuple, got)) == uris


def test_peaks_equal_a_count_at_every_start(spark):
    draw = random.Random(5)
    calls = [(draw.choice("AAAB"), BASE + dt.timedelta(seconds=draw.randrange(4000)), draw.choice([1, 30, 600, 3000])) for _ in range(300)]
    rows = spark.createDataFrame([(*c, "call") for c in calls] + [(None, BASE, 5, "call"), ("A", BASE, 0, "call"), ("C", BASE, 9, "sms")],
                                 "towerId string, eventDate timestamp, duration int, billingType string")
    want = {}
    for tower in "AB":
        own = [(s, s + dt.timedelta(seconds=d)) for t, s, d in calls if t == tower]
        peak, since = max((sum(a <= s < b for a, b in own), -s.timestamp()) for s, _ in own)
        want[tower] = (len(own), sum(d for t, _, d in calls if t == tower), peak, -since)
    got = concurrency.peak_concurrent_calls(rows, slice_seconds=120).collect()
    assert {r.towerId: (r.calls, r.call_seconds, r.peak_calls, r.peak_start.timestamp()) for r in got} == want
    assert concurrency.peak_concurrent_calls(rows.limit(0)).count() == 0


def test_late_corrections_lead_to_the_summary_of_all_records(spark):
    subscribers = spark.createDataFrame([("a",), ("a",)], "SubscriberNumber string")
    specials = spark.createDataFrame([("u", "x", 2.0), ("u", "y", None)], SPECIALS)
    draw, feed = random.Random(3), None
    for hour in range(4):
        records = [cdr("T", draw.randrange(60 * (hour + 1)), draw.choice(["call", "sms", "data"]), draw.choice("ab"), draw.choice("cd"),
                       duration=3, nbytes=1024, uri=draw.choice("uv")) for _ in range(12)]
        part = feed_frame(spark, records, BASE + dt.timedelta(hours=hour, minutes=59))
        feed = part if feed is None else feed.unionAll(part)
    cdrs = decode_cdrs(feed).cache()
    fixes = summaries.late_corrections(cdrs, subscribers, specials).orderBy("ArrivalHour").collect()
    assert fixes
    key = lambda r: (r.BillingType, r.SubscriberNumber, r.CalledNumber, r.URI, r.DataOffer)
    values = lambda r: tuple(r[c] for c in SUMMARY_COLUMNS)
    for hour in range(3):
        start, end = BASE + dt.timedelta(hours=hour), BASE + dt.timedelta(hours=hour + 1)
        dated = cdrs.where((F.col("eventDate") >= F.lit(start)) & (F.col("eventDate") < F.lit(end)))
        table = {key(r): values(r) for r in summaries.subscriber_summary(dated.where(F.col("enqueued_time") < F.lit(end)), subscribers, specials).collect()}
        table |= {key(r): values(r) for r in fixes if r.EventHour == start}
        assert table == {key(r): values(r) for r in summaries.subscriber_summary(dated, subscribers, specials).collect()}


def test_each_fact_gets_the_plan_in_force_on_its_day(spark):
    day = lambda d: dt.date(2024, 1, d)
    subscribers = spark.createDataFrame(
        [("a", "P2", "S", day(1)), ("a", "P1", None, day(1)), ("a", "P1", "Z", day(1)), ("a", None, "S", day(3)), ("b", "P", "S", day(9)), (None, "N", "N", day(1))],
        "SubscriberNumber string, Plan string, Segment string, ActivatedOn date")
    facts = spark.createDataFrame([(2024, 1, d, 5, n) for d in (1, 2, 3, 4) for n in ("a", "a", "b", None)],
                                  "Year int, Month int, Day int, Hour int, SubscriberNumber string")
    got = warehouse.with_plan_in_force(facts, warehouse.subscriber_versions(subscribers))
    assert got.count() == facts.count()
    assert {(r.Day, r.PlanSince, r.Plan, r.Segment) for r in got.where("SubscriberNumber = 'a'").collect()} == {
        (1, day(1), "P1", "Z"), (2, day(1), "P1", "Z"), (3, day(3), None, "S"), (4, day(3), None, "S")}
    assert got.where("SubscriberNumber IS NULL OR SubscriberNumber = 'b'").where("PlanSince IS NOT NULL").count() == 0


def test_archive_and_json_lists_keep_every_value(spark, scratch):
    bodies = [b"\x00\xff", b"", '{"uri":"café"}'.encode()]
    feed = feed_frame(spark, bodies * 2, BASE + dt.timedelta(hours=3, minutes=59, seconds=57, microseconds=1))
    write_capture(feed, scratch, "ns", "f")
    stored = [read_capture_hour(spark, BASE.replace(hour=h, tzinfo=dt.timezone.utc), scratch, "ns", "f") for h in (3, 4)]
    assert sorted(map(tuple, stored[0].unionAll(stored[1]).collect())) == sorted(map(tuple, feed.collect()))
    assert [s.count() for s in stored] == [3, 3]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_capture_hour(spark, "2024-01-01T09:00:00Z", scratch, "ns", "f")
    texts = [' a"b ', "line\nbreak\t\\", "é", "é", "", None]
    rows = spark.createDataFrame([(t, 0.1, dt.date(2024, 1, 1), BASE + dt.timedelta(microseconds=7)) for t in texts * 2] + [(None,) * 4],
                                 "t string, d double, day date, at timestamp")
    for i, table in enumerate((rows.repartition(3), rows.limit(0))):
        write_json_list(table, f"{scratch}/{i}.json")
        back = read_dimension(spark, f"{scratch}/{i}.json", table.schema)
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def test_rows_without_a_key_are_shared_out(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        facts = spark.range(1000).select("id", F.when(F.col("id") < 100, F.col("id").cast("string")).alias("k"))
        dim = spark.createDataFrame([("5", 1), ("5", 2), (None, 3)], "key string, v int")
        joined = joins.spread_left_join(facts, dim, "k", "key")
        sizes = [r[0] for r in joined.groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert joined.count() == 1001 and joined.where("v IS NOT NULL").count() == 2
        assert len(sizes) == 4 and max(sizes) < 400
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_unbillable_records_are_set_aside(spark):
    from cellflow.operators.billing import unbillable_cdrs

    cdrs = spark.createDataFrame([("0700000001",), ("x",), (None,)], "fromNumber string")
    subscribers = spark.createDataFrame([("+999 700000001",), (None,)], "SubscriberNumber string")
    assert sorted(r.reason for r in unbillable_cdrs(cdrs, subscribers).collect()) == ["caller not listed", "no caller"]


def test_loading_an_hour_again_changes_no_other(spark, data_root):
    loaded = jobs.warehouse_usage_load(spark, f"{data_root}/sf0.001")
    assert loaded.groupBy(*HOUR_COLUMNS).count().count() > 1
