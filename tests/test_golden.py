"""Hand-worked results on a small made-up feed (phone numbers A, B, C)."""

import datetime as dt
import json

import pytest

from cellflow.functions.decode import decode_cdrs
from cellflow.operators import dashboard, summaries, traffic, windows
from helpers import BASE, cdr, feed_frame

A, B, C = "0700000001", "0700000002", "0700000003"


@pytest.fixture(scope="module")
def lists(spark):
    towers = spark.createDataFrame(
        [("T1", "Harbour", '1 "Quay" St', "Port", 174.5, -36.8), ("T2", "Hill", "2 Hill Rd", "Port", 174.6, -36.9)],
        "towerId string, Name string, Address string, City string, Longitude double, Latitude double",
    )
    subs = spark.createDataFrame(
        [(A, "Plan", "Consumer", dt.date(2020, 1, 1)), (B, "Plan", "Consumer", dt.date(2020, 1, 1))],
        "SubscriberNumber string, Plan string, Segment string, ActivatedOn date",
    )
    specials = spark.createDataFrame([("video.example", "Video Pack", 0.5)], "uri string, offer string, costpermb double")
    return towers, subs, specials


@pytest.fixture(scope="module")
def golden(spark):
    records = [
        cdr("T1", 1, "call", A, B, 60),
        cdr("T1", 9, "call", A, B, 30, second=59.999),
        cdr("T1", 10, "call", A, B, 10),
        cdr("T2", 2, "call", A, B, 5),
        cdr("T1", 3, "sms", A, B),
        cdr("T1", None, "sms", A, B),
        cdr("T1", 4, "data", A, nbytes=1024, uri="video.example"),
        cdr("T2", 5, "data", A, nbytes=512, uri="video.example"),
        cdr("T9", 6, "data", C, nbytes=2048, uri="news.example"),
        cdr("T1", 7, "CALL", A, B, 99),
        b"not json",
    ]
    return decode_cdrs(feed_frame(spark, records))


def t(minute, ms=0):
    return BASE + dt.timedelta(minutes=minute, milliseconds=ms)


def test_subscriber_summary(golden, lists):
    towers, subs, specials = lists
    rows = {(r.BillingType, r.SubscriberNumber): r for r in summaries.subscriber_summary(golden, subs, specials).collect()}
    assert len(rows) == 4
    call = rows[("call", A)]
    assert (call.EventDate, call.CalledNumber, call.CallDuration, call.SMSCount, call.Dataplan) == (t(1), B, 105, None, None)
    sms = rows[("sms", A)]
    assert (sms.EventDate, sms.SMSCount, sms.CallDuration) == (t(3), 1, None)
    data = rows[("data", A)]
    assert (data.URI, data.MB, data.CostPerMB, data.URICost, data.Dataplan, data.DataOffer) == (
        "video.example", 1.5, 1.0, 0.75, "", "Video Pack")
    other = rows[("data", C)]
    assert (other.MB, other.CostPerMB, other.URICost, other.Dataplan, other.DataOffer) == (2.0, None, None, "", None)


def test_listed_twice_doubles_sums(spark, golden, lists):
    towers, subs, specials = lists
    doubled = subs.unionByName(subs.where(subs.SubscriberNumber == A))
    rows = {(r.BillingType, r.SubscriberNumber): r for r in summaries.subscriber_summary(golden, doubled, specials).collect()}
    assert rows[("call", A)].CallDuration == 210
    assert rows[("sms", A)].SMSCount == 2
    assert (rows[("data", A)].MB, rows[("data", A)].CostPerMB, rows[("data", A)].URICost) == (3.0, 2.0, 1.5)


def test_windowed_call_summary(golden, lists):
    towers, subs, specials = lists
    got = sorted(tuple(r)[:6] for r in windows.windowed_call_summary(golden, subs).collect())
    assert got == [
        ("2024-01-01T00:01:00.000Z", "2024-01-01T00:09:59.999Z", "call", A, B, 90),
        ("2024-01-01T00:02:00.000Z", "2024-01-01T00:02:00.000Z", "call", A, B, 5),
        ("2024-01-01T00:10:00.000Z", "2024-01-01T00:10:00.000Z", "call", A, B, 10),
    ]


def test_windowed_call_summary_renders_utc_in_any_session_zone(spark, golden, lists):
    towers, subs, specials = lists
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        got = sorted(r.windowstart for r in windows.windowed_call_summary(golden, subs).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-01-01T00:01:00.000Z", "2024-01-01T00:02:00.000Z", "2024-01-01T00:10:00.000Z"]


def test_tower_traffic(golden, lists):
    towers, _, _ = lists
    got = sorted((r.Name or "", r.total_bytes, r.event_count) for r in traffic.tower_traffic(golden, towers).collect())
    assert got == [("", 2048, 2), ("Harbour", 1024, 7), ("Hill", 512, 2)]


def test_dashboard_payloads_are_valid_json(golden, lists):
    towers, _, _ = lists
    rows = dashboard.dashboard_payloads(dashboard.dashboard_rows(golden, towers)).collect()
    assert len(rows) == 11
    keys = ["towerId", "eventDate", "towername", "toweraddress", "towercity", "towerlongitude", "towerlatitude",
            "imei", "fromNumber", "toNumber", "billingType", "duration", "bytes", "protocol", "port", "uri", "cost"]
    for row in rows:
        doc = json.loads(row.payload)
        assert isinstance(doc, list) and len(doc) == 1
        assert list(doc[0]) == keys
        assert doc[0]["imei"] == ""
        if doc[0]["towerId"] == "T1":
            assert doc[0]["toweraddress"] == '1 "Quay" St'
            assert doc[0]["towerlongitude"] == "174.5"
        if doc[0]["eventDate"] is not None:
            assert doc[0]["eventDate"].endswith("Z")
    assert any(json.loads(r.payload)[0]["towerId"] is None for r in rows)
