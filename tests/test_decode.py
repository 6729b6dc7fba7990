"""Decoding against a plain-Python decoder written from the same rules."""

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from cellflow.functions.decode import decode_cdrs
from cellflow.schemas import CDR_COLUMNS, DECODED_COLUMNS

STRINGS = {"towerId", "imei", "fromNumber", "toNumber", "billingType", "uri"}
INTS = {"duration", "bytes", "protocol", "port"}
ISO = re.compile(r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?$")


def parse_time(text):
    m = ISO.match(text)
    if not m:
        return None
    date, hh, mm, ss, frac, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{date}T{hh}:{mm}:{ss or '00'}")
    except ValueError:
        return None
    micros = int((frac or "0")[:6].ljust(6, "0"))
    base = base.replace(microsecond=micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def brute_decode(body: bytes):
    try:
        obj = json.loads(body.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return [None] * 12
    if not isinstance(obj, dict):
        return [None] * 12
    out = []
    for name in CDR_COLUMNS:
        v = obj.get(name)
        if v is None:
            out.append(None)
        elif name in STRINGS:
            number = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(v if isinstance(v, str) else json.dumps(v) if number else None)
        elif name in INTS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out.append(v if ok else None)
        elif name == "cost":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(v) if ok else None)
        else:
            out.append(parse_time(v) if isinstance(v, str) else None)
    return out


# Made-up message bodies covering the decoding rules.
ODD_BODIES = [
    b'{"towerId":"T1","eventDate":"2024-01-01T13:00:00+13:00","duration":"7","bytes":3000000000,"cost":"0.5","fromNumber":700000954}',
    b'{"eventDate":"2024-01-01 01:02:03","duration":12.5,"cost":3}',
    b'{"eventDate":"2024-01-01T01:02:03.1234567Z","TowerId":"x","EventDate":"2024-01-01T00:00:00Z"}',
    b'[{"towerId":"T1"}]',
    b"not json",
    b"",
    b"\x00\x00\x00",
    b'{"eventDate":"02/03/2026 10:00:00","billingType":"data "}',
    b'{"eventDate":"N/A","duration":-5,"uri":"caf\xc3\xa9.example"}',
    b'{"eventDate":"2026-03-02"}',
    b'{"eventDate":"2026-03-02T07:45Z"}',
    b'{"eventDate":"2026-03-02 07:45"}',
    b'{"eventDate":"2026-03-02T07:45+01:00"}',
    b'{"eventDate":"2026-03-02T24:00:00Z"}',
    b'{"eventDate":"2026-02-30T00:00:00Z"}',
    b'{"eventDate":1700000000}',
    b'{"eventDate":"2026-03-02T10:00:00-05:00","imei":null,"cellSector":3}',
    b'{"type":"heartbeat","seq":4}',
    b'{"towerId":"A","billingType":"call"} trailing text',
    b'{"towerId":"B"}\n\t ',
    b'  {"towerId":"C","port":443}',
    b'{"towerId":"D"} junk }',
    b'{"towerId":"E"}{"towerId":"F"}',
    b'{"towerId":"G"},{"towerId":"H"}',
    b'{"towerId":"I"}] [{"towerId":"J"}',
    b'{"uri":"12.5","z":{"uri":2.5}}',
    b'{"uri":12.25,"imei":"x}","z":{"uri":"a"}} ',
    b'{"uri":true,"imei":"true","towerId":{"a":1},"fromNumber":"{a}","toNumber":[1],"billingType":"[1]"}',
]


def test_made_up_bodies_follow_the_rules(spark):
    feed = spark.createDataFrame(
        [(i, 0, dt.datetime(2024, 1, 1), b) for i, b in enumerate(ODD_BODIES)],
        "sequence_number long, partition_id int, enqueued_time timestamp, body binary",
    )
    got = {r["sequence_number"]: list(r)[3:] for r in decode_cdrs(feed).collect()}
    for i, body in enumerate(ODD_BODIES):
        assert got[i] == brute_decode(body), body


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_feed_tables_match_brute_force(spark, data_root, table_set):
    feed = spark.read.parquet(f"{data_root}/{table_set}/cdr_feed.parquet")
    decoded = decode_cdrs(feed.select("*", F.col("body").alias("_raw")), keep=DECODED_COLUMNS[:3] + ["_raw"])
    for row in decoded.collect():
        assert list(row)[4:] == brute_decode(bytes(row["_raw"])), bytes(row["_raw"])[:200]


def test_decode_never_drops_rows(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/odd/cdr_feed.parquet")
    assert decode_cdrs(feed).count() == feed.count()
