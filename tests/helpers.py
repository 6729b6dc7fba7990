"""Builders for small made-up feeds and reference lists used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from cellflow.schemas import FEED_SCHEMA

BASE = dt.datetime(2024, 1, 1)


def feed_frame(spark: SparkSession, records: list, arrival: dt.datetime | None = None, partition: int = 0) -> DataFrame:
    """A feed table from CDR dicts (or raw bytes); sequence numbers follow list order."""
    rows = []
    for i, rec in enumerate(records):
        body = rec if isinstance(rec, bytes) else json.dumps(rec).encode("utf-8")
        when = arrival or BASE + dt.timedelta(hours=1)
        rows.append((i, partition, i * 100, when + dt.timedelta(seconds=i), None, body))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def cdr(tower, minute, kind, a, b=None, duration=0, nbytes=None, uri=None, second=0.0):
    """A made-up CDR dict; ``minute`` None leaves the event time out."""
    rec = {"towerId": tower, "fromNumber": a, "billingType": kind, "duration": duration, "imei": "350000000000001"}
    if minute is not None:
        t = BASE + dt.timedelta(minutes=minute, seconds=second)
        rec["eventDate"] = t.strftime("%Y-%m-%dT%H:%M:%S.") + f"{t.microsecond // 1000:03d}Z"
    if b is not None:
        rec["toNumber"] = b
    if nbytes is not None:
        rec["bytes"] = nbytes
    if uri is not None:
        rec["uri"] = uri
    return rec
