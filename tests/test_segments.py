"""Usage clustering: every listed number gets one segment; features equal exact per-number totals."""

from pyspark.sql import functions as F

from cellflow.functions.decode import decode_cdrs
from cellflow.operators.segments import subscriber_usage_segments, usage_features


def test_every_listed_number_gets_one_segment(spark, data_root):
    d = f"{data_root}/sf0.001"
    cdrs = decode_cdrs(spark.read.parquet(f"{d}/cdr_feed.parquet"))
    subs = spark.read.parquet(f"{d}/subscribers.parquet")
    out = subscriber_usage_segments(cdrs, subs, k=4)
    listed = subs.where(F.col("SubscriberNumber").isNotNull()).select("SubscriberNumber").distinct().count()
    assert out.count() == listed == out.select("SubscriberNumber").distinct().count()
    assert {r.usage_segment for r in out.collect()} <= {0, 1, 2, 3}


def test_features_are_exact_totals(spark):
    cdrs = spark.createDataFrame(
        [("A", "call", 10, None, "B"), ("A", "call", 5, None, "C"), ("A", "sms", 0, None, "B"),
         ("A", "data", 0, 100, None), ("B", "CALL", 7, None, "A")],
        "fromNumber string, billingType string, duration int, bytes int, toNumber string",
    )
    subs = spark.createDataFrame([("A", "Consumer"), ("B", "Business"), ("Z", "IoT")], "SubscriberNumber string, Segment string")
    got = {r.SubscriberNumber: tuple(r)[2:] for r in usage_features(cdrs, subs).collect()}
    assert got == {"A": (2, 15, 1, 100, 2), "B": (0, 0, 0, 0, 0), "Z": (0, 0, 0, 0, 0)}
