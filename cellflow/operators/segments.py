"""Usage segments: k-means clustering of listed subscribers by behaviour.

Features per listed number: calls, call seconds, messages, data bytes and
distinct callees over the feed, each ``log1p``-scaled and standardised so
heavy users do not dominate.  Clustering runs in Spark ML (distributed
k-means||), not on the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ["calls", "call_seconds", "sms", "data_bytes", "callees"]


def usage_features(cdrs: DataFrame, subscribers: DataFrame) -> DataFrame:
    """One row per listed number with its usage totals (0 when it has none)."""
    bt = F.col("billingType")
    usage = cdrs.where(F.col("fromNumber").isNotNull()).groupBy("fromNumber").agg(
        F.count(F.when(bt == "call", F.lit(1))).alias("calls"),
        F.coalesce(F.sum(F.when(bt == "call", F.col("duration"))), F.lit(0)).alias("call_seconds"),
        F.count(F.when(bt == "sms", F.lit(1))).alias("sms"),
        F.coalesce(F.sum(F.when(bt == "data", F.col("bytes"))), F.lit(0)).alias("data_bytes"),
        F.countDistinct(F.when(bt == "call", F.col("toNumber"))).alias("callees"),
    )
    listed = subscribers.where(F.col("SubscriberNumber").isNotNull()).groupBy("SubscriberNumber").agg(
        F.min("Segment").alias("Segment")
    )
    joined = listed.join(usage, listed["SubscriberNumber"] == usage["fromNumber"], "left")
    return joined.select(
        "SubscriberNumber", "Segment", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in FEATURES]
    )


def subscriber_usage_segments(cdrs: DataFrame, subscribers: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each listed subscriber a usage segment 0..k-1 (k-means on scaled usage)."""
    features = usage_features(cdrs, subscribers)
    logged = features.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"_l_{c}") for c in FEATURES])
    vector = VectorAssembler(inputCols=[f"_l_{c}" for c in FEATURES], outputCol="_raw").transform(logged)
    # k-means passes over its input many times: cut the lineage (decode, aggregation, join) once,
    # into the shared checkpoint folder, so each pass reads the small feature table.
    vector = vector.checkpoint()
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vector).transform(vector)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="usage_segment").fit(scaled)
    return model.transform(scaled).select(
        "SubscriberNumber", F.col("usage_segment").cast("int").alias("usage_segment"), *FEATURES,
        F.col("Segment").alias("listed_segment"),
    )
