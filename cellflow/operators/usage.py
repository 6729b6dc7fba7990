"""Per-subscriber and per-website usage reports.

Distinct counts use Spark's two-level aggregation (rows are first combined
per (key, value), then per key), so a caller with a huge share of the feed is
spread over tasks by value instead of landing in one task.  Top-k reports keep
their limit because the limit is the report; Spark plans them as a
per-partition top-k followed by one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.timeutil import utc_date
from cellflow.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cellflow.operators.summaries import data_usage_summary


def _sum_or_zero(col, cond=None):
    value = F.col(col) if cond is None else F.when(cond, F.col(col))
    return F.coalesce(F.sum(value), F.lit(0))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def subscriber_daily_usage(cdrs: DataFrame) -> DataFrame:
    """Per calling number and UTC day: calls, call seconds, messages, data bytes, cost."""
    bt = F.col("billingType")
    rows = cdrs.where(F.col("fromNumber").isNotNull() & F.col("eventDate").isNotNull())
    return rows.groupBy("fromNumber", utc_date("eventDate").alias("day")).agg(
        _count_if(bt == "call").cast("long").alias("calls"),
        _sum_or_zero("duration", bt == "call").cast("long").alias("call_seconds"),
        _count_if(bt == "sms").cast("long").alias("sms"),
        _sum_or_zero("bytes", bt == "data").cast("long").alias("data_bytes"),
        _sum_or_zero("cost").cast("double").alias("cost"),
    )


def subscriber_segment_usage(
    cdrs: DataFrame, subscribers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Usage per subscriber segment and plan (NULLs are values; unlisted callers NULL).

    Facts are aggregated per caller first, then joined to the subscriber rows;
    a caller listed k times contributes k times, as a row-level join would.
    """
    bt = F.col("billingType")
    per_caller = cdrs.groupBy("fromNumber").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(bt == "call", F.col("duration"))).alias("_call_seconds"),
        _count_if(bt == "sms").alias("_sms"),
        F.sum(F.when(bt == "data", F.col("bytes"))).alias("_data_bytes"),
    )
    subs = bounded_broadcast(
        subscribers.where(F.col("SubscriberNumber").isNotNull()).select("SubscriberNumber", "Segment", "Plan"),
        max_broadcast_rows,
        bound_by=subscribers,
    )
    joined = per_caller.join(subs, per_caller["fromNumber"] == subs["SubscriberNumber"], "left")
    return joined.groupBy("Segment", "Plan").agg(
        F.sum("_n").cast("long").alias("cdr_count"),
        _sum_or_zero("_call_seconds").cast("long").alias("call_seconds"),
        F.sum("_sms").cast("long").alias("sms"),
        _sum_or_zero("_data_bytes").cast("long").alias("data_bytes"),
    )


def website_category_usage(
    cdrs: DataFrame, websites: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Data rows, bytes and distinct users per website category (NULL a group)."""
    data = cdrs.where(F.col("billingType") == "data").select("uri", "fromNumber", "bytes")
    sites = bounded_broadcast(websites.select(F.col("uri").alias("_w_uri"), "Category"), max_broadcast_rows)
    joined = data.join(sites, data["uri"] == sites["_w_uri"], "left")
    return joined.groupBy("Category").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.sum("bytes").cast("long").alias("total_bytes"),
        F.countDistinct("fromNumber").alias("users"),
    )


def offer_revenue(cdrs: DataFrame, subscribers: DataFrame, specials: DataFrame, **kw) -> DataFrame:
    """Priced volume, revenue and distinct subscribers per data offer."""
    summary = data_usage_summary(cdrs, subscribers, specials, **kw).where(F.col("DataOffer").isNotNull())
    return summary.groupBy("DataOffer").agg(
        F.sum("MB").alias("MB"),
        F.sum("URICost").alias("revenue"),
        F.countDistinct("SubscriberNumber").alias("subscribers"),
    )


def first_last_seen(cdrs: DataFrame) -> DataFrame:
    """First and last event time, records and distinct towers per calling number."""
    rows = cdrs.where(F.col("fromNumber").isNotNull())
    return rows.groupBy("fromNumber").agg(
        F.min("eventDate").alias("first_seen"),
        F.max("eventDate").alias("last_seen"),
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("towerId").alias("towers"),
    )


def distinct_callees_per_caller(cdrs: DataFrame) -> DataFrame:
    """Calls and distinct called numbers per caller."""
    calls = cdrs.where((F.col("billingType") == "call") & F.col("fromNumber").isNotNull())
    return calls.groupBy("fromNumber").agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("toNumber").alias("callees"),
    )


def top_callers_by_duration(cdrs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` callers with the most call seconds (ties by number), ranked from 1."""
    calls = cdrs.where((F.col("billingType") == "call") & F.col("fromNumber").isNotNull())
    totals = calls.groupBy("fromNumber").agg(
        _sum_or_zero("duration").cast("long").alias("call_seconds"),
        F.count(F.lit(1)).alias("calls"),
    )
    top = totals.orderBy(F.col("call_seconds").desc(), F.col("fromNumber").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("call_seconds").desc(), F.col("fromNumber").asc()))
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "fromNumber", "call_seconds", "calls")


def top_websites_by_volume(cdrs: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` URIs with the most data bytes (ties by URI), ranked from 1."""
    data = cdrs.where((F.col("billingType") == "data") & F.col("uri").isNotNull())
    totals = data.groupBy("uri").agg(
        _sum_or_zero("bytes").cast("long").alias("total_bytes"),
        F.count(F.lit(1)).alias("data_rows"),
    )
    top = totals.orderBy(F.col("total_bytes").desc(), F.col("uri").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total_bytes").desc(), F.col("uri").asc()))
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "uri", "total_bytes", "data_rows")


def multi_handset_subscribers(cdrs: DataFrame) -> DataFrame:
    """Numbers seen with two or more handset IDs, a SIM-swap or fraud signal.

    ``first_seen_second`` is the earliest time of a record whose handset
    differs from the handset of the number's earliest record (ties in that
    record go to the smaller IMEI).  Computed from one row per (number, IMEI)
    -- its record count and earliest time -- so no record is joined back.
    """
    rows = cdrs.where(F.col("fromNumber").isNotNull() & F.col("imei").isNotNull())
    per_handset = rows.groupBy("fromNumber", "imei").agg(
        F.count(F.lit(1)).alias("_n"), F.min("eventDate").alias("_first")
    )
    dated = F.when(F.col("_first").isNotNull(), F.struct("_first", "imei"))
    per_number = per_handset.groupBy("fromNumber").agg(
        F.count(F.lit(1)).alias("handsets"),
        F.sum("_n").alias("records"),
        # the earliest dated record: smallest (time, imei) over the number's handsets
        F.min(dated).alias("_earliest"),
    )
    multi = per_number.where(F.col("handsets") >= 2)
    firsts = multi.select("fromNumber", F.col("_earliest.imei").alias("_imei0"))
    others = (
        per_handset.join(firsts, "fromNumber")
        .where(F.col("imei") != F.col("_imei0"))
        .groupBy("fromNumber")
        .agg(F.min("_first").alias("first_seen_second"))
    )
    return multi.join(others, "fromNumber", "left").select(
        "fromNumber",
        F.col("handsets").cast("long").alias("handsets"),
        F.col("records").cast("long").alias("records"),
        "first_seen_second",
    )


def inactive_subscribers(cdrs: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Listed numbers that neither made nor received any record in the feed."""
    # Both parties of every record in one pass over the feed.
    seen = (
        cdrs.select(F.explode(F.array("fromNumber", "toNumber")).alias("number"))
        .where(F.col("number").isNotNull())
        .distinct()
    )
    listed = subscribers.where(F.col("SubscriberNumber").isNotNull()).groupBy("SubscriberNumber").agg(
        F.count(F.lit(1)).alias("listed_rows")
    )
    return listed.join(seen, listed["SubscriberNumber"] == seen["number"], "left_anti")


def subscriber_tower_transitions(cdrs: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Moves of subscribers between towers, from consecutive records in time order.

    Per number, records are ordered by (eventDate, enqueued_time,
    partition_id, sequence_number); a transition is a consecutive pair whose
    towers differ.  To keep a number with a huge share of the feed from
    landing in one task, records are ordered within (number, time bucket)
    partitions (one sort gives each record's previous and next tower), and the
    pair spanning two consecutive non-empty buckets of a number is rebuilt
    from each bucket's first and last record -- one small row per (number,
    bucket).  Both parts come from the same window pass, so the feed is
    shuffled once.
    """
    order = ["eventDate", "enqueued_time", "partition_id", "sequence_number"]
    rows = cdrs.where(
        F.col("fromNumber").isNotNull() & F.col("towerId").isNotNull() & F.col("eventDate").isNotNull()
    ).select(
        "fromNumber",
        "towerId",
        *order,
        F.floor(F.unix_micros("eventDate") / (bucket_seconds * 1_000_000)).alias("_bucket"),
    )
    # One sort per (number, bucket): the previous and next tower of every record.
    in_bucket = Window.partitionBy("fromNumber", "_bucket").orderBy(*order)
    ordered = rows.select(
        "fromNumber",
        "_bucket",
        "towerId",
        F.lag("towerId").over(in_bucket).alias("_prev"),
        F.lead("towerId").over(in_bucket).alias("_next"),
    )
    inner = ordered.where(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("towerId"))).select(
        F.col("_prev").alias("from_tower"), F.col("towerId").alias("to_tower"), "fromNumber"
    )
    # First and last tower of each non-empty bucket, then the move across consecutive buckets.
    edges = ordered.where(F.col("_prev").isNull() | F.col("_next").isNull()).groupBy("fromNumber", "_bucket").agg(
        F.max(F.when(F.col("_prev").isNull(), F.col("towerId"))).alias("_head"),
        F.max(F.when(F.col("_next").isNull(), F.col("towerId"))).alias("_tail"),
    )
    across = Window.partitionBy("fromNumber").orderBy("_bucket")
    linked = edges.select("fromNumber", F.col("_head").alias("to_tower"), F.lag("_tail").over(across).alias("from_tower"))
    boundary = linked.where(F.col("from_tower").isNotNull() & (F.col("from_tower") != F.col("to_tower"))).select(
        "from_tower", "to_tower", "fromNumber"
    )
    moves = inner.unionByName(boundary)
    return moves.groupBy("from_tower", "to_tower").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.countDistinct("fromNumber").alias("subscribers"),
    )


def reciprocal_call_pairs(cdrs: DataFrame) -> DataFrame:
    """Pairs of different numbers that called each other, with calls each way.

    Each call is folded onto its unordered pair (smaller number first), so one
    aggregation counts both directions -- no self-join of the call list.
    """
    calls = cdrs.where(
        (F.col("billingType") == "call")
        & F.col("fromNumber").isNotNull()
        & F.col("toNumber").isNotNull()
        & (F.col("fromNumber") != F.col("toNumber"))
    )
    forward = F.col("fromNumber") < F.col("toNumber")
    pairs = calls.groupBy(
        F.least("fromNumber", "toNumber").alias("number_a"),
        F.greatest("fromNumber", "toNumber").alias("number_b"),
    ).agg(
        F.count(F.when(forward, F.lit(1))).alias("calls_a_to_b"),
        F.count(F.when(~forward, F.lit(1))).alias("calls_b_to_a"),
        F.coalesce(F.sum("duration"), F.lit(0)).cast("long").alias("seconds_total"),
    )
    return pairs.where((F.col("calls_a_to_b") > 0) & (F.col("calls_b_to_a") > 0))
