"""Traffic reports per tower, city, hour, billing type and protocol.

All of them are single-shuffle aggregations with map-side partial
aggregation, so a tower carrying a large share of the feed is combined inside
each task before the exchange.  Reports that need tower attributes aggregate
per ``towerId`` first and join the (small, broadcast) tower list to the
aggregates, which equals joining every CDR but never joins the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.timeutil import utc_hour_start
from cellflow.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast

SUMMARISED = ("call", "sms", "data")


def _sum_or_zero(col, cond=None):
    value = F.col(col) if cond is None else F.when(cond, F.col(col))
    return F.coalesce(F.sum(value), F.lit(0)).cast("long")


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1))).cast("long")


def _per_tower_then_dim(
    cdrs: DataFrame, towers: DataFrame, dim_col: str, measures: dict, max_broadcast_rows: int
) -> DataFrame:
    """Aggregate per towerId, join the tower list, re-aggregate per ``dim_col``.

    ``measures`` maps output name -> (partial aggregate, merge function name).
    Each CDR counts once per tower-list row with its towerId (once if none).
    """
    partial = cdrs.groupBy("towerId").agg(*[agg.alias(f"_p_{n}") for n, (agg, _) in measures.items()])
    tw = bounded_broadcast(
        towers.select(F.col("towerId").alias("_t_id"), F.col(dim_col).alias("_t_dim")), max_broadcast_rows, bound_by=towers
    )
    joined = partial.join(tw, partial["towerId"] == tw["_t_id"], "left")
    return joined.groupBy(F.col("_t_dim").alias(dim_col)).agg(
        *[getattr(F, merge)(F.col(f"_p_{n}")).alias(n) for n, (_, merge) in measures.items()]
    )


def tower_traffic(cdrs: DataFrame, towers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Total bytes and event count per tower ``Name`` over all billing types.

    Unknown towers, undecodable messages and nameless towers share the NULL
    group; towers sharing a name share a row.
    """
    out = _per_tower_then_dim(
        cdrs,
        towers,
        "Name",
        {"total_bytes": (F.sum("bytes"), "sum"), "event_count": (F.count(F.lit(1)), "sum")},
        max_broadcast_rows,
    )
    return out.select(
        F.col("total_bytes").cast("long").alias("total_bytes"),
        F.col("event_count").cast("long").alias("event_count"),
        "Name",
    )


def city_traffic(cdrs: DataFrame, towers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Records, data bytes and call seconds per city of the serving tower."""
    out = _per_tower_then_dim(
        cdrs,
        towers,
        "City",
        {
            "cdr_count": (F.count(F.lit(1)), "sum"),
            "total_bytes": (F.sum("bytes"), "sum"),
            "call_seconds": (F.sum(F.when(F.col("billingType") == "call", F.col("duration"))), "sum"),
        },
        max_broadcast_rows,
    )
    return out.select(
        "City",
        F.col("cdr_count").cast("long").alias("cdr_count"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.col("call_seconds"), F.lit(0)).cast("long").alias("call_seconds"),
    )


def tower_hourly_traffic(cdrs: DataFrame) -> DataFrame:
    """Per tower and UTC event hour: records, calls, call seconds, messages, data bytes."""
    bt = F.col("billingType")
    dated = cdrs.where(F.col("eventDate").isNotNull())
    return dated.groupBy("towerId", utc_hour_start("eventDate").alias("hour")).agg(
        F.count(F.lit(1)).alias("cdr_count"),
        _count_if(bt == "call").alias("calls"),
        _sum_or_zero("duration", bt == "call").alias("call_seconds"),
        _count_if(bt == "sms").alias("sms"),
        _sum_or_zero("bytes", bt == "data").alias("data_bytes"),
    )


def tower_billing_mix(cdrs: DataFrame) -> DataFrame:
    """Share of calls, messages, data and other records per tower (NULL tower a group)."""
    bt = F.col("billingType")
    counts = cdrs.groupBy("towerId").agg(
        F.count(F.lit(1)).alias("cdr_count"),
        _count_if(bt == "call").alias("_calls"),
        _count_if(bt == "sms").alias("_sms"),
        _count_if(bt == "data").alias("_data"),
    )
    n = F.col("cdr_count").cast("double")
    return counts.select(
        "towerId",
        "cdr_count",
        (F.col("_calls") / n).alias("call_share"),
        (F.col("_sms") / n).alias("sms_share"),
        (F.col("_data") / n).alias("data_share"),
        ((F.col("cdr_count") - F.col("_calls") - F.col("_sms") - F.col("_data")) / n).alias("other_share"),
    )


def tower_busy_hour(cdrs: DataFrame) -> DataFrame:
    """Each tower's busiest UTC event hour (earliest on ties), its rows and all rows."""
    dated = cdrs.where(F.col("towerId").isNotNull() & F.col("eventDate").isNotNull())
    hourly = dated.groupBy("towerId", utc_hour_start("eventDate").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # The busiest hour is the smallest (-rows, hour) pair: most rows, then earliest.
    best = hourly.groupBy("towerId").agg(
        F.min(F.struct((-F.col("rows")).alias("neg_rows"), F.col("hour"))).alias("best"),
        F.sum("rows").alias("total_rows"),
    )
    return best.select(
        "towerId",
        F.col("best.hour").alias("busy_hour"),
        (-F.col("best.neg_rows")).cast("long").alias("busy_hour_rows"),
        F.col("total_rows").cast("long").alias("total_rows"),
    )


def zero_duration_calls_per_tower(cdrs: DataFrame) -> DataFrame:
    """Share of zero-second calls per tower (NULL tower a group)."""
    calls = cdrs.where((F.col("billingType") == "call") & F.col("duration").isNotNull())
    counts = calls.groupBy("towerId").agg(
        F.count(F.lit(1)).alias("calls"),
        _count_if(F.col("duration") == 0).alias("zero_calls"),
    )
    return counts.select("towerId", "calls", "zero_calls", (F.col("zero_calls") / F.col("calls")).alias("zero_share"))


def traffic_by_protocol_port(cdrs: DataFrame) -> DataFrame:
    """Data sessions and bytes per transport protocol and port (NULLs are values)."""
    data = cdrs.where(F.col("billingType") == "data")
    return data.groupBy("protocol", "port").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.sum("bytes").cast("long").alias("total_bytes"),
    )


# Call-length buckets in seconds: label and lower bound, in ascending order.
DURATION_BUCKETS = [
    ("0", 0),
    ("1-59", 1),
    ("60-299", 60),
    ("300-899", 300),
    ("900-3599", 900),
    ("3600+", 3600),
]


def call_duration_histogram(cdrs: DataFrame) -> DataFrame:
    """Calls and summed seconds per call-length bucket (empty buckets omitted)."""
    calls = cdrs.where((F.col("billingType") == "call") & F.col("duration").isNotNull())
    d = F.col("duration")
    bucket = F.when(d < 0, F.lit("negative"))
    for (label, low), nxt in zip(DURATION_BUCKETS, DURATION_BUCKETS[1:] + [(None, None)]):
        cond = d >= low if nxt[1] is None else (d >= low) & (d < nxt[1])
        bucket = bucket.when(cond, F.lit(label))
    return calls.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum("duration").cast("long").alias("seconds"),
    )


def hourly_billed_cost(cdrs: DataFrame) -> DataFrame:
    """Billed cost and records per UTC event hour and billing type as sent."""
    dated = cdrs.where(F.col("eventDate").isNotNull())
    return dated.groupBy(utc_hour_start("eventDate").alias("hour"), "billingType").agg(
        F.count(F.lit(1)).alias("cdr_count"),
        F.sum("cost").alias("cost"),
        F.count("cost").alias("priced_rows"),
    )


def billing_type_profile(cdrs: DataFrame) -> DataFrame:
    """Records per billing type exactly as decoded (NULL is one value)."""
    return cdrs.groupBy("billingType").agg(F.count(F.lit(1)).alias("cdr_count")).select(
        "billingType",
        "cdr_count",
        F.coalesce(F.col("billingType").isin(*SUMMARISED), F.lit(False)).alias("summarised"),
    )
