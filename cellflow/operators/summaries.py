"""Usage summaries per subscriber: calls, messages and priced data.

Semantics:

* only billing types exactly ``call``, ``sms`` and ``data`` are summarised;
* a CDR counts once per subscriber-list row whose number equals its caller
  (once if there is none), so a number listed twice doubles its sums;
* a data CDR counts once per offer row whose ``uri`` equals its own, and with
  NULL offer and rate when none matches;
* ``MB`` is ``sum(bytes) / 1024``; ``CostPerMB`` is the sum of the rate over
  all contributions (it grows with the record count, it is not a unit price);
  ``URICost`` is the summed volume times the smallest rate of the group.

Plan: rows are aggregated first, per (billing type, caller, callee or URI),
with map-side partial aggregation, and only the aggregates are joined to the
per-number subscriber multiplicity and the per-(uri, offer) rate totals.  The
result equals joining every CDR row first, because each multiplicity is
constant within a group, but the fact table is scanned and decoded once,
shuffled once (already combined), and never joined row by row.  A caller
holding a large share of the feed is collapsed by the partial aggregation
before the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.timeutil import utc_hour_start
from cellflow.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast, key_multiplicity
from cellflow.schemas import SUMMARY_FIELDS

MB_DIVISOR = 1024


def _null(name: str, dtype) -> Column:
    return F.lit(None).cast(dtype).alias(name)


def of_billing_type(cdrs: DataFrame, kind: str) -> DataFrame:
    """Rows whose billing type is exactly ``kind`` (case and spaces matter)."""
    return cdrs.where(F.col("billingType") == kind)


def subscriber_multiplicity(subscribers: DataFrame) -> DataFrame:
    """``SubscriberNumber -> rows listed``; unlisted numbers count once."""
    return key_multiplicity(subscribers, "SubscriberNumber", "_sub_rows")


def offer_rates(specials: DataFrame) -> DataFrame:
    """Per (uri, offer): offer rows, summed rate and smallest rate."""
    return (
        specials.where(F.col("uri").isNotNull())
        .groupBy("uri", "offer")
        .agg(
            F.count(F.lit(1)).alias("_offer_rows"),
            F.sum("costpermb").alias("_rate_sum"),
            F.min("costpermb").alias("_rate_min"),
        )
    )


USAGE_KEYS = ["billingType", "fromNumber", "toNumber", "uri"]


def usage_totals(cdrs: DataFrame, kinds: tuple[str, ...], extra_keys: list[str]) -> DataFrame:
    """First time, duration, dated rows, bytes and rows per group of like usage.

    These totals can be added up further, over several hours for example,
    before :func:`usage_measures` turns them into the summary's columns.
    """
    bt = F.col("billingType")
    rows = cdrs.where(bt.isin(*kinds)).select(
        *extra_keys,
        bt.alias("billingType"),
        F.col("fromNumber"),
        F.when(bt != "data", F.col("toNumber")).alias("toNumber"),
        F.when(bt == "data", F.col("uri")).alias("uri"),
        "eventDate",
        "duration",
        "bytes",
    )
    return rows.groupBy(*extra_keys, *USAGE_KEYS).agg(
        F.min("eventDate").alias("_first"),
        F.sum("duration").alias("_duration"),
        F.count("eventDate").alias("_dated"),
        F.sum("bytes").alias("_bytes"),
        F.count(F.lit(1)).alias("_rows"),
    )


def usage_aggregates(
    cdrs: DataFrame,
    subscribers: DataFrame,
    specials: DataFrame | None,
    kinds: tuple[str, ...] = ("call", "sms", "data"),
    extra_keys: list[str] | None = None,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    mb_divisor: int = MB_DIVISOR,
) -> DataFrame:
    """One pass over ``cdrs`` producing every summary column for ``kinds``.

    ``extra_keys`` are carried as leading grouping columns (for example the
    arrival hour of an hourly job).
    """
    extra_keys = list(extra_keys or [])
    grouped = usage_totals(cdrs, kinds, extra_keys)
    return usage_measures(grouped, subscribers, specials if "data" in kinds else None, extra_keys, max_broadcast_rows, mb_divisor)


def usage_measures(
    grouped: DataFrame,
    subscribers: DataFrame,
    specials: DataFrame | None,
    extra_keys: list[str],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    mb_divisor: int = MB_DIVISOR,
) -> DataFrame:
    """Summary columns from :func:`usage_totals`: subscriber-list repeats and offer rates applied."""
    mult = bounded_broadcast(subscriber_multiplicity(subscribers), max_broadcast_rows, bound_by=subscribers)
    grouped = grouped.join(mult, grouped["fromNumber"] == mult["SubscriberNumber"], "left").drop(
        "SubscriberNumber"
    )
    m = F.coalesce(F.col("_sub_rows"), F.lit(1))

    if specials is not None:
        rates = bounded_broadcast(
            offer_rates(specials).withColumnRenamed("uri", "_offer_uri"), max_broadcast_rows, bound_by=specials
        )
        grouped = grouped.join(rates, grouped["uri"] == rates["_offer_uri"], "left").drop("_offer_uri")
    else:
        grouped = grouped.select(
            "*",
            F.lit(None).cast("string").alias("offer"),
            F.lit(None).cast("long").alias("_offer_rows"),
            F.lit(None).cast("double").alias("_rate_sum"),
            F.lit(None).cast("double").alias("_rate_min"),
        )

    bt = F.col("billingType")
    is_call, is_sms, is_data = bt == "call", bt == "sms", bt == "data"
    offers = F.coalesce(F.col("_offer_rows"), F.lit(1))
    mb = (F.col("_bytes") * m * offers) / F.lit(float(mb_divisor))
    return grouped.select(
        *extra_keys,
        F.col("_first").alias("EventDate"),
        bt.alias("BillingType"),
        F.col("fromNumber").alias("SubscriberNumber"),
        F.col("toNumber").alias("CalledNumber"),
        F.when(is_call, F.col("_duration") * m).cast("long").alias("CallDuration"),
        F.when(is_sms, F.col("_dated") * m).cast("long").alias("SMSCount"),
        F.col("uri").alias("URI"),
        F.when(is_data, mb).cast("double").alias("MB"),
        F.when(is_data, F.col("_rate_sum") * F.col("_rows") * m).cast("double").alias("CostPerMB"),
        F.when(is_data, mb * F.col("_rate_min")).cast("double").alias("URICost"),
        F.when(is_data, F.lit("")).cast("string").alias("Dataplan"),
        F.col("offer").cast("string").alias("DataOffer"),
    )


def call_summary(cdrs: DataFrame, subscribers: DataFrame, **kw) -> DataFrame:
    """First call time and total duration per caller and called number."""
    return usage_aggregates(cdrs, subscribers, None, ("call",), **kw).select(
        "EventDate", "BillingType", "SubscriberNumber", "CalledNumber", "CallDuration"
    )


def sms_summary(cdrs: DataFrame, subscribers: DataFrame, **kw) -> DataFrame:
    """First message time and number of dated messages per sender and recipient."""
    return usage_aggregates(cdrs, subscribers, None, ("sms",), **kw).select(
        "EventDate", "BillingType", "SubscriberNumber", "CalledNumber", "SMSCount"
    )


def data_usage_summary(cdrs: DataFrame, subscribers: DataFrame, specials: DataFrame, **kw) -> DataFrame:
    """Data volume and its price per subscriber, URI and offer."""
    return usage_aggregates(cdrs, subscribers, specials, ("data",), **kw).select(
        "EventDate", "BillingType", "SubscriberNumber", "URI", "MB", "CostPerMB", "URICost", "Dataplan", "DataOffer"
    )


def subscriber_summary(cdrs: DataFrame, subscribers: DataFrame, specials: DataFrame, **kw) -> DataFrame:
    """Calls, messages and priced data in one twelve-column layout.

    Call rows fill CallDuration, SMS rows SMSCount, data rows URI, MB,
    CostPerMB, URICost, Dataplan (empty text) and DataOffer; other cells are
    NULL.  Callers missing from the subscriber list are summarised too.
    """
    extra = list(kw.get("extra_keys") or [])
    out = usage_aggregates(cdrs, subscribers, specials, ("call", "sms", "data"), **kw)
    return out.select(*extra, *[F.col(n).cast(t).alias(n) for n, t in SUMMARY_FIELDS])


def late_corrections(cdrs: DataFrame, subscribers: DataFrame, specials: DataFrame) -> DataFrame:
    """Summary rows of earlier event hours that each arrival hour's late records change.

    For an arrival hour A and an earlier event hour E, these are the rows of
    :func:`subscriber_summary` over everything dated in E that had arrived by
    the end of A, as far as a record that arrived in A contributes to them.
    They hold full corrected values: put in place of the earlier rows, hour by
    hour, they lead to the summary of all records dated in E.

    Usage is totalled per arrival hour first.  The running totals over arrival
    hours then need one row per group and hour, not the records.
    """
    dated = cdrs.where(F.col("eventDate").isNotNull()).select(
        utc_hour_start("enqueued_time").alias("ArrivalHour"), utc_hour_start("eventDate").alias("EventHour"), "*"
    )
    hours = ["ArrivalHour", "EventHour"]
    parts = usage_totals(dated, ("call", "sms", "data"), hours)
    so_far = Window.partitionBy("EventHour", *USAGE_KEYS).orderBy("ArrivalHour")
    totals = parts.select(
        *hours, *USAGE_KEYS, F.min("_first").over(so_far).alias("_first"),
        *[F.sum(c).over(so_far).alias(c) for c in ("_duration", "_dated", "_bytes", "_rows")],
    )
    late = totals.where(F.col("ArrivalHour") > F.col("EventHour"))
    rows = usage_measures(late, subscribers, specials, hours)
    return rows.select(*hours, *[F.col(n).cast(t).alias(n) for n, t in SUMMARY_FIELDS])


def stamp_hour(summary: DataFrame, hour) -> DataFrame:
    """Prepend the integer Year, Month, Day and Hour of a UTC hour."""
    return summary.select(
        F.lit(hour.year).alias("Year"),
        F.lit(hour.month).alias("Month"),
        F.lit(hour.day).alias("Day"),
        F.lit(hour.hour).alias("Hour"),
        "*",
    )
