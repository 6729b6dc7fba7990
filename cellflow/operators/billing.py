"""Bills per listed subscriber, and the records that nobody can be billed for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.operators.conform import conform_number, conform_uri
from cellflow.operators.joins import spread_left_join


def listed_numbers(subscribers: DataFrame) -> DataFrame:
    """The distinct subscriber numbers in national form, as column ``listed``."""
    return subscribers.select(conform_number(F.col("SubscriberNumber")).alias("listed")).where("listed IS NOT NULL").distinct()


def subscriber_bills(cdrs: DataFrame, subscribers: DataFrame, specials: DataFrame) -> DataFrame:
    """One bill per listed subscriber with usage, from conformed CDRs.

    ``usage_cost`` sums the cost of the records.  ``data_charge`` is the data
    volume in units of 1024 bytes at the lowest rate offered for its website.
    """
    data = F.col("billingType") == "data"
    usage = cdrs.where("fromNumber IS NOT NULL").groupBy("fromNumber", F.when(data, F.col("uri")).alias("uri")).agg(
        F.count(F.lit(1)).alias("records"), F.sum("cost").alias("cost"), F.sum(F.when(data, F.col("bytes"))).alias("bytes")
    )
    rates = specials.select(conform_uri(F.col("uri")).alias("site"), "costpermb").where("site IS NOT NULL")
    rates = rates.groupBy("site").agg(F.min("costpermb").alias("rate"))
    charge = F.col("bytes") / 1024 * F.col("rate")
    totals = spread_left_join(usage, rates, "uri", "site").groupBy("fromNumber").agg(
        F.sum("records").alias("records"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("usage_cost"),
        F.coalesce(F.sum(charge), F.lit(0.0)).alias("data_charge"),
    )
    bills = totals.join(listed_numbers(subscribers), F.col("fromNumber") == F.col("listed"))
    return bills.select(
        F.col("listed").alias("SubscriberNumber"), "records", "usage_cost", "data_charge",
        (F.col("usage_cost") + F.col("data_charge")).alias("total"),
    )


def unbillable_cdrs(cdrs: DataFrame, subscribers: DataFrame) -> DataFrame:
    """The conformed CDRs that go on no bill, with the reason: ``no caller`` or ``caller not listed``."""
    unknown = cdrs.where("fromNumber IS NOT NULL").join(
        listed_numbers(subscribers), F.col("fromNumber") == F.col("listed"), "left_anti"
    )
    nobody = cdrs.where("fromNumber IS NULL")
    return nobody.withColumn("reason", F.lit("no caller")).unionByName(unknown.withColumn("reason", F.lit("caller not listed")))
