"""Usage facts tied to the subscriber's plan in force at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellflow.operators.joins import spread_left_join


def subscriber_versions(subscribers: DataFrame) -> DataFrame:
    """The subscriber list as plan versions, each valid from ``PlanSince`` until before ``PlanUntil``.

    A number listed several times for one day has one version for it: the
    smallest Plan, then the smallest Segment, in code-point order with NULL
    last.  The last version has no end.  Rows without a number or an
    activation date are in force for nobody.
    """
    text = [F.col(c) for c in ("Plan", "Segment")]
    ranked = F.struct(*[column for c in text for column in (c.isNull(), c)])
    versions = (
        subscribers.where("SubscriberNumber IS NOT NULL AND ActivatedOn IS NOT NULL")
        .groupBy("SubscriberNumber", F.col("ActivatedOn").alias("PlanSince"))
        .agg(F.min(ranked).alias("first"))
    )
    following = Window.partitionBy("SubscriberNumber").orderBy("PlanSince")
    return versions.select(
        "SubscriberNumber", "PlanSince", F.lead("PlanSince").over(following).alias("PlanUntil"),
        F.col("first.Plan").alias("Plan"), F.col("first.Segment").alias("Segment"),
    )


def with_plan_in_force(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Hourly facts with PlanSince, Plan and Segment of the subscriber's version on their day.

    Versions of a number don't overlap, so every fact stays exactly one row;
    without a version in force the three columns are NULL.
    """
    day = F.make_date("Year", "Month", "Day")
    versions = versions.withColumnRenamed("SubscriberNumber", "_number")
    in_force = (F.col("PlanSince") <= day) & (F.col("PlanUntil").isNull() | (F.col("PlanUntil") > day))
    joined = spread_left_join(facts, versions, "SubscriberNumber", "_number", in_force)
    return joined.select(*facts.columns, "PlanSince", "Plan", "Segment")
