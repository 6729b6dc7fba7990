"""SQL access: name inputs and derived summaries as temporary views.

Analysts can then query the feed with ``spark.sql``.  The derived views are
the library's own operators, so SQL and DataFrame users see the same results,
and a view over a streaming frame is itself streaming (``spark.sql`` returns a
streaming DataFrame that can be written with ``writeStream``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.operators import summaries, windows
from cellflow.plans.tables import Tables


def register_views(**frames: DataFrame) -> None:
    """Register each frame as a temporary view named by its keyword."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)


def register_summary_views(
    spark: SparkSession, cdrs: DataFrame, subscribers: DataFrame, specials: DataFrame
) -> list[str]:
    """Register inputs and the derived usage summaries; returns the view names.

    Views: ``cdrs``, ``subscribers``, ``dataspecials``, ``subscriber_summary``
    (batch only), ``windowed_call_summary`` and ``windowed_call_summary_keyed``.
    """
    views = {
        "cdrs": cdrs,
        "subscribers": subscribers,
        "dataspecials": specials,
        "windowed_call_summary": windows.windowed_call_summary(cdrs, subscribers),
        "windowed_call_summary_keyed": windows.windowed_call_summary_keyed(cdrs, subscribers),
    }
    if not cdrs.isStreaming:
        views["subscriber_summary"] = summaries.subscriber_summary(cdrs, subscribers, specials)
    register_views(**views)
    return sorted(views)


STATEMENT_SQL = """
SELECT SubscriberNumber, min(EventDate) AS FirstUse, sum(CallDuration) AS CallDuration, sum(SMSCount) AS SMSCount,
       sum(MB) AS MB, sum(URICost) AS URICost, count(DISTINCT CalledNumber) AS CalledNumbers, count(DISTINCT URI) AS Websites
FROM subscriberSummary
GROUP BY SubscriberNumber
"""


def subscriber_statement_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """A usage statement per subscriber, asked in SQL of the view ``subscriberSummary``.

    That view is derived from the views ``cdrData``, ``subscribers`` and
    ``dataspecials``, which stay registered for further questions.
    """
    t = Tables(spark, data_dir)
    register_views(cdrData=t.cdrs(), subscribers=t.subscribers(), dataspecials=t.specials())
    derived = summaries.subscriber_summary(spark.table("cdrData"), spark.table("subscribers"), spark.table("dataspecials"))
    register_views(subscriberSummary=derived)
    return spark.sql(STATEMENT_SQL)
