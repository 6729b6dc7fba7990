"""Ten-minute event-time summaries, for batch frames and watermarked streams.

Windows are tumbling, epoch-aligned and half-open: ``[t, t + 10 min)``.  The
same function serves a batch frame and a stream; on a stream the caller adds
the watermark (:func:`with_event_time`) so closed windows can be emitted once
in append mode and their state dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.timeutil import format_utc_millis
from cellflow.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcast
from cellflow.operators.summaries import subscriber_multiplicity
from cellflow.schemas import WINDOW_DOC_FIELDS

WINDOW = "600 seconds"
WATERMARK_DELAY = "600 seconds"


def with_event_time(cdrs: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermark ``eventDate``: rows later than ``delay`` behind the newest event are dropped."""
    return cdrs.withWatermark("eventDate", delay)


def windowed_call_summary_keyed(
    cdrs: DataFrame,
    subscribers: DataFrame,
    window: str = WINDOW,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per tower, caller, callee and window: first and last call time and total duration.

    Calls are rows with billingType exactly ``call`` and a known time; each
    counts once per subscriber-list row of its caller (once if unlisted).
    Carries the tower and window bounds, so every row has a stable key
    (towerId, window_start, subscriberid, callednumber) for keyed sinks.

    Calls are aggregated first and the per-caller multiplicity is applied to
    the aggregates, so on a stream the join touches only the windows being
    emitted, not every call.  A stream's multiplicity table is checkpointed
    once at start instead of being re-aggregated every micro-batch.
    """
    calls = cdrs.where((F.col("billingType") == "call") & F.col("eventDate").isNotNull())
    grouped = calls.groupBy("towerId", "fromNumber", "toNumber", F.window("eventDate", window).alias("w")).agg(
        F.min("eventDate").alias("first_call"),
        F.max("eventDate").alias("last_call"),
        F.sum("duration").alias("_duration"),
    )
    mult = subscriber_multiplicity(subscribers)
    if calls.isStreaming and mult.sparkSession.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        mult = mult.checkpoint()
    mult = bounded_broadcast(mult, max_broadcast_rows, bound_by=subscribers)
    grouped = grouped.join(mult, grouped["fromNumber"] == mult["SubscriberNumber"], "left").select(
        "towerId",
        "fromNumber",
        "toNumber",
        "w",
        "first_call",
        "last_call",
        (F.col("_duration") * F.coalesce(F.col("_sub_rows"), F.lit(1))).cast("long").alias("callduration"),
    )
    return grouped.select(
        "towerId",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.col("fromNumber").alias("subscriberid"),
        F.col("toNumber").alias("callednumber"),
        "first_call",
        "last_call",
        "callduration",
    )


def to_window_documents(keyed: DataFrame, session_time_zone: str = "UTC") -> DataFrame:
    """The document layout of the call summary.

    ``windowstart``/``windowend`` are the first and last *call* times of the
    group as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` UTC text, not the window bounds; the
    tower and window are grouping keys only, so rows may look identical.  The
    six SMS and data measures are typed NULLs.
    """
    filled = {
        "windowstart": format_utc_millis("first_call", session_time_zone),
        "windowend": format_utc_millis("last_call", session_time_zone),
        "billingtype": F.lit("call"),
        "subscriberid": F.col("subscriberid"),
        "callednumber": F.col("callednumber"),
        "callduration": F.col("callduration"),
    }
    return keyed.select(
        *[(filled[n] if n in filled else F.lit(None)).cast(t).alias(n) for n, t in WINDOW_DOC_FIELDS]
    )


def windowed_call_summary(
    cdrs: DataFrame,
    subscribers: DataFrame,
    window: str = WINDOW,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Ten-minute call duration per tower, caller and callee, in the document layout."""
    keyed = windowed_call_summary_keyed(cdrs, subscribers, window, max_broadcast_rows)
    tz = cdrs.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    return to_window_documents(keyed, tz)


def tower_window_traffic(cdrs: DataFrame, window: str = WINDOW) -> DataFrame:
    """Records and bytes per tower and ten-minute window (NULL tower is a group)."""
    dated = cdrs.where(F.col("eventDate").isNotNull())
    grouped = dated.groupBy("towerId", F.window("eventDate", window).alias("w")).agg(
        F.count(F.lit(1)).alias("cdr_count"),
        F.sum("bytes").cast("long").alias("total_bytes"),
    )
    return grouped.select(
        "towerId",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "cdr_count",
        "total_bytes",
    )


def sms_burst_senders(cdrs: DataFrame, threshold: int = 20, window: str = WINDOW) -> DataFrame:
    """Senders with at least ``threshold`` messages in one ten-minute window.

    Resends count.  ``recipients`` is the number of distinct non-NULL
    recipients in that window.
    """
    sms = cdrs.where(
        (F.col("billingType") == "sms") & F.col("fromNumber").isNotNull() & F.col("eventDate").isNotNull()
    )
    grouped = sms.groupBy("fromNumber", F.window("eventDate", window).alias("w")).agg(
        F.count(F.lit(1)).alias("sms_count"),
        F.countDistinct("toNumber").alias("recipients"),
    )
    return grouped.where(F.col("sms_count") >= threshold).select(
        "fromNumber", F.col("w.start").alias("window_start"), "sms_count", "recipients"
    )


def late_call_drops(
    cdrs: DataFrame,
    trigger_seconds: int = 60,
    delay_seconds: int = 600,
    window_seconds: int = 600,
) -> DataFrame:
    """Calls the windowed stream drops as late, for micro-batches cut every ``trigger_seconds`` of arrival.

    Model of the stream: messages arriving in the same ``trigger_seconds``
    interval form one micro-batch; after each batch the watermark becomes the
    latest call time seen so far minus ``delay_seconds``.  A call is dropped
    when its window had ended at or before the watermark that filters late
    rows in its batch -- the watermark as of two intervals earlier, since
    dropping lags window eviction by one batch.  The per-batch maxima form a
    small table (one row per arrival interval), so the running maximum is
    computed there and joined back.  The decoded calls are checkpointed once,
    so the feed is parsed a single time for both passes.
    """
    from pyspark.sql import Window

    from cellflow.functions.timeutil import window_start
    from cellflow.operators.joins import bounded_broadcast

    calls = cdrs.where((F.col("billingType") == "call") & F.col("eventDate").isNotNull()).select(
        "partition_id", "sequence_number", "towerId", "fromNumber", "toNumber", "eventDate", "duration", "enqueued_time",
        F.floor(F.unix_micros("enqueued_time") / (trigger_seconds * 1_000_000)).alias("_batch"),
    )
    # Both passes below read the calls: decode the feed once and keep the calls in the checkpoint folder.
    if calls.sparkSession.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        calls = calls.checkpoint()
    per_batch = calls.groupBy("_batch").agg(F.max("eventDate").alias("_max"))
    order = Window.orderBy("_batch")
    marks = per_batch.select(
        "_batch",
        F.max("_max").over(order.rangeBetween(Window.unboundedPreceding, -2)).alias("_seen"),
    ).select(
        "_batch",
        (F.col("_seen") - F.make_interval(secs=F.lit(delay_seconds))).alias("watermark"),
    )
    marks = bounded_broadcast(marks, bound_by=per_batch)
    start = window_start("eventDate", window_seconds)
    end = start + F.make_interval(secs=F.lit(window_seconds))
    joined = calls.join(marks, "_batch").select(
        "partition_id", "sequence_number", "towerId", "fromNumber", "toNumber", "eventDate", "duration", "enqueued_time",
        start.alias("window_start"), end.alias("window_end"), "watermark",
    )
    return joined.where(F.col("watermark").isNotNull() & (F.col("window_end") <= F.col("watermark")))
