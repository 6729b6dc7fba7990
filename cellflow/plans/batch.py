"""Batch jobs over a data folder holding the feed and the four reference lists.

Each job reads the tables it needs, decodes the feed, and composes the
operators; Spark prunes the feed scan to the columns each job touches.  To
run the same reports over an already decoded CDR table, build the frames with
``Tables(spark, data_dir, decoded=...)`` and call the operators, or use the
command line's ``--decoded`` option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.operators import approx, concurrency, conform, dashboard, joins, quality, summaries, traffic, usage, windows
from cellflow.plans.tables import Tables
from cellflow.schemas import ENVELOPE_COLUMNS
from cellflow.session import new_work_dir


# ---- decoding and enrichment ------------------------------------------------

def decoded_cdrs(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Every feed message decoded into the twelve CDR fields; bad messages stay as NULL rows."""
    return Tables(spark, data_dir, decoded).cdrs()


def cdrs_with_towers(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Each CDR with its tower's name, address, city and coordinates."""
    t = Tables(spark, data_dir, decoded)
    return joins.with_towers(t.cdrs(), t.towers())


def cdrs_with_subscribers(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Each CDR with its caller's subscriber-list rows."""
    t = Tables(spark, data_dir, decoded)
    return joins.with_subscribers(t.cdrs(), t.subscribers())


def cdrs_with_websites(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Each CDR with its website category."""
    t = Tables(spark, data_dir, decoded)
    return joins.with_websites(t.cdrs(), t.websites())


def cdrs_with_data_specials(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Each CDR with its data offer and rate."""
    t = Tables(spark, data_dir, decoded)
    return joins.with_data_specials(t.cdrs(), t.specials())


def enriched_cdrs(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """The wide CDR with tower, subscriber, website and offer attributes."""
    t = Tables(spark, data_dir, decoded)
    return joins.enrich(t.cdrs(), t.towers(), t.subscribers(), t.websites(), t.specials())


# ---- usage summaries --------------------------------------------------------

def call_summary(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """First call time and total duration per caller and called number."""
    t = Tables(spark, data_dir, decoded)
    return summaries.call_summary(t.cdrs(), t.subscribers())


def sms_summary(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """First message time and dated message count per sender and recipient."""
    t = Tables(spark, data_dir, decoded)
    return summaries.sms_summary(t.cdrs(), t.subscribers())


def data_usage_summary(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Priced data volume per subscriber, URI and offer."""
    t = Tables(spark, data_dir, decoded)
    return summaries.data_usage_summary(t.cdrs(), t.subscribers(), t.specials())


def subscriber_summary(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Calls, messages and priced data per subscriber in one twelve-column table."""
    t = Tables(spark, data_dir, decoded)
    return summaries.subscriber_summary(t.cdrs(), t.subscribers(), t.specials())


def windowed_call_summary(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Ten-minute call summary per tower, caller and callee, in the document layout."""
    t = Tables(spark, data_dir, decoded)
    return windows.windowed_call_summary(t.cdrs(), t.subscribers())


def windowed_call_summary_keyed(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Ten-minute call summary with its tower and window bounds as a stable key."""
    t = Tables(spark, data_dir, decoded)
    return windows.windowed_call_summary_keyed(t.cdrs(), t.subscribers())


def offer_revenue(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Priced volume, revenue and subscribers per data offer."""
    t = Tables(spark, data_dir, decoded)
    return usage.offer_revenue(t.cdrs(), t.subscribers(), t.specials())


# ---- traffic ----------------------------------------------------------------

def tower_traffic(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Total bytes and event count per tower name."""
    t = Tables(spark, data_dir, decoded)
    return traffic.tower_traffic(t.cdrs(), t.towers())


def city_traffic(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Records, data bytes and call seconds per city of the serving tower."""
    t = Tables(spark, data_dir, decoded)
    return traffic.city_traffic(t.cdrs(), t.towers())


def tower_hourly_traffic(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Hourly load per tower by event time."""
    return traffic.tower_hourly_traffic(Tables(spark, data_dir, decoded).cdrs())


def tower_billing_mix(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Share of calls, messages, data and other records per tower."""
    return traffic.tower_billing_mix(Tables(spark, data_dir, decoded).cdrs())


def tower_busy_hour(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Each tower's busiest event hour."""
    return traffic.tower_busy_hour(Tables(spark, data_dir, decoded).cdrs())


def zero_duration_calls_per_tower(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Share of zero-second calls per tower."""
    return traffic.zero_duration_calls_per_tower(Tables(spark, data_dir, decoded).cdrs())


def traffic_by_protocol_port(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Data sessions and bytes per protocol and port."""
    return traffic.traffic_by_protocol_port(Tables(spark, data_dir, decoded).cdrs())


def tower_peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most calls in progress at once on each tower, and since when; resent messages count once."""
    return concurrency.peak_concurrent_calls(conform.once_per_body(Tables(spark, data_dir).feed()))


def call_duration_histogram(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Calls and seconds per call-length bucket."""
    return traffic.call_duration_histogram(Tables(spark, data_dir, decoded).cdrs())


def hourly_billed_cost(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Billed cost and records per event hour and billing type."""
    return traffic.hourly_billed_cost(Tables(spark, data_dir, decoded).cdrs())


def billing_type_profile(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Records per billing type exactly as sent."""
    return traffic.billing_type_profile(Tables(spark, data_dir, decoded).cdrs())


def tower_window_traffic_batch(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Ten-minute records and bytes per tower over the whole feed (all windows)."""
    return windows.tower_window_traffic(Tables(spark, data_dir, decoded).cdrs())


# ---- subscribers and websites ----------------------------------------------

def subscriber_daily_usage(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Daily usage per calling number."""
    return usage.subscriber_daily_usage(Tables(spark, data_dir, decoded).cdrs())


def subscriber_segment_usage(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Usage per subscriber segment and plan."""
    t = Tables(spark, data_dir, decoded)
    return usage.subscriber_segment_usage(t.cdrs(), t.subscribers())


def website_category_usage(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Data volume, sessions and distinct users per website category."""
    t = Tables(spark, data_dir, decoded)
    return usage.website_category_usage(t.cdrs(), t.websites())


def first_last_seen(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """First and last activity, records and towers per calling number."""
    return usage.first_last_seen(Tables(spark, data_dir, decoded).cdrs())


def distinct_callees_per_caller(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Calls and distinct called numbers per caller."""
    return usage.distinct_callees_per_caller(Tables(spark, data_dir, decoded).cdrs())


def top_callers_by_duration(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """The 100 callers with the most call seconds."""
    return usage.top_callers_by_duration(Tables(spark, data_dir, decoded).cdrs())


def top_websites_by_volume(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """The 50 URIs with the most data bytes."""
    return usage.top_websites_by_volume(Tables(spark, data_dir, decoded).cdrs())


def multi_handset_subscribers(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Numbers seen with more than one handset."""
    return usage.multi_handset_subscribers(Tables(spark, data_dir, decoded).cdrs())


def inactive_subscribers(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Listed subscribers with no record in the feed."""
    t = Tables(spark, data_dir, decoded)
    return usage.inactive_subscribers(t.cdrs(), t.subscribers())


def sms_burst_senders(spark: SparkSession, data_dir: str, threshold: int = 20, decoded: str | None = None) -> DataFrame:
    """Senders with at least ``threshold`` messages in one ten-minute window."""
    return windows.sms_burst_senders(Tables(spark, data_dir, decoded).cdrs(), threshold)


def subscriber_tower_transitions(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Moves between towers from consecutive records of each number."""
    return usage.subscriber_tower_transitions(Tables(spark, data_dir, decoded).cdrs())


def reciprocal_call_pairs(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Pairs of numbers that called each other."""
    return usage.reciprocal_call_pairs(Tables(spark, data_dir, decoded).cdrs())


# ---- quality ----------------------------------------------------------------

def validate_cdrs(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Every message with its validity and first failing rule, after routing it to a clean or quarantine folder."""
    t = Tables(spark, data_dir, decoded)
    root = new_work_dir(spark, "validated")
    quality.write_validated(t.cdrs(keep=ENVELOPE_COLUMNS + ["body"]), root)
    return quality.read_validated(spark, root)


def quarantine_malformed_messages(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Messages that decode into no CDR field, written with raw bytes to their own folder and read back."""
    t = Tables(spark, data_dir, decoded)
    folder = quality.write_quarantine(t.cdrs(keep=ENVELOPE_COLUMNS + ["body"]), new_work_dir(spark, "quarantine"))
    return spark.read.parquet(folder)


def duplicate_messages(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Bodies delivered more than once, resends versus double captures."""
    return quality.duplicate_messages(Tables(spark, data_dir, decoded).feed())


def partition_sequence_gaps(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Sequence range and missing sequence numbers per hub partition."""
    return quality.partition_sequence_gaps(Tables(spark, data_dir, decoded).feed())


def capture_hour_spill(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Per arrival hour, records whose event time is in another hour."""
    return quality.capture_hour_spill(Tables(spark, data_dir, decoded).cdrs())


def late_arrivals(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Records that arrived more than ten minutes after their event time."""
    return quality.late_arrivals(Tables(spark, data_dir, decoded).cdrs())


def unknown_tower_report(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Tower codes missing from the tower list."""
    t = Tables(spark, data_dir, decoded)
    return quality.unknown_tower_report(t.cdrs(), t.towers())


def unknown_subscriber_report(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Calling numbers missing from the subscriber list."""
    t = Tables(spark, data_dir, decoded)
    return quality.unknown_subscriber_report(t.cdrs(), t.subscribers())


def unpriced_data_uris(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """URIs with data usage and no priced offer."""
    t = Tables(spark, data_dir, decoded)
    return quality.unpriced_data_uris(t.cdrs(), t.specials())


def dimension_key_duplicates(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Keys listed more than once in the reference lists."""
    t = Tables(spark, data_dir, decoded)
    return quality.dimension_key_duplicates(
        {
            "towers": (t.towers(), "towerId"),
            "subscribers": (t.subscribers(), "SubscriberNumber"),
            "websites": (t.websites(), "uri"),
            "dataspecials": (t.specials(), "uri"),
        }
    )


# ---- approximate statistics -------------------------------------------------

def approx_distinct_callers_per_tower(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Estimated distinct callers per tower."""
    return approx.approx_distinct_callers_per_tower(Tables(spark, data_dir, decoded).cdrs())


def approx_distinct_subscribers_per_hour(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Estimated active calling numbers per event hour."""
    return approx.approx_distinct_subscribers_per_hour(Tables(spark, data_dir, decoded).cdrs())


def approx_call_duration_quantiles(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Approximate median and 95th-percentile call duration per tower."""
    return approx.approx_call_duration_quantiles(Tables(spark, data_dir, decoded).cdrs())


def ingest_latency_quantiles(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Approximate median and 99th-percentile arrival delay per arrival hour."""
    return approx.ingest_latency_quantiles(Tables(spark, data_dir, decoded).cdrs())


def approx_heavy_hitter_uris(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """URIs holding at least 1% of data records."""
    return approx.heavy_hitter_uris(Tables(spark, data_dir, decoded).cdrs())


# ---- dashboard --------------------------------------------------------------

def dashboard_rows(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """The live dashboard record per message, handset ID blanked."""
    t = Tables(spark, data_dir, decoded)
    return dashboard.dashboard_rows(t.cdrs(), t.towers())


def dashboard_payloads(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Each dashboard record encoded as JSON text."""
    t = Tables(spark, data_dir, decoded)
    return dashboard.dashboard_payloads(dashboard.dashboard_rows(t.cdrs(), t.towers()))


# ---- graph, segments, lateness ----------------------------------------------

def call_graph_components(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Connected communities of the call graph, labelled by their smallest number."""
    from cellflow.operators.graph import call_edges, connected_components

    return connected_components(call_edges(Tables(spark, data_dir, decoded).cdrs()))


def caller_rank(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Link-ranking score of every number in the directed call graph."""
    from cellflow.operators.graph import call_edges, link_rank

    return link_rank(call_edges(Tables(spark, data_dir, decoded).cdrs()))


def subscriber_usage_segments(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Listed subscribers clustered into usage segments."""
    from cellflow.operators.segments import subscriber_usage_segments as segments

    t = Tables(spark, data_dir, decoded)
    return segments(t.cdrs(), t.subscribers())


def warm_late_call_drops(spark: SparkSession, data_dir: str, decoded: str | None = None) -> DataFrame:
    """Calls a one-minute-trigger windowed stream would drop as arriving after the watermark."""
    return windows.late_call_drops(Tables(spark, data_dir, decoded).cdrs())


def late_call_drops_by_trigger(
    spark: SparkSession, data_dir: str, trigger_seconds: int = 60, delay_seconds: int = 600, decoded: str | None = None
) -> DataFrame:
    """Calls the windowed stream drops for a micro-batch interval, with the watermark delay that would keep each."""
    drops = windows.late_call_drops(Tables(spark, data_dir, decoded).cdrs(), trigger_seconds, delay_seconds)
    behind = (F.unix_micros("watermark") - F.unix_micros("window_end")) / 1_000_000 + delay_seconds
    return drops.select(*ENVELOPE_COLUMNS, "towerId", "fromNumber", "toNumber", "eventDate", "duration", "window_end",
                        behind.alias("delay_needed_seconds"))
