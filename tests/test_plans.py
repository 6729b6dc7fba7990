"""Plan shape: one feed scan per summary, no Python in batch transforms, pushed-down hour filter."""

import pytest

from cellflow.plans import batch
from cellflow.plans.tables import Tables
from cellflow.sources.capture import read_capture_hour


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["subscriber_summary", "call_summary", "data_usage_summary", "windowed_call_summary"])
def test_summary_scans_the_feed_once(spark, data_root, name):
    text = plan_text(getattr(batch, name)(spark, f"{data_root}/sf0.001"))
    assert text.count("cdr_feed.parquet") == 1


@pytest.mark.parametrize("name", ["subscriber_summary", "enriched_cdrs", "tower_traffic", "subscriber_tower_transitions",
                                  "multi_handset_subscribers", "dashboard_payloads", "validate_cdrs"])
def test_no_python_in_batch_transforms(spark, data_root, name):
    text = plan_text(getattr(batch, name)(spark, f"{data_root}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text


def test_capture_hour_filter_reaches_the_scan(spark, data_root):
    feed = Tables(spark, f"{data_root}/sf0.01").feed()
    hour = read_capture_hour(spark, "2026-03-02T13:25:00Z", table=feed)
    text = plan_text(hour)
    assert "PushedFilters" in text and "enqueued_time" in text.split("PushedFilters")[1][:300]


def test_feed_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(batch.partition_sequence_gaps(spark, f"{data_root}/sf0.001"))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "body" not in schema and "partition_id" in schema
