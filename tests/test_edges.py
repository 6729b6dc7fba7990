"""Edges of storage and time: folder feeds, replays, empty hours, clock changes. All rows are made up."""

import datetime as dt

from helpers import BASE, cdr, feed_frame
from pyspark.sql import functions as F

from cellflow.functions.decode import decode_cdrs
from cellflow.functions.timeutil import format_utc_millis
from cellflow.operators import quality
from cellflow.schemas import ENVELOPE_COLUMNS
from cellflow.sinks import documents
from cellflow.sinks.files import replace_hour
from cellflow.sinks.versions import VersionedTable, read_current
from cellflow.sources.feed import read_event_stream


def _drained(stream, scratch, name):
    query = stream.writeStream.format("parquet").option("path", f"{scratch}/{name}").option(
        "checkpointLocation", f"{scratch}/{name}-checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    return stream.sparkSession.read.parquet(f"{scratch}/{name}").count()


def test_stream_reads_a_feed_stored_as_a_folder_or_as_a_file(spark, scratch):
    feed = feed_frame(spark, [cdr("T1", i, "call", "0700000001", "0700000002") for i in range(9)])
    feed.repartition(3).write.parquet(f"{scratch}/folder/cdr_feed.parquet")
    assert _drained(read_event_stream(spark, f"{scratch}/folder/cdr_feed.parquet"), scratch, "a") == 9
    feed.coalesce(1).write.parquet(f"{scratch}/one")
    part = next(f for f in spark.read.parquet(f"{scratch}/one").inputFiles())
    assert _drained(read_event_stream(spark, part), scratch, "b") == 9


def test_documents_of_jobs_with_other_checkpoints_survive_and_the_last_write_wins(spark, scratch):
    write = lambda rows, checkpoint: documents.write_batch(
        spark.createDataFrame(rows, "k string, v int").coalesce(1), f"{scratch}/docs", checkpoint, 0)
    write([("a", 1), ("b", 1)], "/first")
    write([("b", 2), ("c", 2)], "/second")
    assert {tuple(r) for r in documents.read_collection(spark, f"{scratch}/docs", ["k"]).collect()} == {("a", 1), ("b", 2), ("c", 2)}


def test_a_replayed_version_leaves_the_current_folder_alone(spark, scratch):
    table = VersionedTable(f"{scratch}/t")
    first = table.publish(spark.createDataFrame([(1,)], "n int"), 3)
    second = VersionedTable(f"{scratch}/t").publish(spark.createDataFrame([(2,)], "n int"), 3)
    assert first != second
    assert spark.read.parquet(first).first()[0] == 1
    assert read_current(spark, f"{scratch}/t").first()[0] == 2


def test_an_hour_rerun_without_rows_ends_empty(spark, scratch):
    rows = spark.createDataFrame([(2024, 1, "x"), (2024, 2, "y")], "Year int, Month int, v string")
    for month in (1, 2):
        replace_hour(rows.where(F.col("Month") == month), scratch + "/t", {"Year": 2024, "Month": month})
    replace_hour(rows.limit(0), scratch + "/t", {"Year": 2024, "Month": 1})
    assert [tuple(r) for r in spark.read.parquet(scratch + "/t").select("Year", "Month", "v").collect()] == [(2024, 2, "y")]


def test_validation_reads_feeds_without_valid_or_without_invalid_records(spark, scratch):
    good, bad = cdr("T1", 5, "call", "0700000001", "0700000002", 9), b"plain text"
    for i, (bodies, valid) in enumerate((([good], [True]), ([bad], [False]), ([good, bad], [True, False]))):
        quality.write_validated(decode_cdrs(feed_frame(spark, bodies), ENVELOPE_COLUMNS + ["body"]), f"{scratch}/{i}")
        got = quality.read_validated(spark, f"{scratch}/{i}").orderBy("sequence_number").collect()
        assert [r.valid for r in got] == valid


def test_utc_text_around_a_clock_change(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        at = int(dt.datetime(2026, 3, 29, 2, 30, 1, 234000, dt.timezone.utc).timestamp() * 1000)
        row = spark.range(1).select(format_utc_millis(F.timestamp_millis(F.lit(at)), "Europe/Berlin")).first()
        assert row[0] == "2026-03-29T02:30:01.234Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_bodies_that_are_not_strict_json_give_no_record(spark):
    bodies = [b"{'towerId':'T1'}", b'{"towerId":"T1","cost":NaN}']
    assert [r.towerId for r in decode_cdrs(feed_frame(spark, bodies, BASE)).collect()] == [None, None]
