"""The hourly capture archive: Avro files in yyyy/MM/dd/HH/<namespace>/<feed>/*/*/ folders."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cellflow.sources.capture import EmptyHourError, capture_hour_glob, read_capture_hour, truncate_to_hour

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def test_reads_only_the_requested_hour(spark, data_root, scratch):
    feed = spark.read.parquet(f"{data_root}/sf0.001/cdr_feed.parquet")
    hours = [r[0] for r in feed.select(F.date_trunc("hour", "enqueued_time")).distinct().orderBy(1).limit(2).collect()]
    for hour in hours:
        rows = feed.where(F.date_trunc("hour", "enqueued_time") == F.lit(hour))
        folder = capture_hour_glob(scratch, truncate_to_hour(hour), "ns", "towerfeed").replace("/*/*/*.avro", "/0/1")
        rows.write.format(AVRO).save(folder)
    got = read_capture_hour(spark, hours[1].isoformat() + "Z", root=scratch, namespace="ns", feed="towerfeed")
    want = feed.where(F.date_trunc("hour", "enqueued_time") == F.lit(hours[1]))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_missing_hour_fails(spark, scratch):
    with pytest.raises(Exception):
        read_capture_hour(spark, "2030-01-01T00:00:00Z", root=scratch, namespace="ns", feed="towerfeed")


def test_empty_hour_of_a_table_fails(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/cdr_feed.parquet")
    with pytest.raises(EmptyHourError):
        read_capture_hour(spark, "2030-01-01T00:00:00Z", table=feed)


def test_instant_truncates_to_utc_hour():
    assert truncate_to_hour("2026-03-02T13:25:00+02:00").isoformat() == "2026-03-02T11:00:00+00:00"


def test_hourly_job_over_the_archive(spark, data_root, scratch):
    from cellflow.plans import cold
    from cellflow.plans.tables import Tables

    t = Tables(spark, f"{data_root}/sf0.001")
    feed = t.feed()
    hour = cold.earliest_arrival_hour(feed)
    rows = feed.where((F.col("enqueued_time") >= F.lit(hour)) & (F.col("enqueued_time") < F.lit(hour + timedelta(hours=1))))
    folder = capture_hour_glob(f"{scratch}/archive", hour, "ns", "towerfeed").replace("/*/*/*.avro", "/0/0")
    rows.write.format(AVRO).save(folder)
    path = cold.publish_hourly_summary_from_archive(
        spark, f"{scratch}/archive", "ns", "towerfeed", t.subscribers(), t.specials(), hour, f"{scratch}/out")
    from_archive = spark.read.parquet(path)
    from_table = cold.hourly_summary(feed, t.subscribers(), t.specials(), hour)
    assert from_archive.count() == from_table.count()
    assert from_archive.exceptAll(from_table).count() == 0


def test_validation_routes_every_record_once(spark, data_root, scratch):
    from cellflow.functions.decode import decode_cdrs
    from cellflow.operators.quality import validate_cdrs, write_validated

    feed = spark.read.parquet(f"{data_root}/odd/cdr_feed.parquet")
    decoded = decode_cdrs(feed, keep=["partition_id", "sequence_number", "enqueued_time", "body"])
    clean, quarantined = write_validated(decoded, f"{scratch}/routed")
    c, q = spark.read.parquet(clean), spark.read.parquet(quarantined)
    assert c.count() + q.count() == feed.count()
    assert c.where(F.col("body").isNotNull()).count() == 0
    assert q.where(F.col("body").isNull() | F.col("reason").isNull()).count() == 0
    reasons = {r.reason: r["count"] for r in validate_cdrs(decoded).where("NOT valid").groupBy("reason").count().collect()}
    assert reasons == {r.reason: r["count"] for r in q.groupBy("reason").count().collect()}
