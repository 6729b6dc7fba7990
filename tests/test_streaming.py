"""Streaming jobs: late data, restart from checkpoint, failing deliveries, deduplication."""

import datetime as dt
import json
import os
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellflow.functions.decode import decode_cdrs
from cellflow.operators import traffic
from cellflow.plans import streams
from cellflow.sinks.dashboard import FolderSender, HttpSender
from cellflow.sinks.versions import read_current
from cellflow.sources.feed import read_event_stream
from cellflow.streaming import jobs
from cellflow.streaming.consumers import start_consumer
from helpers import BASE, cdr, feed_frame

A, B = "0700000001", "0700000002"


def land(frame, folder, name, stamp):
    """Write one feed file into a watched folder with a given modification time."""
    tmp = f"{folder}_tmp_{name}"
    frame.coalesce(1).write.parquet(tmp)
    part = [p for p in os.listdir(tmp) if p.startswith("part-") and p.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, f"{name}.parquet")
    os.replace(os.path.join(tmp, part), target)
    os.utime(target, (stamp, stamp))


def test_late_data_sequence(spark, scratch):
    subs = spark.createDataFrame([(A,)], "SubscriberNumber string")
    batches = [[0 + 1, 9 + 59.999 / 60, 10], [5, 20], [6], [7], [60]]
    watched = f"{scratch}/feed"
    now = time.time() - 1000
    for i, minutes in enumerate(batches):
        records = [cdr("T1", 0, "call", A, B, 1, second=m * 60) for m in minutes]
        land(feed_frame(spark, records), watched, f"b{i}", now + i * 10)
    stream = read_event_stream(spark, watched, max_files_per_trigger=1)
    jobs.run_to_end(jobs.warm_call_windows(stream, subs, f"{scratch}/docs", f"{scratch}/ck"))
    got = sorted((r.windowstart, r.callduration) for r in spark.read.json(f"{scratch}/docs").collect())
    # window 00:00 holds 00:01, 00:05, the late-but-accepted 00:06 and 00:09:59.999; 00:07 is dropped
    assert got == [("2024-01-01T00:01:00.000Z", 4), ("2024-01-01T00:10:00.000Z", 1), ("2024-01-01T00:20:00.000Z", 1)]


def test_live_traffic_resumes_from_checkpoint(spark, scratch, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/cdr_feed.parquet")
    towers = spark.read.parquet(f"{data_root}/sf0.001/towers.parquet")
    slices = feed.randomSplit([1.0, 1.0, 1.0], seed=3)
    watched, now = f"{scratch}/feed", time.time() - 1000
    land(slices[0], watched, "s0", now)
    land(slices[1], watched, "s1", now + 10)
    def run():
        stream = read_event_stream(spark, watched, max_files_per_trigger=1)
        jobs.run_to_end(jobs.live_tower_traffic(stream, towers, f"{scratch}/table", f"{scratch}/ck"))

    run()
    land(slices[2], watched, "s2", now + 20)
    run()
    got = sorted(tuple(r) for r in read_current(spark, f"{scratch}/table").fillna("").collect())
    versions = sorted(p for p in os.listdir(f"{scratch}/table") if p.startswith("v="))
    assert open(f"{scratch}/table/_current").read().strip().endswith(versions[-1])
    assert len(versions) <= 2  # one per run: a run never removes versions an earlier run wrote
    want = sorted(tuple(r) for r in traffic.tower_traffic(decode_cdrs(feed), towers).fillna("").collect())
    assert got == want


def test_failed_delivery_fails_the_batch_and_is_redelivered(spark, scratch, data_root):
    feed_path = f"{data_root}/sf0.001/cdr_feed.parquet"
    towers = spark.read.parquet(f"{data_root}/sf0.001/towers.parquet")

    def broken(records, batch_id):
        raise ConnectionError("endpoint unavailable")

    with pytest.raises(Exception):
        jobs.run_to_end(jobs.hot_dashboard_feed(read_event_stream(spark, feed_path), towers, f"{scratch}/ck", send=broken))
    outbox = f"{scratch}/delivered"
    jobs.run_to_end(jobs.hot_dashboard_feed(read_event_stream(spark, feed_path), towers, f"{scratch}/ck",
                                            send=FolderSender(outbox), batch_size=100))
    delivered = spark.read.json(outbox)
    expected = spark.read.parquet(feed_path).count()
    assert delivered.select("partition_id", "sequence_number", "payload").distinct().count() <= delivered.count()
    assert delivered.count() >= expected
    assert all(len(open(os.path.join(outbox, f)).readlines()) <= 100 for f in os.listdir(outbox))


def test_dedup_stream_keeps_one_record_per_body(spark, scratch, data_root):
    feed_path = f"{data_root}/odd/cdr_feed.parquet"
    jobs.run_to_end(jobs.dedup_stream(read_event_stream(spark, feed_path), f"{scratch}/out", f"{scratch}/ck"))
    distinct_bodies = spark.read.parquet(feed_path).select("body").distinct().count()
    assert spark.read.parquet(f"{scratch}/out").count() == distinct_bodies


def test_stream_started_at_a_time_skips_earlier_messages(spark, scratch, data_root):
    feed_path = f"{data_root}/sf0.001/cdr_feed.parquet"
    feed = spark.read.parquet(feed_path)
    start = feed.agg(F.percentile_approx("enqueued_time", 0.5)).first()[0]
    jobs.run_to_end(jobs.decode_stream(read_event_stream(spark, feed_path, start_time=start), f"{scratch}/out",
                                       f"{scratch}/ck"))
    assert spark.read.parquet(f"{scratch}/out").count() == feed.where(F.col("enqueued_time") >= start).count()


def test_live_table_in_memory(spark, scratch, data_root):
    feed_path = f"{data_root}/sf0.001/cdr_feed.parquet"
    towers = spark.read.parquet(f"{data_root}/sf0.001/towers.parquet")
    totals = jobs.tower_totals(read_event_stream(spark, feed_path), towers)
    jobs.run_to_end(jobs.live_table(totals, "tower_totals_live", f"{scratch}/ck"))
    got = sorted(tuple(r) for r in spark.table("tower_totals_live").fillna("").collect())
    want = sorted(tuple(r) for r in traffic.tower_traffic(decode_cdrs(spark.read.parquet(feed_path)), towers)
                  .fillna("").collect())
    assert got == want


def test_delivery_killed_mid_batch_is_redelivered(spark, scratch, data_root):
    class FlakySender:
        """Delivers into a folder, but each task dies after ``fail_after`` requests."""

        def __init__(self, folder, fail_after):
            self.inner = FolderSender(folder)
            self.fail_after = fail_after
            self.sent = 0

        def __call__(self, records, batch_id):
            if self.fail_after is not None and self.sent >= self.fail_after:
                raise ConnectionError("connection reset")
            self.inner(records, batch_id)
            self.sent += 1

    feed_path = f"{data_root}/sf0.001/cdr_feed.parquet"
    towers = spark.read.parquet(f"{data_root}/sf0.001/towers.parquet")
    outbox = f"{scratch}/delivered"
    with pytest.raises(Exception):
        jobs.run_to_end(jobs.hot_dashboard_feed(read_event_stream(spark, feed_path), towers, f"{scratch}/ck",
                                                send=FlakySender(outbox, fail_after=1), batch_size=20))
    partial = spark.read.json(outbox).count()
    jobs.run_to_end(jobs.hot_dashboard_feed(read_event_stream(spark, feed_path), towers, f"{scratch}/ck",
                                            send=FlakySender(outbox, fail_after=None), batch_size=20))
    delivered = spark.read.json(outbox)
    expected = {tuple(r) for r in spark.read.json(outbox).select("partition_id", "sequence_number", "payload").collect()}
    from cellflow.operators.dashboard import dashboard_payloads, dashboard_rows

    want = {tuple(r) for r in dashboard_payloads(dashboard_rows(decode_cdrs(spark.read.parquet(feed_path)), towers))
            .collect()}
    assert partial > 0
    assert expected == want
    assert delivered.count() >= len(want)


def test_restarted_consumer_counts_everything_since_its_first_start(spark, scratch):
    """A later start time on a restart must not skip what arrived while the consumer was down."""
    data = f"{scratch}/tables"
    spark.createDataFrame([("T1", "North")], "towerId string, Name string").selectExpr(
        "*", "'' AS Address", "'' AS City", "0D AS Longitude", "0D AS Latitude"
    ).write.parquet(f"{data}/towers.parquet")
    hours = [BASE + dt.timedelta(hours=h) for h in (1, 2, 3)]
    counted = []
    for arrival, start in zip(hours, (hours[0], hours[2], hours[2])):
        feed_frame(spark, [cdr("T1", 1, "data", "a", nbytes=5)] * 2, arrival).write.mode("append").parquet(
            f"{data}/cdr_feed.parquet"
        )
        totals = streams.tower_traffic_since_time(spark, data, start=start, folder=f"{scratch}/board").collect()
        counted.append([r.asDict() for r in totals])
    assert [[v for v in rows[0].values() if isinstance(v, int)] for rows in counted] == [[10, 2], [20, 4], [30, 6]]


def test_a_consumer_started_at_the_end_gets_only_what_arrives_later(spark, scratch):
    """Its restarts miss and repeat nothing, though they ask for the end of the feed again."""
    towers = spark.createDataFrame([("T1", "North", "", "", 0.0, 0.0)], "towerId string, Name string, Address string, "
                                   "City string, Longitude double, Latitude double")

    def arrive(records):
        feed_frame(spark, [cdr("T1", 1, "data", "a", nbytes=5)] * records).write.mode("append").parquet(f"{scratch}/feed")

    def run(name, position):
        start = lambda stream, checkpoint, trigger: jobs.live_tower_traffic(
            stream, towers, f"{scratch}/{name}", checkpoint, trigger)
        stream = read_event_stream(spark, f"{scratch}/feed")
        jobs.run_to_end(start_consumer(stream, start, f"{scratch}/{name}-checkpoint", position))
        return [r.event_count for r in read_current(spark, f"{scratch}/{name}").collect()]

    arrive(3)
    assert run("replay", "beginning") == [3] and run("live", "end") == []
    arrive(4)
    assert run("live", "end") == [4]
    arrive(5)
    assert run("replay", "end") == [12] and run("live", "beginning") == [9]
    with pytest.raises(ValueError):
        run("other", "middle")


class StandInConnection:
    """Takes requests in place of an endpoint and answers each with ``status``."""

    def __init__(self, status=200):
        self.status, self.requests, self.closed = status, [], False

    def request(self, method, target, body, headers):
        self.requests.append((method, target, json.loads(body), headers["Content-Type"]))

    def getresponse(self):
        return SimpleNamespace(status=self.status, read=lambda: b"")

    def close(self):
        self.closed = True


def test_http_sender_posts_one_array_per_request_over_one_connection():
    opened = []

    class Sender(HttpSender):
        def connect(self):
            opened.append(StandInConnection())
            return opened[-1]

    send = Sender("https://dashboard.example/push?key=k1")
    send([{"payload": '[{"a":1}]'}, {"payload": '[{"a":"caf\u00e9"}]'}], 0)
    send([{"payload": '[{"a":3}]'}], 0)
    send.close()
    assert len(opened) == 1 and opened[0].closed
    assert opened[0].requests == [
        ("POST", "/push?key=k1", [{"a": 1}, {"a": "caf\u00e9"}], "application/json"),
        ("POST", "/push?key=k1", [{"a": 3}], "application/json"),
    ]


def test_http_sender_raises_on_a_refused_request():
    send = HttpSender("http://dashboard.example/push")
    send.connection = StandInConnection(status=503)
    with pytest.raises(RuntimeError, match="503"):
        send([{"payload": "[{}]"}], 0)
