"""Registered streaming runs: each reads the feed table as a stream, runs a
job from ``cellflow.streaming.jobs`` until the input is drained, and returns
what the job wrote.  Outputs and checkpoints live in a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellflow.plans.cold import earliest_arrival_hour
from cellflow.plans.tables import Tables
from cellflow.schemas import CDR_COLUMNS, DECODED_COLUMNS, WINDOW_DOC_FIELDS
from cellflow.session import new_work_dir
from cellflow.sinks import documents
from cellflow.sinks.dashboard import FolderSender
from cellflow.sinks.versions import read_current
from cellflow.sources.feed import first_start_time, read_event_stream
from cellflow.streaming import jobs

DOC_SCHEMA = T.StructType([T.StructField(n, t) for n, t in WINDOW_DOC_FIELDS])
PAYLOAD_SCHEMA = "partition_id int, sequence_number bigint, payload string"


def _table_stream(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return read_event_stream(spark, Tables(spark, data_dir).path("cdr_feed"), **kw)


# ---- decoded feeds ----------------------------------------------------------

def decode_cdr_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a Parquet folder of decoded CDRs and read it back."""
    work = new_work_dir(spark, "decode-stream")
    jobs.run_to_end(jobs.decode_stream(_table_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*DECODED_COLUMNS)


def enriched_cdr_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, join the four lists, and read the wide records back."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "enriched-stream")
    query = jobs.enriched_stream(
        _table_stream(spark, data_dir), t.towers(), t.subscribers(), t.websites(), t.specials(),
        f"{work}/out", f"{work}/checkpoint",
    )
    jobs.run_to_end(query)
    columns = DECODED_COLUMNS + ["Name", "Address", "City", "Longitude", "Latitude", "SubscriberNumber", "Plan",
                                 "Segment", "ActivatedOn", "Category", "offer", "costpermb"]
    return spark.read.parquet(f"{work}/out").select(*columns)


def dedup_cdr_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, decode each distinct body once, and read the records back."""
    work = new_work_dir(spark, "dedup-stream")
    jobs.run_to_end(jobs.dedup_stream(_table_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select(*CDR_COLUMNS)


# ---- live tower totals ------------------------------------------------------

def live_tower_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running tower totals over the whole feed, read from the published table."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "live-traffic")
    jobs.run_to_end(jobs.live_tower_traffic(_table_stream(spark, data_dir), t.towers(), f"{work}/table",
                                            f"{work}/checkpoint"))
    return read_current(spark, f"{work}/table")


def live_tower_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running tower totals as a table of the session, for ad-hoc queries beside the stream.

    The table holds one row per tower name, in driver memory.
    """
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "live-table")
    name = f"live_tower_traffic_{uuid.uuid4().hex}"
    jobs.run_to_end(jobs.live_table(jobs.tower_totals(_table_stream(spark, data_dir), t.towers()), name, f"{work}/checkpoint"))
    return spark.table(name)


def tower_traffic_since_time(spark: SparkSession, data_dir: str, start=None, folder: str | None = None) -> DataFrame:
    """Running tower totals of a stream started at arrival time ``start``.

    Default start: one hour after the earliest arrival hour.  A consumer that
    runs again and again keeps its totals and progress in ``folder``: a later
    run resumes there and counts everything since the first start time,
    whatever ``start`` says then.  Without one, each run starts afresh.
    """
    t = Tables(spark, data_dir)
    if start is None:
        start = earliest_arrival_hour(t.feed()) + timedelta(hours=1)
    work = folder or new_work_dir(spark, "traffic-since")
    start = first_start_time(spark, f"{work}/checkpoint", start)
    stream = _table_stream(spark, data_dir, start_time=start)
    jobs.run_to_end(jobs.live_tower_traffic(stream, t.towers(), f"{work}/table", f"{work}/checkpoint"))
    return read_current(spark, f"{work}/table")


# ---- warm path --------------------------------------------------------------

def warm_call_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed ten-minute call windows from one pass over the feed, read back from the JSON documents."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "warm-windows")
    jobs.run_to_end(jobs.warm_call_windows(_table_stream(spark, data_dir), t.subscribers(), f"{work}/docs",
                                           f"{work}/checkpoint"))
    return spark.read.schema(DOC_SCHEMA).json(f"{work}/docs")


def window_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed call windows upserted by key; the batch is replayed once to show it updates in place."""
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "window-upsert")
    collection = f"{work}/collection"
    jobs.run_to_end(jobs.window_documents_upsert(_table_stream(spark, data_dir), t.subscribers(), collection,
                                                 f"{work}/checkpoint"))
    # A rerun from a fresh checkpoint replays every window; keys must stay unique.
    jobs.run_to_end(jobs.window_documents_upsert(_table_stream(spark, data_dir), t.subscribers(), collection,
                                                 f"{work}/checkpoint-rerun"))
    return documents.read_collection(spark, collection, jobs.WINDOW_DOCUMENT_KEY)


def tower_window_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed ten-minute tower windows from one pass over the feed, read back from Parquet."""
    work = new_work_dir(spark, "tower-windows")
    jobs.run_to_end(jobs.tower_window_traffic(_table_stream(spark, data_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select("towerId", "window_start", "window_end", "cdr_count", "total_bytes")


# ---- hot path ---------------------------------------------------------------

def hot_dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every dashboard payload of the feed in batches, and return what the endpoint received.

    The endpoint is a folder under the session's shared checkpoint folder that
    takes each request as a file.
    """
    t = Tables(spark, data_dir)
    work = new_work_dir(spark, "hot-feed")
    jobs.run_to_end(jobs.hot_dashboard_feed(_table_stream(spark, data_dir), t.towers(), f"{work}/checkpoint",
                                            send=FolderSender(f"{work}/received")))
    return spark.read.schema(PAYLOAD_SCHEMA).json(f"{work}/received").select("partition_id", "sequence_number", "payload")
