"""Streaming jobs over the tower feed.

Every job takes a streaming feed frame (see ``sources.read_event_stream``), a
checkpoint folder and an output location, and returns the started query.
Checkpoints keep source offsets and operator state, so a job stopped or
killed at any point resumes where it left off: file and Parquet sinks commit
each micro-batch exactly once; the dashboard delivery is at-least-once.

Triggers: pass ``trigger={"availableNow": True}`` to drain what is there and
stop, or ``{"processingTime": "10 seconds"}`` for a continuously running job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellflow.functions.decode import decode_cdrs
from cellflow.operators import dashboard as dash
from cellflow.operators import joins, windows
from cellflow.schemas import CDR_COLUMNS
from cellflow.sinks import documents
from cellflow.sinks.dashboard import Sender, deliver
from cellflow.sinks.versions import VersionedTable


def _start(writer, trigger: dict | None, checkpoint: str, name: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def decode_stream(feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode every message and append the CDRs to a Parquet folder."""
    return _start(decode_cdrs(feed).writeStream.format("parquet").option("path", out).outputMode("append"),
                  trigger, checkpoint)


def enriched_stream(
    feed: DataFrame,
    towers: DataFrame,
    subscribers: DataFrame,
    websites: DataFrame,
    specials: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode, join the four static lists and append wide records to a Parquet folder."""
    wide = joins.enrich(decode_cdrs(feed), towers, subscribers, websites, specials)
    return _start(wide.writeStream.format("parquet").option("path", out).outputMode("append"), trigger, checkpoint)


def dedup_stream(
    feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, within: str | None = None
) -> StreamingQuery:
    """Decode each distinct message body once and append the CDRs to a Parquet folder.

    Copies are rows with identical body bytes.  Deduplication state is keyed
    by the body's SHA-256 (32 bytes per distinct body, not the body itself).
    By default copies are dropped over the whole stream, which keeps one key
    per distinct body forever -- use a disk-backed state store (RocksDB) at
    scale.  With ``within`` (for example ``"10 minutes"``) only copies that
    arrive within that time of each other are dropped and state expires with
    a watermark on ``enqueued_time``.
    """
    keyed = feed.select(F.sha2(F.col("body"), 256).alias("_body_key"), "enqueued_time", "body")
    if within:
        keyed = keyed.withWatermark("enqueued_time", within).dropDuplicatesWithinWatermark(["_body_key"])
    else:
        keyed = keyed.dropDuplicates(["_body_key"])
    decoded = decode_cdrs(keyed, keep=[]).select(*CDR_COLUMNS)
    return _start(decoded.writeStream.format("parquet").option("path", out).outputMode("append"), trigger, checkpoint)


def write_documents(
    docs: DataFrame,
    out: str,
    checkpoint: str,
    fmt: str = "json",
    options: dict[str, str] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append a stream of documents to a document sink (a JSON folder by default).

    ``fmt`` and ``options`` select another sink format, for example a
    document-store connector installed on the cluster.
    """
    writer = docs.writeStream.format(fmt).options(**(options or {})).outputMode("append")
    if fmt in ("json", "parquet", "csv", "orc", "text"):
        writer = writer.option("path", out)
    return _start(writer, trigger, checkpoint)


def live_table(result: DataFrame, name: str, checkpoint: str, output_mode: str = "complete",
               trigger: dict | None = None) -> StreamingQuery:
    """Keep a small streaming result queryable as ``spark.table(name)`` (in driver memory).

    For results bounded by a small key set only, such as totals per tower name.
    """
    writer = result.writeStream.format("memory").outputMode(output_mode)
    return _start(writer, trigger, checkpoint, name)


def tower_totals(feed: DataFrame, towers: DataFrame) -> DataFrame:
    """Streaming total bytes and event count per tower name (state: one row per name)."""
    enriched = joins.with_towers(decode_cdrs(feed, keep=[]), towers)
    return enriched.groupBy("Name").agg(
        F.sum("bytes").cast("long").alias("total_bytes"), F.count(F.lit(1)).alias("event_count")
    ).select("total_bytes", "event_count", "Name")


def live_tower_traffic(
    feed: DataFrame,
    towers: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running total bytes and event count per tower name, no window.

    State holds one row per tower name.  After each micro-batch the complete
    current totals are published as a new version of the table at ``table``;
    read it with :func:`cellflow.sinks.versions.read_current`, which always
    sees a complete version.
    """
    totals = tower_totals(feed, towers)
    versions = VersionedTable(table)

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.publish(batch, batch_id)

    return _start(totals.writeStream.outputMode("complete").foreachBatch(publish), trigger, checkpoint)


def warm_call_windows(
    feed: DataFrame,
    subscribers: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None = None,
    delay: str = windows.WATERMARK_DELAY,
    window: str = windows.WINDOW,
) -> StreamingQuery:
    """Ten-minute call summaries, each closed window appended once as JSON documents.

    Event time is the ``eventDate`` of calls with a ``delay`` watermark (other
    records don't move it); a window is written when the watermark passes its end and its state is then dropped.
    Calls arriving after that are dropped (see ``late_call_drops``).
    """
    calls = windows.with_event_time(decode_cdrs(feed, keep=[]).where("billingType = 'call'"), delay)
    keyed = windows.windowed_call_summary_keyed(calls, subscribers, window)
    tz = feed.sparkSession.conf.get("spark.sql.session.timeZone", "UTC")
    docs = windows.to_window_documents(keyed, tz)
    return write_documents(docs, out, checkpoint, trigger=trigger)


WINDOW_DOCUMENT_KEY = ["towerId", "window_start", "subscriberid", "callednumber"]


def window_documents_upsert(
    feed: DataFrame,
    subscribers: DataFrame,
    collection: str,
    checkpoint: str,
    trigger: dict | None = None,
    delay: str = windows.WATERMARK_DELAY,
) -> StreamingQuery:
    """Closed ten-minute call windows upserted by (tower, window, caller, callee)."""
    calls = windows.with_event_time(decode_cdrs(feed, keep=[]).where("billingType = 'call'"), delay)
    keyed = windows.windowed_call_summary_keyed(calls, subscribers)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        documents.write_batch(batch, collection, checkpoint, batch_id)

    return _start(keyed.writeStream.outputMode("append").foreachBatch(upsert), trigger, checkpoint)


def tower_window_traffic(
    feed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None, delay: str = windows.WATERMARK_DELAY
) -> StreamingQuery:
    """Ten-minute records and bytes per tower, each closed window appended once to Parquet."""
    cdrs = windows.with_event_time(decode_cdrs(feed, keep=[]), delay)
    traffic = windows.tower_window_traffic(cdrs)
    return _start(traffic.writeStream.format("parquet").option("path", out).outputMode("append"), trigger, checkpoint)


def hot_dashboard_feed(
    feed: DataFrame,
    towers: DataFrame,
    checkpoint: str,
    send: Sender | None = None,
    outbox: str | None = None,
    trigger: dict | None = None,
    batch_size: int = 500,
) -> StreamingQuery:
    """Decode, add tower location, blank the handset ID and deliver each record to the dashboard.

    Deliver either with ``send`` (called from the executors with batches of
    ``batch_size`` records, e.g. :class:`~cellflow.sinks.dashboard.HttpSender`)
    or into ``outbox``, a folder that receives one JSON folder per micro-batch
    (rewritten if the batch is replayed).  A failed send fails the micro-batch,
    which is retried from the checkpoint: delivery is at-least-once.
    """
    if (send is None) == (outbox is None):
        raise ValueError("give exactly one of send or outbox")
    payloads = dash.dashboard_payloads(dash.dashboard_rows(decode_cdrs(feed), towers))

    def push(batch: DataFrame, batch_id: int) -> None:
        if outbox is not None:
            batch.write.mode("overwrite").json(documents.batch_folder(outbox, checkpoint, batch_id))
        else:
            deliver(batch, send, batch_id, batch_size)

    return _start(payloads.writeStream.outputMode("append").foreachBatch(push), trigger, checkpoint)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


__all__ = [
    "write_documents",
    "live_table",
    "tower_totals",
    "decode_stream",
    "enriched_stream",
    "dedup_stream",
    "live_tower_traffic",
    "warm_call_windows",
    "window_documents_upsert",
    "tower_window_traffic",
    "hot_dashboard_feed",
    "run_to_end",
]
