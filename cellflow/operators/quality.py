"""Feed and reference-list quality reports.

They expose what the summaries silently absorb: undecodable messages, resends
and double captures, capture gaps, late arrivals, keys missing from the
reference lists and keys listed twice.  Unknown-key reports are anti-joins of
*aggregated* feed keys against the list, so the feed is never joined row by
row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.functions.decode import is_undecodable
from cellflow.functions.timeutil import utc_hour_start
from cellflow.schemas import DECODED_COLUMNS

def validation_rules():
    """Validation rules in the order they are checked; the first failing one is the reason."""
    return [
        ("not_a_record", is_undecodable()),
        ("no_event_time", F.col("eventDate").isNull()),
        ("no_caller", F.col("fromNumber").isNull()),
        ("unknown_billing_type", ~F.coalesce(F.col("billingType").isin("call", "sms", "data"), F.lit(False))),
        (
            "no_measure",
            ((F.col("billingType") == "call") & F.col("duration").isNull())
            | ((F.col("billingType") == "data") & F.col("bytes").isNull()),
        ),
    ]


def validation_reason():
    """The first failing rule's name, or NULL for a valid record."""
    reason = None
    for name, failed in validation_rules():
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def validate_cdrs(decoded: DataFrame, keep_body: bool = False) -> DataFrame:
    """Every decoded record with ``valid`` and the first failing ``reason``.

    With ``keep_body`` the decoded frame must also carry ``body`` and the
    output keeps all decoded columns plus the raw body, for writing a clean
    table and a quarantine folder from one pass.
    """
    reason = validation_reason()
    extra = (["body"] + [c for c in DECODED_COLUMNS if c not in ("partition_id", "sequence_number", "enqueued_time")]) if keep_body else []
    return decoded.select(
        "partition_id",
        "sequence_number",
        "enqueued_time",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        *extra,
    )


ROUTE_COLUMN = "route"
CLEAN_ROUTE = "clean"
QUARANTINE_ROUTE = "quarantine"


def write_validated(decoded_with_body: DataFrame, root: str) -> tuple[str, str]:
    """Route every record in one pass: valid ones to a clean table, failures to quarantine.

    ``decoded_with_body`` is the decoded feed carrying the raw ``body``.  One
    write partitioned by route produces ``<root>/route=clean`` (decoded
    records) and ``<root>/route=quarantine`` (raw body and reason); the body
    is kept only for quarantined rows.  Returns the two folders; one that no
    record was routed to doesn't exist (:func:`read_validated` reads both).
    """
    reason = validation_reason()
    routed = decoded_with_body.select(
        *DECODED_COLUMNS,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("body"),
        F.when(reason.isNull(), F.lit(CLEAN_ROUTE)).otherwise(F.lit(QUARANTINE_ROUTE)).alias(ROUTE_COLUMN),
    )
    routed.write.mode("errorifexists").partitionBy(ROUTE_COLUMN).parquet(root)
    return f"{root}/{ROUTE_COLUMN}={CLEAN_ROUTE}", f"{root}/{ROUTE_COLUMN}={QUARANTINE_ROUTE}"


def read_validated(spark: SparkSession, root: str) -> DataFrame:
    """Every record that :func:`write_validated` routed: its envelope, ``valid`` and ``reason``."""
    shape = "partition_id int, sequence_number long, enqueued_time timestamp, reason string"
    rows = spark.read.schema(f"{shape}, {ROUTE_COLUMN} string").parquet(root)
    return rows.select(
        "partition_id", "sequence_number", "enqueued_time", (F.col(ROUTE_COLUMN) == CLEAN_ROUTE).alias("valid"), "reason"
    )


def write_quarantine(decoded_with_body: DataFrame, folder: str) -> str:
    """Write the messages that gave no CDR field, raw bytes kept, to their own folder."""
    quarantine_malformed(decoded_with_body).write.mode("errorifexists").parquet(folder)
    return folder


def quarantine_malformed(decoded_with_body: DataFrame) -> DataFrame:
    """Messages whose body gave no CDR field at all, with their raw bytes."""
    return decoded_with_body.where(is_undecodable()).select(
        "partition_id", "sequence_number", "enqueued_time", "body"
    )


def duplicate_messages(feed: DataFrame) -> DataFrame:
    """Bodies delivered two or more times.

    ``copies`` counts rows; ``messages`` counts distinct (partition_id,
    sequence_number) pairs, so ``copies - messages`` rows were captured twice
    and ``messages - 1`` were resent by the producer.  Grouping on the body
    hash plus the body itself keeps equal bodies together exactly.
    """
    keyed = feed.select(F.sha2(F.col("body"), 256).alias("_body_key"), "partition_id", "sequence_number")
    per_message = keyed.groupBy("_body_key", "partition_id", "sequence_number").agg(F.count(F.lit(1)).alias("_rows"))
    per_body = per_message.groupBy("_body_key").agg(
        F.sum("_rows").alias("copies"),
        F.count(F.lit(1)).alias("messages"),
        F.min(F.struct("partition_id", "sequence_number")).alias("_first"),
    )
    return per_body.where(F.col("copies") >= 2).select(
        F.col("_first.partition_id").alias("first_partition_id"),
        F.col("_first.sequence_number").alias("first_sequence_number"),
        F.col("copies").cast("long").alias("copies"),
        F.col("messages").cast("long").alias("messages"),
    )


def partition_sequence_gaps(feed: DataFrame) -> DataFrame:
    """Per hub partition: sequence range, distinct sequence numbers seen, and how many are missing."""
    distinct_seq = feed.select("partition_id", "sequence_number").distinct()
    ranges = distinct_seq.groupBy("partition_id").agg(
        F.min("sequence_number").alias("first_sequence"),
        F.max("sequence_number").alias("last_sequence"),
        F.count(F.lit(1)).alias("messages"),
    )
    return ranges.select(
        "partition_id",
        "first_sequence",
        "last_sequence",
        F.col("messages").cast("long").alias("messages"),
        (F.col("last_sequence") - F.col("first_sequence") + 1 - F.col("messages")).cast("long").alias("missing"),
    )


def capture_hour_spill(decoded: DataFrame) -> DataFrame:
    """Per arrival hour: records whose event time lies in the same, an earlier or a later hour."""
    arrival = utc_hour_start("enqueued_time")
    event = utc_hour_start("eventDate")
    rows = decoded.select(arrival.alias("arrival_hour"), event.alias("_event_hour"))
    e, a = F.col("_event_hour"), F.col("arrival_hour")
    return rows.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("cdr_count"),
        F.count(F.when(e == a, F.lit(1))).alias("same_hour"),
        F.count(F.when(e < a, F.lit(1))).alias("earlier_hour"),
        F.count(F.when(e > a, F.lit(1))).alias("later_hour"),
        F.count(F.when(e.isNull(), F.lit(1))).alias("no_event_time"),
    )


def arrival_delay_seconds():
    """Seconds from event time to arrival, with microsecond fraction."""
    return (F.unix_micros("enqueued_time") - F.unix_micros("eventDate")) / F.lit(1_000_000.0)


def late_arrivals(decoded: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Records that arrived more than ``threshold_seconds`` after their event time."""
    delay = arrival_delay_seconds()
    return decoded.where(F.col("eventDate").isNotNull() & (delay > threshold_seconds)).select(
        "partition_id", "sequence_number", "towerId", "billingType", "eventDate", "enqueued_time",
        delay.alias("delay_seconds"),
    )


def unknown_tower_report(decoded: DataFrame, towers: DataFrame) -> DataFrame:
    """Tower codes in the feed that match no tower exactly, with their traffic."""
    per_tower = decoded.where(F.col("towerId").isNotNull()).groupBy("towerId").agg(
        F.count(F.lit(1)).alias("cdr_count"),
        F.sum("bytes").cast("long").alias("total_bytes"),
        F.min("eventDate").alias("first_seen"),
        F.max("eventDate").alias("last_seen"),
    )
    known = towers.select(F.col("towerId").alias("_known")).where(F.col("_known").isNotNull())
    return per_tower.join(known, per_tower["towerId"] == known["_known"], "left_anti")


def unknown_subscriber_report(decoded: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Calling numbers in the feed that match no listed subscriber exactly."""
    per_caller = decoded.where(F.col("fromNumber").isNotNull()).groupBy("fromNumber").agg(
        F.count(F.lit(1)).alias("cdr_count"),
        F.min("eventDate").alias("first_seen"),
        F.max("eventDate").alias("last_seen"),
    )
    known = subscribers.select(F.col("SubscriberNumber").alias("_known")).where(F.col("_known").isNotNull())
    return per_caller.join(known, per_caller["fromNumber"] == known["_known"], "left_anti")


def unpriced_data_uris(decoded: DataFrame, specials: DataFrame, mb_divisor: int = 1024) -> DataFrame:
    """URIs with data usage that no offer with a rate covers, with the unpriced volume."""
    data = decoded.where((F.col("billingType") == "data") & F.col("uri").isNotNull())
    per_uri = data.groupBy("uri").agg(
        F.count(F.lit(1)).alias("data_rows"),
        (F.sum("bytes") / F.lit(float(mb_divisor))).alias("MB"),
    )
    priced = specials.where(F.col("uri").isNotNull() & F.col("costpermb").isNotNull()).select(
        F.col("uri").alias("_priced")
    )
    return per_uri.join(priced, per_uri["uri"] == priced["_priced"], "left_anti")


def dimension_key_duplicates(lists: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Keys listed two or more times, per reference list.

    ``lists`` maps a table name to (frame, key column).  ``distinct_rows``
    counts distinct whole rows among a key's rows (1: exact repeats only).
    """
    parts = []
    for name, (frame, key) in lists.items():
        whole = F.to_json(F.struct(*[F.col(c) for c in frame.columns]))
        keyed = frame.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("key_value"), whole.alias("_row"))
        counted = keyed.groupBy("key_value").agg(
            F.count(F.lit(1)).alias("row_count"), F.countDistinct("_row").alias("distinct_rows")
        )
        parts.append(counted.where(F.col("row_count") >= 2).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)
