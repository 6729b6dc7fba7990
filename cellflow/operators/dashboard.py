"""The live dashboard record and its JSON payload.

A dashboard record is a CDR with its tower's location.  The handset ID is
always blanked, and the coordinates travel as decimal text (which reads back
as the same double) because the dashboard's dataset declares them as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellflow.functions.payload import to_payload
from cellflow.operators.joins import DEFAULT_BROADCAST_ROWS, with_towers
from cellflow.schemas import DASHBOARD_COLUMNS

TRACE_COLUMNS = ["partition_id", "sequence_number"]


def dashboard_rows(cdrs: DataFrame, towers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One dashboard record per CDR and matching tower row, traced by partition and sequence."""
    enriched = with_towers(cdrs, towers, max_broadcast_rows)
    return enriched.select(
        *TRACE_COLUMNS,
        "towerId",
        "eventDate",
        F.col("Name").alias("towername"),
        F.col("Address").alias("toweraddress"),
        F.col("City").alias("towercity"),
        F.col("Longitude").cast("string").alias("towerlongitude"),
        F.col("Latitude").cast("string").alias("towerlatitude"),
        F.lit("").alias("imei"),
        "fromNumber",
        "toNumber",
        "billingType",
        "duration",
        "bytes",
        "protocol",
        "port",
        "uri",
        "cost",
    )


def dashboard_payloads(rows: DataFrame) -> DataFrame:
    """Encode each dashboard record as the one-element JSON array the dashboard accepts."""
    return rows.select(*TRACE_COLUMNS, to_payload(DASHBOARD_COLUMNS).alias("payload"))
