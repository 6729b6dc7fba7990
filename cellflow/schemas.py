"""Schemas shared by batch and streaming code.

The CDR is declared once here; every decoder, stream and summary uses it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve fields of a call detail record, in message order.
CDR_FIELDS = [
    ("towerId", T.StringType()),
    ("eventDate", T.TimestampType()),
    ("imei", T.StringType()),
    ("fromNumber", T.StringType()),
    ("toNumber", T.StringType()),
    ("billingType", T.StringType()),
    ("duration", T.IntegerType()),
    ("bytes", T.IntegerType()),
    ("protocol", T.IntegerType()),
    ("port", T.IntegerType()),
    ("uri", T.StringType()),
    ("cost", T.DoubleType()),
]
CDR_COLUMNS = [name for name, _ in CDR_FIELDS]
CDR_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CDR_FIELDS])

# The schema the JSON reader is given: eventDate is read as text and converted
# by a strict ISO-8601 rule afterwards (see functions.decode).
CDR_WIRE_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType() if n == "eventDate" else t, True) for n, t in CDR_FIELDS]
)

# Envelope of one captured feed message (stream or hourly archive).
FEED_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.LongType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("enqueued_time", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("body", T.BinaryType()),
    ]
)

# Envelope columns carried in front of every decoded record.
ENVELOPE_COLUMNS = ["partition_id", "sequence_number", "enqueued_time"]
DECODED_COLUMNS = ENVELOPE_COLUMNS + CDR_COLUMNS

TOWER_COLUMNS = ["Name", "Address", "City", "Longitude", "Latitude"]
SUBSCRIBER_COLUMNS = ["SubscriberNumber", "Plan", "Segment", "ActivatedOn"]
WEBSITE_COLUMNS = ["Category"]
SPECIAL_COLUMNS = ["offer", "costpermb"]

# The subscriber usage summary layout: calls, messages and priced data in one table.
SUMMARY_FIELDS = [
    ("EventDate", T.TimestampType()),
    ("BillingType", T.StringType()),
    ("SubscriberNumber", T.StringType()),
    ("CalledNumber", T.StringType()),
    ("CallDuration", T.LongType()),
    ("SMSCount", T.LongType()),
    ("URI", T.StringType()),
    ("MB", T.DoubleType()),
    ("CostPerMB", T.DoubleType()),
    ("URICost", T.DoubleType()),
    ("Dataplan", T.StringType()),
    ("DataOffer", T.StringType()),
]
SUMMARY_COLUMNS = [n for n, _ in SUMMARY_FIELDS]
HOUR_COLUMNS = ["Year", "Month", "Day", "Hour"]

# The document layout of the ten-minute call summary.
WINDOW_DOC_FIELDS = [
    ("windowstart", T.StringType()),
    ("windowend", T.StringType()),
    ("billingtype", T.StringType()),
    ("subscriberid", T.StringType()),
    ("callednumber", T.StringType()),
    ("callduration", T.LongType()),
    ("smscount", T.LongType()),
    ("uri", T.StringType()),
    ("mb", T.DoubleType()),
    ("costpermb", T.DoubleType()),
    ("uricost", T.DoubleType()),
    ("dataoffer", T.StringType()),
]

# The live dashboard record: field names and order the dashboard expects.
DASHBOARD_COLUMNS = [
    "towerId", "eventDate", "towername", "toweraddress", "towercity",
    "towerlongitude", "towerlatitude", "imei", "fromNumber", "toNumber",
    "billingType", "duration", "bytes", "protocol", "port", "uri", "cost",
]

# Billing types the usage summaries keep, compared exactly.
SUMMARISED_BILLING_TYPES = ("call", "sms", "data")
