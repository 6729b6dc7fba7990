"""Decode feed message bodies into typed CDR columns.

Decoding never drops or fails a row: a field that is missing, wrongly typed or
unreadable becomes NULL on its own, and a body that is not one JSON object
gives NULL in all twelve fields.  The work is one ``from_json`` per row inside
the JVM, so it scales with the scan and keeps bad messages visible downstream.

Rules, all enforced by the JSON reader and one strict time conversion:

* a field is read only from a key of exactly its name (case matters);
* strings keep their exact text, and a JSON number in a string field becomes
  its text as written (the reader's own rendering of a float, such as
  ``1.0E7`` for ``10000000.0``, is replaced by the written text); true, false,
  objects and arrays are no text and give NULL;
* ``duration``, ``bytes``, ``protocol`` and ``port`` accept 32-bit JSON
  integers only; ``cost`` accepts any JSON number;
* ``eventDate`` accepts ISO-8601 date-time text (``T`` or a space between
  date and time); ``Z`` or an offset is converted to UTC, no zone means UTC,
  and fractions past microseconds are truncated;
* nothing but JSON white space may stand beside the object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.schemas import CDR_COLUMNS, CDR_WIRE_SCHEMA, ENVELOPE_COLUMNS

# ISO-8601 date-time text: date, 'T' or space, hours and minutes, optional
# seconds and fraction, optional zone (Z or +hh:mm / -hh:mm).
ISO_DATETIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
    r"(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
ZONE_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
STRING_FIELDS = ("towerId", "imei", "fromNumber", "toNumber", "billingType", "uri")
# Shape of a float as the JSON reader renders it into a string field (Java notation, e.g. 1.0E7).
FLOAT_TEXT_PATTERN = r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"
# A string field's key before a value that is neither text nor number nor null.
OTHER_VALUE_PATTERN = f'"({"|".join(STRING_FIELDS)})"' + r"[ \t\n\r]*:[ \t\n\r]*(?=[tf{\[])"


def _number_as_written(text: Column, key: str) -> Column:
    """The text of the JSON number stored under ``key``, as written in the body ('' if there is a text)."""
    return F.regexp_extract(
        text, r'"' + key + r'"[ \t\n\r]*:[ \t\n\r]*(?:"|(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)[ \t\n\r]*[,}])', 1
    )


def _string_field(text: Column, key: str) -> Column:
    """A string field; a float number keeps the text it was written with, not the reader's rendering."""
    value = F.col(f"_cdr.{key}")
    written = _number_as_written(text, key)
    looks_float = value.contains(".") & value.rlike(FLOAT_TEXT_PATTERN)
    return F.when(looks_float & (written != ""), written).otherwise(value)


def _without_other_values(text: Column) -> Column:
    """The body with true, false, objects and arrays in string fields moved to keys that aren't read.

    The JSON reader would turn them into text.  Few bodies can hold any, and only those are searched.
    """
    one_brace = F.octet_length(F.substring_index(text, "{", 2)) == F.octet_length(text)
    plain = one_brace & ~(text.contains("true") | text.contains("false") | text.contains("["))
    return F.when(plain, text).otherwise(F.regexp_replace(text, OTHER_VALUE_PATTERN, '"not text: $1":'))


# JSON white space, which may follow the object.
JSON_WHITESPACE = " \t\n\r"

# Strict JSON: no single-quoted text, and no NaN or Infinity among the numbers.  Event time is
# read as text and converted separately, so no time zone option applies.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_body(column: str = "body") -> Column:
    """The message payload as UTF-8 text."""
    return F.col(column).cast("string")


def _is_one_object(text: Column) -> Column:
    """Whether nothing follows the JSON object in ``text``; the JSON reader itself stops after it.

    Most bodies have one closing brace, at their end.  Others are also read as
    the first element of an array of two: anything more in the body breaks the
    array or changes its length.
    """
    trimmed = F.rtrim(text, F.lit(JSON_WHITESPACE))
    ends_at_first_brace = F.octet_length(F.substring_index(trimmed, "}", 1)) == F.octet_length(trimmed) - 1
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), "array<struct<towerId string>>", JSON_OPTIONS)
    alone = (F.size(values) == 2) & F.get(values, F.lit(1)).isNull()
    # Cases, not AND and OR: Spark may work out both sides of those for every row.
    return F.when(ends_at_first_brace, True).when(trimmed.endswith("}"), alone)


def parse_event_time(text: Column) -> Column:
    """Strict ISO-8601 date-time text to a UTC timestamp; anything else is NULL.

    Text without a zone is taken as UTC whatever the session time zone is,
    and a time given to the minute gets zero seconds.
    """
    # In valid text, position 17 follows hh:mm; it is ':' only when seconds are given.
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(
        F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 64))
    )
    zoned = F.when(with_seconds.rlike(ZONE_SUFFIX_PATTERN), with_seconds).otherwise(F.concat(with_seconds, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def decode_cdrs(feed: DataFrame, keep: list[str] | None = None, body: str = "body") -> DataFrame:
    """Decode ``body`` into the twelve CDR columns, keeping envelope columns in front.

    ``keep`` lists the feed columns carried along (default: partition_id,
    sequence_number, enqueued_time).  Works on batch and streaming frames.
    """
    keep = ENVELOPE_COLUMNS if keep is None else keep
    text = decode_body(body)
    record = F.when(_is_one_object(text), F.from_json(_without_other_values(text), CDR_WIRE_SCHEMA, JSON_OPTIONS))
    carried = [] if body in keep else [F.col(body).alias("_body")]
    parsed = feed.select(*keep, record.alias("_cdr"), *carried)
    raw = decode_body(body if body in keep else "_body")

    def field(name):
        if name == "eventDate":
            return parse_event_time(F.col("_cdr.eventDate"))
        if name in STRING_FIELDS:
            return _string_field(raw, name)
        return F.col(f"_cdr.{name}")

    return parsed.select(*keep, *[field(name).alias(name) for name in CDR_COLUMNS])


def is_undecodable(prefix: str = "") -> Column:
    """True when all twelve CDR fields are NULL (the body gave no CDR at all)."""
    return F.coalesce(*[F.col(f"{prefix}{c}").cast("string") for c in CDR_COLUMNS]).isNull()
