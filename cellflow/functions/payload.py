"""JSON payloads for the live dashboard, encoded inside the JVM.

``to_json`` escapes quotes, backslashes and control characters, writes NULL
as JSON ``null`` and renders timestamps as ISO-8601 UTC text, so Python code
downstream only ever ships finished strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options for payload encoding: keep NULL fields, microsecond UTC time text ending in Z.
PAYLOAD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def to_payload(columns: list[str]) -> Column:
    """A one-element JSON array holding an object of ``columns`` in order."""
    return F.to_json(F.array(F.struct(*[F.col(c) for c in columns])), PAYLOAD_JSON_OPTIONS)
