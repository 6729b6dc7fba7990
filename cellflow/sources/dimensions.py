"""Reference lists: towers, subscribers, websites and data offers.

They arrive as multi-line JSON documents or as Parquet tables.  Multi-line JSON
is read by one task per file, so large lists (the subscriber list grows with
the network) should be kept as Parquet.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Timestamps in JSON keep their microseconds.
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_dimension(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read one reference list; ``.json`` paths as multi-line JSON, others as Parquet."""
    if path.rstrip("/").lower().endswith(".json"):
        reader = spark.read.option("multiLine", "true").option("timestampFormat", EXACT_TIME)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _json_array(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of one JSON array that holds the given JSON texts."""
    lead = "["
    for frame in frames:
        if len(frame):
            lines = "," + frame["value"]
            lines.iloc[0] = lead + lines.iloc[0][1:]
            lead = ","
            yield pd.DataFrame({"value": lines})
    yield pd.DataFrame({"value": ["]" if lead == "," else "[]"]})


def write_json_list(rows: DataFrame, path: str) -> None:
    """Write a reference list as multi-line JSON: each file is one array with an object per row.

    NULLs are written out, so a row of NULLs stays a row; read the list back
    with its schema to get the same types.
    """
    text = F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timestampFormat": EXACT_TIME})
    rows.select(text.alias("value")).mapInPandas(_json_array, "value string").write.text(path)
