"""Access to the feed and reference tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.functions.decode import decode_cdrs
from cellflow.schemas import CDR_COLUMNS, DECODED_COLUMNS, ENVELOPE_COLUMNS
from cellflow.sources.feed import read_feed, read_table, table_path

FEED = "cdr_feed"
TOWERS = "towers"
SUBSCRIBERS = "subscribers"
WEBSITES = "websites"
SPECIALS = "dataspecials"


class Tables:
    """Lazy readers for the tables of ``data_dir`` (``<data_dir>/<name>.parquet``).

    ``decoded`` optionally names a table of already decoded CDRs, such as the
    hour-partitioned table written by ``cold.persist_cdrs_by_hour``.  Reports
    then read its columns from Parquet instead of parsing every message body
    again -- decode once, report many times.  Jobs that need the raw body
    still decode the feed.
    """

    def __init__(self, spark: SparkSession, data_dir: str, decoded: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.decoded = decoded

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.data_dir, FEED)

    def cdrs(self, keep: list[str] | None = None) -> DataFrame:
        """Decoded CDRs with their envelope columns."""
        wanted = ENVELOPE_COLUMNS if keep is None else keep
        if self.decoded is not None and all(c in DECODED_COLUMNS for c in wanted):
            table = self.spark.read.parquet(self.decoded)
            return table.select(*wanted, *[c for c in CDR_COLUMNS if c not in wanted])
        return decode_cdrs(self.feed(), keep)

    def towers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, TOWERS)

    def subscribers(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, SUBSCRIBERS)

    def websites(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, WEBSITES)

    def specials(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, SPECIALS)
