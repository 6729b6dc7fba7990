"""A small table republished after every micro-batch, readable at any moment.

Each publish writes a complete new version folder, then points the table's
``_current`` file at it with one rename; a reader follows the pointer and
never sees a half-written version.  Versions the same run published earlier
are removed once a newer one is current.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellflow.sinks.files import _fs, _path, remove_own_folder, rename_over

POINTER = "_current"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    out = _fs(spark, path).create(_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    stream = _fs(spark, path).open(_path(spark, path))
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class VersionedTable:
    """Publish successive complete versions of a table under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._published: list[str] = []

    def publish(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as version ``version`` and make it current.

        A replayed version goes to a folder of its own, as readers may still
        be reading the one that is current.
        """
        spark = df.sparkSession
        folder = f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(folder)
        pointer_tmp = f"{self.root}/.{POINTER}-{uuid.uuid4().hex}"
        _write_text(spark, pointer_tmp, folder)
        rename_over(spark, pointer_tmp, f"{self.root}/{POINTER}")
        for old in self._published:
            if old != folder:
                remove_own_folder(spark, old)
        self._published = [folder]
        return folder


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a table published with :class:`VersionedTable`."""
    folder = _read_text(spark, f"{root.rstrip('/')}/{POINTER}").strip()
    return spark.read.parquet(folder)
