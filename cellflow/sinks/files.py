"""File publishing through the Hadoop FileSystem API, so it works on HDFS,
object stores and local disks alike.

An hourly summary is published as one Parquet file named
``yyyyMMddHH_consolidated.parquet``: the data is written by Spark to a fresh
staging folder, then the single part file is renamed over the target in one
step, so readers see either the old file or the new one, never a partial file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    p = _path(spark, path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern (empty when nothing matches)."""
    statuses = _fs(spark, pattern).globStatus(_path(spark, pattern))
    return [] if statuses is None else sorted(s.getPath().toString() for s in statuses)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    return _fs(spark, path).exists(_path(spark, path))


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``; one that is there already stays."""
    _fs(spark, path).createNewFile(_path(spark, path))


_CONTEXTS: dict = {}


def _file_context(spark: SparkSession, path):
    """One Hadoop FileContext per filesystem (scheme and authority), reused across renames."""
    uri = path.toUri()
    key = (id(spark.sparkContext), uri.getScheme(), uri.getAuthority())
    if key not in _CONTEXTS:
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        _CONTEXTS[key] = _jvm(spark).org.apache.hadoop.fs.FileContext.getFileContext(uri, conf)
    return _CONTEXTS[key]


def rename_over(spark: SparkSession, src: str, dst: str) -> None:
    """Rename ``src`` to ``dst`` in one step, replacing an existing ``dst``.

    A plain rename is tried first (it succeeds whenever ``dst`` is new, and
    replaces it on POSIX file systems); stores that refuse to rename onto an
    existing file get the overwriting rename of the FileContext API.
    """
    src_p, dst_p = _path(spark, src), _path(spark, dst)
    fs = _fs(spark, dst)
    if fs.rename(src_p, dst_p):
        return
    parent = dst_p.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
        if fs.rename(src_p, dst_p):
            return
    jvm = _jvm(spark)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    _file_context(spark, dst_p).rename(src_p, dst_p, options)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created earlier in the same run."""
    _fs(spark, path).delete(_path(spark, path), True)


def staging_folder(out_root: str, label: str) -> str:
    """A fresh staging folder name next to the published files."""
    return f"{out_root.rstrip('/')}/_staging/{label}-{uuid.uuid4().hex[:12]}"


def publish_single_file(spark: SparkSession, df: DataFrame, target: str, staging: str) -> str:
    """Write ``df`` as exactly one Parquet file at ``target``, replacing any earlier file.

    The aggregation upstream stays parallel; only the final write runs in one
    task (``repartition(1)``, not ``coalesce(1)``, which would pull the whole
    upstream stage into that task).
    """
    df.repartition(1).write.mode("errorifexists").parquet(staging)
    parts = list_files(spark, f"{staging}/part-*")
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    rename_over(spark, parts[0], target)
    remove_own_folder(spark, staging)
    return target


def replace_hour(df: DataFrame, table_root: str, hour: dict[str, int]) -> None:
    """Replace one hour's partition by ``df``, which holds that hour's rows only; no rows empty it."""
    folder = "/".join([table_root.rstrip("/"), *(f"{column}={value}" for column, value in hour.items())])
    df.drop(*hour).write.mode("overwrite").parquet(folder)


def write_hour_partitions(df: DataFrame, table_root: str, partition_columns: list[str]) -> None:
    """Replace exactly the hour partitions present in ``df``; other hours stay untouched.

    Dynamic partition overwrite stages the new files and swaps each written
    partition in at commit; callers must not pass an empty frame for an hour
    that should be emptied (the hourly jobs fail on an empty hour instead).
    """
    # Rebalance by the partition columns: few files per hour, while adaptive
    # execution splits an hour holding a large share of the rows over tasks.
    (
        df.hint("rebalance", *partition_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(table_root)
    )
