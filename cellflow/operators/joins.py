"""Left outer enrichment joins from CDRs to the reference lists.

Every join keeps each CDR: a CDR whose key is NULL or unmatched gives one row
with the list's columns NULL, and a key listed k times gives k rows.  Keys are
compared exactly, with no trimming, case folding or Unicode normalisation.

Join strategy: a list is broadcast only behind a size check -- Spark's own
threshold for lists it already sizes as tiny, otherwise a bounded row count
(``limit(n + 1).count()`` reads at most n + 1 rows) of the raw list.  Bigger
lists take a shuffle join, and adaptive execution splits a skewed CDR key
(one tower or line can carry a large share of the feed) across several tasks.
Rows without a key are shared out over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.schemas import SPECIAL_COLUMNS, SUBSCRIBER_COLUMNS, TOWER_COLUMNS, WEBSITE_COLUMNS

# Largest list, in rows, that is broadcast to every task; about 100 bytes per
# row keeps a broadcast list under about 20 MB.
DEFAULT_BROADCAST_ROWS = 200_000
# Lists whose planned on-disk size exceeds this are never counted or broadcast.
DEFAULT_BROADCAST_SCAN_BYTES = 64 * 1024 * 1024


def planned_size_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df`` (file sizes for a plain scan); no job runs."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    return int(size if isinstance(size, int) else str(size.toString()))


def _auto_broadcast_bytes(df: DataFrame) -> int:
    """Spark's own broadcast threshold in bytes (-1 when automatic broadcasts are off)."""
    value = str(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    if value.startswith("-"):
        return -1
    return int(df.sparkSession.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value))


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    bound_by: DataFrame | None = None,
    max_scan_bytes: int = DEFAULT_BROADCAST_SCAN_BYTES,
) -> DataFrame:
    """Hint a broadcast of ``df`` only when it provably has at most ``max_rows`` rows.

    Lists the planner already sizes under ``spark.sql.autoBroadcastJoinThreshold``
    are left to Spark, which broadcasts them by that size check.  Above it,
    the proof is a row count of ``bound_by`` (default ``df`` itself), a frame
    with at least as many rows as ``df`` -- for an aggregated list, the raw
    list it was aggregated from, which is counted without any shuffle.  The
    count reads at most ``max_rows + 1`` rows and runs only when the
    planner's size estimate is under ``max_scan_bytes``, so a large list
    costs no job and simply takes a shuffle join.
    """
    source = df if bound_by is None else bound_by
    if df.isStreaming or source.isStreaming or max_rows <= 0:
        return df
    estimate = planned_size_bytes(source)
    if estimate is not None:
        auto = _auto_broadcast_bytes(df)
        if 0 <= estimate <= auto:
            return df
        if estimate > max_scan_bytes:
            return df
    rows = source.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def spread_left_join(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, condition: Column | None = None) -> DataFrame:
    """Left join on equal keys (and ``condition``) in which rows without a key don't meet in one task.

    A shuffle join sends equal keys to one task, and all NULLs count as equal,
    though they match nothing.  A second pair of join columns shares them out:
    it is the same for all rows with a key and a hash of the row for the others.
    The columns of ``dim`` must not clash with those of ``facts``.
    """
    others = [F.col(f"`{c}`") for c, kind in facts.dtypes if c != fact_key and "map<" not in kind and kind != "variant"]
    left = facts.withColumn("_spread", F.when(F.col(fact_key).isNull(), F.xxhash64(*others)).otherwise(F.lit(0)))
    # An expression of the key, as the optimizer would drop a plain constant from the join keys.
    right = dim.withColumn("_one_place", F.when(F.col(dim_key).isNotNull(), F.lit(0)).cast("long"))
    same = (F.col(fact_key) == F.col(dim_key)) & (F.col("_spread") == F.col("_one_place"))
    joined = left.join(right, same if condition is None else same & condition, "left")
    return joined.drop("_spread", "_one_place")


def _left_join(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    dim_columns: list[str],
    keep_dim_key: bool,
    max_broadcast_rows: int,
) -> DataFrame:
    wanted = ([dim_key] if dim_key not in dim_columns else []) + dim_columns
    right = dim.select(*[F.col(c).alias(f"_d_{c}") for c in wanted])
    right = bounded_broadcast(right, max_broadcast_rows, bound_by=dim)
    size = None if facts.isStreaming else planned_size_bytes(dim)
    if size is not None and size > _auto_broadcast_bytes(dim):
        joined = spread_left_join(facts, right, fact_key, f"_d_{dim_key}")
    else:
        joined = facts.join(right, facts[fact_key] == right[f"_d_{dim_key}"], "left")
    out = [F.col(f"`{c}`") for c in facts.columns]
    if keep_dim_key and dim_key not in dim_columns:
        out.append(F.col(f"_d_{dim_key}").alias(dim_key))
    out += [F.col(f"_d_{c}").alias(c) for c in dim_columns]
    return joined.select(*out)


def with_towers(cdrs: DataFrame, towers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add Name, Address, City, Longitude and Latitude by exact ``towerId``."""
    return _left_join(cdrs, towers, "towerId", "towerId", TOWER_COLUMNS, False, max_broadcast_rows)


def with_subscribers(
    cdrs: DataFrame, subscribers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Match the caller (``fromNumber``) to the subscriber list; adds its four columns."""
    return _left_join(
        cdrs, subscribers, "fromNumber", "SubscriberNumber", SUBSCRIBER_COLUMNS, True, max_broadcast_rows
    )


def with_websites(cdrs: DataFrame, websites: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add the website ``Category`` by exact ``uri``."""
    return _left_join(cdrs, websites, "uri", "uri", WEBSITE_COLUMNS, False, max_broadcast_rows)


def with_data_specials(
    cdrs: DataFrame, specials: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Add the data ``offer`` and its rate ``costpermb`` by exact ``uri``."""
    return _left_join(cdrs, specials, "uri", "uri", SPECIAL_COLUMNS, False, max_broadcast_rows)


def enrich(
    cdrs: DataFrame,
    towers: DataFrame,
    subscribers: DataFrame,
    websites: DataFrame,
    specials: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """The wide CDR: tower, subscriber, website and offer attributes in one row.

    A CDR yields the product of its match counts in the four lists (each at
    least one).  Lists are joined smallest-first in effect: the fixed-size
    tower, website and offer lists are broadcast, and the subscriber list,
    which grows with the network, is broadcast only while it is small.
    """
    out = with_towers(cdrs, towers, max_broadcast_rows)
    out = with_subscribers(out, subscribers, max_broadcast_rows)
    out = with_websites(out, websites, max_broadcast_rows)
    return with_data_specials(out, specials, max_broadcast_rows)


def key_multiplicity(dim: DataFrame, key: str, alias: str = "multiplicity") -> DataFrame:
    """Rows per non-NULL key of a list: how many times a joined fact is repeated."""
    return dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(alias))
