"""Named consumers of a feed stream, each with its own start position and progress.

A consumer is a streaming job with a checkpoint folder of its own.  Where it
starts is settled by its first start and kept: a restart continues where the
consumer stopped, whatever start position it asks for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellflow.sinks.files import create_marker, exists
from cellflow.streaming.jobs import run_to_end

# Starts a job over a stream with a checkpoint folder and a trigger.
StartJob = Callable[[DataFrame, str, dict | None], StreamingQuery]

BEGINNING, END = "beginning", "end"


def start_consumer(
    stream: DataFrame, start: StartJob, checkpoint: str, position: str = END, trigger: dict | None = None
) -> StreamingQuery:
    """Start or restart the consumer that keeps its progress in ``checkpoint``.

    On its first start a consumer begins at ``position``: with the first
    message of the feed, or at the end of the feed, so that it gets only what
    arrives later.  For the end, one micro-batch first takes everything that
    is there and passes none of it on.  Only file names or offsets are read
    for it, and the checkpoint then holds the position like any other
    progress.  If that batch is cut off, the next start completes it.
    """
    if position not in (BEGINNING, END):
        raise ValueError(f"a consumer starts at the {BEGINNING} or the {END} of the feed, not at {position!r}")
    spark = stream.sparkSession
    started = f"{checkpoint.rstrip('/')}-started"
    if not exists(spark, started):
        if position == END and not exists(spark, f"{checkpoint.rstrip('/')}/commits/0"):
            run_to_end(start(stream.where(F.lit(False)), checkpoint, {"once": True}))
        create_marker(spark, started)
    return start(stream, checkpoint, trigger)
