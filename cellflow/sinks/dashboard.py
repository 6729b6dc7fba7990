"""Delivery of dashboard payloads from executors, in batches.

Payload text is produced in the JVM (``to_json``); the Python side only
groups finished strings into requests.  Each task sends its own rows, so
delivery scales with the number of tasks.  A failed send raises, which fails
the task and, after Spark's retries, the micro-batch -- the batch is then
delivered again from the checkpoint (at-least-once).  Payloads and phone
numbers are never logged.
"""

from __future__ import annotations

import http.client
import json
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sender receives the payload records of one request and the micro-batch id.  If it has
# a close(), that is called after the last request of each partition.
Sender = Callable[[list[dict], int], None]


class HttpSender:
    """POST batches of payloads as one JSON array to a push-data endpoint.

    The connection is opened by the first request of a partition and kept for
    its others.
    """

    def __init__(self, url: str, timeout: float = 30.0, headers: dict[str, str] | None = None):
        self.url = url
        self.timeout = timeout
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self.connection: http.client.HTTPConnection | None = None

    def connect(self) -> http.client.HTTPConnection:
        """A new connection to the endpoint's host."""
        parts = urlsplit(self.url)
        kind = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
        return kind(parts.netloc, timeout=self.timeout)

    def __call__(self, records: list[dict], batch_id: int) -> None:
        # Each payload is a one-element array; a request carries their objects in one array.
        body = "[" + ",".join(r["payload"].strip()[1:-1] for r in records) + "]"
        if self.connection is None:
            self.connection = self.connect()
        parts = urlsplit(self.url)
        target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        self.connection.request("POST", target, body.encode("utf-8"), self.headers)
        response = self.connection.getresponse()
        response.read()  # the connection takes the next request only after the whole answer
        if response.status >= 300:
            raise RuntimeError(f"dashboard endpoint answered HTTP {response.status}")

    def close(self) -> None:
        """Close the connection, if one is open."""
        if self.connection is not None:
            self.connection.close()
            self.connection = None


class FolderSender:
    """Deliver batches as JSON-lines files into a folder (for replay, audit and tests).

    Each request becomes one file, written under a temporary name and renamed
    into place, so a reader never sees half a request.  It is named after its
    micro-batch, task and number, so a task that runs again replaces its files.
    Executors write with plain file I/O, so on a cluster the folder (a path or
    ``file:`` URI) must be a mount every executor shares; the ``outbox`` option
    of the hot-path job writes through Spark instead and works on any file system.
    """

    def __init__(self, folder: str):
        parts = urlsplit(folder)
        if parts.scheme not in ("", "file"):
            raise ValueError("the folder must be a path that executors can write to as a local file")
        self.folder = unquote(parts.path) if parts.scheme else folder
        self.requests = 0
        os.makedirs(self.folder, exist_ok=True)  # readers find it even if nothing is sent

    def __call__(self, records: list[dict], batch_id: int) -> None:
        os.makedirs(self.folder, exist_ok=True)
        task = TaskContext.get()
        name = f"batch-{batch_id:08d}-{task.partitionId() if task else 0:06d}-{self.requests:08d}.json"
        self.requests += 1
        tmp = os.path.join(self.folder, f".{name}.{uuid.uuid4().hex}.tmp")
        with open(tmp, "w", encoding="utf-8") as out:
            for record in records:
                out.write(json.dumps(record, ensure_ascii=False) + "\n")
        os.replace(tmp, os.path.join(self.folder, name))


def deliver(payloads: DataFrame, send: Sender, batch_id: int, batch_size: int = 500) -> int:
    """Send ``payloads`` (partition_id, sequence_number, payload) from the executors.

    Returns the number of records sent.  Raises if any send fails.
    """

    def send_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sent = 0
        pending: list[dict] = []
        with ExitStack() as closing:
            if hasattr(send, "close"):
                closing.callback(send.close)
            for frame in frames:
                for record in frame.to_dict("records"):
                    pending.append(
                        {
                            "partition_id": int(record["partition_id"]),
                            "sequence_number": int(record["sequence_number"]),
                            "payload": record["payload"],
                        }
                    )
                    if len(pending) >= batch_size:
                        send(pending, batch_id)
                        sent += len(pending)
                        pending = []
            if pending:
                send(pending, batch_id)
                sent += len(pending)
        yield pd.DataFrame({"sent": [sent]})

    counts = payloads.select("partition_id", "sequence_number", "payload").mapInPandas(send_partition, "sent long")
    total = counts.agg(F.sum("sent")).first()[0]
    return int(total or 0)
