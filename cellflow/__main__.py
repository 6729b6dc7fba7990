"""Command line: run a batch report, the hourly job, a backfill or a streaming job.

Examples::

    python -m cellflow list
    python -m cellflow report subscriber_summary --data /data/feed --out /data/out/summary
    python -m cellflow report tower_traffic --data /data/feed --decoded /data/cdrs --out /data/out/towers
    python -m cellflow hourly --data /data/feed --instant 2026-03-02T13:25:00Z --out /data/out/hourly
    python -m cellflow backfill --data /data/feed --out /data/out/hourly
    python -m cellflow stream warm --data /data/feed --feed /data/incoming --out /data/out/windows \\
        --checkpoint /checkpoints/warm --trigger "30 seconds"

``--data`` is a folder holding the reference lists (and, for batch jobs, the
feed) as ``<name>.parquet``.  ``--master`` and ``--conf key=value`` configure
the session; a cluster launch (spark-submit) supplies its own master.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cellflow.plans import batch, cold
from cellflow.plans.tables import Tables
from cellflow.session import build_session
from cellflow.sources.feed import read_event_stream
from cellflow.streaming import jobs


def _reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(batch, inspect.isfunction)
        if fn.__module__ == batch.__name__
    }


def _trigger(text: str) -> dict:
    return {"availableNow": True} if text in ("available-now", "once") else {"processingTime": text}


def _stream(args, spark) -> None:
    t = Tables(spark, args.data)
    feed = read_event_stream(spark, args.feed, max_files_per_trigger=args.max_files)
    trigger = _trigger(args.trigger)
    if args.job == "warm":
        query = jobs.warm_call_windows(feed, t.subscribers(), args.out, args.checkpoint, trigger)
    elif args.job == "live":
        query = jobs.live_tower_traffic(feed, t.towers(), args.out, args.checkpoint, trigger)
    elif args.job == "hot":
        query = jobs.hot_dashboard_feed(feed, t.towers(), args.checkpoint, outbox=args.out, trigger=trigger)
    elif args.job == "decode":
        query = jobs.decode_stream(feed, args.out, args.checkpoint, trigger)
    elif args.job == "enrich":
        query = jobs.enriched_stream(feed, t.towers(), t.subscribers(), t.websites(), t.specials(), args.out,
                                     args.checkpoint, trigger)
    else:
        query = jobs.dedup_stream(feed, args.out, args.checkpoint, trigger)
    jobs.run_to_end(query)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellflow", description="CDR analytics on Spark")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="key=value session setting")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the batch reports")
    report = sub.add_parser("report", help="run a batch report and write it as Parquet")
    report.add_argument("name")
    report.add_argument("--data", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--decoded", default=None, help="an already decoded CDR table to report over")
    hourly = sub.add_parser("hourly", help="publish one arrival hour's subscriber summary file")
    hourly.add_argument("--data", required=True)
    hourly.add_argument("--instant", required=True)
    hourly.add_argument("--out", required=True)
    backfill = sub.add_parser("backfill", help="publish one summary file per arrival hour")
    backfill.add_argument("--data", required=True)
    backfill.add_argument("--out", required=True)
    stream = sub.add_parser("stream", help="run a streaming job")
    stream.add_argument("job", choices=["warm", "live", "hot", "decode", "enrich", "dedup"])
    stream.add_argument("--data", required=True, help="folder with the reference lists")
    stream.add_argument("--feed", required=True, help="watched folder (or file) of feed messages")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", default="available-now")
    stream.add_argument("--max-files", type=int, default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_reports().items()):
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0

    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session("cellflow", master=args.master, conf=conf)
    if args.command == "report":
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name!r}; see 'list'")
        reports[args.name](spark, args.data, decoded=args.decoded).write.mode("errorifexists").parquet(args.out)
    elif args.command == "hourly":
        t = Tables(spark, args.data)
        print(cold.publish_hourly_summary(t.feed(), t.subscribers(), t.specials(), args.instant, args.out))
    elif args.command == "backfill":
        t = Tables(spark, args.data)
        for path in cold.publish_all_hours(t.feed(), t.subscribers(), t.specials(), args.out):
            print(path)
    else:
        _stream(args, spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
