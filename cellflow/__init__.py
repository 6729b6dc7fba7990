"""cellflow: call detail record (CDR) analytics on Spark.

The library turns a mobile network's tower feed -- JSON call, SMS and data
records carried as binary message bodies -- into enriched records, usage
summaries and live dashboard feeds.  Every transform is a plain
``DataFrame -> DataFrame`` function that works on batch and streaming input
alike; only the modules in ``sources``, ``sinks`` and ``streaming`` do I/O.

Layout:

* ``cellflow.sources``   -- feed, capture archive and reference-list readers
* ``cellflow.functions`` -- column-level helpers: decoding, UTC time, JSON payloads
* ``cellflow.operators`` -- joins, summaries, windows and analytic reports
* ``cellflow.sinks``     -- single-file publishing, partition overwrite, senders
* ``cellflow.streaming`` -- the hot, warm and live-traffic streaming jobs
* ``cellflow.plans``     -- named jobs that read the tables and compose operators
"""

__version__ = "0.1.0"
