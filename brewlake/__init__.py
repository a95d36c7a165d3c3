"""brewlake: order analytics for a coffee-shop chain on Apache Spark.

Keyed JSON order messages are parsed into an append-only bronze history, a
per-minute revenue series is streamed with an event-time watermark, daily
order counts and revenue are computed for any date, and the results are
published as catalog tables and sorted CSV reports.

Subpackages:

* ``functions``  column expressions: message decoding and parsing, UTC time
  arithmetic, cent-exact money.
* ``operators``  DataFrame -> DataFrame building blocks: metrics, pricing,
  data-quality reports, the events-table order feed.
* ``sources``    scans and sinks: message archives and brokers, bronze, gold
  CSV, catalog tables, CSV reports.
* ``streaming``  Structured Streaming ingest of messages into bronze and silver.
* ``plans``      the named queries, each a function of ``(spark, data_dir)``, and
  the batch jobs (gold KPIs, minute-source choice, snapshot).
* ``cli``        command-line entry for the scheduled jobs: ingest, daily, snapshot.
"""

__all__ = ["schema", "session"]
