"""Command-line entry for the three jobs a deployment schedules.

    spark-submit --py-files brewlake.zip brewlake/cli.py ingest --root ROOT
        (--kafka HOST:PORT [--topic orders] | --archive PATH) [--until-caught-up]
    spark-submit --py-files brewlake.zip brewlake/cli.py daily --root ROOT [--date YYYY-MM-DD]
    spark-submit --py-files brewlake.zip brewlake/cli.py snapshot --root ROOT --report-date YYYY-MM-DD

``ROOT`` holds ``bronze/``, ``silver/``, ``_checkpoints/``, ``gold/`` and
``snapshot/``. ``daily`` without ``--date`` reports today's UTC date.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brewlake")
    jobs = parser.add_subparsers(dest="job", required=True)

    ingest = jobs.add_parser("ingest", help="stream order messages into bronze and silver")
    ingest.add_argument("--root", required=True)
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", help="bootstrap servers of the broker")
    source.add_argument("--archive", help="folder, file or glob of archived messages")
    ingest.add_argument("--topic", default="orders")
    ingest.add_argument("--until-caught-up", action="store_true", help="stop once everything available is processed")
    ingest.add_argument("--trigger", default=None, help="processing-time trigger, e.g. '1 minute'")
    ingest.add_argument("--files-per-batch", type=int, default=None)
    ingest.add_argument("--max-files-per-trigger", type=int, default=None, help="archive files in one micro-batch")
    ingest.add_argument("--starting-offsets", default="latest", help="where a new query starts in the topic")
    ingest.add_argument("--min-partitions", type=int, default=None, help="least read tasks for the topic")
    ingest.add_argument("--max-offsets-per-trigger", type=int, default=None, help="messages in one micro-batch")

    daily = jobs.add_parser("daily", help="write one date's gold KPI row")
    daily.add_argument("--root", required=True)
    daily.add_argument("--date", default=None)

    snapshot = jobs.add_parser("snapshot", help="rebuild the snapshot tables and reports")
    snapshot.add_argument("--root", required=True)
    snapshot.add_argument("--report-date", required=True)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    from brewlake import session
    from brewlake.plans import jobs
    from brewlake.sources import lake
    from brewlake.sources.bus import archive_stream, kafka_stream
    from brewlake.streaming.ingest import IngestPaths, run_ingest_forever, run_ingest_until_caught_up

    args = _parser().parse_args(argv)
    spark = session.configure(spark or SparkSession.builder.appName(f"brewlake-{args.job}").getOrCreate())
    paths = IngestPaths.under(args.root)
    if args.job == "ingest":
        if args.kafka:
            messages = kafka_stream(
                spark, args.kafka, args.topic, args.starting_offsets, args.min_partitions, args.max_offsets_per_trigger
            )
        else:
            messages = archive_stream(spark, args.archive, args.max_files_per_trigger)
        if args.until_caught_up:
            run_ingest_until_caught_up(messages, paths, files_per_batch=args.files_per_batch)
        else:
            run_ingest_forever(messages, paths, processing_time=args.trigger, files_per_batch=args.files_per_batch)
    elif args.job == "daily":
        bronze = lake.bronze_scan(spark, paths.bronze, with_event_date=True)
        row = jobs.daily_kpis(bronze, os.path.join(args.root, "gold"), args.date).first()
        print(f"{row.date},{row.orders_count},{'' if row.revenue_usd is None else f'{row.revenue_usd:.2f}'}")
    else:
        bronze = lake.bronze_scan(spark, paths.bronze)
        daily = jobs.snapshot_export(
            bronze, paths.silver, os.path.join(args.root, "gold"), os.path.join(args.root, "snapshot"), args.report_date
        )
        print(f"daily_kpis: {daily.count()} dates")


if __name__ == "__main__":
    main(sys.argv[1:])
