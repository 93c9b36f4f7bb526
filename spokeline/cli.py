"""Command-line entry point for the batch and streaming jobs.

Run with ``spark-submit spokeline/cli.py <job> ...`` or ``python -m spokeline <job> ...``.
Each job takes its input and output locations as arguments; streaming jobs
also take a checkpoint folder, which is their saved progress.
"""

import argparse
import sys
from datetime import datetime

from pyspark.sql import SparkSession


def _transport(args):
    from spokeline.sources.topics import file_transport, kafka_transport

    return kafka_transport(args.bootstrap_servers) if args.bootstrap_servers else file_transport(args.topics_dir)


def _add_transport(p):
    p.add_argument("--bootstrap-servers", help="Kafka brokers; without it topics live in --topics-dir")
    p.add_argument("--topics-dir", help="folder of the file transport")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokeline", description=__doc__.splitlines()[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("reports", help="five trip reports from a trip CSV folder, as CSV folders")
    p.add_argument("csv")
    p.add_argument("out")

    p = jobs.add_parser("land-trips", help="valid trips partitioned by start day, malformed rows quarantined")
    p.add_argument("csv")
    p.add_argument("table")
    p.add_argument("quarantine")

    p = jobs.add_parser("ingest", help="validate a trip CSV and publish valid rows as keyed JSON")
    p.add_argument("csv")
    p.add_argument("reject_log")
    p.add_argument("--topic", action="append", dest="topics")
    p.add_argument("--batch-size", type=int, default=500)
    _add_transport(p)

    p = jobs.add_parser("paced-publish", help="replay every CSV row as unkeyed JSON at a fixed pace")
    p.add_argument("csv")
    p.add_argument("work")
    p.add_argument("--topic", action="append", dest="topics")
    p.add_argument("--interval", default="1 second")
    p.add_argument("--rows-per-batch", type=int, default=10_000)
    _add_transport(p)

    p = jobs.add_parser("consume", help="a consumer group reading one topic from its saved position")
    p.add_argument("root", help="folder for the group's received rows, commits and checkpoint")
    p.add_argument("--topic", default="Topic1")
    p.add_argument("--group", default="group1")
    p.add_argument("--group-offsets", help="Parquet commit log to start from on the first run")
    p.add_argument("--print-rows", type=int, default=20)
    _add_transport(p)

    p = jobs.add_parser("land-topics", help="append decoded messages of topics to a table, exactly once")
    p.add_argument("table")
    p.add_argument("checkpoint")
    p.add_argument("--topic", action="append", dest="topics")
    _add_transport(p)

    p = jobs.add_parser("csv-ingest", help="ingest trip CSV files as they arrive in a folder")
    p.add_argument("landing")
    p.add_argument("table")
    p.add_argument("quarantine")
    p.add_argument("checkpoint")

    p = jobs.add_parser("hourly-etl", help="flatten documents that arrived in one hour and print a summary")
    p.add_argument("documents", help="Parquet table of received documents")
    p.add_argument("out")
    p.add_argument("--hour", help="yyyy-MM-ddTHH; default: the hour of the latest arrival")

    p = jobs.add_parser("document-etl", help="flatten newly arrived documents (once, or every --every)")
    p.add_argument("landing")
    p.add_argument("out")
    p.add_argument("checkpoint")
    p.add_argument("--every", help="processing-time interval, e.g. '1 hour'; default: run once")
    return parser


def run(spark: SparkSession, argv) -> object:
    """Run one job; returns what the job returns (a DataFrame, counters or a query)."""
    args = build_parser().parse_args(argv)
    topics = tuple(getattr(args, "topics", None) or ("Topic1", "Topic2"))
    if args.job == "reports":
        from spokeline.plans.report_job import run_trip_reports

        out = run_trip_reports(spark, args.csv, args.out)
        out.show(truncate=False)
        return out
    if args.job == "land-trips":
        from spokeline.plans.report_job import land_trips
        from spokeline.sources.csv import read_trip_csv

        return land_trips(read_trip_csv(spark, args.csv), args.table, args.quarantine)
    if args.job == "ingest":
        from spokeline.plans.publish_jobs import run_trip_ingest

        return run_trip_ingest(spark, args.csv, _transport(args), args.reject_log, topics, args.batch_size)
    if args.job == "paced-publish":
        from spokeline.plans.publish_jobs import run_paced_publish

        return run_paced_publish(spark, args.csv, _transport(args), args.work, topics, args.interval,
                                 args.rows_per_batch)
    if args.job == "consume":
        from spokeline.operators.offsets import group_positions
        from spokeline.streaming.consume import consume_topic
        from pyspark.sql import functions as F

        positions = None
        if args.group_offsets:
            positions = group_positions(spark.read.parquet(args.group_offsets)).where(
                (F.col("group_id") == args.group) & (F.col("topic") == args.topic))
        return consume_topic(spark, _transport(args), args.topic, args.group, f"{args.root}/received",
                             f"{args.root}/state", positions, args.print_rows, f"{args.root}/commits")
    if args.job == "land-topics":
        from spokeline.streaming.consume import land_topics

        return land_topics(spark, _transport(args), list(topics), args.table, args.checkpoint)
    if args.job == "csv-ingest":
        from spokeline.streaming.ingest import ingest_csv_stream

        return ingest_csv_stream(spark, args.landing, args.table, args.quarantine, args.checkpoint)
    if args.job == "hourly-etl":
        from spokeline.plans.document_etl import latest_arrival_hour, run_hourly_etl

        docs = spark.read.parquet(args.documents)
        hour = datetime.strptime(args.hour, "%Y-%m-%dT%H") if args.hour else latest_arrival_hour(docs)
        return run_hourly_etl(spark, docs, hour, args.out)
    if args.job == "document-etl":
        from spokeline.streaming.documents import incremental_document_etl, schedule_document_etl

        if args.every:
            q = schedule_document_etl(spark, args.landing, args.out, args.checkpoint, args.every)
            q.awaitTermination()
            return q
        return incremental_document_etl(spark, args.landing, args.out, args.checkpoint)
    raise ValueError(args.job)


def main(argv=None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("spokeline").getOrCreate()
    try:
        run(spark, argv)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
