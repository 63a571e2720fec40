"""Run the activity streaming app from the command line.

    python -m eventide.streaming --root /shared/activity --kafka broker:9092
    python -m eventide.streaming --root /shared/activity --topic-path /captured/user_activity --available-now

``--root`` is a folder every executor can reach; it holds the outputs (lake,
enriched feed, keyed result tables) and one checkpoint per output, and must
live as long as they do. The broker address may also come from
``KAFKA_BOOTSTRAP_SERVERS``. Without a broker the app reads captured topic
records (Parquet in the Kafka record layout) from ``--topic-path``. With
``--jdbc-url`` (or ``DB_URL``, ``DB_USER``, ``DB_PASSWORD``) the keyed result
tables are kept in that database instead of under ``--root``.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from eventide.session import use_utc
from eventide.sources.topic import RAW_TOPIC, read_kafka_stream, read_topic_stream
from eventide.streaming import app


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="python -m eventide.streaming", description="Run the activity streaming app.")
    p.add_argument("--root", required=True, help="shared folder for outputs and checkpoints")
    p.add_argument("--kafka", default=os.environ.get("KAFKA_BOOTSTRAP_SERVERS"), help="Kafka bootstrap servers")
    p.add_argument("--topic", default=RAW_TOPIC, help="raw topic name")
    p.add_argument("--starting-offsets", default="latest", help="where a first run starts reading Kafka")
    p.add_argument("--topic-path", help="folder of captured topic records to read instead of Kafka")
    p.add_argument("--topic-glob", help="file-name pattern within --topic-path")
    p.add_argument("--max-per-trigger", type=int, help="records (Kafka) or files (captured) per micro-batch")
    p.add_argument("--trigger", help="processing-time interval such as '10 seconds' (default: back to back)")
    p.add_argument("--available-now", action="store_true", help="process what is available, then stop")
    p.add_argument("--jdbc-url", default=os.environ.get("DB_URL"), help="keep the keyed result tables in this database")
    p.add_argument("--jdbc-user", default=os.environ.get("DB_USER"))
    p.add_argument("--jdbc-password", default=os.environ.get("DB_PASSWORD"))
    args = p.parse_args(argv)
    if not args.kafka and not args.topic_path:
        p.error("give --kafka (or KAFKA_BOOTSTRAP_SERVERS) or --topic-path")
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("eventide-activity").getOrCreate()
    use_utc(spark)

    def raw_stream():
        if args.kafka:
            return read_kafka_stream(spark, args.kafka, args.topic, args.starting_offsets, args.max_per_trigger)
        return read_topic_stream(spark, args.topic_path, args.max_per_trigger, args.topic_glob)

    if args.available_now:
        trigger = {"availableNow": True}
    elif args.trigger:
        trigger = {"processingTime": args.trigger}
    else:
        trigger = None
    jdbc_properties = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
    queries = app.start_all(
        spark, raw_stream, app.AppPaths(args.root.rstrip("/")), trigger,
        kafka_servers=args.kafka, jdbc_url=args.jdbc_url, jdbc_properties=jdbc_properties,
    )
    app.await_all(queries)


if __name__ == "__main__":
    main()
