"""Batch jobs over raw records: ingestion, validation, lateness, odd types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import quality
from eventide.operators.ingest import EVENT_COLUMNS, classify_records, deduplicate
from eventide.plans.common import events, raw_records
from eventide.session import scratch_path

QUARANTINE_COLUMNS = ("partition", "offset", "payload", "reason")


def ingest_events(spark: SparkSession, tables: str) -> DataFrame:
    """Typed events with UTC time and date, one row per raw record."""
    return events(spark, tables).select(*EVENT_COLUMNS)


def write_validated(classified: DataFrame, out: str) -> None:
    """Write clean events to ``out/clean`` and rejected records to ``out/quarantine``.

    Each record is parsed once and kept until both are written.
    """
    kept = classified.persist()
    kept.where(F.col("reason").isNull()).select(*EVENT_COLUMNS).write.parquet(f"{out}/clean")
    kept.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.parquet(f"{out}/quarantine")
    kept.unpersist()


def read_validated(spark: SparkSession, out: str) -> tuple[DataFrame, DataFrame]:
    """``(clean events, quarantine)`` as written by ``write_validated`` or the validating stream."""
    files = spark.read.option("recursiveFileLookup", True)
    return files.parquet(f"{out}/clean"), files.parquet(f"{out}/quarantine")


def validate_events(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Validate raw records; write clean events and quarantine; return the quarantine."""
    out = out or scratch_path(spark, "validated")
    write_validated(classify_records(raw_records(spark, tables)), out)
    return read_validated(spark, out)[1]


def late_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Events that arrived more than two minutes after their event time."""
    ev = events(spark, tables, carry=("partition", "offset", "timestamp"))
    return quality.late_arrivals(ev, "timestamp", "2 minutes").select(
        "partition", "offset", "event_time", "user_id", "event_type", "arrival", "delay_seconds"
    )


def late_arrivals_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Late events, largest delay and distinct users per event-time minute."""
    return quality.late_per_minute(late_arrivals(spark, tables))


def unknown_event_types(spark: SparkSession, tables: str) -> DataFrame:
    """Events per day whose type is not one of the four known types."""
    return quality.unknown_event_types(events(spark, tables))


def rejects_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantined records per arrival minute and reason."""
    classified = classify_records(raw_records(spark, tables), carry=("partition", "offset", "timestamp"))
    rejected = classified.where(F.col("reason").isNotNull()).withColumnRenamed("timestamp", "arrival")
    return quality.rejects_per_minute(rejected)


def deduplicated_events(spark: SparkSession, tables: str) -> DataFrame:
    """Typed events with resent records counted once, and how many records each stands for."""
    return deduplicate(events(spark, tables, carry=("value", "timestamp", "partition", "offset")))


def watermark_lag(spark: SparkSession, tables: str) -> DataFrame:
    """How far the 2-minute watermark trails each arrival minute, and the events behind it."""
    return quality.watermark_lag(events(spark, tables, carry=("timestamp",)))
