"""Batch jobs over the enriched feed: replay, round trip, delay metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import quality, windows
from eventide.operators.feed import add_processing_time, decode_feed, encode_feed
from eventide.plans.common import enriched, events

FEED_COLUMNS = ("event_time", "user_id", "page_url", "event_type", "processing_time")


def replay_enriched_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Every enriched record decoded into typed columns, with its position."""
    return enriched(spark, tables, carry=("partition", "offset"))


def enriched_feed_roundtrip(
    spark: SparkSession, tables: str, processing_time: str = "2024-03-11T00:00:00Z"
) -> DataFrame:
    """Encode every raw event as a feed record, then decode it again.

    The processing time is fixed, so the output is the events' own values
    plus that time; any difference would be a loss in the encoding.
    """
    ev = events(spark, tables).select("event_time", "user_id", "page_url", "event_type")
    stamped = add_processing_time(ev, F.lit(processing_time).cast("timestamp"))
    return decode_feed(encode_feed(stamped)).select(*FEED_COLUMNS)


def feed_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Records and delay per minute of processing time on the enriched feed."""
    return quality.feed_metrics(enriched(spark, tables), "1 minute")


def replay_feed_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per URL per minute recounted from the replayed feed."""
    return windows.page_view_counts(enriched(spark, tables), "1 minute")
