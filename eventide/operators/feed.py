"""The enriched event feed: encoding and decoding its JSON records.

Each event is published as one compact JSON object with the fields
``event_time, user_id, page_url, event_type, processing_time`` in that
order. Null fields are left out, and times are written as UTC with six
fraction digits and a ``Z``, which is exactly the form the event reader
accepts, so a record decodes back to the values it was made from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.events import FEED_FIELDS, object_fields, parse_instant, parse_object, payload_text

# Time format of feed records: UTC, microseconds, zone as 'Z'.
FEED_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def add_processing_time(events: DataFrame, clock: Column | None = None) -> DataFrame:
    """Stamp each event with the processing time.

    ``current_timestamp()`` is evaluated once per query, so on a stream every
    row of a micro-batch shares it. ``clock`` fixes the value, for replays.
    """
    return events.withColumn("processing_time", clock if clock is not None else F.current_timestamp())


def feed_value(fields: Sequence[str] = FEED_FIELDS) -> Column:
    """The JSON text of one feed record (session time zone must be UTC)."""
    return F.to_json(F.struct(*fields), {"timestampFormat": FEED_TIME_FORMAT})


def encode_feed(enriched: DataFrame, keep_fields: bool = False) -> DataFrame:
    """Feed records with ``value`` as JSON text; optionally keep the fields."""
    cols = list(FEED_FIELDS) if keep_fields else []
    return enriched.select(*cols, feed_value().alias("value"))


def decode_feed(records: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed fields of feed records; absent fields and bad times give null."""
    parsed = records.select(
        *carry, F.explode(F.array(parse_object(payload_text(F.col("value")), FEED_FIELDS))).alias("_j")
    )
    fields = parsed.select(*carry, *object_fields(F.col("_j"), FEED_FIELDS))
    return fields.select(
        *carry,
        parse_instant(F.col("event_time")).alias("event_time"),
        "user_id",
        "page_url",
        "event_type",
        parse_instant(F.col("processing_time")).alias("processing_time"),
    )


def as_topic_records(encoded: DataFrame, topic: str) -> DataFrame:
    """Feed records in the Kafka record layout: no key, UTF-8 value, topic."""
    return encoded.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )
