"""Event ingestion and validation.

``parse_events`` turns topic records into typed events and drops nothing:
a broken payload becomes a row of nulls, so the lake and the feed still
account for every record. ``validate`` splits the same records into clean
events and a quarantine with the first reason that applies. Both are
stateless projections, so they run unchanged on batch and streaming input
and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.events import (
    EVENT_FIELDS,
    KNOWN_EVENT_TYPES,
    PAGE_VIEW,
    is_object,
    object_fields,
    parse_instant,
    parse_object,
    payload_text,
)

EVENT_COLUMNS = EVENT_FIELDS + ("event_date",)

# Quarantine reasons, in the order they are tested; the first match wins.
REJECT_REASONS = ("malformed_json", "bad_time", "missing_user", "unknown_type", "missing_url")


def _decoded(raw: DataFrame, carry: Sequence[str], with_text: bool) -> DataFrame:
    """Parse each payload once (``_j``), then read its fields from that column.

    Every record yields exactly one row, with a null ``_j`` when the payload
    is not a JSON object.
    """
    text = payload_text(F.col("value"))
    extra = [text.alias("_payload")] if with_text else []
    # A one-element explode keeps the parse in one place: Spark pushes filters
    # on parsed fields below a projection (repeating the parse there) but
    # never below a generator.
    parsed = raw.select(
        *[F.col(c) for c in carry], F.explode(F.array(parse_object(text, EVENT_FIELDS))).alias("_j"), *extra
    )
    malformed = [(~is_object(F.col("_j"))).alias("_malformed")] if with_text else []
    return parsed.select(
        *[F.col(c) for c in carry], *malformed, *object_fields(F.col("_j"), EVENT_FIELDS),
        *(["_payload"] if with_text else []),
    )


def _typed(decoded: DataFrame, carry: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    return decoded.select(
        *[F.col(c) for c in carry],
        *(["_malformed"] if extra else []),
        parse_instant(F.col("event_time")).alias("event_time"),
        "user_id",
        "page_url",
        "event_type",
        *[F.col(c) for c in extra],
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``event_time`` (null when it is)."""
    return events.withColumn("event_date", F.to_date("event_time"))


def parse_events(raw: DataFrame, carry: Sequence[str] = (), with_date: bool = True) -> DataFrame:
    """Typed events from topic records, one row per record, none dropped.

    ``carry`` names record columns to keep alongside the event, such as
    ``partition``, ``offset`` or ``timestamp`` (the arrival time).
    """
    events = _typed(_decoded(raw, carry, with_text=False), carry)
    return with_event_date(events) if with_date else events


def reject_reason(malformed: Column, events_cols: dict[str, Column]) -> Column:
    """The first quarantine reason that applies to a record, or null.

    ``malformed`` is true when the payload is not one JSON object.
    """
    user = events_cols["user_id"]
    etype = events_cols["event_type"]
    url = events_cols["page_url"]
    return (
        F.when(malformed, F.lit("malformed_json"))
        .when(events_cols["event_time"].isNull(), F.lit("bad_time"))
        .when(user.isNull() | (user == F.lit("")), F.lit("missing_user"))
        .when(etype.isNull() | ~etype.isin(*KNOWN_EVENT_TYPES), F.lit("unknown_type"))
        .when((etype == F.lit(PAGE_VIEW)) & (url.isNull() | (url == F.lit(""))), F.lit("missing_url"))
    )


def classify_records(raw: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Typed events plus ``reason`` and ``payload``, the decoded text of a rejected record.

    Both are null for clean events. Splitting this one frame into two outputs
    keeps parsing to a single pass per record. A frame kept for that is far
    smaller than its records, since few of them keep their text.
    """
    typed = _typed(_decoded(raw, carry, with_text=True), carry, extra=("_payload",))
    cols = {c: F.col(c) for c in EVENT_FIELDS}
    classified = (
        typed.select("*", reject_reason(F.col("_malformed"), cols).alias("reason"))
        .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("_payload")))
        .drop("_malformed", "_payload")
    )
    return with_event_date(classified)


def clean_events(classified: DataFrame) -> DataFrame:
    """The records of ``classify_records`` that pass every rule, as typed events."""
    return classified.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def rejected_records(classified: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """The records of ``classify_records`` that break a rule, with payload and reason."""
    return classified.where(F.col("reason").isNotNull()).select(*carry, "payload", "reason")


def validate(raw: DataFrame, carry: Sequence[str] = ("partition", "offset")) -> tuple[DataFrame, DataFrame]:
    """Split topic records into ``(clean events, rejected records)``.

    Every record lands in exactly one of the two.
    """
    classified = classify_records(raw, carry)
    return clean_events(classified), rejected_records(classified, carry)


def deduplicate(events: DataFrame) -> DataFrame:
    """Each event once, though producers resend records.

    ``events`` carry ``value``, ``timestamp``, ``partition`` and ``offset`` of
    their record. Of records with the same value bytes, the first to arrive is
    kept, and ``copies`` counts them all. Events without a time can't be told
    apart, so each is kept. A payload sent very often is reduced before the
    shuffle.
    """
    timed = F.col("event_time").isNotNull()
    same = [F.when(timed, F.col("value")).alias("_value"), F.when(~timed, F.struct("partition", "offset")).alias("_place")]
    first = F.min(F.struct("timestamp", "partition", "offset", *EVENT_COLUMNS)).alias("_first")
    kept = events.groupBy(*same).agg(first, F.count(F.lit(1)).alias("copies"))
    return kept.select("_first.partition", "_first.offset", *(f"_first.{c}" for c in EVENT_COLUMNS), "copies")
