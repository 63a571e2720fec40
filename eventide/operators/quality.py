"""Data-quality operators: late arrivals, feed delay, result-table audits.

All are filters and aggregates with partial aggregation; the audits reduce
a table to a handful of numbers in one pass plus one shuffle on its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.events import KNOWN_EVENT_TYPES, duration_micros, epoch_seconds_between, seconds_between
from eventide.operators.windows import flatten_window


def late_arrivals(events: DataFrame, arrival: str = "timestamp", threshold: str = "2 minutes") -> DataFrame:
    """Events that reached the topic more than ``threshold`` after their time.

    Exactly ``threshold`` is not late; events dated after their arrival are
    not late; events without a time are never flagged. Adds ``arrival`` and
    ``delay_seconds`` (a double, exact to the microsecond).
    """
    limit = duration_micros(threshold)
    delay_us = F.unix_micros(F.col(arrival)) - F.unix_micros(F.col("event_time"))
    late = events.where(F.col("event_time").isNotNull() & (delay_us > F.lit(limit))).withColumn(
        "delay_seconds", seconds_between(F.col("event_time"), F.col(arrival))
    )
    return late if arrival == "arrival" else late.withColumnRenamed(arrival, "arrival")


def late_per_minute(late: DataFrame) -> DataFrame:
    """Late events, their largest delay and distinct users per event-time minute."""
    return (
        late.groupBy(F.window("event_time", "1 minute").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("late_events"),
            F.max("delay_seconds").alias("max_delay_seconds"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def feed_metrics(decoded: DataFrame, interval: str = "1 minute", accuracy: int = 10000) -> DataFrame:
    """Records, timed records, and max and approximate median delay per window.

    Windows are over ``processing_time``; the delay of a record is
    ``processing_time - event_time`` in seconds. The median is Spark's
    ``percentile_approx``, a fixed-size summary whose rank error is at most
    ``1/accuracy`` of the window's records; it is null when no record has an
    event time.
    """
    delay = seconds_between(F.col("event_time"), F.col("processing_time"))
    return (
        decoded.where(F.col("processing_time").isNotNull())
        .withColumn("_delay", delay)
        .groupBy(F.window("processing_time", interval).alias("window"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("event_time").alias("timed_records"),
            F.max("_delay").alias("max_delay_seconds"),
            F.percentile_approx("_delay", 0.5, accuracy).alias("median_delay_seconds"),
        )
        .select(*flatten_window(), "records", "timed_records", "max_delay_seconds", "median_delay_seconds")
    )


def _rule_rows(totals: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Turn one row of per-rule totals into one row per rule (zeros kept)."""
    pairs = ", ".join(f"'{r}', coalesce(`{r}`, 0L)" for r in rules)
    return totals.selectExpr(f"stack({len(rules)}, {pairs}) as (rule, violations)")


def _audit(table: DataFrame, keys: Sequence[str], row_rules: dict[str, Column], order: Sequence[str]) -> DataFrame:
    flags = [F.when(c, 1).otherwise(0).alias(n) for n, c in row_rules.items()]
    per_key = table.select(*keys, *flags).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(n).alias(n) for n in row_rules]
    )
    totals = per_key.agg(
        *[F.sum(n).cast("bigint").alias(n) for n in row_rules],
        F.sum(F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)).cast("bigint").alias("duplicate_key"),
    )
    return _rule_rows(totals, order)


PAGE_VIEW_KEYS = ("window_start", "window_end", "page_url")
PAGE_VIEW_RULES = ("width", "alignment", "null_key", "duplicate_key", "null_count")


def audit_page_views(table: DataFrame, width: str = "1 minute", align: str = "1 minute") -> DataFrame:
    """Rule violations of a page-view table, one row per rule.

    ``width``: end minus start is not exactly ``width``; ``alignment``: the
    start is not on a whole ``align``; ``null_key``: a key part is null;
    ``duplicate_key``: every row of a key held more than once;
    ``null_count``: no count.
    """
    start = F.unix_micros(F.col("window_start").cast("timestamp"))
    end = F.unix_micros(F.col("window_end").cast("timestamp"))
    rules = {
        "width": (end - start) != F.lit(duration_micros(width)),
        "alignment": F.pmod(start, F.lit(duration_micros(align))) != F.lit(0),
        "null_key": F.col("window_start").isNull() | F.col("window_end").isNull() | F.col("page_url").isNull(),
        "null_count": F.col("view_count").isNull(),
    }
    rules = {n: F.coalesce(c, F.lit(False)) for n, c in rules.items()}
    return _audit(table, PAGE_VIEW_KEYS, rules, PAGE_VIEW_RULES)


SESSION_RULES = ("null_key", "duplicate_key", "null_end", "negative", "inconsistent")


def audit_sessions(table: DataFrame) -> DataFrame:
    """Rule violations of a session table, one row per rule.

    ``inconsistent``: start, end and duration are all present and the
    duration is not the whole-second difference of end and start.
    """
    start = F.col("session_start_time").cast("timestamp")
    end = F.col("session_end_time").cast("timestamp")
    dur = F.col("session_duration_seconds")
    rules = {
        "null_key": F.col("user_id").isNull(),
        "null_end": F.col("session_end_time").isNull(),
        "negative": dur < 0,
        "inconsistent": start.isNotNull() & end.isNotNull() & dur.isNotNull()
        & (dur != epoch_seconds_between(start, end)),
    }
    rules = {n: F.coalesce(c, F.lit(False)) for n, c in rules.items()}
    return _audit(table, ("user_id",), rules, SESSION_RULES)


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Events per day and type for types outside the known four.

    Null type and null date are values of their own; ``users`` counts
    distinct non-null users.
    """
    etype = F.col("event_type")
    return (
        events.where(etype.isNull() | ~etype.isin(*KNOWN_EVENT_TYPES))
        .groupBy("event_date", "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"))
    )


def session_duration_audit(sessions: DataFrame) -> DataFrame:
    """Sessions per start date with negative, zero and over-an-hour counts."""
    dur = F.col("session_duration_seconds")
    return (
        sessions.groupBy(F.to_date("session_start_time").alias("session_date"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(dur < 0).alias("negative"),
            F.count_if(dur == 0).alias("zero"),
            F.count_if(dur > 3600).alias("over_hour"),
            # a null user counts as one user, so count distinct over a struct
            F.count_distinct(F.struct("user_id")).alias("users"),
        )
    )


def rejects_per_minute(rejected: DataFrame, arrival: str = "arrival") -> DataFrame:
    """Rejected records per arrival minute and reason."""
    return (
        rejected.groupBy(F.window(arrival, "1 minute").start.alias("window_start"), "reason")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )


def watermark_lag(events: DataFrame, arrival: str = "timestamp", delay: str = "2 minutes") -> DataFrame:
    """How far the watermark trails each arrival minute, and the events behind it.

    The watermark is the latest event time among all records that arrived by
    the end of the minute, minus ``delay``. ``behind_events`` are the minute's
    events at or before the watermark of the last earlier minute with arrivals.

    Events are reduced to their minute and time first, and both steps below use
    that result. The running maximum is taken over one row per minute.
    """
    minute = F.window(arrival, "1 minute").start.alias("window_start")
    times = events.groupBy(minute, "event_time").agg(F.count(F.lit(1)).alias("n"))
    per_minute = times.groupBy("window_start").agg(
        F.coalesce(F.sum(F.when(F.col("event_time").isNotNull(), F.col("n"))), F.lit(0)).alias("events"),
        F.max("event_time").alias("latest"),
    )
    in_order = Window.orderBy("window_start")
    watermark = F.timestamp_micros(F.unix_micros(F.max("latest").over(in_order)) - duration_micros(delay))
    marked = per_minute.select("window_start", "events", watermark.alias("watermark")).withColumn(
        "previous", F.lag("watermark").over(in_order)
    )
    behind = (
        times.join(marked.select("window_start", "previous"), "window_start")
        .where(F.col("event_time") <= F.col("previous"))
        .groupBy("window_start")
        .agg(F.sum("n").alias("behind_events"))
    )
    minute_end = F.unix_micros("window_start") + duration_micros("1 minute")
    return marked.join(behind, "window_start", "left").select(
        "window_start",
        "events",
        "watermark",
        ((minute_end - F.unix_micros("watermark")) / 1e6).alias("lag_seconds"),
        F.coalesce("behind_events", F.lit(0)).alias("behind_events"),
    )


def reconcile_counts(stored: DataFrame, recount: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Keys on which a stored table and a recount disagree.

    ``missing`` keys are only in the recount, ``unexpected`` ones only in the
    stored table, and ``different`` ones in both with another or no stored count.
    """
    ours = stored.select(*keys, F.struct(F.col(count).alias("n")).alias("stored"))
    fresh = recount.select(*keys, F.struct(F.col(count).alias("n")).alias("fresh"))
    status = (
        F.when(F.col("stored").isNull(), "missing")
        .when(F.col("fresh").isNull(), "unexpected")
        .when(~F.col("stored.n").eqNullSafe(F.col("fresh.n")), "different")
    )
    return (
        ours.join(fresh, list(keys), "full")
        .select(*keys, status.alias("status"), F.col("stored.n").alias("stored_count"), F.col("fresh.n").alias("recounted_count"))
        .where(F.col("status").isNotNull())
    )
