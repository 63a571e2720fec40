"""Batch jobs computing the result tables and reports from the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.events import duration_micros
from eventide.operators import behaviour, importance, quality, reports, sessions, upsert, windows
from eventide.plans.common import events, lake
from eventide.session import scratch_path
from eventide.sources.keyed_table import KeyedTable
from eventide.sources.tables import stored

SHOP = "https://www.larkfield-outfitters.test"
CHECKOUT_STEPS = (f"{SHOP}/products", f"{SHOP}/cart", f"{SHOP}/checkout")
ACTIVITY_SESSION_KEYS = ("user_id", "first_time")


def page_view_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per URL per one-minute window over all raw events."""
    return windows.page_view_counts(events(spark, tables), "1 minute")


def page_view_counts_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per URL per one-hour window."""
    return windows.page_view_counts(events(spark, tables), "1 hour")


def top_pages_per_hour(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` most viewed URLs of every hour (ties by URL)."""
    hourly = page_view_counts_hourly(spark, tables).where(F.col("page_url").isNotNull())
    ranked = reports.top_k_per_group(
        hourly,
        group=["window_start"],
        order=[F.col("view_count").desc(), F.col("page_url").asc()],
        k=k,
        shard_by=["page_url"],
    )
    return ranked.select("window_start", "rank", "page_url", "view_count")


def active_users_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct users per 5-minute window sliding by one minute."""
    return windows.active_users_exact(events(spark, tables), "5 minutes", "1 minute")


def active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per 5-minute window sliding by one minute."""
    return windows.active_users_estimate(events(spark, tables), "5 minutes", "1 minute", 0.05)


def active_users_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per one-hour window sliding by one minute."""
    return windows.active_users_estimate_wide(events(spark, tables), "60 minutes", "1 minute", 0.05)


def daily_active_users(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct users per UTC day."""
    return windows.daily_active_users(events(spark, tables), 0.05)


def recent_active_users(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` newest active-user windows, newest first, ranked."""
    exact = active_users_exact(spark, tables)
    return reports.top_k(exact, [F.col("window_start").desc()], k)


def user_sessions(spark: SparkSession, tables: str, gap: str = "15 minutes") -> DataFrame:
    """Complete marker sessions per user, cut at gaps over ``gap``."""
    return sessions.marker_sessions(events(spark, tables), gap)


def user_sessions_12h_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Complete marker sessions cut only at gaps over 12 hours."""
    return user_sessions(spark, tables, "12 hours")


def latest_user_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """One session per user: the latest start, then the latest end."""
    return sessions.latest_per_user(user_sessions(spark, tables))


def user_lifetime_span(spark: SparkSession, tables: str) -> DataFrame:
    """First start and last end marker per user over all time."""
    return sessions.lifetime_span(events(spark, tables))


def activity_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Inactivity sessions of any event type, 15-minute gap."""
    return sessions.activity_sessions(events(spark, tables), "15 minutes")


def paired_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Each start marker paired with the next marker, 15-minute timeout."""
    return sessions.paired_sessions(events(spark, tables), "15 minutes")


def paired_session_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Paired sessions per day and outcome."""
    return reports.paired_outcomes(paired_sessions(spark, tables))


def session_duration_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions per day with negative, zero and over-an-hour durations."""
    return quality.session_duration_audit(user_sessions(spark, tables))


def _whole_history(spark: SparkSession, tables: str) -> DataFrame:
    """Times and users of all events, archived or still in the raw topic."""
    seen = ("event_time", "user_id")
    return lake(spark, tables).select(*seen).unionByName(events(spark, tables).select(*seen))


def user_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Users per first-seen day who came back on each later day, over the lake and the raw topic."""
    return behaviour.retention(_whole_history(spark, tables))


def page_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """How often users go from one page to the next within 15 minutes, and after how long."""
    return behaviour.page_transitions(events(spark, tables), "15 minutes")


def page_importance(spark: SparkSession, tables: str) -> DataFrame:
    """How often users who keep following the usual ways through the site come past each page."""
    return importance.page_importance(page_transitions(spark, tables))


def page_funnel(spark: SparkSession, tables: str, steps: tuple[str, str, str] = CHECKOUT_STEPS) -> DataFrame:
    """Users per day who get from the product list to the cart and on to checkout within an hour."""
    return behaviour.page_funnel(events(spark, tables), steps, "60 minutes")


def section_audience_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """How many visitors each two sections of the site share."""
    return behaviour.section_overlap(events(spark, tables))


def users_by_date_range(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct users of every range of dates, from one small stored summary per day."""
    return behaviour.users_by_range(stored(behaviour.first_visits(_whole_history(spark, tables)), "first_visits"))


def events_with_session(spark: SparkSession, tables: str) -> DataFrame:
    """Every raw event with the start of its session and its number in it."""
    found = sessions.events_with_session(events(spark, tables, carry=("partition", "offset")), "15 minutes")
    return found.drop("event_date")


def session_corrections(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """What events more than 15 minutes late change in the stored activity sessions.

    Stores the sessions of all other events first, then commits the corrections
    to that table. A removed session stays there as a key without events, which
    readers leave out (``event_count > 0``).
    """
    columns = ("user_id", "first_time", "last_time", "event_count", "duration_seconds")
    arrived = events(spark, tables, carry=("timestamp",))
    delay = F.unix_micros("timestamp") - F.unix_micros("event_time")
    is_late = delay > duration_micros("15 minutes")
    table = KeyedTable(spark, out or scratch_path(spark, "activity_sessions"), ACTIVITY_SESSION_KEYS)
    table.create(sessions.activity_sessions(arrived.where(~is_late)).select(*columns))
    changes = stored(sessions.corrected_sessions(table.read(), arrived.where(is_late)), "session_changes")
    gone = F.col("change") == "removed"
    current = {name: F.when(~gone, F.col(name)) for name in ("last_time", "duration_seconds")} | {"event_count": F.when(gone, 0).otherwise(F.col("event_count"))}
    table.merge(changes.withColumns(current).select(*columns), lambda t, b: upsert.merge_replace(t, b, ACTIVITY_SESSION_KEYS))
    return changes
