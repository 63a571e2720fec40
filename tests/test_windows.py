"""Tumbling and sliding window counts, exact and estimated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import windows
from eventide.plans.common import events

EVENTS_DDL = "event_time timestamp, user_id string, page_url string, event_type string"


def at(h, m, s=0, us=0):
    return dt.datetime(2024, 3, 4, h, m, s, us)


@pytest.fixture()
def small(spark):
    rows = [
        (at(12, 0), "a", "/x", "page_view"),
        (at(12, 0, 59, 999999), "b", "/x", "page_view"),
        (at(12, 1), "a", "/x", "page_view"),
        (at(12, 1), "a", "/x", "page_view"),
        (at(12, 1, 30), "c", "/y", "click"),
        (at(12, 2), None, "/y", "page_view"),
        (None, "d", "/z", "page_view"),
    ]
    return spark.createDataFrame(rows, EVENTS_DDL)


def test_page_views_per_minute(small):
    got = {(r.window_start, r.page_url): r.view_count for r in windows.page_view_counts(small).collect()}
    assert got == {(at(12, 0), "/x"): 2, (at(12, 1), "/x"): 2, (at(12, 2), "/y"): 1}


def test_active_users_exact(small):
    got = {r.window_start: r.active_user_count for r in windows.active_users_exact(small).collect()}
    expected = {at(11, 56): 2, at(11, 57): 3, at(11, 58): 3, at(11, 59): 3, at(12, 0): 3, at(12, 1): 2, at(12, 2): 0}
    assert got == expected


def _within(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.25 * exact) and (estimate == 0) == (exact == 0)


def test_estimate_close_to_exact(spark, sf01):
    ev = events(spark, sf01)
    exact = windows.active_users_exact(ev).withColumnRenamed("active_user_count", "exact")
    est = windows.active_users_estimate(ev)
    rows = exact.join(est, ["window_start", "window_end"], "full_outer").collect()
    assert rows and all(r.exact is not None and r.active_user_count is not None for r in rows)
    assert all(_within(r.active_user_count, r.exact) for r in rows)


def test_wide_estimate_close_to_exact(spark, sf001):
    ev = events(spark, sf001)
    exact = (
        windows.timed(ev).groupBy(F.window("event_time", "60 minutes", "1 minute").alias("window"))
        .agg(F.count_distinct("user_id").alias("exact"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "exact")
    )
    est = windows.active_users_estimate_wide(ev, "60 minutes", "1 minute")
    rows = exact.join(est, ["window_start", "window_end"], "full_outer").collect()
    assert rows and all(r.exact is not None and r.active_user_count is not None for r in rows)
    assert all(_within(r.active_user_count, r.exact) for r in rows)


def test_daily_estimate(spark, sf01):
    ev = events(spark, sf01)
    exact = ev.where(F.col("event_time").isNotNull()).groupBy("event_date").agg(F.count_distinct("user_id").alias("exact"))
    rows = exact.join(windows.daily_active_users(ev), "event_date", "full_outer").collect()
    assert all(_within(r.active_user_count, r.exact) for r in rows)


def test_each_event_in_five_windows(spark, sf001):
    ev = windows.timed(events(spark, sf001))
    n = ev.count()
    per_window = ev.groupBy(F.window("event_time", "5 minutes", "1 minute")).count()
    assert per_window.agg(F.sum("count")).first()[0] == 5 * n


def test_views_sum_to_timed_views(spark, sf01):
    ev = events(spark, sf01)
    total = windows.page_view_counts(ev).agg(F.sum("view_count")).first()[0]
    assert total == windows.page_views(ev).count()


def test_hourly_rollup_equals_sum_of_minutes(spark, sf01):
    ev = events(spark, sf01)
    minutes = windows.page_view_counts(ev, "1 minute").groupBy(
        F.date_trunc("hour", "window_start").alias("window_start"), "page_url"
    ).agg(F.sum("view_count").alias("view_count"))
    hours = windows.page_view_counts(ev, "1 hour").select("window_start", "page_url", "view_count")
    assert minutes.exceptAll(hours).count() == 0 and hours.exceptAll(minutes).count() == 0


def test_wide_estimate_counts_the_empty_user_id(spark):
    hour = dt.datetime(2024, 3, 4, 10, tzinfo=dt.timezone.utc)
    for user, users in (("", {1}), (None, {0})):
        ev = spark.createDataFrame([(hour, user)], "event_time timestamp, user_id string")
        assert {r.active_user_count for r in windows.active_users_estimate_wide(ev).collect()} == users


def test_unreachable_error_is_refused():
    with pytest.raises(ValueError):
        windows.lg_config_k(1e-5)
