"""Marker sessions, activity sessions, lifetime spans and start/end pairing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import sessions
from eventide.plans.common import events, lake

EVENTS_DDL = "event_time timestamp, user_id string, page_url string, event_type string"


def at(h, m, s=0, us=0):
    return dt.datetime(2024, 3, 4, h, m, s, us)


S, E, C = "session_start", "session_end", "click"
CASES = {
    "plain": [(at(12, 0), S), (at(12, 5), E)],
    "edge": [(at(12, 0), S), (at(12, 15), E)],
    "over": [(at(12, 0), S), (at(12, 15, 0, 1), E)],
    "busy": [(at(12, 0), S), (at(12, 10), C), (at(12, 20), E)],
    "twice": [(at(12, 0), S), (at(12, 2), E), (at(12, 10), S), (at(12, 12), E)],
    "rev": [(at(12, 0), E), (at(12, 3), S)],
    "open": [(at(12, 0), S)],
    "orphan": [(at(12, 0), E)],
    "frac": [(at(12, 0, 0, 900000), S), (at(12, 0, 1, 100000), E)],
    "again": [(at(12, 0), S), (at(12, 1), E), (at(13, 0), S), (at(13, 2), E)],
    "dup": [(at(12, 0), S), (at(12, 0), S), (at(12, 4), E), (at(12, 4), E)],
}


@pytest.fixture()
def marked(spark):
    rows = [(t, user, "/p", kind) for user, evs in CASES.items() for t, kind in evs]
    rows.append((at(12, 0), None, "/p", S))
    rows.append((at(12, 1), None, "/p", E))
    return spark.createDataFrame(rows, EVENTS_DDL)


def test_marker_sessions(marked):
    got = sorted(
        (r.user_id or "", r.session_duration_seconds)
        for r in sessions.marker_sessions(marked, "15 minutes").collect()
    )
    expected = sorted(
        [("plain", 300), ("edge", 900), ("twice", 720), ("rev", -180), ("frac", 1), ("again", 60),
         ("again", 120), ("dup", 240), ("", 60)]
    )
    assert got == expected


def test_latest_per_user(marked):
    latest = {r.user_id: r.session_start_time for r in sessions.latest_per_user(sessions.marker_sessions(marked)).collect()}
    assert latest["again"] == at(13, 0)
    assert None not in latest


def test_lifetime_span(marked):
    spans = {r.user_id: (r.first_start, r.last_end, r.span_seconds) for r in sessions.lifetime_span(marked).collect()}
    assert spans["again"] == (at(12, 0), at(13, 2), 3720)
    assert spans["open"] == (at(12, 0), None, None)
    assert spans["orphan"] == (None, at(12, 0), None)
    assert None not in spans


def test_paired_sessions(spark):
    rows = [
        (at(12, 0), "a", "/p", S), (at(12, 5), "a", "/p", E),          # completed
        (at(12, 0), "b", "/p", S), (at(12, 10), "b", "/p", S),         # restarted, then timed out
        (at(12, 0), "c", "/p", S), (at(12, 15, 0, 1), "c", "/p", E),   # timed out; end unpaired
        (at(12, 0), "d", "/p", S), (at(12, 0), "d", "/p", E),          # equal times: start first
        (at(12, 0), "e", "/p", S), (at(12, 0), "e", "/p", S), (at(12, 15), "e", "/p", E),  # repeats once
        (at(12, 0), "f", "/p", S), (at(12, 14, 59), "f", "/p", C), (at(12, 30), "f", "/p", E),
        (at(11, 0), "g", "/p", E),
    ]
    got = {
        (r.user_id, r.start_time): (r.status, r.end_time, r.duration_seconds)
        for r in sessions.paired_sessions(spark.createDataFrame(rows, EVENTS_DDL)).collect()
    }
    assert got == {
        ("a", at(12, 0)): ("completed", at(12, 5), 300),
        ("b", at(12, 0)): ("restarted", None, None),
        ("b", at(12, 10)): ("timed_out", None, None),
        ("c", at(12, 0)): ("timed_out", None, None),
        ("d", at(12, 0)): ("completed", at(12, 0), 0),
        ("e", at(12, 0)): ("completed", at(12, 15), 900),
        ("f", at(12, 0)): ("timed_out", None, None),
    }


def brute_force_sessions(ev, gap_seconds: int, markers_only: bool = True):
    """Sessions by sorting each user's events: the plain definition."""
    src = ev.where(F.col("event_time").isNotNull())
    if markers_only:
        src = src.where(F.col("event_type").isin(S, E))
    w = Window.partitionBy("user_id").orderBy("event_time")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w))
    brk = F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    runs = src.withColumn("b", brk).withColumn("sid", F.sum("b").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("user_id", "sid").agg(
        F.min(F.when(F.col("event_type") == S, F.col("event_time"))).alias("session_start_time"),
        F.max(F.when(F.col("event_type") == E, F.col("event_time"))).alias("session_end_time"),
    ).where(F.col("session_start_time").isNotNull() & F.col("session_end_time").isNotNull()).select(
        "user_id", "session_start_time", "session_end_time"
    )


@pytest.mark.parametrize("gap", [60, 900, 43200])
def test_bucketed_sessions_match_sorting(spark, odd, gap):
    ev = events(spark, odd)
    got = sessions.marker_sessions(ev, f"{gap} seconds").select("user_id", "session_start_time", "session_end_time")
    expected = brute_force_sessions(ev, gap)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_lake_sessions_independent_of_partitioning(spark, odd):
    ev = lake(spark, odd)
    a = sessions.marker_sessions(ev)
    b = sessions.marker_sessions(ev.repartition(7, F.rand(3)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_paired_statuses_are_known(spark, odd):
    statuses = {r.status for r in sessions.paired_sessions(events(spark, odd)).select("status").distinct().collect()}
    assert statuses == set(sessions.PAIRED_STATUSES)


def test_activity_sessions_count_every_event(spark, sf001):
    ev = events(spark, sf001)
    got = sessions.activity_sessions(ev)
    timed_users = ev.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull()).count()
    assert got.agg(F.sum("event_count")).first()[0] == timed_users
