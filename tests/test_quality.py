"""Lateness and feed-delay boundaries on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.operators import quality

T = dt.datetime(2024, 3, 4, 12, 0)


def test_late_arrival_boundaries(spark):
    rows = [
        (1, T, T + dt.timedelta(minutes=2)),                      # exactly two minutes: not late
        (2, T, T + dt.timedelta(minutes=2, microseconds=1)),      # just over: late
        (3, T, T - dt.timedelta(minutes=3)),                      # dated after arrival: not late
        (4, None, T),                                             # no time: never late
        (5, T, T + dt.timedelta(hours=6)),                        # hours late
    ]
    df = spark.createDataFrame(rows, "offset long, event_time timestamp, timestamp timestamp")
    got = {r.offset: r.delay_seconds for r in quality.late_arrivals(df, "timestamp", "2 minutes").collect()}
    assert got == {2: 120.000001, 5: 21600.0}


def test_feed_metrics_windows(spark):
    rows = [
        (T, T + dt.timedelta(seconds=1)),
        (T, T + dt.timedelta(seconds=3)),
        (None, T + dt.timedelta(seconds=10)),
        (T, T + dt.timedelta(seconds=59, microseconds=999999)),
        (T, T + dt.timedelta(minutes=1)),
        (T, None),
    ]
    df = spark.createDataFrame(rows, "event_time timestamp, processing_time timestamp")
    got = {r.window_start: r for r in quality.feed_metrics(df).collect()}
    first = got[T]
    assert (first.records, first.timed_records, first.max_delay_seconds) == (4, 3, 59.999999)
    assert first.median_delay_seconds == 3.0
    second = got[T + dt.timedelta(minutes=1)]
    assert (second.records, second.timed_records, second.median_delay_seconds) == (1, 1, 60.0)
    assert len(got) == 2


def test_feed_metrics_median_is_null_without_times(spark):
    df = spark.createDataFrame([(None, T)], "event_time timestamp, processing_time timestamp")
    row = quality.feed_metrics(df).first()
    assert (row.records, row.timed_records, row.median_delay_seconds, row.max_delay_seconds) == (1, 0, None, None)


def test_late_per_minute(spark):
    rows = [(T, "a", 200.0), (T + dt.timedelta(seconds=30), "a", 300.0), (T, None, 150.0)]
    df = spark.createDataFrame(rows, "event_time timestamp, user_id string, delay_seconds double")
    row = quality.late_per_minute(df).first()
    assert (row.window_start, row.late_events, row.max_delay_seconds, row.users) == (T, 3, 300.0, 1)
    assert quality.late_per_minute(df).select(F.col("users")).dtypes == [("users", "bigint")]


def test_watermark_trails_arrivals(spark):
    T = lambda m, s=0: dt.datetime(2024, 3, 4, 12, m, s)
    rows = [(T(0, 5), None), (T(1, 5), T(1)), (T(1, 50), T(1, 30)), (T(4, 0), T(0)), (T(4, 1), T(10)), (T(5, 0), T(8)), (T(5, 1), T(8, 1))]
    found = quality.watermark_lag(spark.createDataFrame(rows, "timestamp timestamp, event_time timestamp")).collect()
    at = lambda moment: moment and moment.replace(tzinfo=None)
    assert [(at(r.window_start), r.events, at(r.watermark), r.lag_seconds, r.behind_events) for r in sorted(found)] == [
        (T(0), 0, None, None, 0),
        (T(1), 2, dt.datetime(2024, 3, 4, 11, 59, 30), 150.0, 0),
        (T(4), 2, T(8), -180.0, 0),
        (T(5), 2, T(8), -120.0, 1),
    ]


def test_counts_are_reconciled(spark):
    ddl = "k string, n long"
    stored = spark.createDataFrame([("same", 1), ("other", 2), ("unknown", None), ("old", 4), ("empty", None)], ddl)
    recount = spark.createDataFrame([("same", 1), ("other", 3), ("unknown", 5), ("new", 6)], ddl)
    found = {tuple(r) for r in quality.reconcile_counts(stored, recount, ["k"], "n").collect()}
    assert found == {("other", "different", 2, 3), ("unknown", "different", None, 5), ("old", "unexpected", 4, None), ("empty", "unexpected", None, None), ("new", "missing", None, 6)}
