"""One user sending a third of all events must not change results or plans."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from test_sessions import brute_force_sessions

from eventide.operators import sessions, windows


@pytest.fixture(scope="module")
def skewed(spark):
    # made-up traffic: user 'bot' sends every third event, others spread over 500 ids
    kinds = F.array(F.lit("session_start"), F.lit("page_view"), F.lit("click"), F.lit("session_end"))
    return spark.range(60000).select(
        (F.timestamp_seconds(F.lit(1709510400) + (F.col("id") * 7919) % 86400)).alias("event_time"),
        F.when(F.col("id") % 3 == 0, F.lit("bot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 500).cast("string"))).alias("user_id"),
        F.concat(F.lit("/p/"), (F.col("id") % 37).cast("string")).alias("page_url"),
        F.element_at(kinds, (F.col("id") % 4 + 1).cast("int")).alias("event_type"),
    )


def first_exchange_input(df) -> str:
    """The plan text below the lowest shuffle: what runs before any exchange."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan[plan.rfind("Exchange"):]


def test_marker_sessions_exact_under_skew(skewed):
    got = sessions.marker_sessions(skewed, "15 minutes").select("user_id", "session_start_time", "session_end_time")
    expected = brute_force_sessions(skewed, 900)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.where(F.col("user_id") == "bot").count() > 0


def test_activity_sessions_exact_under_skew(skewed):
    w = Window.partitionBy("user_id").orderBy("event_time")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w))
    runs = skewed.withColumn("b", F.when(gap.isNull() | (gap > 900_000_000), 1).otherwise(0)).withColumn(
        "sid", F.sum("b").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    expected = runs.groupBy("user_id", "sid").agg(
        F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("event_count"),
    ).drop("sid")
    got = sessions.activity_sessions(skewed, "15 minutes").drop("duration_seconds")
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize(
    "build",
    [
        lambda ev: sessions.marker_sessions(ev),
        lambda ev: sessions.activity_sessions(ev),
        lambda ev: windows.active_users_exact(ev),
        lambda ev: windows.page_view_counts(ev),
        lambda ev: sessions.latest_per_user(sessions.marker_sessions(ev)),
    ],
)
def test_rows_reduced_before_first_shuffle(skewed, build):
    below = first_exchange_input(build(skewed))
    assert "HashAggregate" in below or "SortAggregate" in below, below
