"""Windowed aggregates over typed events.

All windows are epoch-aligned and half-open, ``[start, end)``, as produced
by Spark's ``window``. Every aggregate here is algebraic or a fixed-size
sketch, so Spark computes a partial result per task before the shuffle:
a single very busy user or URL never lands whole in one task.

The functions take events with a timestamp ``event_time``; on a stream the
caller adds the watermark first, since which rows move it is a choice
(page views only, or every event).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.events import PAGE_VIEW, duration_micros

DEFAULT_RSD = 0.05


def flatten_window(window_col: str = "window") -> list[Column]:
    """The ``window`` struct as two columns, ``window_start`` and ``window_end``."""
    return [
        F.col(f"{window_col}.start").alias("window_start"),
        F.col(f"{window_col}.end").alias("window_end"),
    ]


def page_views(events: DataFrame) -> DataFrame:
    """Timed page views: ``event_type`` exactly ``page_view`` (case matters)."""
    return events.where((F.col("event_type") == F.lit(PAGE_VIEW)) & F.col("event_time").isNotNull())


def count_per_window(views: DataFrame, width: str, key: str = "page_url", name: str = "view_count") -> DataFrame:
    """Rows per tumbling window and key; empty windows give no row.

    A null key is a group of its own. Every row counts, repeats included.
    """
    return (
        views.groupBy(F.window("event_time", width).alias("window"), F.col(key))
        .agg(F.count(F.lit(1)).alias(name))
        .select(*flatten_window(), F.col(key), F.col(name))
    )


def page_view_counts(events: DataFrame, width: str = "1 minute") -> DataFrame:
    """Page views per URL per tumbling window.

    Columns ``window_start, window_end, page_url, view_count``.
    """
    return count_per_window(page_views(events), width)


def timed(events: DataFrame) -> DataFrame:
    """Events whose time could be read; windows need a time."""
    return events.where(F.col("event_time").isNotNull())


def active_users_exact(events: DataFrame, width: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Exact distinct non-null users per sliding window, any event type.

    Each event lies in ``width / slide`` windows. A window whose events all
    lack a user gives 0. Spark plans the distinct count as a partial
    de-duplication of (window, user) on each task, a shuffle on that pair,
    then a partial count per window, so a hot user costs one row per
    window and task, not one per event.
    """
    return (
        timed(events)
        .groupBy(F.window("event_time", width, slide).alias("window"))
        .agg(F.count_distinct("user_id").alias("active_user_count"))
        .select(*flatten_window(), F.col("active_user_count").cast("bigint"))
    )


def active_users_estimate(
    events: DataFrame, width: str = "5 minutes", slide: str = "1 minute", rsd: float = DEFAULT_RSD
) -> DataFrame:
    """Estimated distinct users per sliding window (HyperLogLog++).

    The sketch has a fixed size set by ``rsd`` (relative standard
    deviation), merges in any order and ignores null users, so an empty or
    all-null window gives exactly 0.
    """
    return (
        timed(events)
        .groupBy(F.window("event_time", width, slide).alias("window"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("active_user_count"))
        .select(*flatten_window(), F.col("active_user_count").cast("bigint"))
    )


def lg_config_k(rsd: float) -> int:
    """Smallest HLL ``lgConfigK`` whose standard error 1.04/sqrt(2^k) is at most ``rsd``.

    Raises an error for errors below what the largest sketch reaches.
    """
    k = max(4, math.ceil(2 * math.log2(1.04 / rsd)))
    if k > 21:
        raise ValueError(f"no sketch has a relative error of {rsd}; the least is {1.04 / 2 ** 10.5:.5f}")
    return k


def active_users_estimate_wide(
    events: DataFrame, width: str = "60 minutes", slide: str = "1 minute", rsd: float = DEFAULT_RSD
) -> DataFrame:
    """Estimated distinct users for windows much wider than their slide.

    Expanding every event into ``width / slide`` windows (60 for an hour
    sliding by a minute) multiplies the rows to hash. Instead, each event is
    hashed once into one HLL sketch per slide-wide bucket; only those small
    sketches are copied into the windows that cover their bucket and merged.
    """
    w, s = duration_micros(width) // 1_000_000, duration_micros(slide) // 1_000_000
    if w % s:
        raise ValueError("width must be a whole multiple of slide")
    n = w // s
    # The sketch skips empty strings, which are users too, so each gets a letter before it.
    per_bucket = (
        timed(events)
        .groupBy(F.window("event_time", slide).start.alias("bucket"))
        .agg(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), lg_config_k(rsd)).alias("sketch"))
    )
    starts = per_bucket.select(
        F.explode(
            F.sequence(
                F.col("bucket") - F.make_dt_interval(secs=F.lit((n - 1) * s)),
                F.col("bucket"),
                F.make_dt_interval(secs=F.lit(s)),
            )
        ).alias("window_start"),
        "sketch",
    )
    return (
        starts.groupBy("window_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_user_count"))
        .select(
            "window_start",
            (F.col("window_start") + F.make_dt_interval(secs=F.lit(w))).alias("window_end"),
            F.col("active_user_count").cast("bigint"),
        )
    )


def daily_active_users(events: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct users per UTC day (needs ``event_date``)."""
    return (
        timed(events)
        .groupBy("event_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_user_count"))
    )
