"""Reports over result tables: newest rows, per-group top-k, histograms.

Top-k queries sort only what they keep: ``orderBy().limit(k)`` plans as
Spark's ``TakeOrderedAndProject``, which keeps k rows per task and merges
them, instead of sorting the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in a total ``order``, with their position ``rank``.

    The ranking window runs after the limit, over at most ``k`` rows.
    """
    kept = df.orderBy(*order).limit(k)
    if rank is None:
        return kept
    return kept.select(F.row_number().over(Window.orderBy(*order)).alias(rank), *df.columns)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    shard_by: Sequence[str],
    shards: int = 32,
    rank: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of every group in a total ``order``, ranked 1..k.

    A group may hold very many rows (every URL seen in an hour). Rows are
    first spread over ``shards`` sub-groups by a hash of ``shard_by``, and
    each sub-group keeps its own top ``k``; the global top ``k`` of a group
    is always among those survivors, so the second ranking sees at most
    ``k * shards`` rows per group and the answer stays exact.
    """
    group = list(group)
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in shard_by]), F.lit(shards))
    first = Window.partitionBy(*group, "_shard").orderBy(*order)
    survivors = (
        df.withColumn("_shard", shard)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_shard")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)


def minute_histogram(table: DataFrame, time_col: str = "window_start") -> DataFrame:
    """Rows per minute of the hour (0-59) of ``time_col``; empty minutes absent."""
    return table.groupBy(F.minute(time_col).alias("minute")).agg(F.count(F.lit(1)).alias("records"))


def rows_per_window(table: DataFrame) -> DataFrame:
    """Rows per (window_start, window_end)."""
    return table.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("records"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its number of rows."""
    parts = [
        t.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, t in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def preview(table: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` unchanged rows, in no particular order."""
    return table.limit(k)


def paired_outcomes(paired: DataFrame) -> DataFrame:
    """Paired sessions per start date and status."""
    return (
        paired.groupBy(F.to_date("start_time").alias("session_date"), "status")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration_seconds"),
        )
    )
