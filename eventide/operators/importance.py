"""Ranking pages by where users who follow the usual ways would end up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from eventide.sources.tables import stored


def page_importance(transitions: DataFrame, follow: float = 0.85, accuracy: float = 0.001) -> DataFrame:
    """The share of an endless walk's steps that end on each page.

    With probability ``follow`` the walker takes a transition out of the current
    page, in proportion to ``transitions``; otherwise, and always on a page without
    one, any page with equal chance. ``transitions`` has one row per ``from_page``
    and ``to_page``. Every value is within ``accuracy`` of the exact one, relative
    to it; the values sum to 1.

    Each step writes the new shares to shared storage. The walk forgets its start
    at a rate of at least ``follow``, so the change of one step bounds all changes to
    come, and the smallest possible share tells when that bound is small enough.
    Pages are numbered first, so the steps move short numbers and not URLs.
    """
    leaving = F.sum("transitions").over(Window.partitionBy("from_page"))
    named = stored(transitions.select("from_page", "to_page", (F.col("transitions") / leaving).alias("chance")), "named_ways")
    ends = named.select(F.col("to_page").alias("page_url"), F.lit(False).alias("has_exit")).union(
        named.select("from_page", F.col("from_page").isNotNull())
    )
    pages = ends.groupBy("page_url").agg(F.max("has_exit").alias("has_exit"))
    pages = stored(pages.withColumn("page", F.monotonically_increasing_id()), "pages")
    origins, targets = pages.select(F.col("page_url").alias("from_page"), F.col("page").alias("origin")), pages.select("page_url", "page")
    numbered = named.join(origins, "from_page").join(targets, F.col("to_page").eqNullSafe(F.col("page_url")))
    ways = stored(numbered.select("origin", "page", "chance"), "ways")
    count, with_exit = pages.agg(F.count("*"), F.count_if("has_exit")).first()
    shares = pages.select("page", F.lit(1.0 / max(count, 1)).alias("importance"), "has_exit")
    change, followed = float(count > 0), with_exit / max(count, 1)
    while change * follow / (1 - follow) > accuracy * (1 - follow) / max(count, 1):
        held = shares.select(F.col("page").alias("origin"), "importance")
        passed = held.join(ways, "origin").select("page", F.col("importance") * F.col("chance") * follow)
        anywhere = shares.select("page", F.lit((1 - follow * followed) / count), "has_exit", F.col("importance").alias("before"))
        passed = passed.select("*", F.lit(None).cast("boolean"), F.lit(None).cast("double"))
        stepped = (
            anywhere.union(passed)
            .toDF("page", "importance", "has_exit", "before")
            .groupBy("page")
            .agg(F.sum("importance").alias("importance"), F.max("has_exit").alias("has_exit"), F.max("before").alias("before"))
        )
        seen = Observation()
        went_on = F.sum(F.when(F.col("has_exit"), F.col("importance")).otherwise(0.0))
        stepped = stepped.observe(seen, F.sum(F.abs(F.col("importance") - F.col("before"))).alias("change"), went_on.alias("followed"))
        shares = stored(stepped, "shares").drop("before")
        change, followed = seen.get["change"], seen.get["followed"]
    return shares.join(targets, "page").select("page_url", "importance")
