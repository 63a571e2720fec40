"""Keyed merges on DataFrames: the set logic of a keyed result table.

Each function takes the current table and a batch and returns the table
after the merge. They are joins on the key, so Spark shuffles both sides
on it (or broadcasts the batch when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``) and never funnels rows through
the driver. All but ``merge_add`` replace values and never add to them, so
applying the same batch twice gives the same table as applying it once.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def any_null(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def divert_null_keys(batch: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows with a full key and rows with a null key part.

    A keyed table cannot hold a null key; such rows are set aside instead of
    failing the whole write.
    """
    bad = any_null(keys)
    return batch.where(~bad), batch.where(bad)


def merge_replace(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert: keys in the batch take the batch row; others keep theirs.

    The batch must hold one row per full key (aggregates do). One outer join
    does both, so the batch is computed once.
    """
    t, b = target.alias("t"), batch.select(*target.columns, F.lit(True).alias("_new")).alias("b")
    same = reduce(lambda x, y: x & y, [F.col(f"t.{k}") == F.col(f"b.{k}") for k in keys])
    joined = t.join(b, same, "full_outer")
    return joined.select(
        *[F.when(F.col("b._new"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns]
    )


def merge_add(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the batch's values to the stored ones; a key in one of them keeps its values.

    Each batch must be merged once only.
    """
    both = target.unionByName(batch.select(*target.columns))
    return both.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in target.columns if c not in keys)).select(*target.columns)


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert batch rows whose key is absent; existing rows never change.

    Repeated keys in the batch enter once, and null keys never enter.
    """
    keys = list(keys)
    fresh = (
        batch.where(~any_null(keys))
        .dropDuplicates(keys)
        .join(target.select(*keys), keys, "left_anti")
    )
    return target.unionByName(fresh.select(*target.columns))


def merge_if_newer(target: DataFrame, batch: DataFrame, key: str, order: str) -> DataFrame:
    """Per key, keep whichever row has the later ``order`` value.

    A batch row replaces the stored one only when its ``order`` is later,
    or when the stored one is null; on ties the stored row stays. So an
    older row can never overwrite a newer one, and the outcome does not
    depend on the order batches arrive in. Both inputs hold one row per key.
    """
    t = target.alias("t")
    b = batch.select(*target.columns).alias("b")
    joined = t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full_outer")
    take_batch = F.col(f"b.{key}").isNotNull() & (
        F.col(f"t.{key}").isNull()
        | F.col(f"t.{order}").isNull()
        | (F.col(f"b.{order}") > F.col(f"t.{order}"))
    )
    return joined.select(
        *[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns]
    )
