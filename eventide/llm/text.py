"""Text expressions and tables that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import scratch_path

#: The characters that separate words: ASCII white space.
WHITE_SPACE = "\t\n\x0b\x0c\r "


def whole_text(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column | str) -> Column:
    """The runs of characters other than ASCII white space, as an array."""
    trimmed = F.btrim(whole_text(text), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\t-\\r ]+"))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then read one fixed result, whatever executors are lost
    and however often they read it.
    """
    spark: SparkSession = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


#: Keys with more than this part of all rows are looked up in every task; there can be no more than 1000 of them.
OFTEN = 0.001


def looked_up(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with a ``table`` that has each key once, however many rows share a key.

    Both are read more than once, so they should be stored or cheap. Rows
    without a key should be left out, since nothing spreads them.
    """
    least = rows.count() * OFTEN
    often = rows.groupBy(key).count().filter(F.col("count") > least).select(key)
    known = stored(table.join(F.broadcast(often), key, "left_semi"), "frequent-keys")
    rare = rows.join(F.broadcast(known.select(key)), key, "left_anti")
    return rows.join(F.broadcast(known), key).unionByName(rare.join(table, key, "left"))
