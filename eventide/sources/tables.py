"""Locating and reading the tables a job works on.

A *table folder* holds one Parquet dataset per table, named
``<table>.parquet`` (a file or a folder of files). Jobs take the folder as
an argument and never assume where it lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.session import scratch_path

RAW_MESSAGES = "activity_messages"
ENRICHED_MESSAGES = "enriched_activity"
LAKE = "activity_lake"
STORED_PAGE_VIEWS = "stored_page_views"
STORED_SESSIONS = "stored_sessions"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a table folder."""
    return spark.read.parquet(table_path(folder, name))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then read one fixed result, whatever executors are lost
    and however often they read it.
    """
    spark: SparkSession = frame.sparkSession
    path = scratch_path(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
