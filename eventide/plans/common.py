"""Shared inputs of the batch jobs: each reads a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators.feed import decode_feed
from eventide.operators.ingest import parse_events
from eventide.session import use_utc
from eventide.sources.lake import read_lake
from eventide.sources.tables import (
    ENRICHED_MESSAGES,
    LAKE,
    RAW_MESSAGES,
    STORED_PAGE_VIEWS,
    STORED_SESSIONS,
    read_table,
    table_path,
)
from eventide.sources.topic import read_topic


def raw_records(spark: SparkSession, tables: str) -> DataFrame:
    """Records of the raw activity topic."""
    use_utc(spark)
    return read_topic(spark, table_path(tables, RAW_MESSAGES))


def events(spark: SparkSession, tables: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed events of the raw activity topic, one per record."""
    return parse_events(raw_records(spark, tables), carry=carry)


def enriched(spark: SparkSession, tables: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decoded records of the enriched topic."""
    use_utc(spark)
    return decode_feed(read_topic(spark, table_path(tables, ENRICHED_MESSAGES)), carry=carry)


def lake(spark: SparkSession, tables: str) -> DataFrame:
    """The archived event lake."""
    use_utc(spark)
    return read_lake(spark, table_path(tables, LAKE))


def stored_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """The stored keyed page-view table (zone-less UTC window bounds)."""
    use_utc(spark)
    return read_table(spark, tables, STORED_PAGE_VIEWS)


def stored_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """The stored keyed session table, one row per user."""
    use_utc(spark)
    return read_table(spark, tables, STORED_SESSIONS)
