"""Batch jobs over the keyed result tables: merges, exports, audits, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import quality, reports, sessions, upsert, windows
from eventide.plans.common import events, stored_page_views, stored_sessions
from eventide.plans.lake import (
    ACTIVE_USER_KEYS,
    PAGE_VIEW_KEYS,
    SESSION_KEY,
    _as_stored,
    page_view_batch,
    session_batch,
)
from eventide.session import scratch_path
from eventide.sources.keyed_table import KeyedTable

CSV_COLUMNS = ("window_start", "window_end", "page_url", "view_count")


def upsert_page_view_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge fresh page-view counts into the stored page-view table.

    Rows with a null URL are written to a folder beside the table (its path
    plus ``-diverted``); batch counts replace stored ones per key; keys only in
    the table keep their row. Returns the merged table.
    """
    table = KeyedTable(spark, out or scratch_path(spark, "page_view_counts"), PAGE_VIEW_KEYS)
    counts = windows.page_view_counts(events(spark, tables)).persist()
    upsert.divert_null_keys(counts, PAGE_VIEW_KEYS)[1].write.parquet(f"{table.path}-diverted")
    table.create(upsert.merge_replace(stored_page_views(spark, tables), page_view_batch(counts), PAGE_VIEW_KEYS))
    counts.unpersist()
    return table.read()


def upsert_latest_sessions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge each user's latest new session into the stored session table.

    A stored session is replaced only by a later one, so an old batch can
    never undo a newer result.
    """
    table = KeyedTable(spark, out or scratch_path(spark, "user_sessions"), (SESSION_KEY,))
    latest = session_batch(sessions.latest_per_user(sessions.marker_sessions(events(spark, tables))))
    table.create(upsert.merge_if_newer(stored_sessions(spark, tables), latest, SESSION_KEY, "session_start_time"))
    return table.read()


def upsert_active_users(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Merge active-user estimates into an empty keyed table, twice.

    The second merge must leave the table as the first one left it, since
    estimates replace stored values rather than add to them.
    """
    table = KeyedTable(spark, out or scratch_path(spark, "active_users"), ACTIVE_USER_KEYS)
    table.create_empty("window_start timestamp_ntz, window_end timestamp_ntz, active_user_count bigint")
    batch = _as_stored(
        windows.active_users_estimate(events(spark, tables)), ("window_start", "window_end", "active_user_count")
    ).persist()

    def merge(t: DataFrame, b: DataFrame) -> DataFrame:
        return upsert.merge_replace(t, b, ACTIVE_USER_KEYS)

    table.merge(batch, merge)
    table.merge(batch, merge)
    batch.unpersist()
    return table.read()


def insert_if_absent_pages(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Keep a key-only table of URLs seen, adding only absent ones."""
    table = KeyedTable(spark, out or scratch_path(spark, "pages"), ("page_url",))
    target = stored_page_views(spark, tables).select("page_url").distinct()
    batch = events(spark, tables).select("page_url")
    table.create(upsert.insert_if_absent(target, batch, ["page_url"]))
    return table.read()


#: Doubled quotes inside quoted fields, and spaces as they are.
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(table: DataFrame, path: str) -> None:
    """Write a table as CSV text with a header line.

    Times are written like SQL text (``yyyy-MM-dd HH:mm:ss`` plus a fraction
    only when it is nonzero); null is an empty field; a field holding a
    comma, quote or line break is quoted with doubled quotes; spaces are kept.
    """
    text = table.select(
        *[
            F.col(c).cast("string").alias(c) if dict(table.dtypes)[c].startswith("timestamp") else F.col(c)
            for c in table.columns
        ]
    )
    text.write.options(header=True, **CSV_FORMAT).csv(path)


def read_csv_lines(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """The records of exported CSV files as text, one row each even if a field holds line breaks."""
    schema = ", ".join(f"{c} string" for c in columns)
    # Any mark for null will do that tells it from a quoted empty field.
    records = spark.read.schema(schema).options(header=True, multiLine=True, nullValue="\x00", **CSV_FORMAT).csv(path)
    return records.select(F.to_csv(F.struct(*columns), CSV_FORMAT).alias("line"))


def export_results_csv(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Export the stored page-view table to CSV; return its data lines."""
    out = out or scratch_path(spark, "export")
    write_csv(stored_page_views(spark, tables).select(*CSV_COLUMNS), out)
    return read_csv_lines(spark, out, CSV_COLUMNS)


def result_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Rule violations in the stored page-view table."""
    return quality.audit_page_views(stored_page_views(spark, tables))


def result_audit_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Rule violations in the stored session table."""
    return quality.audit_sessions(stored_sessions(spark, tables))


def recent_page_views(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` newest stored page-view rows, ranked."""
    order = [F.col("window_start").desc(), F.col("page_url").asc(), F.col("window_end").asc()]
    return reports.top_k(stored_page_views(spark, tables).select(*CSV_COLUMNS), order, k)


def recent_sessions(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` stored sessions with the newest start, ranked; null starts last."""
    order = [F.col("session_start_time").desc_nulls_last(), F.col("user_id").asc()]
    return reports.top_k(stored_sessions(spark, tables).select(*sessions.SESSION_COLUMNS), order, k)


def table_preview(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """Up to ``k`` rows of the stored session table."""
    return reports.preview(stored_sessions(spark, tables), k)


def result_row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows in each stored result table."""
    return reports.row_counts(
        {"stored_page_views": stored_page_views(spark, tables), "stored_sessions": stored_sessions(spark, tables)}
    )


def urls_per_window(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """URL rows in each of the ``k`` newest windows of the page-view table."""
    grouped = reports.rows_per_window(stored_page_views(spark, tables))
    return reports.top_k(grouped, [F.col("window_start").desc(), F.col("window_end").desc()], k, rank=None)


def minute_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Stored page-view rows per minute of the hour of their window start."""
    return reports.minute_histogram(stored_page_views(spark, tables))


def reconcile_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Keys of the stored page-view table that a recount of the raw events contradicts."""
    recount = page_view_batch(windows.page_view_counts(events(spark, tables)))
    return quality.reconcile_counts(stored_page_views(spark, tables), recount, PAGE_VIEW_KEYS, "view_count")
