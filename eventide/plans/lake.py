"""Batch jobs over the event lake: archiving, range reads and backfills."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.events import utc_wall_time
from eventide.operators import sessions, upsert, windows
from eventide.operators.ingest import EVENT_COLUMNS
from eventide.plans.common import events, lake, stored_page_views, stored_sessions
from eventide.session import scratch_path
from eventide.sources.keyed_table import KeyedTable
from eventide.sources.lake import LAKE_COLUMNS, in_date_range, read_lake
from eventide.sources.tables import stored

RANGE_FIRST = "2024-02-27"
RANGE_LAST = "2024-03-01"

# Users who asked to be erased: an automated client, two spellings of its name, and a visitor.
ERASED_USERS = ("user_7", "USER_7", " user_7 ", "user_10003")

PAGE_VIEW_KEYS = ("window_start", "window_end", "page_url")
ACTIVE_USER_KEYS = ("window_start", "window_end")
SESSION_KEY = "user_id"


def write_lake(events_df: DataFrame, path: str, files_per_date: int | None = None) -> None:
    """Append typed events to a lake partitioned by ``event_date``.

    Rows without a date go to Spark's default partition and read back with
    a null ``event_date``. By default each task writes one file per date it
    holds, with no shuffle. A large archiving run sets ``files_per_date``:
    rows are then shuffled on (date, hash bucket), so each date gets about
    that many files however many tasks read the input, and a date holding
    most of the rows is still spread over ``files_per_date`` tasks.
    """
    rows = events_df.select(*EVENT_COLUMNS)
    if files_per_date:
        bucket = F.pmod(F.xxhash64(*EVENT_COLUMNS[:4]), F.lit(int(files_per_date)))
        rows = rows.repartition(F.col("event_date"), bucket)
    rows.write.mode("append").partitionBy("event_date").parquet(path)


def read_lake_range(
    spark: SparkSession, tables: str, first: str | dt.date = RANGE_FIRST, last: str | dt.date = RANGE_LAST
) -> DataFrame:
    """Archived events with an event date in ``[first, last]``."""
    return in_date_range(lake(spark, tables), first, last).select(*LAKE_COLUMNS)


def lake_inventory(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Archive the raw topic into a lake, then count rows and files per date.

    The file of each row comes from Parquet's hidden ``_metadata`` column, so
    the count needs no file listing on the driver.
    """
    path = path or scratch_path(spark, "lake")
    write_lake(events(spark, tables), path)
    return inventory(read_lake(spark, path))


def inventory(lake_df: DataFrame) -> DataFrame:
    """Rows and distinct data files per ``event_date`` (null date included)."""
    return lake_df.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col("_metadata.file_path")).alias("file_count"),
    )


def _contents(lake_df: DataFrame) -> DataFrame:
    """Rows, files, bytes and an order-free checksum of the rows, per ``event_date``."""
    per_file = lake_df.groupBy("event_date", F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_metadata.file_size").alias("bytes"),
        F.sum(F.xxhash64(*EVENT_COLUMNS).cast("decimal(38,0)")).alias("checksum"),
    )
    return per_file.groupBy("event_date").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").alias("bytes"),
        F.sum("checksum").alias("checksum"),
    )


def compact(spark: SparkSession, path: str, target: str, small: int = 128 << 20, file_bytes: int = 64 << 20) -> DataFrame:
    """Rewrite a lake's many small files as few large ones in the new folder ``target``.

    A date of up to ``small`` bytes gets one file; a larger one gets at most one
    per started ``file_bytes`` and never more than it had. A date whose files are
    large already keeps their number, so compacting again changes nothing even
    though rewritten files come out smaller. Each output file is
    one task's work, so no date is held by a single task because it is large.
    The old lake stays as it is. An error is raised if the rows of any date
    differ afterwards; only after success should readers move to ``target``.
    Returns ``event_date, row_count, files_before, files_after``.
    """
    source = read_lake(spark, path)
    # One row per calendar date, whatever the lake holds, so one task can number the files.
    is_done = (F.col("bytes") > small / 4) & (F.col("bytes") / F.col("files") >= file_bytes / 4) & (F.col("files") <= F.ceil(4 * F.col("bytes") / file_bytes))
    wanted = F.when(is_done, F.col("files")).when(F.col("bytes") <= small, F.lit(1)).otherwise(
        F.least("files", F.greatest(F.lit(1), F.floor(F.col("bytes") / file_bytes)))
    )
    before = _contents(source).withColumn("wanted", wanted.cast("int")).persist()
    total = before.agg(F.sum("wanted")).first()[0] or 1
    upto = F.sum("wanted").over(Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0))
    files = before.select(F.col("event_date").alias("date"), "wanted", (upto - F.col("wanted")).alias("first"))
    place = F.pmod(F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.col("wanted"))
    rows = source.select(*EVENT_COLUMNS, F.col("_metadata").alias("_metadata"))
    (
        rows.join(F.broadcast(files), F.col("event_date").eqNullSafe(F.col("date")))
        .repartitionById(int(total), (F.col("first") + place).cast("int"))
        .select(*EVENT_COLUMNS)
        .write.partitionBy("event_date")
        .parquet(target)
    )
    after = _contents(read_lake(spark, target)).persist()
    same = ["event_date", "row_count", "checksum"]
    if not (before.select(*same).exceptAll(after.select(*same)).isEmpty() and before.count() == after.count()):
        raise RuntimeError(f"rows were lost or doubled while compacting {path}; {target} must not be used")
    old = before.select(F.col("event_date").alias("date"), F.col("files").alias("files_before"))
    return after.join(old, F.col("event_date").eqNullSafe(F.col("date"))).select(
        "event_date", "row_count", "files_before", F.col("files").alias("files_after")
    )


def without_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of everyone but the given users; rows without a user stay.

    ``users`` has one column ``user_id`` and may be of any size. Ids compare exactly.
    """
    return rows.join(users.select("user_id"), "user_id", "left_anti").select(*rows.columns)


def erase_users(spark: SparkSession, tables: str, user_ids: Sequence[str] = ERASED_USERS, out: str | None = None) -> DataFrame:
    """Copies of the lake and the session table that hold no row of the given users.

    Both are written to ``out`` without the erased rows, so no data file there
    holds one. The tables that were read stay as they are: their owner deletes
    them once the copies are in use. Returns the rows erased and kept per table and
    event date (null for sessions).
    """
    out = out or scratch_path(spark, "erased")
    # A stored table has a known size, so a short list is broadcast and the lake stays where it is.
    users = stored(spark.createDataFrame([(user,) for user in set(user_ids)], "user_id string"), "erased_ids")
    archive, stored_sess = lake(spark, tables).select(*EVENT_COLUMNS), stored_sessions(spark, tables)
    write_lake(without_users(archive, users), f"{out}/activity_lake")
    without_users(stored_sess, users).write.parquet(f"{out}/stored_sessions")
    no_date = F.lit(None).cast("date").alias("event_date")

    def counted(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
        both = before.select("event_date", F.lit(0).alias("kept")).unionByName(after.select("event_date", F.lit(1).alias("kept")))
        return both.groupBy("event_date").agg(F.count_if(F.col("kept") == 0).alias("rows"), F.count_if(F.col("kept") == 1).alias("kept_rows")).select(
            F.lit(name).alias("table_name"), "event_date", (F.col("rows") - F.col("kept_rows")).alias("erased_rows"), "kept_rows"
        )

    kept_lake = spark.read.schema(archive.schema).parquet(f"{out}/activity_lake")
    kept_sessions = spark.read.schema(stored_sess.schema).parquet(f"{out}/stored_sessions")
    return counted("activity_lake", archive, kept_lake).unionByName(
        counted("stored_sessions", stored_sess.select(no_date), kept_sessions.select(no_date))
    )


def page_views_from_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Page views per URL per minute recomputed from the lake."""
    return windows.page_view_counts(lake(spark, tables), "1 minute")


def active_users_from_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Exact distinct users per sliding 5-minute window from the lake."""
    return windows.active_users_exact(lake(spark, tables), "5 minutes", "1 minute")


def sessions_from_lake(spark: SparkSession, tables: str) -> DataFrame:
    """Complete 15-minute-gap marker sessions from the lake."""
    return sessions.marker_sessions(lake(spark, tables), "15 minutes")


def _as_stored(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Instants as zone-less UTC wall times, as keyed tables store them."""
    types = dict(df.dtypes)
    return df.select(*[utc_wall_time(F.col(c)).alias(c) if types[c] == "timestamp" else F.col(c) for c in cols])


def page_view_batch(counts: DataFrame) -> DataFrame:
    """Page-view counts ready to merge: full keys only, zone-less UTC bounds."""
    ok, _ = upsert.divert_null_keys(counts, PAGE_VIEW_KEYS)
    return _as_stored(ok, ("window_start", "window_end", "page_url", "view_count"))


def session_batch(latest: DataFrame) -> DataFrame:
    """Latest sessions ready to merge, with zone-less UTC times."""
    return _as_stored(latest, ("user_id", "session_start_time", "session_end_time", "session_duration_seconds"))


def backfill_results_from_lake(
    spark: SparkSession,
    tables: str,
    first: str | dt.date | None = None,
    last: str | dt.date | None = None,
    out: str | None = None,
) -> DataFrame:
    """Recompute page views, active users and sessions from a lake date range
    and merge them into the keyed tables.

    The stored page-view and session tables seed the keyed tables; the
    active-user table starts empty. Page views replace stored counts per
    key, sessions replace a user's row only when newer. Counts without a URL are
    written beside the page-view table, to its path plus ``-diverted``. Returns
    one row per keyed table with its rows before and after the merge.
    """
    out = out or scratch_path(spark, "backfill")
    src = lake(spark, tables)
    if first is not None:
        src = src.where(F.col("event_date") >= F.lit(str(first)).cast("date"))
    if last is not None:
        src = src.where(F.col("event_date") <= F.lit(str(last)).cast("date"))
    src = src.select(*EVENT_COLUMNS)

    stored_views, stored_sess = stored_page_views(spark, tables), stored_sessions(spark, tables)
    recount = windows.page_view_counts(src).persist()
    views = KeyedTable(spark, f"{out}/page_view_counts", PAGE_VIEW_KEYS)
    upsert.divert_null_keys(recount, PAGE_VIEW_KEYS)[1].write.parquet(f"{views.path}-diverted")
    views.create(upsert.merge_replace(stored_views, page_view_batch(recount), PAGE_VIEW_KEYS))
    recount.unpersist()
    users = KeyedTable(spark, f"{out}/active_users", ACTIVE_USER_KEYS).create(
        _as_stored(windows.active_users_exact(src), ("window_start", "window_end", "active_user_count"))
    )
    latest = session_batch(sessions.latest_per_user(sessions.marker_sessions(src)))
    sess = KeyedTable(spark, f"{out}/user_sessions", (SESSION_KEY,)).create(
        upsert.merge_if_newer(stored_sess, latest, SESSION_KEY, "session_start_time")
    )

    def counts(name: str, before: DataFrame | None, table: KeyedTable) -> DataFrame:
        after = table.read().select(F.lit(0).alias("b"), F.lit(1).alias("a"))
        tagged = after if before is None else before.select(F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(after)
        return tagged.agg(
            F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("rows_before"),
            F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("rows_after"),
        ).select(F.lit(name).alias("table_name"), "rows_before", "rows_after")

    return (
        counts("page_view_counts", stored_views, views)
        .unionByName(counts("active_users", None, users))
        .unionByName(counts("user_sessions", stored_sess, sess))
    )

