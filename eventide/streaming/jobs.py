"""Structured Streaming jobs: one function per output of the activity stream.

Each ``start_*`` function takes a streaming DataFrame of topic records (or
of typed events), a checkpoint folder that must live as long as the output,
and an optional trigger, and returns the started ``StreamingQuery``. The
transforms are the batch operators of ``eventide.operators``; streaming
only adds the watermark, the output mode and the sink.

Delivery guarantees per sink:

- Parquet lake and other file sinks: exactly once (Spark's file sink log).
- Keyed tables: exactly once in effect; the table skips a batch that it
  already holds (see ``eventide.streaming.sinks``).
- Kafka topics: at least once; a replayed batch may publish records twice.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from eventide.functions.events import SESSION_END, SESSION_START, epoch_seconds_between, utc_wall_time
from eventide.operators import quality, sessions, upsert, windows
from eventide.operators.feed import add_processing_time, as_topic_records, encode_feed
from eventide.operators.ingest import EVENT_COLUMNS
from eventide.session import settings_during, stream_settings
from eventide.sources.keyed_table import KeyedTable
from eventide.sources.topic import ENRICHED_TOPIC
from eventide.streaming.sinks import keyed_writer, validated_writer

PAGE_VIEW_KEYS = ("window_start", "window_end", "page_url")
WINDOW_KEYS = ("window_start", "window_end")
SESSION_KEY = "user_id"

PAGE_VIEW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, page_url string, view_count bigint"
ACTIVE_USER_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, active_user_count bigint"
SESSION_SCHEMA = (
    "user_id string, session_start_time timestamp_ntz, session_end_time timestamp_ntz, "
    "session_duration_seconds bigint"
)
FEED_METRICS_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, records bigint, timed_records bigint, "
    "max_delay_seconds double, median_delay_seconds double"
)


def start_query(
    writer, checkpoint: str, trigger: dict | None, name: str | None,
    spark=None, state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query, with the settings for stateful streams if ``spark`` is given.

    ``state_partitions`` sets the state partitions on a first start: Spark
    takes them from ``spark.sql.shuffle.partitions`` and keeps them in the
    checkpoint. A query copies the session's settings when it starts, so
    they are applied only meanwhile and the caller's session stays as it was.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if spark is None:
        return writer.start()
    settings = stream_settings(spark)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(int(state_partitions))
    with settings_during(spark, settings):
        return writer.start()


def _stored_times(df: DataFrame) -> DataFrame:
    """Window and session instants as zone-less UTC wall times."""
    return df.select(
        *[
            utc_wall_time(F.col(c)).alias(c) if t == "timestamp" else F.col(c)
            for c, t in df.dtypes
        ]
    )


# -- stateless outputs -----------------------------------------------------

def start_lake(
    events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = "lake"
) -> StreamingQuery:
    """Append every event, late and malformed ones included, to a Parquet lake
    partitioned by ``event_date``. No watermark, no deduplication."""
    writer = (
        events.select(*EVENT_COLUMNS).writeStream.format("parquet").option("path", path)
        .partitionBy("event_date").outputMode("append")
    )
    return start_query(writer, checkpoint, trigger, name)


def enriched_records(events: DataFrame) -> DataFrame:
    """Events stamped with the micro-batch time and encoded as feed records."""
    stamped = add_processing_time(events.select("event_time", "user_id", "page_url", "event_type"))
    return encode_feed(stamped, keep_fields=True)


def start_feed(
    events: DataFrame,
    checkpoint: str,
    path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str = ENRICHED_TOPIC,
    trigger: dict | None = None,
    name: str | None = "enriched_feed",
) -> StreamingQuery:
    """Publish each event as one unkeyed JSON record on the enriched topic.

    With ``bootstrap_servers`` the records go to Kafka (at least once).
    Otherwise they are captured as Parquet under ``path`` in the topic
    record layout (null ``key``, UTF-8 ``value``, ``topic``, ``timestamp``),
    which the topic readers replay, with the event fields kept beside them
    for inspection.
    """
    records = enriched_records(events)
    if bootstrap_servers:
        writer = (
            as_topic_records(records, topic).select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
        )
    else:
        captured = records.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            F.col("processing_time").alias("timestamp"),
            "event_time", "user_id", "page_url", "event_type", "processing_time",
        )
        writer = captured.writeStream.format("parquet").option("path", path).outputMode("append")
    return start_query(writer, checkpoint, trigger, name)


def start_validated(
    raw: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, name: str | None = "validated"
) -> StreamingQuery:
    """Validate records: clean events go to ``path/clean``, rejected records to ``path/quarantine``.

    Each record is parsed once and lands in exactly one of the two, also when
    a batch is replayed. ``eventide.plans.events.read_validated`` reads both.
    """
    return start_query(raw.writeStream.foreachBatch(validated_writer(path)), checkpoint, trigger, name)


def start_file_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append a stateless or append-mode stream to Parquet files.

    ``state_partitions`` applies when ``df`` holds stateful operators.
    """
    writer = df.writeStream.format("parquet").option("path", path).outputMode("append")
    return start_query(writer, checkpoint, trigger, name, df.sparkSession, state_partitions)


def late_arrivals(events_with_arrival: DataFrame, threshold: str = "2 minutes") -> DataFrame:
    """Stateless late-arrival flagging; needs ``timestamp`` (arrival) carried."""
    return quality.late_arrivals(events_with_arrival, "timestamp", threshold).select(
        "partition", "offset", "event_time", "user_id", "event_type", "arrival", "delay_seconds"
    )


# -- windowed aggregates into keyed tables ----------------------------------

def page_view_updates(events: DataFrame, watermark: str = "2 minutes") -> DataFrame:
    """Running page-view counts per minute and URL; only views move the watermark."""
    views = windows.page_views(events).withWatermark("event_time", watermark)
    return windows.page_view_counts(views, "1 minute")


def start_page_view_counts(
    events: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    watermark: str = "2 minutes",
    trigger: dict | None = None,
    diverted_path: str | None = None,
    name: str | None = "page_view_counts",
    wrap=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the keyed page-view table up to date (update mode, upsert).

    Each micro-batch emits the windows it changed with their running
    totals, which replace the stored counts. Rows with a null URL are
    diverted. ``wrap`` may decorate the batch writer.
    """
    writer_fn = keyed_writer(
        table,
        lambda t, b: upsert.merge_replace(t, b, PAGE_VIEW_KEYS),
        prepare=_stored_times,
        diverted_path=diverted_path,
    )
    if wrap is not None:
        writer_fn = wrap(writer_fn)
    writer = page_view_updates(events, watermark).writeStream.outputMode("update").foreachBatch(writer_fn)
    return start_query(writer, checkpoint, trigger, name, events.sparkSession, state_partitions)


def active_user_updates(
    events: DataFrame, exact: bool = False, watermark: str = "2 minutes", rsd: float = windows.DEFAULT_RSD
) -> DataFrame:
    """Running distinct users per 5-minute window sliding by a minute.

    Every event moves the watermark. The estimate keeps one fixed-size
    sketch per window and emits the windows it changed. The exact form keeps
    one small state row per (window, user), so a busy window is spread over
    all tasks; it emits each pair once, when the user is first seen there.
    """
    timed = windows.timed(events).withWatermark("event_time", watermark)
    window = F.window("event_time", "5 minutes", "1 minute").alias("window")
    if exact:
        pairs = timed.select(window, "user_id").dropDuplicates(["window", "user_id"])
        return pairs.select(*windows.flatten_window(), "user_id")
    agg = F.approx_count_distinct("user_id", rsd).cast("bigint")
    return timed.groupBy(window).agg(agg.alias("active_user_count")).select(*windows.flatten_window(), "active_user_count")


def _new_users(pairs: DataFrame) -> DataFrame:
    """Users first seen in this batch, per window."""
    return _stored_times(pairs.groupBy(*WINDOW_KEYS).agg(F.count("user_id").alias("active_user_count")))


def start_active_users(
    events: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    exact: bool = False,
    watermark: str = "2 minutes",
    trigger: dict | None = None,
    name: str | None = "active_users",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the keyed active-user table up to date (update mode, upsert).

    Estimates replace stored ones. The exact count adds each batch's new
    users to the stored count, which is safe because the table skips a batch
    that it already holds; it therefore needs a table and a checkpoint that
    were started together.
    """
    if exact and not isinstance(table, KeyedTable):
        raise ValueError("exact counts add up batch by batch, which a database table's own merge rule can't do")
    if exact:
        writer_fn = keyed_writer(table, lambda t, b: upsert.merge_add(t, b, WINDOW_KEYS), prepare=_new_users)
    else:
        writer_fn = keyed_writer(table, lambda t, b: upsert.merge_replace(t, b, WINDOW_KEYS), prepare=_stored_times)
    writer = active_user_updates(events, exact, watermark).writeStream.outputMode("update").foreachBatch(writer_fn)
    return start_query(writer, checkpoint, trigger, name, events.sparkSession, state_partitions)


# -- sessions ---------------------------------------------------------------

def closed_marker_sessions(events: DataFrame, gap: str = "15 minutes", watermark: str = "15 minutes") -> DataFrame:
    """Complete marker sessions, emitted once closed (append mode).

    Only markers move the watermark. A session closes once the watermark
    passes its last marker plus ``gap``.
    """
    m = sessions.markers(events).withWatermark("event_time", watermark)
    first_start = F.min(F.when(F.col("event_type") == F.lit(SESSION_START), F.col("event_time")))
    last_end = F.max(F.when(F.col("event_type") == F.lit(SESSION_END), F.col("event_time")))
    runs = (
        m.groupBy(F.session_window("event_time", gap), F.col("user_id"))
        .agg(first_start.alias("session_start_time"), last_end.alias("session_end_time"))
        .where(F.col("session_start_time").isNotNull() & F.col("session_end_time").isNotNull())
    )
    return runs.select(
        "user_id",
        "session_start_time",
        "session_end_time",
        epoch_seconds_between(F.col("session_start_time"), F.col("session_end_time")).alias(
            "session_duration_seconds"
        ),
    )


def start_user_sessions(
    events: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    gap: str = "15 minutes",
    watermark: str = "15 minutes",
    trigger: dict | None = None,
    name: str | None = "user_sessions",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the latest closed session per user in the keyed session table.

    A batch may close several sessions of one user; the latest is kept,
    and it replaces the stored one only if it is newer.
    """

    def prepare(batch: DataFrame) -> DataFrame:
        return _stored_times(sessions.latest_per_user(batch))

    writer_fn = keyed_writer(
        table,
        lambda t, b: upsert.merge_if_newer(t, b, SESSION_KEY, "session_start_time"),
        prepare=prepare,
    )
    writer = closed_marker_sessions(events, gap, watermark).writeStream.outputMode("append").foreachBatch(writer_fn)
    return start_query(writer, checkpoint, trigger, name, events.sparkSession, state_partitions)


def closed_activity_sessions(events: DataFrame, gap: str = "15 minutes", watermark: str = "15 minutes") -> DataFrame:
    """Inactivity sessions of any event type, emitted once closed."""
    timed = (
        events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .withWatermark("event_time", watermark)
    )
    runs = timed.groupBy(F.session_window("event_time", gap), F.col("user_id")).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return runs.select(
        "user_id",
        "first_time",
        "last_time",
        "event_count",
        epoch_seconds_between(F.col("first_time"), F.col("last_time")).alias("duration_seconds"),
    )


# -- feed metrics -------------------------------------------------------------

def feed_metric_updates(decoded: DataFrame, watermark: str = "2 minutes") -> DataFrame:
    """Running per-minute throughput and delay of the feed, by processing time."""
    return quality.feed_metrics(
        decoded.where(F.col("processing_time").isNotNull()).withWatermark("processing_time", watermark)
    )


def start_feed_metrics(
    decoded: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    watermark: str = "2 minutes",
    trigger: dict | None = None,
    name: str | None = "feed_metrics",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep per-minute feed metrics in a keyed table (update mode, upsert)."""
    writer_fn = keyed_writer(table, lambda t, b: upsert.merge_replace(t, b, WINDOW_KEYS), prepare=_stored_times)
    writer = feed_metric_updates(decoded, watermark).writeStream.outputMode("update").foreachBatch(writer_fn)
    return start_query(writer, checkpoint, trigger, name, decoded.sparkSession, state_partitions)


# -- progress -------------------------------------------------------------------

class DropCounts(StreamingQueryListener):
    """Collects, for every batch, how many rows came too late.

    A query itself remembers only its last reports, so register this with
    ``spark.streams.addListener`` before the stream starts.
    """

    def __init__(self) -> None:
        self._rows: list[tuple[str, int, int, int]] = []
        self._ended: dict[str, threading.Event] = defaultdict(threading.Event)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
        self._rows.append((p.name or "", p.batchId, p.numInputRows, dropped))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended[str(event.runId)].set()

    def rows(self, *ended: StreamingQuery) -> list[tuple[str, int, int, int]]:
        """Query name, batch id, input rows and dropped rows, once all reports of the ended queries are in."""
        for query in ended:
            if not self._ended[str(query.runId)].wait(60):
                raise TimeoutError(f"no final report of stream {query.name}")
        return list(self._rows)
