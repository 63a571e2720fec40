"""Streams that decide rows by later ones, and carry open rows from batch to batch.

Each micro-batch joins the rows left open by the one before, a batch operator
judges them, and those that a later event could still change stay open. Open rows
lie in a table and not in per-user state, so a user who sends a large share of all
events is spread over tasks as in a batch job.

The watermark is the latest event time seen, minus the allowed delay. Events at or
before the watermark of the earlier batches are late and left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.events import PAGE_VIEW
from eventide.operators.behaviour import CLICK, attribute_clicks
from eventide.operators.sessions import markers, paired_sessions
from eventide.streaming.jobs import start_query
from eventide.streaming.sinks import BatchWriter, batch_folder, is_written, stream_id, write_once

#: Takes all rows and the watermark; returns what is decided and the rows that stay open.
Decide = Callable[[DataFrame, Column], tuple[DataFrame, DataFrame]]


def _last_open(spark: SparkSession, path: str, writer: str, batch_id: int) -> DataFrame | None:
    """The rows that the newest batch before ``batch_id`` left open."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/open/writer={writer}")
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    for number in sorted((int(name.partition("=")[2]) for name in names), reverse=True):
        found = batch_folder(f"{path}/open", writer, number)
        if number < batch_id and is_written(spark, found):
            return spark.read.parquet(found)
    return None


def carrying_writer(path: str, decide: Decide, delay: str) -> BatchWriter:
    """A ``foreachBatch`` function that writes what ``decide`` settles to ``path/decided``.

    Rows need an ``event_time``. ``decide`` must leave the latest row open, since
    it carries the watermark. A replayed batch starts from the same open rows and
    is not written twice. Open rows of earlier batches stay in ``path/open``.
    """
    own_id = uuid.uuid4().hex

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, writer = batch.sparkSession, stream_id(batch) or own_id
        carried = _last_open(spark, path, writer, batch_id)
        allowed = F.expr(f"INTERVAL {delay}")
        rows = batch
        if carried is not None:
            passed = carried.agg(F.max("event_time")).first()[0]
            rows = carried.unionByName(batch.filter(F.col("event_time") > F.lit(passed) - allowed) if passed else batch)
        rows = rows.persist()
        try:
            latest = rows.agg(F.max("event_time")).first()[0]
            decided, still_open = decide(rows, F.lit(latest).cast("timestamp") - allowed)
            write_once(decided, batch_folder(f"{path}/decided", writer, batch_id))
            write_once(still_open, batch_folder(f"{path}/open", writer, batch_id))
        finally:
            rows.unpersist()

    return write


def read_decided(spark: SparkSession, path: str) -> DataFrame:
    """All rows that a stream has settled so far."""
    return spark.read.parquet(f"{path}/decided").drop("writer", "batch_id")


def start_paired_sessions(
    events: DataFrame,
    path: str,
    checkpoint: str,
    timeout: str = "15 minutes",
    trigger: dict | None = None,
    name: str | None = "paired_sessions",
) -> StreamingQuery:
    """Write each start marker's outcome once no later marker can change it.

    The rule is that of ``sessions.paired_sessions``, and markers may be late by
    as much as ``timeout``. Markers without a user are left out.
    """
    wait = F.expr(f"INTERVAL {timeout}")

    def decide(rows: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        decided = paired_sessions(rows, timeout).filter(F.col("start_time") < watermark - wait)
        return decided, rows.filter(F.col("event_time") >= watermark - wait)

    known = markers(events).where(F.col("user_id").isNotNull()).select("user_id", "event_time", "event_type")
    writer = known.withWatermark("event_time", timeout).writeStream.foreachBatch(carrying_writer(path, decide, timeout))
    return start_query(writer, checkpoint, trigger, name)


def start_click_attribution(
    events: DataFrame,
    path: str,
    checkpoint: str,
    within: str = "10 minutes",
    delay: str = "15 minutes",
    trigger: dict | None = None,
    name: str | None = "click_attribution",
) -> StreamingQuery:
    """Write each click with the page view that led to it, once no later view can change it.

    The rule is that of ``behaviour.attribute_clicks``. ``events`` carry
    ``partition`` and ``offset``. Clicks and views may be late by ``delay``.
    """
    reach = F.expr(f"INTERVAL {within}")

    def decide(rows: DataFrame, watermark: Column) -> tuple[DataFrame, DataFrame]:
        decided = attribute_clicks(rows, within).filter(F.col("click_time") <= watermark)
        needed_from = F.when(F.col("event_type") == CLICK, watermark).otherwise(watermark - reach)
        return decided, rows.filter(F.col("event_time") > needed_from)

    used = F.col("event_type").isin(CLICK, PAGE_VIEW) & F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    rows = events.where(used).select("partition", "offset", "user_id", "event_time", "event_type", "page_url")
    writer = rows.withWatermark("event_time", delay).writeStream.foreachBatch(carrying_writer(path, decide, delay))
    return start_query(writer, checkpoint, trigger, name)
