"""Streaming jobs over files that arrive one micro-batch at a time."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import time

import pytest
from topic_rows import records
from pyspark.sql import functions as F

from eventide.operators import sessions, windows
from eventide.operators.behaviour import attribute_clicks
from eventide.operators.feed import decode_feed
from eventide.operators.ingest import parse_events
from eventide.plans.common import events, raw_records
from eventide.plans.events import ingest_events, read_validated, validate_events
from eventide.sources.keyed_table import KeyedTable
from eventide.sources.topic import read_topic, read_topic_stream
from eventide.streaming import app, jobs
from eventide.streaming.carried import read_decided, start_click_attribution, start_paired_sessions

ONCE = {"availableNow": True}
UTC = dt.timezone.utc


def at(h, m, s=0):
    return dt.datetime(2024, 3, 4, h, m, s, tzinfo=UTC)


def payload(t, user, url, kind):
    return json.dumps({"event_time": t.strftime("%Y-%m-%dT%H:%M:%S.%fZ"), "user_id": user, "page_url": url, "event_type": kind})


def write_batches(spark, folder, batches):
    """One Parquet file per batch, modification times in batch order."""
    base = time.time() - 100
    for i, batch in enumerate(batches):
        before = set(glob.glob(f"{folder}/part-*"))
        arrivals = [at(23, 0, i)] * len(batch)
        records(spark, [payload(*e) for e in batch], arrivals).coalesce(1).write.mode("append").parquet(folder)
        for f in set(glob.glob(f"{folder}/part-*")) - before:
            os.utime(f, (base + i, base + i))


def stream_events(spark, folder, glob_filter=None):
    return parse_events(read_topic_stream(spark, folder, max_files_per_trigger=1, glob=glob_filter))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_page_views_drop_only_late_rows(spark, scratch):
    batches = [
        [(at(12, 10, 30), "u", "a", "page_view")],
        [(at(12, 5), "u", "b", "page_view")],
        [(at(12, 5), "u", "c", "page_view"), (at(12, 8, 10), "u", "d", "page_view"), (at(12, 7, 59), "u", "e", "page_view")],
    ]
    write_batches(spark, f"{scratch}/in", batches)
    table = KeyedTable(spark, f"{scratch}/t", jobs.PAGE_VIEW_KEYS).create_empty(jobs.PAGE_VIEW_SCHEMA)
    run(jobs.start_page_view_counts(stream_events(spark, f"{scratch}/in"), table, f"{scratch}/cp", trigger=ONCE))
    got = {r.page_url: r.view_count for r in table.read().collect()}
    # a and d are on time; b, c and e fall in windows ending before 12:08:30
    assert got == {"a": 1, "d": 1}


def test_single_batch_stream_equals_batch_query(spark, sf001, scratch):
    table = KeyedTable(spark, f"{scratch}/t", jobs.PAGE_VIEW_KEYS).create_empty(jobs.PAGE_VIEW_SCHEMA)
    stream = parse_events(read_topic_stream(spark, sf001, glob="activity_messages.parquet"))
    run(jobs.start_page_view_counts(stream, table, f"{scratch}/cp", trigger=ONCE, diverted_path=f"{scratch}/div"))
    got = table.read().select(F.col("window_start").cast("timestamp"), F.col("window_end").cast("timestamp"), "page_url", "view_count")
    expected = windows.page_view_counts(events(spark, sf001)).where(F.col("page_url").isNotNull())
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    null_url_windows = windows.page_view_counts(events(spark, sf001)).where(F.col("page_url").isNull()).count()
    diverted = spark.read.parquet(f"{scratch}/div").count() if os.path.exists(f"{scratch}/div") else 0
    assert diverted == null_url_windows


def test_session_emitted_once_closed(spark, scratch):
    batches = [
        [(at(12, 0), "x", "/", "session_start"), (at(12, 5), "x", "/", "session_end")],
        [(at(12, 34, 59), "y", "/", "session_start")],
        [(at(12, 35), "z", "/", "session_start")],
    ]
    write_batches(spark, f"{scratch}/in", batches)
    names = sorted(os.path.basename(f) for f in glob.glob(f"{scratch}/in/part-*"))
    names.sort(key=lambda n: os.path.getmtime(f"{scratch}/in/{n}"))
    table = KeyedTable(spark, f"{scratch}/t", (jobs.SESSION_KEY,)).create_empty(jobs.SESSION_SCHEMA)
    first_two = "{" + ",".join(names[:2]) + "}"
    run(jobs.start_user_sessions(stream_events(spark, f"{scratch}/in", first_two), table, f"{scratch}/cp", trigger=ONCE))
    assert table.read().count() == 0
    run(jobs.start_user_sessions(stream_events(spark, f"{scratch}/in"), table, f"{scratch}/cp", trigger=ONCE))
    assert [(r.user_id, r.session_duration_seconds) for r in table.read().collect()] == [("x", 300)]


def test_paired_stream_matches_batch(spark, scratch):
    S, E = "session_start", "session_end"
    evs = [
        (at(12, 0), "a", "/", S), (at(12, 5), "a", "/", E),
        (at(12, 0), "b", "/", S), (at(12, 10), "b", "/", S),
        (at(12, 0), "c", "/", S), (at(12, 16), "c", "/", E),
        (at(12, 0), "d", "/", S), (at(12, 0), "d", "/", E),
    ]
    closer = [(at(14, 0), "late-closer", "/", E)]
    noon = [e for e in evs if e[0] == at(12, 0)]
    later = [e for e in evs if e[0] != at(12, 0)]
    write_batches(spark, f"{scratch}/in", [noon, later[::-1], closer])
    run(start_paired_sessions(stream_events(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", trigger=ONCE))
    got = read_decided(spark, f"{scratch}/out")
    batch_df = spark.createDataFrame(
        [(t.replace(tzinfo=None), u, p, k) for t, u, p, k in evs + closer],
        "event_time timestamp, user_id string, page_url string, event_type string",
    )
    expected = sessions.paired_sessions(batch_df)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_feed_stream_round_trip(spark, sf001, scratch):
    stream = parse_events(read_topic_stream(spark, sf001, glob="activity_messages.parquet"))
    run(jobs.start_feed(stream, f"{scratch}/cp", path=f"{scratch}/feed", trigger=ONCE))
    feed = spark.read.parquet(f"{scratch}/feed")
    decoded = decode_feed(feed.select(F.col("value").cast("binary").alias("value")))
    fields = ["event_time", "user_id", "page_url", "event_type", "processing_time"]
    assert decoded.exceptAll(feed.select(*fields)).count() == 0
    assert feed.select("processing_time").distinct().count() == 1
    original = events(spark, sf001).select(*fields[:4])
    assert feed.select(*fields[:4]).exceptAll(original).count() == 0
    assert raw_records(spark, sf001).count() == feed.count()
    replayed = decode_feed(read_topic(spark, f"{scratch}/feed"))
    assert replayed.exceptAll(feed.select(*fields)).count() == 0
    assert feed.where(F.col("key").isNotNull() | (F.col("topic") != "enriched_activity")).count() == 0


def test_app_fails_as_a_whole(spark, sf001, scratch):
    good = (
        parse_events(read_topic_stream(spark, sf001, glob="activity_messages.parquet"))
        .writeStream.format("memory").queryName("good_stream").option("checkpointLocation", f"{scratch}/g").start()
    )

    def broken(batch, batch_id):
        raise RuntimeError("sink down")

    bad = (
        read_topic_stream(spark, sf001, glob="activity_messages.parquet")
        .writeStream.foreachBatch(broken).option("checkpointLocation", f"{scratch}/b").start()
    )
    with pytest.raises(Exception, match="sink down"):
        app.await_all([good, bad])
    assert not good.isActive and not bad.isActive


def test_command_line_app(spark, sf001, scratch):
    from eventide.streaming.__main__ import main

    main(["--root", f"{scratch}/app", "--topic-path", sf001, "--topic-glob", "activity_messages.parquet",
          "--available-now"])
    lake_rows = spark.read.parquet(f"{scratch}/app/output/lake").count()
    assert lake_rows == raw_records(spark, sf001).count()
    tables = app.keyed_tables(spark, app.AppPaths(f"{scratch}/app"))
    views = tables["page_view_counts"].read()
    expected = windows.page_view_counts(events(spark, sf001)).where(F.col("page_url").isNotNull())
    assert views.count() == expected.count()


def test_exact_active_users_stream_single_batch_equals_batch(spark, sf001, scratch):
    table = KeyedTable(spark, f"{scratch}/t", jobs.WINDOW_KEYS).create_empty(jobs.ACTIVE_USER_SCHEMA)
    stream = parse_events(read_topic_stream(spark, sf001, glob="activity_messages.parquet"))
    run(jobs.start_active_users(stream, table, f"{scratch}/cp", exact=True, trigger=ONCE))
    got = table.read().select(
        F.col("window_start").cast("timestamp"), F.col("window_end").cast("timestamp"), "active_user_count"
    )
    expected = windows.active_users_exact(events(spark, sf001))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_exact_active_users_stream_counts_a_user_once_over_batches(spark, scratch):
    first = [(at(12, 0), "a", "/", "page_view"), (at(12, 0), None, "/", "page_view")]
    second = [(at(12, 0, 30), "a", "/", "page_view"), (at(12, 0, 40), "b", "/", "page_view"), (at(12, 4), "c", "/", "page_view")]
    write_batches(spark, f"{scratch}/in", [first, second])
    table = KeyedTable(spark, f"{scratch}/t", jobs.WINDOW_KEYS).create_empty(jobs.ACTIVE_USER_SCHEMA)
    before = spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple")
    run(jobs.start_active_users(stream_events(spark, f"{scratch}/in"), table, f"{scratch}/cp", exact=True, trigger=ONCE))
    assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple") == before
    got = {r.window_start.strftime("%H:%M"): r.active_user_count for r in table.read().collect()}
    assert got == {"11:56": 2, "11:57": 2, "11:58": 2, "11:59": 2, "12:00": 3, "12:01": 1, "12:02": 1, "12:03": 1, "12:04": 1}


def test_validated_stream_keeps_clean_events_and_quarantine_apart(spark, odd, scratch):
    raw_records(spark, odd).write.parquet(f"{scratch}/in")
    for start in ("first", "second"):
        stream = read_topic_stream(spark, f"{scratch}/in")
        run(jobs.start_validated(stream, f"{scratch}/out", f"{scratch}/{start}", trigger=ONCE))
    clean, quarantine = read_validated(spark, f"{scratch}/out")
    rejected = validate_events(spark, odd)
    # The second start has a new checkpoint, so it adds every record again.
    assert quarantine.exceptAll(rejected.unionAll(rejected)).count() == 0
    assert quarantine.count() == 2 * rejected.count() > 0
    assert clean.columns == ingest_events(spark, odd).columns
    assert clean.count() + quarantine.count() == 2 * raw_records(spark, odd).count()


def test_a_busy_user_of_a_paired_stream(spark, scratch):
    """One user sends most markers; late ones inside the delay still count."""
    times = [at(12, 0) + dt.timedelta(seconds=40 * i) for i in range(240)]
    marks = [(t, "busy" if i % 4 else f"u{i % 5}", "/", "session_start" if i % 3 else "session_end") for i, t in enumerate(times)]
    batches = [marks[0:20:2], marks[1:20:2], *(marks[i : i + 55] for i in range(20, 240, 55))]
    sent = [mark for batch in batches for mark in batch]
    write_batches(spark, f"{scratch}/in", batches)
    run(start_paired_sessions(stream_events(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp", trigger=ONCE))
    batch = sessions.paired_sessions(events_frame(spark, sent))
    got, wanted = read_decided(spark, f"{scratch}/out"), batch.where(F.col("start_time") < F.lit(max(times).replace(tzinfo=None)) - F.expr("INTERVAL 30 MINUTES"))
    assert got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0


def events_frame(spark, rows):
    return spark.createDataFrame(
        [(t.replace(tzinfo=None), u, p, k) for t, u, p, k in rows],
        "event_time timestamp, user_id string, page_url string, event_type string",
    )


def test_clicks_on_a_stream_equal_the_batch(spark, scratch):
    kinds = ["page_view", "click", "click", "page_view", "scroll"]
    rows = [(at(12, 0) + dt.timedelta(seconds=37 * i), f"u{i % 3}", f"/{i}", kinds[i % 5]) for i in range(300)]
    batches = [rows[i * 60 : i * 60 + 60][::-1] for i in range(5)]
    write_batches(spark, f"{scratch}/in", batches)
    carry = ("partition", "offset")
    stream = parse_events(read_topic_stream(spark, f"{scratch}/in", max_files_per_trigger=1), carry=carry)
    run(start_click_attribution(stream, f"{scratch}/out", f"{scratch}/cp", trigger=ONCE))
    got = read_decided(spark, f"{scratch}/out")
    batch = attribute_clicks(parse_events(read_topic(spark, f"{scratch}/in"), carry=carry))
    wanted = batch.where(F.col("click_time") <= F.lit(rows[-2][0].replace(tzinfo=None)) - F.expr("INTERVAL 15 MINUTES"))
    assert got.count() > 50 and got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0
