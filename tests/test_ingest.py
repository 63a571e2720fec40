"""Ingestion and validation of raw payloads, including broken ones."""

from __future__ import annotations

import datetime as dt
import json

from topic_rows import records

from eventide.operators.ingest import REJECT_REASONS, classify_records, deduplicate, parse_events, validate

UTC = dt.timezone.utc


def _event(spark, payload):
    return parse_events(records(spark, [payload])).first()


def test_time_forms(spark):
    cases = {
        "2024-01-01T00:00:00Z": dt.datetime(2024, 1, 1),
        "2024-01-01T00:00:00.123Z": dt.datetime(2024, 1, 1, 0, 0, 0, 123000),
        "2024-01-01T00:00:00.123456Z": dt.datetime(2024, 1, 1, 0, 0, 0, 123456),
        "2024-01-01T05:30:00+05:30": dt.datetime(2024, 1, 1),
        "2023-12-31T16:00:00-08:00": dt.datetime(2024, 1, 1),
        "2024-01-01T00:00:00": None,
        "2024": None,
        "junk": None,
        "2024-01-01T00:00:00.1234567Z": None,
        "2024-02-30T00:00:00Z": None,
    }
    rows = parse_events(records(spark, [json.dumps({"event_time": t}) for t in cases])).collect()
    got = [r.event_time for r in rows]
    assert got == list(cases.values())
    assert [r.event_date for r in rows][:5] == [dt.date(2024, 1, 1)] * 5


def test_epoch_number_and_null_time(spark):
    for payload in ['{"event_time": 1709910574965}', '{"event_time": null}', '{"user_id": "u"}']:
        assert _event(spark, payload).event_time is None


def test_json_values_as_text(spark):
    row = _event(spark, '{"user_id": 7, "page_url": {"a": [1, 2]}, "event_type": null, "extra": 1}')
    assert row.user_id == "7"
    assert row.page_url == '{"a":[1,2]}'
    assert row.event_type is None


def test_strings_kept_exactly(spark):
    # made-up ids with padding, upper case and an invisible character
    payload = json.dumps({"user_id": " USER_7​ ", "page_url": "/café?q=1#x"})
    row = _event(spark, payload)
    assert row.user_id == " USER_7​ "
    assert row.page_url == "/café?q=1#x"


def test_broken_payloads_give_nulls(spark):
    # deliberately broken payloads, made up for the test
    broken = ['{"event_time": "2024-01-01T00:00:00Z", "user_id": "u', '[{"user_id": "u"}]', "{}", "", None, '"s"', "7"]
    rows = parse_events(records(spark, broken)).collect()
    assert len(rows) == len(broken)
    for r in rows:
        assert (r.event_time, r.user_id, r.page_url, r.event_type, r.event_date) == (None,) * 5


def test_validation_reasons_first_match(spark):
    good = {"event_time": "2024-01-01T00:00:00Z", "user_id": "u", "page_url": "/p", "event_type": "page_view"}
    cases = [
        ("{oops", "malformed_json"),
        (None, "malformed_json"),
        ("", "malformed_json"),
        ("[1]", "malformed_json"),
        ('{"user_id":"u"},{"_after":"1"}]', "malformed_json"),
        ("{}", "bad_time"),
        (json.dumps({**good, "event_time": "2024"}), "bad_time"),
        (json.dumps({**good, "user_id": ""}), "missing_user"),
        (json.dumps({**good, "user_id": None, "event_type": "x"}), "missing_user"),
        (json.dumps({**good, "event_type": "PAGE_VIEW"}), "unknown_type"),
        (json.dumps({**good, "event_type": None}), "unknown_type"),
        (json.dumps({**good, "page_url": ""}), "missing_url"),
        (json.dumps({**good, "page_url": None, "event_type": "click"}), None),
        (json.dumps(good), None),
    ]
    clean, rejected = validate(records(spark, [c[0] for c in cases]))
    reasons = {r.offset: r.reason for r in rejected.collect()}
    for i, (_, expected) in enumerate(cases):
        assert reasons.get(i) == expected, cases[i]
    assert clean.count() + rejected.count() == len(cases)


def test_every_record_once(spark, odd):
    from eventide.plans.common import raw_records

    raw = raw_records(spark, odd)
    clean, rejected = validate(raw)
    assert clean.count() + rejected.count() == raw.count()
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= set(REJECT_REASONS) and "malformed_json" in reasons
    assert parse_events(raw).count() == raw.count()


def test_only_one_whole_json_object_is_an_event(spark):
    # Made-up payloads: a good one, and ways to break it.
    good = '{"event_time":"2024-03-04T10:00:00Z","user_id":"a","event_type":"click"}'
    broken = [f"{good} garbage", good + good, f"{good}]", good.replace('"', "'"), "NaN", f"[{good}]", f'{good}],[{{}}', "7", "", good[:-1]]
    raw = spark.createDataFrame([(bytearray(p.encode()), 0, i) for i, p in enumerate([good, *broken])], "value binary, partition int, offset long")
    found = {r.offset: r.reason for r in classify_records(raw).collect()}
    assert found == {0: None} | {i + 1: "malformed_json" for i in range(len(broken))}


def test_time_with_a_line_end_is_no_time(spark):
    payload = b'{"event_time":"2024-03-04T10:00:00Z\\n","user_id":"a","event_type":"click"}'
    raw = spark.createDataFrame([(bytearray(payload), 0, 0)], "value binary, partition int, offset long")
    assert classify_records(raw).first().reason == "bad_time"


def test_resent_records_count_once(spark):
    event = '{"event_time":"2024-03-04T12:00:00Z","user_id":"u"}'
    sent = records(spark, [event, "{}", event, event + " ", "{}"])
    found = deduplicate(parse_events(sent, carry=("value", "timestamp", "partition", "offset"))).collect()
    assert sorted((r.offset, r.user_id, r.copies) for r in found) == [(0, "u", 2), (1, None, 1), (3, "u", 1), (4, None, 1)]


def test_only_rejected_records_keep_their_text(spark):
    # Made-up payloads: one good, one without a user.
    good = '{"event_time":"2024-03-04T10:00:00Z","user_id":"a","event_type":"click"}'
    bad = '{"event_time":"2024-03-04T10:00:00Z","event_type":"click"}'
    found = {r.offset: (r.reason, r.payload) for r in classify_records(records(spark, [good, bad])).collect()}
    assert found == {0: (None, None), 1: ("missing_user", bad)}
