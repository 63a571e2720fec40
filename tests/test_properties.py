"""Random small event sets: the Spark operators agree with plain Python."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventide.operators import sessions

DDL = "event_time timestamp, user_id string, page_url string, event_type string"
BASE = dt.datetime(2024, 3, 4, 12, 0)
GAP = dt.timedelta(minutes=15)

# Offsets in seconds around multiples of the 15-minute gap, so exact-gap
# and just-over-gap cases come up often.
offsets = st.one_of(st.integers(0, 7200), st.sampled_from([0, 900, 1800, 2700, 901, 1801, 899]))
event = st.tuples(
    offsets,
    st.sampled_from(["a", "b", None]),
    st.sampled_from(["session_start", "session_end", "click", "page_view", "Session_Start"]),
)
event_sets = st.lists(event, min_size=0, max_size=40)


def frame(spark, evs):
    rows = [(BASE + dt.timedelta(seconds=o), u, "/p", k) for o, u, k in evs]
    return spark.createDataFrame(rows, DDL)


def python_marker_sessions(evs):
    by_user = defaultdict(list)
    for o, u, k in evs:
        if k in ("session_start", "session_end"):
            by_user[u].append((BASE + dt.timedelta(seconds=o), k))
    out = []
    for u, ms in by_user.items():
        ms.sort()
        runs, cur = [], [ms[0]]
        for prev, m in zip(ms, ms[1:]):
            if m[0] - prev[0] > GAP:
                runs.append(cur)
                cur = []
            cur.append(m)
        runs.append(cur)
        for run in runs:
            starts = [t for t, k in run if k == "session_start"]
            ends = [t for t, k in run if k == "session_end"]
            if starts and ends:
                out.append((u, min(starts), max(ends), int((max(ends) - min(starts)).total_seconds())))
    return sorted(out, key=repr)


def python_paired(evs):
    by_user = defaultdict(set)
    for o, u, k in evs:
        if u is not None and k in ("session_start", "session_end"):
            by_user[u].add((BASE + dt.timedelta(seconds=o), 0 if k == "session_start" else 1))
    out = []
    for u, ms in by_user.items():
        ordered = sorted(ms)
        for i, (t, kind) in enumerate(ordered):
            if kind:
                continue
            nxt = ordered[i + 1] if i + 1 < len(ordered) else None
            within = nxt is not None and nxt[0] - t <= GAP
            if within and nxt[1] == 1:
                out.append((u, t, nxt[0], "completed", int((nxt[0] - t).total_seconds())))
            elif within:
                out.append((u, t, None, "restarted", None))
            else:
                out.append((u, t, None, "timed_out", None))
    return sorted(out, key=repr)


def python_activity(evs):
    by_user = defaultdict(list)
    for o, u, _ in evs:
        if u is not None:
            by_user[u].append(BASE + dt.timedelta(seconds=o))
    out = []
    for u, ts in by_user.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > GAP:
                out.append((u, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        out.append((u, start, last, n))
    return sorted(out, key=repr)


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(evs=event_sets)
def test_marker_sessions_match_python(spark, evs):
    got = sorted((tuple(r) for r in sessions.marker_sessions(frame(spark, evs)).collect()), key=repr)
    assert got == python_marker_sessions(evs)


@SETTINGS
@given(evs=event_sets)
def test_paired_sessions_match_python(spark, evs):
    got = sorted((tuple(r) for r in sessions.paired_sessions(frame(spark, evs)).collect()), key=repr)
    assert got == python_paired(evs)


@SETTINGS
@given(evs=event_sets)
def test_activity_sessions_match_python(spark, evs):
    rows = sessions.activity_sessions(frame(spark, evs)).collect()
    got = sorted(((r.user_id, r.first_time, r.last_time, r.event_count) for r in rows), key=repr)
    assert got == python_activity(evs)


window_event = st.tuples(
    st.integers(0, 1200).map(lambda s: s * 1000003 % 1_200_000_000),
    st.sampled_from(["a", "b", "c", "", None]),
    st.sampled_from(["/x", "/X", None]),
    st.sampled_from(["page_view", "click", "PAGE_VIEW"]),
)


def micro_frame(spark, evs):
    rows = [(BASE + dt.timedelta(microseconds=us), u, url, k) for us, u, url, k in evs]
    return spark.createDataFrame(rows, DDL)


def minute(t):
    return t.replace(second=0, microsecond=0)


@SETTINGS
@given(evs=st.lists(window_event, max_size=40))
def test_window_counts_match_python(spark, evs):
    from eventide.operators import windows

    df = micro_frame(spark, evs)
    views = defaultdict(int)
    users = defaultdict(set)
    for us, u, url, k in evs:
        t = BASE + dt.timedelta(microseconds=us)
        if k == "page_view":
            views[(minute(t), url)] += 1
        for back in range(5):
            users[minute(t) - dt.timedelta(minutes=back)].add(u)
    got_views = {(r.window_start, r.page_url): r.view_count for r in windows.page_view_counts(df).collect()}
    assert got_views == dict(views)
    got_users = {r.window_start: r.active_user_count for r in windows.active_users_exact(df).collect()}
    assert got_users == {w: len(s - {None}) for w, s in users.items()}


keyed_rows = st.lists(st.tuples(st.sampled_from("abcde"), st.one_of(st.none(), st.integers(0, 5))), max_size=8)


def one_per_key(rows):
    return list({k: (k, v) for k, v in rows}.values())


@SETTINGS
@given(target=keyed_rows, b1=keyed_rows, b2=keyed_rows)
def test_keyed_merge_laws(spark, target, b1, b2):
    from eventide.operators import upsert

    ddl = "k string, t int"

    def df(rows):
        return spark.createDataFrame(one_per_key(rows), ddl)

    def rows_of(d):
        return sorted((tuple(r) for r in d.collect()), key=repr)

    t, x, y = df(target), df(b1), df(b2)
    # replace: idempotent, and equal to a dictionary update
    once = upsert.merge_replace(t, x, ["k"])
    assert rows_of(upsert.merge_replace(once, x, ["k"])) == rows_of(once)
    expected = dict(one_per_key(target))
    expected.update(dict(one_per_key(b1)))
    assert rows_of(once) == sorted(expected.items(), key=repr)
    # newer wins: batch order does not matter, and repeating changes nothing
    xy = upsert.merge_if_newer(upsert.merge_if_newer(t, x, "k", "t"), y, "k", "t")
    yx = upsert.merge_if_newer(upsert.merge_if_newer(t, y, "k", "t"), x, "k", "t")
    assert rows_of(xy) == rows_of(yx)
    assert rows_of(upsert.merge_if_newer(xy, x, "k", "t")) == rows_of(xy)
    # insert if absent: the union of keys, stored rows untouched
    ins = upsert.insert_if_absent(t, x, ["k"])
    assert {r.k for r in ins.collect()} == {k for k, _ in target} | {k for k, _ in b1}
    assert set(rows_of(t)) <= set(rows_of(ins))


feed_text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))
feed_time = st.one_of(st.none(), st.integers(0, 10**15).map(lambda us: BASE + dt.timedelta(microseconds=us)))


@SETTINGS
@given(rows=st.lists(st.tuples(feed_time, feed_text, feed_text, feed_text), min_size=1, max_size=20))
def test_feed_round_trip_keeps_any_text(spark, rows):
    from pyspark.sql import functions as F

    from eventide.operators.feed import add_processing_time, decode_feed, encode_feed

    events = spark.createDataFrame(rows, DDL)
    stamped = add_processing_time(events, F.lit("2024-03-11T00:00:00.000001Z").cast("timestamp"))
    back = decode_feed(encode_feed(stamped))
    assert back.exceptAll(stamped).count() == 0 and stamped.exceptAll(back).count() == 0


# Text inside nested values: Spark re-writes such values compactly, escaping
# characters outside the Basic Multilingual Plane and control characters in
# its own way, so those are left out here.
json_leaf = st.one_of(
    st.none(), st.booleans(), st.integers(-10**6, 10**6),
    st.text(alphabet=st.characters(max_codepoint=0xFFFF, blacklist_categories=("Cs", "Cc")), max_size=8),
)
json_value = st.recursive(
    json_leaf, lambda inner: st.one_of(st.lists(inner, max_size=3), st.dictionaries(st.text("abc", max_size=3), inner, max_size=3)),
    max_leaves=6,
)
payload = st.dictionaries(st.sampled_from(["event_time", "user_id", "page_url", "event_type", "extra"]), json_value, max_size=5)


def expected_field(obj, name):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


@SETTINGS
@given(objs=st.lists(payload, min_size=1, max_size=10))
def test_payload_fields_read_as_text(spark, objs):
    from topic_rows import records

    from eventide.operators.ingest import parse_events

    rows = parse_events(records(spark, [json.dumps(o, ensure_ascii=False) for o in objs])).collect()
    got = [(r.user_id, r.page_url, r.event_type) for r in rows]
    expected = [(expected_field(o, "user_id"), expected_field(o, "page_url"), expected_field(o, "event_type")) for o in objs]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


valid_time = st.sampled_from(["2024-03-04T10:15:32Z", "2024-03-04T10:15:32.5+05:30", "2024-03-04T10:15:32", "junk"])
field_value = {
    "event_time": st.one_of(st.none(), valid_time),
    "user_id": st.one_of(st.none(), st.sampled_from(["", "u", " U "])),
    "page_url": st.one_of(st.none(), st.sampled_from(["", "/p"])),
    "event_type": st.one_of(st.none(), st.sampled_from(["page_view", "click", "PAGE_VIEW", "", "session_end"])),
}
record_payload = st.one_of(
    st.fixed_dictionaries({}, optional=field_value).map(lambda d: json.dumps(d)),
    # broken payloads, made up for the test
    st.sampled_from([None, "", "{oops", "[1]", "7", '{"user_id": "u"']),
)


def python_reason(text):
    if text is None:
        return "malformed_json"
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    t = obj.get("event_time")
    if t is None or t in ("2024-03-04T10:15:32", "junk"):
        return "bad_time"
    if obj.get("user_id") in (None, ""):
        return "missing_user"
    kind = obj.get("event_type")
    if kind not in ("page_view", "click", "session_start", "session_end"):
        return "unknown_type"
    if kind == "page_view" and obj.get("page_url") in (None, ""):
        return "missing_url"
    return None


@SETTINGS
@given(payloads=st.lists(record_payload, min_size=1, max_size=15))
def test_validation_matches_python(spark, payloads):
    from topic_rows import records

    from eventide.operators.ingest import validate

    clean, rejected = validate(records(spark, payloads))
    got = {r.offset: r.reason for r in rejected.collect()}
    expected = {i: python_reason(p) for i, p in enumerate(payloads) if python_reason(p) is not None}
    assert got == expected
    assert clean.count() == len(payloads) - len(expected)
