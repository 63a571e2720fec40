"""What users do over time, against plain loops over small made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from eventide.operators import behaviour, importance, sessions
from eventide.operators.importance import page_importance
from eventide.sources.tables import stored

UTC = dt.timezone.utc
START = dt.datetime(2024, 3, 4, 22, 30, tzinfo=UTC)
DDL = "partition int, offset long, event_time timestamp, user_id string, page_url string, event_type string"
STEPS = ("/list", "/cart", "/pay")


def minutes(n):
    return dt.timedelta(minutes=n)


def random_events(seed, count=900):
    """Events over three hours around midnight; one user sends half of them, times and rows repeat."""
    pick = random.Random(seed)
    rows = []
    for offset in range(count):
        user = "busy" if pick.random() < 0.5 else pick.choice(["a", "b", "", None, "c"])
        time = START + dt.timedelta(seconds=30 * pick.randrange(360)) if pick.random() < 0.97 else None
        url = pick.choice([*STEPS, "/cart?id=7", "/pay#now", "/", None, "/list/"])
        rows.append((0, offset, time, user, url, pick.choice(["page_view", "page_view", "click", "scroll"])))
    return rows


def frame(spark, rows):
    return spark.createDataFrame([(p, o, t and t.replace(tzinfo=None), *rest) for p, o, t, *rest in rows], DDL).repartition(5)


def utc(time):
    return time and time.replace(tzinfo=UTC)


def plain_attribution(rows):
    views = defaultdict(list)
    for _, _, time, user, url, kind in rows:
        if kind == "page_view" and time and user is not None:
            views[user].append((time, url is not None, url or ""))
    wanted = {}
    for partition, offset, time, user, _, kind in rows:
        if kind == "click" and time and user is not None:
            best = max((v for v in views[user] if minutes(0) <= time - v[0] <= minutes(10)), default=None)
            wanted[partition, offset] = (user, time, best and best[0], best[2] if best and best[1] else None)
    return wanted


@pytest.mark.parametrize("seed", range(3))
def test_clicks_get_the_last_view_before_them(spark, seed):
    rows = random_events(seed)
    found = behaviour.attribute_clicks(frame(spark, rows)).collect()
    assert {(r.partition, r.offset): (r.user_id, utc(r.click_time), utc(r.view_time), r.view_url) for r in found} == plain_attribution(rows)


def plain_funnel(rows, within):
    times = defaultdict(lambda: ([], [], []))
    for _, _, time, user, url, kind in rows:
        page = (url or "").split("?")[0].split("#")[0]
        if kind == "page_view" and time and user is not None and page in STEPS:
            times[user][STEPS.index(page)].append(time)
    reached = defaultdict(set)
    for user, (first, second, third) in times.items():
        for s in first:
            reached[s.date(), 1].add(user)
            carts = [c for c in second if c > s]
            if any(c - s <= within for c in carts):
                reached[s.date(), 2].add(user)
            if any(k > c and k - s <= within for c in carts for k in third):
                reached[s.date(), 3].add(user)
    days = {day for day, _ in reached}
    return {(day, step): (len(reached[day, step]), len(reached[day, step]) / len(reached[day, 1])) for day in days for step in (1, 2, 3)}


@pytest.mark.parametrize("seed, share, within", [(1, 0.02, 60), (2, 0.05, 20), (3, 0.2, 5), (4, 1, 60), (5, 0.1, 2)])
def test_funnel_follows_pages_in_order(spark, seed, share, within):
    pick = random.Random(seed)
    rows = [row for row in random_events(seed, 1200) if pick.random() < share]
    rows = [(p, o, t, f"{u}{pick.randrange(3)}" if u else u, *rest) for p, o, t, u, *rest in rows]
    found = behaviour.page_funnel(frame(spark, rows), STEPS, f"{within} minutes").collect()
    assert {(r.event_date, r.step): (r.users, r.share) for r in found} == plain_funnel(rows, minutes(within))


def test_users_of_any_range(spark):
    day = lambda n: START + dt.timedelta(days=n)
    seen = {"a": [0, 2], "b": [2, 2], "c": [5], "": [0, 5], None: [1]}
    rows = [(0, 0, day(n), user, "/", "click") for user, days in seen.items() for n in days]
    found = {(r.first_date, r.last_date): r.users for r in behaviour.users_by_range(behaviour.first_visits(frame(spark, rows))).collect()}
    days = sorted({day(n).date() for user, own in seen.items() if user is not None for n in own})
    active = {user: {day(n).date() for n in own} for user, own in seen.items() if user is not None}
    assert found == {(a, b): sum(any(a <= d <= b for d in own) for own in active.values()) for a in days for b in days if a <= b}


def test_sections_share_their_visitors(spark):
    host = "https://shop.test"
    seen = [("a", f"{host}/x/1"), ("a", f"{host}/x"), ("a", f"{host}/y?q=/z"), ("b", f"{host}/y/"), ("b", host), ("c", f"{host}/"), ("c", f"{host}/x#y"), ("d", "odd"), (None, f"{host}/y")]
    rows = [(0, i, START, user, url, "page_view") for i, (user, url) in enumerate(seen)]
    found = {tuple(r) for r in behaviour.section_overlap(frame(spark, rows)).collect()}
    assert found == {("x", "y", 2, 2, 1, 1 / 3), ("", "x", 3, 2, 1, 1 / 4), ("", "y", 3, 2, 1, 1 / 4)}


def plain_importance(ways):
    pages = sorted({page for a, b, _ in ways for page in (a, b)})
    leaving = defaultdict(int)
    for a, _, n in ways:
        leaving[a] += n
    shares = dict.fromkeys(pages, 1 / len(pages))
    for _ in range(400):
        followed = sum(shares[a] for a in leaving)
        new = dict.fromkeys(pages, (1 - 0.85 * followed) / len(pages))
        for a, b, n in ways:
            new[b] += 0.85 * shares[a] * n / leaving[a]
        shares = new
    return shares


def test_importance_equals_a_plain_walk(spark):
    pick = random.Random(2)
    ways = {(f"p{pick.randrange(30)}", f"p{int(40 * pick.random() ** 2)}"): pick.randrange(1, 50) for _ in range(120)}
    ways = [(a, b, n) for (a, b), n in ways.items()] + [("", "", 3)]
    found = {r.page_url: r.importance for r in page_importance(spark.createDataFrame(ways, "from_page string, to_page string, transitions long")).collect()}
    wanted = plain_importance(ways)
    assert found.keys() == wanted.keys() and sum(found.values()) == pytest.approx(1)
    assert all(found[page] == pytest.approx(wanted[page], rel=1e-3) for page in wanted)
    assert page_importance(spark.createDataFrame([], "from_page string, to_page string, transitions long")).count() == 0


def test_steps_of_the_walk_move_no_urls(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(importance, "stored", lambda rows, name: kept.setdefault(name, []).append(rows.dtypes) or stored(rows, name))
    ways = [("a", "b", 3), ("b", "c", 1), ("b", "a", 2)]
    importance.page_importance(spark.createDataFrame(ways, "from_page string, to_page string, transitions long")).collect()
    steps = kept["shares"] + kept["ways"]
    assert len(steps) > 2 and not any(kind == "string" for columns in steps for _, kind in columns)


def test_late_events_change_only_their_sessions(spark):
    rows = [row for row in random_events(8, 400) if row[2]]
    rows = [(p, o, START + (t - START) * 12, *rest) for p, o, t, *rest in rows]
    parts = [frame(spark, rows[i::3]) for i in range(3)]
    table = {(r.user_id, r.first_time): tuple(r) for r in sessions.activity_sessions(parts[0]).collect()}
    schema = sessions.activity_sessions(parts[0]).schema
    for late in parts[1:]:
        changes = sessions.corrected_sessions(spark.createDataFrame(list(table.values()), schema), late).collect()
        for r in changes:
            key = r.user_id, r.first_time
            assert r.change == "removed" or table.get(key) != (*key, r.last_time, r.event_count, r.duration_seconds)
            assert (key in table) == (r.change != "added")
            if r.change == "removed":
                assert table.pop(key) == (*key, r.last_time, r.event_count, r.duration_seconds)
            else:
                table[key] = (*key, r.last_time, r.event_count, r.duration_seconds)
    assert set(table.values()) == {tuple(r) for r in sessions.activity_sessions(frame(spark, rows)).collect()}


def test_a_busy_user_is_numbered_in_short_cells(spark):
    rows = random_events(9)
    found = sessions.events_with_session(frame(spark, rows))
    assert found.count() == len(rows)
    by_session = defaultdict(list)
    for r in found.collect():
        assert (r.session_start is None) == (r.event_number is None) == (r.event_time is None or r.user_id is None)
        if r.event_number:
            by_session[r.user_id, r.session_start].append((r.event_number, r.event_time, r.partition, r.offset))
    for (_, start), own in by_session.items():
        assert [n for n, *_ in sorted(own)] == list(range(1, len(own) + 1))
        assert sorted(own) == sorted(own, key=lambda row: row[1:]) and min(own)[1] == start


def test_users_who_come_back(spark):
    day = lambda n: START + dt.timedelta(days=n)
    seen = {"a": [0, 1, 1, 3], "b": [0, 3], "": [1, 3], None: [0, 1]}
    rows = [(0, 0, day(n), user, "/", "click") for user, days in seen.items() for n in days] + [(0, 0, None, "z", "/", "click")]
    found = {tuple(r) for r in behaviour.retention(frame(spark, rows)).collect()}
    first, second = day(0).date(), day(1).date()
    assert found == {(first, 0, 2, 2, 1.0), (first, 1, 1, 2, 0.5), (first, 3, 2, 2, 1.0), (second, 0, 1, 1, 1.0), (second, 2, 1, 1, 1.0)}


@pytest.mark.parametrize("seed", range(2))
def test_moves_between_pages(spark, seed):
    rows = random_events(seed, 300)
    views = defaultdict(set)
    for _, _, time, user, url, kind in rows:
        if kind == "page_view" and time and user is not None and url is not None:
            views[user].add((time, url))
    moves = defaultdict(list)
    for user, own in views.items():
        own = sorted(own)
        for (time, url), (later, to) in zip(own, own[1:]):
            if later - time <= minutes(15):
                moves[url, to].append((user, (later - time).total_seconds()))
    found = {(r.from_page, r.to_page): (r.transitions, r.users, r.avg_seconds) for r in behaviour.page_transitions(frame(spark, rows)).collect()}
    assert found == {way: (len(own), len({u for u, _ in own}), pytest.approx(sum(s for _, s in own) / len(own))) for way, own in moves.items()}
