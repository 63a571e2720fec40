"""Physical plans read only what they need and parse each payload once."""

from __future__ import annotations

import re

from eventide.plans import events, results


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_page_views_read_only_the_payload(spark, sf001):
    plan = plan_text(results.page_view_counts(spark, sf001))
    assert read_schemas(plan) == ["struct<value:binary>"]
    assert plan.count("from_json(") == 1


def test_late_arrivals_read_payload_and_position(spark, sf001):
    schemas = read_schemas(plan_text(events.late_arrivals(spark, sf001)))
    assert schemas == ["struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>"]


def test_sessions_parse_once(spark, sf001):
    plan = plan_text(results.user_sessions(spark, sf001))
    assert plan.count("from_json(") == 1
    assert read_schemas(plan) == ["struct<value:binary>"]
