"""Every batch job with reference SQL returns what the SQL returns."""

from __future__ import annotations

import pytest
from compare import canonical_rows, diff, duck_rows, duckdb_for, spark_rows

from eventide.plans import events, expected_sql, feed, keyed, lake, results

JOBS = {
    name: fn
    for module in (events, results, feed, lake, keyed)
    for name, fn in vars(module).items()
    if callable(fn) and getattr(fn, "__module__", None) == module.__name__
}


@pytest.mark.parametrize("name", sorted(expected_sql.BY_JOB))
def test_matches_reference_sql(spark, sf01, name):
    got = canonical_rows(spark_rows(JOBS[name](spark, sf01)))
    expected = canonical_rows(duck_rows(duckdb_for(sf01), expected_sql.BY_JOB[name]))
    assert got == expected, diff(got, expected)


@pytest.mark.parametrize(
    "name", ["ingest_events", "validate_events", "page_view_counts", "active_users_exact", "user_sessions",
             "paired_sessions", "activity_sessions", "sessions_from_lake", "upsert_page_view_counts",
             "upsert_latest_sessions", "result_audit", "result_audit_sessions", "late_arrivals",
             "feed_metrics", "export_results_csv", "backfill_results_from_lake", "user_retention",
             "page_transitions", "deduplicated_events", "watermark_lag", "reconcile_page_views",
             "erase_users", "events_with_session", "session_corrections", "page_funnel", "users_by_date_range", "section_audience_overlap"]
)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = canonical_rows(spark_rows(JOBS[name](spark, odd)))
    expected = canonical_rows(duck_rows(duckdb_for(odd), expected_sql.BY_JOB[name]))
    assert got == expected, diff(got, expected)
