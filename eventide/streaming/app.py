"""The activity streaming app: five outputs over one topic, run together.

Each output is an independent streaming query with its own checkpoint, so
one can be restarted or replayed without the others. The app waits on all
of them; when any query fails, it stops the rest and raises that failure,
so a broken output never goes unnoticed while the others keep running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.ingest import parse_events
from eventide.session import use_utc
from eventide.sources.jdbc import JdbcKeyedTable
from eventide.sources.keyed_table import KeyedTable
from eventide.streaming import jobs


@dataclass
class AppPaths:
    """Where the app keeps its outputs and checkpoints (shared storage)."""

    root: str

    def output(self, name: str) -> str:
        return f"{self.root}/output/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoint/{name}"


def jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str]) -> dict[str, JdbcKeyedTable]:
    """The three keyed result tables in a database (tables must exist)."""
    return {
        "page_view_counts": JdbcKeyedTable(spark, url, "page_view_counts", jobs.PAGE_VIEW_KEYS, "replace", properties=properties),
        "active_users": JdbcKeyedTable(spark, url, "active_users", jobs.WINDOW_KEYS, "replace", properties=properties),
        "user_sessions": JdbcKeyedTable(
            spark, url, "user_sessions", (jobs.SESSION_KEY,), "newer", "session_start_time", properties=properties
        ),
    }


def keyed_tables(spark: SparkSession, paths: AppPaths) -> dict[str, KeyedTable]:
    """The three keyed result tables, created empty when absent."""
    specs = {
        "page_view_counts": (jobs.PAGE_VIEW_KEYS, jobs.PAGE_VIEW_SCHEMA),
        "active_users": (jobs.WINDOW_KEYS, jobs.ACTIVE_USER_SCHEMA),
        "user_sessions": ((jobs.SESSION_KEY,), jobs.SESSION_SCHEMA),
    }
    tables = {}
    for name, (keys, schema) in specs.items():
        table = KeyedTable(spark, paths.output(name), keys)
        if not table.exists():
            table.create_empty(schema)
        tables[name] = table
    return tables


def start_all(
    spark: SparkSession,
    raw_stream: Callable[[], DataFrame],
    paths: AppPaths,
    trigger: dict | None = None,
    kafka_servers: str | None = None,
    jdbc_url: str | None = None,
    jdbc_properties: dict[str, str] | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Start lake, feed, page-view, active-user and session queries.

    ``raw_stream`` returns a fresh streaming DataFrame of topic records; each
    query reads and parses the topic itself. With ``jdbc_url`` the keyed
    result tables live in that database; otherwise under ``paths``.
    ``state_partitions`` sets the stateful queries' state partitions when
    their checkpoints are new.
    """
    use_utc(spark)
    if jdbc_url:
        tables = jdbc_tables(spark, jdbc_url, jdbc_properties or {})
    else:
        tables = keyed_tables(spark, paths)

    def events() -> DataFrame:
        return parse_events(raw_stream())

    starters = [
        lambda: jobs.start_lake(events(), paths.output("lake"), paths.checkpoint("lake"), trigger),
        lambda: jobs.start_feed(
            events(), paths.checkpoint("enriched_feed"), path=paths.output("enriched_feed"),
            bootstrap_servers=kafka_servers, trigger=trigger,
        ),
        lambda: jobs.start_page_view_counts(
            events(), tables["page_view_counts"], paths.checkpoint("page_view_counts"), trigger=trigger,
            diverted_path=paths.output("page_view_counts_diverted"), state_partitions=state_partitions,
        ),
        lambda: jobs.start_active_users(
            events(), tables["active_users"], paths.checkpoint("active_users"), trigger=trigger,
            state_partitions=state_partitions,
        ),
        lambda: jobs.start_user_sessions(
            events(), tables["user_sessions"], paths.checkpoint("user_sessions"), trigger=trigger,
            state_partitions=state_partitions,
        ),
    ]
    started: list[StreamingQuery] = []
    try:
        for start in starters:
            started.append(start())
    except Exception:
        stop_all(started)
        raise
    return started


def stop_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        if q.isActive:
            q.stop()


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query ends; on the first failure stop all and raise it.

    Only the given queries are watched, so a query of the same session that
    failed earlier cannot be mistaken for one of them.
    """
    pending = list(queries)
    while pending:
        for q in list(pending):
            if q.isActive:
                continue
            pending.remove(q)
            error = q.exception()
            if error is not None:
                stop_all(queries)
                raise error
        if pending:
            try:
                pending[0].awaitTermination(poll_seconds)
            except Exception:
                continue
