"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant computes one job's result straight from the source tables,
registered as views under their table names. The tests run them on DuckDB
and compare with the Spark jobs. They restate the rules as plainly as SQL
allows (sessions by ``lag`` over each user's sorted events, sliding windows
by listing the five windows of each event), independently of how the
Spark plans get there. Times come out as zone-less UTC.
"""

from __future__ import annotations


def _field(name: str) -> str:
    # A JSON string gives its text; other JSON values give their JSON text.
    return (
        f"CASE json_type(doc, '$.{name}') WHEN 'VARCHAR' THEN doc ->> '$.{name}' "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(doc, '$.{name}') AS VARCHAR) END"
    )


def _instant(text: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?(Z|[+-]\d{{2}}:\d{{2}})') "
        f"THEN TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


def _decoded(table: str, fields: tuple[str, ...], times: tuple[str, ...]) -> str:
    cols = ",\n         ".join(
        f"{_instant(_field(f))} AS {f}" if f in times else f"{_field(f)} AS {f}" for f in fields
    )
    return f"""
  docs AS (
    SELECT "partition", "offset", "timestamp" AS arrival, decode(value) AS payload,
           CASE WHEN (CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) END) = 'OBJECT'
                THEN CAST(decode(value) AS JSON) END AS doc
    FROM {table}),
  typed AS (
    SELECT "partition", "offset", arrival, payload, doc IS NOT NULL AS is_object,
         {cols}
    FROM docs)"""


# Typed events of the raw topic plus record position, arrival and payload.
EVENTS_CTE = (
    "WITH"
    + _decoded("activity_messages", ("event_time", "user_id", "page_url", "event_type"), ("event_time",))
    + """,
  ev AS (SELECT *, CAST(event_time AS DATE) AS event_date FROM typed)"""
)

# Decoded records of the enriched topic.
ENRICHED_CTE = (
    "WITH"
    + _decoded(
        "enriched_activity",
        ("event_time", "user_id", "page_url", "event_type", "processing_time"),
        ("event_time", "processing_time"),
    )
    + """,
  ev AS (SELECT * FROM typed)"""
)

INGEST_EVENTS = EVENTS_CTE + """
SELECT event_time, user_id, page_url, event_type, event_date FROM ev"""

VALIDATE_EVENTS = EVENTS_CTE + """
SELECT "partition", "offset", payload, reason FROM (
  SELECT *, CASE
      WHEN payload IS NULL OR NOT is_object THEN 'malformed_json'
      WHEN event_time IS NULL THEN 'bad_time'
      WHEN user_id IS NULL OR user_id = '' THEN 'missing_user'
      WHEN event_type IS NULL OR event_type NOT IN ('page_view', 'click', 'session_start', 'session_end')
        THEN 'unknown_type'
      WHEN event_type = 'page_view' AND (page_url IS NULL OR page_url = '') THEN 'missing_url'
    END AS reason
  FROM ev)
WHERE reason IS NOT NULL"""

REJECTS_PER_MINUTE = """
SELECT date_trunc('minute', m."timestamp" AT TIME ZONE 'UTC') AS window_start, r.reason, count(*) AS rejects
FROM (""" + VALIDATE_EVENTS + """
) r JOIN activity_messages m USING ("partition", "offset")
GROUP BY ALL"""

LATE_ARRIVALS = EVENTS_CTE + """
SELECT "partition", "offset", event_time, user_id, event_type, arrival AT TIME ZONE 'UTC' AS arrival,
       (epoch_us(arrival AT TIME ZONE 'UTC') - epoch_us(event_time)) / 1e6 AS delay_seconds
FROM ev
WHERE event_time IS NOT NULL AND epoch_us(arrival AT TIME ZONE 'UTC') - epoch_us(event_time) > 120000000"""

LATE_ARRIVALS_PER_MINUTE = """
SELECT date_trunc('minute', event_time) AS window_start, count(*) AS late_events,
       max(delay_seconds) AS max_delay_seconds, count(DISTINCT user_id) AS users
FROM (""" + LATE_ARRIVALS + """
) GROUP BY ALL"""

UNKNOWN_EVENT_TYPES = EVENTS_CTE + """
SELECT event_date, event_type, count(*) AS events, count(DISTINCT user_id) AS users
FROM ev
WHERE event_type IS NULL OR event_type NOT IN ('page_view', 'click', 'session_start', 'session_end')
GROUP BY ALL"""


def _page_views(source: str, width: str) -> str:
    return f"""
SELECT date_trunc('{width}', event_time) AS window_start,
       date_trunc('{width}', event_time) + INTERVAL 1 {width} AS window_end,
       page_url, count(*) AS view_count
FROM {source}
WHERE event_type = 'page_view' AND event_time IS NOT NULL
GROUP BY ALL"""


PAGE_VIEW_COUNTS = EVENTS_CTE + _page_views("ev", "minute")
PAGE_VIEW_COUNTS_HOURLY = EVENTS_CTE + _page_views("ev", "hour")
PAGE_VIEWS_FROM_LAKE = _page_views("activity_lake_utc", "minute")

TOP_PAGES_PER_HOUR = """
SELECT window_start, rank, page_url, view_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, page_url) AS INTEGER) AS rank
  FROM (""" + PAGE_VIEW_COUNTS_HOURLY + """
  ) WHERE page_url IS NOT NULL)
WHERE rank <= 5"""


def _active_users(source: str) -> str:
    return f"""
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT user_id) AS active_user_count
FROM (SELECT date_trunc('minute', event_time) - to_minutes(i) AS window_start, user_id
      FROM {source}, range(5) r(i) WHERE event_time IS NOT NULL)
GROUP BY window_start"""


ACTIVE_USERS_EXACT = EVENTS_CTE + _active_users("ev")
ACTIVE_USERS_FROM_LAKE = _active_users("activity_lake_utc")

RECENT_ACTIVE_USERS = """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC) AS INTEGER) AS rank, *
FROM (""" + ACTIVE_USERS_EXACT + """
) ORDER BY window_start DESC LIMIT 10"""


def _sessions(source: str, gap: str) -> str:
    return f"""
  mk AS (SELECT user_id, event_time, event_type FROM {source}
         WHERE event_time IS NOT NULL AND event_type IN ('session_start', 'session_end')),
  brk AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL {gap} THEN 0 ELSE 1 END AS b
          FROM mk WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
  grp AS (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY event_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM brk),
  runs AS (SELECT user_id,
                  min(event_time) FILTER (WHERE event_type = 'session_start') AS session_start_time,
                  max(event_time) FILTER (WHERE event_type = 'session_end') AS session_end_time
           FROM grp GROUP BY user_id, sid)
SELECT user_id, session_start_time, session_end_time,
       epoch(date_trunc('second', session_end_time))::BIGINT
         - epoch(date_trunc('second', session_start_time))::BIGINT AS session_duration_seconds
FROM runs WHERE session_start_time IS NOT NULL AND session_end_time IS NOT NULL"""


USER_SESSIONS = EVENTS_CTE + "," + _sessions("ev", "15 MINUTE")
USER_SESSIONS_12H_GAP = EVENTS_CTE + "," + _sessions("ev", "12 HOUR")
SESSIONS_FROM_LAKE = "WITH" + _sessions("activity_lake_utc", "15 MINUTE")

LATEST_USER_SESSIONS = """
SELECT user_id, session_start_time, session_end_time, session_duration_seconds FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY session_start_time DESC, session_end_time DESC) AS rn
  FROM (""" + USER_SESSIONS + """
  ) WHERE user_id IS NOT NULL)
WHERE rn = 1"""

SESSION_DURATION_AUDIT = """
SELECT CAST(session_start_time AS DATE) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE session_duration_seconds < 0) AS negative,
       count(*) FILTER (WHERE session_duration_seconds = 0) AS zero,
       count(*) FILTER (WHERE session_duration_seconds > 3600) AS over_hour,
       count(DISTINCT coalesce(user_id, chr(0) || 'null')) AS users
FROM (""" + USER_SESSIONS + """
) GROUP BY ALL"""

USER_LIFETIME_SPAN = EVENTS_CTE + """
SELECT user_id, first_start, last_end,
       epoch(date_trunc('second', last_end))::BIGINT - epoch(date_trunc('second', first_start))::BIGINT AS span_seconds
FROM (SELECT user_id,
             min(event_time) FILTER (WHERE event_type = 'session_start') AS first_start,
             max(event_time) FILTER (WHERE event_type = 'session_end') AS last_end
      FROM ev
      WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND event_type IN ('session_start', 'session_end')
      GROUP BY user_id)"""

ACTIVITY_SESSIONS = EVENTS_CTE + """,
  a AS (SELECT user_id, event_time FROM ev WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
  brk AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS b
          FROM a WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
  grp AS (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY event_time
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM brk)
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
       epoch(date_trunc('second', max(event_time)))::BIGINT
         - epoch(date_trunc('second', min(event_time)))::BIGINT AS duration_seconds
FROM grp GROUP BY user_id, sid"""

PAIRED_SESSIONS = EVENTS_CTE + """,
  mk AS (SELECT DISTINCT user_id, event_time, CASE WHEN event_type = 'session_start' THEN 0 ELSE 1 END AS kind
         FROM ev WHERE event_time IS NOT NULL AND user_id IS NOT NULL
                   AND event_type IN ('session_start', 'session_end')),
  nx AS (SELECT *, lead(event_time) OVER w AS next_time, lead(kind) OVER w AS next_kind
         FROM mk WINDOW w AS (PARTITION BY user_id ORDER BY event_time, kind)),
  cl AS (SELECT user_id, event_time AS start_time,
                next_time IS NOT NULL AND next_time - event_time <= INTERVAL 15 MINUTE AS within, next_time, next_kind
         FROM nx WHERE kind = 0)
SELECT user_id, start_time,
       CASE WHEN within AND next_kind = 1 THEN next_time END AS end_time,
       CASE WHEN within AND next_kind = 1 THEN 'completed' WHEN within THEN 'restarted' ELSE 'timed_out' END AS status,
       CASE WHEN within AND next_kind = 1
            THEN epoch(date_trunc('second', next_time))::BIGINT - epoch(date_trunc('second', start_time))::BIGINT
       END AS duration_seconds
FROM cl"""

PAIRED_SESSION_OUTCOMES = """
SELECT CAST(start_time AS DATE) AS session_date, status, count(*) AS sessions, count(DISTINCT user_id) AS users,
       avg(CAST(duration_seconds AS DOUBLE)) AS avg_duration_seconds
FROM (""" + PAIRED_SESSIONS + """
) GROUP BY ALL"""

REPLAY_ENRICHED_TOPIC = ENRICHED_CTE + """
SELECT "partition", "offset", event_time, user_id, page_url, event_type, processing_time FROM ev"""

REPLAY_FEED_PAGE_VIEWS = ENRICHED_CTE + _page_views("ev", "minute")

# The median is the delay of rank ceil(n/2); Spark's percentile_approx
# returns exactly that while a window holds fewer values than its summary
# keeps (10,000 here), which per-minute windows of this feed do.
FEED_METRICS = ENRICHED_CTE + """
SELECT date_trunc('minute', processing_time) AS window_start,
       date_trunc('minute', processing_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS records, count(event_time) AS timed_records,
       max((epoch_us(processing_time) - epoch_us(event_time)) / 1e6) AS max_delay_seconds,
       quantile_disc((epoch_us(processing_time) - epoch_us(event_time)) / 1e6, 0.5) AS median_delay_seconds
FROM ev WHERE processing_time IS NOT NULL
GROUP BY ALL"""

ENRICHED_FEED_ROUNDTRIP = EVENTS_CTE + """
SELECT event_time, user_id, page_url, event_type, TIMESTAMP '2024-03-11 00:00:00' AS processing_time FROM ev"""

# The lake with its zoned times as zone-less UTC.
LAKE_UTC_CTE = """
WITH activity_lake_utc AS (
  SELECT event_time AT TIME ZONE 'UTC' AS event_time, user_id, page_url, event_type, event_date
  FROM activity_lake)"""

READ_LAKE_RANGE = LAKE_UTC_CTE + """
SELECT * FROM activity_lake_utc WHERE event_date BETWEEN DATE '2024-02-27' AND DATE '2024-03-01'"""

PAGE_VIEWS_FROM_LAKE = LAKE_UTC_CTE + PAGE_VIEWS_FROM_LAKE
ACTIVE_USERS_FROM_LAKE = LAKE_UTC_CTE + ACTIVE_USERS_FROM_LAKE
SESSIONS_FROM_LAKE = LAKE_UTC_CTE + "," + SESSIONS_FROM_LAKE[len("WITH"):]

UPSERT_PAGE_VIEW_COUNTS = """
WITH batch AS (""" + PAGE_VIEW_COUNTS + """
)
SELECT s.* FROM stored_page_views s
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.page_url IS NOT NULL AND b.window_start = s.window_start
                  AND b.window_end = s.window_end AND b.page_url = s.page_url)
UNION ALL
SELECT window_start, window_end, page_url, view_count FROM batch WHERE page_url IS NOT NULL"""

UPSERT_LATEST_SESSIONS = """
WITH b AS (""" + LATEST_USER_SESSIONS + """
)
SELECT coalesce(b.user_id, s.user_id) AS user_id,
       CASE WHEN take THEN b.session_start_time ELSE s.session_start_time END AS session_start_time,
       CASE WHEN take THEN b.session_end_time ELSE s.session_end_time END AS session_end_time,
       CASE WHEN take THEN b.session_duration_seconds ELSE s.session_duration_seconds END AS session_duration_seconds
FROM stored_sessions s FULL OUTER JOIN b ON s.user_id = b.user_id,
     LATERAL (SELECT b.user_id IS NOT NULL AND (s.user_id IS NULL OR s.session_start_time IS NULL
                                               OR b.session_start_time > s.session_start_time) AS take)"""

# Rows of each keyed table before and after a whole-lake backfill.
BACKFILL_RESULTS_FROM_LAKE = LAKE_UTC_CTE + f""",
  views AS ({_page_views("activity_lake_utc", "minute")}),
  users AS ({_active_users("activity_lake_utc")}),
  sess AS (WITH {_sessions("activity_lake_utc", "15 MINUTE")})
SELECT 'page_view_counts' AS table_name, (SELECT count(*) FROM stored_page_views) AS rows_before,
       (SELECT count(*) FROM (SELECT window_start, window_end, page_url FROM stored_page_views
                              UNION SELECT window_start, window_end, page_url FROM views WHERE page_url IS NOT NULL))
         AS rows_after
UNION ALL
SELECT 'active_users', 0, (SELECT count(*) FROM users)
UNION ALL
SELECT 'user_sessions', (SELECT count(*) FROM stored_sessions),
       (SELECT count(*) FROM (SELECT user_id FROM stored_sessions
                              UNION SELECT user_id FROM sess WHERE user_id IS NOT NULL))"""

INSERT_IF_ABSENT_PAGES = EVENTS_CTE + """
SELECT page_url FROM stored_page_views
UNION
SELECT page_url FROM ev WHERE page_url IS NOT NULL"""

# CSV lines of the stored page-view table: SQL text of times, quoting only
# fields with a comma, quote or line break, an empty field for a null count.
EXPORT_RESULTS_CSV = """
SELECT concat_ws(',', CAST(window_start AS VARCHAR), CAST(window_end AS VARCHAR),
       CASE WHEN page_url = '' THEN '""'
            WHEN page_url LIKE '%,%' OR page_url LIKE '%"%' OR page_url LIKE '%' || chr(10) || '%'
              OR page_url LIKE '%' || chr(13) || '%'
            THEN '"' || replace(page_url, '"', '""') || '"' ELSE page_url END,
       coalesce(CAST(view_count AS VARCHAR), '')) AS line
FROM stored_page_views"""

RESULT_AUDIT = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY window_start, window_end, page_url) AS n FROM stored_page_views)
SELECT * FROM (VALUES
  ('width', (SELECT count(*) FROM t WHERE window_end - window_start <> INTERVAL 60 SECOND)),
  ('alignment', (SELECT count(*) FROM t WHERE date_trunc('minute', window_start) <> window_start)),
  ('null_key', (SELECT count(*) FROM t WHERE window_start IS NULL OR window_end IS NULL OR page_url IS NULL)),
  ('duplicate_key', (SELECT count(*) FROM t WHERE n > 1)),
  ('null_count', (SELECT count(*) FROM t WHERE view_count IS NULL))) v(rule, violations)"""

RESULT_AUDIT_SESSIONS = """
WITH t AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM stored_sessions)
SELECT * FROM (VALUES
  ('null_key', (SELECT count(*) FROM t WHERE user_id IS NULL)),
  ('duplicate_key', (SELECT count(*) FROM t WHERE n > 1)),
  ('null_end', (SELECT count(*) FROM t WHERE session_end_time IS NULL)),
  ('negative', (SELECT count(*) FROM t WHERE session_duration_seconds < 0)),
  ('inconsistent', (SELECT count(*) FROM t
                    WHERE session_start_time IS NOT NULL AND session_end_time IS NOT NULL
                      AND session_duration_seconds IS NOT NULL
                      AND session_duration_seconds <> epoch(date_trunc('second', session_end_time))::BIGINT
                                                      - epoch(date_trunc('second', session_start_time))::BIGINT))
) v(rule, violations)"""

RECENT_PAGE_VIEWS = """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, page_url, window_end) AS INTEGER) AS rank,
       window_start, window_end, page_url, view_count
FROM stored_page_views ORDER BY window_start DESC, page_url, window_end LIMIT 10"""

RECENT_SESSIONS = """
SELECT CAST(row_number() OVER (ORDER BY session_start_time DESC NULLS LAST, user_id) AS INTEGER) AS rank,
       user_id, session_start_time, session_end_time, session_duration_seconds
FROM stored_sessions ORDER BY session_start_time DESC NULLS LAST, user_id LIMIT 10"""

RESULT_ROW_COUNTS = """
SELECT 'stored_page_views' AS table_name, count(*) AS row_count FROM stored_page_views
UNION ALL
SELECT 'stored_sessions', count(*) FROM stored_sessions"""

URLS_PER_WINDOW = """
SELECT window_start, window_end, count(*) AS records FROM stored_page_views
GROUP BY ALL ORDER BY window_start DESC, window_end DESC LIMIT 5"""

MINUTE_HISTOGRAM = """
SELECT CAST(minute(window_start) AS INTEGER) AS minute, count(*) AS records FROM stored_page_views GROUP BY ALL"""

USER_RETENTION = EVENTS_CTE + """,
  active AS (
    SELECT user_id, CAST(event_time AS DATE) AS day FROM ev WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    UNION
    SELECT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) FROM activity_lake
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
  users AS (SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id),
  sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM users GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_number, count(*) AS active_users, cohort_size,
       count(*) / cohort_size AS retention
FROM active JOIN users USING (user_id) JOIN sizes USING (cohort_date)
GROUP BY cohort_date, day, cohort_size"""

PAGE_TRANSITIONS = EVENTS_CTE + """,
  views AS (SELECT DISTINCT user_id, event_time, page_url FROM ev
            WHERE event_type = 'page_view' AND event_time IS NOT NULL AND user_id IS NOT NULL AND page_url IS NOT NULL),
  moves AS (SELECT user_id, page_url AS from_page, lead(page_url) OVER w AS to_page,
                   epoch_us(lead(event_time) OVER w) - epoch_us(event_time) AS stay
            FROM views WINDOW w AS (PARTITION BY user_id ORDER BY event_time, page_url))
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT user_id) AS users, avg(stay) / 1e6 AS avg_seconds
FROM moves WHERE stay <= 900000000
GROUP BY from_page, to_page"""

DEDUPLICATED_EVENTS = EVENTS_CTE.replace("SELECT *,", "SELECT *, CASE WHEN event_time IS NULL THEN NULL ELSE payload END AS same,") + """
SELECT "partition", "offset", event_time, user_id, page_url, event_type, event_date, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY same ORDER BY arrival, "partition", "offset") AS place,
         CASE WHEN same IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY same) END AS copies
  FROM ev)
WHERE place = 1 OR same IS NULL"""

WATERMARK_LAG = EVENTS_CTE + """,
  minutes AS (SELECT date_trunc('minute', arrival AT TIME ZONE 'UTC') AS window_start, count(event_time) AS events,
                     max(event_time) AS latest
              FROM ev GROUP BY ALL),
  marks AS (SELECT window_start, events, max(latest) OVER (ORDER BY window_start) - INTERVAL 2 MINUTE AS watermark
            FROM minutes),
  rows AS (SELECT *, lag(watermark) OVER (ORDER BY window_start) AS previous FROM marks)
SELECT window_start, events, watermark,
       (epoch_us(window_start + INTERVAL 1 MINUTE) - epoch_us(watermark)) / 1e6 AS lag_seconds,
       (SELECT count(*) FROM ev WHERE date_trunc('minute', arrival AT TIME ZONE 'UTC') = rows.window_start
                                  AND event_time <= rows.previous) AS behind_events
FROM rows"""

RECONCILE_PAGE_VIEWS = """
WITH recount AS (SELECT * FROM (""" + PAGE_VIEW_COUNTS + """
  ) WHERE page_url IS NOT NULL)
SELECT window_start, window_end, page_url, 'missing' AS status, NULL AS stored_count, view_count AS recounted_count
FROM recount ANTI JOIN stored_page_views USING (window_start, window_end, page_url)
UNION ALL
SELECT window_start, window_end, page_url, 'unexpected', view_count, NULL
FROM stored_page_views ANTI JOIN recount USING (window_start, window_end, page_url)
UNION ALL
SELECT window_start, window_end, page_url, 'different', s.view_count, r.view_count
FROM stored_page_views s JOIN recount r USING (window_start, window_end, page_url)
WHERE s.view_count IS DISTINCT FROM r.view_count"""

# Expected SQL per job name.
EVENTS_WITH_SESSION = EVENTS_CTE + """,
  a AS (SELECT * FROM ev WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
  brk AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS b
          FROM a WINDOW w AS (PARTITION BY user_id ORDER BY event_time, "partition", "offset")),
  grp AS (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY event_time, "partition", "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM brk)
SELECT "partition", "offset", event_time, user_id, page_url, event_type, min(event_time) OVER (PARTITION BY user_id, sid) AS session_start,
       row_number() OVER (PARTITION BY user_id, sid ORDER BY event_time, "partition", "offset") AS event_number FROM grp
UNION ALL
SELECT "partition", "offset", event_time, user_id, page_url, event_type, NULL, NULL FROM ev WHERE event_time IS NULL OR user_id IS NULL"""

_SESSIONS_OF = """
  {0}_brk AS (SELECT *, CASE WHEN event_time <= lag(event_time) OVER w + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS b
              FROM {0} WINDOW w AS (PARTITION BY user_id ORDER BY event_time)),
  {0}_grp AS (SELECT *, sum(b) OVER (PARTITION BY user_id ORDER BY event_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM {0}_brk),
  {0}_sessions AS (SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS event_count,
                          epoch(date_trunc('second', max(event_time)))::BIGINT
                            - epoch(date_trunc('second', min(event_time)))::BIGINT AS duration_seconds
                   FROM {0}_grp GROUP BY user_id, sid)"""

SESSION_CORRECTIONS = EVENTS_CTE + """,
  whole AS (SELECT user_id, event_time, arrival FROM ev WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
  punctual AS (SELECT * FROM whole WHERE arrival::TIMESTAMPTZ AT TIME ZONE 'UTC' - event_time <= INTERVAL 15 MINUTE),""" + ",".join(
    _SESSIONS_OF.format(name) for name in ("whole", "punctual")
) + """
SELECT coalesce(n.user_id, o.user_id) AS user_id, coalesce(n.first_time, o.first_time) AS first_time,
       CASE WHEN o.user_id IS NULL THEN 'added' WHEN n.user_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(n.last_time, o.last_time) AS last_time, coalesce(n.event_count, o.event_count) AS event_count,
       coalesce(n.duration_seconds, o.duration_seconds) AS duration_seconds
FROM whole_sessions n FULL JOIN punctual_sessions o ON n.user_id = o.user_id AND n.first_time = o.first_time
WHERE n.user_id IS NULL OR o.user_id IS NULL OR n.last_time <> o.last_time OR n.event_count <> o.event_count"""

PAGE_FUNNEL = EVENTS_CTE + """,
  v AS (SELECT DISTINCT user_id, event_time, regexp_extract(page_url, '^[^?#]*') AS page
        FROM ev WHERE event_type = 'page_view' AND event_time IS NOT NULL AND user_id IS NOT NULL AND page_url IS NOT NULL),
  a AS (SELECT * FROM v WHERE page = 'https://www.larkfield-outfitters.test/products'),
  b AS (SELECT * FROM v WHERE page = 'https://www.larkfield-outfitters.test/cart'),
  c AS (SELECT * FROM v WHERE page = 'https://www.larkfield-outfitters.test/checkout'),
  reached AS (
    SELECT a.user_id, CAST(a.event_time AS DATE) AS event_date, 1 AS step FROM a
    UNION SELECT a.user_id, CAST(a.event_time AS DATE), 2
          FROM a JOIN b ON a.user_id = b.user_id AND b.event_time > a.event_time AND b.event_time <= a.event_time + INTERVAL 60 MINUTE
    UNION SELECT a.user_id, CAST(a.event_time AS DATE), 3
          FROM a JOIN b ON a.user_id = b.user_id AND b.event_time > a.event_time
                 JOIN c ON a.user_id = c.user_id AND c.event_time > b.event_time AND c.event_time <= a.event_time + INTERVAL 60 MINUTE),
  days AS (SELECT event_date, count(*) AS first FROM reached WHERE step = 1 GROUP BY ALL)
SELECT d.event_date, s.step, count(r.user_id) AS users, count(r.user_id) / d.first AS share
FROM days d CROSS JOIN (VALUES (1), (2), (3)) s(step) LEFT JOIN reached r ON r.event_date = d.event_date AND r.step = s.step
GROUP BY d.event_date, s.step, d.first"""

USERS_BY_DATE_RANGE = EVENTS_CTE + """,
  seen AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM ev WHERE event_time IS NOT NULL AND user_id IS NOT NULL
           UNION SELECT user_id, CAST(event_time::TIMESTAMPTZ AT TIME ZONE 'UTC' AS DATE) FROM activity_lake
                 WHERE event_time IS NOT NULL AND user_id IS NOT NULL),
  days AS (SELECT DISTINCT day FROM seen)
SELECT f.day AS first_date, l.day AS last_date, count(DISTINCT s.user_id) AS users
FROM days f JOIN days l ON f.day <= l.day JOIN seen s ON s.day BETWEEN f.day AND l.day GROUP BY ALL"""

SECTION_AUDIENCE_OVERLAP = EVENTS_CTE + """,
  v AS (SELECT DISTINCT user_id, coalesce(string_split(regexp_extract(page_url, '^[^?#]*'), '/')[4], '') AS section
        FROM ev WHERE event_type = 'page_view' AND event_time IS NOT NULL AND user_id IS NOT NULL AND page_url IS NOT NULL),
  sizes AS (SELECT section, count(*) AS size FROM v GROUP BY ALL),
  pairs AS (SELECT a.section AS section_a, b.section AS section_b, count(*) AS shared_users
            FROM v a JOIN v b ON a.user_id = b.user_id AND a.section < b.section GROUP BY ALL)
SELECT section_a, section_b, a.size AS users_a, b.size AS users_b, shared_users, shared_users / (a.size + b.size - shared_users) AS overlap
FROM pairs JOIN sizes a ON a.section = section_a JOIN sizes b ON b.section = section_b"""

_ERASED = "('user_7', 'USER_7', ' user_7 ', 'user_10003')"

ERASE_USERS = f"""
SELECT 'activity_lake' AS table_name, event_date, count(*) FILTER (WHERE user_id IN {_ERASED}) AS erased_rows,
       count(*) FILTER (WHERE user_id IS NULL OR user_id NOT IN {_ERASED}) AS kept_rows
FROM activity_lake GROUP BY event_date
UNION ALL
SELECT 'stored_sessions', NULL, count(*) FILTER (WHERE user_id IN {_ERASED}), count(*) FILTER (WHERE user_id NOT IN {_ERASED})
FROM stored_sessions"""

BY_JOB = {
    "erase_users": ERASE_USERS,
    "events_with_session": EVENTS_WITH_SESSION,
    "session_corrections": SESSION_CORRECTIONS,
    "page_funnel": PAGE_FUNNEL,
    "users_by_date_range": USERS_BY_DATE_RANGE,
    "section_audience_overlap": SECTION_AUDIENCE_OVERLAP,
    "ingest_events": INGEST_EVENTS,
    "validate_events": VALIDATE_EVENTS,
    "rejects_per_minute": REJECTS_PER_MINUTE,
    "late_arrivals": LATE_ARRIVALS,
    "late_arrivals_per_minute": LATE_ARRIVALS_PER_MINUTE,
    "unknown_event_types": UNKNOWN_EVENT_TYPES,
    "page_view_counts": PAGE_VIEW_COUNTS,
    "page_view_counts_hourly": PAGE_VIEW_COUNTS_HOURLY,
    "top_pages_per_hour": TOP_PAGES_PER_HOUR,
    "active_users_exact": ACTIVE_USERS_EXACT,
    "recent_active_users": RECENT_ACTIVE_USERS,
    "user_sessions": USER_SESSIONS,
    "user_sessions_12h_gap": USER_SESSIONS_12H_GAP,
    "latest_user_sessions": LATEST_USER_SESSIONS,
    "session_duration_audit": SESSION_DURATION_AUDIT,
    "user_lifetime_span": USER_LIFETIME_SPAN,
    "activity_sessions": ACTIVITY_SESSIONS,
    "paired_sessions": PAIRED_SESSIONS,
    "paired_session_outcomes": PAIRED_SESSION_OUTCOMES,
    "replay_enriched_topic": REPLAY_ENRICHED_TOPIC,
    "feed_metrics": FEED_METRICS,
    "replay_feed_page_views": REPLAY_FEED_PAGE_VIEWS,
    "enriched_feed_roundtrip": ENRICHED_FEED_ROUNDTRIP,
    "read_lake_range": READ_LAKE_RANGE,
    "page_views_from_lake": PAGE_VIEWS_FROM_LAKE,
    "active_users_from_lake": ACTIVE_USERS_FROM_LAKE,
    "sessions_from_lake": SESSIONS_FROM_LAKE,
    "backfill_results_from_lake": BACKFILL_RESULTS_FROM_LAKE,
    "upsert_page_view_counts": UPSERT_PAGE_VIEW_COUNTS,
    "upsert_latest_sessions": UPSERT_LATEST_SESSIONS,
    "insert_if_absent_pages": INSERT_IF_ABSENT_PAGES,
    "export_results_csv": EXPORT_RESULTS_CSV,
    "result_audit": RESULT_AUDIT,
    "result_audit_sessions": RESULT_AUDIT_SESSIONS,
    "recent_page_views": RECENT_PAGE_VIEWS,
    "recent_sessions": RECENT_SESSIONS,
    "result_row_counts": RESULT_ROW_COUNTS,
    "urls_per_window": URLS_PER_WINDOW,
    "minute_histogram": MINUTE_HISTOGRAM,
    "user_retention": USER_RETENTION,
    "page_transitions": PAGE_TRANSITIONS,
    "deduplicated_events": DEDUPLICATED_EVENTS,
    "watermark_lag": WATERMARK_LAG,
    "reconcile_page_views": RECONCILE_PAGE_VIEWS,
}
