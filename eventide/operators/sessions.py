"""Sessions cut by inactivity gaps, and start/end marker pairing.

Batch sessionization never sorts one user's events in a single task. A
session breaks where two consecutive events of a user are more than ``gap``
apart. If time is cut into buckets no wider than ``gap``, two events in the
same bucket are less than ``gap`` apart, so a break can only fall between
the last event of one non-empty bucket and the first of the next. Events
therefore collapse into one row per (user, bucket) with a partial
aggregate before any shuffle, and only those rows - at most
``time span / gap`` per user, however busy the user - are ordered per user
to find the breaks. The result is exact, and an automated client sending a
third of all events costs no more than anyone else.

On streams the same rule is Spark's ``session_window`` with a watermark;
see ``eventide.streaming``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.events import SESSION_END, SESSION_START, duration_micros, epoch_seconds_between

MARKERS = (SESSION_START, SESSION_END)


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division, exact for negative values too."""
    d = F.lit(divisor)
    return ((value - F.pmod(value, d)) / d).cast("bigint")


def markers(events: DataFrame) -> DataFrame:
    """Timed start and end markers; other event types never touch a session."""
    return events.where(F.col("event_time").isNotNull() & F.col("event_type").isin(*MARKERS))


def _gap_runs(buckets: DataFrame, user: str, gap_us: int) -> DataFrame:
    """Number the runs of consecutive buckets of each user (``sid``)."""
    order = Window.partitionBy(user).orderBy("bucket")
    prev_last = F.lag("last_t").over(order)
    brk = F.when(
        prev_last.isNull() | ((F.unix_micros("first_t") - F.unix_micros(prev_last)) > F.lit(gap_us)), 1
    ).otherwise(0)
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return buckets.withColumn("brk", brk).withColumn("sid", F.sum("brk").over(running))


def marker_sessions(events: DataFrame, gap: str = "15 minutes", user: str = "user_id") -> DataFrame:
    """Complete marker sessions per user.

    Markers of one user are cut where two consecutive ones are more than
    ``gap`` apart (exactly ``gap`` does not cut). Each run reports its
    earliest start and latest end marker; runs lacking either are dropped.
    The duration is whole epoch seconds of end minus start, negative when
    the end precedes the start. A null user is a user of its own.
    """
    gap_us = duration_micros(gap)
    is_start = F.col("event_type") == F.lit(SESSION_START)
    is_end = F.col("event_type") == F.lit(SESSION_END)
    buckets = (
        markers(events)
        .groupBy(F.col(user), floor_div(F.unix_micros("event_time"), gap_us).alias("bucket"))
        .agg(
            F.min("event_time").alias("first_t"),
            F.max("event_time").alias("last_t"),
            F.min(F.when(is_start, F.col("event_time"))).alias("first_start"),
            F.max(F.when(is_end, F.col("event_time"))).alias("last_end"),
        )
    )
    runs = (
        _gap_runs(buckets, user, gap_us)
        .groupBy(user, "sid")
        .agg(
            F.min("first_start").alias("session_start_time"),
            F.max("last_end").alias("session_end_time"),
        )
        .where(F.col("session_start_time").isNotNull() & F.col("session_end_time").isNotNull())
    )
    return runs.select(
        F.col(user),
        "session_start_time",
        "session_end_time",
        epoch_seconds_between(F.col("session_start_time"), F.col("session_end_time")).alias(
            "session_duration_seconds"
        ),
    )


def activity_sessions(events: DataFrame, gap: str = "15 minutes", user: str = "user_id") -> DataFrame:
    """Inactivity sessions: every event keeps the session alive.

    Null users are left out. Reports first and last event time, the number
    of events (repeats count) and the whole-second duration.
    """
    gap_us = duration_micros(gap)
    buckets = (
        events.where(F.col("event_time").isNotNull() & F.col(user).isNotNull())
        .groupBy(F.col(user), floor_div(F.unix_micros("event_time"), gap_us).alias("bucket"))
        .agg(
            F.min("event_time").alias("first_t"),
            F.max("event_time").alias("last_t"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    runs = (
        _gap_runs(buckets, user, gap_us)
        .groupBy(user, "sid")
        .agg(
            F.min("first_t").alias("first_time"),
            F.max("last_t").alias("last_time"),
            F.sum("n").cast("bigint").alias("event_count"),
        )
    )
    return runs.select(
        F.col(user),
        "first_time",
        "last_time",
        "event_count",
        epoch_seconds_between(F.col("first_time"), F.col("last_time")).alias("duration_seconds"),
    )


def events_with_session(events: DataFrame, gap: str = "15 minutes", cell: str = "1 minute") -> DataFrame:
    """Every event with its activity session's start and its place in the session.

    ``events`` carry ``partition`` and ``offset``, which order events of equal
    times. ``session_start`` and ``event_number`` are null for events without a
    time or user. ``cell`` is at most ``gap``.

    Events are numbered within short time cells of a user. Where a cell's session
    began, and how many events came before the cell, is found from one row per
    cell and joined back, so a busy user is spread over many tasks.
    """
    gap_us, cell_us = duration_micros(gap), duration_micros(cell)
    known = F.col("event_time").isNotNull() & F.col("user_id").isNotNull()
    own_cell = floor_div(F.unix_micros("event_time"), cell_us)
    cells = (
        events.where(known)
        .groupBy("user_id", own_cell.alias("bucket"))
        .agg(F.min("event_time").alias("first_t"), F.max("event_time").alias("last_t"), F.count(F.lit(1)).alias("n"))
    )
    session = Window.partitionBy("user_id", "sid").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    starts = _gap_runs(cells, "user_id", gap_us).select(
        F.col("user_id").alias("_user"),
        F.col("bucket").alias("_bucket"),
        F.min("first_t").over(session).alias("session_start"),
        (F.sum("n").over(session) - F.col("n")).alias("_before"),
    )
    # Events without a session get a cell of their own, so they don't meet in one task.
    placed = events.withColumn("_cell", F.when(known, own_cell).otherwise(F.xxhash64("partition", "offset")))
    place = F.row_number().over(Window.partitionBy("user_id", "_cell").orderBy("event_time", "partition", "offset"))
    numbered = placed.withColumns({"_place": place, "_known": known})
    joined = numbered.join(starts, F.col("_known") & (F.col("user_id") == F.col("_user")) & (F.col("_cell") == F.col("_bucket")), "left")
    return joined.select(*events.columns, "session_start", (F.col("_before") + F.col("_place")).alias("event_number"))


def corrected_sessions(stored: DataFrame, late: DataFrame, gap: str = "15 minutes") -> DataFrame:
    """How late events change stored activity sessions, one row per changed session.

    ``stored`` has the columns of ``activity_sessions``, and so has the result,
    with ``change``: ``added``, ``changed``, or ``removed`` for a session that now
    is part of an earlier-starting one or starts earlier itself. Removed sessions
    keep their old values.

    Sessions are summaries that can be joined: the late events are cut into
    sessions among themselves, and each is joined with the stored sessions at most
    ``gap`` away. Only sessions of users with late events are read, and no event
    that is stored already.
    """
    gap_us = duration_micros(gap)
    fresh = activity_sessions(late, gap).withColumn("is_late", F.lit(True))
    touched = stored.join(fresh.select("user_id").distinct(), "user_id", "left_semi").withColumn("is_late", F.lit(False))
    both = touched.unionByName(fresh)
    in_order = Window.partitionBy("user_id").orderBy("first_time", "last_time")
    reach = F.max("last_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = reach.isNull() | (F.unix_micros("first_time") - F.unix_micros(reach) > gap_us)
    runs = both.withColumn("opens", opens.cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = (
        runs.groupBy("user_id", "run")
        .agg(
            F.min("first_time").alias("first"),
            F.max("last_time").alias("last"),
            F.sum("event_count").alias("events"),
            F.bool_or("is_late").alias("is_late"),
            F.collect_list(F.when(~F.col("is_late"), F.struct("first_time", "last_time", "event_count", "duration_seconds"))).alias("old"),
        )
        .where("is_late")
    )
    kept = F.exists("old", lambda session: session["first_time"] == F.col("first"))
    now = F.struct(
        F.when(kept, "changed").otherwise("added").alias("change"),
        F.col("first").alias("first_time"),
        F.col("last").alias("last_time"),
        F.col("events").alias("event_count"),
        epoch_seconds_between(F.col("first"), F.col("last")).alias("duration_seconds"),
    )
    gone = F.transform(
        F.filter("old", lambda session: session["first_time"] != F.col("first")),
        lambda session: F.struct(F.lit("removed").alias("change"), *(session[name].alias(name) for name in ("first_time", "last_time", "event_count", "duration_seconds"))),
    )
    changes = joined.select("user_id", F.explode(F.concat(F.array(now), gone)).alias("c"))
    return changes.select("user_id", "c.first_time", "c.change", "c.last_time", "c.event_count", "c.duration_seconds")


SESSION_COLUMNS = ("user_id", "session_start_time", "session_end_time", "session_duration_seconds")


def latest_per_user(sessions: DataFrame, user: str = "user_id") -> DataFrame:
    """One session per user: the latest start, then the latest end on ties.

    A ``max`` over a struct is an ordinary aggregate, so Spark reduces each
    task's rows first and the choice never depends on row or batch order.
    Null users are left out.
    """
    best = F.max(F.struct("session_start_time", "session_end_time", "session_duration_seconds"))
    return (
        sessions.where(F.col(user).isNotNull())
        .groupBy(user)
        .agg(best.alias("s"))
        .select(user, "s.session_start_time", "s.session_end_time", "s.session_duration_seconds")
    )


def lifetime_span(events: DataFrame, user: str = "user_id") -> DataFrame:
    """Per user, the first start marker and the last end marker, uncut."""
    first_start = F.min(F.when(F.col("event_type") == F.lit(SESSION_START), F.col("event_time")))
    last_end = F.max(F.when(F.col("event_type") == F.lit(SESSION_END), F.col("event_time")))
    spans = (
        markers(events).where(F.col(user).isNotNull())
        .groupBy(user)
        .agg(first_start.alias("first_start"), last_end.alias("last_end"))
    )
    return spans.select(
        user,
        "first_start",
        "last_end",
        epoch_seconds_between(F.col("first_start"), F.col("last_end")).alias("span_seconds"),
    )


PAIRED_STATUSES = ("completed", "restarted", "timed_out")


def classify_pair(start: Column, next_time: Column, next_is_end: Column, timeout_us: int) -> list[Column]:
    """Status, end time and duration of a start given its next marker."""
    within = next_time.isNotNull() & ((F.unix_micros(next_time) - F.unix_micros(start)) <= F.lit(timeout_us))
    status = (
        F.when(within & next_is_end, F.lit("completed"))
        .when(within, F.lit("restarted"))
        .otherwise(F.lit("timed_out"))
    )
    end_time = F.when(within & next_is_end, next_time)
    return [
        status.alias("status"),
        end_time.alias("end_time"),
        epoch_seconds_between(start, end_time).alias("duration_seconds"),
    ]


def paired_sessions(
    events: DataFrame, timeout: str = "15 minutes", bucket: str = "1 minute", user: str = "user_id"
) -> DataFrame:
    """Pair each start marker with the user's next marker.

    Markers are ordered by time, a start before an end at equal times;
    identical repeats count once. A start is ``completed`` when its next
    marker is an end at most ``timeout`` later, ``restarted`` when it is a
    start within ``timeout``, and ``timed_out`` otherwise. Ends that follow
    no start give no row. Null users are left out.

    The next marker is found within (user, ``bucket``) groups, and for the
    last marker of a bucket it is the first marker of the user's next
    non-empty bucket, so no task holds more than one user's markers of one
    bucket.
    """
    timeout_us = duration_micros(timeout)
    bucket_us = duration_micros(bucket)
    m = (
        markers(events).where(F.col(user).isNotNull())
        .select(
            F.col(user),
            "event_time",
            F.when(F.col("event_type") == F.lit(SESSION_START), 0).otherwise(1).alias("kind"),
        )
        .distinct()
        .withColumn("bucket", floor_div(F.unix_micros("event_time"), bucket_us))
    )
    # One pass over each (user, bucket) gives every marker its successor
    # within the bucket and marks the bucket's first marker.
    in_bucket = Window.partitionBy(user, "bucket").orderBy("event_time", "kind")
    ranked = m.select(
        "*",
        F.lead(F.struct("event_time", "kind")).over(in_bucket).alias("nxt"),
        F.row_number().over(in_bucket).alias("pos"),
    )
    with_next = ranked.where(F.col("kind") == 0)

    firsts = ranked.where(F.col("pos") == 1).select(user, "bucket", F.struct("event_time", "kind").alias("first"))
    by_bucket = Window.partitionBy(user).orderBy("bucket")
    following = firsts.select(user, "bucket", F.lead("first").over(by_bucket).alias("following"))

    paired = with_next.join(following, [user, "bucket"], "left").select(
        F.col(user),
        F.col("event_time").alias("start_time"),
        F.coalesce(F.col("nxt"), F.col("following")).alias("next"),
    )
    cols = classify_pair(
        F.col("start_time"), F.col("next.event_time"), F.col("next.kind") == F.lit(1), timeout_us
    )
    status, end_time, duration = cols
    return paired.select(user, "start_time", end_time, status, duration)
