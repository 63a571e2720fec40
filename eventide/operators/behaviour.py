"""What users do over time: coming back on later days, moving between pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.events import PAGE_VIEW, duration_micros
from eventide.operators.sessions import floor_div
from eventide.operators.windows import page_views

CLICK = "click"


def retention(activity: DataFrame) -> DataFrame:
    """Users of each first-seen day that were active again on each later day.

    Rows without a time or a user are left out; the empty string is a user.
    Repeated rows change nothing. Events are first reduced to one row per user
    and day, so a user's later rows number no more than the days covered.
    """
    days = (
        activity.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", F.to_date("event_time").alias("day"))
        .distinct()
    )
    first_seen = days.withColumn("cohort_date", F.min("day").over(Window.partitionBy("user_id")))
    active = first_seen.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # Every user of a cohort is active on its day 0.
    size = F.max(F.when(F.col("day_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active_users") / F.col("cohort_size"))


def page_transitions(events: DataFrame, gap: str = "15 minutes", cell: str = "2 hours") -> DataFrame:
    """Moves from one page view to the user's next, at most ``gap`` apart.

    Views without a user or URL are left out, and views equal in user, time and
    URL count once. A user's views are ordered by time, then URL.

    Each user's time line is cut into cells, so a user who sends a large share
    of all views is spread over many tasks. The views in the first ``gap`` of a
    cell are also given to the cell before, where they only end transitions;
    any view's successor is therefore in the view's own cell.
    """
    gap_us, cell_us = duration_micros(gap), duration_micros(cell)
    at = F.unix_micros("event_time")
    own = at - F.pmod(at, F.lit(cell_us))
    views = page_views(events).where(F.col("user_id").isNotNull() & F.col("page_url").isNotNull())
    cells = F.when(F.pmod(at, F.lit(cell_us)) < gap_us, F.array(own, own - cell_us)).otherwise(F.array(own))
    placed = (
        views.select("user_id", at.alias("at"), "page_url", own.alias("own"), F.explode(cells).alias("cell"))
        .repartition("user_id", "cell")
        .dropDuplicates(["user_id", "cell", "at", "page_url"])
    )
    in_order = Window.partitionBy("user_id", "cell").orderBy("at", "page_url")
    moves = placed.select(
        "user_id",
        F.col("page_url").alias("from_page"),
        F.lead("page_url").over(in_order).alias("to_page"),
        (F.lead("at").over(in_order) - F.col("at")).alias("stay"),
        (F.col("own") == F.col("cell")).alias("starts_here"),
    ).where(F.col("starts_here") & (F.col("stay") <= gap_us))
    return moves.groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("user_id").alias("users"),
        (F.sum("stay") / F.count(F.lit(1)) / 1e6).alias("avg_seconds"),
    )


def attribute_clicks(events: DataFrame, within: str = "10 minutes") -> DataFrame:
    """Each click with the user's last page view at most ``within`` before it.

    ``events`` carry ``partition`` and ``offset``. A view at the click's own time
    counts; of views at equal times the one with the largest URL is taken, a null
    URL being the smallest. Clicks and views without a time or user are left out.

    Each user's time line is cut into cells as long as ``within``. A view is also
    given to the next cell, so every click finds its view in its own cell.
    """
    reach = duration_micros(within)
    at = F.unix_micros("event_time")
    cell, is_click = floor_div(at, reach), F.col("event_type") == CLICK
    known = events.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull() & F.col("event_type").isin(CLICK, PAGE_VIEW))
    cells = F.when(is_click, F.array(cell)).otherwise(F.array(cell, cell + 1))
    placed = known.select("partition", "offset", "user_id", "event_time", "page_url", is_click.alias("is_click"), F.explode(cells).alias("cell"))
    so_far = Window.partitionBy("user_id", "cell").orderBy("event_time", "is_click", F.col("page_url").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    view = F.last(F.when(~F.col("is_click"), F.struct("event_time", "page_url")), ignorenulls=True).over(so_far)
    clicks = placed.withColumn("view", view).where("is_click")
    near = at - F.unix_micros("view.event_time") <= reach
    return clicks.select(
        "partition",
        "offset",
        "user_id",
        F.col("event_time").alias("click_time"),
        F.when(near, F.col("view.event_time")).alias("view_time"),
        F.when(near, F.col("view.page_url")).alias("view_url"),
    )


def _join_minutes(cells: DataFrame, group: list[str], within_us: int) -> DataFrame:
    """Let the time cells of each group complete each other's partial visits.

    A cell holds the latest first-step view (``s``), the latest one followed by a
    second-step view (``sc``), the earliest second-step view (``c``), the earliest
    third-step view (``k``) and the earliest one that follows a second-step view
    (``ck``), and whether steps two and three were reached inside it. Cells of one
    group join into one of the same shape, so the rule can be applied in levels.
    """
    before = Window.partitionBy(*group).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    seen = cells.withColumns({"s_before": F.max("s").over(before), "c_before": F.min("c").over(before)})
    seen = seen.withColumn("sc", F.greatest("sc", F.when(F.col("c").isNotNull(), F.col("s_before"))))
    seen = seen.withColumn("sc_before", F.max("sc").over(before))
    ended = F.least("ck", F.when(F.col("c_before").isNotNull(), F.col("k")))

    def reached(last: str, first: str) -> Column:
        return F.coalesce(F.col(last) - F.col(first) <= within_us, F.lit(False))

    return seen.groupBy(*group).agg(
        F.max("s").alias("s"),
        F.max("sc").alias("sc"),
        F.min("c").alias("c"),
        F.min("k").alias("k"),
        F.min(ended).alias("ck"),
        F.bool_or(F.col("two") | reached("c", "s_before")).alias("two"),
        F.bool_or(F.col("three") | reached("ck", "s_before") | reached("k", "sc_before")).alias("three"),
    )


def page_funnel(events: DataFrame, steps: tuple[str, str, str], within: str = "60 minutes") -> DataFrame:
    """Users per day who view three pages in order, the last at most ``within`` after the first.

    Each view must be strictly later than the one before, others may lie between,
    and the day is that of the first. A URL is compared up to its first ``?`` or
    ``#``. ``within`` is at most a day. Days without a first-step view are left out.

    Partial visits are joined within each minute of a user first, then over the
    minutes of a day, so no task sorts all views of one user.
    """
    within_us, day_us, minute_us = duration_micros(within), duration_micros("1 day"), duration_micros("1 minute")
    page = F.regexp_extract("page_url", "^[^?#]*", 0)
    at = F.unix_micros("event_time")
    views = page_views(events).where(F.col("user_id").isNotNull() & page.isin(*steps)).select("user_id", at.alias("at"), page.alias("page"))
    none, no = F.lit(None).cast("bigint"), F.lit(False)
    s, c, k = (F.when(F.col("page") == step, F.col("at")) for step in steps)
    cells = views.select(
        "user_id", "at", floor_div(F.col("at"), minute_us).alias("minute"),
        s.alias("s"), none.alias("sc"), c.alias("c"), none.alias("ck"), k.alias("k"), no.alias("two"), no.alias("three"),
    )
    minutes = _join_minutes(cells, ["user_id", "minute"], within_us).withColumn("at", F.col("minute") * minute_us)
    # Visits begun late in a day go on in the next one, whose early minutes can only end them.
    own = floor_div(F.col("at"), day_us)
    days = F.when(F.pmod("at", F.lit(day_us)) <= within_us, F.array(own, own - 1)).otherwise(F.array(own))
    placed = minutes.withColumn("day", F.explode(days))
    begins = F.col("day") == own
    placed = placed.withColumns({name: F.when(begins, F.col(name)) for name in ("s", "sc")} | {name: begins & F.col(name) for name in ("two", "three")})
    users = _join_minutes(placed, ["user_id", "day"], within_us).where("s IS NOT NULL")
    counts = users.groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("event_date")).agg(
        F.array(F.count("*"), F.count_if("two"), F.count_if("three")).alias("reached")
    )
    steps_of = counts.select("event_date", F.posexplode("reached").alias("place", "users"), F.col("reached")[0].alias("first"))
    return steps_of.select("event_date", (F.col("place") + 1).alias("step"), "users", (F.col("users") / F.col("first")).alias("share"))


def first_visits(activity: DataFrame) -> DataFrame:
    """(day, previous_day, users): how many users were active on a day, by the day they were last active before.

    ``previous_day`` is null for a user's first day. This small table answers how
    many distinct users any range of days had, see ``users_by_range``.
    """
    known = activity.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    days = known.select("user_id", F.to_date("event_time").alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    return days.select("day", previous.alias("previous_day")).groupBy("day", "previous_day").agg(F.count("*").alias("users"))


def users_by_range(visits: DataFrame) -> DataFrame:
    """Exact distinct users of every range of active days, from ``first_visits``.

    A user counts in a range on the first active day in it, which is the day whose
    previous one lies before the range.
    """
    # One row per calendar day, so one task can list the days up to each.
    upto = Window.orderBy("last_date").rowsBetween(Window.unboundedPreceding, 0)
    days = visits.select(F.col("day").alias("last_date")).distinct()
    ranges = days.withColumn("first_dates", F.collect_list("last_date").over(upto)).select("last_date", F.explode("first_dates").alias("first_date"))
    starts_here = F.col("previous_day").isNull() | (F.col("previous_day") < F.col("first_date"))
    new = ranges.join(visits, F.col("last_date") == F.col("day")).groupBy("first_date", "last_date").agg(
        F.coalesce(F.sum(F.when(starts_here, F.col("users"))), F.lit(0)).alias("new_users")
    )
    grown = F.sum("new_users").over(Window.partitionBy("first_date").orderBy("last_date").rowsBetween(Window.unboundedPreceding, 0))
    return new.select("first_date", "last_date", grown.alias("users"))


def section_overlap(events: DataFrame) -> DataFrame:
    """Users that each two sections of the site have in common.

    A view's section is the first part of its URL's path, empty for the home page.
    Users who saw the same sections are counted together before pairs are made, so
    the pairs grow with the number of different interests and not with the users.
    """
    path = F.regexp_extract("page_url", "^[^?#]*", 0)
    section = F.coalesce(F.get(F.split(path, "/"), F.lit(3)), F.lit(""))
    views = page_views(events).where(F.col("user_id").isNotNull() & F.col("page_url").isNotNull())
    interests = views.select("user_id", section.alias("section")).distinct().groupBy("user_id").agg(F.array_sort(F.collect_set("section")).alias("sections"))
    alike = interests.groupBy("sections").agg(F.count("*").alias("users"))
    sizes = alike.select(F.explode("sections").alias("section"), "users").groupBy("section").agg(F.sum("users").alias("size"))
    pairs = (
        alike.select("sections", F.explode("sections").alias("section_a"), "users")
        .select("section_a", F.explode(F.filter("sections", lambda other: other > F.col("section_a"))).alias("section_b"), "users")
        .groupBy("section_a", "section_b")
        .agg(F.sum("users").alias("shared_users"))
    )
    sized = pairs.join(sizes.select(F.col("section").alias("section_a"), F.col("size").alias("users_a")), "section_a").join(
        sizes.select(F.col("section").alias("section_b"), F.col("size").alias("users_b")), "section_b"
    )
    either = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return sized.select("section_a", "section_b", "users_a", "users_b", "shared_users", (F.col("shared_users") / either).alias("overlap"))
