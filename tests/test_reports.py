"""Top-k reports, CSV export and result-table audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventide.operators import quality, reports
from eventide.plans.keyed import read_csv_lines, write_csv


def test_top_k_per_group_matches_plain_ranking(spark):
    df = spark.range(5000).select(
        (F.col("id") % 7).alias("g"), F.concat(F.lit("u"), F.col("id").cast("string")).alias("url"),
        ((F.col("id") * 7919) % 13).alias("n"),
    )
    order = [F.col("n").desc(), F.col("url").asc()]
    got = reports.top_k_per_group(df, ["g"], order, 5, ["url"], shards=4)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).where("rank <= 5")
    assert got.exceptAll(plain).count() == 0 and plain.exceptAll(got).count() == 0


def test_csv_export(spark, scratch):
    ddl = "window_start timestamp_ntz, window_end timestamp_ntz, page_url string, view_count bigint"
    t0 = dt.datetime(2024, 3, 4, 12, 0)
    table = spark.createDataFrame(
        [(t0, t0 + dt.timedelta(minutes=1), '/a,"b"', None),
         (t0 + dt.timedelta(microseconds=500000), t0, " /sp ", 3)], ddl
    )
    write_csv(table, f"{scratch}/csv")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/csv").collect())
    assert "window_start,window_end,page_url,view_count" in lines
    assert '2024-03-04 12:00:00,2024-03-04 12:01:00,"/a,""b""",' in lines
    assert "2024-03-04 12:00:00.5,2024-03-04 12:00:00, /sp ,3" in lines


def test_csv_lines_keep_line_breaks_within_a_record(spark, scratch):
    urls = ["/a\nb", '/q"\n,', "", None, " /sp "]
    write_csv(spark.createDataFrame([(u, i) for i, u in enumerate(urls)], "page_url string, n int").coalesce(1), f"{scratch}/csv")
    lines = {r.line for r in read_csv_lines(spark, f"{scratch}/csv", ("page_url", "n")).collect()}
    assert lines == {'"/a\nb",0', '"/q""\n,",1', '"",2', ",3", " /sp ,4"}


def test_page_view_audit(spark):
    ddl = "window_start timestamp_ntz, window_end timestamp_ntz, page_url string, view_count bigint"
    t = dt.datetime(2024, 3, 4, 12, 0)
    m = dt.timedelta(minutes=1)
    table = spark.createDataFrame(
        [(t, t + m, "/a", 1), (t, t + m, "/a", 2), (t + dt.timedelta(seconds=30), t + m * 1.5, "/b", None),
         (t, t + 5 * m, "/c", 4)], ddl
    )
    got = {r.rule: r.violations for r in quality.audit_page_views(table).collect()}
    assert got == {"width": 1, "alignment": 1, "null_key": 0, "duplicate_key": 2, "null_count": 1}


def test_session_audit(spark):
    ddl = "user_id string, session_start_time timestamp_ntz, session_end_time timestamp_ntz, session_duration_seconds bigint"
    t = dt.datetime(2024, 3, 4, 12, 0)
    table = spark.createDataFrame(
        [("a", t, t + dt.timedelta(seconds=10), 10), ("b", t, None, None), ("c", t, t, -5), ("c", t, t, 0)], ddl
    )
    got = {r.rule: r.violations for r in quality.audit_sessions(table).collect()}
    assert got == {"null_key": 0, "duplicate_key": 2, "null_end": 1, "negative": 1, "inconsistent": 1}


def test_empty_audit_has_five_zero_rows(spark):
    ddl = "user_id string, session_start_time timestamp_ntz, session_end_time timestamp_ntz, session_duration_seconds bigint"
    got = quality.audit_sessions(spark.createDataFrame([], ddl)).collect()
    assert len(got) == 5 and all(r.violations == 0 for r in got)
