"""Writing the lake, reading date ranges, inventory and merged schemas."""

from __future__ import annotations

import datetime as dt

from eventide.plans.common import events
from eventide.plans.lake import backfill_results_from_lake, compact, inventory, page_views_from_lake, write_lake


def test_compaction_splits_large_dates(spark, odd, scratch):
    for _ in range(3):
        write_lake(events(spark, odd), f"{scratch}/lake")
    sizes = compact(spark, f"{scratch}/lake", f"{scratch}/out", small=0, file_bytes=500).collect()
    assert max(r.files_after for r in sizes) > 1
    assert all(r.files_after <= r.files_before for r in sizes)


def test_compacting_again_keeps_the_number_of_files(spark, sf001, scratch):
    for _ in range(4):
        write_lake(events(spark, sf001), f"{scratch}/0", files_per_date=12)
    limits = {"small": 24 << 10, "file_bytes": 12 << 10}
    counts = [{r.event_date: r.files_after for r in compact(spark, f"{scratch}/{i}", f"{scratch}/{i + 1}", **limits).collect()} for i in range(3)]
    assert counts[0] == counts[1] == counts[2] and max(counts[0].values()) > 1


def test_backfill_keeps_counts_without_a_url(spark, odd, scratch):
    backfill_results_from_lake(spark, odd, out=scratch)
    diverted = spark.read.parquet(f"{scratch}/page_view_counts-diverted")
    wanted = page_views_from_lake(spark, odd).where("page_url IS NULL")
    assert wanted.count() > 0 and diverted.exceptAll(wanted).count() == wanted.exceptAll(diverted).count() == 0
