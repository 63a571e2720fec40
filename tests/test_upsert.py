"""Keyed merges and versioned keyed tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators import upsert
from eventide.sources.keyed_table import KeyedTable

KV = "k string, v bigint"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_and_repeat(spark):
    target = spark.createDataFrame([("a", 1)], KV)
    batch = spark.createDataFrame([("a", 5), ("b", 2)], KV)
    once = upsert.merge_replace(target, batch, ["k"])
    assert rows(once) == [("a", 5), ("b", 2)]
    assert rows(upsert.merge_replace(once, batch, ["k"])) == rows(once)
    assert rows(upsert.merge_replace(once, spark.createDataFrame([], KV), ["k"])) == rows(once)


def test_null_keys_diverted(spark):
    batch = spark.createDataFrame([(None, 9), ("b", 2)], KV)
    ok, bad = upsert.divert_null_keys(batch, ["k"])
    merged = upsert.merge_replace(spark.createDataFrame([("a", 1)], KV), ok, ["k"])
    assert rows(merged) == [("a", 1), ("b", 2)]
    assert rows(bad) == [(None, 9)]


def test_insert_if_absent(spark):
    target = spark.createDataFrame([("a",)], "k string")
    batch = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    once = upsert.insert_if_absent(target, batch, ["k"])
    assert rows(once) == [("a",), ("b",)]
    assert rows(upsert.insert_if_absent(once, batch, ["k"])) == rows(once)


def test_newer_wins_in_any_order(spark):
    ddl = "user_id string, t bigint, note string"
    stored = spark.createDataFrame([("u", 10, "stored"), ("v", None, "null start"), ("w", 5, "kept")], ddl)
    older = spark.createDataFrame([("u", 5, "older"), ("v", 1, "fills null"), ("x", 1, "new user")], ddl)
    newer = spark.createDataFrame([("u", 20, "newer")], ddl)
    a = upsert.merge_if_newer(upsert.merge_if_newer(stored, older, "user_id", "t"), newer, "user_id", "t")
    b = upsert.merge_if_newer(upsert.merge_if_newer(stored, newer, "user_id", "t"), older, "user_id", "t")
    expected = [("u", 20, "newer"), ("v", 1, "fills null"), ("w", 5, "kept"), ("x", 1, "new user")]
    assert rows(a) == rows(b) == expected
    assert rows(upsert.merge_if_newer(a, newer, "user_id", "t")) == expected


def _replace(t, b):
    return upsert.merge_replace(t, b, ["k"])


def test_keyed_table_skips_replayed_batches(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"]).create(spark.createDataFrame([("a", 1)], KV))
    b1 = spark.createDataFrame([("a", 5), ("b", 2)], KV)
    b2 = spark.createDataFrame([("c", 3)], KV)
    table.merge(b1, _replace, "stream", 0)
    assert table.merge(b2, _replace, "stream", 1) == 2
    assert table.merge(b2, _replace, "stream", 1) == 2
    assert rows(table.read()) == [("a", 5), ("b", 2), ("c", 3)]
    assert len(table.commits()) == 3


def test_new_stream_on_an_old_table_is_seen(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"]).create(spark.createDataFrame([("a", 1)], KV))
    for batch_id in range(3):
        table.merge(spark.createDataFrame([("a", batch_id)], KV), _replace, "old", batch_id)
    table.merge(spark.createDataFrame([("a", 9)], KV), _replace, "new", 0)
    assert rows(table.read()) == [("a", 9)]


def test_backfill_between_two_batches_stays(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"]).create(spark.createDataFrame([("a", 1)], KV))
    table.merge(spark.createDataFrame([("b", 1)], KV), _replace, "stream", 0)
    table.merge(spark.createDataFrame([("c", 1)], KV), _replace)
    table.merge(spark.createDataFrame([("d", 1)], KV), _replace, "stream", 1)
    assert rows(table.read()) == [("a", 1), ("b", 1), ("c", 1), ("d", 1)]


def test_merge_writes_only_changes_and_compacts(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"]).create(spark.range(1000).selectExpr("cast(id as string) k", "id v"))
    table.merge(spark.createDataFrame([("7", 70), ("x", 1)], "k string, v bigint"), _replace)
    assert spark.read.parquet(table.commits()[-1].folder).count() == 2
    before = rows(table.read())
    table.compact()
    assert len(before) == 1001 and rows(table.read()) == before


def test_a_merge_reads_only_the_keys_of_its_batch(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"]).create(spark.range(1000).selectExpr("cast(id as string) k", "id v"))
    for value in range(3):
        table.merge(spark.createDataFrame([("7", value)], "k string, v bigint"), _replace)
    batch = F.broadcast(spark.createDataFrame([("7", 70)], KV))
    plan = table.read().join(batch.select("k"), ["k"], "left_semi")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("LeftSemi") and plan.count("LeftSemi") == len(table.live_commits())


def test_changes_committed_during_a_compaction_stay(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"]).create(spark.createDataFrame([("a", 1)], KV))
    table.merge(spark.createDataFrame([("a", 2)], KV), _replace)
    before = table.live_commits()
    table.merge(spark.createDataFrame([("a", 3)], KV), _replace)
    table._write(table._newest(before), "table", number=before[-1].number)
    assert rows(table.read()) == [("a", 3)]
