"""Even shards through sampled splitters.

Keys are sampled in proportion to the size of their rows, the sample's
quantiles become boundaries, and rows are range-partitioned between them. The
key starts with a hash of the text, so equal texts lie side by side and share
a shard; only a text whose copies outweigh most of a shard is divided further.
The ranges' exact sizes are then dealt out evenly over the shards.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import stored, whole_text
from eventide.sources.tables import read_table

SHARDS = 24
#: Ranges made for each shard: more ranges, more even shards.
RANGES = 32
#: Keys sampled for each range. The driver holds SHARDS * RANGES * SAMPLES keys of 16 bytes.
SAMPLES = 16
LEAST_LONG = -(1 << 63)


def _longs(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def _search(group: Column, row: Column, splitters: list[tuple[int, int]]) -> Column:
    """How many splitters are at or below the key (group, row), by binary search."""
    if not splitters:
        return F.lit(0)
    groups, rows = _longs([g for g, _ in splitters]), _longs([r for _, r in splitters])
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]

    def step(found: Column, width: Column) -> Column:
        at = found + width - 1
        below = (F.get(groups, at) < group) | ((F.get(groups, at) == group) & (F.get(rows, at) <= row))
        return F.when(F.coalesce(below, F.lit(False)), found + width).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def splitters_of(keys: DataFrame, ranges: int, seed: int = 0) -> list[tuple[int, int]]:
    """Boundaries that cut rows of (group_key, row_key, size) into ranges of about equal size.

    A row is drawn with a chance in proportion to its size, from a hash of
    its key, so the same rows give the same boundaries.
    """
    total = keys.agg(F.sum("size")).first()[0]
    if not total:
        return []
    wanted = ranges * SAMPLES
    draw = F.pmod(F.xxhash64("group_key", "row_key", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    # A row as large as several steps between samples counts that often.
    times = F.floor(F.col("size") * F.lit(wanted / total) + draw).cast("long")
    drawn = keys.select("group_key", "row_key", times.alias("times")).filter("times > 0").groupBy("group_key", "row_key")
    sample = sorted((r.group_key, r.row_key, r.times) for r in drawn.agg(F.sum("times").alias("times")).collect())
    every = sum(times for *_, times in sample) / ranges
    splitters, passed = [], 0
    for group, row, times in sample:
        if (passed + times) // every > passed // every:
            splitters.append((group, row))
        passed += times
    return splitters


def assign_shards(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows of (group_key, row_key, size, ...).

    Shards get nearly equal total sizes. Rows of one ``group_key`` share a
    shard, unless the group alone would fill most of one. Slots count from 0
    in each shard without gaps. Equal rows are interchangeable. An empty table
    gives an empty table.
    """
    rows = stored(rows, "shard-keys")
    splitters = splitters_of(rows, shards * RANGES)
    # A group with this many boundaries inside it holds three quarters of a shard.
    overfull = [g for g, n in Counter(g for g, _ in splitters).items() if n >= 0.75 * RANGES]
    group, row = F.col("group_key"), F.col("row_key")
    piece = _search(group, row, splitters)
    home = _search(group, F.when(group.isin(overfull), row).otherwise(LEAST_LONG) if overfull else F.lit(LEAST_LONG), splitters)
    placed = rows.withColumns({"piece": piece, "home": home})

    # One row per range and its pieces, at most twice the number of ranges.
    pieces = placed.groupBy("home", "piece").agg(F.count("*").alias("rows"), F.sum("size").alias("size")).collect()
    sizes: dict[int, int] = defaultdict(int)
    for p in pieces:
        sizes[p.home] += p.size
    loads = [(0, shard) for shard in range(shards)]
    shard_of = {}
    for home_id, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(loads)
        shard_of[home_id] = shard
        heapq.heappush(loads, (load + size, shard))
    filled, table = [0] * shards, []
    for p in sorted(pieces, key=lambda p: (p.home, p.piece)):
        shard = shard_of[p.home]
        table.append((p.home, p.piece, shard, filled[shard]))
        filled[shard] += p.rows
    spark = rows.sparkSession
    starts = spark.createDataFrame(table, "home int, piece int, shard int, start long")
    order = Window.partitionBy("home", "piece").orderBy("group_key", "row_key", *(c for c in rows.columns if c not in ("group_key", "row_key")))
    return (
        placed.withColumn("place", F.row_number().over(order) - 1)
        .join(F.broadcast(starts), ["home", "piece"])
        .select(*rows.columns, "shard", (F.col("start") + F.col("place")).alias("slot"))
    )


def shard_keys(docs: DataFrame) -> DataFrame:
    """The key, size and checksum of every document.

    The size is the text's UTF-8 bytes plus 8 for its length; a null text counts as empty.
    """
    text = whole_text("text")
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("group_key"),
        F.xxhash64("doc_id").alias("row_key"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, by nearly equal bytes."""
    return assign_shards(shard_keys(read_table(spark, folder, "documents"))).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
