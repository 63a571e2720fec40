"""Near-duplicate documents by SimHash and multi-index hashing.

A document's fingerprint has a bit set where most hashes of its word shingles
have it. Fingerprints that differ in few bits must nearly agree in one of their
segments. So each fingerprint is stored under the value of each segment and
looked up under all values within a small distance of its own; the matches are
kept if the whole fingerprints are close enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import components
from eventide.llm.text import looked_up, stored
from eventide.sources.tables import read_table

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
#: Widths of the segments, from the lowest bit. Tables far above 10^8 distinct
#: fingerprints are better served by two segments of 32 bits.
SEGMENTS = (21, 21, 22)
#: Shingles whose bits are counted at a time, which bounds memory for long texts.
BLOCK = 1 << 16
#: Nodes whose connections a task remembers. Beyond that it starts afresh and passes on some links too many.
MOST_REMEMBERED = 1 << 20


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: max(1, len(tokens) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(tokens)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        pairs = zip(starts[at : at + BLOCK], ends[at : at + BLOCK])
        hashes = np.array([digest(joined[s:e], SEED) for s, e in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_key, fingerprint) of every row; the key is a hash of the text."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.int64())], ["doc_id", "text_key", "fingerprint"])

    columns = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary"))
    return columns.mapInArrow(batches, "doc_id long, text_key long, fingerprint long")


def _radii(most_bits: int, segments: int) -> list[int]:
    """How far to search in each segment.

    If every segment differed by more than its radius, the whole would differ
    by at least the sum of (radius + 1), which is one more than allowed.
    """
    spare = most_bits + 1 - segments
    return [max(-1, (spare + segments - 1 - k) // segments) for k in range(segments)]


def close_pairs(found: DataFrame, most_bits: int = MOST_BITS, segments: tuple[int, ...] = SEGMENTS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``most_bits`` bits.

    A pair that agrees in several segments comes once for each.
    """
    low, stores, probes = 0, [], []
    for place, (width, radius) in enumerate(zip(segments, _radii(most_bits, len(segments)), strict=True)):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << width) - 1))
        low += width
        if radius < 0:
            continue
        ball = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        stores.append(F.struct(F.lit(place).alias("segment"), value.alias("value")))
        probes.append(_ball(place, value, ball))
    table = found.select(F.col("fingerprint").alias("b"), F.explode(F.array(*stores)).alias("at"))
    lookups = found.select(F.col("fingerprint").alias("a"), F.explode(F.concat(*probes)).alias("at"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    flat = lambda side, name: side.select(name, "at.segment", "at.value")
    return flat(lookups, "a").alias("l").join(
        flat(table, "b").alias("t"), (F.col("l.segment") == F.col("t.segment")) & (F.col("l.value") == F.col("t.value")) & near
    ).select("a", "b")


def spanning_links(pairs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that keep connected what the pairs connect.

    Each task remembers which nodes its pairs have connected so far and passes
    on only pairs that connect more. So a group of near-copies leaves a task
    with fewer links than it has members, not with all of its pairs.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def top(node: int) -> int:
            while (higher := above.get(node, node)) != node:
                above[node] = node = above.get(higher, higher)
            return node

        for batch in batches:
            if len(above) > MOST_REMEMBERED:
                above.clear()
            kept = []
            for a, b in zip(*(column.to_pylist() for column in batch.columns)):
                if above.get(a, a) != above.get(b, b) and (first := top(a)) != (second := top(b)):
                    above[max(first, second)] = min(first, second)
                    kept.append((a, b))
            yield pa.record_batch([pa.array([pair[k] for pair in kept], pa.int64()) for k in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(links, "a long, b long")


def _ball(place: int, value: Column, masks: list[int]) -> Column:
    flips = F.array(*(F.lit(m).cast("long") for m in masks))
    return F.transform(flips, lambda m: F.struct(F.lit(place).alias("segment"), value.bitwiseXOR(m).alias("value")))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS, segments: tuple[int, ...] = SEGMENTS
) -> DataFrame:
    """(doc_id, text_key, fingerprint, component_id) of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``most_bits`` bits; ``component_id`` is the smallest ``doc_id`` reachable
    through links. Null and empty texts have fingerprint 0 and are linked like
    any others. Rows without a ``doc_id`` take part; a component of only such
    rows has no id. Equal fingerprints are searched once.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(spanning_links(close_pairs(distinct.select("fingerprint"), most_bits, segments)))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = stored(rooted, "rooted")
    named = looked_up(rooted, rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    named = stored(named.select("fingerprint", "root", "component_id"), "groups")
    return looked_up(found, named, "fingerprint").select(
        "doc_id", "text_key", "fingerprint", "root", "component_id"
    )


def keep_one_per_group(docs: DataFrame, **options) -> DataFrame:
    """The documents of ``docs`` without near-duplicates: of each group, the row with the smallest ``doc_id``."""
    groups = near_duplicates(docs, **options)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = groups.groupBy("root").agg(F.min(first).alias("first")).select("first.doc_id", "first.text_key")
    keyed = docs.withColumns({"__id": F.coalesce("doc_id", F.lit(0)), "__null": F.col("doc_id").isNull(), "__text": F.xxhash64("text")})
    keys = ["__id", "__null", "__text"]
    chosen = kept.select(
        F.coalesce("doc_id", F.lit(0)).alias("__id"), F.col("doc_id").isNull().alias("__null"), F.col("text_key").alias("__text")
    )
    return keyed.join(chosen, keys).dropDuplicates(keys).select(*(f"`{c}`" for c in docs.columns))


def document_fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
