"""Finding benchmark items inside long documents.

A test item is short and a document may be long, so what counts is how much of
the item the document holds, not how alike the two are. Items are sized by
their number of shingles. If a document holds the required share of an item,
only a few of the item's shingles can be missing, so one of slightly more than
that few must be present, whichever are chosen. Each item is therefore looked
up by that many of its smallest hashes: a MinHash sketch whose length follows
the item's size and that can't miss. The documents found are then compared with
the item shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import stored, whole_text
from eventide.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SHARE = 0.8


def plain_words(text: Column | str) -> Column:
    """Words in lower case without punctuation, so that retyped passages still match."""
    return F.array_remove(F.split(F.lower(whole_text(text)), "[^\\p{L}\\p{N}]+"), "")


def _starts(tokens: Column, length: int) -> Column:
    """Places where a shingle begins, from 1; none if there are too few words."""
    last = F.size(tokens) - length + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def shingles(tokens: Column, length: int = SHINGLE_WORDS) -> Column:
    """The distinct runs of ``length`` words, joined by spaces."""
    return F.array_distinct(F.transform(_starts(tokens, length), lambda i: F.array_join(F.slice(tokens, i, length), " ")))


def shingle_hashes(tokens: Column, length: int = SHINGLE_WORDS) -> Column:
    """A 64-bit hash of every run of ``length`` words."""
    return F.transform(_starts(tokens, length), lambda i: F.xxhash64(*(F.get(tokens, i + k - 1) for k in range(length))))


def contaminated(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE, least_words: int = 1) -> DataFrame:
    """Pairs (doc_id, item_id, n_shingles, n_found, share) where the document holds the item.

    ``share`` is the part of the item's distinct five-word shingles that the
    document also has. An item of fewer than five words is a single shingle,
    which the document must hold whole; items under ``least_words`` words are
    not searched. Null and empty texts hold nothing. Rows without an id are
    left out. Repeated rows give one pair. Items of the same words are searched
    once, and each of them is found.
    """
    named = items.filter("item_id IS NOT NULL").select("item_id", plain_words("text").alias("words"))
    named = named.filter(F.size("words") >= max(1, least_words))
    cut = lambda of: F.coalesce(*(F.when(F.size("words") == n, of(F.col("words"), n)) for n in range(1, SHINGLE_WORDS)), of(F.col("words")))
    sized = named.select("words").distinct().select(
        "words", F.monotonically_increasing_id().alias("passage"), cut(shingles).alias("wanted"), F.array_distinct(cut(shingle_hashes)).alias("hashes")
    )
    sized = stored(sized, "items")
    members = named.join(sized.select("words", "passage"), "words").select("passage", "item_id").distinct()
    most_missing = F.size("hashes") - F.ceil(F.size("hashes") * least_share - 1e-9)
    sketch = F.slice(F.array_sort("hashes"), 1, most_missing.cast("int") + 1)
    index = sized.select(F.explode(sketch).alias("hash"), "passage")
    # Documents are cut into short shingles only for items of that length.
    lengths = [row[0] for row in sized.select(F.least(F.size("words"), F.lit(SHINGLE_WORDS))).distinct().collect()] or [SHINGLE_WORDS]
    each = lambda of: F.concat(*(of(F.col("words"), n) for n in sorted(lengths)))

    row = ["doc_id", "text_key"]
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # The words are a column of their own, else each shingle would split the text again.
    in_words = lambda rows: rows.select(*row, plain_words("text").alias("words"))
    hashed = in_words(known).select(*row, F.explode(each(shingle_hashes)).alias("hash"))
    found = stored(hashed.join(index, "hash").select(*row, "passage").distinct(), "candidates")

    # A document's shingles are listed once, however many items it may hold.
    suspects = known.join(found.select(*row).distinct(), row, "left_semi")
    wanted = sized.select("passage", F.size("wanted").alias("n_shingles"), F.explode("wanted").alias("shingle"))
    held = in_words(suspects).select(*row, F.explode(each(shingles)).alias("shingle"))
    held = held.join(wanted.select("shingle").distinct(), "shingle", "left_semi").distinct()
    counted = found.join(wanted, "passage").join(held, [*row, "shingle"]).groupBy(*row, "passage", "n_shingles")
    shared = counted.agg(F.count("*").cast("int").alias("n_found")).withColumn("share", F.col("n_found") / F.col("n_shingles"))
    return shared.filter(F.col("share") >= least_share).join(members, "passage").groupBy("doc_id", "item_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"), F.max("share").alias("share")
    )


def without_items(docs: DataFrame, items: DataFrame, least_share: float = LEAST_SHARE, least_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that hold no item, judged by their text alone, with or without an id.

    Items of fewer than five words are passed over unless ``least_words`` says
    otherwise: a benchmark's "yes" would take most clean documents along.
    """
    key = F.xxhash64("text")
    texts = docs.select(key.alias("doc_id"), "text")
    found = stored(contaminated(texts, items, least_share, least_words).select(F.col("doc_id").alias("__text")).distinct(), "contaminated")
    return docs.withColumn("__text", key).join(found, "__text", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
