"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected the same number of times. The expected
copies are summed along the source, one random offset is added, and the
document is taken once for every whole number its stretch of the sum crosses.
Documents are summed in order of size, so what a source yields stays within
about one document of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.text import stored, words
from eventide.sources.tables import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix, as a share of all sizes.
SHARE = 1.5
#: The most a source may be repeated.
MOST = 2.0
#: Parts that documents of one source and size are split into while they are numbered.
SLICES = 64


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST
) -> DataFrame:
    """Add the target size to a table of (source, source_size).

    Targets are in proportion to the weights, but no source is asked for more
    than ``most`` times its size; what it can't give goes to the others by
    weight. Source ``s`` is full when the common level reaches
    ``most * size / weight``, so going through the sources in that order
    finds the level in one pass: it is the highest that leaves its source unfilled.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(by_name) - 1) % len(weights))
    levels = (
        sources.withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("wanted", F.least(F.lit(share), F.lit(most)) * F.sum("source_size").over(everything))
        .withColumn("given", F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        .withColumn("open", F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.col("wanted") - F.col("given")) / F.col("open"))
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(level, F.col("full_at")) * F.col("weight"))
    return levels.select(*sources.columns, target.alias("target"))


def _unit(*columns: Column) -> Column:
    """A number from 0 to below 1 that depends on the columns alone."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _rows_before(group: list[str], order: str) -> Column:
    """The sum of ``rows`` over earlier entries of the group."""
    earlier = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("rows").over(earlier), F.lit(0))


def take_copies(docs: DataFrame, size: Column, seed: int = 0, **targets) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents.

    ``copies`` says how often the mix takes the row: 0, 1 or up to ``most``.
    Null sources form one source of their own, the last. Rows of size 0 take
    part like any other; a source of only such rows gives nothing. Repeated
    rows count once each.

    Rows are numbered in small parts, by source, size and a hash, and the
    counts of the parts give each part its start. So a source that holds most
    rows is spread over many tasks.
    """
    rows = docs.withColumns(
        {
            "size": size.cast("long"),
            "__source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
            "__tie": F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)),
        }
    ).withColumn("__slice", F.pmod("__tie", F.lit(SLICES)))
    part = ["__source", "size", "__slice"]
    counts = stored(rows.groupBy("source", *part).agg(F.count("*").alias("rows")), "mix-counts")
    totals = counts.groupBy("source", "__source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    # First the sizes of a source are placed, then the slices of a size, so no task sees all parts of a source.
    sizes = counts.groupBy("__source", "size").agg(F.sum("rows").alias("rows"))
    firsts = sizes.select("__source", "size", _rows_before(["__source"], "size").alias("__first"))
    starts = (
        counts.select(*part, _rows_before(["__source", "size"], "__slice").alias("__before"))
        .join(firsts, ["__source", "size"])
        .select(*part, (F.col("__first") + F.col("__before")).alias("__start"))
        .join(source_targets(totals, **targets).drop("source"), "__source")
    )
    order = Window.partitionBy(*part).orderBy("__tie", *(["doc_id"] if "doc_id" in docs.columns else []))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    place = F.col("__start") + F.col("__place")
    offset = _unit(F.col("__source"), F.lit(seed))
    copies = F.floor(each * (place + 1) + offset) - F.floor(each * place + offset)
    return (
        rows.withColumn("__place", F.row_number().over(order) - 1)
        .join(starts, part)
        .withColumn("copies", copies)
        .select(*(f"`{c}`" for c in docs.columns if c not in MADE), *MADE)
    )


#: Columns that ``take_copies`` adds, replacing any of the same name.
MADE = ("size", "source_size", "target", "copies")


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged."""
    columns = [f"`{c}`" for c in docs.columns]
    packed = docs.select("source", F.struct(*columns).alias("__doc"), F.size(words("text")).alias("__words"))
    taken = take_copies(packed, F.col("__words"), seed, **targets).filter("copies > 0")
    return taken.select("__doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("__doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", F.size(words("text")).alias("__words"))
    return take_copies(sized, F.col("__words")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
