"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores what was
measured and one bit per failed rule; a *policy* is a set of rules that
reject, so changing a policy or asking what a rule is worth reads the ledger
and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import whole_text, words
from eventide.sources.tables import read_table

#: Name and condition of each rule; a rule's place is its bit in ``failures``.
#: New rules go to the end, so that stored ledgers stay readable.
RULES = {
    "too_short": lambda m: m["n_words"] < 50,
    "repeated_phrases": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 10 * m["n_dup_lines"] > 3 * m["n_lines"],
    "capitals": lambda m: 2 * m["n_capitals"] > m["word_chars"],
}

#: Rules that reject, by policy version.
POLICIES = {
    1: ("too_short", "repeated_phrases"),
    2: ("too_short", "repeated_phrases", "symbols", "repeated_lines", "capitals"),
}
BASE_POLICY = 1
LATEST_POLICY = 2

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def _repeat_words(tokens: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    Only documents that do repeat a window pay for sorting them.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.struct(F.concat_ws(" ", F.slice(tokens, i + 1, 3)).alias("window"), i.alias("start")),
    )

    def covered(ordered: Column) -> Column:
        repeated = F.filter(
            ordered,
            lambda x, i: F.coalesce(x["window"] == F.get(ordered, i - 1)["window"], F.lit(False))
            | F.coalesce(x["window"] == F.get(ordered, i + 1)["window"], F.lit(False)),
        )
        places = F.flatten(F.transform(repeated, lambda x: F.sequence(x["start"], x["start"] + 2)))
        return F.size(F.array_distinct(places))

    def counted(found: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(found, lambda x: x["window"])))
        return F.when(distinct == F.size(found), 0).otherwise(_let(F.array_sort(found), covered))

    return F.when(F.size(tokens) < 4, 0).otherwise(_let(windows, counted))


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _measures(text: Column, tokens: Column, lines: Column) -> Column:
    """Everything the rules look at, in the order of MEASURES."""
    found = (
        F.size(tokens),
        F.length(F.array_join(tokens, "")),
        F.length(text) - F.length(F.translate(text, "#*$%&|<>", "")),
        F.size(lines),
        F.size(lines) - F.size(F.array_distinct(lines)),
        _repeat_words(tokens),
        F.length(F.regexp_replace(text, "\\P{Lu}+", "")),
    )
    return F.struct(*(value.cast("long").alias(name) for name, value in zip(MEASURES, found, strict=True)))


def _failures(measures: Column) -> Column:
    """One bit for each rule that the measurements fail."""
    bits = (F.when(fails(measures), 1 << place).otherwise(0) for place, fails in enumerate(RULES.values()))
    return reduce(Column.bitwiseOR, bits).cast("long")


def ledger_entry(text: Column | str) -> Column:
    """Measurements and ``failures`` of a text, as one struct.

    Being a single expression, it is evaluated once per document wherever the
    optimizer puts a filter on it.
    """
    text = whole_text(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\t-\\r ]"))
    measured = _let(words(text), lambda tokens: _let(lines, lambda found: _measures(text, tokens, found)))
    return _let(measured, lambda m: F.struct(*(m[name].alias(name) for name in MEASURES), _failures(m).alias("failures")))


def quality_ledger(docs: DataFrame) -> DataFrame:
    """Add the measurements and the ``failures`` bits to every document.

    A null text counts as empty: it measures 0 throughout and fails
    ``too_short``. Repeated rows are judged alike. Columns of ``docs`` that
    have a measurement's name are replaced.
    """
    rest = [f"`{c}`" for c in docs.columns if c not in (*MEASURES, "failures")]
    return docs.select(*rest, ledger_entry("text").alias("__entry")).select(*rest, "__entry.*")


def passes(policy: int, failures: Column | str = "failures") -> Column:
    """Whether a document with these failure bits passes a policy."""
    failures = F.col(failures) if isinstance(failures, str) else failures
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: int = LATEST_POLICY) -> DataFrame:
    """What each rule of a policy rejects, and what it alone rejects.

    Rows are first counted per failure pattern, of which there are at most
    two to the number of rules, whatever the corpus holds.
    """
    bits = mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(bits)).alias("failed")).agg(F.count("*").alias("docs"))
    named = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(mask([rule])).alias("bit")) for rule in POLICIES[policy]))
    return (
        patterns.select("failed", "docs", F.explode(named).alias("of"))
        .groupBy(F.col("of.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.expr("failed & of.bit") != 0, F.col("docs")).otherwise(0)).alias("rejected"),
            F.sum(F.when(F.expr("failed = of.bit"), F.col("docs")).otherwise(0)).alias("rejected_alone"),
        )
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document."""
    return quality_ledger(read_table(spark, folder, "documents")).select(
        "doc_id",
        *MEASURES,
        "failures",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(LATEST_POLICY).alias("kept"),
    )
