"""URL filtering by host reputation.

Pages whose document carries a label are outcomes of their host. A host's rate
of bad outcomes is shrunk towards that of its registered domain, the domain's
towards that of its public suffix, and the suffix's towards the overall rate,
through beta-binomial priors whose strength is estimated from the data. A host
without outcomes is judged by the nearest of these levels that has some. A host
is blocked when even the lower bound of its posterior rate is too high. Rules
set by hand come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text import looked_up, stored
from eventide.sources.tables import read_table

#: Host and path prefixes judged by hand; the longest that fits wins.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: A host is blocked when its rate of bad pages is surely above this.
WORST_RATE = 0.5
#: Standard deviations between the posterior mean and its lower bound.
BOUND = 1.645
#: The most pages that a prior may be worth.
STRONGEST = 1e6
#: Second-level labels under which country registries sell names, as in ``co.uk``.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")
LEVELS = ("suffix", "domain", "host")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty without a ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def with_levels(pages: DataFrame) -> DataFrame:
    """Add the registered domain and public suffix of ``host``."""
    labels = F.split("host", "\\.")
    count = F.size(labels)
    registry = (F.length(F.get(labels, count - 1)) == 2) & F.get(labels, count - 2).isin(*REGISTRY_LABELS)
    depth = F.when(F.coalesce(registry, F.lit(False)), 2).otherwise(1)
    last = lambda n: F.array_join(F.slice(labels, F.greatest(count - n + 1, F.lit(1)), n), ".")
    return pages.withColumns({"suffix": last(depth), "domain": last(depth + 1)})


def ruled(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    fits = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        rule_host, _, start = rule.partition("/")
        hit = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(f"/{start}")
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(hit, value) if fits is None else fits.when(hit, value)
    return fits


def _strength(counts: DataFrame) -> float:
    """How many pages a prior is worth, from (n, bad, prior) of each child.

    Rates that vary no more than chance allows give a strong prior, rates that
    differ widely a weak one.
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    beyond = F.sum((F.col("bad") - F.col("n") * F.col("prior")) ** 2 - F.col("n") * chance)
    shared = beyond / F.nullif(F.sum(F.col("n") * (F.col("n") - 1) * chance), F.lit(0.0))
    found = counts.agg(shared.alias("shared")).first().shared
    return 1 / min(max(found or 0.0, 1 / STRONGEST), 0.5) - 1


def host_reputation(outcomes: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Posterior rate of bad pages for each host of (host, bad), and each further ``host`` of ``others``.

    Outcomes are counted per host first, so a host with most of the pages
    costs no more than any other. Outcomes that are null are left out; without
    any outcome the result is empty. An empty host belongs to no domain.
    """
    known = outcomes.filter("bad IS NOT NULL").groupBy("host")
    hosts = stored(
        with_levels(known.agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))), "host-outcomes"
    )
    found = hosts.agg(F.sum("bad") / F.sum("n")).first()[0]
    overall = found or 0.0
    parents, above, levels = None, [], []
    for level in LEVELS:
        counts = hosts.groupBy(*above, level).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        counts = counts.join(parents, above) if above else counts.withColumn("prior", F.lit(overall))
        strength = _strength(counts)
        rate = (F.col("bad") + F.col("prior") * strength) / (F.col("n") + strength)
        rated = counts.withColumn("rate", rate)
        above = [*above, level]
        parents = rated.select(*above, F.col("rate").alias("prior"))
        levels.append((rated.select(*above, F.struct("rate", (F.col("n") + strength).alias("worth")).alias(f"{level}_known")), strength))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (F.col("n") + strength + 1))
    own = rated.select("host", F.col("n").alias("outcomes"), "rate", (F.col("rate") - BOUND * spread).alias("lower_bound"))
    if others is None or found is None:
        return own
    return own.unionByName(_without_outcomes(others.join(hosts, "host", "left_anti"), overall, levels))


def _without_outcomes(hosts: DataFrame, overall: float, levels: list[tuple[DataFrame, float]]) -> DataFrame:
    """Judge hosts by their registered domain, else their public suffix, else all pages.

    A host may differ from its domain, and a domain from its suffix, as much as
    those with outcomes do. So the further away the level, the wider the bound.
    """
    (suffixes, of_suffix), (domains, of_domain), (_, of_host) = levels
    placed = with_levels(hosts.filter("host != ''").select("host").distinct())
    placed = placed.join(domains, ["suffix", "domain"], "left").join(suffixes, "suffix", "left")
    below_domain = of_host / (of_host + 1)
    below_suffix = below_domain * of_domain / (of_domain + 1)

    def firm(level: str, below: float) -> Column:
        worth = F.col(f"{level}_known.worth")
        return worth / (worth + 1) * below

    rate = F.coalesce("domain_known.rate", "suffix_known.rate", F.lit(overall))
    sure = F.coalesce(firm("domain", below_domain), firm("suffix", below_suffix), F.lit(below_suffix * of_suffix / (of_suffix + 1)))
    judged = placed.select("host", F.lit(0).cast("long").alias("outcomes"), rate.alias("rate"), sure.alias("sure"))
    spread = F.sqrt(F.col("rate") * (1 - F.col("rate")) * (1 - F.col("sure")))
    return judged.select("host", "outcomes", "rate", (F.col("rate") - BOUND * spread).alias("lower_bound"))


def judge_urls(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Judge every row of (url, ...), given outcomes of (url, bad).

    Adds host, path, rule, rate, lower_bound and verdict, replacing columns of
    those names. A null url has an empty host, which is allowed unless it has
    bad outcomes itself.
    """
    host, path = url_parts(F.col("url"))
    known = host_reputation(outcomes.select(host.alias("host"), "bad"), pages.select(host.alias("host")).distinct())
    parts = pages.drop("rule", "rate", "lower_bound", "verdict", "outcomes").withColumns({"host": host, "path": path})
    judged = looked_up(parts, stored(known, "host-reputation"), "host").withColumn("__rule", ruled(F.col("host"), F.col("path")))
    own = F.when(F.col("lower_bound") > WORST_RATE, "block").otherwise("allow")
    return judged.select(
        *parts.columns,
        F.col("__rule.rule").alias("rule"),
        "rate",
        "lower_bound",
        F.coalesce("__rule.verdict", own).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page.

    The first number in a page's path is the document it shows; the page turned
    out badly if that document is labelled poor or toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labels = read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("shown"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
    )
    shown = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1) AS bigint)")
    outcomes = pages.withColumn("shown", shown).join(labels, "shown").select("url", "bad")
    return judge_urls(pages, outcomes).select("page_id", "host", "path", "rule", "verdict", "rate", "lower_bound")
