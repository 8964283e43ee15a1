"""Filter urls by rules and by the reputation of their host.

Pages with a known outcome (good or bad) teach how often a host's pages are
good.  Most hosts have few such pages, so their rates are shrunk step by step:
the whole table is the prior of each suffix (``com``), a suffix that of its
registered domains, and a domain that of its hosts.  Each step has a Beta prior
whose strength is estimated from how much the rates of one level spread beyond
chance.  A host is blocked when even the upper bound of its rate is low, so
that too little evidence never blocks.  A host without known pages is judged by
what its domain, or else its suffix, says of a new host.

Everything is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import materialize
from . import tables

#: (verdict, host with its subdomains, start of the path)
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
#: Suffixes of two parts under which names are registered, as a pattern; others have
#: one part.  Countries use these names for schools, firms, offices and the like.
LONG_SUFFIXES = (r"(?:ac|co|com|edu|ed|firm|gen|go|gob|gov|gouv|govt|gv|id|ind|info|ltd|me|mil|ne|net|nhs|nic|nom|or|org|plc|police|res|sch|school|web)"
                 r"\.[a-z]{2}")
#: A host is blocked when its rate of good pages is below this ...
MIN_GOOD = 0.5
#: ... by this many standard deviations of the posterior.
BOUND_SD = 1.645
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_part(url: Column, group: int) -> Column:
    """Host (1, as written) or path (2); empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))


def with_host(pages: DataFrame, url: str = "url", long_suffixes: str = LONG_SUFFIXES) -> DataFrame:
    """Add host, its registered domain and suffix, and the path."""
    suffix = rf"(?:{long_suffixes}|[^.]*)$"
    return (pages.withColumn("host", F.translate(url_part(F.col(url), 1), UPPER, LOWER))
            .withColumn("path", url_part(F.col(url), 2))
            .withColumn("suffix", F.regexp_extract("host", rf"(?:^|\.)({suffix})", 1))
            .withColumn("domain", F.regexp_extract("host", rf"(?:^|\.)([^.]*\.{suffix})", 1)))


def matching_rule(host: Column, path: Column, rules=None) -> Column:
    """struct(rule, verdict) of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, start in sorted(rules or RULES, key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith(f".{on}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(on + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _strength(level: DataFrame, above: list[str]) -> float:
    """Pseudo-counts of the prior over the rates of one level's groups.

    They are 1 / rho - 1 for the correlation rho of outcomes within a group,
    by analysis of variance among the groups that share ``above``.
    """
    n, good = F.col("n"), F.col("good")
    parents = level.groupBy(*above).agg(
        F.count("*").alias("groups"), F.sum(n * n).alias("squares"), F.sum(good * good / n).alias("between"),
        F.sum("n").alias("n"), F.sum("good").alias("good"))
    s = parents.agg(F.sum("groups").alias("groups"), F.count("*").alias("parents"), F.sum("n").alias("n"),
                    F.sum("good").alias("good"), F.sum("between").alias("between"),
                    F.sum(good * good / n).alias("common"), F.sum(F.col("squares") / n).alias("squares")).first()
    if not s.n or s.groups == s.parents or s.n == s.groups:
        return 1.0
    within = (s.good - s.between) / (s.n - s.groups)
    between = (s.between - s.common) / (s.groups - s.parents)
    size = (s.n - s.squares) / (s.groups - s.parents)
    rho = (between - within) / max(between + (size - 1) * within, 1e-9)
    return 1 / min(max(rho, 1e-3), 0.9) - 1


def reputations(outcomes: DataFrame) -> DataFrame:
    """(host, rate, bound) from labelled pages (host, domain, suffix, good).

    ``rate`` is the posterior mean of the share of good pages and ``bound`` its
    upper bound.  Rows with a null outcome are ignored.  The rows ``domain/NAME``
    and ``suffix/NAME`` hold for hosts without labelled pages.
    """
    def above(level: DataFrame, strength: float, *keys: str) -> DataFrame:
        """Counts of the next level.  Outcomes of one group resemble each other,
        so many of them say little more of its neighbours than a few do."""
        counted = F.col("n") / (1 + (F.col("n") - 1) / (strength + 1))
        return level.groupBy(*keys).agg(F.sum(counted).alias("n"), F.sum(counted * F.col("good") / F.col("n")).alias("good"))
    hosts = materialize(
        outcomes.filter(F.col("good").isNotNull()).groupBy("suffix", "domain", "host")
        .agg(F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good")), "host_outcomes")
    of_host = _strength(hosts, ["suffix", "domain"])
    domains = materialize(above(hosts, of_host, "suffix", "domain"), "domain_outcomes")
    of_domain = _strength(domains, ["suffix"])
    suffixes = materialize(above(domains, of_domain, "suffix"), "suffix_outcomes")
    of_suffix = _strength(suffixes, [])
    whole = above(suffixes, of_suffix).first()
    rate = F.lit(whole.good / whole.n if whole.n else 0.5)
    suffixes = suffixes.select("suffix", _shrunk(rate, of_suffix).alias("above"), _spread(of_suffix).alias("spread"))
    domains = domains.join(suffixes.drop("spread"), "suffix").select(
        "suffix", "domain", _shrunk(F.col("above"), of_domain).alias("above"), _spread(of_domain).alias("spread"))
    own = hosts.join(domains.drop("spread"), ["suffix", "domain"]).select(
        "host", _shrunk(F.col("above"), of_host).alias("rate"), _spread(of_host).alias("spread"))

    def of_new(level: DataFrame, name: str, *strengths: float) -> DataFrame:
        """What a level says of a new host: each step down to it adds spread."""
        spread = F.col("spread")
        for strength in strengths:
            spread = spread + (1 - spread) / (strength + 1)
        # A name without letters is part of an IP address, or missing.
        return level.filter((F.col(name) != "") & F.col("suffix").rlike("[^0-9:]")).select(
            F.concat(F.lit(f"{name}/"), name).alias("host"), F.col("above").alias("rate"), spread.alias("spread"))
    every = own.unionByName(of_new(domains, "domain", of_host)).unionByName(of_new(suffixes, "suffix", of_domain, of_host))
    sd = F.sqrt(F.col("rate") * (1 - F.col("rate")) * F.col("spread"))
    return every.select("host", "rate", F.least(F.lit(1.0), F.col("rate") + BOUND_SD * sd).alias("bound"))


def _spread(strength: float) -> Column:
    """Variance of a posterior as a share of mean * (1 - mean)."""
    return 1 / (F.col("n") + strength + 1)


def _shrunk(prior: Column, strength: float) -> Column:
    return (F.col("good") + prior * strength) / (F.col("n") + strength)


def judge(pages: DataFrame, known: DataFrame, rules=None) -> DataFrame:
    """Add ``rule`` and ``verdict`` to pages from ``with_host``.

    A rule decides where one fits; elsewhere the reputation of the host does, or
    else of its domain or suffix.  Hosts of which nothing is known are allowed.
    """
    # Written once, the reputations have a known size: Spark sends a small
    # table to all tasks, and splits a crowded host when it has to shuffle.
    known = materialize(known.select("host", "bound"), "reputations")
    level = F.regexp_extract("host", "^(domain|suffix)/", 1)
    names = {"": F.col("host"), "domain": F.concat(F.lit("domain/"), "domain"), "suffix": F.concat(F.lit("suffix/"), "suffix")}
    judged = pages
    for k, name in names.items():
        stored = materialize(known.filter(level == k).select(F.col("host").alias(f"_host{k}"), F.col("bound").alias(f"_bound{k}")), "reputations")
        judged = judged.join(stored, name == F.col(f"_host{k}"), "left")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    own = F.when(F.coalesce(*(f"_bound{k}" for k in names)) < MIN_GOOD, "block").otherwise("allow")
    return (judged.withColumn("_rule", rule)
            .withColumn("rule", F.col("_rule.rule")).withColumn("verdict", F.coalesce("_rule.verdict", own))
            .drop("_rule", *(f"{c}{k}" for c in ("_host", "_bound") for k in names)))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block each page's url.

    A page's path names the document made from it (``/en/123.html``), and that
    document's quality label is the page's outcome.
    """
    pages = with_host(tables.read(spark, base_dir, "pages").select("page_id", "url"))
    labels = (tables.read(spark, base_dir, "labels").groupBy("doc_id")
              .agg((F.min("quality") == 1).alias("good")))
    document = F.regexp_extract("path", r"/([0-9]{1,18})(?:\.html)?/?$", 1)
    outcomes = pages.withColumn("doc_id", F.when(document != "", document).cast("long")).join(labels, "doc_id")
    return judge(pages, reputations(outcomes)).select("page_id", "host", "path", "rule", "verdict")
