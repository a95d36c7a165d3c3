"""URL filter: explicit host and path rules, then the reputation of the host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewlake.llm.tables import saved
from brewlake.llm.text import read_table

# Host and path prefix with its verdict; the longest rule that fits a url wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}

# Second-level names under a two-letter country code that are public suffixes themselves.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SALTS = 32


def host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host_name: Column, url_path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this host or a parent of it and whose path starts the url's path, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = (F.concat(F.lit("."), host_name).endswith("." + name)) & url_path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def prior_strength(children: DataFrame, parent: str | None, rate: float = 0.5) -> float:
    """How many observations a parent's rate counts for as prior of its children.

    The moment estimate of a beta-binomial: the spread of the children's rates around the
    parent's beyond what chance explains. Kept between 1 and 1000. Without a parent column all
    rows are children of one parent with the given rate.
    """
    p = F.lit(rate)
    if parent:
        groups = children.groupBy(parent).agg(F.sum("n").alias("all_n"), F.sum("good").alias("all_good"))
        p = (F.col("all_good") + 0.5) / (F.col("all_n") + 1)
        children = children.join(groups, parent)
    excess, scale = F.pow(F.col("good") - F.col("n") * p, 2) - F.col("n") * p * (1 - p), F.col("n") * (F.col("n") - 1) * p * (1 - p)
    row = children.where("n > 1").agg(F.sum(excess).alias("excess"), F.sum(scale).alias("scale")).first()
    spread = (row.excess or 0.0) / row.scale if row.scale else 0.0
    return 1000.0 if spread <= 0 else min(1000.0, max(1.0, 1 / spread - 1))


def host_reputations(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Posterior share of good pages per host, from rows (host, good) where ``good`` may be null.

    The rate of all pages is the prior of each public suffix, a suffix's posterior mean that of
    its registered domains, a domain's that of its hosts. Returns host, domain, suffix, n
    (labelled pages), good, mean and the ends low and high of the credible interval.
    """
    hosts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    parts = F.split("host", r"\.")
    second = F.length(F.element_at(parts, -1)) == 2
    second = second & F.coalesce(F.try_element_at(parts, F.lit(-2)).isin(*SECOND_LEVEL), F.lit(False))
    labels = F.when(second, 2).otherwise(1)
    hosts = saved(
        hosts.withColumn("suffix", F.substring_index("host", ".", -1)).withColumn("suffix", F.when(labels == 2, F.substring_index("host", ".", -2)).otherwise(F.col("suffix")))
        .withColumn("domain", F.when(labels == 2, F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2))),
        "hosts",
    )
    totals = lambda df, *keys: df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    domains = totals(hosts, "suffix", "domain")
    suffixes = totals(domains, "suffix")
    every = suffixes.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    base = ((every.good or 0) + 1) / ((every.n or 0) + 2)
    k_suffix = prior_strength(suffixes, None, base)
    k_domain, k_host = prior_strength(domains, "suffix"), prior_strength(hosts, "domain")
    mean = lambda prior, k: (F.lit(k) * prior + F.col("good")) / (F.lit(k) + F.col("n"))
    suffixes = suffixes.select("suffix", mean(F.lit(base), k_suffix).alias("suffix_mean"))
    domains = domains.join(suffixes, "suffix").select("domain", "suffix", mean(F.col("suffix_mean"), k_domain).alias("domain_mean"))
    size = F.lit(k_host) + F.col("n")
    found = hosts.join(domains, ["domain", "suffix"]).withColumn("mean", mean(F.col("domain_mean"), k_host))
    margin = deviations * F.sqrt(F.col("mean") * (1 - F.col("mean")) / (size + 1))
    return found.select("host", "domain", "suffix", "n", "good", "mean", F.greatest(F.lit(0.0), F.col("mean") - margin).alias("low"), F.least(F.lit(1.0), F.col("mean") + margin).alias("high"))


def judged_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] = RULES, least_good: float = 0.5) -> DataFrame:
    """Verdict on every page: (page_id, host, path, rule, verdict).

    The longest fitting rule decides. Other pages are blocked when their host is credibly bad:
    the upper posterior bound of its share of good pages is below ``least_good``. Thus hosts
    without outcomes follow their domain and suffix, and without any outcomes all are allowed.
    ``outcomes`` has rows (page_id, good: 1 or 0). A null url, or one without ``://``, has an
    empty host and path. Repeated pages are judged each; empty tables give no rows.
    """
    urls = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    labelled = outcomes.where("page_id is not null and good is not null").groupBy("page_id").agg(F.min("good").alias("good"))
    bad = host_reputations(urls.join(labelled, "page_id", "left")).where(F.col("high") < least_good).select(F.col("host").alias("bad_host"))
    # A host may own a third of all pages: each bad host is listed once for every salt, and pages are spread over the salts.
    bad = bad.select("bad_host", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    urls = urls.withColumn("page_salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    joined = urls.join(bad, (F.col("host") == F.col("bad_host")) & (F.col("page_salt") == F.col("salt")), "left")
    by_rule = F.element_at(F.create_map(*[F.lit(x) for kv in rules.items() for x in kv]), F.col("rule")) if rules else F.lit(None)
    return joined.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, F.when(F.col("bad_host").isNull(), "allow").otherwise("block")).alias("verdict")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every page's url; a page's outcome is good when its label has quality and is not toxic."""
    good = F.when((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), 1).otherwise(0)
    outcomes = read_table(spark, data_dir, "labels").where("quality is not null").select(F.col("doc_id").alias("page_id"), good.alias("good"))
    return judged_urls(read_table(spark, data_dir, "pages"), outcomes)
