"""Page URLs allowed or blocked by rules and by the reputation of their hosts.

Some pages carry an outcome: good or bad. A host's share of good pages is
shrunk towards that of its registered domain, the domain's towards that of its
suffix, and the suffix's towards that of all pages (beta-binomial model with
priors fitted from the data). A host is blocked only when even the upper
posterior bound of its good share is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.common import ascii_lower

# Limits of a fitted prior's weight, in pages.
LEAST_WEIGHT, MOST_WEIGHT = 1.0, 10_000.0


def url_host(url: Column) -> Column:
    """Lower-cased text after the first ``://`` up to ``/``, ``?``, ``#`` or the end; empty without one."""
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (``rule``, ``verdict``) of the longest rule that fits, else null.

    A rule (verdict, host, path) fits its host and all subdomains if the page's
    path starts with the rule's. Rules of one length: the first listed wins.
    """
    found = F.lit(None).cast("struct<rule string, verdict string>")
    for verdict, rule_host, rule_path in reversed(sorted(rules, key=lambda r: -len(r[1] + r[2]))):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        hit = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, hit).otherwise(found)
    return found


def prior_weight(groups: DataFrame, good: str, n: str) -> tuple[float, float]:
    """(overall good share, prior weight in pages) of a beta-binomial model, by the method of moments.

    ``groups`` has one row per group with its good and all labelled pages. Groups
    that differ no more than chance explains get the largest weight. Without any
    labelled page the share is one half.
    """
    share = F.col(good) / F.col(n)
    sums = groups.where(F.col(n) > 0).agg(
        F.count(F.lit(1)).alias("groups"), F.sum(good).alias("good"), F.sum(n).alias("n"),
        F.sum(F.col(n) * F.col(n)).alias("n2"), F.sum(F.col(n) * share * share).alias("spread"),
    ).first()
    if not sums["n"]:
        return 0.5, LEAST_WEIGHT
    mean = sums["good"] / sums["n"]
    chance, free = mean * (1 - mean), sums["groups"] - 1
    room = sums["n"] - sums["n2"] / sums["n"] - free
    if chance == 0 or room <= 0:
        return mean, MOST_WEIGHT
    between = ((sums["spread"] - sums["n"] * mean * mean) / chance - free) / room
    weight = 1 / between - 1 if between > 0 else MOST_WEIGHT
    return mean, min(max(weight, LEAST_WEIGHT), MOST_WEIGHT)


# Suffixes of two labels under which anyone can register a domain; a longer list can be passed in.
TWO_PART_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.za co.jp ne.jp or.jp co.kr co.in com.br com.ar com.mx com.cn "
    "com.hk com.sg com.tw com.tr com.ua com.pl co.il"
).split()


def host_reputation(pages: DataFrame, z: float = 1.64, two_part_suffixes: list[str] = TWO_PART_SUFFIXES) -> DataFrame:
    """Posterior good share of each host and its bounds, from rows (``host``, ``good``).

    ``good`` is null for pages without an outcome; hosts with none get the
    estimate of their domain or suffix. The suffix is the last
    label of the host, or the last two if they are in ``two_part_suffixes``; the registered
    domain has one label more. Returns ``host``, ``n``,
    ``mean``, ``lower`` and ``upper``; ``z`` is the width of the bounds in
    standard deviations. A null host counts as empty.
    """
    hosts = (
        pages.groupBy(F.coalesce("host", F.lit("")).alias("host"))
        .agg(F.count("good").alias("n"), F.sum(F.coalesce(F.col("good").cast("long"), F.lit(0))).alias("k"))
        .withColumn("two_part", F.substring_index("host", ".", -2).isin(two_part_suffixes))
        .withColumn("domain", F.when(F.col("two_part"), F.substring_index("host", ".", -3)).otherwise(F.substring_index("host", ".", -2)))
        .withColumn("suffix", F.when(F.col("two_part"), F.substring_index("host", ".", -2)).otherwise(F.substring_index("host", ".", -1)))
        .drop("two_part")
    )
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("domain_n"), F.sum("k").alias("domain_k"))
    suffixes = domains.groupBy("suffix").agg(F.sum("domain_n").alias("suffix_n"), F.sum("domain_k").alias("suffix_k"))
    overall, suffix_weight = prior_weight(suffixes, "suffix_k", "suffix_n")
    _, domain_weight = prior_weight(domains, "domain_k", "domain_n")
    _, host_weight = prior_weight(hosts, "k", "n")

    def shrunk(k: str, n: str, towards: Column, weight: float) -> Column:
        return (F.col(k) + towards * weight) / (F.col(n) + weight)

    suffix_mean = suffixes.select(
        "suffix", shrunk("suffix_k", "suffix_n", F.lit(overall), suffix_weight).alias("suffix_mean")
    )
    domain_mean = domains.join(suffix_mean, "suffix").select(
        "domain", shrunk("domain_k", "domain_n", F.col("suffix_mean"), domain_weight).alias("domain_mean")
    )
    mean = F.col("mean")
    error = z * F.sqrt(mean * (1 - mean) / (F.col("n") + host_weight + 1))
    return (
        hosts.join(domain_mean, "domain")
        .select("host", "n", shrunk("k", "n", F.col("domain_mean"), host_weight).alias("mean"))
        .select("host", "n", "mean", (mean - error).alias("lower"), (mean + error).alias("upper"))
    )


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]], least_good: float = 0.5,
    page_id: str = "page_id", url: str = "url",
) -> DataFrame:
    """Verdict for every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``good_share``.

    ``outcomes`` has rows (``page_id``, ``good``), at most one per page, for some
    pages. The longest fitting rule decides; without one, a page is blocked when the
    upper posterior bound of its host's good share is below ``least_good``. Null
    URLs and URLs without ``://`` have an empty host and path and share the
    reputation of the empty host. Repeated rows are all returned. Other columns
    are ignored.
    """
    parts = pages.select(
        F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path")
    )
    known = outcomes.select(F.col("page_id"), F.col("good").cast("boolean").alias("good"))
    reputation = host_reputation(parts.join(known, "page_id", "left").select("host", "good"))
    judged = parts.join(reputation, "host").withColumn("hit", match_rule(F.col("host"), F.col("path"), rules))
    by_share = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("hit.rule").alias("rule"),
        F.coalesce("hit.verdict", by_share).alias("verdict"), F.col("mean").alias("good_share"),
    )
