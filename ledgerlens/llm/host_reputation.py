"""URL filtering by explicit rules and by the reputation of hosts.

A host's share of bad pages is estimated from labelled pages.  Few labels say little, so each
host's counts are added to a beta prior centred on the other hosts of its registered domain, which
are added to one centred on the other domains of its suffix, and these to the share of all pages.
How many pages a prior weighs follows from the labels: many where the members of a group are much
alike, few where they differ.  Hosts without labels are judged by their prior alone.  A host is
blocked only where even the lower bound of its estimate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import cut

# Pages that a prior weighs: the range, and what is taken where no group has two labelled members.
LEAST_PRIOR_PAGES, PRIOR_PAGES, MOST_PRIOR_PAGES = 1.0, 10.0, 1000.0
BOUND_DEVIATIONS = 1.645
MOST_BAD = 0.5
# Registered domain and suffix of a host: sites register below co.uk or com.au as they do below com.
# Addresses and names without a dot have neither.
_SITE = (r"([^.]+\.((?:ac|co|com|edu|go|gob|gouv|gov|gv|id|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}"
         r"|[^.\d\]][^.\]]*))$")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and path prefix, such as ``example.com/en/``) that fits the
    host or a domain above it and starts the path; null if none does."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        own = (host == domain) | host.endswith("." + domain)
        fits = F.when(own & path.startswith(slash + rest), F.lit(rule)).otherwise(fits)
    return fits


def prior_pages(members: DataFrame, *group: str) -> float:
    """How many pages the prior of ``members`` (``bad``, ``pages``) within each ``group`` weighs.

    In a beta-binomial model that is the variance within members over the variance between them,
    both taken from sums of squares over all groups.
    """
    own = F.col("bad") * F.col("bad") / F.col("pages")
    groups = members.where("pages > 0").groupBy(*group).agg(
        F.count(F.lit(1)).alias("members"), F.sum("pages").alias("pages"), F.sum("bad").alias("bad"), F.sum(own).alias("own"),
        (F.sum("pages") - F.sum(F.col("pages") * F.col("pages")) / F.sum("pages")).alias("spread"))
    total = groups.agg(F.sum(F.col("members") - 1).alias("between"), F.sum(F.col("pages") - F.col("members")).alias("within"),
                       F.sum(F.col("own") - own).alias("between_squares"), F.sum(F.col("bad") - F.col("own")).alias("within_squares"),
                       F.sum("spread").alias("spread")).first()
    if not total["between"] or not total["within"]:
        return PRIOR_PAGES
    within = total["within_squares"] / total["within"]
    excess = total["between_squares"] / total["between"] - within
    if excess <= 0:
        return MOST_PRIOR_PAGES
    return min(max(total["spread"] / total["between"] * within / excess, LEAST_PRIOR_PAGES), MOST_PRIOR_PAGES)


def _shrunk(bad: Column, pages: Column, weight: float, prior: Column) -> Column:
    return (bad + weight * prior) / (pages + weight)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, ``bad_share`` and ``bad_share_least`` of every host from ``host``, ``bad`` (0, 1 or
    null) of pages.  Pages without a label count for nothing."""
    name = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    domain = F.regexp_extract(name, _SITE, 1)
    hosts = cut(outcomes.groupBy("host").agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.count("bad").alias("pages"))
                .withColumn("domain", F.when(domain != "", domain).otherwise(name))
                .withColumn("suffix", F.regexp_extract(name, _SITE, 2)))

    def level(members: DataFrame, name: str, *keys: str) -> DataFrame:
        return members.groupBy(*keys).agg(F.sum("bad").alias(f"{name}_bad"), F.sum("pages").alias(f"{name}_pages"))

    def counts(groups: DataFrame, name: str) -> DataFrame:
        return groups.withColumnsRenamed({f"{name}_bad": "bad", f"{name}_pages": "pages"})

    domains = level(hosts, "domain", "domain", "suffix")
    suffixes = level(counts(domains, "domain"), "suffix", "suffix")
    everything = level(counts(suffixes, "suffix"), "all")
    of_host, of_domain, of_suffix = (prior_pages(hosts, "domain", "suffix"), prior_pages(counts(domains, "domain"), "suffix"),
                                     prior_pages(counts(suffixes, "suffix")))
    # Each prior is taken from the other members, so that no label counts twice.
    overall = F.coalesce(F.try_divide("all_bad", "all_pages"), F.lit(0.0))
    suffix_share = _shrunk(F.col("suffix_bad") - F.col("domain_bad"), F.col("suffix_pages") - F.col("domain_pages"), of_suffix, overall)
    domain_share = _shrunk(F.col("domain_bad") - F.col("bad"), F.col("domain_pages") - F.col("pages"), of_domain, suffix_share)
    known = (hosts.join(domains, ["domain", "suffix"]).join(suffixes, "suffix").join(F.broadcast(everything))
             .withColumn("bad_share", _shrunk(F.col("bad"), F.col("pages"), of_host, domain_share)))
    spread = F.sqrt(F.col("bad_share") * (1 - F.col("bad_share")) / (F.col("pages") + of_host + 1))
    return known.select("host", "bad_share",
                        F.greatest(F.lit(0.0), F.col("bad_share") - BOUND_DEVIATIONS * spread).alias("bad_share_least"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], most_bad: float = MOST_BAD) -> DataFrame:
    """Per page ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``bad_share``.

    ``outcomes`` holds ``url`` and ``bad`` (0, 1 or null) of labelled pages.  A rule's verdict
    goes before the host's.  Null urls and those without ``://`` have the empty host, which is
    judged like any other; repeated rows are each returned, and an empty table gives an empty one.
    """
    unlabelled = pages.select("url", F.lit(None).cast("int").alias("bad"))
    known = host_reputation(outcomes.select("url", F.col("bad").cast("int").alias("bad")).unionByName(unlabelled)
                            .select(url_host(F.col("url")).alias("host"), "bad"))
    judged = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
              .join(known, "host", "left"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_host = F.when(F.col("bad_share_least") > most_bad, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "bad_share")
