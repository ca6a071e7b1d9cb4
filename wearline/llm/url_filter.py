"""Filter URLs by explicit rules, falling back to an empirical Bayes estimate of host reputation.

Each host's bad-page rate has a beta prior centred on the rate of its registered domain. Domain
priors are in turn centred on the public suffix, and suffix priors on the whole crawl. Prior
strength is estimated from the data at each level. A host is blocked only if its posterior lower
bound exceeds the threshold, so a few bad pages are not enough to block it. Hosts without labels
inherit their domain's rate.

Only built-in expressions are used. Counts are aggregated before the shuffle, and DataFrames with
potentially skewed join keys are materialized first so that AQE can split hot keys.
"""

from collections.abc import Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    regexp_replace,
    sqrt,
    substring_index,
    translate,
    try_divide,
    when,
)

from wearline.llm.corpus import null_to_empty
from wearline.llm.public_suffixes import COMMON_SUFFIXES, last_labels, suffix_length
from wearline.session import materialize


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str


_LEVELS = ("site", "domain", "suffix", "crawl")
# Keep priors at least as strong as a uniform prior, but weak enough for the data to override them.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1000.0
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``bad_rate``, ``bad_rate_bound`` and ``verdict``.

    ``labels`` has the columns ``url`` and ``is_bad``; null labels are ignored. The longest matching
    rule takes precedence, with ties going to the first listed. If no rule matches, a page is
    blocked when its host's rate exceeds ``max_bad_rate`` at the given ``confidence``. ``suffixes``
    are the public suffix rules used to identify registered domains; use ``read_suffix_rules`` to
    load the full list.

    A URL that is null or lacks ``://`` has an empty host and path, has no reputation and is
    allowed. If ``labels`` is empty, no page is blocked by reputation. Duplicate labels are counted
    separately.
    """
    unlabelled = pages.select("url", lit(None).cast("boolean").alias("is_bad"))
    all_urls = labels.select("url", "is_bad").unionByName(unlabelled)
    reputation = compute_host_reputation(all_urls, confidence, suffixes)
    scored_pages = (
        pages.drop("bad_rate", "bad_rate_bound")
        .withColumns(
            {"host": extract_host(col("url")), "path": extract_path(col("url"))}
        )
        .join(reputation.select("host", "bad_rate", "bad_rate_bound"), "host", "left")
    )
    rule = _match_longest_rule(rules)
    fallback = when(col("bad_rate_bound") > max_bad_rate, "block").otherwise("allow")
    return scored_pages.withColumns(
        {"rule": rule[0], "verdict": coalesce(rule[1], fallback)}
    )


def compute_host_reputation(
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = COMMON_SUFFIXES,
) -> DataFrame:
    """Compute the posterior mean ``bad_rate`` and its lower bound ``bad_rate_bound`` per ``host``.

    Hosts that differ only by port, username or a trailing dot are treated as the same site.
    """
    hosts = materialize(
        labels.groupBy(extract_host(col("url")).alias("host"), "is_bad")
        .count()
        .groupBy("host")
        .agg(
            F.sum(when(col("is_bad").isNotNull(), col("count")).otherwise(0.0)).alias(
                "n"
            ),
            F.sum(when(col("is_bad"), col("count")).otherwise(0.0)).alias("bad"),
        )
        .filter(col("host") != "")
        .withColumns(_get_host_hierarchy(col("host"), suffixes))
    )

    # Bottom-up pass. A child's pages are correlated, so its effective sample size is at most
    # strength + 1. This prevents a very large host from dominating its siblings' prior.
    level_counts, strengths, counts = [], [], hosts
    count_aggs = F.sum("n").alias("n"), F.sum("bad").alias("bad")
    for depth, parent_col in enumerate(_LEVELS[1:]):
        level_counts.append(
            materialize(counts.groupBy(*_LEVELS[depth:]).agg(*count_aggs))
        )
        strengths.append(_estimate_prior_strength(level_counts[-1], parent_col))
        weight = (strengths[-1] + 1) / (strengths[-1] + col("n"))
        counts = level_counts[-1].withColumns(
            {"n": weight * col("n"), "bad": weight * col("bad")}
        )

    # Top-down pass, starting from a uniform prior for the whole crawl. The more a child's rate is
    # shrunk towards its parent's, the more of the parent's variance it inherits.
    rates = counts.groupBy("crawl").agg(*count_aggs)
    rates = _with_posterior(
        rates.withColumns({"rate": lit(0.5), "variance": lit(0.0)}), "crawl", 2
    )
    for depth in reversed(range(len(level_counts))):
        children = level_counts[depth].join(rates, _LEVELS[depth + 1])
        rates = _with_posterior(children, _LEVELS[depth], strengths[depth])

    rate = col("rate")
    bound = _wilson_lower_bound(col("rate"), col("variance"), confidence)
    estimates = rate.alias("bad_rate"), bound.alias("bad_rate_bound")
    return materialize(
        hosts.join(rates, "site").select("host", "domain", "suffix", *estimates)
    )


def extract_host(url: Column) -> Column:
    """Extract the host after the first ``://``, up to ``/``, ``?`` or ``#``, and lowercase A-Z."""
    return translate(
        regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1), _UPPER, _UPPER.lower()
    )


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


def _get_host_hierarchy(host: Column, suffixes: Sequence[str]) -> dict[str, Column]:
    """Return the host's grouping key at each level. An IP address is its own domain."""
    site = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?$", "")
    is_ip_address = site.rlike(r"^(\[|[\d.]+$)")
    n_suffix_labels = suffix_length(site, suffixes)
    return {
        "site": site,
        "domain": when(is_ip_address, site).otherwise(
            last_labels(site, n_suffix_labels + 1)
        ),
        "suffix": when(is_ip_address, "").otherwise(last_labels(site, n_suffix_labels)),
        "crawl": lit("all"),
    }


def _estimate_prior_strength(children: DataFrame, parent_col: str) -> float:
    """Estimate the beta prior's strength (alpha + beta) as a pseudo-count of pages.

    Uses the ANOVA estimator, which compares the variance between siblings with the variance within
    them. Falls back to the minimum strength when there is insufficient data.
    """
    n, bad = col("n"), col("bad")
    parent_stats = (
        children.filter(n > 0)
        .groupBy(parent_col)
        .agg(
            count("*").alias("children"),
            F.sum(n).alias("n"),
            F.sum(bad).alias("bad"),
            F.sum(n * n).alias("n_squared"),
            F.sum(bad * bad / n).alias("explained"),
        )
    )
    dof_between = F.sum(col("children") - 1)
    dof_within = F.sum(n - col("children"))
    ms_between = try_divide(F.sum(col("explained") - bad * bad / n), dof_between)
    ms_within = try_divide(F.sum(bad - col("explained")), dof_within)
    effective_group_size = try_divide(F.sum(n - col("n_squared") / n), dof_between)
    strength = when(ms_between <= ms_within, _MAX_STRENGTH).otherwise(
        effective_group_size * ms_within / (ms_between - ms_within)
    )
    return min(
        max(parent_stats.agg(strength).first()[0] or 0, _MIN_STRENGTH), _MAX_STRENGTH
    )


def _with_posterior(children: DataFrame, level_col: str, strength: float) -> DataFrame:
    """Replace the parent's ``rate`` and ``variance`` with each child's posterior estimates."""
    weight = col("n") + strength
    rate = (col("bad") + strength * col("rate")) / weight
    variance = rate * (1 - rate) / (weight + 1) + (strength / weight) ** 2 * col(
        "variance"
    )
    return children.select(level_col, rate.alias("rate"), variance.alias("variance"))


def _wilson_lower_bound(mean: Column, variance: Column, confidence: float) -> Column:
    """Approximate a beta distribution's lower quantile by the Wilson bound, always in [0, 1]."""
    z = NormalDist().inv_cdf(confidence)
    effective_n = mean * (1 - mean) / variance
    margin = z * sqrt(mean * (1 - mean) * effective_n + z * z / 4)
    return (mean * effective_n + z * z / 2 - margin) / (effective_n + z * z)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule as a [name, verdict] array, or null if none matches."""
    host, path = col("host"), col("path")
    match_exprs = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(*match_exprs, lit(None).cast("array<string>"))
