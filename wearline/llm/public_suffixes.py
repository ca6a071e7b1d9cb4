"""Public suffix matching, used to extract the registered domain from a hostname.

Rules use Public Suffix List syntax: ``co.uk`` is a suffix, the wildcard ``*.ck`` matches every name
directly under ``ck``, and ``!www.ck`` is an exception to that wildcard.
"""

from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, lit, substring_index, when

# The most common two-label public suffixes.
COMMON_SUFFIXES = tuple(
    """ac.jp ac.uk co.id co.il co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn
    com.mx com.sg com.tr com.tw edu.au gov.au gov.uk ne.jp net.au or.jp org.au org.uk""".split()
)


def read_suffix_rules(path: str) -> list[str]:
    """Read rules from a local Public Suffix List file, adding Punycode forms of non-ASCII rules."""
    lines = map(str.split, Path(path).read_text(encoding="utf-8").splitlines())
    rules = {fields[0] for fields in lines if fields and not fields[0].startswith("//")}
    return sorted(rules | set(map(_to_punycode, rules)))


def suffix_length(host: Column, rules: Iterable[str]) -> Column:
    """Return the number of labels in the host's public suffix.

    Exception rules take precedence, then the longest match. If no rule matches, the last label is
    the suffix.
    """
    rule_groups = defaultdict(list)
    for rule in rules:
        domain = rule.removeprefix("!").removeprefix("*.")
        n_labels = domain.count(".") + 1
        length = n_labels + rule.startswith("*.") - rule.startswith("!")
        rule_groups[rule.startswith("!"), length, n_labels].append(domain)
    match_lengths = (
        when(substring_index(host, ".", -n_labels).isin(domains), length)
        for (_, length, n_labels), domains in sorted(rule_groups.items(), reverse=True)
    )
    return coalesce(*match_lengths, lit(1))


def last_labels(host: Column, count: Column) -> Column:
    """Return the last ``count`` labels of a hostname, or the whole hostname if it has fewer."""
    return call_function("substring_index", host, lit("."), -count)


def _to_punycode(rule: str) -> str:
    domain = rule.removeprefix("!")
    labels = (
        x if x.isascii() else f"xn--{x.encode('punycode').decode()}"
        for x in domain.split(".")
    )
    return rule.removesuffix(domain) + ".".join(labels)
