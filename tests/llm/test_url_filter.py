"""Tests for URL rules and host reputation. All hosts are fictitious."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpora import sort_by_id, read_sorted_rows, table
from tests.support import get_physical_plan
from wearline.llm import queries
from wearline.llm.public_suffixes import read_suffix_rules
from wearline.llm.url_filter import compute_host_reputation, classify_urls

PAGES = "page_id long, url string"
OUTCOMES = "url string, is_bad boolean"


def make_outcomes(spark, counts):
    """Build labelled pages from a mapping of host to (bad page count, total page count)."""
    rows = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, total) in counts.items()
        for i in range(total)
    ]
    return table(spark, OUTCOMES, rows)


def collect_verdicts(spark, urls, outcomes, rules=()):
    rows = classify_urls(
        table(spark, PAGES, enumerate(urls)), outcomes, rules
    ).collect()
    return sorted(rows, key=lambda row: row.page_id)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q=/d/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?u=http://org/fr/": ("example.net", "", None, "allow"),
        "ftp://ÉX.com:21/de/\n": ("Éx.com:21", "/de/\n", None, "allow"),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "file:///net/": ("", "/net/", None, "allow"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = collect_verdicts(
        spark, cases, table(spark, OUTCOMES, [(None, True)]), queries.URL_RULES
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == list(
        cases.values()
    )


GOOD_HOST_COUNTS = {
    f"{sub}.good{n}.test": (n % 3, 20) for n in range(12) for sub in "ab"
}
# Each case is (additional host counts, expected verdicts).
CASES = {
    "a bad host in a good domain": (
        {"hacked.good1.test": (290, 300), "unlucky.good2.test": (1, 1)},
        {
            "a.good0.test": "allow",
            "hacked.good1.test": "block",
            "user@hacked.good1.test.:8080": "block",
            "new.good1.test": "allow",
            "unlucky.good2.test": "allow",
        },
    ),
    "a bad domain": (
        {f"{sub}.spam.co.uk": (19, 20) for sub in "abcd"} | {"fine.co.uk": (0, 30)},
        {"new.spam.co.uk": "block", "new.co.uk": "allow", "192.0.2.1": "allow"},
    ),
}


@pytest.mark.parametrize(("counts", "verdicts"), CASES.values(), ids=CASES)
def test_verdict_uses_host_reputation_with_parent_domain_fallback(
    strained, counts, verdicts
):
    urls = [f"http://{host}/" for host in verdicts]
    rows = collect_verdicts(
        strained, urls, make_outcomes(strained, GOOD_HOST_COUNTS | counts)
    )
    assert {row.host: row.verdict for row in rows} == verdicts


def test_suffix_rules_support_any_depth_wildcards_and_exceptions(spark, tmp_path):
    rules_path = tmp_path / "suffixes.dat"
    rules = "// note\n\ntest\nco.test remark\nsites.eu.co.test\n*.isle\n!www.isle\nbücher.test\n"
    rules_path.write_text(rules, encoding="utf-8")
    expected = {
        "a.b.test": ("b.test", "test"),
        "a.b.co.test": ("b.co.test", "co.test"),
        "a.eu.co.test": ("eu.co.test", "co.test"),
        "a.b.sites.eu.co.test:80": ("b.sites.eu.co.test", "sites.eu.co.test"),
        "a.b.c.isle": ("b.c.isle", "c.isle"),
        "a.www.isle": ("www.isle", "isle"),
        "a.b.bücher.test": ("b.bücher.test", "bücher.test"),
        "a.b.xn--bcher-kva.test": ("b.xn--bcher-kva.test", "xn--bcher-kva.test"),
        "a.b.unlisted": ("b.unlisted", "unlisted"),
        "co.test": ("co.test", "co.test"),
        "192.0.2.1": ("192.0.2.1", ""),
    }
    outcomes = make_outcomes(spark, dict.fromkeys(expected, (0, 1)))
    hosts = compute_host_reputation(
        outcomes, suffixes=read_suffix_rules(str(rules_path))
    ).collect()
    assert {row.host: (row.domain, row.suffix) for row in hosts} == expected


def test_shrinkage_reduces_error_and_lower_bound_has_expected_coverage(spark):
    rng, true_rates = random.Random(0), {}
    for domain in range(80):
        domain_rate = rng.betavariate(2, 4)
        for n in range(6):
            true_rates[f"h{n}.d{domain}.test"] = rng.betavariate(
                20 * domain_rate, 20 - 20 * domain_rate
            )
    counts = {
        host: (rng.binomialvariate(8, rate), 8) for host, rate in true_rates.items()
    }
    hosts = compute_host_reputation(make_outcomes(spark, counts)).toPandas()
    actual = hosts.host.map(true_rates)
    raw_rates = hosts.host.map(lambda host: counts[host][0] / 8)
    assert np.mean((hosts.bad_rate - actual) ** 2) < 0.5 * np.mean(
        (raw_rates - actual) ** 2
    )
    assert np.mean(actual > hosts.bad_rate_bound) == pytest.approx(0.95, abs=0.04)


def test_sample_report_applies_rules_without_python_udfs(spark, sample_dir):
    report = queries.url_verdicts(spark, sample_dir)
    for page, row in zip(
        read_sorted_rows(sample_dir, "pages"), sort_by_id(report), strict=True
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        reputation_decision = None, "block" if row.bad_rate_bound > 0.5 else "allow"
        decision = max(
            matching_rules, key=lambda rule: len(rule[0]), default=reputation_decision
        )
        assert row[1:5] == (host, path, *decision)
    assert not re.search("Python|Arrow", get_physical_plan(report))
