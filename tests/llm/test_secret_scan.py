"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import random
import re
import string

import pandas as pd
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    generate_text,
    read_sorted_rows,
    table,
)
from wearline.llm import queries
from wearline.llm.secret_scan import find_secrets

SCHEMA = "doc_id long, text string, source string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def made_up_token(seed):
    return "ghp_" + "".join(
        random.Random(seed).choices("GHJKLMNPQRSTUVWZ23456789", k=36)
    )


def find_high_confidence_spans(text):
    spans = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 8
    ]
    detectors = (1, "access", "AKIA[A-Z0-9]+", 16), (2, "hex", "[0-9a-f]+", 32)
    for order, kind, pattern, min_length in detectors:
        matches = (
            match for match in re.finditer(pattern, text) if len(match[0]) >= min_length
        )
        spans += [(match.start(), order, kind, match.end()) for match in matches]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "to\N{KELVIN SIGN}en",
        "=",
        ":",
        " ",
        '"',
        "🙂",
        "\n",
    ]
    fragments += ["AKIA", "ABC123", "abc", "0123456789abcdef", "secret="]
    texts = [
        *EDGE_CASE_TEXTS,
        "token:token:abcdefgh",
        f"{generate_text(0, 100_000)} passwd = 'abcdefgh'",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    data_dir = tmp_path_factory.mktemp("secrets")
    df = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    df.assign(lang="en", source="one", n_chars=0).to_parquet(
        data_dir / "documents.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_high_confidence_spans_match_regex_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = sort_by_id(queries.secret_spans(spark, data_dir))
    for document, row in zip(
        read_sorted_rows(data_dir, "documents"), rows, strict=True
    ):
        expected = ",".join(find_high_confidence_spans(document["text"] or ""))
        counts = (expected.count(kind) for kind in ("assign", "access", "hex"))
        assert row[1:6] == (
            *counts,
            hashlib.sha256(expected.encode()).hexdigest(),
            expected,
        )


def test_owner_count_distinguishes_examples_from_live_credentials(strained):
    example, live, shared = map(made_up_token, range(3))
    rows = [(n, f"use {example}", f"owner{n % 3}") for n in range(5)]
    rows += [(n, f"é {live} {live}", "owner0") for n in range(10, 20)] * 2
    rows += [
        (20, shared, "owner1"),
        (21, shared, None),
        (22, "ghp_" + "x" * 36, "owner2"),
    ]
    findings = find_secrets(table(strained, SCHEMA, rows))
    actual = findings.select(
        "start", "n_repositories", "n_owners", "verdict", "reported"
    )
    assert set(actual.collect()) == {
        (4, 5, 3, "example", False),
        (2, 10, 1, "live", True),
        (43, 10, 1, "live", True),
        (0, 2, 2, "shared", False),
        (0, 1, 1, "placeholder", False),
    }


def test_groups_secrets_by_value_and_always_reports_high_confidence_kinds(spark):
    prefixes = ["token=", "PASSWORD: ", "secret = '", "apikey:", "Bearer "]
    rows = [
        (n, f"{prefix}Zq8vN2mKx7Lp4Rt9Wb3Y", f"owner{n}")
        for n, prefix in enumerate(prefixes)
    ]
    findings = sort_by_id(find_secrets(table(spark, SCHEMA, rows)))
    assert {(row.verdict, row.n_owners) for row in findings} == {("example", 5)}
    assert [row.reported for row in findings] == [True] * 4 + [False]


def test_classifies_identifiers_as_placeholders_and_random_values_as_live(spark):
    identifiers = [
        "self.next_token",
        "_TokenType",
        "settings.API_KEY",
        "getAccessToken",
        "password1",
    ]
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    values = ["".join(rng.choices(alphabet, k=16)) for _ in range(500)]
    values += [
        "".join(rng.choices(string.ascii_lowercase, k=20)),
        "maple-anchor-violet-drum",
    ]
    rows = [
        (n, f"token = {value}", "owner") for n, value in enumerate(identifiers + values)
    ]
    findings = sort_by_id(find_secrets(table(spark, SCHEMA, rows)))
    assert [row.verdict for row in findings] == ["placeholder"] * len(identifiers) + [
        "live"
    ] * len(values)
    assert all(row.reported for row in findings)
