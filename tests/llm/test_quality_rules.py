"""Tests for the quality rules against a pure-Python reference implementation."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    generate_text,
    read_sorted_rows,
)
from tests.support import get_physical_plan
from wearline.llm import queries
from wearline.llm.quality_rules import Rule, with_quality_rules

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counted(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    n_dup_lines = len(lines) - len(set(lines))
    return len(words), len("".join(words)), len(symbols), n_dup_lines, len(repeated)


def test_counts_match_reference_for_edge_case_random_and_long_texts(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "spam " * 100_000,
        f"{generate_text(1, 50_000)}\n" * 2,
    ]
    texts += [
        "".join(rng.choices("ab#é \n\t", k=rng.randrange(120))) for _ in range(200)
    ]
    rows = sort_by_id(
        with_quality_rules(documents(spark, texts)).select("doc_id", *COUNT_COLUMNS)
    )
    assert [row[1:] for row in rows] == list(map(counted, texts))


def test_each_rule_flags_only_its_own_violation(spark):
    lines = [generate_text(seed, 30) for seed in range(12)]
    violations = {
        "word_count": generate_text(0, 49),
        "repeated_phrases": f"{lines[0]} {lines[1]} {lines[0]}",
        "word_length": " ".join(f"the {n:040d}" for n in range(40)),
        "symbols": generate_text(0, 80).replace("e", "e#"),
        "stop_words": " ".join(f"w{n}" for n in range(80)),
        "duplicate_lines": "\nok\n".join(lines) + "\nok" * 5,
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "ellipsis_lines": "\n".join(f"{line}... " for line in lines),
    }
    *invalid, valid = sort_by_id(
        with_quality_rules(
            documents(spark, [*violations.values(), generate_text(0, 50)])
        )
    )
    assert [(row.failed_rules, row.kept) for row in invalid] == [
        ([name], False) for name in violations
    ]
    assert valid.kept


def test_custom_rules_have_inclusive_bounds(spark):
    rules = [Rule("polite", "n_stop_words", per="n_words", minimum=0.25, maximum=0.5)]
    texts = ["Please a b c", "please a", "please", "please a b c d", None]
    result = with_quality_rules(documents(spark, texts), rules, stop_words=["please"])
    assert [row.kept for row in sort_by_id(result)] == [True, True, False, False, False]
    with pytest.raises(ValueError, match="n_typos"):
        with_quality_rules(result, [Rule("spelling", "n_typos", maximum=0)])


def test_sample_report_matches_reference_without_shuffles_or_udfs(spark, sample_dir):
    report = queries.quality_verdicts(spark, sample_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(report))
    rows = sort_by_id(report)
    for document, row in zip(
        read_sorted_rows(sample_dir, "documents"), rows, strict=True
    ):
        assert row[1:6] == counted(document["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
    kept_by_id = {row.doc_id: row.kept for row in rows if not row.base_failed}
    labels = [
        label
        for label in read_sorted_rows(sample_dir, "labels")
        if label["doc_id"] in kept_by_id
    ]
    assert sum(
        kept_by_id[label["doc_id"]] == label["quality"] for label in labels
    ) > 0.98 * len(labels)
