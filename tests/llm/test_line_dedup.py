"""Test line deduplication against a sequential reference implementation."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_by_id,
    documents,
    read_sorted_rows,
    table,
)
from tests.support import get_physical_plan
from wearline.llm import queries
from wearline.llm.line_dedup import drop_repeated_passages, remove_repeated_lines


def reference_line_dedup(texts, window_size=3):
    """Yield each deduplicated text with the indices of its removed lines."""
    seen = set()
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        trimmed = [line.strip(" \t\v\f\r") for line in lines]
        nonblank = [line_no for line_no, line in enumerate(trimmed) if line]
        for start in range(len(nonblank) - window_size + 1):
            window = tuple(
                trimmed[line_no] for line_no in nonblank[start : start + window_size]
            )
            if window in seen:
                removed.update(
                    range(nonblank[start], nonblank[start + window_size - 1] + 1)
                )
            seen.add(window)
        deduped = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield (deduped if removed else text), sorted(removed)


@pytest.mark.parametrize("size", [1, 3])
def test_edge_case_random_and_long_texts_match_reference(strained, size):
    rng = random.Random(0)
    lines = ["a", "b", " b\r", "c", "C", "é", "", "  "]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(str(n % 40_000) for n in range(100_000)),
    ]
    texts += ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    rows = sort_by_id(remove_repeated_lines(documents(strained, texts), size))
    for row, (text, removed) in zip(
        rows, reference_line_dedup(texts, size), strict=True
    ):
        assert (row.text, row.n_removed_lines) == (text, len(removed))
        assert [
            n for start, end in row.removed_spans for n in range(start, end)
        ] == removed


def test_merges_overlapping_windows_and_keeps_two_line_duplicates(spark):
    texts = ["a\nb\nc\nd\ne", "x\nb\nc\nd\ne\ny\na\nb\nz"]
    _, second = sort_by_id(remove_repeated_lines(documents(spark, texts)))
    assert (second.text, second.removed_spans, second.n_lines) == (
        "x\ny\na\nb\nz",
        [(1, 5)],
        9,
    )


def test_drops_only_documents_emptied_by_dedup_and_orders_null_ids_last(spark):
    rows = [(None, "a\nb\nc"), (7, "a\nb\nc\n"), (-1, "a\nb\nc"), (8, ""), (9, None)]
    deduped_df = drop_repeated_passages(table(spark, "doc_id long, text string", rows))
    assert sort_by_id(deduped_df) == [(-1, "a\nb\nc"), (8, ""), (9, None)]


def test_sample_report_matches_reference_without_python_udfs(spark, sample_dir):
    report = queries.deduplicated_lines(spark, sample_dir)
    expected = reference_line_dedup(
        document["text"] for document in read_sorted_rows(sample_dir, "documents")
    )
    assert [row.text for row in sort_by_id(report)] == [text for text, _ in expected]
    assert not re.search("Python|Arrow|Window", get_physical_plan(report))
