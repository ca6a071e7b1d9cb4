"""Tests that reports expressible in SQL match their DuckDB reference queries."""

import pytest

from tests.support import assert_matches_sql, get_reference_sql
from wearline.llm import queries


@pytest.mark.parametrize(
    "report",
    [queries.quality_verdicts, queries.benchmark_overlap, queries.deduplicated_lines],
)
def test_report_matches_reference_sql(spark, sample_dir, report):
    assert_matches_sql(report(spark, sample_dir), get_reference_sql(report), sample_dir)
