"""Test helpers for reading outputs, comparing results and running reference SQL in DuckDB."""

import csv
import importlib.util
import io
import json
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL for a job, or None if it has none."""
    sql_module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(sql_module_name) is None:
        return None
    return getattr(importlib.import_module(sql_module_name), job.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query on the Parquet tables in a directory and return its column names and rows."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    result = connection.sql(sql)
    return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame matches the query output. Column order matters; row order does not."""
    columns, expected = run_sql(sql, data_dir)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    """Assert that two row collections are equal within floating-point tolerance, ignoring order."""
    actual, expected = (
        sorted(map(_plain, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def normalized_rmse(actual: pd.Series, predicted: pd.Series) -> float:
    """Return the RMSE divided by the standard deviation of the actual values."""
    return math.sqrt(((predicted - actual) ** 2).mean(skipna=False)) / actual.std()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive row scores higher than a negative one."""
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def read_csv(directory: Path) -> list[dict[str, str]]:
    """Read records from the CSV part files in a directory, in file name order."""
    parts = sorted(directory.glob("part-*"))
    return [
        record
        for part in parts
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def read_json_lines(directory: Path) -> list[dict]:
    """Read records from the JSON Lines part files in a directory, in file name order."""
    parts = sorted(directory.glob("part-*"))
    return [
        json.loads(line) for part in parts for line in part.read_text().splitlines()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows read by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


class Shuffle(NamedTuple):
    """Row count and uncompressed size in bytes of one shuffle exchange."""

    rows: int
    size: int


def collect_shuffle_metrics(df: DataFrame) -> list[Shuffle]:
    """Execute the DataFrame and return the metrics for each shuffle in its plan."""

    def iter_metrics(node) -> Iterable[Shuffle]:
        if node.nodeName() == "Exchange":
            names = ("shuffleRecordsWritten", "dataSize")
            yield Shuffle(*(node.metrics().apply(name).value() for name in names))
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_metrics(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            yield from iter_metrics(node.plan())
        for i in range(node.children().size()):
            yield from iter_metrics(node.children().apply(i))

    df.collect()
    return list(iter_metrics(df._jdf.queryExecution().executedPlan()))


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, list | tuple) else value


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value) for value in row if not isinstance(value, float | tuple | None)
    ]
    return exact, [round(value, 6) for value in row if isinstance(value, float)]


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return type(a) is type(b) and a == b
