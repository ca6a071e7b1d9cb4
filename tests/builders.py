"""Builders for small test tables. All values, files and malformed text are synthetic."""

import hashlib
import json
import math
import random
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wearline.columns import MEASUREMENTS
from wearline.plans.history_sql import UNRECORDED_SETTINGS
from wearline.settings import EXPERIMENT, OPERATIONS
from wearline.sources.tables import SCHEMAS, nan_to_null

LARGE_ID = 2**40 + 1
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns are null."""
    if name == "run_history":
        return pa.Table.from_pylist(rows, pa.Table.from_pylist([run(1, "{}")]).schema)
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(rows, schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write input tables to a data directory as Parquet and return its path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame for the named input table, converting NaN to null as the reader does."""
    return nan_to_null(spark.createDataFrame(make_arrow_table(name, rows)))


def make_reading(
    reading_id: int, unit: int, cycle: int, **values: float | None
) -> dict:
    """Build a sensor reading whose measurements default to 1."""
    keys = {"reading_id": reading_id, "unit_number": unit, "time_in_cycles": cycle}
    recorded_at = BASE_TIMESTAMP + timedelta(hours=11 * (cycle % 500))
    return (
        keys | dict.fromkeys(MEASUREMENTS, 1.0) | values | {"recorded_at": recorded_at}
    )


def score(
    score_id: int, unit: int, cycle: int, risk: float | None, **values: float | None
) -> dict:
    """Build a score log row that defaults to a healthy, in-distribution engine."""
    keys = {
        "score_id": score_id,
        "unit_number": unit,
        "time_in_cycles": cycle,
        "risk": risk,
    }
    defaults = {"rul_estimate": 100.0, "rul_challenger": 90.0, "ood_score": -0.45}
    return keys | defaults | values | {"recorded_at": BASE_TIMESTAMP}


def line(
    unit: int | str, cycle: int | str, first_value: str = "0.5", separator: str = " "
) -> str:
    """Build one line of a trajectory file."""
    return separator.join([str(unit), str(cycle), first_value, *["2"] * 23])


def copy(
    file_id: int, delivery: int, name: str, text: str | None, origin: str = "primary"
) -> dict:
    """Build a ``raw_files`` row for one fetched copy of a file."""
    keys = {"file_id": file_id, "delivery_id": delivery, "file_name": name}
    return keys | {"origin": origin, "fetched_at": BASE_TIMESTAMP, "file_text": text}


def make_manifest_row(delivery: int, name: str, text: str) -> dict:
    """Build a manifest row with the file's expected checksum."""
    digest = hashlib.sha256(text.encode()).hexdigest()
    return {"delivery_id": delivery, "file_name": name, "expected_sha256": digest}


def make_valid_file_tables(files: dict[tuple[int, str], str]) -> dict[str, list[dict]]:
    """Build matching raw file and manifest rows from texts keyed by (delivery, file name)."""
    return {
        "raw_files": [
            copy(i, *key, text) for i, (key, text) in enumerate(files.items(), 100)
        ],
        "file_manifest": [make_manifest_row(*key, text) for key, text in files.items()],
    }


def run(run_no: int, metrics_json: str | None, delivery: int = 1, **overrides) -> dict:
    """Build a ``run_history`` row, optionally overriding experiment settings."""
    defaults = {
        k: v for k, v in asdict(EXPERIMENT).items() if k not in UNRECORDED_SETTINGS
    }
    return {
        "run_no": run_no,
        "delivery_id": delivery,
        "created_at": "2025-03-01T10:00:00+00:00",
        "experiment": defaults | overrides,
        "operations": asdict(OPERATIONS),
        "metrics_json": metrics_json,
    }


def saved_run(
    knots: list[tuple[float, float]], **overrides: float
) -> dict[str, list[dict]]:
    """Build the calibration and saved run tables, using non-default thresholds."""
    record = asdict(OPERATIONS) | {
        "bundle_id": 1,
        "run_id": "0123456789abcdef",
        "interval_radius": 25.0,
        "maintenance_threshold": 0.4,
        "ood_threshold": -0.79,
        "maintenance_horizon": 45,
        "persistent_cycles": 2,
        "persistence_window": 4,
        "metrics_json": '{"feature_count": 6}',
    }
    points = [
        {"knot_id": n, "raw_risk": x, "calibrated_risk": y}
        for n, (x, y) in enumerate(knots)
    ]
    return {"calibration_knots": points[::-1], "saved_run": [record | overrides]}


def make_stump(
    model: str, feature: str, threshold: float, left: float, right: float, tree: int = 0
) -> list[dict]:
    """Build a decision stump with pure leaves: one training sample left and two right."""
    nodes = [(feature, threshold, 1, 2, 3, 1.0, 0.0)]
    nodes += [
        ("", 0.0, -1, -1, count, 0.0, value) for count, value in ((1, left), (2, right))
    ]
    columns = [field.split()[0] for field in SCHEMAS["model_nodes"].split(", ")]
    return [
        dict(zip(columns, (model, tree, n, *node), strict=True))
        for n, node in enumerate(nodes)
    ]


def make_degradation_readings(
    lifetimes: dict[int, int], seed: int, unseen: dict[int, int] | None = None
) -> list:
    """Generate clean readings in which sensors 1 and 2 rise as each engine approaches failure.

    ``unseen`` maps a unit to the number of final cycles to omit.
    """
    rng, rows = random.Random(seed), []
    for unit, lifetime in lifetimes.items():
        for cycle in range(1, lifetime - (unseen or {}).get(unit, 0) + 1):
            wear = math.exp((cycle - lifetime) / 40)
            values = {
                f"sensor_{n}": round(100 * n + n * wear + rng.gauss(0, 0.05), 2)
                for n in (1, 2)
            }
            rows.append(
                make_reading(
                    len(rows) + 1, unit, cycle, setting_1=rng.random(), **values
                )
            )
    return rows


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables, populated with edge cases."""
    lifetimes = {1: 130, 7: 400, 25: 1, 50: 31, -3: 64, LARGE_ID: 125, 1000: 46}
    units = [*lifetimes, *range(60, 110)]
    rng = random.Random(5)
    true_ruls = [None, math.nan, 30.0, 0.0] + [float(rng.randrange(90)) for _ in units]
    train_rows = [
        row | {"sensor_21": None}
        for row in make_degradation_readings(lifetimes, seed=1)
    ]
    return {
        "train_readings": _corrupt_readings(train_rows, seed=2),
        "fleet_readings": _corrupt_readings(
            make_degradation_readings(lifetimes, seed=3, unseen={1: 40, -3: 9}), seed=4
        ),
        "fleet_truth": [
            {"unit_number": u, "rul": r} for u, r in zip([*units[:-2], 5], true_ruls)
        ],
        "fleet_scores": _make_score_log(
            dict.fromkeys(units, 7) | lifetimes, seed=6, repeat_ids=True
        ),
        "backtest_scores": _make_score_log(
            lifetimes | {4: 20}, seed=7, repeat_ids=False
        ),
        "policy_options": _make_policies(),
        "model_nodes": _make_forests(seed=8),
        "run_history": _make_runs(),
        **saved_run([(0.14, 0.05), (0.2, 0.4), (0.21, 0.4), (0.26, 0.9)]),
        **_make_deliveries(),
    }


def _corrupt_readings(rows: list[dict], seed: int) -> list[dict]:
    """Inject gaps, nulls, duplicates and late arrivals; repeat unit 7's latest cycle 300 times."""
    rng, corrupted = random.Random(seed), []
    for row in rows:
        if row["time_in_cycles"] > 1 and rng.random() < 0.04:
            continue
        if rng.random() < 0.05 or 20 <= row["time_in_cycles"] < 28:
            row = row | {"sensor_2": rng.choice([None, math.nan])}
        corrupted.append(row)
        if rng.random() < 0.05:
            corrupted.append(
                corrupted[-1] | rng.choice([{}, {"sensor_1": None}, {"sensor_5": 1.5}])
            )
    latest = [row for row in corrupted if row["unit_number"] == 7][-1]
    corrupted += [latest | {"sensor_1": 100.0 + i % 3} for i in range(300)]
    arrival_order = sorted(
        range(len(corrupted)), key=lambda i: i + rng.choice([0] * 19 + [30.5])
    )
    return [
        corrupted[i] | {"reading_id": 2**33 + 3 * rank}
        for rank, i in enumerate(arrival_order)
    ]


def _make_score_log(
    lifetimes: dict[int, int], seed: int, repeat_ids: bool
) -> list[dict]:
    """Generate scores with threshold boundary values, failed calls, rescoring and late arrivals."""
    rng, rows = random.Random(seed), []
    elevated_risks = [0.14, 0.2, 0.29, 0.4, 0.57, 0.6, 0.65, 0.8, 1.0]
    for unit, lifetime in lifetimes.items():
        for cycle in range(1, lifetime + 1):
            is_high_risk = lifetime - cycle <= 30 or 100 < cycle < 300
            risks = elevated_risks if is_high_risk else [0.0, 0.14]
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2, 3])):
                values = {
                    "rul_estimate": rng.choice(
                        [-4.0, 27.0, 35.0, 50.0, 50.0, 61.5, 80.25, 120.0]
                    ),
                    "rul_challenger": lifetime - cycle + rng.choice([-9.0, 2.0]),
                    "ood_score": rng.choice(
                        [-0.7, -0.56] + [round(-rng.random() / 2, 3)] * 12
                    ),
                }
                if rng.random() < 0.08:
                    values[rng.choice(list(values))] = rng.choice([None, math.nan])
                risk = rng.choice(risks) if rng.random() < 0.97 else 0.1399
                rows.append(score(0, unit, cycle, risk, **values))
    rng.shuffle(rows)
    rows = [row | {"score_id": 2**33 + i} for i, row in enumerate(rows)]
    rows.append(score(1, 999, 1, None))
    return rows + rows[:50] + rows[:1] * 400 if repeat_ids else rows


def _make_policies() -> list[dict]:
    columns = [field.split()[0] for field in SCHEMAS["policy_options"].split(", ")]
    options = [
        (1, 30, 300_000, 100_000, 200_000, 0.1, 10),
        (2, 0, 0, 0, 0, 0.999, 0),
        (3, 500, 7, 4_000_000_000, 3, 0.001, 1_000_000),
        (4, 45, 50, 60, 70, 0.3, 1),
    ]
    return [dict(zip(columns, option, strict=True)) for option in options]


def _make_forests(seed: int) -> list[dict]:
    """Build three trees per model: one leaf-only tree and two full trees with gaps in node ids."""
    rng, nodes = random.Random(seed), []
    splits = [
        ("time_in_cycles", 45.5),
        ("setting_1", 0.5),
        ("sensor_2", 200.5),
        ("sensor_1_mean_5", 100.30017),
        ("sensor_2_mean_5", 200.80013),
        ("sensor_2_std_5", 0.0501234),
    ]
    for model, scale in (
        ("rul_forest", 120),
        ("risk_forest", 0.4),
        ("outlier_forest", 0),
    ):
        for tree_no, n_nodes in enumerate((1, 7, 15)):
            for node_index in range(n_nodes):
                is_split = 2 * node_index + 1 < n_nodes
                feature, threshold = rng.choice(splits) if is_split else ("", 0.0)
                depth = int(math.log2(node_index + 1))
                nodes.append(
                    {
                        "model_name": model,
                        "tree_no": 10 * tree_no,
                        "node_no": 3 * node_index,
                        "feature": feature,
                        "threshold": threshold,
                        "left_no": 3 * (2 * node_index + 1) if is_split else -1,
                        "right_no": 3 * (2 * node_index + 2) if is_split else -1,
                        "sample_count": 8 >> depth,
                        "impurity": 9 - 2 * depth - rng.random(),
                        "node_value": scale * rng.random(),
                    }
                )
    return nodes


def _make_runs() -> list[dict]:
    errors = {"mae": 1, "rmse": 2.5, "r2": None, "asymmetric_score": 3e2}
    valid_metrics = {
        "selected_regressor": "hist_GRADIENT__boosting",
        "maintenance_threshold": 0.14,
        "feature_count": 43,
        "test_regression": errors,
        "test_maintenance_value": {"expected_value": -5_000_000_000},
        "validation_regression": {
            "b": errors,
            "a.b c": {},
            "random_forest": errors,
            "A": errors,
        },
    }
    mistyped_metrics = {
        "selected_regressor": 3,
        "maintenance_threshold": "0.2",
        "Feature_Count": 4,
        "feature_count": 4.5,
        "test_regression": [1],
        "validation_regression": {"only": None},
    }
    payloads = [
        json.dumps(valid_metrics),
        json.dumps(valid_metrics, indent=2),
        json.dumps(mistyped_metrics),
        "{}",
    ]
    payloads += [None, "", "null", "[{}]", json.dumps(valid_metrics)[:-9]]
    payloads += ["{} {}", '{"a": 1}]', "{'a': 1}"]
    runs = [
        run(run_no, text, delivery=1 + run_no % 2)
        for run_no, text in enumerate(payloads)
    ]
    return [*runs, run(99, '{"validation_regression": 5}', delivery=404, rul_cap=None)]


def _make_deliveries() -> dict[str, list[dict]]:
    train = "\n".join(
        [line(1, 1, ".5"), "", line(1, 2, "-5.e+1", "\t"), line("002", 1, "NaN")]
    )
    test = f" {line(9, 4)} \r\n{line(3, 1)}\r\n \r\n{line(9, 2)}\r\n{line(9, 2)}\r\n"
    bad_values = ["1,5", "1.5f", "nan", "0x10", "Infinity", ".", "1e"]
    bad_values += [
        "\N{MINUS SIGN}1",
        "1\N{NO-BREAK SPACE}2",
        "\N{ARABIC-INDIC DIGIT THREE}",
    ]
    malformed = [line(1, 1, value) for value in bad_values]
    malformed += ["1 2 3", line(-1, 1), line(1, "1.0"), line("9" * 19, 1)]
    malformed += [line(1, 1) + "\N{LINE SEPARATOR}"]
    contents = {
        1: (train, test, "7 ignored\n\n1.5e1"),
        2: ("\n".join(malformed), test + line(4, 1, "ERR"), "1\nn/a\n3\n"),
        3: (train, test, "1\n"),
        4: ("", "", ""),
        LARGE_ID: (train, test, "1\n2\n"),
    }
    names = ("train.txt", "test.txt", "rul.txt")
    tables = make_valid_file_tables(
        {
            (delivery, n): t
            for delivery, texts in contents.items()
            for n, t in zip(names, texts)
        }
    )
    tables["file_manifest"] += [make_manifest_row(5, name, "wanted") for name in names]
    tables["raw_files"] += [
        copy(1, 1, "train.txt", train, "mirror"),
        copy(2, 1, "train.txt", train[:-1]),
        copy(3, 1, "Train.TXT", train),
        copy(4, 5, "train.txt", None),
        copy(5, 5, "test.txt", "wanted", "mirror"),
        copy(6, 6, "test.txt", "Prüfstand °C"),
        *(
            copy(1000 + number, 1, "rul.txt", f"error page {number}")
            for number in range(60)
        ),
    ]
    return tables
