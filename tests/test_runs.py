"""Tests for end-to-end runs, their published outputs and the CLI."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.builders import write_tables
from tests.support import read_json_lines
from wearline import cli
from wearline.catalog import discover_jobs
from wearline.plans import history, scoring

NUM_TREES = 10


def document(path: Path):
    return json.loads(path.read_text())


def test_second_export_replaces_first(spark, sample_dir, awkward_dir, tmp_path):
    for data_dir in (sample_dir, awkward_dir):
        scoring.export_fleet_dashboard(spark, data_dir, output_dir=str(tmp_path))
    assert [path.name for path in tmp_path.glob("[!_]*")] == ["current"]
    assert document(tmp_path / "current" / "dashboard.json")["metrics"] == {
        "feature_count": 6
    }
    engines = read_json_lines(tmp_path / "current" / "engines")
    assert len(engines) == 7 and set(engines[0]["history"][0]) == {
        "cycle",
        "predicted_rul",
        "risk",
    }
    meta = document(tmp_path / "current" / "dashboard.json")["meta"]
    assert meta["model"] == "Random Forest"
    assert (meta["threshold"], meta["maintenance_horizon"]) == (0.14, 30)


def test_export_raises_without_saved_models(spark, awkward_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved models"):
        scoring.export_fleet_dashboard(spark, awkward_dir, model_dir=str(tmp_path))


def test_cli_forwards_options_and_saves_result(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "risk_queue",
            awkward_dir,
            "--threshold",
            "0.8",
            "--save",
            str(tmp_path / "queue"),
        ]
    )
    assert set(pd.read_parquet(tmp_path / "queue").risk) == {0.8, 1.0}


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_jobs())
