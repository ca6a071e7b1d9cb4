"""Tests for the telemetry quality gate and related reports."""

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, make_degradation_readings, write_tables
from tests.support import read_csv
from wearline.operators.quality import TelemetryValidationError
from wearline.plans import monitoring, telemetry
from wearline.sources.folders import Folder

CLEAN_READINGS = make_degradation_readings({1: 300, 2: 300}, seed=0)


def test_clean_telemetry_passes_every_check(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, train_readings=CLEAN_READINGS, fleet_readings=CLEAN_READINGS
    )
    report = telemetry.telemetry_quality_report(spark, data_dir, strict=True).collect()
    assert {(row.status, row.inference_blocked) for row in report} == {("PASS", False)}


@pytest.mark.parametrize("absent", [["sensor_1", "setting_2"], ["time_in_cycles"]])
def test_missing_columns_fail_validation_and_are_reported(spark, tmp_path, absent):
    data_dir = write_tables(tmp_path, train_readings=CLEAN_READINGS)
    incomplete_table = make_arrow_table("fleet_readings", CLEAN_READINGS).drop_columns(
        absent
    )
    pq.write_table(incomplete_table, tmp_path / "fleet_readings.parquet")
    with pytest.raises(TelemetryValidationError, match="required_schema"):
        telemetry.telemetry_quality_report(
            spark, data_dir, str(tmp_path / "out"), strict=True
        )
    report = read_csv(tmp_path / "out" / "current" / "quality_report")
    assert len(report) == 5
    assert (report[0]["status"], report[0]["detail"]) == ("FAIL", ", ".join(absent))


def test_every_reading_is_either_passed_or_quarantined(strained, awkward_dir, tmp_path):
    checks = telemetry.engine_quality_gate(
        strained, awkward_dir, str(tmp_path)
    ).collect()
    output_rows = (
        Folder(strained, tmp_path).current_version().read_table("readings").collect()
    )
    input_ids = pq.read_table(f"{awkward_dir}/fleet_readings.parquet")[
        "reading_id"
    ].to_pylist()
    assert sorted(row.reading_id for row in output_rows) == sorted(input_ids)
    gate_results = {(row.unit_number, row.gate == "passed") for row in output_rows}
    assert gate_results == {(row.unit_number, row.passed) for row in checks}
    reasons = {row.unit_number: row.failed_checks for row in output_rows}
    assert (
        reasons[25] is None
        and reasons[7] == "missing_values,duplicate_cycles,order_breaks"
    )


def test_drift_report_is_written_in_descending_psi_order(spark, awkward_dir, tmp_path):
    report = monitoring.drift_report(spark, awkward_dir, str(tmp_path)).collect()
    written_psi = [
        float(row["psi"]) for row in read_csv(tmp_path / "current" / "drift_report")
    ]
    assert written_psi == sorted((row.psi for row in report), reverse=True)
