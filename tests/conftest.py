"""Shared Spark session and data directory fixtures."""

import os
from pathlib import Path

import pytest

from tests import builders
from wearline.session import (
    MAX_BROADCAST_BYTES,
    MIN_SEGMENT_ROWS,
    build_session,
    tune_for_wide_rows,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": 8,
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces the large-table code paths on small inputs.

    Engine histories are split into segments and broadcast joins are disabled. The session time
    zone is far from UTC, which must not affect any result.
    """
    session = tune_for_wide_rows(spark.newSession())
    session.conf.set(MIN_SEGMENT_ROWS, 20)
    session.conf.set(MAX_BROADCAST_BYTES, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which only the configuration and model tables have rows."""
    static_tables = ("policy_options", "model_nodes", "calibration_knots", "saved_run")
    tables = {
        n: rows if n in static_tables else []
        for n, rows in builders.make_edge_case_tables().items()
    }
    return builders.write_tables(tmp_path_factory.mktemp("empty"), **tables)
