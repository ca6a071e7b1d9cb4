"""Tests for checkpoint lookbacks, which must cover enough readings to match full-history scoring."""

import random

import pytest

from tests.builders import (
    make_edge_case_tables,
    make_dataframe,
    make_reading,
    write_tables,
)
from wearline.operators import labels


def make_dirty_readings() -> list[dict]:
    """Build synthetic readings with missing cycles, resends, duplicate IDs and null keys."""
    rng = random.Random(0)
    keys = [
        (unit, cycle)
        for unit, sample_rate in enumerate([1.0, 0.9, 0.6, 0.3, 0.1] * 3)
        for cycle in range(rng.choice([3, 22, 125, 300]))
        if rng.random() < sample_rate
    ]
    keys += [(20, cycle) for cycle in (-(10**9), 5, 600, 7_000, 9_880, 10_000)]
    keys += [(21, cycle) for cycle in (None, None, 1, 2, 11)]
    keys += [(22, 1), (23, None), (None, 1), (None, 2)]
    keys += [(24, cycle) for cycle in [*range(60), *[49] * 400]]
    keys += rng.sample(keys, 80)
    rng.shuffle(keys)

    def sample_value(baseline: float) -> float | None:
        return baseline + rng.random() if rng.random() < 0.9 else None

    rows = [
        make_reading(
            i,
            unit,
            0,
            sensor_1=sample_value(100),
            sensor_2=sample_value(200),
            time_in_cycles=cycle,
        )
        for i, (unit, cycle) in enumerate(keys)
    ]
    return rows + rows[:100]


def test_lookback_extends_only_for_engines_with_missing_cycles(spark):
    cycles_by_unit = {
        1: range(200),
        2: [cycle for cycle in range(200) if cycle != 187],
        3: range(12),
        4: [7],
    }
    keys = [
        (unit, cycle) for unit, cycles in cycles_by_unit.items() for cycle in cycles
    ]
    readings = make_dataframe(
        spark, "train_readings", [make_reading(i, *key) for i, key in enumerate(keys)]
    )
    lookbacks = labels.compute_checkpoint_lookbacks(
        readings, labels.failures(readings), lookback=4
    )
    assert dict(lookbacks.select("unit_number", "reach").collect()) == {
        1: 4,
        2: 5,
        3: 4,
        4: 0,
    }
