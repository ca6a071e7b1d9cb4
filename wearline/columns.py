"""Names of the telemetry columns."""

UNIT = "unit_number"
CYCLE = "time_in_cycles"
READING_ID = "reading_id"
SCORE_ID = "score_id"

SETTINGS = tuple(f"setting_{number}" for number in range(1, 4))
SENSORS = tuple(f"sensor_{number}" for number in range(1, 22))

# Values recorded for an engine in each cycle.
MEASUREMENTS = (*SETTINGS, *SENSORS)
# Candidate model inputs, including the engine's age in cycles.
SIGNALS = (CYCLE, *MEASUREMENTS)
# The 26 columns of a trajectory file, in file order.
TELEMETRY = (UNIT, *SIGNALS)

# Sort key for an engine's readings: cycle, then arrival order to break ties for resent cycles.
READING_ORDER = (CYCLE, READING_ID)
