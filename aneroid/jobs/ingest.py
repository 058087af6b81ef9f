"""Ingest raw device reads into the readings table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aneroid.operators.decode import decode
from aneroid.operators.incidents import list_incidents, quality_log
from aneroid.operators.ingest import clean_cycles, to_readings
from aneroid.schemas import CYCLE_KEY, ID_SORT_COLUMNS, MEASUREMENT_TYPES
from aneroid.sensors import DEFAULT_POLICY, STANDARD_SENSORS, RetryPolicy, Sensor
from aneroid.sources.catalog import refresh_views
from aneroid.sources.keys import KeySet
from aneroid.sources.scratch import materialize_with_count
from aneroid.sources.warehouse import Warehouse

# Columns needed to store a cleaned cycle, and the extra columns needed to list its incidents.
OUTCOME_COLUMNS = [*CYCLE_KEY, "outcome", *MEASUREMENT_TYPES, "rounded", "created_at"]
TRACE_COLUMNS = ["reads", "tallies", "checks", "silent_sensor"]


def import_history(warehouse: Warehouse, readings: DataFrame) -> None:
    """Initialize the readings table from historical data, preserving its ids.

    Re-importing the same history is a no-op. A different history is rejected once the table has
    rows, because its ids could collide with existing ones.
    """
    if not warehouse.readings.parts():
        warehouse.readings.append(readings)
        return
    if not warehouse.unknown(readings, ["id", "station_id", "created_at"]).isEmpty():
        raise ValueError(
            "the table already has other readings, whose ids the history could repeat"
        )
    refresh_views(warehouse.readings)


def ingest_attempts(
    warehouse: Warehouse,
    attempts: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
    with_incidents: bool = False,
) -> None:
    """Append a reading for each cycle that has none yet, and record cycles that produce none.

    Readings are written last, so a cycle with a reading also has all its auxiliary records. Those
    records are replaced when a cycle is reprocessed. Use :mod:`aneroid.jobs.repair` for
    late-arriving reads that belong to a cycle from an earlier load.
    """
    with_incidents = with_incidents or warehouse.incidents.exists()
    columns = OUTCOME_COLUMNS + TRACE_COLUMNS if with_incidents else OUTCOME_COLUMNS
    cleaned = clean_cycles(attempts, sensors, policy).select(*columns)
    cleaned, count = materialize_with_count(cleaned, "outcome = 'stored'")
    if warehouse.readings.exists():
        new_cycles = warehouse.unknown(cleaned, CYCLE_KEY)
        cleaned, count = materialize_with_count(new_cycles, "outcome = 'stored'")
    cycle_keys = KeySet(cleaned, CYCLE_KEY)
    if with_incidents:
        warehouse.incidents.upsert(list_incidents(cleaned, policy), cycle_keys)
    warehouse.unstored_cycles.upsert(cleaned.filter("outcome != 'stored'"), cycle_keys)
    with_ids = warehouse.readings.with_new_ids(
        to_readings(cleaned), ID_SORT_COLUMNS, count
    )
    warehouse.readings.append(with_ids, rebalance=False)


def log_incidents(
    warehouse: Warehouse,
    attempts: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> None:
    """Append incidents for cycles that are not yet in the log, without storing readings."""
    logged = warehouse.incidents.matching(KeySet(attempts, CYCLE_KEY))
    incidents = quality_log(decode(attempts, sensors), sensors, policy)
    warehouse.incidents.append(incidents.join(logged, CYCLE_KEY, "anti"))
