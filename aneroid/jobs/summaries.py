"""Maintain summary tables incrementally, without rescanning the full history."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from aneroid.jobs.ingest import ingest_attempts
from aneroid.operators.rollups import finalize_stats, station_sums
from aneroid.operators.sketches import activity_sketches, value_sketches
from aneroid.sensors import DEFAULT_POLICY, STANDARD_SENSORS, RetryPolicy, Sensor
from aneroid.sources.table import collect_distinct_dates
from aneroid.sources.warehouse import Warehouse


def refresh_daily_summary(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> None:
    """Recompute the daily summary from stored readings for the given dates (default: all dates)."""
    summary = finalize_stats(station_sums(warehouse.readings.read(dates), "day"))
    warehouse.daily_summary.replace(summary, dates)


def attempts_to_daily(
    warehouse: Warehouse,
    attempts: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> None:
    """Ingest readings and incidents, then refresh the daily summary for the affected dates."""
    ingest_attempts(warehouse, attempts, sensors, policy, with_incidents=True)
    refresh_daily_summary(warehouse, collect_distinct_dates(attempts, "observed_at"))


def merge_hourly(warehouse: Warehouse, readings: DataFrame, load_name: str) -> None:
    """Merge a batch of readings into the hourly summary. Idempotent per ``load_name``."""
    warehouse.hourly_sums.add(station_sums(readings, "hour"), load_name)


def hourly_summary(warehouse: Warehouse) -> DataFrame:
    """Return the six statistics per station and UTC hour across all merged batches."""
    return finalize_stats(warehouse.hourly_sums.table.read())


def sketch_values(warehouse: Warehouse, readings: DataFrame, load_name: str) -> None:
    """Store daily quantile sketches for a batch of readings. Idempotent per ``load_name``."""
    warehouse.value_sketches.append(value_sketches(readings), load_name)


def sketch_activity(warehouse: Warehouse, attempts: DataFrame) -> None:
    """Store hourly activity sketches for the attempts. Duplicate sketches do not affect results."""
    warehouse.activity_sketches.append(activity_sketches(attempts))
