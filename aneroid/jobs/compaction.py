"""Compact a readings table fragmented by many small appends."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import functions as F

from aneroid.schemas import MEASUREMENT_TYPES
from aneroid.sources.scratch import materialize
from aneroid.sources.warehouse import Warehouse

_DEDUP_COLUMNS = ["station_id", "created_at", *MEASUREMENT_TYPES]


def compact_readings(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> None:
    """Compact and deduplicate the readings for the given dates (default: all dates).

    Among rows with the same station, timestamp and measurements, the lowest id is kept. Dropped
    ids are recorded before the rewrite commits, so none are lost if the job is interrupted.
    """
    stored = warehouse.readings.read_filed(dates)
    lineage_aggs = [
        F.min_by(name, "id").alias(name)
        for name in stored.columns
        if name not in _DEDUP_COLUMNS
    ]
    with warehouse.readings.replacing(
        stored.groupBy(*_DEDUP_COLUMNS).agg(*lineage_aggs), dates
    ) as deduped:
        warehouse.dropped_readings.append_new(
            materialize(stored.join(deduped, "id", "anti")), ["id"]
        )
