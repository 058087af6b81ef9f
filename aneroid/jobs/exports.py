"""Import per-station database exports into the central readings table."""

from pyspark.sql import functions as F

from aneroid.schemas import MEASUREMENT_TYPES
from aneroid.sources.exports import STATION_PATH_PATTERN, read_exports
from aneroid.sources.scratch import materialize, materialize_with_count
from aneroid.sources.warehouse import Warehouse

_SOURCE_KEY = ["station_id", "source_id"]


def import_exports(
    warehouse: Warehouse, folder: str, station_pattern: str = STATION_PATH_PATTERN
) -> int:
    """Append new readings from an export folder and return their count. Quarantine invalid lines.

    Source ids are only unique per station, so each reading gets a new id and keeps the original as
    ``source_id``. Readings are keyed by station and source id, so importing the same or a later
    export adds only new rows. If two lines share a key, the earlier timestamp wins.
    """
    lines = materialize(read_exports(warehouse.spark, folder, station_pattern))
    invalid = lines.filter("reason IS NOT NULL")
    warehouse.bad_export_lines.append_new(invalid, ["file_path", "bad_line"])

    earliest = F.min(F.struct("created_at", *MEASUREMENT_TYPES)).alias("reading")
    new_lines = warehouse.unknown(lines.filter("reason IS NULL"), _SOURCE_KEY)
    deduped = (
        new_lines.groupBy(*_SOURCE_KEY).agg(earliest).select(*_SOURCE_KEY, "reading.*")
    )
    new_readings, count = materialize_with_count(deduped)
    with_ids = warehouse.readings.with_new_ids(
        new_readings, ["created_at", *_SOURCE_KEY], count
    )
    warehouse.readings.append(with_ids, rebalance=False)
    return count
