"""The tables maintained by the batch jobs, stored under a single root folder."""

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from aneroid.functions.moments import METRIC_SUM_FIELDS, STATISTIC_FIELDS
from aneroid.operators.agreement import CALIBRATION_FIELDS
from aneroid.operators.incidents import INCIDENT_FIELDS
from aneroid.operators.rollups import merge_sums
from aneroid.operators.sketches import ACTIVITY_SKETCH_FIELDS, VALUE_SKETCH_FIELDS
from aneroid.schemas import ATTEMPTS_SCHEMA, UNROUNDED_FIELDS, UPLOADS_SCHEMA
from aneroid.sources.catalog import refresh_views
from aneroid.sources.keys import KeySet
from aneroid.sources.readings import ReadingsTable
from aneroid.sources.scratch import create_scratch_folder
from aneroid.sources.table import MergeTable, Table

_CYCLE_KEY_FIELDS = "station_id bigint, cycle_id bigint"


class Warehouse:
    """The tables under ``root``. Each is created by the first job that writes to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def _table(self, name: str, schema: str, dated_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, dated_by)

    @cached_property
    def readings(self) -> ReadingsTable:
        """The full history of readings."""
        return ReadingsTable(self.spark, f"{self.root}/readings", refresh_views)

    @cached_property
    def dropped_readings(self) -> Table:
        """Readings removed as duplicates during compaction."""
        schema = (
            f"id bigint, {_CYCLE_KEY_FIELDS}, created_at timestamp, source_id bigint"
        )
        return self._table("dropped_readings", schema, "created_at")

    @cached_property
    def unstored_cycles(self) -> Table:
        """Cycles that produced no reading: aborted ones, and rejected ones with their values."""
        schema = f"{_CYCLE_KEY_FIELDS}, outcome string, {UNROUNDED_FIELDS}, created_at timestamp"
        return self._table("unstored_cycles", schema, "created_at")

    @cached_property
    def incidents(self) -> Table:
        """The data-quality incident log."""
        return self._table("incidents", INCIDENT_FIELDS, "created_at")

    @cached_property
    def refused_uploads(self) -> Table:
        """Rejected uploads, with their body and the rejection reason."""
        return self._table("refused_uploads", f"{UPLOADS_SCHEMA}, status string")

    @cached_property
    def resend(self) -> Table:
        """Cycles that stations should upload again."""
        return self._table(
            "resend", f"{_CYCLE_KEY_FIELDS}, last_outcome string, upload_id bigint"
        )

    @cached_property
    def attempts(self) -> Table:
        """Deduplicated device reads, with the action that the spool merge applied to each."""
        return self._table(
            "attempts", f"{ATTEMPTS_SCHEMA}, merge_action string", "observed_at"
        )

    @cached_property
    def bad_lines(self) -> Table:
        """Spooled lines that are not valid attempts, with their source location where known."""
        schema = "line_id bigint, file_id bigint, line_no int, file_path string, bad_line string"
        return self._table("bad_lines", schema)

    @cached_property
    def bad_export_lines(self) -> Table:
        """Invalid lines from station database exports, with the rejection reason."""
        schema = "station_id bigint, file_path string, bad_line string, reason string"
        return self._table("bad_export_lines", schema)

    @cached_property
    def daily_summary(self) -> Table:
        """The six summary statistics per station and UTC day."""
        schema = f"station_id bigint, day timestamp, {STATISTIC_FIELDS}"
        return self._table("daily_summary", schema, "day")

    @cached_property
    def hourly_sums(self) -> MergeTable:
        """Partial aggregates for the six summary statistics, one row per station and UTC hour."""
        schema = f"station_id bigint, hour timestamp, {METRIC_SUM_FIELDS}"
        table = self._table("hourly_sums", schema, "hour")
        return MergeTable(
            table, lambda sums: merge_sums(sums, ["station_id", "hour"]), max_parts=1
        )

    @cached_property
    def value_sketches(self) -> Table:
        """A quantile sketch per UTC day and metric."""
        return self._table("value_sketches", VALUE_SKETCH_FIELDS, "day")

    @cached_property
    def activity_sketches(self) -> Table:
        """Sketches of the active stations and cycles per UTC hour."""
        return self._table("activity_sketches", ACTIVITY_SKETCH_FIELDS, "hour")

    @cached_property
    def calibration(self) -> Table:
        """The linear calibration of each secondary thermometer."""
        return self._table("calibration", CALIBRATION_FIELDS)

    def readings_between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the readings in ``(start, end]`` without listing other date partitions."""
        return self.readings.between(start, end)

    def unknown(self, df: DataFrame, key: list[str]) -> DataFrame:
        """Return the rows whose ``key`` matches neither a stored reading nor a dropped duplicate."""
        keys = KeySet(df, key)
        stored_keys, dropped_keys = (
            table.matching(keys).select(*key)
            for table in (self.readings, self.dropped_readings)
        )
        return df.join(stored_keys.union(dropped_keys), key, "anti")
