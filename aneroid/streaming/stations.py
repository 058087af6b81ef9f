"""Streaming jobs that track the current state of each station."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aneroid.operators import conditions, coverage
from aneroid.schemas import MEASUREMENT_FIELDS
from aneroid.sources.table import MergeTable, Table
from aneroid.streaming.job import MicroBatch, StreamJob


class SlotReadings(StreamJob):
    """Keeps the first reading to arrive for each station and slot, however late duplicates arrive.

    The output table is the deduplication state: each batch is checked against the date partitions
    it affects.
    """

    def _follow(self, readings: DataFrame) -> StreamingQuery:
        return self._launch("slots", readings, self._pass_on)

    def result(self) -> DataFrame:
        return self._passed.read()

    @cached_property
    def _passed(self) -> Table:
        schema = "station_id bigint, slot timestamp, id bigint, created_at timestamp"
        return self._table("slot_readings", f"{schema}, {MEASUREMENT_FIELDS}", "slot")

    def _pass_on(self, batch: MicroBatch) -> None:
        deduplicated = batch.keep(coverage.first_per_slot(batch.rows))
        self._passed.append_new(deduplicated, ["station_id", "slot"], within_dates=True)


class CurrentConditions(StreamJob):
    """Maintains the latest plausible values per station. Late rows never overwrite newer ones."""

    def _follow(self, readings: DataFrame) -> StreamingQuery:
        return self._launch("conditions", readings, self._upsert)

    def result(self) -> DataFrame:
        return conditions.current_conditions(self._latest.table.read())

    @cached_property
    def _latest(self) -> MergeTable:
        table = self._table("conditions", conditions.LATEST_FIELDS)
        return MergeTable(table, conditions.merge_latest, max_parts=1)

    def _upsert(self, batch: MicroBatch) -> None:
        self._latest.add(conditions.latest_values(batch.rows), batch.label)


class StationSessions(StreamJob):
    """Maintains uptime sessions per station. A late reading can extend a session or merge two."""

    def _follow(self, readings: DataFrame) -> StreamingQuery:
        return self._launch("sessions", readings, self._add)

    def result(self) -> DataFrame:
        return coverage.flag_silence(self._sessions.read())

    @cached_property
    def _sessions(self) -> MergeTable:
        schema = "station_id bigint, started_at timestamp, ended_at timestamp, row_count bigint"
        return MergeTable(
            self._table("sessions", schema, "started_at"), coverage.merge_sessions
        )

    def _add(self, batch: MicroBatch) -> None:
        self._sessions.add(coverage.station_sessions(batch.rows), batch.label)
