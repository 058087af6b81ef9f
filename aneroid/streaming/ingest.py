"""Streaming ingestion and cleaning of raw device reads."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aneroid.functions import clock
from aneroid.operators.cycles import (
    AGGREGATED_CYCLE_FIELDS,
    aggregate_cycles,
    explode_cycles,
)
from aneroid.operators.decode import decode
from aneroid.operators.ingest import conform_cycles, is_late, to_readings
from aneroid.operators.reconcile import reconcile_aggregated
from aneroid.schemas import (
    ATTEMPT_KEY,
    ATTEMPTS_SCHEMA,
    CYCLE_KEY,
    MEASUREMENT_FIELDS,
    MEASUREMENT_TYPES,
    UNROUNDED_FIELDS,
)
from aneroid.sensors import DEFAULT_POLICY, STANDARD_SENSORS, RetryPolicy, Sensor
from aneroid.sources.cycle_calendar import CycleDateIndex
from aneroid.sources.keys import KeySet
from aneroid.sources.overlap import run_concurrently
from aneroid.sources.table import MergeTable, Table
from aneroid.streaming.hourly import HourlyAggregateTable
from aneroid.streaming.job import MicroBatch, StreamJob


@dataclass(kw_only=True)
class Ingest(StreamJob):
    """Maintains one reading per cycle, built from the reads that reach the collector on time.

    Cycles have no end marker, so a reading is published immediately and updated whenever more
    reads arrive. This uses no Spark state: each cycle's few decoded reads are stored with its
    outcome, and a batch reprocesses only the affected cycles, scanning only their date partitions.
    A reading's slot is the period of length ``cadence`` in which its cycle started.
    To publish only after an inactivity timeout, see :mod:`aneroid.streaming.revisions`.
    """

    inputs = ("attempts",)

    cadence: timedelta = timedelta(minutes=10)
    sensors: Sequence[Sensor] = STANDARD_SENSORS
    policy: RetryPolicy = DEFAULT_POLICY

    def _follow(self, attempts: DataFrame) -> StreamingQuery:
        return self._launch("cycles", attempts, self._handle)

    def result(self) -> DataFrame:
        stored = self._cycles.read().filter("outcome = 'stored'")
        slot = clock.floor_time("started_at", clock.micros(self.cadence)).alias("slot")
        return stored.select(*CYCLE_KEY, slot, "rounded.*", "created_at")

    def rejected_cycles(self) -> DataFrame:
        """Return the cycles whose latest values do not fit the storage types, with those values."""
        rejected = self._cycles.read().filter("outcome = 'rejected'")
        return rejected.select(*CYCLE_KEY, "created_at", *MEASUREMENT_TYPES)

    def late_attempts(self) -> DataFrame:
        """Return the deduplicated reads that were excluded for arriving late."""
        return self._late.read()

    @cached_property
    def _cycles(self) -> Table:
        outcome_fields = (
            f"outcome string, {UNROUNDED_FIELDS}, rounded struct<{MEASUREMENT_FIELDS}>"
        )
        return self._table(
            "cycles", f"{AGGREGATED_CYCLE_FIELDS}, {outcome_fields}", "created_at"
        )

    @cached_property
    def _calendar(self) -> CycleDateIndex:
        return CycleDateIndex(self._cycles)

    @cached_property
    def _late(self) -> MergeTable:
        table = self._table("late_attempts", ATTEMPTS_SCHEMA, "received_at")
        return MergeTable(table, lambda df: df.dropDuplicates(ATTEMPT_KEY))

    def _handle(self, batch: MicroBatch) -> None:
        self._clean(batch, batch.rows)

    def _clean(self, batch: MicroBatch, attempts: DataFrame) -> DataFrame:
        """Upsert and return the cycles affected by the attempts. This is idempotent."""
        late_condition = is_late()
        cycles, _ = run_concurrently(
            self.spark,
            lambda: self._revise_cycles(batch, attempts.filter(~late_condition)),
            lambda: self._late.add(attempts.filter(late_condition), batch.label),
        )
        return cycles

    def _revise_cycles(self, batch: MicroBatch, on_time: DataFrame) -> DataFrame:
        # Use one narrow summary for all lookups to avoid rescanning the reads.
        day = clock.floor_time("observed_at", clock.DAY).alias("observed_at")
        cycle_days = batch.keep(on_time.select(*CYCLE_KEY, day).distinct())
        affected_keys = KeySet(cycle_days, CYCLE_KEY, repeats=False)
        # A cycle's partition date comes from one of its reads.
        self._calendar.enter(cycle_days, "observed_at")
        dates = self._calendar.dates(cycle_days)
        updated = self._revised(
            batch, on_time, self._cycles.matching(affected_keys, dates)
        )
        return self._cycles.upsert(updated, affected_keys, dates, rebalance=False)

    def _revised(
        self, batch: MicroBatch, on_time: DataFrame, existing: DataFrame
    ) -> DataFrame:
        """Return the recomputed cycles that will replace the ``existing`` ones."""
        prior_reads = explode_cycles(existing)
        reads = (
            decode(on_time, self.sensors)
            .select(*prior_reads.columns)
            .union(prior_reads)
        )
        aggregated = aggregate_cycles(
            reads, len(self.sensors), self.policy.max_attempts
        )
        return conform_cycles(
            reconcile_aggregated(aggregated, self.sensors, self.policy)
        )


class IngestToHourly(Ingest):
    """Extends :class:`Ingest` to maintain fleet-wide hourly statistics.

    An updated reading is retracted from its old hour and added to its new one. The delta is
    committed before the cycle is overwritten, so a retried batch either still sees the old reading
    or has already had its delta applied.
    """

    def result(self) -> DataFrame:
        return self._hourly.statistics()

    @cached_property
    def _hourly(self) -> HourlyAggregateTable:
        return HourlyAggregateTable(self.spark, f"{self.output}/hourly_sums")

    def _revised(
        self, batch: MicroBatch, on_time: DataFrame, existing: DataFrame
    ) -> DataFrame:
        updated = batch.keep(
            self._cycles.conform(super()._revised(batch, on_time, existing))
        )
        self._hourly.apply(to_readings(existing), to_readings(updated), batch.label)
        return updated
