"""Close cycles after an inactivity timeout and publish later corrections to a change feed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aneroid.functions import clock
from aneroid.jobs.repair import replace_readings
from aneroid.operators.decode import decode
from aneroid.operators.revisions import (
    REVISION_FIELDS,
    latest_revisions,
    net_changes,
    next_revisions,
    extract_readings,
)
from aneroid.schemas import CYCLE_KEY
from aneroid.sensors import DEFAULT_POLICY, STANDARD_SENSORS, RetryPolicy, Sensor
from aneroid.sources.cycle_calendar import CycleDateIndex
from aneroid.sources.keys import KeySet
from aneroid.sources.overlap import run_concurrently
from aneroid.sources.scratch import materialize
from aneroid.sources.table import MergeTable, Table, collect_distinct_dates
from aneroid.sources.warehouse import Warehouse
from aneroid.streaming.hourly import HourlyAggregateTable
from aneroid.streaming.job import MicroBatch, StreamJob
from aneroid.streaming.timers import SESSION_FIELDS, InactivityTimers

_CYCLE_KEY_FIELDS = "station_id bigint, cycle_id bigint"
_DECODED_READS_SCHEMA = (
    f"{_CYCLE_KEY_FIELDS}, sensor_ord int, attempt_no int, observed_at timestamp, received_at timestamp, "
    "parsed boolean, sane boolean, temperature double, humidity double, pressure double"
)

_Materializer = Callable[[DataFrame], DataFrame]


def _read_existing_rows(
    table: Table, expired: DataFrame, expired_keys: KeySet
) -> DataFrame:
    return table.matching(expired_keys, CycleDateIndex(table).dates(expired))


@dataclass(kw_only=True)
class CycleRevisions(StreamJob):
    """Publishes a cycle's reading after an inactivity timeout, and a revision if more reads arrive.

    A cycle closes when the stream's ``received_at`` is more than ``watermark`` past its last read.
    Its timer then expires, and it is final until another read reopens it. Late reads are never
    dropped. Files may arrive out of order by up to ``disorder`` without affecting the change feed.
    Beyond that, a cycle may get extra revisions but still converges to the same reading.

    The change feed is append-only. Each commit, or *step*, is applied to the readings in the job's
    :attr:`warehouse` and to an hourly aggregate. ``cadence`` is the slot length. A batch scans only
    the date partitions of the cycles it closes, regardless of how much history is stored.
    """

    inputs = ("attempts",)

    cadence: timedelta = timedelta(minutes=10)
    watermark: timedelta = timedelta(minutes=20)
    disorder: timedelta = timedelta(0)
    sensors: Sequence[Sensor] = STANDARD_SENSORS
    policy: RetryPolicy = DEFAULT_POLICY

    def result(self) -> DataFrame:
        metadata_cols = ["revision_no", "closed_at", "read_count", "change_kind"]
        return self.changes().select(*CYCLE_KEY, *metadata_cols, "new.*")

    def changes(self, after_step: int = 0) -> DataFrame:
        """Return revisions after ``after_step``, with their ``step`` and ``old``/``new`` readings."""
        return self._feed.read().filter(F.col("step") > after_step)

    def cycles(self) -> DataFrame:
        """Return each cycle's ``slot``, latest published reading and ``is_final`` flag."""
        open_keys = (
            self.open_cycles().selectExpr(*CYCLE_KEY, "true AS is_open").distinct()
        )
        return (
            latest_revisions(self.changes())
            .join(open_keys, CYCLE_KEY, "full")
            .select(
                *CYCLE_KEY,
                clock.floor_time("last.started_at", clock.micros(self.cadence)).alias(
                    "slot"
                ),
                "last.new.*",
                F.isnull("is_open").alias("is_final"),
            )
        )

    def open_cycles(self) -> DataFrame:
        """Return all active state: the first and last ``received_at`` of each open session."""
        return self._timers.running()

    def hourly(self) -> DataFrame:
        """Return fleet-wide statistics per UTC hour over the latest published readings."""
        return self._hourly.statistics()

    def finish(self) -> None:
        """Close all open cycles after the stream has ended. The job can still be restarted."""
        with self._timers.running_out() as expired:
            self._close(expired, materialize)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse that stores the readings. Reading IDs are stable across updates."""
        return Warehouse(self.spark, f"{self.output}/warehouse")

    @cached_property
    def _reads(self) -> MergeTable:
        return MergeTable(
            self._table("reads", _DECODED_READS_SCHEMA, "received_at"),
            lambda df: df.distinct(),
        )

    @cached_property
    def _timers(self) -> InactivityTimers:
        table = self._table("open_cycles", f"{_CYCLE_KEY_FIELDS}, {SESSION_FIELDS}")
        return InactivityTimers(
            table, CYCLE_KEY, *map(clock.micros, (self.watermark, self.disorder))
        )

    @cached_property
    def _feed(self) -> MergeTable:
        table = self._table("revisions", f"{REVISION_FIELDS}, step bigint", "closed_at")
        return MergeTable(table, lambda df: df)

    @cached_property
    def _hourly(self) -> HourlyAggregateTable:
        return HourlyAggregateTable(self.spark, f"{self.output}/hourly_sums")

    def _follow(self, attempts: DataFrame) -> StreamingQuery:
        return self._launch("revisions", attempts, self._handle)

    def _handle(self, batch: MicroBatch) -> None:
        run_concurrently(
            self.spark,
            lambda: self._reads.add(decode(batch.rows, self.sensors), batch.label),
            lambda: CycleDateIndex(self._reads.table).enter(batch.rows, "received_at"),
        )
        with self._timers.advancing(batch.rows, "received_at", batch.keep) as expired:
            self._close(expired, batch.keep)

    def _close(self, expired: DataFrame, persist: _Materializer) -> None:
        # An interrupted run may have published a step without applying it.
        self._apply_last_step(persist)
        expired_keys = KeySet(expired, CYCLE_KEY)
        if not expired_keys.size:
            return
        reads, published = run_concurrently(
            self.spark,
            lambda: _read_existing_rows(
                self._reads.table, expired, expired_keys
            ).distinct(),
            lambda: _read_existing_rows(self._feed.table, expired, expired_keys),
        )
        gap_micros = clock.micros(self.watermark)
        step = self._feed.table.write_count() + 1
        revisions = next_revisions(
            expired, reads, published, gap_micros, self.sensors, self.policy
        )
        step_revisions = persist(revisions.withColumn("step", F.lit(step)))
        CycleDateIndex(self._feed.table).enter(step_revisions, "closed_at")
        dates = collect_distinct_dates(step_revisions, "closed_at")
        self._feed.add(step_revisions, f"step-{step}")
        self._apply_last_step(persist, dates)

    def _apply_last_step(
        self, persist: _Materializer, feed_dates: set[date] | None = None
    ) -> None:
        step = self._feed.table.write_count()
        if not step or self._hourly.has_applied(f"step-{step}"):
            return
        changes = persist(
            net_changes(self._feed.table.read(feed_dates).filter(F.col("step") == step))
        )
        old = extract_readings(changes, "old")
        new = extract_readings(changes, "new")
        dates = collect_distinct_dates(old.union(new), "created_at")
        existing = self.warehouse.readings.matching(KeySet(changes, CYCLE_KEY), dates)
        replace_readings(self.warehouse, existing, new, persist, dates)
        self._hourly.apply(old, new, f"step-{step}")
