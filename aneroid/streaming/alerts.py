"""Streaming alerts for sensor failures and deviations between sensors."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aneroid.functions import clock
from aneroid.operators.alerts import (
    ALERT_FIELDS,
    ALERT_STATE_FIELDS,
    update_alerts,
    merge_alerts,
)
from aneroid.operators.decode import decode, filter_by_sensors
from aneroid.operators.health import (
    ALERT_SLOTS,
    add_failure_counts,
    count_failures,
    failure_alerts,
)
from aneroid.operators.ingest import is_late
from aneroid.schemas import ATTEMPT_KEY
from aneroid.sources.keys import KeySet
from aneroid.sources.overlap import run_concurrently
from aneroid.sources.table import MergeTable, Table, collect_distinct_dates
from aneroid.streaming.job import MicroBatch, StreamJob, get_earliest_period_start


def _build_counts_schema(time_col: str) -> str:
    return (
        f"station_id bigint, sensor_ord int, {time_col} timestamp, "
        "attempt_count bigint, failed_count bigint"
    )


class FailureAlerts(StreamJob):
    """Alerts on one-hour sliding windows in which most of a sensor's reads failed.

    An alert is raised once its window crosses the threshold, and retracted if later reads bring it
    back below. Duplicate reads share an ``observed_at``, so they are deduplicated against a
    date-partitioned table of the reads counted so far. Files may therefore arrive in any order,
    and Spark keeps no streaming state.
    """

    inputs = ("attempts",)

    def _follow(self, attempts: DataFrame) -> StreamingQuery:
        on_time = filter_by_sensors(attempts).filter(~is_late())
        decoded = decode(on_time).select(*ATTEMPT_KEY, "observed_at", "sane")
        return self._launch("failures", decoded, self._revise)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @cached_property
    def _counted(self) -> MergeTable:
        key_fields = (
            "station_id bigint, cycle_id bigint, sensor_ord int, attempt_no int"
        )
        reads = self._table(
            "counted_reads", f"{key_fields}, observed_at timestamp", "observed_at"
        )
        return MergeTable(reads, lambda df: df)

    @cached_property
    def _counts(self) -> MergeTable:
        counts = self._table("failure_counts", _build_counts_schema("slot"), "slot")
        return MergeTable(counts, add_failure_counts)

    @cached_property
    def _alerts(self) -> Table:
        return self._table(
            "failure_alerts", _build_counts_schema("period_start"), "period_start"
        )

    def _revise(self, batch: MicroBatch) -> None:
        reads = batch.keep(batch.rows.distinct())
        earliest_slot = get_earliest_period_start(reads, "observed_at", clock.SLOT)
        if earliest_slot is None:
            return
        dates = collect_distinct_dates(reads, "observed_at")
        duplicates = self._counted.table.matching(KeySet(reads, ATTEMPT_KEY), dates)
        new_reads = batch.keep(reads.join(duplicates, ATTEMPT_KEY, "anti"))
        # Write the counts first: until the reads are recorded, a retried batch treats them as new.
        self._counts.add(count_failures(new_reads), batch.label)
        start = earliest_slot - timedelta(microseconds=(ALERT_SLOTS - 1) * clock.SLOT)
        run_concurrently(
            self.spark,
            lambda: self._alerts.replace_from(
                failure_alerts(self._counts.read_from(start)), start
            ),
            lambda: self._counted.add(new_reads, batch.label),
        )


class DeviationAlerts(StreamJob):
    """Opens and closes alerts for sustained deviations between a station's thermometers.

    At most three rows of state per station are kept between batches. The state is stored in a
    table so that one station's rows in a batch can be split across many tasks.
    """

    def _follow(self, readings: DataFrame) -> StreamingQuery:
        return self._launch("deviations", readings, self._advance)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @cached_property
    def _alerts(self) -> MergeTable:
        return MergeTable(
            self._table("deviation_alerts", ALERT_FIELDS, "opened_at"), merge_alerts
        )

    @cached_property
    def _memory(self) -> Table:
        return self._table("deviation_memory", ALERT_STATE_FIELDS)

    def _advance(self, batch: MicroBatch) -> None:
        alerts, state = update_alerts(batch.rows, self._memory.read(), keep=batch.keep)
        # Write the state last: until it is committed, a retried batch starts from the same state.
        self._alerts.add(alerts, batch.label)
        self._memory.replace(state, label=batch.label)
