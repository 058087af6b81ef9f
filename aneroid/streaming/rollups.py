"""Streaming rollups that incrementally update the mean and spread of readings."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aneroid.functions.moments import METRIC_SUM_FIELDS, STATISTIC_FIELDS
from aneroid.operators import rollups
from aneroid.operators.register import with_local_time
from aneroid.sources.table import MergeTable, latest_revision
from aneroid.streaming.job import MicroBatch, StreamJob

_LOCAL_DAY_KEY = ["station_id", "local_date"]


class HourlyRollup(StreamJob):
    """Maintains statistics per station and UTC hour. Late readings are never dropped.

    Hours are never finalized, so the sums are stored in a table rather than in Spark's state
    store, which would grow without bound. Each batch only adds its partial sums to that table.
    """

    def _follow(self, readings: DataFrame) -> StreamingQuery:
        return self._launch("hourly", readings, self._add)

    def result(self) -> DataFrame:
        return rollups.finalize_stats(self._sums.read())

    @cached_property
    def _sums(self) -> MergeTable:
        schema = f"station_id bigint, hour timestamp, {METRIC_SUM_FIELDS}"
        merge = partial(rollups.merge_sums, by=["station_id", "hour"])
        return MergeTable(self._table("hourly_sums", schema, "hour"), merge)

    def _add(self, batch: MicroBatch) -> None:
        self._sums.add(rollups.station_sums(batch.rows, "hour"), batch.label)


@dataclass(kw_only=True)
class LocalDailyRollup(StreamJob):
    """Maintains statistics per station and local calendar day. Late readings are never dropped."""

    stations: DataFrame

    def _follow(self, readings: DataFrame) -> StreamingQuery:
        return self._launch("daily", readings, self._add)

    def result(self) -> DataFrame:
        return rollups.finalize_stats(self._sums.read())

    @cached_property
    def _sums(self) -> MergeTable:
        schema = f"station_id bigint, local_date date, {METRIC_SUM_FIELDS}"
        merge = partial(rollups.merge_sums, by=_LOCAL_DAY_KEY)
        return MergeTable(self._table("daily_sums", schema, "local_date"), merge)

    def _add(self, batch: MicroBatch) -> None:
        localized = with_local_time(batch.rows, self.stations)
        self._sums.add(rollups.metric_sums(localized, _LOCAL_DAY_KEY), batch.label)


@dataclass(kw_only=True)
class FleetRollup(StreamJob):
    """Maintains fleet-wide statistics per UTC hour or day using a stateful window aggregation.

    The state is one small row per window, so by default it is never evicted and every reading is
    counted. With a ``watermark``, such as ``"20 minutes"``, a window is finalized once event time
    is that far past its end, and readings that arrive for it afterwards are dropped.
    """

    grain: str = "hour"
    watermark: str | None = None

    def __post_init__(self):
        if self.grain not in ("hour", "day"):
            raise ValueError(f"grain must be hour or day, not {self.grain!r}")

    def _follow(self, readings: DataFrame) -> StreamingQuery:
        stream = readings
        if self.watermark:
            stream = stream.withWatermark("created_at", self.watermark)
        window_stats = rollups.metric_stats(
            stream, [F.window("created_at", f"1 {self.grain}")]
        )
        period_stats = window_stats.withColumn(self.grain, F.col("window.start")).drop(
            "window"
        )
        return self._launch(
            self.grain, period_stats, self._revise, "update", stateful=True
        )

    def result(self) -> DataFrame:
        return self._periods.read().drop("revision")

    @cached_property
    def _periods(self) -> MergeTable:
        schema = f"{self.grain} timestamp, {STATISTIC_FIELDS}, revision bigint"
        table = self._table(f"fleet_by_{self.grain}", schema, self.grain)
        return MergeTable(table, latest_revision([self.grain]))

    def _revise(self, batch: MicroBatch) -> None:
        self._periods.add(
            batch.rows.withColumn("revision", F.lit(batch.number)), batch.label
        )
