"""Data quality logging and per-batch metrics for streaming ingestion of device reads."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from aneroid.operators.incidents import INCIDENT_FIELDS, list_incidents
from aneroid.operators.ingest import is_late
from aneroid.operators.reconcile import trace_cycles
from aneroid.schemas import CYCLE_KEY
from aneroid.sources.feed import LINE_COLUMNS, Feed
from aneroid.sources.keys import KeySet
from aneroid.sources.table import MergeTable, Table
from aneroid.streaming.ingest import Ingest
from aneroid.streaming.job import MicroBatch

# Key of the input row counts in a query's observed metrics.
ARRIVALS_OBSERVATION = "arrivals"

_log = logging.getLogger(__name__)


class BatchReport(NamedTuple):
    """A batch's input counts, including duplicates, and the current incident count of its cycles."""

    batch: int
    reads: int
    late_reads: int
    bad_lines: int
    incidents: int


def log_report(report: BatchReport) -> None:
    """Log a batch's counts, at WARNING level if it had malformed lines."""
    _log.log(logging.WARNING if report.bad_lines else logging.INFO, "%s", report)


class BatchReportListener(StreamingQueryListener):
    """Calls ``report`` with the counts of each batch completed by the query named :attr:`name`."""

    def __init__(self, spark: SparkSession, report: Callable[[BatchReport], None]):
        self.name = f"ingest_{uuid.uuid4().hex}"
        self.incidents: dict[int, int] = {}
        self._streams = spark.streams
        self._report = report
        self._run = None

    def onQueryStarted(self, event) -> None:
        if event.name == self.name:
            self._run = event.runId

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if progress.runId == self._run and progress.batchId in self.incidents:
            input_counts = progress.observedMetrics[ARRIVALS_OBSERVATION]
            incident_count = self.incidents.pop(progress.batchId)
            self._report(BatchReport(progress.batchId, *input_counts, incident_count))

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run:
            self._streams.removeListener(self)


def _arrival_counts() -> list[Column]:
    return [
        F.count("attempts").alias("reads"),
        F.count_if("is_late").alias("late_reads"),
        F.count("bad_line").alias("bad_lines"),
    ]


def _pack_into_struct(lines: DataFrame, table_name: str) -> DataFrame:
    """Pack the fields of each valid line into a struct column named ``table_name``."""
    record = F.when(F.isnull("bad_line"), F.struct(*lines.drop(*LINE_COLUMNS).columns))
    late_condition = is_late() if table_name == "attempts" else F.lit(False)
    return lines.select(
        record.alias(table_name), late_condition.alias("is_late"), *LINE_COLUMNS
    )


@dataclass(kw_only=True)
class LoggedIngest(Ingest):
    """Extends :class:`Ingest` to log data quality incidents and quarantine malformed lines.

    After each batch, the log matches the output of a batch job over all on-time reads so far: a
    new read replaces all incidents for its cycle. Each batch's counts are stored exactly once. They
    also appear in the query's observed metrics and are passed to ``report`` on batch completion.
    """

    _progress_name = "cycles"

    report: Callable[[BatchReport], None] = log_report

    def start(self, *sources: Feed) -> list[StreamingQuery]:
        # Use one query for all sources so each line is parsed once and each table has one writer.
        streams = [
            _pack_into_struct(source.lines(self.spark, table), table)
            for source, table in zip(sources, self.inputs, strict=True)
        ]
        lines = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), streams
        )
        listener = BatchReportListener(self.spark, self.report)
        self.spark.streams.addListener(listener)
        observed = lines.observe(ARRIVALS_OBSERVATION, *_arrival_counts())
        handler = partial(self._log, listener)
        return [
            self._launch(self._progress_name, observed, handler, title=listener.name)
        ]

    def incidents(self) -> DataFrame:
        """Return the data quality log, including cycles that are still open."""
        return self._incidents.read()

    def problems(self) -> DataFrame:
        """Return all incidents, plus a ``bad_line`` incident for each quarantined line."""
        quarantined = self.bad_lines().selectExpr("'bad_line' AS incident", "bad_line")
        incidents = self.incidents().drop("created_at")
        return incidents.unionByName(quarantined, allowMissingColumns=True)

    def batch_reports(self) -> DataFrame:
        """Return one :class:`BatchReport` row per processed batch."""
        return self._reports.read()

    @cached_property
    def _incidents(self) -> Table:
        return self._table("incidents", INCIDENT_FIELDS, "created_at")

    @cached_property
    def _reports(self) -> MergeTable:
        schema = ", ".join(f"{name} bigint" for name in BatchReport._fields)
        return MergeTable(self._table("batch_reports", schema), lambda df: df)

    def _take_in(self, batch: MicroBatch, attempts: DataFrame) -> DataFrame:
        """Ingest the valid rows of each input and return the cycles to check for incidents."""
        return self._clean(batch, attempts)

    def _logged_on(self, cycles: DataFrame) -> set[date] | None:
        """Return the partition dates that may hold incidents for the cycles, or None for all."""
        return self._calendar.dates(cycles)

    def _log(self, listener: BatchReportListener, batch: MicroBatch) -> None:
        # This action also populates the cache, so the observed metrics count each line once.
        input_counts = batch.keep(batch.rows).agg(*_arrival_counts()).first()
        valid_dfs = [
            batch.rows.filter(F.isnotnull(table)).select(f"{table}.*")
            for table in self.inputs
        ]
        if input_counts.bad_lines:
            self._quarantine(batch)
        cycles = self._take_in(batch, *valid_dfs)
        incidents = list_incidents(
            trace_cycles(cycles, len(self.sensors), self.policy), self.policy
        )
        affected_keys = KeySet(cycles, CYCLE_KEY, repeats=False)
        upserted = self._incidents.upsert(
            incidents, affected_keys, self._logged_on(cycles), rebalance=False
        )
        report = BatchReport(batch.number, *input_counts, upserted.count())
        report_cols = [
            F.lit(count).alias(name) for name, count in report._asdict().items()
        ]
        self._reports.add(self.spark.range(0, 1, 1, 1).select(report_cols), batch.label)
        listener.incidents[batch.number] = report.incidents
