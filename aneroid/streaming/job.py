"""Base class and shared helpers for streaming jobs.

Spark replays a batch if the job stopped before that batch was committed. Every write is therefore
either deduplicated by the batch's label or inherently idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aneroid.functions import clock
from aneroid.sources.feed import LINE_COLUMNS, Feed
from aneroid.sources.table import MergeTable, Table


@dataclass
class MicroBatch:
    """One micro-batch: its ``rows`` and its batch ID, ``number``."""

    rows: DataFrame
    number: int
    _kept: list[DataFrame] = field(default_factory=list)

    @property
    def label(self) -> str:
        """The idempotency key for this batch's table writes."""
        return f"batch-{self.number}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame until the batch completes."""
        self._kept.append(df.persist())
        return df

    def release(self) -> None:
        """Unpersist all DataFrames cached for this batch."""
        while self._kept:
            self._kept.pop().unpersist()


def get_earliest_period_start(
    df: DataFrame, time_col: str, period_micros: int
) -> datetime | None:
    """Return the earliest ``time_col`` floored to ``period_micros``, or None if there is none."""
    earliest = df.select(
        F.unix_micros(F.min(clock.floor_time(time_col, period_micros)))
    ).first()[0]
    return None if earliest is None else clock.from_micros(earliest)


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in the shared directory ``output``.

    If the trigger interval ``every`` is set, e.g. to ``"10 minutes"``, the job runs until stopped.
    Otherwise it processes all available data and exits. Both modes resume from the last checkpoint.

    The job takes one source per table in ``inputs``. Malformed lines never fail the job: they are
    quarantined and excluded from processing.
    """

    inputs: ClassVar[tuple[str, ...]] = ("readings",)

    spark: SparkSession
    output: str
    every: str | None = None

    def start(self, *sources: Feed) -> list[StreamingQuery]:
        """Start the job's queries in the background."""
        inputs = list(zip(sources, self.inputs, strict=True))
        queries = [
            self._follow(*[source.read(self.spark, table) for source, table in inputs])
        ]
        text_streams = [
            source.lines(self.spark, table)
            for source, table in inputs
            if source.is_text
        ]
        if text_streams:
            lines = reduce(
                DataFrame.union, [df.select(*LINE_COLUMNS) for df in text_streams]
            )
            queries.append(self._launch("bad_lines", lines, self._quarantine))
        return queries

    def bad_lines(self) -> DataFrame:
        """Return the ``file_path`` and raw text of each ``bad_line``, including duplicates."""
        return self._bad_lines.read()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table as of the last completed batch."""

    def catch_up(self, *sources: Feed) -> None:
        """Run until all queries terminate or one fails."""
        queries = self.start(*sources)
        try:
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def run(self, *sources: Feed) -> DataFrame:
        """Run the job to completion and return its result."""
        self.catch_up(*sources)
        return self.result()

    @abstractmethod
    def _follow(self, *streams: DataFrame) -> StreamingQuery:
        """Start the main query over the input streams."""

    @cached_property
    def _bad_lines(self) -> MergeTable:
        schema = "file_path string, bad_line string, found_at timestamp"
        return MergeTable(self._table("bad_lines", schema, "found_at"), lambda df: df)

    def _quarantine(self, batch: MicroBatch) -> None:
        malformed = batch.rows.filter("bad_line IS NOT NULL").select(*LINE_COLUMNS)
        self._bad_lines.add(
            malformed.withColumn("found_at", F.current_timestamp()), batch.label
        )

    def _table(self, name: str, schema: str, date_col: str | None = None) -> Table:
        return Table(self.spark, f"{self.output}/{name}", schema, date_col)

    def _launch(
        self,
        checkpoint_name: str,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        output_mode: str = "append",
        stateful: bool = False,
        title: str | None = None,
    ) -> StreamingQuery:
        def handle_batch(df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(df, batch_id)
            try:
                # Evaluating the batch updates Spark's state, so it must be fully materialized
                # exactly once, regardless of how much of it the handler uses.
                if not stateful or batch.keep(df).count():
                    handler(batch)
            finally:
                batch.release()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream.writeStream.queryName(title) if title else stream.writeStream
        return (
            writer.outputMode(output_mode)
            .foreachBatch(handle_batch)
            .option("checkpointLocation", f"{self.output}/_progress/{checkpoint_name}")
            .trigger(**trigger)
            .start()
        )
