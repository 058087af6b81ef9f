"""Exact window computations over series that may be too large for one task.

``Window.partitionBy(station)`` sends a whole station to one task, and one station id can hold a
third of all rows. :class:`SegmentedSeries` splits only such skewed series into consecutive, evenly
sized segments. Windows run per segment, and a summary table with one row per segment carries state
across segments. The split points (cuts) are constants, so unlike ``repartitionByRange`` they are
the same in every branch of a plan and after every retry, and nothing has to be materialized.
If no series is skewed, every method reduces to a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aneroid.functions.search import binary_search_sql
from aneroid.operators.skew import (
    find_skewed_keys,
    join_null_safe,
    key_hash_in_sql,
    key_hash_sql,
    task_count,
)

SEGMENT = "_segment"

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


# Maps each aggregate to the function that merges two of its partial results.
_COMBINE = {F.sum: _add, F.max: F.greatest, F.min: F.least}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.max`` or ``F.min`` of ``value`` from the start of a series to each row."""

    aggregate: Callable[[Column], Column]
    value: Column
    include_own_row: bool = True
    from_the_end: bool = False


class SegmentedSeries:
    """A table's series, partitioned by ``by``, sorted by ``order`` and segmented where skewed.

    ``order`` names non-null integer or timestamp columns that are unique within a series. Split
    points are estimated from ``rows``, but results are exact for any split points. The methods may
    therefore be applied to other tables with these columns, and ``rows`` may be a cheap proxy.
    Passing an exact or approximate row ``count`` saves a scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        count: int | None = None,
    ):
        self.by = list(by)
        self.order = list(order)
        dtypes = dict(rows.dtypes)
        self._position = [
            (
                f"unix_micros(`{name}`)"
                if dtypes[name] == "timestamp"
                else f"bigint(`{name}`)"
            )
            for name in order
        ]
        count = rows.count() if count is None else count
        self.task_count = task_count(rows.sparkSession, count)
        self._cuts = find_skewed_keys(rows, by, self._position, count)

    @property
    def label_sql(self) -> list[str]:
        """Select expressions ending in the segment number, which is non-decreasing in a series."""
        boundaries = sorted(
            [key_hash, *cut] for key_hash, cuts in self._cuts.items() for cut in cuts
        )
        search_key = f"array({', '.join([key_hash_sql(self.by), *self._position])})"
        return binary_search_sql(search_key, boundaries, "array<bigint>", SEGMENT)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single segment."""
        return Window.partitionBy(*self.by, SEGMENT).orderBy(*self.order)

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the segment number column if it is not already present."""
        if SEGMENT in rows.columns:
            return rows
        return rows.selectExpr("*", *self.label_sql).select(*rows.columns, SEGMENT)

    def shuffle(self, rows: DataFrame) -> DataFrame:
        """Repartition by segment early, before later steps widen the rows."""
        return self.label(rows).repartition(*self.by, SEGMENT)

    def spread(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`shuffle`, but with enough partitions to keep the rows per task bounded."""
        # With no split points the segment is a constant; keying on it would make a window reshuffle.
        keys = self.by if self.by and not self.cut_count else [*self.by, SEGMENT]
        return self.label(rows).repartition(self.task_count, *keys)

    @property
    def cut_count(self) -> int:
        """The total number of split points across all series."""
        return sum(map(len, self._cuts.values()))

    def locate(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        """Return one row per segment of each split series, with any ``aggregates`` of its rows.

        The segment covers positions ``n`` to ``last_n`` in a series of ``total_rows``. The window
        that computes them runs only on the summary rows, so it is small even with no partition key.
        """
        series_window = Window.partitionBy(*self.by).orderBy(SEGMENT)
        positions = {
            "n": F.sum("_size").over(series_window) - F.col("_size") + 1,
            "last_n": F.sum("_size").over(series_window),
            "total_rows": F.sum("_size").over(
                series_window.rowsBetween(*_UNBOUNDED_FRAME)
            ),
        }
        summaries = self._summarise(rows, F.count("*").alias("_size"), *aggregates)
        return summaries.withColumns(positions).drop("_size")

    def rank(self, rows: DataFrame, skip: Column | None = None) -> DataFrame:
        """Add ``n``, the 1-based row number within a series, and ``total_rows``, the series length.

        Segments whose :meth:`locate` row satisfies ``skip`` are filtered out before sorting.
        """
        row_number = F.row_number().over(self.window).cast("long")
        segment_size = F.count("*").over(self.window.rowsBetween(*_UNBOUNDED_FRAME))
        if not self._cuts:
            return self.label(rows).withColumns(
                {"n": row_number, "total_rows": segment_size}
            )
        offsets = self.locate(rows).select(
            *self.by,
            SEGMENT,
            F.struct("n", "total_rows", F.lit(skip).alias("skip")).alias("_own"),
        )
        ranks = {
            "n": row_number + F.expr("coalesce(_own.n - 1, 0)"),
            "total_rows": F.coalesce("_own.total_rows", segment_size),
        }
        filtered = self._attach(self.label(rows), offsets).filter(
            "_own.skip IS NOT TRUE"
        )
        return filtered.withColumns(ranks).drop("_own")

    def running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one running aggregate column per keyword argument."""

        def build_window(
            spec: RunningAggregate, by: list[str], order: list[str], frame_end: int
        ) -> WindowSpec:
            direction = F.desc if spec.from_the_end else F.asc
            window = Window.partitionBy(*by).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, frame_end)

        local_aggs = {}
        totals = []
        carry_aggs = {}
        combined_aggs = {}
        for name, spec in columns.items():
            frame_end = Window.currentRow if spec.include_own_row else -1
            total = spec.aggregate(spec.value)
            local_aggs[name] = total.over(
                build_window(spec, [*self.by, SEGMENT], self.order, frame_end)
            )
            carry_col = f"_carried_{name}"
            totals.append(total.alias(carry_col))
            carry_aggs[carry_col] = spec.aggregate(F.col(carry_col)).over(
                build_window(spec, self.by, [SEGMENT], -1)
            )
            combined_aggs[name] = _COMBINE[spec.aggregate](
                F.col(carry_col), F.col(name)
            )

        local_results = self.shuffle(rows).withColumns(local_aggs)
        if not self._cuts:
            return local_results
        carryovers = self._summarise(rows, *totals).withColumns(carry_aggs)
        return (
            self._attach(local_results, carryovers)
            .withColumns(combined_aggs)
            .drop(*carry_aggs)
        )

    def sliding(
        self,
        rows: DataFrame,
        reach: int,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
    ) -> DataFrame:
        """Apply ``compute``, which adds columns that look at most ``reach`` rows back or ahead.

        Rows within ``reach`` of a segment boundary are recomputed on a reduced series that
        contains only the rows near its boundaries.
        """
        if not self._cuts:
            return compute(self.label(rows), self.window)
        full_window = self.window.rowsBetween(*_UNBOUNDED_FRAME)
        row_number = F.row_number().over(self.window)
        edge_distance = F.least(
            row_number, F.count("*").over(full_window) - row_number + 1
        )
        with_distance = self.label(rows).withColumn("_from_edge", edge_distance)

        def is_near_boundary(distance: int) -> Column:
            return self._is_cut & (F.col("_from_edge") <= distance)

        interior_rows = compute(with_distance, self.window).filter(
            ~is_near_boundary(reach)
        )
        series_window = Window.partitionBy(*self.by).orderBy(*self.order)
        boundary_rows = compute(
            with_distance.filter(is_near_boundary(2 * reach)), series_window
        ).filter(is_near_boundary(reach))
        return interior_rows.unionByName(boundary_rows).drop("_from_edge")

    @property
    def _is_cut(self) -> Column:
        return F.expr(key_hash_in_sql(self.by, self._cuts))

    def _summarise(self, rows: DataFrame, *aggregates: Column) -> DataFrame:
        return (
            self.label(rows.filter(self._is_cut))
            .groupBy(*self.by, SEGMENT)
            .agg(*aggregates)
        )

    def _attach(self, rows: DataFrame, summaries: DataFrame) -> DataFrame:
        # Safe to broadcast: at most two summaries per split point, and split points are capped.
        return join_null_safe(rows, F.broadcast(summaries), [*self.by, SEGMENT])
