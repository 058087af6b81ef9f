"""As-of join: match each row to the closest sample in time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.operators.segments import RunningAggregate, SegmentedSeries


@dataclass(frozen=True)
class AsOfInput:
    """A join input with the names of its non-null ``time`` and integer ``tiebreak`` columns."""

    rows: DataFrame
    time: str
    tiebreak: str


def asof_join(
    left: AsOfInput, right: AsOfInput, by: Sequence[str], direction: str, tolerance: int
) -> DataFrame:
    """Add ``match`` to each left row: a struct of the closest right row with equal ``by``, or null.

    ``direction`` is ``backward``, ``forward`` or ``nearest``. Exact time matches are allowed, and
    ``tolerance`` is an inclusive bound in microseconds. Ties go to the earlier row, then to the
    lowest tiebreak. Both sides are sorted into one timeline and right rows are filled forward or
    backward, so the row count does not grow with the number of rows within the tolerance.
    """
    if direction not in ("backward", "forward", "nearest"):
        raise ValueError(
            f"direction must be backward, forward or nearest, not {direction!r}"
        )

    def build_sort_keys(side: AsOfInput, rank: int) -> list[str]:
        return [
            f"unix_micros({side.time}) AS _at",
            f"{rank} AS _turn",
            f"{side.tiebreak} AS _tie",
        ]

    # At equal timestamps, order left rows so that their window includes the right rows.
    left_rank = -1 if direction == "forward" else 1
    payload = ", ".join(name for name in right.rows.columns if name not in by)
    timeline = left.rows.selectExpr("*", *build_sort_keys(left, left_rank)).unionByName(
        right.rows.selectExpr(
            *by, *build_sort_keys(right, 0), f"struct({payload}) AS _sample"
        ),
        allowMissingColumns=True,
    )

    running_aggs = {}
    if direction != "forward":
        latest = F.expr("IF(_turn = 0, struct(_at, ~_tie AS _tie, _sample), NULL)")
        running_aggs["_behind"] = RunningAggregate(F.max, latest)
    if direction != "backward":
        earliest = F.expr("IF(_turn = 0, struct(_at, _tie, _sample), NULL)")
        running_aggs["_ahead"] = RunningAggregate(F.min, earliest, from_the_end=True)
    candidates = [
        F.when(
            distance <= tolerance,
            F.struct(distance, f"{column}._at", f"{column}._sample"),
        )
        for column in running_aggs
        for distance in [F.expr(f"abs({column}._at - _at)")]
    ]
    return (
        SegmentedSeries(timeline, by, ["_at", "_turn", "_tie"])
        .running(timeline, **running_aggs)
        .filter("_turn != 0")
        .select(
            *left.rows.columns,
            F.array_min(F.array(*candidates))["_sample"].alias("match"),
        )
    )
