"""Sessionization of overlapping or nearby time intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_session_start(
    intervals: DataFrame,
    by: Sequence[str],
    start_col: str,
    end_col: str,
    max_pause: int,
) -> DataFrame:
    """Add ``spell_start``, the session start shared by intervals with gaps of at most ``max_pause``.

    Each series is sorted in one task, so callers first aggregate it to about one interval per
    time slot. Its length is then independent of the data volume.
    """
    window = Window.partitionBy(*by).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = (
        F.unix_micros(start_col) - F.unix_micros(previous_max_end) <= max_pause
    )
    new_session_start = F.when(is_same_session, None).otherwise(F.col(start_col))
    return intervals.withColumn("spell_start", F.max(new_session_start).over(window))
