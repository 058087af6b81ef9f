"""An index from cycles to date partitions, used to prune partitions when updating a cycle."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.sources.keys import cycle_bucket
from aneroid.sources.table import (
    DEFAULT_PARTITION_DATE,
    MergeTable,
    Table,
    collect_distinct_dates,
)


def _entries(df: DataFrame, time_col: str) -> DataFrame:
    return df.select(
        cycle_bucket().alias("stretch"), clock.utc_date(time_col).alias("day")
    )


class CycleDateIndex:
    """Maps each cycle bucket (about a day of cycle ids) to its date partitions in ``table``.

    Stations share cycle ids, so the index has a few rows per day regardless of fleet size. It
    assumes no correlation between ids and timestamps, so late or misdated cycles are still found.
    Lookups may return extra dates but never miss one, provided every batch written to the table is
    indexed. A table that predates its index is scanned once to backfill it on the first update.
    """

    def __init__(self, table: Table):
        self._table = table
        index_table = Table(
            table.spark, f"{table.path}_calendar", "stretch bigint, day date"
        )
        self._entries = MergeTable(index_table, lambda df: df.distinct())

    def enter(self, df: DataFrame, time_col: str) -> None:
        """Index each row's cycle under the UTC date of ``time_col``."""
        entries = _entries(df, time_col)
        write_count = self._entries.table.write_count()
        if not write_count:
            entries = entries.union(_entries(self._table.read(), self._table.dated_by))
        self._entries.add(entries.distinct(), f"load-{write_count + 1}")

    def dates(self, df: DataFrame, time_col: str | None = None) -> set[date] | None:
        """Return the dates that may contain the cycles in ``df``, or None if any date could.

        If ``time_col`` is given, treat the rows of ``df`` as already indexed.
        """
        if not self._entries.table.exists():
            return None
        buckets = df.select(cycle_bucket().alias("stretch")).distinct()
        matches = self._entries.table.read().join(buckets, "stretch", "semi")
        return collect_distinct_dates(
            matches.union(_entries(df, time_col)) if time_col else matches, "day"
        ) | {DEFAULT_PARTITION_DATE}
