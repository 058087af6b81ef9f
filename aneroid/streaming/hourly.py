"""Fleet-wide hourly statistics over readings that may be updated or retracted."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aneroid.functions import clock
from aneroid.functions.moments import METRIC_SUM_FIELDS
from aneroid.operators.rollups import finalize_stats, merge_sums, sum_deltas
from aneroid.sources.table import MergeTable, Table


class HourlyAggregateTable:
    """Exact sums per UTC hour, stored at ``path`` and updated incrementally with signed deltas.

    The sums are integers, so retracting a reading leaves no rounding error. The cost of an update
    depends only on its own rows, not on the age of the hour, and no other readings are scanned.
    """

    def __init__(self, spark: SparkSession, path: str):
        table = Table(spark, path, f"hour timestamp, {METRIC_SUM_FIELDS}", "hour")
        self._sums = MergeTable(table, partial(merge_sums, by=["hour"]))

    def has_applied(self, label: str) -> bool:
        """Return whether the update with this label has already been applied."""
        return self._sums.table.has_applied(label)

    def apply(self, retracted: DataFrame, added: DataFrame, label: str) -> None:
        """Subtract the ``retracted`` readings and add the ``added`` ones. Idempotent per ``label``."""
        hour = clock.floor_time("created_at", clock.HOUR).alias("hour")
        self._sums.add(sum_deltas(retracted, added, [hour]), label)

    def statistics(self) -> DataFrame:
        """Return the ``row_count`` and the six statistics for each non-empty ``hour``."""
        return finalize_stats(self._sums.read().filter("row_count > 0"))
