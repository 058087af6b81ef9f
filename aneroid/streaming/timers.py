"""Per-key event-time timers that fire after a period of inactivity.

Spark's built-in timers depend on a watermark, which drops late rows, and can only be flushed by
advancing it past all future rows. These timers are stored in a small table instead, so they accept
arbitrarily late events and the stream can continue after they have all been flushed.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.sources.table import Table

SESSION_FIELDS = "first_at timestamp, last_at timestamp"


class InactivityTimers:
    """Active timers stored in ``table``, which has the ``key`` columns and ``SESSION_FIELDS``.

    A *session* is a sequence of events for one key that are at most ``gap_micros`` apart. Its timer
    is set to ``gap_micros`` after the last event. Once stream time passes that point, the timer
    fires and its row is deleted. Stream time is the maximum event time across all keys, minus the
    out-of-order tolerance ``disorder``.
    """

    def __init__(
        self, table: Table, key: Sequence[str], gap_micros: int, disorder: int = 0
    ):
        if gap_micros <= 0 or disorder < 0:
            raise ValueError(
                "the quiet time must be positive, and the disorder not negative"
            )
        self._table = table
        self._key = list(key)
        self._quiet = gap_micros
        self._disorder = disorder

    def running(self) -> DataFrame:
        """Return the open sessions."""
        return self._table.read()

    @contextmanager
    def advancing(
        self,
        events: DataFrame,
        time_col: str,
        persist: Callable[[DataFrame], DataFrame],
    ) -> Iterator[DataFrame]:
        """Process events and yield the key and ``closed_at`` of each timer that fires.

        State is committed only on successful exit, so if the caller fails, the same timers fire
        again. A redelivered event may also cause its timer to fire again.
        """
        sessions = persist(self._spells(events, time_col))
        max_event_time = sessions.agg(F.unix_micros(F.max("last_at"))).first()[0] or 0
        is_expired = (
            F.unix_micros("last_at") < max_event_time - self._disorder - self._quiet
        )
        yield self._closings(sessions.filter(is_expired))
        self._table.replace(sessions.filter(~is_expired))

    @contextmanager
    def running_out(self) -> Iterator[DataFrame]:
        """Like :meth:`advancing`, but fire all active timers."""
        yield self._closings(self.running())
        self._table.replace(self.running().limit(0))

    def _closings(self, sessions: DataFrame) -> DataFrame:
        return sessions.select(
            *self._key, clock.shift_time("last_at", self._quiet).alias("closed_at")
        )

    def _spells(self, events: DataFrame, time_col: str) -> DataFrame:
        # A key's events within one gap-length period always share a session, so pre-aggregate
        # them to one row per period before the window shuffles them all to a single task.
        bounds = F.min(time_col).alias("first_at"), F.max(time_col).alias("last_at")
        partial_sessions = events.groupBy(
            *self._key, clock.period_index(time_col, self._quiet)
        ).agg(*bounds)
        window = Window.partitionBy(*self._key).orderBy("first_at", "last_at")
        prev_max_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = clock.elapsed_micros("reach", "first_at") > self._quiet
        return (
            partial_sessions.select(*self._table.schema.names)
            .union(self.running())
            .withColumn("reach", prev_max_end)
            .withColumn("spell", F.count_if(is_new_session).over(window))
            .groupBy(*self._key, "spell")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        )
