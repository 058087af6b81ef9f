"""Collect metrics such as counts and min/max values during a write, avoiding an extra pass."""

from collections.abc import Callable
from threading import Thread

from pyspark.sql import Column, DataFrame, Observation

# Spark delivers observed metrics through the listener bus, which drops events when overloaded.
_TIMEOUT_SECONDS = 30


class ObservedMetric:
    """A single ``aggregate`` computed with ``DataFrame.observe`` while rows are written."""

    def __init__(self, aggregate: Column):
        self._aggregate = aggregate.alias("value")
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Attach the metric. Do not shuffle again before writing, or retries may double-count."""
        return df.observe(self._observation, self._aggregate)

    def value(self, read_output: Callable[[], DataFrame]):
        """Return the metric after the write, rereading the output only if the observation is lost."""
        metrics = {}
        thread = Thread(
            target=lambda: metrics.update(self._observation.get), daemon=True
        )
        thread.start()
        thread.join(_TIMEOUT_SECONDS)
        return (
            metrics["value"]
            if metrics
            else read_output().agg(self._aggregate).first()[0]
        )
