"""Physically plausible ranges for validating measurements."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Range:
    """An open interval. A bound of ``None`` leaves that side unbounded."""

    low: float | None = None
    high: float | None = None

    def holds(self, col_name: str) -> Column:
        """Check whether the column is strictly within the range. Null input returns null."""
        value = F.col(col_name)
        above_low = (
            F.when(value.isNotNull(), True) if self.low is None else value > self.low
        )
        return above_low if self.high is None else above_low & (value < self.high)

    def usable(self, col_name: str) -> Column:
        """Return the column with out-of-range values replaced by null."""
        return F.when(self.holds(col_name), F.col(col_name))

    def tolerates(self, col_name: str) -> Column:
        """Like :meth:`holds`, but also accept null and zero, which mark missing measurements."""
        return F.coalesce(self.holds(col_name) | (F.col(col_name) == 0), F.lit(True))


# Plausible values, in degrees Celsius, percent and hectopascals.
TEMPERATURE = Range(-20, 60)
HUMIDITY = Range()
PRESSURE = Range(800, 1200)

METRIC_RANGES = {"temp": TEMPERATURE, "humidity": HUMIDITY, "pressure": PRESSURE}


@dataclass(frozen=True)
class Limits:
    """The ranges that a sensor read must fall within to be considered valid."""

    temperature: Range = TEMPERATURE
    humidity: Range = HUMIDITY
    pressure: Range = PRESSURE


DEFAULT_LIMITS = Limits()
