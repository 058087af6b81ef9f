"""Row-level data quality checks."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.limits import (
    DEFAULT_LIMITS,
    HUMIDITY,
    PRESSURE,
    TEMPERATURE,
    Limits,
    Range,
)
from aneroid.schemas import MEASUREMENT_TYPES, QUANTITIES, THERMOMETERS
from aneroid.sensors import MAX_DEVIATION


def check_temperature(
    df: DataFrame, column: str = "temperature", limits: Range = TEMPERATURE
) -> DataFrame:
    """Add ``temperature_ok``: whether the value is strictly within the limits; null if missing."""
    return df.withColumn("temperature_ok", limits.holds(column))


def check_humidity(
    df: DataFrame, column: str = "humidity", limits: Range = HUMIDITY
) -> DataFrame:
    """Add ``humidity_ok``. By default every humidity value passes."""
    return df.withColumn("humidity_ok", limits.holds(column))


def check_pressure(
    df: DataFrame, column: str = "pressure", limits: Range = PRESSURE
) -> DataFrame:
    """Add ``pressure_ok``: whether the value is strictly within the limits; null if missing."""
    return df.withColumn("pressure_ok", limits.holds(column))


def sanity_flag(decoded: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add ``sane``: true if the read was parsed and each quantity is in range, null or zero."""
    checks = [getattr(limits, quantity).tolerates(quantity) for quantity in QUANTITIES]
    return decoded.withColumn("sane", reduce(and_, checks, F.col("parsed")))


def range_checks(readings: DataFrame, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
    """Add a range flag per stored measurement, and ``sane`` if all are in range, null or zero."""
    checks = {
        "ds1820_ok": ("ds1820_temp", limits.temperature),
        "am2302_ok": ("am2302_temp", limits.temperature),
        "bmp180_ok": ("bmp180_temp", limits.temperature),
        "humidity_ok": ("am2302_humidity", limits.humidity),
        "pressure_ok": ("bmp180_pressure", limits.pressure),
    }
    flags = {flag: limit.holds(column) for flag, (column, limit) in checks.items()}
    is_valid = reduce(
        and_, [limit.tolerates(column) for column, limit in checks.values()]
    )
    return readings.withColumns({**flags, "sane": is_valid})


def consensus_temperature(
    readings: DataFrame, threshold: float = MAX_DEVIATION
) -> DataFrame:
    """Add the lower median of the in-range temperatures, and the first outlier sensor."""
    valid_temps = {
        name: TEMPERATURE.usable(column) for name, column in THERMOMETERS.items()
    }
    sorted_temps = F.sort_array(F.array_compact(F.array(*valid_temps.values())))
    lower_median = F.expr("get(_usable, int((size(_usable) - 1) div 2))")
    outliers = [
        F.when(F.abs(value - F.col("consensus_temp")) > threshold, name)
        for name, value in valid_temps.items()
    ]
    return (
        readings.withColumn("_usable", sorted_temps)
        .withColumn("usable_count", F.size("_usable"))
        .withColumn(
            "consensus_temp", lower_median.cast(MEASUREMENT_TYPES["ds1820_temp"])
        )
        .withColumn("outlier_sensor", F.coalesce(*outliers))
        .drop("_usable")
    )
