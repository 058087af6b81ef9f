"""Selection of each cycle's initial values, before any outlier sensor is re-read.

All steps after :func:`select_attempt` group by cycle, so they reuse its single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.operators.cycles import (
    aggregate_cycles,
    last_parsed_read,
    is_attempt_bit_set,
    attempts_used_after_selection,
)
from aneroid.operators.decode import decode
from aneroid.operators.segments import RunningAggregate, SegmentedSeries
from aneroid.schemas import ATTEMPT_KEY, CYCLE_KEY, QUANTITIES, SENSOR_KEY
from aneroid.sensors import DEFAULT_POLICY, MAX_DEVIATION, STANDARD_SENSORS, Sensor


def forward_fill_last_parsed(
    attempts: DataFrame, sensors: Sequence[Sensor] = STANDARD_SENSORS
) -> DataFrame:
    """Return the sensor's last successfully parsed measurement as of each distinct attempt."""
    reads = (
        decode(attempts, sensors).select(*ATTEMPT_KEY, "parsed", *QUANTITIES).distinct()
    )
    parsed_read = F.when(F.col("parsed"), F.struct("attempt_no", *QUANTITIES))
    series = SegmentedSeries(attempts, SENSOR_KEY, ["attempt_no"])
    return series.running(reads, held=RunningAggregate(F.max, parsed_read)).selectExpr(
        *ATTEMPT_KEY,
        "parsed",
        "held.attempt_no AS held_attempt_no",
        *[f"held.{quantity}" for quantity in QUANTITIES],
    )


def select_attempt(
    decoded: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    max_attempts: int = DEFAULT_POLICY.tries,
) -> DataFrame:
    """Per cycle and sensor, select the first sane read in ``max_attempts``, else the last parsed."""
    tally = F.col("tally")
    attempts_used = F.col("used")
    return (
        aggregate_cycles(decoded, len(sensors), max_attempts)
        .select("*", F.posexplode("tallies").alias("place", "tally"))
        .withColumn(
            "used", attempts_used_after_selection(tally, F.lit(0), F.lit(max_attempts))
        )
        .withColumns(
            {
                "chosen": last_parsed_read(tally, attempts_used),
                "sane": is_attempt_bit_set(tally["sane"], attempts_used),
            }
        )
        .selectExpr(
            *CYCLE_KEY,
            "place + 1 AS sensor_ord",
            "chosen IS NOT NULL AS has_data",
            "chosen IS NOT NULL AND NOT sane AS used_fallback",
            *[f"chosen.{name}" for name in ["attempt_no", *QUANTITIES]],
        )
    )


def complete_cycles(selected: DataFrame) -> DataFrame:
    """Filter the selected reads to cycles in which every sensor has data."""
    is_complete = F.bool_and("has_data").over(Window.partitionBy(*CYCLE_KEY))
    return (
        selected.withColumn("_complete", is_complete)
        .filter("_complete")
        .drop("_complete")
    )


def cycle_median(selected: DataFrame) -> DataFrame:
    """Add ``median_temp``, the cycle's lower median. Nulls sort first and count as 0."""
    # Wrap temperatures in structs so that collect_list keeps nulls.
    temperatures = F.collect_list(F.struct("temperature")).over(
        Window.partitionBy(*CYCLE_KEY)
    )
    median = F.expr(
        "coalesce(sort_array(_all)[int((size(_all) - 1) div 2)].temperature, 0D)"
    )
    return (
        selected.withColumn("_all", temperatures)
        .withColumn("median_temp", median)
        .drop("_all")
    )


def deviation_flag(selected: DataFrame, threshold: float = MAX_DEVIATION) -> DataFrame:
    """Add the cycle's median, each sensor's ``deviation`` from it, and ``is_outlier``."""
    return (
        cycle_median(selected)
        .withColumn("deviation", F.expr("abs(coalesce(temperature, 0D) - median_temp)"))
        .withColumn("is_outlier", F.col("deviation") > threshold)
    )


def first_outlier(flagged: DataFrame) -> DataFrame:
    """Add ``is_first_outlier`` for the first outlier in sensor order, not necessarily the largest."""
    outlier_ord = F.when(F.col("is_outlier"), F.col("sensor_ord"))
    first_outlier_ord = F.min(outlier_ord).over(Window.partitionBy(*CYCLE_KEY))
    return flagged.withColumn(
        "is_first_outlier", F.col("sensor_ord").eqNullSafe(first_outlier_ord)
    )


def pivot_cycle(
    selected: DataFrame, sensors: Sequence[Sensor] = STANDARD_SENSORS
) -> DataFrame:
    """Pivot to one row per cycle, with a column for each measurement of each sensor."""
    return selected.groupBy(*CYCLE_KEY).agg(
        *[
            F.max(F.when(F.col("sensor_ord") == ordinal, F.col(quantity))).alias(column)
            for ordinal, sensor in enumerate(sensors, start=1)
            for quantity, column in sensor.columns.items()
        ]
    )
