"""Detection of sensor faults in time series: stuck values and spikes."""

from functools import partial

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.functions.limits import TEMPERATURE
from aneroid.functions.moments import Moments, sums_sql
from aneroid.operators.downsample import TIME_ORDER
from aneroid.operators.runs import find_runs_by_column
from aneroid.operators.segments import SegmentedSeries
from aneroid.schemas import COMMON_MEASUREMENT_TYPE, MEASUREMENT_TYPES
from aneroid.sensors import MAX_DEVIATION

# Minimum number of consecutive equal values for a sensor to count as stuck.
MIN_STUCK_RUN_LENGTH = 12

# Number of preceding and following readings in the rolling median window.
SPIKE_WINDOW_RADIUS = 3

_VERDICTS = ("missing", "out_of_range", "stuck", "spike", "kept")


def stuck_sensor_runs(
    readings: DataFrame, min_length: int = MIN_STUCK_RUN_LENGTH
) -> DataFrame:
    """Find maximal runs of at least ``min_length`` equal values per station and measurement."""
    series = SegmentedSeries(readings, ["station_id"], TIME_ORDER)
    return find_runs_by_column(
        series, readings, list(MEASUREMENT_TYPES), min_length
    ).selectExpr(
        "station_id",
        "name AS measure_name",
        "first.id AS first_id",
        "first.created_at AS started_at",
        "last.created_at AS ended_at",
        f"CAST(value AS {COMMON_MEASUREMENT_TYPE.simpleString()}) AS stuck_value",
        "run_length",
    )


def _temperatures(readings: DataFrame) -> DataFrame:
    return readings.select("id", "station_id", "created_at", "ds1820_temp").dropna()


def _with_deviation(
    rows: DataFrame, in_order: WindowSpec, reach: int = SPIKE_WINDOW_RADIUS
) -> DataFrame:
    window_values = F.collect_list("ds1820_temp").over(
        in_order.rowsBetween(-reach, reach)
    )
    return (
        rows.withColumn("_around", window_values)
        .withColumn(
            "local_median",
            F.expr("sort_array(_around)[int((size(_around) - 1) div 2)]"),
        )
        .withColumn("deviation", F.expr("ds1820_temp - local_median"))
        .drop("_around")
    )


def _with_stuck_flag(rows: DataFrame, in_order: WindowSpec) -> DataFrame:
    has_changed = F.col("ds1820_temp") != F.lag("ds1820_temp").over(in_order)
    ends_constant_window = F.col("_changes") == F.lag(
        "_changes", MIN_STUCK_RUN_LENGTH - 1
    ).over(in_order)
    return (
        rows.withColumn("_changes", F.count_if(has_changed).over(in_order))
        .withColumn("_flat", ends_constant_window)
        .withColumn(
            "stuck",
            F.max("_flat").over(in_order.rowsBetween(0, MIN_STUCK_RUN_LENGTH - 1)),
        )
        .drop("_changes", "_flat")
    )


def temperature_spikes(
    readings: DataFrame,
    threshold: float = MAX_DEVIATION,
    reach: int = SPIKE_WINDOW_RADIUS,
) -> DataFrame:
    """Return temperatures more than ``threshold`` from their centered rolling lower median."""
    temperatures = _temperatures(readings)
    series = SegmentedSeries(temperatures, ["station_id"], TIME_ORDER)
    deviations = series.sliding(
        temperatures, reach, partial(_with_deviation, reach=reach)
    )
    return deviations.filter(F.abs("deviation") > threshold).select(
        *temperatures.columns, "local_median", "deviation"
    )


def classify_temperatures(readings: DataFrame) -> DataFrame:
    """Label each DS1820 temperature with a ``verdict``: the first matching fault, or ``kept``."""
    temperatures = _temperatures(readings)
    flagged = SegmentedSeries(temperatures, ["station_id"], TIME_ORDER).sliding(
        temperatures,
        max(MIN_STUCK_RUN_LENGTH - 1, SPIKE_WINDOW_RADIUS),
        lambda rows, in_order: _with_stuck_flag(
            _with_deviation(rows, in_order), in_order
        ),
    )
    quality_label = (
        F.when(~TEMPERATURE.holds("ds1820_temp"), "out_of_range")
        .when(F.col("stuck"), "stuck")
        .when(F.abs("deviation") > MAX_DEVIATION, "spike")
        .otherwise("kept")
    )
    missing = readings.filter("ds1820_temp IS NULL")
    return flagged.select(
        *temperatures.columns, quality_label.alias("verdict")
    ).unionByName(missing.selectExpr(*temperatures.columns, "'missing' AS verdict"))


def rollup_daily_cleaned(readings: DataFrame) -> DataFrame:
    """Compute counts by ``verdict`` and statistics of valid readings per station and UTC day."""
    scale = MEASUREMENT_TYPES["ds1820_temp"].scale
    valid_moments = Moments("temp", "IF(verdict = 'kept', ds1820_temp, NULL)", scale)
    count_terms = {
        f"{label}_count": f"bigint(verdict = '{label}')" for label in _VERDICTS
    }
    return (
        classify_temperatures(readings)
        .groupBy("station_id", clock.floor_time("created_at", clock.DAY).alias("day"))
        .agg(*map(F.expr, sums_sql(count_terms | valid_moments.terms)))
        .withColumns(
            {
                "temp_avg": F.expr(valid_moments.mean),
                "temp_dev": F.expr(valid_moments.deviation),
            }
        )
        .drop(*valid_moments.terms)
    )
