"""Compare a station's thermometers: bias, calibration, drift and change points."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock, kernels
from aneroid.functions.limits import TEMPERATURE
from aneroid.functions.moments import (
    product_terms,
    scatter_sql,
    sums_sql,
    unscaled_value_sql,
    widen_decimal_sql,
)
from aneroid.operators.distributions import lower_median
from aneroid.schemas import COMMON_MEASUREMENT_TYPE, THERMOMETERS
from aneroid.sensors import MAX_DEVIATION

MAIN, *SECONDARY = THERMOMETERS
CALIBRATION_FIELDS = (
    "station_id bigint, sensor_name string, pair_count bigint, "
    "slope double, intercept double, rmse double"
)

# Temperatures are compared as integer thousandths of a degree.
UNITS_PER_DEGREE = 10**COMMON_MEASUREMENT_TYPE.scale
_SENSOR_KEY = ["station_id", "sensor_name"]

# Residuals below this fraction of the variance are treated as floating-point noise.
_EPSILON = 1e-14


def paired_temperatures(
    readings: DataFrame, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return a row per reading and pair of valid temperatures, ``a`` and ``b``, in millidegrees."""

    def to_millidegrees(sensor: str):
        column = THERMOMETERS[sensor]
        return F.when(
            TEMPERATURE.holds(column),
            F.expr(unscaled_value_sql(column, COMMON_MEASUREMENT_TYPE.scale)),
        )

    pair_structs = [
        F.struct(
            F.lit(sensor_a).alias("sensor_a"),
            F.lit(sensor_b).alias("sensor_b"),
            to_millidegrees(sensor_a).alias("a"),
            to_millidegrees(sensor_b).alias("b"),
        )
        for sensor_a, sensor_b in pairs
    ]
    return readings.select(
        "station_id", "created_at", F.inline(F.array(*pair_structs))
    ).dropna()


def differences_from_main(readings: DataFrame) -> DataFrame:
    """Pair each secondary temperature ``b`` with the main one ``a`` and add the ``difference``."""
    paired = paired_temperatures(readings, [(MAIN, sensor) for sensor in SECONDARY])
    return paired.selectExpr("*", "sensor_b AS sensor_name", "b - a AS difference")


def _scatter_sums(
    df: DataFrame, by: list[str], x: str, y: str, **extra_terms: str
) -> DataFrame:
    """Sum ``x`` and ``y`` per group and compute the exact scatter terms ``xx``, ``yy``, ``xy``."""
    values = {"x": x, "y": y}
    products = ("xx", "yy", "xy")
    terms = {"pair_count": "1L", "x_sum": x, "y_sum": y, **extra_terms}
    for product in products:
        terms |= product_terms(product, values[product[0]], values[product[1]])
    scatter_columns = {
        product: F.expr(
            scatter_sql("pair_count", product, *(f"{axis}_sum" for axis in product))
        )
        for product in products
    }
    return (
        df.groupBy(*by).agg(*map(F.expr, sums_sql(terms))).withColumns(scatter_columns)
    )


def sensor_agreement(
    readings: DataFrame, threshold: float = MAX_DEVIATION
) -> DataFrame:
    """Return the mean and standard deviation of the difference per station and thermometer pair."""
    group_keys = ["station_id", "sensor_a", "sensor_b"]
    exceeds_threshold = f"bigint(abs(b - a) > {threshold} * {UNITS_PER_DEGREE})"
    paired = paired_temperatures(readings, combinations(THERMOMETERS, 2))
    return _scatter_sums(
        paired, group_keys, "a", "b", far_count=exceeds_threshold
    ).selectExpr(
        *group_keys,
        "pair_count",
        f"(y_sum - x_sum) / pair_count / {UNITS_PER_DEGREE} AS bias",
        f"sqrt(xx + yy - 2 * xy) / pair_count / {UNITS_PER_DEGREE} AS spread",
        "far_count",
        "try_divide(double(xy), sqrt(double(xx) * double(yy))) AS correlation",
    )


def sensor_calibration(
    readings: DataFrame, threshold: float = MAX_DEVIATION
) -> DataFrame:
    """Fit a least-squares line that maps each secondary thermometer to its station's main one.

    The regression target is the small correction rather than the temperature itself, so the
    residual error does not lose precision against the much larger temperature variance.
    """
    inliers = differences_from_main(readings).where(
        f"abs(difference) <= {threshold} * {UNITS_PER_DEGREE}"
    )
    return (
        _scatter_sums(inliers, _SENSOR_KEY, "b", "(a - b)")
        .where("xx > 0")
        .withColumn("gain", F.expr("double(xy) / double(xx)"))
        .withColumn("unexplained", F.expr("double(yy) - gain * double(xy)"))
        .selectExpr(
            *_SENSOR_KEY,
            "pair_count",
            "double(xx + xy) / double(xx) AS slope",
            f"(y_sum - gain * x_sum) / pair_count / {UNITS_PER_DEGREE} AS intercept",
            f"sqrt(IF(unexplained > {_EPSILON} * double(yy), unexplained, 0))"
            f" / pair_count / {UNITS_PER_DEGREE} AS rmse",
        )
    )


def _median_offsets(readings: DataFrame, interval: int) -> DataFrame:
    """Return the median ``difference`` per secondary sensor and ``interval``-long ``period``."""
    differences = differences_from_main(readings).withColumn(
        "period", clock.period_index("created_at", interval)
    )
    return lower_median(differences, [*_SENSOR_KEY, "period"], "difference")


def sensor_drift(readings: DataFrame) -> DataFrame:
    """Return the Theil-Sen slope of each secondary thermometer's daily offset from the main one.

    Readings are aggregated first, so only one offset per day is collected into a sensor's row.
    """
    median_slope = F.pandas_udf(kernels.median_slopes, "double")
    daily_offsets = F.sort_array(F.collect_list(F.struct("period", "difference")))
    latest_offset = F.element_at("days", -1)["difference"] / UNITS_PER_DEGREE
    return (
        _median_offsets(readings, clock.DAY)
        .groupBy(*_SENSOR_KEY)
        .agg(daily_offsets.alias("days"))
        .where("size(days) >= 2")
        .select(
            *_SENSOR_KEY,
            F.size("days").alias("day_count"),
            (median_slope("days.period", "days.difference") / UNITS_PER_DEGREE).alias(
                "drift_per_day"
            ),
            latest_offset.cast(COMMON_MEASUREMENT_TYPE).alias("latest_offset"),
        )
    )


def sensor_change_points(
    readings: DataFrame, min_hours: int = 24, min_segment_hours: int = 6
) -> DataFrame:
    """Find the best split of each secondary thermometer's hourly offsets into two constant levels.

    Readings are aggregated to one offset per sensor and hour before sorting.

    A split lowers the squared error in proportion to ``contrast ** 2 / (earlier * later)``. That
    fraction is compared by integer quotient and then remainder, so rounding does not affect ties.
    """
    sensor_window = Window.partitionBy(*_SENSOR_KEY).orderBy("period")
    preceding_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = sensor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = (
        _median_offsets(readings, clock.HOUR)
        .withColumns(
            {
                "earlier": F.count("*").over(preceding_window),
                "earlier_sum": F.sum("difference").over(preceding_window),
                "hours": F.count("*").over(full_window),
                "whole_sum": F.sum("difference").over(full_window),
            }
        )
        .withColumn("later", F.expr("hours - earlier"))
        .where(f"hours >= {min_hours} AND least(earlier, later) >= {min_segment_hours}")
        .withColumn(
            "contrast",
            F.expr(widen_decimal_sql("hours * earlier_sum - earlier * whole_sum")),
        )
        .withColumn("remainder", F.expr("contrast * contrast % (earlier * later)"))
    )
    sort_key = """struct(
        (remainder - contrast * contrast) / (earlier * later),
        -double(remainder) / (earlier * later),
        period, hours, earlier, later, earlier_sum, whole_sum
    )"""
    return (
        splits.groupBy(*_SENSOR_KEY)
        .agg(F.expr(f"min({sort_key})").alias("best"))
        .selectExpr(
            *_SENSOR_KEY,
            "int(best.hours) AS hour_count",
            f"timestamp_micros(best.period * {clock.HOUR}) AS shift_at",
            f"best.earlier_sum / best.earlier / {UNITS_PER_DEGREE} AS offset_before",
            f"(best.whole_sum - best.earlier_sum) / best.later / {UNITS_PER_DEGREE} AS offset_after",
        )
    )
