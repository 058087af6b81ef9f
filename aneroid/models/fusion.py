"""Fuse a station's thermometers into one temperature estimate with an uncertainty.

The true temperature is unobserved, but it cancels out of the difference between two thermometers.
Each pairwise difference is fitted with a linear trend and at most one step change, which gives
biases, drifts and shifts. Its variance is the sum of two noise variances, so three pairs determine
all three variances (the three-cornered hat method).

Differences cannot identify common-mode error, so three assumptions resolve it: the main
thermometer was unbiased when the station started, the median of the three drifts is zero, and an
apparent simultaneous step in both secondary thermometers is a step in the main one.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.functions.evaluation import evaluate_once
from aneroid.functions.limits import TEMPERATURE
from aneroid.operators.agreement import (
    MAIN,
    UNITS_PER_DEGREE,
    SECONDARY,
    paired_temperatures,
)
from aneroid.operators.segments import SegmentedSeries
from aneroid.operators.skew import lookup
from aneroid.schemas import THERMOMETERS

# In degrees: the quantisation noise floor, and the fallback when noise could not be estimated.
_MIN_NOISE = 0.03
_DEFAULT_NOISE = 0.5

# Minimum number of hourly differences required to fit a drift.
_MIN_DRIFT_HOURS = 24

# An hour is treated as containing a spike if its variance exceeds this multiple of the median.
_SPIKE_VARIANCE_RATIO = 10

# Step detection thresholds: hours on each side, size in degrees, and fraction of the no-step fit's
# squared error explained. Steps within the tolerance of each other count as the same event.
_MIN_SHIFT_HOURS = 6
_MIN_SHIFT = 0.3
_MIN_SHIFT_GAIN = 0.3
_SHIFT_TOLERANCE_DAYS = 0.25

# Corrected values conflict if they are more than this many standard deviations apart.
_OUTLIER_SIGMAS = 5

# Number of readings on each side used to resolve a conflict when a reading has only two values.
_ADJACENT_READINGS = 2

_PAIRS = list(combinations(THERMOMETERS, 2))
_PAIR_KEY = ["station_id", "sensor_a", "sensor_b"]


def _stable_hourly_differences(readings: DataFrame) -> DataFrame:
    """Return the mean ``difference`` per station, sensor pair and spike-free hour.

    ``usual`` holds the pair's median hourly variance.
    """
    mid_hour = (clock.period_index("created_at", clock.HOUR) + 0.5) / 24
    # Scaled so that the median over many hours, which is robust to spikes, is unbiased.
    variance = "var_samp(difference) / pow(1 - try_divide(2, 9 * (count(*) - 1)), 3)"
    median_variance = F.percentile_approx("variance", 0.5).over(
        Window.partitionBy(*_PAIR_KEY)
    )
    return (
        paired_temperatures(readings, _PAIRS)
        .withColumn("difference", F.expr("b - a") / UNITS_PER_DEGREE)
        .groupBy(*_PAIR_KEY, mid_hour.alias("day"))
        .agg(
            F.avg("difference").alias("difference"), F.expr(variance).alias("variance")
        )
        .withColumn("usual", median_variance)
        .filter(
            f"variance IS NULL OR variance <= {_SPIKE_VARIANCE_RATIO} * greatest(usual, {_MIN_NOISE**2})"
        )
    )


def _fit_pair_trends(readings: DataFrame) -> DataFrame:
    """Fit a least-squares trend with an optional step to each station's hourly pair differences.

    Every hour is evaluated as the last one before a step: the two segments have separate
    intercepts and a shared slope. The final hour represents the fit with no step.
    """
    pair_window = Window.partitionBy(*_PAIR_KEY)
    in_order = pair_window.orderBy("day")
    terms = {"n": "1D", "x": "x", "y": "y", "xx": "x * x", "xy": "x * y", "yy": "y * y"}
    sums = {}
    for name, term in terms.items():
        total = F.sum(F.expr(term))
        sums[f"{name}1"] = total.over(in_order)
        sums[f"{name}2"] = total.over(pair_window) - total.over(in_order)

    def scatter_sql(a: str, b: str) -> str:
        segments = [
            f"coalesce({a}{b}{s} - try_divide({a}{s} * {b}{s}, n{s}), 0)" for s in "12"
        ]
        return f"({' + '.join(segments)})"

    slope = f"IF(n1 + n2 >= {_MIN_DRIFT_HOURS}, {scatter_sql('x', 'y')} / {scatter_sql('x', 'x')}, 0D)"
    is_shift = (
        f"least(n1, n2) >= {_MIN_SHIFT_HOURS} AND abs(step) >= {_MIN_SHIFT} "
        f"AND misfit <= {1 - _MIN_SHIFT_GAIN} * plain_misfit"
    )
    fit = """struct(
        first_day + x1 / n1 AS day, y1 / n1 AS level, slope, coalesce(step, 0D) AS step,
        (day + next_day) / 2 AS step_day, usual AS variance, bigint(n1 + n2) AS hours)"""
    return (
        _stable_hourly_differences(readings)
        .withColumn("first_day", F.min("day").over(pair_window))
        .withColumn("next_day", F.lead("day").over(in_order))
        .selectExpr("*", "day - first_day AS x", "difference AS y")
        .withColumns(sums)
        .withColumn("slope", F.expr(slope))
        .withColumn(
            "step", F.expr("try_divide(y2 - slope * x2, n2) - (y1 - slope * x1) / n1")
        )
        .withColumn(
            "misfit",
            F.expr(f"{scatter_sql('y', 'y')} - slope * {scatter_sql('x', 'y')}"),
        )
        .withColumn(
            "plain_misfit", F.max(F.expr("IF(n2 = 0, misfit, NULL)")).over(pair_window)
        )
        .filter(f"n2 = 0 OR {is_shift}")
        .groupBy(*_PAIR_KEY, "first_day")
        .agg(F.expr(f"min_by({fit}, struct(misfit, day)) AS fit"))
    )


def _day_to_timestamp(day: Column) -> Column:
    return F.timestamp_micros(F.round(day * 48).cast("long") * (clock.HOUR // 2))


def fit_thermometer_errors(readings: DataFrame) -> DataFrame:
    """Return one row per station with a struct of error estimates for each thermometer.

    Each struct holds the ``bias`` at time ``since``, the ``drift_per_day``, the ``noise``, a step
    ``shift`` at ``shift_at``, and the ``hour_count`` used in the fit. Values that could not be
    estimated are null.
    """

    def pair_fit(*sensors: str) -> Column:
        return F.col("_".join(sensor for sensor in THERMOMETERS if sensor in sensors))

    def relative_to_main(sensor: str, field: str) -> Column:
        return F.lit(0.0) if sensor == MAIN else pair_fit(MAIN, sensor)[field]

    drifts = F.array_compact(
        F.array(*[relative_to_main(sensor, "slope") for sensor in THERMOMETERS])
    )
    common_drift = F.when(F.size(drifts) == 3, F.sort_array(drifts)[1]).otherwise(0.0)
    first_fit, second_fit = (pair_fit(MAIN, sensor) for sensor in SECONDARY)
    steps = F.sort_array(F.array(first_fit["step"], second_fit["step"], F.lit(0.0)))
    is_simultaneous = (
        F.abs(first_fit["step_day"] - second_fit["step_day"]) <= _SHIFT_TOLERANCE_DAYS
    )
    common_step = F.when(is_simultaneous, steps[1]).otherwise(0.0)

    def estimate_errors(sensor: str) -> Column:
        peer_a, peer_b = (other for other in THERMOMETERS if other != sensor)
        var_a = pair_fit(sensor, peer_a)["variance"]
        var_b = pair_fit(sensor, peer_b)["variance"]
        three_cornered_hat = var_a + var_b - pair_fit(peer_a, peer_b)["variance"]
        variance = F.coalesce(three_cornered_hat, var_a, var_b) / 2
        slope = relative_to_main(sensor, "slope")
        bias = relative_to_main(sensor, "level") + slope * (
            F.col("first_day") - relative_to_main(sensor, "day")
        )
        hours = F.greatest(
            pair_fit(sensor, peer_a)["hours"],
            pair_fit(sensor, peer_b)["hours"],
            F.lit(0),
        )
        step = relative_to_main(sensor, "step") - common_step
        step_day = (
            first_fit["step_day"]
            if sensor == MAIN
            else pair_fit(MAIN, sensor)["step_day"]
        )
        has_shifted = F.abs(step) >= _MIN_SHIFT
        noise = F.sqrt(F.greatest(variance, F.lit(_MIN_NOISE**2)))
        return F.struct(
            F.when(hours > 0, bias).alias("bias"),
            F.when(hours >= _MIN_DRIFT_HOURS, slope - common_drift).alias(
                "drift_per_day"
            ),
            F.when(variance.isNotNull(), noise).alias("noise"),
            F.when(has_shifted, step).alias("shift"),
            F.when(has_shifted, _day_to_timestamp(step_day)).alias("shift_at"),
            hours.alias("hour_count"),
        ).alias(sensor.lower())

    fits = [
        F.expr(f"max(IF(sensor_a = '{a}' AND sensor_b = '{b}', fit, NULL))").alias(
            f"{a}_{b}"
        )
        for a, b in _PAIRS
    ]
    since = _day_to_timestamp(F.col("first_day"))
    return (
        _fit_pair_trends(readings)
        .groupBy("station_id")
        .agg(F.min("first_day").alias("first_day"), *fits)
        .select("station_id", since.alias("since"), *map(estimate_errors, THERMOMETERS))
    )


def errors_by_sensor(errors: DataFrame) -> DataFrame:
    """Unpivot the error estimates to one flat row per station and thermometer."""
    sensors = [F.col(sensor.lower()).alias(sensor) for sensor in THERMOMETERS]
    rows = errors.unpivot(["station_id", "since"], sensors, "sensor_name", "error")
    return rows.select("station_id", "sensor_name", "since", "error.*")


def _with_adjacent_median(rows: DataFrame, in_order: WindowSpec) -> DataFrame:
    """Add ``expected``, the median ``consensus`` of the adjacent readings."""
    offsets = [
        offset
        for offset in range(-_ADJACENT_READINGS, _ADJACENT_READINGS + 1)
        if offset
    ]
    adjacent = F.array(
        *[F.lag("consensus", offset).over(in_order) for offset in offsets]
    )
    rows = rows.withColumn("around", adjacent).withColumn(
        "around", F.array_compact("around")
    )
    return rows.withColumn(
        "expected", F.expr("get(sort_array(around), int(size(around) / 2))")
    )


def fuse_temperatures(readings: DataFrame, errors: DataFrame) -> DataFrame:
    """Return ``fused_temp``, its standard ``uncertainty`` and ``sensors_used`` for each reading.

    Corrected temperatures are combined by inverse-variance weighting. With three values, any that
    conflicts with the median is excluded. With two conflicting values, the one further from the
    adjacent readings is excluded. Any remaining disagreement increases the uncertainty.
    """
    elapsed_days = clock.elapsed_micros("since", "created_at") / clock.DAY
    names = [sensor.lower() for sensor in THERMOMETERS]

    def apply_correction(name: str, column: str) -> Column:
        error = F.col(name)
        shift = F.when(F.col("created_at") >= error["shift_at"], error["shift"])
        offsets = error["bias"], error["drift_per_day"] * elapsed_days, shift
        temp = TEMPERATURE.usable(column) - sum(
            F.coalesce(term, F.lit(0.0)) for term in offsets
        )
        variance = F.coalesce(error["noise"], F.lit(_DEFAULT_NOISE)) ** 2
        return F.struct(temp.alias("temp"), variance.alias("variance"))

    def conflict_sql(a: str, b: str) -> str:
        return f"abs({a}.temp - {b}.temp) > {_OUTLIER_SIGMAS} * sqrt({a}.variance + {b}.variance)"

    def compute_weight(name: str) -> Column:
        is_excluded = f"{name}.temp IS NULL OR {conflict_sql(name, 'trusted')}"
        return F.expr(f"IF({is_excluded}, NULL, 1 / {name}.variance)")

    def sum_sql(template: str) -> str:
        return (
            "("
            + " + ".join(f"coalesce({template.format(name)}, 0)" for name in names)
            + ")"
        )

    non_null = f"sort_array(filter(array({', '.join(names)}), value -> value.temp IS NOT NULL))"
    has_conflict = (
        f"size(present) = 2 AND {conflict_sql('get(present, 0)', 'get(present, 1)')}"
    )
    consensus = f"IF({has_conflict}, NULL, get(present, int(size(present) / 2)).temp)"
    reference = """CASE WHEN size(present) = 3 THEN get(present, 1)
        ELSE get(present, int(2 * expected > get(present, 0).temp + get(present, 1).temp)) END"""
    reduced_chi2 = f"try_divide({sum_sql('{0}_weight * pow({0}.temp - fused_temp, 2)')}, sensors_used - 1)"
    corrected = (
        lookup(readings, errors, ["station_id"], spread_by=["id"])
        .withColumns(
            dict(
                zip(
                    names,
                    map(apply_correction, names, THERMOMETERS.values()),
                    strict=True,
                )
            )
        )
        .select(
            "id",
            "station_id",
            "created_at",
            *names,
            evaluate_once(F.expr(non_null)).alias("present"),
        )
        .withColumn("consensus", F.expr(consensus))
    )
    series = SegmentedSeries(readings, ["station_id"], ["created_at", "id"])
    return (
        series.sliding(corrected, _ADJACENT_READINGS, _with_adjacent_median)
        .withColumn("trusted", evaluate_once(F.expr(reference)))
        .withColumns({f"{name}_weight": compute_weight(name) for name in names})
        .withColumn("sensors_used", F.expr(sum_sql("int({0}_weight IS NOT NULL)")))
        .withColumn("precision", F.expr(f"nullif({sum_sql('{0}_weight')}, 0D)"))
        .withColumn(
            "fused_temp", F.expr(f"{sum_sql('{0}_weight * {0}.temp')} / precision")
        )
        .withColumn(
            "uncertainty", F.expr(f"sqrt(greatest({reduced_chi2}, 1D) / precision)")
        )
        .select(
            "id",
            "station_id",
            "created_at",
            "fused_temp",
            "uncertainty",
            "sensors_used",
        )
    )
