"""Time series operations on each station's irregularly spaced readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.functions.limits import PRESSURE, TEMPERATURE
from aneroid.functions.moments import METRIC_TERMS
from aneroid.operators.asof import AsOfInput, asof_join
from aneroid.operators.decode import normalize_pressure
from aneroid.operators.rollups import finalize_stats
from aneroid.operators.segments import RunningAggregate, SegmentedSeries
from aneroid.schemas import MEASUREMENT_TYPES

_STATION_KEY = ["station_id"]
_READING_COLUMNS = ["id", "station_id", "created_at"]

# Smoothing weights grow by a factor of 2 ** this per epoch (the ``era`` column), well within the
# range of a double. Weights from before the previous epoch are negligible at double precision.
_HALF_LIVES_PER_EPOCH = 256


def plausible_temperatures(readings: DataFrame) -> DataFrame:
    """Filter to readings whose primary temperature is in range."""
    return readings.filter(TEMPERATURE.holds("ds1820_temp"))


def hourly_temperatures(readings: DataFrame) -> DataFrame:
    """Return each station's mean plausible temperature, ``temp``, per UTC ``hour``."""
    return (
        plausible_temperatures(readings)
        .groupBy("station_id", clock.floor_time("created_at", clock.HOUR).alias("hour"))
        .agg(F.expr("double(sum(ds1820_temp)) / count(*)").alias("temp"))
    )


def rolling_stats(readings: DataFrame, window_duration: int = clock.DAY) -> DataFrame:
    """For each reading, compute its station's six statistics over the trailing ``window_duration``.

    Each reading is added to exact running sums at its timestamp and subtracted one window later,
    so the cost does not depend on the number of readings per window. The sums are emitted after
    all updates at the same timestamp, so tied readings get identical results.
    """
    events = readings.selectExpr(
        "*",
        f"""stack(3,
            unix_micros(created_at), 0, 1,
            unix_micros(created_at) + {window_duration}, 0, -1,
            unix_micros(created_at), 1, 0
        ) AS (at, reads_off, sign)""",
    )
    sums = {
        name: RunningAggregate(F.sum, F.expr(f"sign * {term}"))
        for name, term in METRIC_TERMS.items()
    }
    running_sums = SegmentedSeries(
        events, _STATION_KEY, ["at", "reads_off", "id"]
    ).running(events, **sums)
    return finalize_stats(
        running_sums.filter("reads_off = 1").select(*_READING_COLUMNS, *METRIC_TERMS)
    )


def smooth_temperature(
    readings: DataFrame, half_life: int = 30 * clock.MINUTE
) -> DataFrame:
    """Compute the exponential moving average of plausible temperatures with the given ``half_life``.

    Instead of decaying past values, weights grow from the start of each epoch, which makes the
    average a ratio of two running sums. Each epoch is seeded with the previous one's decayed totals.
    """
    epoch_duration = _HALF_LIVES_PER_EPOCH * half_life
    weight = f"pow(2, pmod(unix_micros(created_at), {epoch_duration}) / {half_life})"
    points = plausible_temperatures(readings).select(
        *_READING_COLUMNS,
        clock.period_index("created_at", epoch_duration).alias("era"),
        F.expr(weight).alias("weight"),
        F.expr(f"{weight} * ds1820_temp").alias("mass"),
    )
    decay_factor = 0.5**_HALF_LIVES_PER_EPOCH
    carryovers = points.groupBy("station_id", (F.col("era") + 1).alias("era")).agg(
        F.max("id").alias("id"),
        F.max("created_at").alias("created_at"),
        F.lit(0).alias("reads_off"),
        (F.sum("weight") * decay_factor).alias("weight"),
        (F.sum("mass") * decay_factor).alias("mass"),
    )
    events = points.withColumn("reads_off", F.explode(F.lit([0, 1])))
    sums = {
        f"total_{name}": RunningAggregate(
            F.sum, F.expr(f"IF(reads_off = 0, {name}, 0D)")
        )
        for name in ("weight", "mass")
    }
    return (
        SegmentedSeries(
            events, ["station_id", "era"], ["created_at", "reads_off", "id"]
        )
        .running(events.unionByName(carryovers), **sums)
        .filter("reads_off = 1")
        .selectExpr(*_READING_COLUMNS, "total_mass / total_weight AS smoothed_temp")
    )


def resample_temperature(
    readings: DataFrame, step: int = clock.SLOT, max_gap: int = clock.HOUR
) -> DataFrame:
    """Resample each station's temperature to a ``step`` grid, interpolating gaps up to ``max_gap``.

    Only the first and last timestamps within a step can affect the grid, so each station is
    aggregated to one row per step before sorting.
    """
    points = (
        plausible_temperatures(readings)
        .groupBy("station_id", F.unix_micros("created_at").alias("at"))
        .agg(F.expr("double(sum(ds1820_temp)) / count(*)").alias("temp"))
    )
    steps = points.groupBy(
        "station_id", F.expr(f"at - pmod(at, {step})").alias("start")
    ).agg(
        F.min("at").alias("first_at"),
        F.min_by("temp", "at").alias("first_temp"),
        F.max("at").alias("last_at"),
        F.max_by("temp", "at").alias("last_temp"),
    )
    window = Window.partitionBy("station_id").orderBy("start")
    fraction = "(grid - before.last_at) / (first_at - before.last_at)"
    interpolated_temp = (
        f"before.last_temp + (first_temp - before.last_temp) * {fraction}"
    )
    return (
        steps.withColumn(
            "before", F.lag(F.struct("start", "last_at", "last_temp")).over(window)
        )
        .withColumn("bridged", F.expr(f"first_at - before.last_at <= {max_gap}"))
        .withColumn("from", F.expr(f"IF(bridged, before.start + {step}, start)"))
        .withColumn("grid", F.explode(F.sequence("from", "start", F.lit(step))))
        .filter("bridged OR grid = first_at")
        .selectExpr(
            "station_id",
            "timestamp_micros(grid) AS grid_at",
            f"IF(grid = first_at, first_temp, {interpolated_temp}) AS temp",
            "grid != first_at AS interpolated",
        )
    )


def pressure_tendency(
    readings: DataFrame, lag: int = 3 * clock.HOUR, tolerance: int = clock.SLOT
) -> DataFrame:
    """Compute each plausible pressure's change from the station's reading nearest ``lag`` earlier."""
    plausible = readings.filter(PRESSURE.holds("bmp180_pressure"))
    pressures = plausible.select(*_READING_COLUMNS, "bmp180_pressure")
    probes = pressures.withColumn("base_at", clock.shift_time("created_at", -lag))
    matched = asof_join(
        AsOfInput(probes, "base_at", "id"),
        AsOfInput(pressures, "created_at", "id"),
        _STATION_KEY,
        "nearest",
        tolerance,
    )
    return matched.selectExpr(
        *_READING_COLUMNS,
        "match.id AS base_id",
        "bmp180_pressure - match.bmp180_pressure AS pressure_change",
    )


def fill_pressure_from_feed(
    readings: DataFrame, feed: DataFrame, max_age: int = 30 * clock.MINUTE
) -> DataFrame:
    """Fill missing or implausible pressures with the latest plausible raw sample from ``feed``.

    Readings that need no filling pass through without a shuffle.
    """
    has_pressure = PRESSURE.usable("bmp180_pressure").isNotNull()
    samples = (
        normalize_pressure(feed.withColumn("pascals", F.col("pressure_pa")))
        .filter("pressure_ok")
        .select("station_id", "sampled_at", "pascals", "pressure_hpa")
        .distinct()
    )
    filled = asof_join(
        AsOfInput(
            readings.filter(~has_pressure).select(*_READING_COLUMNS), "created_at", "id"
        ),
        AsOfInput(samples, "sampled_at", "pascals"),
        _STATION_KEY,
        "backward",
        max_age,
    ).select(
        *_READING_COLUMNS,
        F.col("match.pressure_hpa")
        .cast(MEASUREMENT_TYPES["bmp180_pressure"])
        .alias("pressure"),
        F.expr("IF(match IS NULL, 'missing', 'feed')").alias("origin"),
        "match.sampled_at",
    )
    stored = readings.filter(has_pressure).selectExpr(
        *_READING_COLUMNS, "bmp180_pressure AS pressure", "'stored' AS origin"
    )
    return stored.unionByName(filled, allowMissingColumns=True)
