"""Per-station time series queries: rolling windows, gap detection and sensor faults."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.operators import coverage, faults, series
from aneroid.plans.statements import (
    BAROMETER_FEED_SQL,
    MEASUREMENT_COLUMNS_SQL,
    PLAUSIBLE_READINGS_SQL,
    READINGS_SQL,
    mean_and_stddev_sql,
    metric_statistics_sql,
)
from aneroid.sources.inputs import load


def rolling_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's trailing 24-hour mean and standard deviation at every reading."""
    return series.rolling_stats(load(spark, data_dir, "readings"))


ROLLING_DAY_STATS_SQL = f"""
SELECT id, station_id, created_at, count(*) OVER past AS row_count,
    {metric_statistics_sql(over="OVER past")}
FROM {READINGS_SQL}
WINDOW past AS (
    PARTITION BY station_id ORDER BY epoch_us(created_at)
    RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
"""


def smooth_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each station's temperatures with a 30-minute half-life."""
    return series.smooth_temperature(load(spark, data_dir, "readings"))


SMOOTH_TEMPERATURE_SQL = f"""
SELECT own.id, station_id, own.created_at,
    weighted_avg(
        past.ds1820_temp, pow(0.5, (epoch_us(own.created_at) - epoch_us(past.created_at)) / 18e8)
    ) AS smoothed_temp
FROM {PLAUSIBLE_READINGS_SQL} own JOIN {PLAUSIBLE_READINGS_SQL} past USING (station_id)
WHERE past.created_at <= own.created_at GROUP BY 1, 2, 3
"""


def resample_ten_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to a ten-minute grid, interpolating short gaps."""
    return series.resample_temperature(load(spark, data_dir, "readings"))


RESAMPLE_TEN_MINUTES_SQL = f"""
WITH points AS (
    SELECT station_id, created_at, avg(ds1820_temp) AS mean,
        time_bucket(INTERVAL 10 MINUTES, created_at) AS slot,
        lead(created_at) OVER in_order AS next_at, lead(mean) OVER in_order AS next_mean
    FROM {PLAUSIBLE_READINGS_SQL} GROUP BY 1, 2
    WINDOW in_order AS (PARTITION BY station_id ORDER BY created_at)
)
SELECT station_id, slot AS grid_at, mean AS "temp", false AS interpolated
FROM points WHERE slot = created_at
UNION ALL
SELECT station_id, grid_at,
    mean + (next_mean - mean) * (epoch_us(grid_at - created_at) / epoch_us(next_at - created_at)),
    true
FROM (
    SELECT *, unnest(range(slot + INTERVAL 10 MINUTES, next_at, INTERVAL 10 MINUTES)) AS grid_at
    FROM points WHERE next_at <= created_at + INTERVAL 60 MINUTES
)
"""


def pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's three-hour pressure change, a standard indicator of changing weather."""
    return series.pressure_tendency(load(spark, data_dir, "readings"))


PRESSURE_TENDENCY_SQL = f"""
WITH usable AS (FROM {READINGS_SQL} WHERE bmp180_pressure > 800 AND bmp180_pressure < 1200)
SELECT own.id, own.station_id, own.created_at, base.id AS base_id,
    (own.bmp180_pressure - base.bmp180_pressure)::DECIMAL(7, 2) AS pressure_change
FROM usable own LEFT JOIN usable base ON base.station_id = own.station_id
    AND base.created_at >= own.created_at - INTERVAL 190 MINUTES
    AND base.created_at <= own.created_at - INTERVAL 170 MINUTES
QUALIFY row_number() OVER (
    PARTITION BY own.id
    ORDER BY abs(epoch_us(own.created_at - base.created_at - INTERVAL 3 HOURS)),
        base.created_at, base.id
) = 1
"""


def fill_pressure_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing or out-of-range stored pressures from the latest raw barometer sample."""
    return series.fill_pressure_from_feed(
        load(spark, data_dir, "readings"), load(spark, data_dir, "barometer_feed")
    )


FILL_PRESSURE_FROM_FEED_SQL = f"""
SELECT id, own.station_id, created_at,
    if(is_usable, bmp180_pressure, pressure_pa * 0.01)::DECIMAL(6, 2) AS pressure,
    CASE WHEN is_usable THEN 'stored' WHEN sampled_at IS NULL THEN 'missing' ELSE 'feed' END
        AS origin,
    if(is_usable, NULL, sampled_at) AS sampled_at
FROM (SELECT *, bmp180_pressure > 800 AND bmp180_pressure < 1200 AS is_usable FROM {READINGS_SQL}) own
LEFT JOIN (FROM {BAROMETER_FEED_SQL} WHERE pressure_pa > 80000 AND pressure_pa < 120000) feed
    ON feed.station_id = own.station_id
    AND sampled_at BETWEEN created_at - INTERVAL 30 MINUTES AND created_at
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed.sampled_at DESC, pressure_pa) = 1
"""


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every interval in which a station missed its ten-minute reports."""
    return coverage.reading_gaps(load(spark, data_dir, "readings"))


READING_GAPS_SQL = f"""
SELECT station_id, slot + INTERVAL 10 MINUTES AS gap_start,
    lead(slot) OVER (PARTITION BY station_id ORDER BY slot) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 10 AS missed_slots
FROM (SELECT station_id, time_bucket(INTERVAL 10 MINUTES, created_at) AS slot FROM {READINGS_SQL})
QUALIFY gap_end > gap_start
"""


def slot_completeness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of 144 daily slots each station filled, including stations with no data."""
    return coverage.slot_completeness_daily(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )


SLOT_COMPLETENESS_DAILY_SQL = f"""
WITH dated AS (SELECT *, date_trunc('day', created_at)::TIMESTAMP AS day FROM {READINGS_SQL})
SELECT station_id, day, station_id IN (SELECT station_id FROM stations) AS registered,
    count(id) AS row_count,
    count(DISTINCT time_bucket(INTERVAL 10 MINUTES, created_at))::INT AS filled_slots,
    filled_slots / 144 AS completeness
FROM (
    SELECT station_id, unnest((SELECT list(DISTINCT day) FROM dated)) AS day
    FROM (SELECT station_id FROM stations UNION SELECT station_id FROM readings)
) LEFT JOIN dated USING (station_id, day)
GROUP BY station_id, day
"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors stuck at one value for twelve or more consecutive readings."""
    return faults.stuck_sensor_runs(load(spark, data_dir, "readings"))


_STUCK_VALUES = f"""(
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY station_id, measure_name ORDER BY created_at, id)
            - row_number() OVER (
                PARTITION BY station_id, measure_name, value ORDER BY created_at, id
            ) AS island
        FROM {READINGS_SQL} UNPIVOT (value FOR measure_name IN ({MEASUREMENT_COLUMNS_SQL}))
    )
    QUALIFY count(*) OVER (PARTITION BY station_id, measure_name, value, island) >= 12
)"""

STUCK_SENSOR_RUNS_SQL = f"""
SELECT station_id, measure_name, first(id ORDER BY created_at, id) AS first_id,
    min(created_at) AS started_at, max(created_at) AS ended_at,
    value::DECIMAL(7, 3) AS stuck_value, count(*) AS run_length
FROM {_STUCK_VALUES} GROUP BY station_id, measure_name, value, island
"""


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures more than five degrees from the centred rolling median."""
    return faults.temperature_spikes(load(spark, data_dir, "readings"))


TEMPERATURE_SPIKES_SQL = f"""
SELECT id, station_id, created_at, ds1820_temp,
    quantile_disc(ds1820_temp, 0.5) OVER (
        PARTITION BY station_id ORDER BY created_at, id ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    ) AS local_median,
    (ds1820_temp - local_median)::DECIMAL(7, 3) AS deviation
FROM {READINGS_SQL} WHERE ds1820_temp IS NOT NULL QUALIFY abs(deviation) > 5
"""


def rollup_daily_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid temperatures per station and day, counting excluded values by reason."""
    return faults.rollup_daily_cleaned(load(spark, data_dir, "readings"))


ROLLUP_DAILY_CLEANED_SQL = f"""
SELECT station_id, date_trunc('day', created_at)::TIMESTAMP AS day,
    count(*) FILTER (verdict = 'missing') AS missing_count,
    count(*) FILTER (verdict = 'range') AS out_of_range_count,
    count(*) FILTER (verdict = 'stuck') AS stuck_count,
    count(*) FILTER (verdict = 'spike') AS spike_count,
    count(*) FILTER (verdict = 'kept') AS kept_count,
    {mean_and_stddev_sql("if(verdict = 'kept', ds1820_temp, NULL)", 1000, "temp_avg", "temp_dev")}
FROM (
    SELECT *, CASE WHEN ds1820_temp IS NULL THEN 'missing'
        WHEN ds1820_temp <= -20 OR ds1820_temp >= 60 THEN 'range'
        WHEN id IN (SELECT id FROM {_STUCK_VALUES} WHERE measure_name = 'ds1820_temp') THEN 'stuck'
        WHEN id IN (SELECT id FROM ({TEMPERATURE_SPIKES_SQL})) THEN 'spike'
        ELSE 'kept' END AS verdict
    FROM {READINGS_SQL}
)
GROUP BY 1, 2
"""
