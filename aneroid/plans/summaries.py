"""Summary statistics of historical readings by calendar period."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.jobs.ingest import import_history
from aneroid.operators import distributions, register, rollups
from aneroid.plans.statements import (
    LOCAL_READINGS_SQL,
    METRIC_VALUES_SQL,
    READINGS_SQL,
    metric_statistics_sql,
)
from aneroid.sources import catalog
from aneroid.sources.inputs import load
from aneroid.sources.warehouse import Warehouse

# Time bounds for the predefined range queries.
RANGE_START = datetime(2024, 3, 31, tzinfo=UTC)
RANGE_END = datetime(2024, 4, 2, tzinfo=UTC)


def canonical_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three canonical metrics from every reading."""
    return rollups.canonical_metrics(load(spark, data_dir, "readings"))


CANONICAL_METRICS_SQL = f"""
SELECT id, station_id, created_at,
    ds1820_temp AS "temp", am2302_humidity AS humidity, bmp180_pressure AS pressure
FROM {READINGS_SQL}
"""


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings in a time range (start exclusive, end inclusive)."""
    return rollups.time_range(load(spark, data_dir, "readings"), RANGE_START, RANGE_END)


IN_RANGE = "created_at > '2024-03-31' AND created_at <= '2024-04-02'"

TIME_RANGE_SQL = f"SELECT * FROM {READINGS_SQL} WHERE {IN_RANGE}"


def chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings in timestamp order rather than storage order."""
    return rollups.sort_by_time(load(spark, data_dir, "readings"), "created_at", "id")


CHRONOLOGICAL_SQL = f"SELECT * FROM {READINGS_SQL} ORDER BY created_at, id"


def metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the mean and standard deviation of the three metrics over all readings."""
    return rollups.metric_stats(load(spark, data_dir, "readings"))


METRIC_STATS_SQL = (
    f"SELECT count(*) AS row_count, {metric_statistics_sql()} FROM readings"
)


def rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's daily mean and standard deviation of temperature, humidity and pressure."""
    return rollups.rollup_daily(load(spark, data_dir, "readings"))


ROLLUP_DAILY_SQL = f"""
SELECT date_trunc('day', created_at)::TIMESTAMP AS day, {metric_statistics_sql()}
FROM {READINGS_SQL} GROUP BY 1 ORDER BY 1
"""


def rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's hourly mean and standard deviation of temperature, humidity and pressure."""
    return rollups.rollup_hourly(load(spark, data_dir, "readings"))


ROLLUP_HOURLY_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, {metric_statistics_sql()}
FROM {READINGS_SQL} GROUP BY 1 ORDER BY 1
"""


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the SQL table and its two views in a new namespace, load the table, and query both views."""
    warehouse = Warehouse.in_scratch(spark)
    namespace = f"stations_{uuid.uuid4().hex}"
    catalog.create_views(warehouse.readings, namespace)
    import_history(warehouse, load(spark, data_dir, "readings"))
    return spark.sql(f"""
        SELECT 'day' AS grain, day AS period_start, * EXCEPT (day) FROM {namespace}.weather_daily
        UNION ALL
        SELECT 'hour', * FROM {namespace}.weather_hourly
    """)


SQL_VIEWS_SQL = f"""
SELECT grain, date_trunc(grain, created_at) AS period_start, {metric_statistics_sql()}
FROM (SELECT *, unnest(['day', 'hour']) AS grain FROM {READINGS_SQL}) GROUP BY 1, 2
"""


def sql_views_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query both SQL views for the periods in a time range, pruning other date partitions."""
    start, end = map(clock.literal, (RANGE_START, RANGE_END))
    period = F.col("period_start")
    return sql_views(spark, data_dir).filter((period >= start) & (period < end))


SQL_VIEWS_RANGE_SQL = f"""
FROM ({SQL_VIEWS_SQL})
WHERE period_start >= '{RANGE_START:%Y-%m-%d}' AND period_start < '{RANGE_END:%Y-%m-%d}'
"""


def rollup_multi_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute station and fleet rollups at hourly to monthly grains for zoomable charts."""
    return rollups.rollup_multi_grain(load(spark, data_dir, "readings"))


ROLLUP_MULTI_GRAIN_SQL = f"""
SELECT if(station_id IS NULL, 'fleet', 'station') AS level_name, grain,
    date_trunc(grain, created_at) AS period_start, station_id,
    count(*) AS row_count, {metric_statistics_sql()}
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM {READINGS_SQL})
GROUP BY grain, period_start, ROLLUP (station_id)
"""


def rollup_local_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily mean and standard deviation, grouped by local date."""
    return register.rollup_local_daily(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )


ROLLUP_LOCAL_DAILY_SQL = f"""
SELECT station_id, wall_clock::DATE AS local_date, zone_used,
    count(*) AS row_count, {metric_statistics_sql()}
FROM {LOCAL_READINGS_SQL} GROUP BY 1, 2, 3
"""


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean and standard deviation by local hour of day."""
    return register.diurnal_profile(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )


DIURNAL_PROFILE_SQL = f"""
SELECT station_id, hour(wall_clock)::INT AS local_hour, count(*) AS row_count,
    count(DISTINCT wall_clock::DATE) AS day_count, {metric_statistics_sql()}
FROM {LOCAL_READINGS_SQL} GROUP BY 1, 2
"""


def derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point and sea-level pressure for every reading."""
    derived = register.derived_metrics(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )
    return derived.select(
        "id", "station_id", "created_at", "dew_point", "sea_level_pressure"
    )


DERIVED_METRICS_SQL = f"""
SELECT id, station_id, created_at, 243.12 * gamma / (17.62 - gamma) AS dew_point,
    CASE WHEN bmp180_pressure > 800 AND bmp180_pressure < 1200 AND elevation_m BETWEEN -500 AND 9000
        THEN bmp180_pressure::DOUBLE / pow(1 - elevation_m / 44330, 5.255) END AS sea_level_pressure
FROM (
    SELECT *, ds1820_temp::DOUBLE AS t, CASE WHEN t > -20 AND t < 60 AND am2302_humidity > 0
        THEN ln(am2302_humidity::DOUBLE / 100) + 17.62 * t / (243.12 + t) END AS gamma
    FROM {READINGS_SQL}
) LEFT JOIN stations USING (station_id)
"""


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily minimum and maximum values with their timestamps."""
    return distributions.daily_extremes(load(spark, data_dir, "readings"))


DAILY_EXTREMES_SQL = f"""
SELECT station_id, day, metric, count(*) AS value_count,
    min(value) AS min_value, first(created_at ORDER BY value, created_at) AS min_at,
    max(value) AS max_value, first(created_at ORDER BY value DESC, created_at) AS max_at
FROM {METRIC_VALUES_SQL}
WHERE CASE metric WHEN 'temp' THEN value > -20 AND value < 60
    WHEN 'pressure' THEN value > 800 AND value < 1200 ELSE true END
GROUP BY ALL
"""


def daily_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of each metric per station and day."""
    return distributions.daily_value_quantiles(load(spark, data_dir, "readings"))


DAILY_VALUE_QUANTILES_SQL = f"""
SELECT station_id, day, metric, len(sorted) AS value_count,
    sorted[(5 * value_count + 99) // 100] AS p05,
    sorted[(50 * value_count + 99) // 100] AS p50,
    sorted[(95 * value_count + 99) // 100] AS p95
FROM (
    SELECT station_id, day, metric, list(value ORDER BY value) AS sorted
    FROM {METRIC_VALUES_SQL} GROUP BY ALL
)
"""


def sigma_clipped_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily mean and standard deviation after iterative three-sigma clipping."""
    return distributions.sigma_clipped_daily(load(spark, data_dir, "readings"))


_CLIP_ONCE = """
    SELECT *, len(kept) AS n, list_sum(kept) AS total,
        n * list_sum(list_transform(kept, lambda v: v * v)) - total * total AS scatter,
        list_filter(kept, lambda v: (n * v - total) * (n * v - total) <= 9 * scatter) AS near
    FROM clipping"""

SIGMA_CLIPPED_DAILY_SQL = f"""
WITH RECURSIVE clipping AS (
    SELECT station_id, day, metric, 0 AS rounds, count(*) AS value_count,
        list((value * 1000)::HUGEINT) AS kept
    FROM {METRIC_VALUES_SQL} GROUP BY 1, 2, 3
    UNION ALL
    SELECT station_id, day, metric, rounds + 1, value_count, near
    FROM ({_CLIP_ONCE}) WHERE len(near) < n
)
SELECT station_id, day, metric, rounds, n AS kept_count, value_count - n AS removed_count,
    total / n / 1000 AS kept_avg, sqrt(scatter) / n / 1000 AS kept_dev
FROM ({_CLIP_ONCE}) WHERE len(near) = n
"""
