"""Queries that compare thermometers within a station and across neighbouring stations."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.operators import agreement, neighbours
from aneroid.plans.series import READING_GAPS_SQL
from aneroid.plans.statements import (
    PLAUSIBLE_READINGS_SQL,
    READINGS_SQL,
    mean_and_stddev_sql,
)
from aneroid.sources.inputs import load
from aneroid.sources.warehouse import Warehouse

_PAIRS = f"""(
    SELECT *, b - a AS difference FROM (
        SELECT station_id, created_at,
            unnest(['DS1820', 'DS1820', 'AM2302']) AS sensor_a,
            unnest(['AM2302', 'BMP180', 'BMP180']) AS sensor_b,
            unnest([ds1820_temp, ds1820_temp, am2302_temp]) AS a,
            unnest([am2302_temp, bmp180_temp, bmp180_temp]) AS b
        FROM {READINGS_SQL}
    ) WHERE a > -20 AND a < 60 AND b > -20 AND b < 60
)"""

_AGAINST_MAIN = (
    f"(SELECT *, sensor_b AS sensor_name FROM {_PAIRS} WHERE sensor_a = 'DS1820')"
)

NEIGHBOURS = """(
    WITH placed AS (FROM stations WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
    SELECT a.station_id, b.station_id AS neighbour_id
    FROM placed a JOIN placed b ON a.station_id != b.station_id AND 2 * 6371 * asin(least(1, sqrt(
        pow(sin(radians(a.latitude - b.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
    ))) <= 25
)"""


def sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise bias and agreement between each station's three thermometers."""
    return agreement.sensor_agreement(load(spark, data_dir, "readings"))


SENSOR_AGREEMENT_SQL = f"""
SELECT station_id, sensor_a, sensor_b, count(*) AS pair_count,
    {mean_and_stddev_sql("difference", 1000, "bias", "spread")},
    count(*) FILTER (abs(difference) > 5) AS far_count,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM {_PAIRS} GROUP BY 1, 2, 3
"""


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a linear calibration for each secondary thermometer."""
    table = Warehouse.in_scratch(spark).calibration
    table.replace(agreement.sensor_calibration(load(spark, data_dir, "readings")))
    return table.read()


SENSOR_CALIBRATION_SQL = f"""
SELECT station_id, sensor_name, count(*) AS pair_count, max(gain) AS slope, max(base) AS intercept,
    sqrt(avg(pow(a - base - gain * b, 2))) AS rmse
FROM (
    SELECT *, regr_slope(a, b) OVER sensor AS gain, regr_intercept(a, b) OVER sensor AS base
    FROM {_AGAINST_MAIN} WHERE abs(difference) <= 5
    WINDOW sensor AS (PARTITION BY station_id, sensor_name)
)
GROUP BY 1, 2 HAVING min(b) < max(b)
"""


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each secondary thermometer's drift from the primary using a robust Theil-Sen slope."""
    return agreement.sensor_drift(load(spark, data_dir, "readings"))


SENSOR_DRIFT_SQL = f"""
WITH days AS (
    SELECT station_id, sensor_name, created_at::DATE AS day, quantile_disc(difference, 0.5) AS level
    FROM {_AGAINST_MAIN} GROUP BY ALL
)
SELECT station_id, sensor_name, count(DISTINCT later.day)::INT + 1 AS day_count,
    quantile_disc((later.level - earlier.level) * 1000 / (later.day - earlier.day), 0.5) / 1000
        AS drift_per_day,
    arg_max(later.level, later.day)::DECIMAL(7, 3) AS latest_offset
FROM days earlier JOIN days later USING (station_id, sensor_name)
WHERE earlier.day < later.day GROUP BY 1, 2
"""


def sensor_shift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely change point in each secondary thermometer's bias."""
    return agreement.sensor_change_points(load(spark, data_dir, "readings"))


SENSOR_SHIFT_POINTS_SQL = f"""
WITH hours AS (
    SELECT station_id, sensor_name, date_trunc('hour', created_at) AS hour,
        (quantile_disc(difference, 0.5) * 1000)::HUGEINT AS level
    FROM {_AGAINST_MAIN} GROUP BY 1, 2, 3
), splits AS (
    SELECT *, count(*) OVER earlier AS n1, sum(level) OVER earlier AS sum1,
        count(*) OVER later AS n2, sum(level) OVER later AS sum2
    FROM hours
    WINDOW in_order AS (PARTITION BY station_id, sensor_name ORDER BY hour),
        earlier AS (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT station_id, sensor_name, (n1 + n2)::INT AS hour_count, hour AS shift_at,
    sum1 / n1 / 1000 AS offset_before, sum2 / n2 / 1000 AS offset_after
FROM splits WHERE n1 >= 6 AND n2 >= 6 AND n1 + n2 >= 24
QUALIFY row_number() OVER (
    PARTITION BY station_id, sensor_name
    ORDER BY (sum1 * sum1 * n2 + sum2 * sum2 * n1) * 1000000000000 // (n1 * n2) DESC, hour
) = 1
"""


def neighbour_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly temperature with its neighbours' to detect poor placement."""
    return neighbours.neighbour_deviation(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )


NEIGHBOUR_DEVIATION_SQL = f"""
WITH hours AS (
    SELECT station_id, date_trunc('hour', created_at) AS hour,
        quantile_disc(ds1820_temp, 0.5) AS hour_temp
    FROM {PLAUSIBLE_READINGS_SQL} GROUP BY ALL
)
SELECT own.*, count(*)::INT AS neighbour_count,
    quantile_disc(other.hour_temp, 0.5) AS neighbour_temp,
    abs(own.hour_temp - neighbour_temp) > 5 AS is_outlier
FROM hours own JOIN {NEIGHBOURS} USING (station_id)
JOIN hours other ON other.station_id = neighbour_id AND other.hour = own.hour
GROUP BY own.station_id, own.hour, own.hour_temp HAVING count(*) >= 2
"""


def shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group nearby stations' overlapping gaps into outages to distinguish power cuts from isolated faults."""
    return neighbours.shared_outages(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )


SHARED_OUTAGES_SQL = f"""
WITH RECURSIVE gaps AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY gap_start, station_id) AS gap_no
    FROM ({READING_GAPS_SQL}) WHERE missed_slots >= 3
), links AS MATERIALIZED (
    SELECT a.gap_no AS here, b.gap_no AS there
    FROM gaps a JOIN {NEIGHBOURS} USING (station_id) JOIN gaps b ON b.station_id = neighbour_id
    WHERE a.gap_start < b.gap_end AND b.gap_start < a.gap_end
), reach AS (
    SELECT gap_no, gap_no AS reached FROM gaps
    UNION
    SELECT gap_no, there FROM reach JOIN links ON here = reached
)
SELECT own.station_id, own.gap_start, own.gap_end, min(other.gap_start) AS outage_start,
    arg_min(other.station_id, reached) AS outage_station_id, max(other.gap_end) AS outage_end,
    count(DISTINCT other.station_id) AS station_count
FROM gaps own JOIN reach USING (gap_no) JOIN gaps other ON other.gap_no = reached GROUP BY ALL
"""


def network_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's temperature offset from its local network (positive means warmer)."""
    return neighbours.network_offsets(
        load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    )


# Pairwise temperature differences, in both directions, used to fit the network offsets.
NEIGHBOUR_DIFFERENCES_SQL = f"""
WITH hours AS (
    SELECT station_id, date_trunc('hour', created_at) AS hour, avg(ds1820_temp) AS mean
    FROM {PLAUSIBLE_READINGS_SQL} GROUP BY ALL
)
SELECT own.station_id, neighbour_id, avg(own.mean - other.mean) AS difference
FROM hours own JOIN {NEIGHBOURS} USING (station_id)
JOIN hours other ON other.station_id = neighbour_id AND other.hour = own.hour
GROUP BY ALL HAVING count(*) >= 24
"""
