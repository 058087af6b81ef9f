"""Hardware and network health metrics derived from raw read attempts."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.operators import health
from aneroid.operators.ingest import clean_cycles
from aneroid.plans.cycles import cleaned_sql
from aneroid.plans.decoding import DECODED
from aneroid.plans.statements import ATTEMPTS_SQL
from aneroid.sources.inputs import load


def sensor_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily read quality metrics per sensor, to identify hardware that needs maintenance."""
    return health.sensor_health_daily(load(spark, data_dir, "attempts"))


SENSOR_HEALTH_DAILY_SQL = f"""
SELECT station_id, sensor_ord, date_trunc('day', observed_at)::TIMESTAMP AS day,
    count(*) AS attempt_count,
    count(*) FILTER (NOT parsed) AS unparsed_count,
    count(*) FILTER (parsed AND NOT sane) AS out_of_range_count,
    count(DISTINCT cycle_id) AS cycle_count,
    count(*) FILTER (sane AND attempt_no = 1) AS first_try_count,
    count(*) FILTER (NOT sane) / count(*) AS failure_rate
FROM {DECODED} WHERE sensor_ord IN (1, 2, 3) GROUP BY ALL
"""


def cycle_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count aborted, rejected and stored cycles, and the attempts used, per station and day."""
    return health.cycle_outcomes_daily(clean_cycles(load(spark, data_dir, "attempts")))


CYCLE_OUTCOMES_DAILY_SQL = f"""
SELECT station_id, date_trunc('day', created_at)::TIMESTAMP AS day, count(*) AS cycle_count,
    count(*) FILTER (outcome = 'aborted') AS aborted_cycles,
    count(*) FILTER (outcome = 'rejected') AS rejected_cycles,
    count(*) FILTER (outcome = 'stored') AS stored_cycles,
    count(*) FILTER (outcome = 'stored' AND status = 'outlier') AS stored_outliers,
    count(*) FILTER (passes = 2) AS second_passes,
    sum(list_sum(used))::BIGINT AS reads_used
FROM {cleaned_sql()} GROUP BY ALL
"""


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive cycles in which a sensor had no valid attempt."""
    return health.failure_streaks(load(spark, data_dir, "attempts"))


FAILURE_STREAKS_SQL = f"""
WITH cycles AS (
    SELECT station_id, sensor_ord, cycle_id, min(observed_at) AS first_at,
        max(observed_at) AS last_at, bool_or(sane) AS worked
    FROM {DECODED} WHERE sensor_ord IN (1, 2, 3) GROUP BY ALL
), numbered AS (
    SELECT *, sum(worked::INT) OVER in_order AS island, lead(cycle_id) OVER in_order AS next_id
    FROM cycles WINDOW in_order AS (PARTITION BY station_id, sensor_ord ORDER BY first_at, cycle_id)
)
SELECT station_id, sensor_ord,
    first(cycle_id ORDER BY first_at, cycle_id) AS first_cycle_id,
    last(cycle_id ORDER BY first_at, cycle_id) AS last_cycle_id,
    count(*) AS cycle_count, min(first_at) AS started_at, max(last_at) AS ended_at,
    bool_or(next_id IS NULL) AS ongoing
FROM numbered WHERE NOT worked GROUP BY station_id, sensor_ord, island HAVING count(*) >= 3
"""


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile hourly arrival delays at the collector, to help choose a streaming watermark."""
    return health.arrival_delay_profile(load(spark, data_dir, "attempts"))


ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT date_trunc('hour', observed_at) AS hour, count(*) AS attempt_count,
    count(*) FILTER (delay < 0) AS early_count, count(*) FILTER (delay > 12e8) AS late_count,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay_us,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_us,
    max(delay) AS max_delay_us
FROM (SELECT *, epoch_us(received_at) - epoch_us(observed_at) AS delay FROM {ATTEMPTS_SQL}) GROUP BY 1
"""
