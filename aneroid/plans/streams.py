"""Streaming jobs, run against a replay of the input tables until all rows are processed."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.plans.cycles import cleaned_sql, incidents_sql, ingested_sql
from aneroid.plans.decoding import decoded_sql
from aneroid.plans.statements import (
    ATTEMPTS_SQL,
    CYCLE_KEY_SQL,
    MEASUREMENT_COLUMNS_SQL,
    ON_TIME_ATTEMPTS_SQL,
    READINGS_SQL,
    UPLOADS_SQL,
    metric_statistics_sql,
)
from aneroid.plans.storage import STATION_HOURS_SQL
from aneroid.plans.summaries import ROLLUP_LOCAL_DAILY_SQL
from aneroid.plans.uploads import REPLIES
from aneroid.sources.inputs import load
from aneroid.sources.scratch import create_scratch_folder
from aneroid.streaming.alerts import DeviationAlerts, FailureAlerts
from aneroid.streaming.ingest import Ingest, IngestToHourly
from aneroid.streaming.job import StreamJob
from aneroid.streaming.quality import LoggedIngest
from aneroid.streaming.replay import replay
from aneroid.streaming.revisions import CycleRevisions
from aneroid.streaming.rollups import FleetRollup, HourlyRollup, LocalDailyRollup
from aneroid.streaming.stations import CurrentConditions, SlotReadings, StationSessions
from aneroid.streaming.uploads import UploadAcks

# The column that defines the arrival order of each table's rows.
_ARRIVAL_ORDER = {
    "attempts": "received_at",
    "readings": "id",
    "uploads": "upload_id",
    "responses": "replied_at",
}


def _replay_job(
    kind: type[StreamJob], spark: SparkSession, data_dir: str, *tables: str, **options
) -> DataFrame:
    job = kind(spark, create_scratch_folder(spark, "stream"), **options)
    return replay(
        job,
        *[(load(spark, data_dir, table), _ARRIVAL_ORDER[table]) for table in tables],
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of raw device reads into one reading per cycle, separating out late reads."""
    return _replay_job(Ingest, spark, data_dir, "attempts")


STREAM_INGEST_SQL = f"""
SELECT {CYCLE_KEY_SQL}, time_bucket(INTERVAL 10 MINUTES, started_at) AS slot, {MEASUREMENT_COLUMNS_SQL}, created_at
FROM {cleaned_sql(decoded_sql(ON_TIME_ATTEMPTS_SQL))} WHERE outcome = 'stored'
"""


def stream_attempts_to_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of raw device reads into a live hourly summary of the fleet."""
    return _replay_job(IngestToHourly, spark, data_dir, "attempts")


STREAM_ATTEMPTS_TO_HOURLY_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, count(*) AS row_count, {metric_statistics_sql()}
FROM ({STREAM_INGEST_SQL}) GROUP BY 1
"""


def stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log data-quality incidents during streaming ingestion and return the log."""
    job = LoggedIngest(spark, create_scratch_folder(spark, "stream"))
    replay(job, (load(spark, data_dir, "attempts"), _ARRIVAL_ORDER["attempts"]))
    return job.incidents().drop("created_at")


STREAM_INCIDENTS_SQL = incidents_sql(decoded_sql(ON_TIME_ATTEMPTS_SQL))


def _run_cycle_revisions(spark: SparkSession, data_dir: str) -> CycleRevisions:
    job = CycleRevisions(spark, create_scratch_folder(spark, "stream"))
    replay(job, (load(spark, data_dir, "attempts"), _ARRIVAL_ORDER["attempts"]))
    job.finish()
    return job


def stream_cycle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close each cycle after an inactivity timeout and publish later revisions to a change feed."""
    return _run_cycle_revisions(spark, data_dir).result()


# Each revision is cleaned as a separate cycle, using all reads received before it closed.
STREAM_CYCLE_REVISIONS_SQL = f"""
WITH arrivals AS MATERIALIZED {ATTEMPTS_SQL}, closings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS closing,
        row_number() OVER (PARTITION BY {CYCLE_KEY_SQL} ORDER BY closed_at)::INT AS revision_no
    FROM (
        SELECT {CYCLE_KEY_SQL}, received_at + INTERVAL 20 MINUTES AS closed_at FROM arrivals
        QUALIFY (lead(received_at) OVER (PARTITION BY {CYCLE_KEY_SQL} ORDER BY received_at) > closed_at)
            IS NOT false
    )
), so_far AS MATERIALIZED (
    SELECT arrivals.* REPLACE (closing AS cycle_id)
    FROM arrivals JOIN closings USING ({CYCLE_KEY_SQL}) WHERE received_at < closed_at
), outcomes AS (
    SELECT closings.*, read_count, {MEASUREMENT_COLUMNS_SQL}, created_at,
        CASE WHEN created_at IS NOT NULL THEN struct_pack({MEASUREMENT_COLUMNS_SQL}, created_at) END AS reading
    FROM closings
    JOIN (SELECT cycle_id AS closing, count(*) AS read_count FROM so_far GROUP BY 1) USING (closing)
    LEFT JOIN ({ingested_sql(decoded_sql("so_far"))}) cleaned ON cleaned.cycle_id = closing
)
SELECT {CYCLE_KEY_SQL}, revision_no, closed_at, read_count,
    CASE WHEN reading IS NOT DISTINCT FROM earlier THEN 'same' WHEN earlier IS NULL THEN 'added'
        WHEN reading IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    {MEASUREMENT_COLUMNS_SQL}, created_at
FROM (SELECT *, lag(reading) OVER (PARTITION BY {CYCLE_KEY_SQL} ORDER BY closed_at) earlier FROM outcomes)
"""


def stream_revised_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fleet's hourly statistics, using retractions to handle arbitrarily late reads."""
    return _run_cycle_revisions(spark, data_dir).hourly()


STREAM_REVISED_HOURLY_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, count(*) AS row_count, {metric_statistics_sql()}
FROM ({ingested_sql()}) GROUP BY 1
"""


def stream_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fleet's hourly statistics, matching the hourly view."""
    return _replay_job(FleetRollup, spark, data_dir, "readings", grain="hour")


STREAM_ROLLUPS_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, count(*) AS row_count, {metric_statistics_sql()}
FROM {READINGS_SQL} GROUP BY 1
"""


def stream_rollup_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's hourly statistics, including arbitrarily late readings."""
    return _replay_job(HourlyRollup, spark, data_dir, "readings")


STREAM_ROLLUP_HOURLY_SQL = STATION_HOURS_SQL


def stream_rollup_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's daily statistics, grouped by local date."""
    stations = load(spark, data_dir, "stations")
    return _replay_job(LocalDailyRollup, spark, data_dir, "readings", stations=stations)


STREAM_ROLLUP_DAILY_SQL = (
    f"SELECT * EXCLUDE (zone_used) FROM ({ROLLUP_LOCAL_DAILY_SQL})"
)


def stream_slot_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by station and ten-minute slot."""
    return _replay_job(SlotReadings, spark, data_dir, "readings")


STREAM_SLOT_READINGS_SQL = f"""
SELECT station_id, time_bucket(INTERVAL 10 MINUTES, created_at) AS slot, id, created_at, {MEASUREMENT_COLUMNS_SQL}
FROM {READINGS_SQL} QUALIFY id = min(id) OVER (PARTITION BY station_id, slot)
"""


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's latest valid temperature, humidity and pressure."""
    return _replay_job(CurrentConditions, spark, data_dir, "readings")


STREAM_CURRENT_CONDITIONS_SQL = f"""
SELECT station_id, max(created_at) AS last_seen_at,
    last(ds1820_temp ORDER BY created_at, id) FILTER (has_temp) AS "temp",
    max(created_at) FILTER (has_temp) AS temp_at,
    last(am2302_humidity ORDER BY created_at, id) FILTER (has_humidity) AS humidity,
    max(created_at) FILTER (has_humidity) AS humidity_at,
    last(bmp180_pressure ORDER BY created_at, id) FILTER (has_pressure) AS pressure,
    max(created_at) FILTER (has_pressure) AS pressure_at
FROM (
    SELECT *, ds1820_temp > -20 AND ds1820_temp < 60 AS has_temp,
        am2302_humidity IS NOT NULL AS has_humidity,
        bmp180_pressure > 800 AND bmp180_pressure < 1200 AS has_pressure
    FROM {READINGS_SQL}
)
GROUP BY station_id
"""


def stream_station_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's uptime sessions and flag stations that have stopped reporting."""
    return _replay_job(StationSessions, spark, data_dir, "readings")


STREAM_STATION_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *,
        created_at - lag(created_at) OVER (PARTITION BY station_id ORDER BY created_at) AS pause
    FROM {READINGS_SQL}
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY station_id ORDER BY created_at) AS session_no
    FROM paused
)
SELECT station_id, min(created_at) AS started_at, max(created_at) AS ended_at,
    count(*) AS row_count,
    (SELECT max(created_at) FROM paused) > ended_at + INTERVAL 30 MINUTES AS went_silent
FROM numbered GROUP BY station_id, session_no
"""


def stream_upload_acks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the upload and response streams and report unacknowledged uploads."""
    return _replay_job(UploadAcks, spark, data_dir, "uploads", "responses")


STREAM_UPLOAD_ACKS_SQL = f"""
SELECT upload_id, posted.station_id, posted.cycle_id, replied_at,
    coalesce(reply.outcome, if(received_at IS NULL, 'unstamped', 'no_reply')) AS outcome
FROM {UPLOADS_SQL} posted LEFT JOIN {REPLIES} reply
    ON reply.station_id = posted.station_id AND reply.cycle_id = posted.cycle_id
    AND replied_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTES
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY replied_at, reply.outcome) = 1
"""


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert every ten minutes on sensors whose read failure rate exceeded 50% in the past hour."""
    return _replay_job(FailureAlerts, spark, data_dir, "attempts")


STREAM_FAILURE_ALERTS_SQL = f"""
SELECT station_id, sensor_ord,
    time_bucket(INTERVAL 10 MINUTES, observed_at) - to_minutes(back) AS period_start,
    count(*) AS attempt_count, count(*) FILTER (NOT sane) AS failed_count
FROM (SELECT *, unnest(range(0, 60, 10)) AS back FROM {decoded_sql(ON_TIME_ATTEMPTS_SQL)})
WHERE sensor_ord IN (1, 2, 3)
GROUP BY ALL HAVING attempt_count >= 6 AND failed_count > attempt_count / 2
"""


def stream_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert when a station's thermometers persistently disagree, and close it on recovery."""
    return _replay_job(DeviationAlerts, spark, data_dir, "readings")


STREAM_DEVIATION_ALERTS_SQL = f"""
WITH counted AS (
    SELECT *, list_sort([ds1820_temp, am2302_temp, bmp180_temp]) AS sorted,
        sorted[2] - sorted[1] > 5 OR sorted[3] - sorted[2] > 5 AS deviates
    FROM {READINGS_SQL} WHERE ds1820_temp + am2302_temp + bmp180_temp IS NOT NULL
    QUALIFY (created_at > max(created_at) OVER (
        PARTITION BY station_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT false
), thirds AS (
    FROM counted WINDOW in_order AS (PARTITION BY station_id ORDER BY id)
    QUALIFY deviates = lag(deviates) OVER in_order AND deviates = lag(deviates, 2) OVER in_order
), turns AS (
    FROM thirds
    QUALIFY deviates != lag(deviates, 1, false) OVER (PARTITION BY station_id ORDER BY id)
)
SELECT station_id, id AS opened_id, created_at AS opened_at,
    lead(id) OVER in_order AS closed_id, lead(created_at) OVER in_order AS closed_at
FROM turns WINDOW in_order AS (PARTITION BY station_id ORDER BY id) QUALIFY deviates
"""
