"""End-to-end queries for one readings table: batch loads, streaming, backfills and SQL access."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aneroid.functions import clock
from aneroid.jobs import spool
from aneroid.jobs.ingest import import_history, ingest_attempts
from aneroid.jobs.sql import run_sql
from aneroid.jobs.uploads import append_uploads
from aneroid.operators.uploads import conform_readings
from aneroid.plans.cycles import INGEST_SQL, QUALITY_LOG_SQL, cleaned_sql
from aneroid.plans.decoding import DECODED
from aneroid.plans.statements import (
    CYCLE_KEY_SQL,
    MEASUREMENT_COLUMNS_SQL,
    READINGS_SQL,
    UPLOADS_SQL,
    metric_statistics_sql,
)
from aneroid.plans.storage import SPOOL_MERGE_SQL
from aneroid.plans.streams import STREAM_INGEST_SQL
from aneroid.plans.uploads import APPENDED_UPLOADS_SQL, CONFORM_READINGS_SQL
from aneroid.schemas import CYCLE_KEY, MEASUREMENT_TYPES
from aneroid.sources import catalog
from aneroid.sources.inputs import load
from aneroid.sources.scratch import create_scratch_folder
from aneroid.sources.warehouse import Warehouse
from aneroid.streaming.collector import Collector
from aneroid.streaming.replay import replay

# Default created_at for uploads that have no timestamp.
LOAD_TIME = datetime(2024, 4, 9, tzinfo=UTC)

_LIVE_OBJECTS = """
SELECT :stage AS stage, 'weather_daily' AS object_name, day AS time, * EXCEPT (day)
FROM weather_daily
UNION ALL SELECT :stage, 'weather_hourly', * FROM weather_hourly
UNION ALL SELECT :stage, 'weather_quantiles', *
FROM weather_quantiles(200, TIMESTAMP '2024-04-01 00:00:00Z', TIMESTAMP '2024-04-10 00:00:00Z')
"""

_UPLOADED = f"""(
    SELECT {CYCLE_KEY_SQL}, {MEASUREMENT_COLUMNS_SQL}, coalesce(received_at, '{LOAD_TIME:%Y-%m-%d}') AS created_at
    FROM ({APPENDED_UPLOADS_SQL})
)"""


def ingest_to_live_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the SQL objects once and snapshot them after each load: history, uploads, attempts."""
    warehouse = Warehouse.in_scratch(spark)
    namespace = f"stations_{uuid.uuid4().hex}"
    catalog.create_views(warehouse.readings, namespace)
    reader_session = spark.newSession()
    snapshot_dir = create_scratch_folder(spark, "snapshots")
    reader_session.sql(f"USE {namespace}")

    def write_snapshot(stage: str) -> None:
        reader_session.sql(_LIVE_OBJECTS, args={"stage": stage}).write.parquet(
            snapshot_dir, mode="append"
        )

    import_history(warehouse, load(spark, data_dir, "readings"))
    write_snapshot("history")
    append_uploads(warehouse, load(spark, data_dir, "uploads"), LOAD_TIME)
    write_snapshot("uploads")
    ingest_attempts(warehouse, load(spark, data_dir, "attempts"))
    write_snapshot("attempts")
    return spark.read.parquet(snapshot_dir)


_LOADED = f"""uploaded AS MATERIALIZED {_UPLOADED}, loaded AS (
    SELECT 1 AS load_no, id, station_id, NULL AS cycle_id, {MEASUREMENT_COLUMNS_SQL}, created_at FROM {READINGS_SQL}
    UNION ALL SELECT 2, NULL, * FROM uploaded
    UNION ALL SELECT 3, NULL, * FROM ({INGEST_SQL}) ANTI JOIN uploaded USING ({CYCLE_KEY_SQL})
)"""

INGEST_TO_LIVE_SQL_SQL = f"""
WITH {_LOADED}, staged AS MATERIALIZED (
    SELECT *, unnest(['history', 'uploads', 'attempts'][load_no:]) AS stage FROM loaded
), bucketed AS (
    SELECT *, row_number() OVER (PARTITION BY stage ORDER BY created_at, load_no, id, {CYCLE_KEY_SQL})
        // (count(*) OVER (PARTITION BY stage) // 199) AS bucket
    FROM staged WHERE created_at > '2024-04-01' AND created_at <= '2024-04-10'
)
SELECT stage, if(grain = 'day', 'weather_daily', 'weather_hourly') AS object_name,
    date_trunc(grain, created_at) AS time, {metric_statistics_sql()}
FROM (SELECT *, unnest(['day', 'hour']) AS grain FROM staged) GROUP BY 1, 2, 3
UNION ALL
SELECT stage, 'weather_quantiles', quantile_disc(created_at, 0.5), {metric_statistics_sql()}
FROM bucketed GROUP BY stage, bucket
"""


def load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load history, uploads and attempts, and return per-write metrics without rescanning the data."""
    warehouse = Warehouse.in_scratch(spark)
    import_history(warehouse, load(spark, data_dir, "readings"))
    append_uploads(warehouse, load(spark, data_dir, "uploads"), LOAD_TIME)
    ingest_attempts(warehouse, load(spark, data_dir, "attempts"))
    return warehouse.readings.receipts()


LOAD_RECEIPTS_SQL = f"""
WITH {_LOADED}
SELECT load_no::BIGINT AS write_no, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id,
    min(created_at) AS first_at, max(created_at) AS last_at
FROM (
    SELECT load_no, created_at, coalesce(
        id, greatest(max(id) OVER (), 0) + row_number() OVER (PARTITION BY id ORDER BY load_no)
    ) AS id
    FROM loaded
)
GROUP BY load_no
"""

_POSTED = f"upload_id, station_id, {MEASUREMENT_COLUMNS_SQL}"
_INSERTS = (
    f"""INSERT INTO weather ({_POSTED}, created_at)
        SELECT {_POSTED}, received_at FROM accepted WHERE received_at IS NOT NULL""",
    f"INSERT INTO weather ({_POSTED}) SELECT {_POSTED} FROM accepted WHERE received_at IS NULL",
)

# Safe to broadcast: the views have one row per day or hour, regardless of the number of readings.
_INSERTED = f"""
SELECT /*+ BROADCAST(daily, hourly) */ upload_id, id, station_id, {MEASUREMENT_COLUMNS_SQL}, created_at,
    daily.temp_avg AS day_temp_avg, hourly.temp_avg AS hour_temp_avg
FROM {{namespace}}.weather
JOIN {{namespace}}.weather_daily daily ON day = {clock.floor_time_sql("created_at", clock.DAY)}
JOIN {{namespace}}.weather_hourly hourly ON hour = {clock.floor_time_sql("created_at", clock.HOUR)}
WHERE upload_id IS NOT NULL
"""


def sql_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all valid uploads via SQL from a second session, and query them from the first."""
    warehouse = Warehouse.in_scratch(spark)
    namespace = f"stations_{uuid.uuid4().hex}"
    catalog.create_views(warehouse.readings, namespace)
    import_history(warehouse, load(spark, data_dir, "readings"))
    writer_session = spark.newSession()
    valid_uploads = conform_readings(load(writer_session, data_dir, "uploads")).filter(
        "status = 'ok'"
    )
    valid_uploads.drop("body").distinct().createTempView("accepted")
    for statement in _INSERTS:
        run_sql(writer_session, namespace, statement)
    upload_timestamps = (
        load(spark, data_dir, "uploads").select("upload_id", "received_at").distinct()
    )
    return (
        spark.sql(_INSERTED.format(namespace=namespace))
        .join(upload_timestamps, "upload_id")
        .select(
            *["upload_id", "id", "station_id", *MEASUREMENT_TYPES],
            *["received_at", "created_at", "day_temp_avg", "hour_temp_avg"],
        )
    )


# Omits table-generated ids and timestamps. Uploads without a timestamp are averaged as their own period.
INSERTED_UPLOADS_SQL = f"""
SELECT upload_id, station_id, {MEASUREMENT_COLUMNS_SQL}, received_at,
    avg(ds1820_temp) OVER (PARTITION BY date_trunc('day', received_at)) AS day_temp_avg,
    avg(ds1820_temp) OVER (PARTITION BY date_trunc('hour', received_at)) AS hour_temp_avg
FROM (
    FROM ({CONFORM_READINGS_SQL}) NATURAL JOIN {UPLOADS_SQL} WHERE status = 'ok'
    UNION ALL BY NAME SELECT ds1820_temp, created_at AS received_at FROM {READINGS_SQL}
)
QUALIFY upload_id IS NOT NULL
"""


def stream_collector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import history, stream uploads and raw attempts into the same table, and return all rows."""
    warehouse = Warehouse.in_scratch(spark)
    catalog.create_views(warehouse.readings, f"stations_{uuid.uuid4().hex}")
    import_history(warehouse, load(spark, data_dir, "readings"))
    stream_dir = create_scratch_folder(spark, "stream")
    readings = replay(
        Collector(spark, stream_dir, warehouse=warehouse, load_time=LOAD_TIME),
        (load(spark, data_dir, "uploads"), "upload_id"),
        (load(spark, data_dir, "attempts"), "received_at"),
    )
    return readings.selectExpr(
        "id",
        "IF(cycle_id IS NULL, 'history', IF(upload_id IS NULL, 'attempts', 'uploads')) AS origin",
        "IF(cycle_id IS NULL, id, NULL) AS history_id",
        *CYCLE_KEY,
        *MEASUREMENT_TYPES,
        "created_at",
    )


# Omits the generated ids, which depend on micro-batch boundaries.
COLLECTED_READINGS_SQL = f"""
WITH uploaded AS MATERIALIZED {_UPLOADED}
SELECT 'history' AS origin, id AS history_id, station_id, NULL::BIGINT AS cycle_id,
    {MEASUREMENT_COLUMNS_SQL}, created_at
FROM {READINGS_SQL}
UNION ALL SELECT 'uploads', NULL, * FROM uploaded
UNION ALL SELECT 'attempts', NULL, * EXCLUDE (slot)
FROM ({STREAM_INGEST_SQL}) ANTI JOIN uploaded USING ({CYCLE_KEY_SQL})
"""


def spool_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every table with attempts recovered from station disks, and return a daily summary."""
    tables = load(spark, data_dir, "attempts"), load(spark, data_dir, "spool_lines")
    return spool.backfill(Warehouse.in_scratch(spark), *tables)


_DAY = "station_id, date_trunc('day', created_at)::TIMESTAMP AS day"

SPOOL_BACKFILL_SQL = f"""
WITH merged AS MATERIALIZED ({SPOOL_MERGE_SQL}), afterwards AS (
    WITH attempts AS (
        SELECT * EXCLUDE (merge_action) REPLACE (observed_at AT TIME ZONE 'UTC' AS observed_at),
            NULL::TIMESTAMPTZ AS received_at
        FROM merged
    ), outcomes AS MATERIALIZED (FROM {cleaned_sql(DECODED)})
    SELECT {_DAY}, outcome AS kind, {MEASUREMENT_COLUMNS_SQL} FROM outcomes WHERE outcome = 'stored'
    UNION ALL BY NAME SELECT {_DAY}, outcome AS kind FROM outcomes WHERE outcome != 'stored'
    UNION ALL BY NAME SELECT {_DAY}, 'incident' AS kind
    FROM ({QUALITY_LOG_SQL}) JOIN outcomes USING ({CYCLE_KEY_SQL})
)
SELECT station_id, day, count(*) FILTER (kind = 'before') AS stored_before,
    count(*) FILTER (kind = 'stored') AS stored_cycles,
    count(*) FILTER (kind = 'aborted') AS aborted_cycles,
    count(*) FILTER (kind = 'rejected') AS rejected_cycles,
    count(*) FILTER (kind = 'incident') AS incident_count, {metric_statistics_sql()}
FROM (FROM afterwards UNION ALL BY NAME SELECT {_DAY}, 'before' AS kind FROM ({INGEST_SQL}))
GROUP BY 1, 2 HAVING count(*) > stored_before
"""
