"""Queries that build, repair and read warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.jobs import compaction, ingest, repair, spool, summaries
from aneroid.operators.checks import range_checks
from aneroid.operators.ingest import compare_readings, is_late
from aneroid.operators.rollups import canonical_metrics, sort_by_time
from aneroid.plans.cycles import INGEST_SQL, ingested_sql
from aneroid.plans.decoding import RANGE_CHECKS_SQL, decoded_sql
from aneroid.plans.statements import (
    ATTEMPT_KEY_SQL,
    ATTEMPTS_SQL,
    CYCLE_KEY_SQL,
    MEASUREMENT_COLUMNS_SQL,
    ON_TIME_ATTEMPTS_SQL,
    READINGS_SQL,
    json_member_sql,
    metric_statistics_sql,
    strict_json_sql,
)
from aneroid.plans.summaries import (
    CANONICAL_METRICS_SQL,
    IN_RANGE,
    RANGE_END,
    RANGE_START,
)
from aneroid.schemas import CYCLE_KEY, MEASUREMENT_TYPES
from aneroid.sources.feed import split_into_batches
from aneroid.sources.inputs import load
from aneroid.sources.scratch import create_scratch_folder
from aneroid.sources.spool import write_lines
from aneroid.sources.warehouse import Warehouse


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all raw device reads into a table of typed readings and return its contents."""
    warehouse = Warehouse.in_scratch(spark)
    ingest.ingest_attempts(warehouse, load(spark, data_dir, "attempts"))
    return warehouse.readings.read().select(
        "id", *CYCLE_KEY, *MEASUREMENT_TYPES, "created_at"
    )


INGEST_READINGS_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at, {CYCLE_KEY_SQL}) AS id, * FROM ({INGEST_SQL})
"""


def attempts_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from raw device reads to a stored daily summary per station."""
    warehouse = Warehouse.in_scratch(spark)
    summaries.attempts_to_daily(warehouse, load(spark, data_dir, "attempts"))
    return warehouse.daily_summary.read()


ATTEMPTS_TO_DAILY_SQL = f"""
SELECT station_id, date_trunc('day', created_at)::TIMESTAMP AS day,
    count(*) AS row_count, {metric_statistics_sql()}
FROM ({INGEST_SQL}) GROUP BY 1, 2
"""


def rebuild_late_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest on-time reads, reprocess dates with late data, and diff the table before and after."""
    warehouse = Warehouse.in_scratch(spark)
    attempts = load(spark, data_dir, "attempts")
    ingest.ingest_attempts(warehouse, attempts.filter(~is_late()))
    before_repair = warehouse.readings.read()
    repair.reprocess_late_dates(warehouse, attempts, attempts.filter(is_late()))
    return compare_readings(before_repair, warehouse.readings.read()).selectExpr(
        *CYCLE_KEY, "change AS repair", "new.*", "old.created_at AS old_created_at"
    )


REBUILD_LATE_DATES_SQL = f"""
SELECT {CYCLE_KEY_SQL},
    CASE WHEN old_created_at IS NULL THEN 'added' WHEN created_at IS NULL THEN 'removed'
        WHEN old_created_at != created_at OR old_values IS DISTINCT FROM [{MEASUREMENT_COLUMNS_SQL}] THEN 'changed'
        ELSE 'same' END AS repair,
    {MEASUREMENT_COLUMNS_SQL}, created_at, old_created_at
FROM ({INGEST_SQL}) FULL JOIN (
    SELECT {CYCLE_KEY_SQL}, [{MEASUREMENT_COLUMNS_SQL}] AS old_values, created_at AS old_created_at
    FROM ({ingested_sql(decoded_sql(ON_TIME_ATTEMPTS_SQL))})
) USING ({CYCLE_KEY_SQL})
"""


def readings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical readings and return the canonical metrics for a time range, sorted by time."""
    warehouse = Warehouse.in_scratch(spark)
    ingest.import_history(warehouse, load(spark, data_dir, "readings"))
    in_range = canonical_metrics(warehouse.readings_between(RANGE_START, RANGE_END))
    return sort_by_time(in_range, "created_at", "id")


READINGS_SCAN_SQL = f"{CANONICAL_METRICS_SQL} WHERE {IN_RANGE} ORDER BY created_at, id"


def suspect_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical readings and return those of the station with the most range check failures."""
    warehouse = Warehouse.in_scratch(spark)
    ingest.import_history(warehouse, load(spark, data_dir, "readings"))
    checks_by_station = range_checks(warehouse.readings.read()).groupBy("station_id")
    failure_counts = checks_by_station.agg(F.count_if(~F.col("sane")).alias("failures"))
    top_failing = failure_counts.orderBy(F.desc("failures"), "station_id").take(1)
    station_readings = warehouse.readings.lookup(
        "station_id", [station.station_id for station in top_failing]
    )
    sorted_readings = sort_by_time(station_readings, "created_at", "id")
    return sorted_readings.select("id", "station_id", "created_at", *MEASUREMENT_TYPES)


SUSPECT_STATION_HISTORY_SQL = f"""
SELECT id, station_id, created_at, {MEASUREMENT_COLUMNS_SQL} FROM {READINGS_SQL}
WHERE station_id = (
    SELECT station_id FROM readings JOIN ({RANGE_CHECKS_SQL}) USING (id)
    GROUP BY station_id ORDER BY count(*) FILTER (NOT sane) DESC, station_id LIMIT 1
)
"""


def compact_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append historical readings in several batches, then compact and deduplicate the table."""
    warehouse = Warehouse.in_scratch(spark)
    for readings in split_into_batches(load(spark, data_dir, "readings"), "id"):
        warehouse.readings.append(readings)
    compaction.compact_readings(warehouse)
    return warehouse.readings.read().select(
        "id", "station_id", "created_at", *MEASUREMENT_TYPES
    )


COMPACT_READINGS_SQL = f"""
SELECT min(id) AS id, station_id, created_at, {MEASUREMENT_COLUMNS_SQL} FROM {READINGS_SQL} GROUP BY ALL
"""


def rollup_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge batches of readings into a stored hourly summary per station."""
    warehouse = Warehouse.in_scratch(spark)
    for batch_index, readings in enumerate(
        split_into_batches(load(spark, data_dir, "readings"), "id")
    ):
        summaries.merge_hourly(warehouse, readings, f"load-{batch_index}")
    return summaries.hourly_summary(warehouse)


STATION_HOURS_SQL = f"""
SELECT station_id, date_trunc('hour', created_at) AS hour, count(*) AS row_count, {metric_statistics_sql()}
FROM {READINGS_SQL} GROUP BY 1, 2
"""

ROLLUP_INCREMENTAL_MERGE_SQL = STATION_HOURS_SQL


def attempts_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spooled lines to text files and load them, separating out malformed lines."""
    folder = f"{create_scratch_folder(spark, 'spool')}/files"
    write_lines(load(spark, data_dir, "spool_lines"), folder)
    return spool.scan_spool(Warehouse.in_scratch(spark), folder)


def _typed_member_sql(name: str, kind: str, pattern: str) -> str:
    value = json_member_sql("record", name)
    cast_expr = f"TRY_CAST({value} ->> '$' AS {kind})"
    if kind == "TIMESTAMPTZ":
        cast_expr += " AT TIME ZONE 'UTC'"
    return f"{name} := CASE WHEN regexp_full_match({value}::VARCHAR, '{pattern}') THEN {cast_expr} END"


_INSTANT = r'"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"'
_TYPED_MEMBERS = ", ".join(
    _typed_member_sql(*field_spec)
    for field_spec in [
        ("station_id", "BIGINT", r"-?\d+"),
        ("cycle_id", "BIGINT", r"-?\d+"),
        ("sensor_ord", "INT", r"-?\d+"),
        ("attempt_no", "INT", r"-?\d+"),
        ("observed_at", "TIMESTAMPTZ", _INSTANT),
        ("payload", "VARCHAR", '".*"'),
    ]
)
_SPOOLED = f"""(
    SELECT line_id, line_text, line,
        line.station_id IS NOT NULL AND line.cycle_id IS NOT NULL AND line.sensor_ord IS NOT NULL
            AND line.attempt_no IS NOT NULL AND line.observed_at IS NOT NULL
            AND (line.payload IS NULL) = (({json_member_sql("record", "payload")} ->> '$') IS NULL)
            AS is_valid
    FROM (
        SELECT *, {strict_json_sql("line_text")} AS record, struct_pack({_TYPED_MEMBERS}) AS line
        FROM spool_lines
    )
    WHERE trim(line_text, ' ') != ''
)"""

ATTEMPTS_SCAN_SQL = f"""
SELECT is_valid, unnest(if(is_valid, line, NULL)), if(is_valid, NULL, line_text) AS bad_line
FROM {_SPOOLED}
"""


def spool_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the attempts, then upsert the reads recovered from the stations' disks."""
    warehouse = Warehouse.in_scratch(spark)
    spool.store_attempts(warehouse, load(spark, data_dir, "attempts"))
    spool.merge_spool(warehouse, load(spark, data_dir, "spool_lines"))
    return warehouse.attempts.read().drop("received_at")


SPOOL_MERGE_SQL = f"""
WITH spooled AS (
    FROM (SELECT line_id, unnest(line) FROM {_SPOOLED} WHERE is_valid)
    QUALIFY line_id = max(line_id) OVER (PARTITION BY {ATTEMPT_KEY_SQL})
)
SELECT {ATTEMPT_KEY_SQL}, coalesce(known.observed_at, spooled.observed_at) AS observed_at,
    coalesce(spooled.payload, known.payload) AS payload,
    CASE WHEN known.observed_at IS NULL THEN 'inserted'
        WHEN spooled.payload IS NULL OR spooled.payload = known.payload THEN 'kept'
        ELSE 'updated' END AS merge_action
FROM {ATTEMPTS_SQL} known FULL JOIN spooled USING ({ATTEMPT_KEY_SQL})
"""
