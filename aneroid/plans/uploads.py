"""Query plans for uploads and their responses."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.jobs.ingest import import_history
from aneroid.jobs.uploads import append_uploads, refresh_resend_list
from aneroid.operators import uploads
from aneroid.plans.statements import (
    CYCLE_KEY_SQL,
    MEASUREMENT_COLUMNS_SQL,
    READINGS_SQL,
    RESPONSES_SQL,
    STORAGE_TYPES,
    UPLOADS_SQL,
    json_member_sql,
    strict_json_sql,
)
from aneroid.schemas import CYCLE_KEY, MEASUREMENT_TYPES
from aneroid.sources.inputs import load
from aneroid.sources.warehouse import Warehouse


def conform_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse form-encoded uploads and round values to their storage types, flagging invalid ones."""
    conformed = uploads.conform_readings(load(spark, data_dir, "uploads"))
    return conformed.select(
        "upload_id", *CYCLE_KEY, "status", *MEASUREMENT_TYPES
    ).distinct()


_ROUNDED_BY_NAME = " ".join(
    f"WHEN '{name}' THEN TRY_CAST(value AS {sql_type})"
    for name, sql_type in STORAGE_TYPES.items()
)
_COLUMN_PER_NAME = ", ".join(
    f"if(status = 'ok', max(rounded) FILTER (name = '{name}'), NULL)::{sql_type} AS {name}"
    for name, sql_type in STORAGE_TYPES.items()
)

CONFORM_READINGS_SQL = rf"""
WITH pairs AS (
    SELECT upload_id, unnest(pieces) AS pair, generate_subscripts(pieces, 1) AS place
    FROM (SELECT *, string_split(replace(body, '+', ' '), '&') AS pieces FROM {UPLOADS_SQL})
), fields AS (
    SELECT upload_id, try(url_decode(split_part(pair, '=', 1))) AS name,
        arg_max(coalesce(try(url_decode(regexp_extract(pair, '(?s)=(.*)', 1))), '?'), place)
            AS value
    FROM pairs GROUP BY ALL
), given AS (
    SELECT *, CASE name {_ROUNDED_BY_NAME} END AS rounded,
        regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS is_number
    FROM fields WHERE value != '' AND name IN {tuple(STORAGE_TYPES)}
)
SELECT upload_id, {CYCLE_KEY_SQL},
    CASE WHEN NOT bool_and(is_number) THEN 'not_numeric'
        WHEN count(rounded) < count(value) THEN 'overflow' ELSE 'ok' END AS status,
    {_COLUMN_PER_NAME}
FROM {UPLOADS_SQL} LEFT JOIN given USING (upload_id) GROUP BY upload_id, {CYCLE_KEY_SQL}
"""


def readings_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploads to a table of historical readings and return the appended rows."""
    warehouse = Warehouse.in_scratch(spark)
    import_history(warehouse, load(spark, data_dir, "readings"))
    append_uploads(warehouse, load(spark, data_dir, "uploads"))
    appended = warehouse.readings.read().filter("upload_id IS NOT NULL")
    return appended.select(
        "upload_id", "id", *CYCLE_KEY, *MEASUREMENT_TYPES, "received_at", "created_at"
    )


# Omits the generated ids and the load timestamp, which are not determined by the input.
APPENDED_UPLOADS_SQL = f"""
SELECT upload_id, {CYCLE_KEY_SQL}, {MEASUREMENT_COLUMNS_SQL}, received_at
FROM (
    FROM ({CONFORM_READINGS_SQL}) NATURAL JOIN {UPLOADS_SQL}
    WHERE status = 'ok' QUALIFY upload_id = min(upload_id) OVER (PARTITION BY {CYCLE_KEY_SQL})
) ANTI JOIN (SELECT station_id, created_at AS received_at FROM {READINGS_SQL})
    USING (station_id, received_at)
"""


def upload_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a transport error, a decode error, an API error or a success."""
    return uploads.upload_outcomes(load(spark, data_dir, "responses"))


REPLIES = f"""(
    SELECT * EXCLUDE (reply), nullif({json_member_sql("reply", "error")}::VARCHAR, 'null') AS error_json,
        CASE WHEN body IS NULL THEN 'transport_error' WHEN reply IS NULL THEN 'decode_error'
            WHEN error_json IS NOT NULL THEN 'api_error' ELSE 'ok' END AS outcome
    FROM (SELECT *, {strict_json_sql("body")} AS reply FROM {RESPONSES_SQL})
)"""

UPLOAD_OUTCOMES_SQL = (
    f"SELECT {CYCLE_KEY_SQL}, replied_at, outcome, error_json FROM {REPLIES}"
)


def resend_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unacknowledged cycles and flag those that are already stored."""
    tables = [
        load(spark, data_dir, name) for name in ("uploads", "responses", "readings")
    ]
    return refresh_resend_list(Warehouse.in_scratch(spark), *tables)


RESEND_BACKLOG_SQL = f"""
WITH replies AS (
    SELECT {CYCLE_KEY_SQL}, count(*) AS replies, bool_or(outcome = 'ok') AS acknowledged,
        first(outcome ORDER BY replied_at DESC, outcome) AS latest
    FROM (SELECT DISTINCT * FROM {REPLIES}) GROUP BY ALL
), posts AS (
    SELECT u.station_id, cycle_id, min(upload_id) AS upload_id, count(r.id) AS copies
    FROM {UPLOADS_SQL} u
    LEFT JOIN {READINGS_SQL} r ON r.station_id = u.station_id AND r.created_at = u.received_at
    GROUP BY ALL
)
SELECT {CYCLE_KEY_SQL}, coalesce(replies, 0) AS reply_count, coalesce(latest, 'no_reply') AS last_outcome,
    upload_id, coalesce(copies, 0) > 0 AS already_stored
FROM posts FULL JOIN replies USING ({CYCLE_KEY_SQL}) WHERE acknowledged IS NOT true
"""


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely collector outages: periods in which most uploads across the fleet failed."""
    return uploads.collector_outages(load(spark, data_dir, "responses"))


COLLECTOR_OUTAGES_SQL = f"""
WITH slotted AS (
    SELECT DISTINCT *, time_bucket(INTERVAL 10 MINUTES, replied_at) AS slot FROM {REPLIES}
), down AS (
    FROM slotted QUALIFY avg((outcome != 'ok')::INT) OVER (PARTITION BY slot) > 0.5
)
SELECT min(slot) AS outage_start, max(slot) + INTERVAL 10 MINUTES AS outage_end,
    count(*) AS reply_count,
    count(*) FILTER (outcome = 'transport_error') AS transport_errors,
    count(*) FILTER (outcome = 'decode_error') AS decode_errors,
    count(*) FILTER (outcome = 'api_error') AS api_errors,
    count(DISTINCT station_id) FILTER (outcome != 'ok') AS station_count
FROM (SELECT *, epoch(slot) - 600 * dense_rank() OVER (ORDER BY slot) AS island FROM down)
GROUP BY island
"""
