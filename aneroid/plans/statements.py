"""SQL fragments shared by several queries. Timestamps are timezone-naive UTC."""

READINGS_SQL = (
    "(SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM readings)"
)

ATTEMPTS_SQL = """(
    SELECT DISTINCT * REPLACE (
        observed_at AT TIME ZONE 'UTC' AS observed_at, received_at AT TIME ZONE 'UTC' AS received_at
    ) FROM attempts
)"""

ON_TIME_ATTEMPTS_SQL = (
    f"(FROM {ATTEMPTS_SQL} WHERE received_at <= observed_at + INTERVAL 20 MINUTES)"
)

UPLOADS_SQL = "(SELECT DISTINCT * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at) FROM uploads)"

RESPONSES_SQL = (
    "(SELECT * REPLACE (replied_at AT TIME ZONE 'UTC' AS replied_at) FROM responses)"
)

BAROMETER_FEED_SQL = "(SELECT * REPLACE (sampled_at AT TIME ZONE 'UTC' AS sampled_at) FROM barometer_feed)"

CYCLE_KEY_SQL = "station_id, cycle_id"
ATTEMPT_KEY_SQL = "station_id, cycle_id, sensor_ord, attempt_no"
MEASUREMENT_COLUMNS_SQL = (
    "ds1820_temp, am2302_temp, am2302_humidity, bmp180_temp, bmp180_pressure"
)

STORAGE_TYPES = {
    "ds1820_temp": "DECIMAL(6, 3)",
    "am2302_temp": "DECIMAL(4, 1)",
    "am2302_humidity": "DECIMAL(3, 1)",
    "bmp180_temp": "DECIMAL(4, 1)",
    "bmp180_pressure": "DECIMAL(6, 2)",
}

PLAUSIBLE_READINGS_SQL = (
    f"(FROM {READINGS_SQL} WHERE ds1820_temp > -20 AND ds1820_temp < 60)"
)

METRIC_VALUES_SQL = f"""(
    SELECT *, date_trunc('day', created_at)::TIMESTAMP AS day
    FROM (
        SELECT station_id, created_at, ds1820_temp::DECIMAL(7, 3) AS "temp",
            am2302_humidity::DECIMAL(7, 3) AS humidity, bmp180_pressure::DECIMAL(7, 3) AS pressure
        FROM {READINGS_SQL}
    ) UNPIVOT (value FOR metric IN ("temp", humidity, pressure))
)"""

LOCAL_READINGS_SQL = """(
    SELECT readings.*, coalesce(zones.name, 'UTC') AS zone_used,
        created_at AT TIME ZONE zone_used AS wall_clock
    FROM readings
    LEFT JOIN stations USING (station_id)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = stations.time_zone
)"""


def mean_and_stddev_sql(
    value: str, scale_factor: int, mean_alias: str, stddev_alias: str, over: str = ""
) -> str:
    """Build SQL for a decimal's mean and population stddev, deferring rounding to the final division."""
    scaled = f"(({value})::DECIMAL(18, 3) * {scale_factor})::HUGEINT"
    count = f"count({scaled}) {over}"
    total = f"sum({scaled}) {over}"
    variance_numerator = (
        f"{count} * sum({scaled} * {scaled}) {over} - {total} * {total}"
    )
    divisor = f"(nullif({count}, 0) * {scale_factor})::DOUBLE"
    return f"({total})::DOUBLE / {divisor} AS {mean_alias}, sqrt({variance_numerator}) / {divisor} AS {stddev_alias}"


def metric_statistics_sql(stddev_suffix: str = "dev", over: str = "") -> str:
    """Build SQL for the mean and stddev of the three canonical metrics, per group or ``over`` a window."""
    metrics = [
        ("temp", "ds1820_temp", 1000),
        ("humidity", "am2302_humidity", 10),
        ("pressure", "bmp180_pressure", 100),
    ]
    return ", ".join(
        mean_and_stddev_sql(
            column, scale_factor, f"{metric}_avg", f"{metric}_{stddev_suffix}", over
        )
        for metric, column, scale_factor in metrics
    )


def strict_json_sql(text: str) -> str:
    """Build SQL to parse text as a single non-null JSON value, rejecting DuckDB's non-standard syntax."""
    masked_text = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""CASE
        WHEN json_valid({text})
            AND NOT regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]|^\s*null')
        THEN {text}::JSON
    END"""


def json_member_sql(json: str, name: str) -> str:
    """Build SQL to extract a top-level JSON member, taking the last if the key is duplicated."""
    index = f"-list_position(list_reverse(json_keys({json})), '{name}')"
    return f"json_extract({json}, '$.*')[{index}]"
