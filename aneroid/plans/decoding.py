"""Queries that decode raw sensor payloads and validate individual values."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.operators import checks, decode
from aneroid.plans.statements import (
    ATTEMPT_KEY_SQL,
    ATTEMPTS_SQL,
    BAROMETER_FEED_SQL,
    json_member_sql,
    strict_json_sql,
)
from aneroid.schemas import ATTEMPT_KEY
from aneroid.sources.inputs import load


def _ds1820_sql(sign_pattern: str = "") -> str:
    digits_sql = (
        rf"regexp_extract(payload, '(?s)crc=...YES.*t=({sign_pattern}[0-9]+)\n?$', 1)"
    )
    return f"TRY_CAST({digits_sql} AS DOUBLE) / 1000"


def _am2302_sql(signed: bool, end: int) -> str:
    """Build SQL to extract the first (1) or last (-1) number from the first line with at least two."""
    if signed:
        numbers_sql = r"regexp_extract_all(line, '-?[0-9]+\.[0-9][0-9]')"
    else:
        numbers_sql = r"""[
            regexp_extract(line, '(\d\d\.\d\d).+\d\d\.\d\d', 1),
            regexp_extract(line, '\d\d\.\d\d.+(\d\d\.\d\d)', 1)
        ]"""
    numbers_by_line_sql = (
        f"list_transform(string_split(payload, chr(10)), lambda line: {numbers_sql})"
    )
    return f"list_filter({numbers_by_line_sql}, lambda found: found[2] != '')[1][{end}]::DOUBLE"


def _number_sql(name: str) -> str:
    value_sql = json_member_sql("report", name)
    return f"if(json_type({value_sql}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), {value_sql}::DOUBLE, NULL)"


def decoded_sql(
    attempts: str = ATTEMPTS_SQL, signed: bool = False, sensors: int = 3
) -> str:
    """Build SQL that decodes the deduplicated attempts; a fourth sensor is the add-on thermometer."""
    extra_temp_sql = r"TRY_CAST(regexp_extract(payload, '^T=(-?[0-9]+(\.[0-9]+)?)\n?$', 1) AS DOUBLE)"
    return f"""(
        SELECT *,
            CASE WHEN sensor_ord = 1 THEN {_ds1820_sql("-?" if signed else "")}
                WHEN sensor_ord = 2 THEN {_am2302_sql(signed, -1)}
                WHEN sensor_ord = 3 THEN {_number_sql("temp")}
                WHEN sensor_ord = {sensors} THEN {extra_temp_sql}
            END AS temperature,
            CASE WHEN sensor_ord = 2 THEN {_am2302_sql(signed, 1)} END AS humidity,
            {_number_sql("pressure")} AS pressure,
            temperature IS NOT NULL OR report IS NOT NULL AS parsed,
            parsed AND coalesce(temperature > -20 AND temperature < 60, true)
                AND coalesce(pressure = 0 OR pressure > 800 AND pressure < 1200, true) AS sane
        FROM (
            SELECT *, CASE WHEN sensor_ord = 3 THEN {strict_json_sql("payload")} END AS report
            FROM {attempts}
        )
    )"""


DECODED = decoded_sql()


def decode_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode mixed raw sensor payloads into a common schema, and sanity-check each attempt."""
    return decode.decode_attempts(load(spark, data_dir, "attempts"))


DECODE_ATTEMPTS_SQL = f"""
SELECT {ATTEMPT_KEY_SQL},
    CASE sensor_ord WHEN 1 THEN 'DS1820' WHEN 2 THEN 'AM2302' WHEN 3 THEN 'BMP180' END
        AS sensor_name,
    parsed, temperature, humidity, pressure, sane
FROM {DECODED}
"""


def decode_ds1820(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode thermometer frames with the standard parser and the signed one for sub-zero values."""
    return decode.decode_ds1820(load(spark, data_dir, "attempts"))


DECODE_DS1820_SQL = f"""
SELECT {ATTEMPT_KEY_SQL}, parsed, temperature, {_ds1820_sql("-?")} AS signed_temperature
FROM {DECODED} WHERE sensor_ord = 1
"""


def decode_am2302(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode hygrometer payloads with the lossy standard parser and the signed, non-truncating one."""
    return decode.decode_am2302(load(spark, data_dir, "attempts"))


DECODE_AM2302_SQL = f"""
SELECT {ATTEMPT_KEY_SQL}, parsed, humidity, temperature,
    {_am2302_sql(True, 1)} AS signed_humidity, {_am2302_sql(True, -1)} AS signed_temperature
FROM {DECODED} WHERE sensor_ord = 2
"""


def decode_bmp180(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode barometer reports, distinguishing failed attempts from successful ones without values."""
    return decode.decode_bmp180(load(spark, data_dir, "attempts"))


DECODE_BMP180_SQL = f"""
SELECT {ATTEMPT_KEY_SQL}, parsed, temperature, pressure FROM {DECODED} WHERE sensor_ord = 3
"""


def ds1820_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thermometer frames that were accepted despite a CRC mismatch or all-zero bytes."""
    return decode.ds1820_checksum_audit(load(spark, data_dir, "attempts"))


DS1820_CHECKSUM_AUDIT_SQL = f"""
WITH frames AS (
    SELECT *,
        list_transform(range(9), lambda i: ('0x' || substr(payload, 3 * i + 1, 2))::INT) AS bytes
    FROM {DECODED}
    WHERE sensor_ord = 1 AND parsed
        AND regexp_matches(payload, '^([0-9a-fA-F]{{2}} ){{8}}[0-9a-fA-F]{{2}}')
), checked AS (
    SELECT *, bytes[9] AS stated_crc, list_reduce(
        list_transform(range(64), lambda i: (bytes[i // 8 + 1] >> (i % 8)) & 1),
        lambda crc, digit: xor(crc >> 1, 140 * xor(crc & 1, digit)),
        0
    )::INT AS computed_crc
    FROM frames
)
SELECT {ATTEMPT_KEY_SQL},
    CASE WHEN stated_crc != computed_crc THEN 'mismatch' ELSE 'all_zero' END AS finding,
    stated_crc, computed_crc, temperature
FROM checked WHERE stated_crc != computed_crc OR list_sum(bytes) = 0
"""


def normalize_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw barometer samples to hectopascals and flag out-of-range values."""
    return decode.normalize_pressure(load(spark, data_dir, "barometer_feed"))


NORMALIZE_PRESSURE_SQL = f"""
SELECT station_id, sampled_at, temp_c, pressure_pa / 100 AS pressure_hpa,
    pressure_pa > 80000 AND pressure_pa < 120000 AS pressure_ok
FROM {BAROMETER_FEED_SQL}
"""


def _load_measurements(spark: SparkSession, data_dir: str, quantity: str) -> DataFrame:
    return decode_attempts(spark, data_dir).select(*ATTEMPT_KEY, quantity).dropna()


def check_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every decoded temperature against its physical limits."""
    return checks.check_temperature(_load_measurements(spark, data_dir, "temperature"))


CHECK_TEMPERATURE_SQL = f"""
SELECT {ATTEMPT_KEY_SQL}, temperature, temperature > -20 AND temperature < 60 AS temperature_ok
FROM {DECODED} WHERE temperature IS NOT NULL
"""


def check_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every decoded humidity. The default range is unbounded, so all values pass."""
    return checks.check_humidity(_load_measurements(spark, data_dir, "humidity"))


CHECK_HUMIDITY_SQL = f"""
SELECT {ATTEMPT_KEY_SQL}, humidity, true AS humidity_ok FROM {DECODED} WHERE humidity IS NOT NULL
"""


def check_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every decoded pressure against its physical limits."""
    return checks.check_pressure(_load_measurements(spark, data_dir, "pressure"))


CHECK_PRESSURE_SQL = f"""
SELECT {ATTEMPT_KEY_SQL}, pressure, pressure > 800 AND pressure < 1200 AS pressure_ok
FROM {DECODED} WHERE pressure IS NOT NULL
"""


def sanity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's sanity flag, which determines whether its sensor is retried."""
    return decode_attempts(spark, data_dir).select(*ATTEMPT_KEY, "parsed", "sane")


SANITY_FLAG_SQL = f"SELECT {ATTEMPT_KEY_SQL}, parsed, sane FROM {DECODED}"


def range_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored history against the physical limits, per value and per row."""
    checked = checks.range_checks(load(spark, data_dir, "readings"))
    return checked.select("id", checked.colRegex("`.*_ok`"), "sane")


RANGE_CHECKS_SQL = """
SELECT id,
    ds1820_temp > -20 AND ds1820_temp < 60 AS ds1820_ok,
    am2302_temp > -20 AND am2302_temp < 60 AS am2302_ok,
    bmp180_temp > -20 AND bmp180_temp < 60 AS bmp180_ok,
    CASE WHEN am2302_humidity IS NOT NULL THEN true END AS humidity_ok,
    bmp180_pressure > 800 AND bmp180_pressure < 1200 AS pressure_ok,
    (ds1820_ok AND am2302_ok AND bmp180_ok AND (pressure_ok OR bmp180_pressure = 0))
        IS NOT false AS sane
FROM readings
"""


def consensus_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust consensus temperature per reading, and identify the outlier thermometer."""
    consensus = checks.consensus_temperature(load(spark, data_dir, "readings"))
    return consensus.select("id", "usable_count", "consensus_temp", "outlier_sensor")


CONSENSUS_TEMPERATURE_SQL = """
WITH each_sensor AS (
    SELECT id, unnest([1, 2, 3]) AS place, unnest(['DS1820', 'AM2302', 'BMP180']) AS sensor,
        unnest([ds1820_temp, am2302_temp, bmp180_temp]) AS value
    FROM readings
), usable AS (
    SELECT *, quantile_disc(value, 0.5) OVER (PARTITION BY id) AS middle
    FROM each_sensor WHERE value > -20 AND value < 60
)
SELECT id, count(value)::INT AS usable_count, max(middle)::DECIMAL(6, 3) AS consensus_temp,
    arg_min(sensor, place) FILTER (abs(value - middle) > 5) AS outlier_sensor
FROM readings LEFT JOIN usable USING (id) GROUP BY id
"""
