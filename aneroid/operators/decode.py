"""Decoding of raw sensor payloads into numeric measurements."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions import payloads
from aneroid.functions.checksum import crc8
from aneroid.functions.evaluation import built_once, evaluate_once, with_once
from aneroid.functions.limits import DEFAULT_LIMITS, Limits
from aneroid.operators.checks import check_pressure, sanity_flag
from aneroid.schemas import ATTEMPT_KEY, QUANTITIES
from aneroid.sensors import AM2302, BMP180, DS1820, STANDARD_SENSORS, Sensor

PASCALS_PER_HECTOPASCAL = 100

# Eight data bytes and their checksum, in hexadecimal, at the start of a frame.
_SCRATCHPAD_PATTERN = r"\A((?:\p{XDigit}{2} ){8}\p{XDigit}{2})"


def filter_by_sensors(
    attempts: DataFrame, sensors: Sequence[Sensor] = STANDARD_SENSORS
) -> DataFrame:
    """Filter attempts to those from the given sensors."""
    return attempts.filter(F.col("sensor_ord").between(1, len(sensors)))


@built_once
def _decode_with_rules(*rules: Callable[[Column], Column]) -> Column:
    decoded = [
        F.when(F.col("sensor_ord") == ordinal, rule(F.col("payload")))
        for ordinal, rule in enumerate(rules, start=1)
    ]
    return F.coalesce(*decoded)


def decode(
    attempts: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Replace ``payload`` with ``parsed``, the three measurement columns and ``sane``.

    Each payload is parsed with its sensor's decoder; payloads from unlisted sensors never parse.
    Requires no shuffle and supports streaming, so downstream stages shuffle numbers, not text.
    """
    quantity_cols = {quantity: F.col(f"_read.{quantity}") for quantity in QUANTITIES}
    decoded = with_once(
        attempts, "_read", _decode_with_rules(*[sensor.decode for sensor in sensors])
    )
    decoded = decoded.withColumns(
        {"parsed": F.expr("_read IS NOT NULL"), **quantity_cols}
    )
    return sanity_flag(decoded.drop("payload", "_read"), limits)


def decode_attempts(
    attempts: DataFrame, sensors: Sequence[Sensor] = STANDARD_SENSORS
) -> DataFrame:
    """Decode and deduplicate attempts, adding the sensor name."""
    decoded_cols = ["parsed", *QUANTITIES, "sane"]
    sensor_names = F.lit([sensor.name for sensor in sensors])
    sensor_name = F.when(
        F.col("sensor_ord") > 0, F.try_element_at(sensor_names, "sensor_ord")
    )
    deduplicated = (
        decode(attempts, sensors).select(*ATTEMPT_KEY, *decoded_cols).distinct()
    )
    return deduplicated.select(
        *ATTEMPT_KEY, sensor_name.alias("sensor_name"), *decoded_cols
    )


def _decode_sensor_attempts(
    attempts: DataFrame, sensor: Sensor, **extra_exprs: Column
) -> DataFrame:
    """Filter attempts to one standard sensor and decode its payloads into ``standard``."""
    reads = attempts.filter(F.col("sensor_ord") == STANDARD_SENSORS.index(sensor) + 1)
    for name, expr in {
        "standard": sensor.decode(F.col("payload")),
        **extra_exprs,
    }.items():
        reads = with_once(reads, name, expr)
    return reads.withColumn("parsed", F.col("standard").isNotNull())


def decode_ds1820(attempts: DataFrame) -> DataFrame:
    """Return distinct thermometer reads, parsed with both the standard and signed decoders."""
    reads = _decode_sensor_attempts(
        attempts, DS1820, signed=payloads.ds1820_signed(F.col("payload"))
    )
    return reads.selectExpr(
        *ATTEMPT_KEY,
        "parsed",
        "standard.temperature",
        "signed.temperature AS signed_temperature",
    ).distinct()


def decode_am2302(attempts: DataFrame) -> DataFrame:
    """Return distinct hygrometer reads, parsed with both the standard and signed decoders."""
    reads = _decode_sensor_attempts(
        attempts, AM2302, signed=payloads.am2302_signed(F.col("payload"))
    )
    return reads.selectExpr(
        *ATTEMPT_KEY,
        "parsed",
        "standard.humidity",
        "standard.temperature",
        "signed.humidity AS signed_humidity",
        "signed.temperature AS signed_temperature",
    ).distinct()


def decode_bmp180(attempts: DataFrame) -> DataFrame:
    """Decode and deduplicate barometer reads."""
    reads = _decode_sensor_attempts(attempts, BMP180)
    return reads.select(
        *ATTEMPT_KEY, "parsed", "standard.temperature", "standard.pressure"
    ).distinct()


def ds1820_checksum_audit(attempts: DataFrame) -> DataFrame:
    """Return parsed thermometer frames whose bytes fail their checksum or are all zero.

    The decoder trusts the CRC status reported in the frame. A data line stuck at zero produces
    an all-zero frame, which still passes the checksum.
    """
    scratchpad = F.regexp_extract("payload", _SCRATCHPAD_PATTERN, 1)
    octets = F.transform(
        F.split(scratchpad, " "), lambda hex_byte: F.conv(hex_byte, 16, 10).cast("int")
    )
    failure_reason = F.when(
        F.col("stated_crc") != F.col("computed_crc"), "mismatch"
    ).when(F.array_max("octets") == 0, "all_zero")
    return (
        _decode_sensor_attempts(
            attempts.filter(F.col("payload").rlike(_SCRATCHPAD_PATTERN)), DS1820
        )
        .filter("parsed")
        .withColumn("octets", evaluate_once(octets))
        .withColumn("stated_crc", F.element_at("octets", 9))
        .withColumn("computed_crc", crc8(F.slice("octets", 1, 8)))
        .withColumn("finding", failure_reason)
        .filter("finding IS NOT NULL")
        .select(
            *ATTEMPT_KEY,
            "finding",
            "stated_crc",
            "computed_crc",
            "standard.temperature",
        )
        .distinct()
    )


def normalize_pressure(
    samples: DataFrame, pressure_col: str = "pressure_pa"
) -> DataFrame:
    """Replace a pressure column in pascals with ``pressure_hpa`` and ``pressure_ok``."""
    converted = samples.withColumn(
        "pressure_hpa", F.col(pressure_col) / PASCALS_PER_HECTOPASCAL
    )
    return check_pressure(converted.drop(pressure_col), "pressure_hpa")
