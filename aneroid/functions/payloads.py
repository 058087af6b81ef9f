"""Parsers for the raw text payloads of each sensor type.

A parser maps a payload column to a :func:`measurement_struct`, or to null if the read failed. A
struct whose fields are all null still counts as a successful read.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aneroid.functions import strict_json
from aneroid.functions.evaluation import bind

# Thermometer frame: reports a passed CRC check and ends with the temperature in millidegrees.
_DS1820_FRAME = r"(?s)\A(?>.*?crc=.{3}YES).*t=\d+\n?\z"
_DS1820_SIGNED_FRAME = r"(?s)\A(?>.*?crc=.{3}YES).*t=-?\d+\n?\z"

# Hygrometer line: the first number is the humidity and the last is the temperature.
_AM2302_LINE = r"(\d{2}\.\d{2})[^\n]+(\d{2}\.\d{2})"
_AM2302_SIGNED_LINE = r"(-?\d++\.\d{2})(?:[^\n]*?(-?\d++\.\d{2}))++"

# Fast path for the exact output of healthy hygrometers and barometers. Substring extraction is
# cheaper than regex extraction or JSON parsing, which are the fallback for all other payloads.
_AM2302_PLAIN_LINE = r"\AHumidity = \d\d\.\d\d % Temperature = \d\d\.\d\d \*C\n?\z"
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?"
_BMP180_REPORT = rf'\A\{{"temp": {_PLAIN_NUMBER}, "pressure": {_PLAIN_NUMBER}\}}\n?\z'


def measurement_struct(
    temperature: Column | None = None,
    humidity: Column | None = None,
    pressure: Column | None = None,
) -> Column:
    """Build the struct that all parsers return. Fields a sensor does not measure are null."""
    values = {"temperature": temperature, "humidity": humidity, "pressure": pressure}
    return F.struct(
        *[F.lit(value).cast("double").alias(name) for name, value in values.items()]
    )


def _parse_if_matched(
    payload: Column, pattern: str, build: Callable[[Column], Column]
) -> Column:
    """Apply ``build`` to the number in the first capture group; null if there is no match."""
    # A non-match returns an empty string. Casting it would throw an internal exception per row.
    return bind(
        F.regexp_extract(payload, pattern, 1),
        lambda text: F.when(text != "", build(text.try_cast("double"))),
    )


def parse_temperature(payload: Column, pattern: str, per_degree: int = 1) -> Column:
    """Parse a temperature-only payload, dividing the first capture group by ``per_degree``."""
    return _parse_if_matched(
        payload, pattern, lambda raw_value: measurement_struct(raw_value / per_degree)
    )


def _parse_ds1820_frame(payload: Column, pattern: str) -> Column:
    millidegrees = F.substring_index(payload, "=", -1).try_cast("double")
    return F.when(payload.rlike(pattern), measurement_struct(millidegrees / 1000))


def _extract_number_before(payload: Column, delimiter: str) -> Column:
    """Extract the number between the first ``delimiter`` and the preceding space."""
    return F.substring_index(
        F.substring_index(payload, delimiter, 1), " ", -1
    ).try_cast("double")


def _parse_am2302_line(payload: Column, pattern: str) -> Column:
    fast_path = measurement_struct(
        _extract_number_before(payload, " *"), _extract_number_before(payload, " %")
    )
    temperature = F.regexp_extract(payload, pattern, 2).cast("double")
    fallback = _parse_if_matched(
        payload, pattern, lambda humidity: measurement_struct(temperature, humidity)
    )
    return F.when(payload.rlike(_AM2302_PLAIN_LINE), fast_path).otherwise(fallback)


def ds1820(payload: Column) -> Column:
    """Parse a DS1820 payload in standard mode, where a negative temperature is a failed read."""
    return _parse_ds1820_frame(payload, _DS1820_FRAME)


def ds1820_signed(payload: Column) -> Column:
    """Parse a DS1820 payload, allowing negative temperatures."""
    return _parse_ds1820_frame(payload, _DS1820_SIGNED_FRAME)


def am2302(payload: Column) -> Column:
    """Parse an AM2302 payload in standard mode.

    Only ``dd.dd`` is matched, so -12.30 parses as 12.3 and 100.00 as 0.
    """
    return _parse_am2302_line(payload, _AM2302_LINE)


def am2302_signed(payload: Column) -> Column:
    """Parse an AM2302 payload, preserving each number's sign and leading digits."""
    return _parse_am2302_line(payload, _AM2302_SIGNED_LINE)


def bmp180(payload: Column) -> Column:
    """Parse a BMP180 payload. Any non-null JSON value succeeds, even if both fields are missing."""

    def parse_number(name: str) -> Column:
        # With duplicate keys, a value that a variant cannot represent leaves the earlier value in
        # place. Parsing as a string does not, so check that too.
        text, value = (
            strict_json.members(payload, f"{name} {data_type}")[name]
            for data_type in ("string", "variant")
        )
        return F.when(text.rlike(r"\A[-\d]"), bind(value, strict_json.number))

    fast_path = measurement_struct(
        _extract_number_before(payload, ","),
        pressure=_extract_number_before(payload, "}"),
    )
    fallback = measurement_struct(
        parse_number("temp"), pressure=parse_number("pressure")
    )
    is_canonical = payload.rlike(_BMP180_REPORT)
    return F.when(is_canonical, fast_path).when(
        strict_json.holds_value(payload), fallback
    )
