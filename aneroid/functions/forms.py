"""Parsing of URL-encoded form bodies and their decimal values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INVALID_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def extract_form_value(body: Column, name: str) -> Column:
    """Return the last value of field ``name``, URL-decoded, or null if it is missing or empty.

    ``name`` must consist of ASCII letters, digits and underscores, any of which may be
    percent-encoded in the body. Invalid escape sequences are left unchanged.
    """
    name_pattern = "".join(f"(?:{char}|(?i:%{ord(char):02x}))" for char in name)
    encoded_value = F.regexp_extract(
        body, rf"(?s)\A(?:.*&)?{name_pattern}(?:=([^&]*)|&|\z)", 1
    )
    return F.url_decode(
        F.regexp_replace(F.nullif(encoded_value, F.lit("")), _INVALID_ESCAPE, "%25")
    )


def is_decimal_number(text: Column) -> Column:
    """Check whether ``text`` is a number in decimal or scientific notation, without whitespace."""
    return text.rlike(_DECIMAL_NUMBER)


def round_numeric_string(text: Column, decimal_type: DecimalType) -> Column:
    """Cast a numeric string to a decimal, rounding exactly, half away from zero.

    Returns null on overflow. The magnitude is checked first because a decimal cast cannot
    handle extreme exponents.
    """
    magnitude = F.abs(text.try_cast("double"))
    return F.when(
        magnitude < 10.0 ** -(decimal_type.scale + 1), F.lit(0).cast(decimal_type)
    ).when(magnitude < 10.0**decimal_type.precision, text.try_cast(decimal_type))
