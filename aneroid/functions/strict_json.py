"""Standards-compliant JSON parsing on top of Spark's more permissive parser."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d{0,18}+)(?:\.\d{1,18}+)?+"

# Inputs of up to this many bytes are well within all parser limits.
_SHORT = 2**15


def is_flat_object(text: Column, string_fields: Sequence[str]) -> Column:
    """Check whether ``text`` is one flat JSON object whose ``string_fields`` are strings or null.

    This regex check avoids the parser and recognises only short objects of strings, plain numbers
    and nulls, in any order. A false result does not mean that the input is invalid.
    """
    type_mismatch = rf'"(?:{"|".join(map(re.escape, string_fields))})": *+[-\d]'
    member = rf' *+(?!{type_mismatch})"\w++": *+(?>{_STRING}|{_NUMBER}|null) *+'
    return (F.octet_length(text) <= _SHORT) & text.rlike(
        rf"\A\{{{member}(?:,{member})*+\}}\r?\z"
    )


def holds_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one non-null JSON value. Never returns null.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the
    input is wrapped in an array with its own hash as a sentinel, which the input cannot forge.
    The sentinel is the second element only if exactly one value precedes it.
    """
    sentinel = F.xxhash64(text).cast("string")
    array_json = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    is_single_value = (
        F.array_position(F.from_json(array_json, "array<string>", _STRICT), sentinel)
        == 2
    )
    return F.coalesce(is_single_value & ~text.rlike(r"\A\s*null"), F.lit(False))


def members(text: Column, schema: str) -> Column:
    """Parse the top-level fields declared in ``schema``. Fields of the wrong type become null.

    Keys are case-sensitive, and duplicate keys resolve to the last value. Any JSON value can be
    read as a ``string``.
    """
    return F.from_json(text, schema, _STRICT)


def number(member: Column) -> Column:
    """Cast a variant to double if it is a JSON number; otherwise return null."""
    is_number = F.substring(F.schema_of_variant(member), 1, 7).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_number, member.try_cast("double"))


def string(member: Column) -> Column:
    """Cast a variant to string if it is a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(member) == "STRING", member.try_cast("string"))
