"""Read, parse and write the JSON Lines files in which stations spool device reads locally."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aneroid.functions import strict_json
from aneroid.functions.evaluation import bind, with_once
from aneroid.schemas import ATTEMPT_KEY

# A station does not know when the collector receives a read, so its lines omit that field.
SPOOLED_ATTEMPTS_SCHEMA = (
    "station_id bigint, cycle_id bigint, sensor_ord int, attempt_no int, "
    "observed_at timestamp, payload string"
)
_SPOOL_REQUIRED_COLUMNS = (*ATTEMPT_KEY, "observed_at")

# An ISO 8601 timestamp with a zone offset. Seconds and fractional seconds are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def _parse_timestamp(text: Column) -> Column:
    padded = F.regexp_replace(text, r"T\d\d:\d\d(?!:)", "$0:00")
    with_seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(padded)
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )


def _all_of(conditions: Sequence[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


# Types that Spark parses too leniently, as target type -> (intermediate type, strict parser).
_STRICT_PARSERS = {
    "timestamp": ("string", _parse_timestamp),
    "string": ("variant", strict_json.string),
}
_STRING_TYPE_OVERRIDES = dict.fromkeys(_STRICT_PARSERS, "string")


def parse_lines(
    lines: DataFrame,
    schema: str = SPOOLED_ATTEMPTS_SCHEMA,
    required: Sequence[str] = _SPOOL_REQUIRED_COLUMNS,
) -> DataFrame:
    """Parse ``line_text``, replacing it with ``is_valid``, the ``schema`` columns and ``bad_line``.

    A line is valid if it is a single JSON object with all ``required`` fields and no type
    mismatches. Blank lines are skipped. An invalid line keeps its text in ``bad_line`` and has
    null fields. Flat objects are parsed once; only other lines need the stricter multi-pass parse.
    Streaming DataFrames are also supported.
    """
    text = F.col("line_text")
    record = F.col("_record")
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    parsers = {
        name: _STRICT_PARSERS.get(dtype, (dtype, lambda value: value))
        for name, dtype in dtypes.items()
    }
    record_schema = ", ".join(f"{name} {dtype}" for name, (dtype, _) in parsers.items())
    typed = F.struct(
        *[parse(record[name]).alias(name) for name, (_, parse) in parsers.items()]
    )
    string_fields = [name for name, dtype in dtypes.items() if dtype == "string"]
    flat_schema = ", ".join(
        f"{name} {_STRING_TYPE_OVERRIDES.get(dtype, dtype)}"
        for name, dtype in dtypes.items()
    )
    is_flat, flat = F.col("_is_flat"), F.col("_flat")
    flat_typed = F.struct(
        *[
            (flat[name] if name in string_fields else parse(flat[name])).alias(name)
            for name, (_, parse) in parsers.items()
        ]
    )
    has_value = {name: F.isnotnull(f"_typed.{name}") for name in dtypes}
    no_type_errors = bind(
        strict_json.members(text, ", ".join(f"{name} string" for name in dtypes)),
        lambda raw: _all_of([has_value[name] | raw[name].isNull() for name in dtypes]),
    )
    is_valid = (
        _all_of([has_value[name] for name in required])
        & (_all_of([*has_value.values()]) | no_type_errors)
        & (is_flat | strict_json.holds_value(text))
    )
    return (
        lines.filter("trim(line_text) != ''")
        .transform(
            with_once, "_is_flat", strict_json.is_flat_object(text, string_fields)
        )
        .transform(
            with_once, "_flat", F.when(is_flat, strict_json.members(text, flat_schema))
        )
        .transform(
            with_once,
            "_record",
            F.when(~is_flat, strict_json.members(text, record_schema)),
        )
        .transform(with_once, "_typed", F.when(is_flat, flat_typed).otherwise(typed))
        .transform(with_once, "is_valid", is_valid)
        .withColumn("_typed", F.expr("IF(is_valid, _typed, NULL)"))
        .select("*", "_typed.*")
        .withColumn("bad_line", F.expr("IF(is_valid, NULL, line_text)"))
        .drop("line_text", "_is_flat", "_flat", "_record", "_typed")
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line in a folder as ``file_path`` and ``line_text``, splitting on LF only."""
    lines = spark.read.text(str(folder), lineSep="\n")
    return lines.selectExpr("_metadata.file_path", "value AS line_text")


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write the non-null ``line_text`` values to a new folder of UTF-8 text files."""
    lines.select("line_text").dropna().write.text(str(folder), lineSep="\n")
