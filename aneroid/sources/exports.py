"""Readers for text exports of the stations' local databases.

Each line has seven tab-separated fields: the id, the five measurements and a timestamp with a UTC
offset, such as ``2024-03-31 03:00:02.5+02``. Null is ``\\N``. The station id appears only in the
file path.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, LongType, TimestampType

from aneroid.functions import forms
from aneroid.functions.evaluation import with_once
from aneroid.schemas import MEASUREMENT_TYPES

EXPORT_FIELDS = {
    "source_id": LongType(),
    **MEASUREMENT_TYPES,
    "created_at": TimestampType(),
}

# Matches folder and file names like ``station_id=7``, ``station-7.tsv`` and ``station_7.txt.gz``.
STATION_PATH_PATTERN = r"station(?:_id)?[=_-](-?\d+)"

_NULL_MARKER = r"\N"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d(?::\d\d){0,2})\z"
)


def _parse_field(field: Column, dtype: DataType) -> Column:
    if isinstance(dtype, DecimalType):
        return F.when(
            forms.is_decimal_number(field), forms.round_numeric_string(field, dtype)
        )
    pattern = (
        _TIMESTAMP_PATTERN if isinstance(dtype, TimestampType) else _INTEGER_PATTERN
    )
    return F.when(field.rlike(pattern), field.try_cast(dtype))


def parse_exports(lines: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the seven parsed fields. Requires a ``station_id`` column.

    Measurements are rounded half away from zero. An invalid line keeps its text in ``bad_line``,
    with the first applicable ``reason``: ``no_station``, ``field_count``, or the name of a field
    that fails to parse or is required but null. Timestamps without a UTC offset are invalid.
    """
    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(EXPORT_FIELDS)
    }
    typed_fields = [
        _parse_field(raw_fields[name], dtype).alias(name)
        for name, dtype in EXPORT_FIELDS.items()
    ]
    reason = F.when(F.isnull("station_id"), "no_station")
    reason = reason.when(F.size("_fields") != len(EXPORT_FIELDS), "field_count")
    for name, field in raw_fields.items():
        expects_value = (
            field != _NULL_MARKER if name in MEASUREMENT_TYPES else F.lit(True)
        )
        reason = reason.when(expects_value & F.isnull(f"_typed.{name}"), name)
    return (
        lines.transform(with_once, "_fields", F.split("line_text", "\t"))
        .transform(with_once, "_typed", F.struct(typed_fields))
        .select("*", "_typed.*", reason.alias("reason"))
        .withColumn("bad_line", F.expr("IF(reason IS NULL, NULL, line_text)"))
        .drop("line_text", "_fields", "_typed")
    )


def read_exports(
    spark: SparkSession, folder: str, station_pattern: str = STATION_PATH_PATTERN
) -> DataFrame:
    """Recursively parse the plain or compressed files in a folder, adding ``file_path``.

    The station id comes from the last match of ``station_pattern`` in the file path. The pattern
    must have one capture group.
    """
    lines = spark.read.text(str(folder), recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    matches = F.regexp_extract_all(path, F.lit(station_pattern))
    station_id = (
        F.try_element_at(matches, F.lit(-1)).try_cast("bigint").alias("station_id")
    )
    return parse_exports(
        lines.select(station_id, path, F.col("value").alias("line_text"))
    )
