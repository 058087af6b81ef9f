"""Schema-enforced batch readers for the input tables from the stations and the collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.schemas import INPUT_SCHEMAS, MEASUREMENT_FIELDS


def scan(
    spark: SparkSession, path: str, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` using the declared schema of the input ``table``.

    Malformed records fail the read; use :mod:`aneroid.sources.spool` for files that contain them.
    """
    reader = spark.read.schema(INPUT_SCHEMAS[table]).option("mode", "FAILFAST")
    return reader.format(file_format).load(str(path))


def scan_export(spark: SparkSession, path: str, station_id: int) -> DataFrame:
    """Read one station's history from a CSV database export with a header row.

    The CSV columns must match the readings table, in order, excluding ``station_id``.
    """
    schema = f"id bigint, {MEASUREMENT_FIELDS}, created_at timestamp"
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "timeZone": "UTC",
    }
    history = spark.read.schema(schema).options(**options).csv(str(path))
    return history.withColumn("station_id", F.lit(station_id).cast("bigint"))


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of the input ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from a folder of input tables."""
    return scan(spark, get_table_path(data_dir, table), table)
