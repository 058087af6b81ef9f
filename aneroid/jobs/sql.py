"""Run user SQL statements against an initialized namespace."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from aneroid.sources import catalog


def run_sql(
    spark: SparkSession, namespace: str, statement: str, args: Mapping | None = None
) -> DataFrame:
    """Run one SQL statement in ``namespace`` from any session that shares the catalog.

    Rows from a direct ``INSERT INTO weather`` are visible immediately but get ids only in the next
    job. This function assigns ids before returning, so it briefly acts as the table's single
    writer. While the collector is running, insert directly and let the collector assign the ids.
    """
    readings = catalog.get_readings_table(spark, namespace)
    previous_db = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(f"`{namespace}`")
    try:
        if spark.catalog.getTable("weather").isTemporary:
            raise ValueError(
                f"a temporary view of this session hides {namespace}.weather"
            )
        result = spark.sql(statement, args=args and dict(args))
    finally:
        spark.catalog.setCurrentDatabase(f"`{previous_db}`")
    if not result.columns:
        readings.file_inserts()
    return result
