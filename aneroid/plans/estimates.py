"""Approximate aggregations with explicit error bounds."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.jobs.summaries import sketch_activity, sketch_values
from aneroid.operators import sketches
from aneroid.sources.inputs import load
from aneroid.sources.warehouse import Warehouse


def approx_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the full history to 100 time buckets of nearly equal size, for a fast preview."""
    return sketches.approx_downsample(load(spark, data_dir, "readings"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fleet-wide quantiles of each metric per day and week from stored daily sketches."""
    warehouse = Warehouse.in_scratch(spark)
    sketch_values(warehouse, load(spark, data_dir, "readings"), "history")
    return sketches.estimate_quantiles(warehouse.value_sketches.read())


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active station and cycle counts per hour and day from stored hourly sketches."""
    warehouse = Warehouse.in_scratch(spark)
    sketch_activity(warehouse, load(spark, data_dir, "attempts"))
    return sketches.estimate_activity(warehouse.activity_sketches.read())


def approx_frequent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent unparseable payloads for each sensor."""
    return sketches.frequent_failures(load(spark, data_dir, "attempts"))
