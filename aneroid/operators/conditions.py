"""Latest valid measurements for each station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.limits import METRIC_RANGES
from aneroid.schemas import MEASUREMENT_TYPES, METRICS

LATEST_FIELDS = "station_id bigint, last_seen_at timestamp, " + ", ".join(
    f"{metric} struct<created_at: timestamp, id: bigint, "
    f"value: {MEASUREMENT_TYPES[column].simpleString()}>"
    for metric, column in METRICS.items()
)


def merge_latest(candidates: DataFrame) -> DataFrame:
    """Keep the latest candidate per station and metric, breaking ties by highest id."""
    latest_aggs = [F.max(name).alias(name) for name in ("last_seen_at", *METRICS)]
    return candidates.groupBy("station_id").agg(*latest_aggs)


def latest_values(readings: DataFrame) -> DataFrame:
    """Return one mergeable row per station with the latest in-range value of each metric."""
    candidates = [
        F.when(
            METRIC_RANGES[metric].holds(column),
            F.struct("created_at", "id", F.col(column).alias("value")),
        ).alias(metric)
        for metric, column in METRICS.items()
    ]
    seen_at = F.col("created_at").alias("last_seen_at")
    return merge_latest(readings.select("station_id", seen_at, *candidates))


def current_conditions(latest: DataFrame) -> DataFrame:
    """Flatten the output of :func:`latest_values` into value and timestamp columns per metric."""
    columns = [
        column
        for metric in METRICS
        for column in (
            f"{metric}.value AS {metric}",
            f"{metric}.created_at AS {metric}_at",
        )
    ]
    return latest.selectExpr("station_id", "last_seen_at", *columns)
