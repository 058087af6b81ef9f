"""Downsampling of long time series for charting."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.moments import METRIC_TERMS, sums_sql
from aneroid.operators.rollups import (
    sort_by_time,
    finalize_stats,
    merge_sums,
    metric_sums,
    time_range,
)
from aneroid.operators.segments import SEGMENT, SegmentedSeries
from aneroid.operators.skew import lookup

# Order readings by timestamp, with the id as a tiebreaker.
TIME_ORDER = ["created_at", "id"]


def with_total_count(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``total_rows``, the row count of the reading's series, without a sort."""
    totals = readings.groupBy(*by).agg(F.count("*").alias("total_rows"))
    if not by:
        return readings.withColumn("total_rows", totals.scalar())
    return lookup(readings, totals, by, spread_by=["id"])


def time_rank(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``n``, the reading's 1-based row number within its series, and ``total_rows``."""
    return SegmentedSeries(readings, by, TIME_ORDER).rank(readings).drop(SEGMENT)


def bucket_width_sql(quantiles: int | str | None, clamp: bool = False) -> str:
    """Build SQL for the rows per bucket given ``total_rows``; ``quantiles`` may also be SQL."""
    quantiles = "NULL" if quantiles is None else quantiles
    width = f"total_rows div greatest(bigint({quantiles}) - 1, 1)"
    error_sql = (
        "raise_error(concat('too few readings to downsample: ', total_rows, "
        f"' for ', {quantiles}, ' quantiles'))"
    )
    return f"IF({width} > 0, {width}, {'1L' if clamp else error_sql})"


def bucket_middle_sql(bucket: str, width: str) -> str:
    """Build SQL for the row number of a bucket's lower median row."""
    first_row = f"greatest({bucket} * {width}, 1)"
    last_row = f"least(({bucket} + 1) * {width} - 1, total_rows)"
    return f"({first_row} + {last_row}) div 2"


def is_interior_sql(width: str) -> str:
    """Build a SQL predicate: rows ``n`` to ``last_n`` share a bucket and exclude its median row."""
    median_row = bucket_middle_sql(f"(n div {width})", width)
    return (
        f"n div {width} = last_n div {width} AND {median_row} NOT BETWEEN n AND last_n"
    )


def equal_count_bucket(
    ranked: DataFrame, quantiles: int | None, clamp: bool = False
) -> DataFrame:
    """Add ``width = total_rows div (quantiles - 1)`` and ``bucket = n div width``.

    Unlike ``ntile``, the first bucket is one row short, the last holds the remainder, and the
    bucket count only approximates ``quantiles``. A series too short for a width of 1 raises an
    error unless ``clamp`` is set, in which case each row gets its own bucket.
    """
    width = F.expr(bucket_width_sql(quantiles, clamp))
    return ranked.withColumn("width", width).withColumn("bucket", F.expr("n div width"))


def _time_at(rank_sql: str) -> Column:
    return F.expr(f"max(IF(n = {rank_sql}, created_at, NULL))")


def _median_time() -> Column:
    return _time_at("(total_rows + 1) div 2").alias("median_time")


def median_time(readings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the lower median timestamp of each series, without interpolation."""
    return time_rank(readings, by).groupBy(*by).agg(_median_time())


def series_stats(readings: DataFrame, by: Sequence[str] = ("station_id",)) -> DataFrame:
    """Return each series' row count, first, median and last time, and six metric statistics."""
    first_at = F.min("created_at").alias("first_at")
    last_at = F.max("created_at").alias("last_at")
    return finalize_stats(
        metric_sums(time_rank(readings, by), by, first_at, _median_time(), last_at)
    )


def downsample(
    readings: DataFrame,
    quantiles: int | None,
    start: datetime | None = None,
    end: datetime | None = None,
    by: Sequence[str] = (),
    clamp: bool = False,
) -> DataFrame:
    """Aggregate readings into equal-count buckets with a median time and six metric statistics.

    Only segments that contain a bucket boundary or median row need ranking. In a large dataset
    most segments contain neither, and are aggregated without shuffling their rows.
    """
    readings = time_range(readings, start, end)
    series = SegmentedSeries(readings, by, TIME_ORDER)
    bucket_key = [*by, "bucket"]
    is_interior = F.expr(is_interior_sql(bucket_width_sql(quantiles, clamp)))
    interior_sums = series.locate(
        readings, *map(F.expr, sums_sql(METRIC_TERMS))
    ).filter(is_interior)
    ranked = equal_count_bucket(
        series.rank(readings, skip=is_interior), quantiles, clamp
    )
    bucket_time = _time_at(bucket_middle_sql("bucket", "width")).alias("time")
    partial_sums = metric_sums(ranked, bucket_key, bucket_time).unionByName(
        equal_count_bucket(interior_sums, quantiles, clamp), allowMissingColumns=True
    )
    sums = merge_sums(partial_sums, bucket_key, F.max("time").alias("time"))
    return sort_by_time(finalize_stats(sums, "stddev"), "bucket", by=by)
