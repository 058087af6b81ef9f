"""Exact distribution statistics that cannot be derived from sums alone.

Stored measurements have bounded cardinality, so pre-aggregating them into a histogram bounds
the size of each group regardless of its row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock, kernels
from aneroid.functions.limits import METRIC_RANGES
from aneroid.functions.moments import unscaled_value_sql
from aneroid.operators.rollups import unpivot_metrics
from aneroid.operators.skew import find_skewed_keys, key_hash_in_sql, task_count
from aneroid.schemas import COMMON_MEASUREMENT_TYPE, METRICS

_DAILY_KEY = ["station_id", "day", "metric"]


def _station_day() -> list[str | Column]:
    return ["station_id", clock.floor_time("created_at", clock.DAY).alias("day")]


def cumulative_counts(
    df: DataFrame, by: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the cumulative count ``up_to`` and group ``total`` per group and distinct value."""
    count = F.sum(weight) if weight else F.count("*")
    running_window = Window.partitionBy(*by).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = df.groupBy(*by, value_col).agg(count.alias("count"))
    return histogram.select(
        *by,
        value_col,
        F.sum("count").over(running_window).alias("up_to"),
        F.sum("count").over(full_window).alias("total"),
    )


def value_at(value_col: str, rank_sql: str) -> Column:
    """Build an aggregate over :func:`cumulative_counts` that gives the value at a 1-based rank."""
    return F.expr(f"min(IF(up_to >= {rank_sql}, {value_col}, NULL))")


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``value_count`` and the named percentiles of ``value_col`` per group.

    The column must be non-null and have bounded cardinality. Uses the nearest-rank method: the
    value at rank ``ceil(percent * count / 100)``, without interpolation.
    """
    percentile_cols = [
        value_at(value_col, f"({percent} * total + 99) div 100").alias(name)
        for name, percent in percentiles.items()
    ]
    cumulative = cumulative_counts(df, by, value_col)
    return cumulative.groupBy(*by).agg(
        F.max("total").alias("value_count"), *percentile_cols
    )


def exact_percentiles_by_column(
    df: DataFrame,
    by: Sequence[str],
    columns: Mapping[str, Column],
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute a struct of :func:`exact_percentiles` per group for each of ``columns``.

    The columns must share one type, and nulls are ignored. Groups that fit in one task are
    shuffled once for all columns and sorted as arrays. Only skewed groups are aggregated into
    histograms, which is efficient when values repeat often.
    """
    row_count = df.count()
    skewed_keys = find_skewed_keys(df, by, count=row_count)
    is_skewed = F.expr(key_hash_in_sql(by, skewed_keys))

    def extract_percentiles(name: str) -> Column:
        percentile_cols = [
            F.expr(
                f"get({name}, int(({percent}L * size({name}) + 99) div 100) - 1) AS {label}"
            )
            for label, percent in percentiles.items()
        ]
        return F.struct(percentile_cols).alias(name)

    def pivot_percentiles(index: int, name: str) -> Column:
        return F.max(F.when(F.col("pos") == index, F.struct(*percentiles))).alias(name)

    unskewed_result = (
        df.where(~is_skewed)
        .repartition(task_count(df.sparkSession, row_count), *by)
        .groupBy(*by)
        .agg(
            *[
                F.sort_array(F.collect_list(column)).alias(name)
                for name, column in columns.items()
            ]
        )
        .select(*by, *map(extract_percentiles, columns))
    )
    if not skewed_keys:
        return unskewed_result
    unpivoted = df.where(is_skewed).select(
        *by, F.posexplode(F.array(*columns.values()))
    )
    skewed_result = (
        exact_percentiles(
            unpivoted.where("col IS NOT NULL"), [*by, "pos"], "col", percentiles
        )
        .groupBy(*by)
        .agg(*[pivot_percentiles(*indexed_name) for indexed_name in enumerate(columns)])
    )
    return unskewed_result.union(skewed_result)


def lower_median(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Compute the lower median of ``value_col`` per group, keeping the column name."""
    return exact_percentiles(df, by, value_col, {value_col: 50}).drop("value_count")


def daily_value_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute exact percentiles of each metric per station and UTC day."""
    named_percentiles = {f"p{percent:02d}": percent for percent in percentiles}
    return exact_percentiles(
        unpivot_metrics(readings, _station_day()),
        _DAILY_KEY,
        "value",
        named_percentiles,
    )


def daily_extremes(readings: DataFrame) -> DataFrame:
    """Return each metric's valid min and max per station and day, and when each first occurred."""

    def aggregate_extremes(metric: str) -> Column:
        value = (
            METRIC_RANGES[metric].usable(METRICS[metric]).cast(COMMON_MEASUREMENT_TYPE)
        )

        def first_time_of_min(sort_key: Column) -> Column:
            return F.min(
                F.when(sort_key.isNotNull(), F.struct(sort_key, "created_at"))
            )["created_at"]

        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            first_time_of_min(value).alias("min_at"),
            F.max(value).alias("max_value"),
            first_time_of_min(-value).alias("max_at"),
        )

    daily = readings.groupBy(*_station_day()).agg(
        *[aggregate_extremes(name).alias(name) for name in METRICS]
    )
    return daily.select("station_id", "day", F.inline(F.array(*METRICS))).where(
        "value_count > 0"
    )


def sigma_clipped_daily(readings: DataFrame, sigmas: int = 3) -> DataFrame:
    """Compute daily mean and stddev per station and metric after iterative sigma clipping."""
    scale_factor = 10**COMMON_MEASUREMENT_TYPE.scale
    unscaled_value = F.expr(
        unscaled_value_sql("value", COMMON_MEASUREMENT_TYPE.scale)
    ).alias("units")
    histograms = (
        unpivot_metrics(readings, _station_day())
        .groupBy(*_DAILY_KEY, unscaled_value)
        .count()
        .groupBy(*_DAILY_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("units", "count"))).alias("bins"))
    )
    clip_udf = F.pandas_udf(kernels.clip_histograms, kernels.CLIPPED_FIELDS)
    clipped = histograms.withColumn(
        "clipped", clip_udf("bins.units", "bins.count", F.lit(sigmas))
    )
    return clipped.selectExpr(
        *_DAILY_KEY,
        "clipped.rounds",
        "clipped.kept_count",
        "clipped.removed_count",
        f"clipped.mean / {scale_factor} AS kept_avg",
        f"clipped.spread / {scale_factor} AS kept_dev",
    )
