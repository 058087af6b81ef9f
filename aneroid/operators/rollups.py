"""Mean and standard deviation of the three canonical metrics over calendar periods.

All aggregates are sums (see :mod:`aneroid.functions.moments`), so each task partially aggregates
its rows before the shuffle and skewed stations or periods add no extra cost.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.functions.moments import METRIC_TERMS, statistics_sql, sums_sql
from aneroid.schemas import COMMON_MEASUREMENT_TYPE, METRICS

GRAINS = ("hour", "day", "week", "month")


def time_range(
    df: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    time: str = "created_at",
) -> DataFrame:
    """Filter rows to the interval ``(start, end]``. A missing bound leaves that side unbounded."""
    if start is not None:
        df = df.filter(F.col(time) > clock.literal(start))
    if end is not None:
        df = df.filter(F.col(time) <= clock.literal(end))
    return df


def canonical_metrics(readings: DataFrame) -> DataFrame:
    """Select ``temp``, ``humidity`` and ``pressure``, each from its preferred sensor."""
    metrics = [F.col(column).alias(metric) for metric, column in METRICS.items()]
    return readings.select("id", "station_id", "created_at", *metrics)


def sort_by_time(df: DataFrame, *time_cols: str, by: Sequence[str] = ()) -> DataFrame:
    """Sort each series by ascending time."""
    return df.orderBy(*by, *time_cols)


def unpivot_metrics(readings: DataFrame, id_cols: Sequence[str | Column]) -> DataFrame:
    """Unpivot to one row per reading and non-null metric, as ``metric`` and ``value``."""
    value_cols = [
        F.col(column).cast(COMMON_MEASUREMENT_TYPE).alias(name)
        for name, column in METRICS.items()
    ]
    return readings.unpivot(list(id_cols), value_cols, "metric", "value").filter(
        "value IS NOT NULL"
    )


def metric_sums(
    readings: DataFrame, by: Sequence[str | Column], *extra: Column
) -> DataFrame:
    """Compute each group's mergeable sums (``row_count`` first), then any ``extra`` aggregates."""
    return readings.groupBy(*by).agg(*map(F.expr, sums_sql(METRIC_TERMS)), *extra)


def sum_deltas(
    retracted: DataFrame, added: DataFrame, by: Sequence[str | Column]
) -> DataFrame:
    """Compute the net change to each group's sums from the retracted and added readings."""
    changes = retracted.selectExpr("*", "-1 _sign").unionByName(
        added.selectExpr("*", "1 _sign")
    )
    signed_terms = {name: f"_sign * ({term})" for name, term in METRIC_TERMS.items()}
    return changes.groupBy(*by).agg(*map(F.expr, sums_sql(signed_terms)))


def merge_sums(
    sums: DataFrame, by: Sequence[str | Column], *extra: Column
) -> DataFrame:
    """Merge partial or finer-grained sums into totals per group."""
    totals = sums_sql({name: name for name in METRIC_TERMS})
    return sums.groupBy(*by).agg(*map(F.expr, totals), *extra)


def finalize_stats(sums: DataFrame, stddev_label: str = "dev") -> DataFrame:
    """Replace the sums with metric statistics, keeping ``row_count`` and all other columns."""
    passthrough_cols = [
        name for name in sums.columns if name == "row_count" or name not in METRIC_TERMS
    ]
    return sums.selectExpr(
        *[f"`{name}`" for name in passthrough_cols], *statistics_sql(stddev_label)
    )


def metric_stats(
    readings: DataFrame, by: Sequence[str | Column] = (), stddev_label: str = "dev"
) -> DataFrame:
    """Compute the row count, means and population standard deviations per group.

    Nulls are skipped per metric.
    """
    return finalize_stats(metric_sums(readings, by), stddev_label)


def rollup(
    readings: DataFrame, grain: str, by: Sequence[str] = (), zone: str = "UTC"
) -> DataFrame:
    """Compute metric statistics per non-empty period, keyed by a column named after the grain."""
    period = clock.period_start("created_at", grain, zone).alias(grain)
    return sort_by_time(
        metric_stats(readings, [*by, period]).drop("row_count"), grain, by=by
    )


def rollup_daily(
    readings: DataFrame, by: Sequence[str] = (), zone: str = "UTC"
) -> DataFrame:
    """Compute metric statistics per calendar ``day`` in ``zone``."""
    return rollup(readings, "day", by, zone)


def rollup_hourly(
    readings: DataFrame, by: Sequence[str] = (), zone: str = "UTC"
) -> DataFrame:
    """Compute metric statistics per clock ``hour`` in ``zone``."""
    return rollup(readings, "hour", by, zone)


def station_sums(readings: DataFrame, grain: str) -> DataFrame:
    """Compute the mergeable sums per station and UTC period."""
    period = clock.period_start("created_at", grain).alias(grain)
    return metric_sums(readings, ["station_id", period])


def rollup_multi_grain(
    readings: DataFrame, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute per-station and fleet-wide statistics at several grains in a single scan.

    Coarser grains are merged from the hourly sums, so readings are equally weighted at each level.
    """
    periods = F.array(
        *[
            F.struct(
                F.lit(grain).alias("grain"),
                clock.period_start("hour", grain).alias("period_start"),
            )
            for grain in grains
        ]
    )
    partial_sums = (
        station_sums(readings, "hour")
        .select("*", F.inline(periods))
        .withColumn("level_name", F.explode(F.lit(["station", "fleet"])))
        .withColumn(
            "station_id", F.expr("IF(level_name = 'station', station_id, NULL)")
        )
    )
    group_keys = ["level_name", "grain", "period_start", "station_id"]
    return finalize_stats(merge_sums(partial_sums, group_keys))
