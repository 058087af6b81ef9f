"""Shape-preserving downsampling that selects actual readings and retains peaks.

The algorithm is Largest-Triangle-Three-Buckets (Steinarsson, 2013). It is sequential, since each
selection depends on the previous one. But a triangle's area is linear in its free vertex, so a
point can be selected only if it is higher or lower than all earlier, or all later, points in its
bucket. Spark prunes each bucket to those candidates (``outline``) before the sequential step.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions.evaluation import bind
from aneroid.functions.moments import unscaled_value_sql, widen_decimal_sql
from aneroid.operators.downsample import TIME_ORDER
from aneroid.operators.segments import SEGMENT, SegmentedSeries
from aneroid.operators.series import plausible_temperatures
from aneroid.schemas import MEASUREMENT_TYPES

_BUCKET_KEY = ["station_id", "point_no"]
_SUM_COLUMNS = ["count", "x_sum", "y_sum"]


def _prune_candidate_points(points: DataFrame, by: list[str]) -> DataFrame:
    """Keep only each group's candidate points, at most two per distinct temperature.

    The group's first point is always kept, and carries the sums for the whole group.
    """
    group_window = Window.partitionBy(*by)
    forward_window = group_window.orderBy("n")
    backward_window = group_window.orderBy(F.desc("x"), "n")
    full_window = forward_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def is_within_preceding_range(window) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.col("y").between(
            F.min("y").over(preceding), F.max("y").over(preceding)
        )

    is_first = F.row_number().over(forward_window) == 1
    sums = {
        name: F.when(is_first, F.sum(name).over(full_window)) for name in _SUM_COLUMNS
    }
    is_dominated = is_within_preceding_range(
        forward_window
    ) & is_within_preceding_range(backward_window)
    return points.withColumns({**sums, "hidden": is_dominated}).filter(
        "hidden IS NOT TRUE"
    )


def _append_largest_triangle_point(chosen: Column, bucket: Column) -> Column:
    """Append the bucket's point with the largest triangle to ``chosen``, using exact arithmetic."""
    anchor = F.try_element_at(chosen, F.lit(-1))
    next_bucket = F.get("buckets", bucket["point_no"])
    # The vector from the anchor to the next bucket's centroid, scaled by that bucket's size.
    direction = F.struct(
        (
            next_bucket["x_sum"]
            - next_bucket["count"].cast("decimal(38,0)") * anchor["x"]
        ).alias("x"),
        (
            next_bucket["y_sum"]
            - next_bucket["count"].cast("decimal(38,0)") * anchor["y"]
        ).alias("y"),
    )

    def select_best_point(direction: Column) -> Column:
        def score_point(point: Column) -> Column:
            cross_product = direction["x"] * (point["y"] - anchor["y"]) - direction[
                "y"
            ] * (point["x"] - anchor["x"])
            return F.struct(
                (-F.abs(cross_product)).alias("negated_area"), point.alias("point")
            )

        return F.array_min(F.transform(bucket["outline"], score_point))["point"]

    return F.concat(chosen, F.array(bind(direction, select_best_point)))


def downsample_keep_shape(readings: DataFrame, points: int = 100) -> DataFrame:
    """Select at most ``points`` plausible temperatures per station, numbered by ``point_no``."""
    if points < 3:
        raise ValueError("a shape needs at least three points")
    temperatures = plausible_temperatures(readings)
    point_no = f"""int(CASE
        WHEN total_rows <= {points} THEN n
        WHEN n = total_rows THEN {points}
        ELSE ((n - 1) * {points - 2} + total_rows - 3) div (total_rows - 2) + 1
    END)"""
    x = "unix_micros(created_at)"
    y = unscaled_value_sql("ds1820_temp", MEASUREMENT_TYPES["ds1820_temp"].scale)
    series = SegmentedSeries(temperatures, ["station_id"], TIME_ORDER)
    bucketed = (
        series.rank(series.spread(temperatures))
        .selectExpr("*", f"{point_no} AS point_no", f"{x} AS x", f"{y} AS y")
        .selectExpr(
            "*", "1L AS count", f"{widen_decimal_sql('x')} AS x_sum", "y AS y_sum"
        )
    )
    point = F.struct("n", "x", "y", "id", "created_at", "ds1820_temp")
    # Small buckets keep most of their points, so later stages need as many tasks as the first.
    segment_candidates = _prune_candidate_points(
        bucketed, [*_BUCKET_KEY, SEGMENT]
    ).repartition(series.task_count, *_BUCKET_KEY)
    station_buckets = (
        _prune_candidate_points(segment_candidates, _BUCKET_KEY)
        .groupBy(*_BUCKET_KEY)
        .agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
            F.collect_list(point).alias("outline"),
        )
        .repartition(series.task_count, "station_id")
        .groupBy("station_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("point_no", *_SUM_COLUMNS, "outline"))
            ).alias("buckets")
        )
    )
    chosen = F.aggregate(
        "buckets",
        F.expr("slice(buckets[0].outline, 1, 0)"),
        _append_largest_triangle_point,
    )
    return station_buckets.select("station_id", F.posexplode(chosen)).selectExpr(
        "station_id",
        "pos + 1 AS point_no",
        "col.id",
        "col.created_at",
        "col.ds1820_temp",
    )
