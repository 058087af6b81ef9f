"""NumPy kernels for iterative algorithms and matrix products that Spark SQL cannot express.

Each runs inside a task, on a group that Spark has already reduced to a bounded size.
"""

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CLIPPED_FIELDS = (
    "rounds int, kept_count bigint, removed_count bigint, mean double, spread double"
)


def clip_histogram(values: np.ndarray, counts: np.ndarray, sigmas: int) -> tuple:
    """Sigma-clip a histogram until all values are within ``sigmas`` standard deviations.

    ``values`` must be sorted integers. The retained values always form a contiguous slice,
    whose bounds are computed from exact integer sums.
    """
    exact_values = values.astype(object)
    exact_counts = counts.astype(object)
    prefix_sums = [
        np.append(0, np.cumsum(exact_counts * exact_values**power))
        for power in range(3)
    ]
    start, stop, iterations = 0, len(values), 0
    while True:
        count, total, sum_squares = (
            prefix[stop] - prefix[start] for prefix in prefix_sums
        )
        scatter = count * sum_squares - total**2
        margin = math.isqrt(sigmas**2 * scatter)
        new_start = max(
            start, np.searchsorted(values, -((margin - total) // count), "left")
        )
        new_stop = min(
            stop, np.searchsorted(values, (total + margin) // count, "right")
        )
        if (new_start, new_stop) == (start, stop):
            return (
                iterations,
                count,
                prefix_sums[0][-1] - count,
                total / count,
                math.sqrt(scatter) / count,
            )
        start, stop, iterations = new_start, new_stop, iterations + 1


def clip_histograms(
    values: pd.Series, counts: pd.Series, sigmas: pd.Series
) -> pd.DataFrame:
    """Apply :func:`clip_histogram` to a batch, returning the ``CLIPPED_FIELDS`` columns."""
    columns = [field.split()[0] for field in CLIPPED_FIELDS.split(",")]
    return pd.DataFrame(
        map(clip_histogram, values, counts, map(int, sigmas)), columns=columns
    )


def median_slope(days: np.ndarray, values: np.ndarray, room: int = 1_000_000) -> float:
    """Return the lower median of all pairwise slopes (the Theil-Sen estimator).

    ``days`` must be strictly increasing. At most ``room`` slopes are collected in memory. While
    more candidates remain, they are only counted against a pivot to narrow the interval that
    contains the median.
    """
    low, high = -math.inf, math.inf
    remaining = len(days) * (len(days) - 1) // 2
    rank = (remaining - 1) // 2

    def iter_candidates():
        for lag in range(1, len(days)):
            slopes = (values[lag:] - values[:-lag]) / (days[lag:] - days[:-lag])
            yield slopes[(slopes > low) & (slopes < high)]

    while remaining > room:
        pivot = np.median(
            [np.median(slopes) for slopes in iter_candidates() if len(slopes)]
        )
        count_lt, count_le = np.sum(
            [((s < pivot).sum(), (s <= pivot).sum()) for s in iter_candidates()], 0
        )
        if rank < count_lt:
            high, remaining = pivot, count_lt
        elif rank < count_le:
            return float(pivot)
        else:
            low, remaining, rank = pivot, remaining - count_le, rank - count_le
    return float(np.partition(np.concatenate(list(iter_candidates())), rank)[rank])


def median_slopes(days: pd.Series, values: pd.Series) -> pd.Series:
    """Apply :func:`median_slope` to a batch."""
    return pd.Series(map(median_slope, days, values), dtype="float64")


def compare_hours(links: pa.Table, days: pa.Table) -> pa.Table:
    """Compare the hourly means of each station-neighbour pair in ``links``.

    ``days`` holds 24 hourly ``means`` per station and day, null where missing. In the result,
    ``hours`` counts the overlapping hours and ``excess`` sums station minus neighbour over them.
    """
    station_ids = days["station_id"].to_numpy()
    dates, date_idx = np.unique(days["day"].to_numpy(), return_inverse=True)
    means = (
        days["means"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, 24)
    )

    def pivot_hourly(id_col: str) -> tuple[np.ndarray, ...]:
        ids, station_idx = np.unique(links[id_col].to_numpy(), return_inverse=True)
        series = np.full((len(ids), len(dates), 24), np.nan)
        mask = np.isin(station_ids, ids)
        series[np.searchsorted(ids, station_ids[mask]), date_idx[mask]] = means[mask]
        series = series.reshape(len(ids), 24 * len(dates))
        return station_idx, np.nan_to_num(series), np.isfinite(series).astype(float)

    (row, left, has_left), (column, right, has_right) = pivot_hourly(
        "station_id"
    ), pivot_hourly("neighbour_id")
    sums = {
        "hours": (has_left @ has_right.T)[row, column].astype(np.int64),
        "excess": (left @ has_right.T - has_left @ right.T)[row, column],
    }
    return pa.table(
        {name: links[name] for name in ("station_id", "neighbour_id")} | sums
    )


def solve_component_levels(links: pa.Table, tolerance: float) -> pa.Table:
    """Solve for the node levels of one connected component by the conjugate gradient method.

    Returns the ``degree`` and ``level`` of each ``node``. Levels are unique up to a constant.
    """
    endpoints = np.concatenate(
        [links[name].to_numpy() for name in ("node", "other")], dtype=np.int64
    )
    nodes, node_idx, degree = np.unique(
        endpoints, return_inverse=True, return_counts=True
    )
    src, dst = node_idx.reshape(2, -1)

    def net_outflow(edge_values: np.ndarray) -> np.ndarray:
        return np.bincount(src, edge_values, len(nodes)) - np.bincount(
            dst, edge_values, len(nodes)
        )

    level = np.zeros(len(nodes))
    residual = net_outflow(links["difference"].to_numpy())
    direction = residual / degree
    norm_sq = residual @ direction
    while np.abs(residual / degree).max() > tolerance:
        laplacian_product = net_outflow(direction[src] - direction[dst])
        step = norm_sq / (direction @ laplacian_product)
        level = level + step * direction
        residual = residual - step * laplacian_product
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / degree)
        direction = residual / degree + norm_sq / prev_norm_sq * direction
    return pa.table({"node": nodes, "degree": degree, "level": level})


def sum_inlier_products(batch: pa.RecordBatch, limit: float) -> pa.RecordBatch:
    """Compute sums for each column pair over rows where both absolute values are below ``limit``.

    ``products`` sums the pair's products and ``squares`` sums the first column's squares. Both
    are returned as flattened matrices.
    """
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_inlier = np.abs(values) < limit
    inliers = np.where(is_inlier, values, 0.0)
    sums = {
        "products": inliers.T @ inliers,
        "squares": (inliers**2).T @ is_inlier.astype(float),
    }
    return pa.record_batch({name: [matrix.ravel()] for name, matrix in sums.items()})


def mahalanobis(
    scores: np.ndarray,
    scales: np.ndarray,
    masks: np.ndarray,
    precisions: np.ndarray,
    effects: np.ndarray,
) -> pd.DataFrame:
    """Return each row's ``squared`` Mahalanobis distance and the ``cause`` that best explains it.

    A row's mask selects its precision matrix from ``precisions``. ``effects`` has one row per
    cause, giving its effect on the features before they are divided by ``scales``. The cause
    whose correction would reduce the distance most is chosen; ties go to the first.
    """
    squared_distance = np.zeros(len(masks))
    cause = np.zeros(len(masks), np.int32)
    for mask in np.unique(masks):
        row_idx = np.flatnonzero(masks == mask)
        precision = precisions[mask]
        z_scores = np.nan_to_num(scores[row_idx])
        inv_scales = np.nan_to_num(1 / scales[row_idx])
        gradient = z_scores @ precision.T
        reductions = np.full((len(effects), len(row_idx)), -np.inf)
        for reduction, effect in zip(reductions, effects, strict=True):
            direction = effect * inv_scales
            slope = np.vecdot(direction, gradient)
            curvature = np.vecdot(direction @ precision, direction)
            np.divide(slope**2, curvature, out=reduction, where=curvature != 0)
        squared_distance[row_idx], cause[row_idx] = np.vecdot(
            z_scores, gradient
        ), reductions.argmax(axis=0)
    return pd.DataFrame({"squared": squared_distance, "cause": cause})
