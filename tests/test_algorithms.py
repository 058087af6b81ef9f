"""Tests of the iterative and sequential algorithms against brute-force reference implementations."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random
from statistics import mean, median_low, pvariance

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aneroid.functions import kernels
from aneroid.operators import agreement
from aneroid.operators.graphs import solve_node_levels, connected_components
from aneroid.operators.neighbours import link_differences, neighbour_links
from aneroid.operators.shape import downsample_keep_shape
from aneroid.operators.skew import TASK_ROWS_SETTING
from aneroid.plans import downsampling, thermometers
from aneroid.plans.statements import PLAUSIBLE_READINGS_SQL
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    make_reading,
    collect_rows,
    sorted_rows,
    sql_rows,
    write_tables,
)

deterministic = settings(derandomize=True, database=None, deadline=None)


@deterministic
@given(
    st.dictionaries(st.integers(-999_999, 999_999), st.integers(1, 30), min_size=1),
    st.integers(1, 3),
)
def test_sigma_clipping_matches_iterative_filtering(histogram, sigmas):
    retained = [Fraction(value) for value in Counter(histogram).elements()]
    total_count, iterations = len(retained), 0
    while True:
        mean_value, max_squared_deviation = mean(retained), sigmas**2 * pvariance(
            retained
        )
        inliers = [
            value
            for value in retained
            if (value - mean_value) ** 2 <= max_squared_deviation
        ]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    values, counts = map(np.array, zip(*sorted(histogram.items()), strict=True))
    expected = (
        iterations,
        len(retained),
        total_count - len(retained),
        float(mean_value),
        float(pvariance(retained)) ** 0.5,
    )
    assert kernels.clip_histogram(values, counts, sigmas) == pytest.approx(expected)


def test_sigma_clipping_retains_value_at_exactly_three_sigma():
    assert kernels.clip_histogram(np.array([0, 10]), np.array([9, 1]), 3)[:3] == (
        0,
        10,
        0,
    )
    assert kernels.clip_histogram(np.array([0, 10]), np.array([10, 1]), 3)[:3] == (
        1,
        10,
        1,
    )


@deterministic
@given(
    st.dictionaries(st.integers(0, 60), st.integers(-4, 4), min_size=2),
    st.integers(1, 40),
)
def test_median_slope_is_exact_with_bounded_memory(points, max_slopes):
    sorted_points = sorted(points.items())
    slopes = [
        (y1 - y0) / (x1 - x0) for (x0, y0), (x1, y1) in combinations(sorted_points, 2)
    ]
    days, values = map(np.array, zip(*sorted_points, strict=True))
    assert kernels.median_slope(days, values, max_slopes) == median_low(slopes)


def test_perfect_calibration_fit_has_zero_error(spark):
    rows = [
        make_reading(n, at(n), round(1.07 * n + 0.3, 3), am2302_temp=n, bmp180_temp=20)
        for n in range(40)
    ]
    fits = collect_rows(agreement.sensor_calibration(make_df(spark, "readings", rows)))
    assert fits == [(1, "AM2302", 40, pytest.approx(1.07), pytest.approx(0.3), 0)]


def test_change_point_ties_resolve_to_earliest(spark):
    offsets = [0] * 9 + [0.7] * 12 + [0] * 9
    rows = [
        make_reading(n, at(hours=n), 0, am2302_temp=offset, bmp180_temp=1)
        for n, offset in enumerate(offsets)
    ]
    change_points_df = agreement.sensor_change_points(make_df(spark, "readings", rows))
    expected = [("AM2302", at(hours=9)), ("BMP180", at(hours=6))]
    assert sorted_rows(change_points_df, "sensor_name", "shift_at") == expected


def reference_lttb(series: list[tuple], num_points: int) -> list[int]:
    """Return the ids LTTB selects from (time, id, temperature) rows, using exact arithmetic."""
    series = [(Fraction(time), id, Fraction(temp)) for time, id, temp in sorted(series)]
    if len(series) <= num_points:
        return [id for _, id, _ in series]
    boundaries = [
        k * (len(series) - 2) // (num_points - 2) + 1 for k in range(num_points - 1)
    ] + [len(series)]
    selected = [series[0]]
    for start, end, next_end in zip(
        boundaries, boundaries[1:], boundaries[2:], strict=False
    ):
        (ax, _, ay), next_bucket = selected[-1], series[end:next_end]
        cx, cy = mean(p[0] for p in next_bucket), mean(p[2] for p in next_bucket)
        areas = [
            abs((ax - cx) * (y - ay) - (ax - x) * (cy - ay))
            for x, _, y in series[start:end]
        ]
        selected.append(series[start + areas.index(max(areas))])
    return [id for _, id, _ in [*selected, series[-1]]]


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_lttb_matches_reference_implementation(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    series_by_station = defaultdict(list)
    query = f"SELECT station_id, epoch_us(created_at), id, ds1820_temp FROM {PLAUSIBLE_READINGS_SQL}"
    for station_id, *point in sql_rows(query, data_dir):
        series_by_station[station_id].append(tuple(point))
    expected = [
        (station_id, point_no, id)
        for station_id, series in sorted(series_by_station.items())
        for point_no, id in enumerate(reference_lttb(series, 100), start=1)
    ]
    downsampled_df = downsampling.downsample_keep_shape(spark, data_dir)
    assert sorted_rows(downsampled_df, "station_id", "point_no", "id") == expected


def test_lttb_retains_all_points_of_short_series(spark):
    rows = [
        make_reading(10 * size + n, at(n), n % 2, size)
        for size in range(1, 6)
        for n in range(size)
    ]
    downsampled_df = downsample_keep_shape(make_df(spark, "readings", rows), points=4)
    assert sorted_rows(downsampled_df.groupBy("station_id").count()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]


def test_lttb_scales_partitions_with_row_count_in_every_stage(spark, capsys):
    rows = [make_reading(n, at(n), n * n % 37, station_id=n % 2) for n in range(400)]
    spark.conf.set(TASK_ROWS_SETTING, 20)
    try:
        downsampled_df = downsample_keep_shape(
            make_df(spark, "readings", rows), points=9
        )
    finally:
        spark.conf.unset(TASK_ROWS_SETTING)
    downsampled_df.explain()
    assert capsys.readouterr().out.count(", 20), REPARTITION_BY_NUM") >= 3
    points = [(n, n, n * n % 37) for n in range(400)]
    expected = reference_lttb(points[::2], 9) + reference_lttb(points[1::2], 9)
    assert sorted_rows(downsampled_df, "id") == [(id,) for id in sorted(expected)]


def test_finds_neighbours_across_antimeridian_and_pole(spark, tmp_path):
    rng = Random(0)
    coordinates = [(rng.uniform(89.6, 90), rng.uniform(-180, 180)) for _ in range(60)]
    coordinates += [
        (rng.uniform(-0.5, 0.5), rng.choice([-1, 1]) * rng.uniform(179.5, 180))
        for _ in range(60)
    ]
    coordinates += [
        (0.0, 0.0),
        (-0.0, 0.0),
        (0.0, 180.0),
        (0.0, -180.0),
        (91.0, 0.0),
        (None, 0.0),
    ]
    stations = [
        dict(station_id=n, latitude=lat, longitude=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    query = f"FROM {thermometers.NEIGHBOURS} WHERE station_id < neighbour_id"
    expected = sorted(sql_rows(query, write_tables(tmp_path, stations=stations)))
    assert (
        sorted_rows(neighbour_links(make_df(spark, "stations", stations))) == expected
    )


def test_shared_outages_match_sql_in_and_around_dense_cluster(spark, tmp_path):
    rng, stations, rows = Random(1), [], []
    for n in range(600):
        max_degrees = 0.08 if n < 300 else 1.5
        latitude, longitude = (rng.uniform(-max_degrees, max_degrees) for _ in range(2))
        stations.append(dict(station_id=n, latitude=latitude, longitude=longitude))
        start = rng.randrange(0, 12_000 if n < 300 else 300, 5)
        rows += [
            make_reading(2 * n, at(start), 1, n),
            make_reading(2 * n + 1, at(start + 50), 1, n),
        ]
    data_dir = write_tables(tmp_path, stations=stations, readings=rows)
    outages = thermometers.shared_outages(spark, data_dir).toArrow()
    assert_matches_sql(outages, thermometers.SHARED_OUTAGES_SQL, data_dir)


@pytest.mark.parametrize("is_stored", [False, True])
def test_connected_components_handles_chains_of_any_length(spark, is_stored):
    rng = Random(0)
    chains = [list(range(150)), rng.sample(range(200, 350), 150), [400, 401]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:], strict=False)]
    edges_df = spark.createDataFrame(edges + edges[:9], "node int, other int")
    components_df = connected_components(edges_df, is_stored)
    assert sorted_rows(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def assert_balanced(levels: list[tuple], differences: list[tuple]) -> None:
    """Assert a zero-mean least-squares fit. ``differences`` must list each edge in both directions."""
    level_by_node = {node: value for node, _, _, value in levels}
    component_by_node = {node: label for node, label, _, _ in levels}
    assert set(level_by_node) == {node for node, _, _ in differences}
    assert all(
        component_by_node[src] == component_by_node[dst] for src, dst, _ in differences
    )
    for node, label, degree, value in levels:
        implied_levels = [
            level_by_node[dst] + diff for src, dst, diff in differences if src == node
        ]
        members = [
            member for member in level_by_node if component_by_node[member] == label
        ]
        assert (degree, label) == (len(implied_levels), min(members))
        assert value == pytest.approx(mean(implied_levels), abs=1e-6)
        assert mean(level_by_node[member] for member in members) == pytest.approx(
            0, abs=1e-9
        )


def test_solves_node_levels_for_multiple_components(spark):
    edges = [
        (1, 2, 1.0),
        (2, 3, 1.0),
        (1, 3, 0.5),
        (3, 4, -2.0),
        (7, 8, 3.0),
        (10, 11, 0.0),
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long, difference double")
    bidirectional_edges = edges + [(dst, src, -diff) for src, dst, diff in edges]
    assert_balanced(collect_rows(solve_node_levels(edges_df)), bidirectional_edges)


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_network_offsets_fit_neighbour_differences(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    differences = sql_rows(thermometers.NEIGHBOUR_DIFFERENCES_SQL, data_dir)
    assert differences
    assert_balanced(
        collect_rows(thermometers.network_offsets(spark, data_dir)), differences
    )


def test_solves_long_chain_with_fewer_spark_jobs_than_edges(spark):
    edges = [(n, n + 1, float(n % 7)) for n in range(300)]
    edges_df = spark.createDataFrame(edges, "node long, other long, difference double")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "chain")
    try:
        levels = collect_rows(solve_node_levels(edges_df))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
        < len(edges)
    )
    assert_balanced(levels, edges + [(dst, src, -diff) for src, dst, diff in edges])


def test_solves_components_above_and_below_task_size_limit(spark):
    edges = [(1, 2, 1.0), (2, 3, 1.0), (1, 3, 0.5), (3, 4, -2.0), (7, 8, 3.0)]
    edges_df = spark.createDataFrame(edges, "node long, other long, difference double")
    bidirectional_edges = edges + [(dst, src, -diff) for src, dst, diff in edges]
    assert_balanced(
        collect_rows(solve_node_levels(edges_df, task_links=3)), bidirectional_edges
    )


def test_link_differences_span_tiles_and_periods(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aneroid.operators.neighbours._TILE_STATIONS", 4)
    rng = Random(2)
    stations = [
        dict(station_id=n, latitude=rng.uniform(0, 0.4), longitude=0.0)
        for n in range(15)
    ]
    station_hours = [
        (n, 30 * step) for n in range(14) for step in rng.sample(range(5 * n, 100), 35)
    ]
    rows = [
        make_reading(id, at(hours=hour), rng.randrange(40), n)
        for id, (n, hour) in enumerate(station_hours)
    ]
    data_dir = write_tables(tmp_path, stations=stations, readings=rows)
    query = f"FROM ({thermometers.NEIGHBOUR_DIFFERENCES_SQL}) WHERE station_id < neighbour_id"
    differences_df = link_differences(
        make_df(spark, "readings", rows), make_df(spark, "stations", stations)
    )
    assert (expected := sql_rows(query, data_dir))
    assert_same_rows(collect_rows(differences_df), expected)
