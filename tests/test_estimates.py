"""Tests that the approximate queries stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from aneroid.operators import sketches
from aneroid.plans import estimates
from aneroid.plans.decoding import DECODED
from aneroid.plans.statements import ATTEMPTS_SQL, METRIC_VALUES_SQL, READINGS_SQL
from tests.support import (
    at,
    make_cycle_attempts,
    make_df,
    make_reading,
    collect_rows,
    sql_rows,
)


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_quantile(
    value, sorted_values: list, quantile: float, rank_error: float
) -> None:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + rank_error) * len(sorted_values)
    assert upper_rank >= (quantile - rank_error) * len(sorted_values)


def test_approx_downsample_has_near_equal_buckets_and_exact_aggregates(spark, data_dir):
    readings = sql_rows(
        f"SELECT created_at, ds1820_temp FROM {READINGS_SQL} ORDER BY 1", data_dir
    )
    timestamps, offset = [timestamp for timestamp, _ in readings], 0
    buckets = collect_rows(estimates.approx_downsample(spark, data_dir))
    assert [bucket[0] for bucket in buckets] == list(range(1, 101))
    for bucket_no, end_time, row_count, temp_avg, *_ in buckets:
        assert_near_quantile(end_time, timestamps, bucket_no / 100, 0.002)
        assert offset + row_count == bisect_right(timestamps, end_time)
        temps = [
            temp
            for _, temp in readings[offset : offset + row_count]
            if temp is not None
        ]
        assert temp_avg == (
            pytest.approx(float(sum(temps) / len(temps))) if temps else None
        )
        offset += row_count
    assert offset == len(timestamps)


def test_approx_downsample_returns_empty_buckets_for_small_input(spark):
    downsampled_df = sketches.approx_downsample(
        make_df(spark, "readings", [make_reading(1, at(0))]), buckets=3
    )
    assert collect_rows(downsampled_df, "end_time", "row_count") == [
        (at(0), 1),
        (at(0), 0),
        (at(0), 0),
    ]


def test_quantiles_from_stored_sketches_are_within_tolerance(spark, data_dir):
    query = f"""
        SELECT grain, date_trunc(grain, day), metric, list(value::DOUBLE ORDER BY value)
        FROM (SELECT *, unnest(['day', 'week']) AS grain FROM {METRIC_VALUES_SQL}) GROUP BY ALL"""
    values_by_group = {row[:3]: row[3] for row in sql_rows(query, data_dir)}
    rows = collect_rows(estimates.approx_value_quantiles(spark, data_dir))
    assert {row[:3]: row[3] for row in rows} == {
        key: len(values) for key, values in values_by_group.items()
    }
    for row in rows:
        for value, quantile in zip(row[4:], (0.01, 0.25, 0.5, 0.75, 0.99), strict=True):
            assert_near_quantile(value, values_by_group[row[:3]], quantile, 0.005)


def test_distinct_counts_from_stored_sketches_are_within_tolerance(spark, data_dir):
    query = f"""
        SELECT grain, date_trunc(grain, observed_at),
            count(DISTINCT station_id), count(DISTINCT (station_id, cycle_id))
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM {ATTEMPTS_SQL}) GROUP BY ALL"""
    expected = {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2)
        for row in sql_rows(query, data_dir)
    }
    rows = collect_rows(estimates.approx_active_stations(spark, data_dir))
    assert {row[:2]: row[2:] for row in rows} == expected


def test_frequent_failures_includes_all_heavy_hitters_and_excludes_rare_payloads(
    spark, data_dir
):
    query = f"""
        SELECT sensor_ord, payload, count(*), (sum(count(*)) OVER (PARTITION BY sensor_ord))::BIGINT
        FROM {DECODED} WHERE sensor_ord IN (1, 2, 3) AND NOT parsed AND payload IS NOT NULL
        GROUP BY 1, 2"""
    exact_counts = {row[:2]: row[2:] for row in sql_rows(query, data_dir)}
    approx_counts = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_frequent_failures(spark, data_dir))
    }
    assert set(approx_counts) >= {
        key for key, (count, total) in exact_counts.items() if count >= 0.01 * total
    }
    for key, (estimate, failed_total) in approx_counts.items():
        count, total = exact_counts[key]
        assert failed_total == total
        assert count >= 0.005 * total
        assert abs(estimate - count) <= 0.005 * total


def test_finds_frequent_failure_among_many_long_distinct_payloads(spark):
    # The error payloads are synthetic.
    payloads = [f"{'trace ' * 2000}{n if n % 100 else 'common'}" for n in range(3000)]
    failures_df = sketches.frequent_failures(
        make_df(spark, "attempts", 2 * make_cycle_attempts(1, payloads))
    )
    assert collect_rows(failures_df) == [(1, payloads[0], 30, 3000)]
