"""Tests for rollups and downsampling through the Python and SQL APIs."""

import math
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from aneroid.functions.moments import METRIC_TERMS
from aneroid.operators import rollups
from aneroid.operators.downsample import downsample, with_total_count
from aneroid.schemas import METRICS
from aneroid.sources import catalog
from aneroid.sources.inputs import load
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_reading,
    collect_rows,
    sorted_rows,
)

HISTORY = [
    make_reading(1, at(0), 10, am2302_humidity=40, bmp180_pressure=1000),
    make_reading(2, at(50), 20, bmp180_pressure=1010),
    make_reading(3, at(50, hours=23), 30, am2302_humidity=60),
    make_reading(4, at(days=2), None, am2302_humidity=50, bmp180_pressure=990),
]
EXPECTED_DAILY_ROWS = [
    (at(0), 20, pytest.approx(math.sqrt(200 / 3)), 50, 10, 1005, 5),
    (at(days=2), None, None, 50, 0, 990, 0),
]


@pytest.fixture
def history(spark):
    return make_df(spark, "readings", HISTORY)


def evenly_spaced(spark, count: int, minutes: int = 10):
    return make_df(
        spark,
        "readings",
        [make_reading(n, at(n * minutes), n) for n in range(count, 0, -1)],
    )


def test_daily_rollup_ignores_nulls_per_metric_and_sorts_by_day(history):
    assert collect_rows(rollups.rollup_daily(history)) == EXPECTED_DAILY_ROWS


def test_hourly_rollup_window_start_is_inclusive(history):
    assert collect_rows(rollups.rollup_hourly(history))[:2] == [
        (at(0), 15, 5, 40, 0, 1005, 5),
        (at(hours=23), 30, 0, 60, 0, None, None),
    ]


def test_daily_rollup_uses_time_zone_for_day_boundaries(history):
    daily_df = rollups.rollup_daily(history, zone="Europe/Berlin")
    assert collect_rows(daily_df, "day", "temp_avg")[:2] == [
        (at(hours=-1), 15),
        (at(hours=23), 30),
    ]
    catalog.create_temp_views(history, zone="Europe/Berlin")
    assert collect_rows(history.sparkSession.table("weather_daily")) == collect_rows(
        daily_df
    )


def test_hourly_rollup_keeps_repeated_dst_hours_separate(spark):
    times = [datetime(2024, 10, 27, hour, tzinfo=UTC) for hour in (0, 1)]
    readings = make_df(
        spark, "readings", [make_reading(n, time) for n, time in enumerate(times)]
    )
    hourly_df = rollups.rollup_hourly(readings, zone="Europe/Berlin")
    assert collect_rows(hourly_df, "hour") == [(time,) for time in times]


def test_time_range_excludes_start_and_includes_end(history):
    assert sorted_rows(rollups.time_range(history, at(0), at(50, hours=23)), "id") == [
        (2,),
        (3,),
    ]
    assert sorted_rows(rollups.time_range(history, end=datetime(2024, 1, 1)), "id") == [
        (1,)
    ]


def test_time_range_supports_bound_before_gregorian_cutover(spark):
    start_time = datetime(1000, 1, 1, tzinfo=UTC)
    readings = make_df(
        spark,
        "readings",
        [make_reading(1, start_time), make_reading(2, start_time.replace(day=2))],
    )
    assert collect_rows(rollups.time_range(readings, start=start_time), "id") == [(2,)]


def test_metric_stats_match_builtin_aggregates(spark, fleet_dir):
    readings = load(spark, fleet_dir, "readings")
    metric_columns = [F.col(column).cast("double") for column in METRICS.values()]
    expected_df = readings.groupBy("station_id").agg(
        F.count("*"),
        *[
            agg_fn(column)
            for column in metric_columns
            for agg_fn in (F.avg, F.stddev_pop)
        ],
    )
    assert_same_rows(
        collect_rows(rollups.metric_stats(readings, ["station_id"])),
        collect_rows(expected_df),
    )


def test_metric_sums_do_not_overflow_for_trillions_of_extreme_readings(spark):
    extreme_readings = make_df(
        spark,
        "readings",
        [make_reading(1, at(0), 999.999), make_reading(2, at(0), 999.997)],
    )
    scaled_columns = {name: F.col(name) * 4_000_000_000_000 for name in METRIC_TERMS}
    stats_df = rollups.finalize_stats(
        rollups.metric_sums(extreme_readings, []).withColumns(scaled_columns)
    )
    assert collect_rows(stats_df, "temp_avg", "temp_dev") == [
        pytest.approx((999.998, 0.001), rel=1e-12)
    ]


@pytest.mark.parametrize(
    ("count", "quantiles", "sizes", "middles"),
    [
        (10, 4, [2, 3, 3, 2], [1, 4, 7, 9]),
        (9, 4, [2, 3, 3, 1], [1, 4, 7, 9]),
        (11, 5, [1, 2, 2, 2, 2, 2], [1, 2, 4, 6, 8, 10]),
        (3, 4, [1, 1, 1], [1, 2, 3]),
        (10, 2, [9, 1], [5, 10]),
        (10, -3, [9, 1], [5, 10]),
        (10, None, [9, 1], [5, 10]),
        (0, 4, [], []),
    ],
)
def test_downsample_groups_consecutive_rows_into_equal_width_buckets(
    spark, count, quantiles, sizes, middles
):
    readings = evenly_spaced(spark, count)
    expected_times = [at(10 * midpoint) for midpoint in middles]
    downsampled_df = downsample(readings, quantiles)
    assert collect_rows(downsampled_df, "row_count", "time") == list(
        zip(sizes, expected_times, strict=True)
    )

    readings.createOrReplaceTempView("evenly_spaced")
    catalog.register_downsample(spark, "evenly_spaced")
    sql_df = spark.sql(
        f"FROM weather_quantiles({'NULL' if quantiles is None else quantiles})"
    )
    assert collect_rows(sql_df) == collect_rows(
        downsampled_df.drop("bucket", "row_count")
    )


def test_downsample_breaks_timestamp_ties_by_id(spark):
    downsampled_df = downsample(evenly_spaced(spark, 10, minutes=0), 4)
    assert collect_rows(downsampled_df, "temp_avg") == [(1.5,), (4,), (7,), (9.5,)]


def test_downsample_raises_on_too_few_readings_unless_clamped(spark):
    readings = evenly_spaced(spark, 2)
    with pytest.raises(
        PySparkException, match="too few readings to downsample: 2 for 4 quantiles"
    ):
        downsample(readings, 4).collect()
    assert collect_rows(downsample(readings, 4, clamp=True), "bucket") == [(1,), (2,)]


def test_total_count_includes_rows_with_null_metrics(history):
    assert collect_rows(with_total_count(history), "total_rows") == [(4,)] * 4


def test_sql_objects_reflect_table_updates_and_can_be_recreated(
    spark, history, warehouse
):
    namespace = f"test_{uuid.uuid4().hex}"
    other_session = spark.newSession()
    catalog.create_views(warehouse.readings, namespace)
    assert other_session.table(f"{namespace}.weather_daily").count() == 0
    warehouse.readings.append(history.filter("id < 3"))
    assert other_session.table(f"{namespace}.weather").count() == 2
    warehouse.readings.replace(history)
    assert (
        collect_rows(other_session.table(f"{namespace}.weather_daily"))
        == EXPECTED_DAILY_ROWS
    )

    start_time_arg = "start_time => TIMESTAMP '2024-01-01 00:50:00Z'"
    other_session.sql(f"USE {namespace}")
    downsampled_df = other_session.sql(f"FROM weather_quantiles(3, {start_time_arg})")
    assert collect_rows(downsampled_df, "time") == [(at(50, hours=23),), (at(days=2),)]
    with pytest.raises(PySparkException, match="too few readings"):
        other_session.sql(f"FROM weather_quantiles(4, {start_time_arg})").collect()

    for name in (namespace, f"{namespace}_again"):
        catalog.create_views(warehouse.readings, name)
        assert spark.table(f"{name}.weather_hourly").count() == 3


def test_view_creation_runs_no_jobs_and_bounded_query_prunes_partitions(
    spark, history, warehouse
):
    warehouse.readings.append(history)
    for file in Path(warehouse.root).glob("**/date=2024-01-03/*.parquet"):
        file.write_text("deliberately corrupted for the test")
    namespace = f"test_{uuid.uuid4().hex}"
    spark.sparkContext.setJobGroup(namespace, "setting up")
    catalog.create_views(warehouse.readings, namespace)
    catalog.create_temp_views(warehouse.readings.read_dated())
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(namespace) == []
    other_session = spark.newSession()
    other_session.sql(f"USE {namespace}")
    for session in (spark, other_session):
        downsampled_df = session.sql(
            "FROM weather_quantiles(2, NULL, TIMESTAMP '2024-01-01 23:59:00Z')"
        )
        assert len(downsampled_df.collect()) == 2
