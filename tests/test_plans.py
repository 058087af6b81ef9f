"""Check that the physical plans of the main queries scale to large inputs."""

import re

import pytest

from aneroid.plans import cycles, downsampling, series, summaries


@pytest.fixture
def plan(spark, awkward_dir, capsys):
    def explain(query) -> str:
        query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_rollup_prunes_columns_and_partially_aggregates_before_shuffle(plan):
    rollup_plan = plan(summaries.rollup_daily)
    columns = re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", rollup_plan)[1])
    assert columns == [
        "ds1820_temp",
        "am2302_humidity",
        "bmp180_pressure",
        "created_at",
    ]
    assert (
        count_nodes(rollup_plan, "HashAggregate") == 2 and "partial_sum" in rollup_plan
    )


def test_time_range_filter_is_pushed_down_to_scan(plan):
    pushed_filters = re.search(r"PushedFilters: (.*)", plan(summaries.time_range))[1]
    assert (
        "GreaterThan(created_at" in pushed_filters
        and "LessThanOrEqual(created_at" in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [cycles.ingest, cycles.reconcile_cycles, cycles.deviation_flag]
)
def test_cleaning_uses_one_scan_one_shuffle_and_no_python_udfs(plan, query):
    cleaning_plan = plan(query)
    assert (
        count_nodes(cleaning_plan, "Scan"),
        count_nodes(cleaning_plan, "Exchange"),
    ) == (1, 1)
    assert "Python" not in cleaning_plan
    assert (
        "payload"
        not in cleaning_plan[
            re.search(r"^\(\d+\) Exchange", cleaning_plan, re.M).start() :
        ]
    )


def test_signed_and_standard_readings_share_one_scan_without_join(plan):
    signed_plan = plan(cycles.ingest_signed)
    assert count_nodes(signed_plan, "Scan") == 1 and "Join" not in signed_plan


def test_filtering_readings_does_not_duplicate_aggregate_or_decode_expressions(plan):
    ingest_plan = plan(cycles.ingest)
    assert (ingest_plan.count("aggregate("), ingest_plan.count("crc=")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        downsampling.downsample,
        downsampling.station_stats,
        series.rolling_day_stats,
        series.pressure_tendency,
    ],
)
def test_windows_are_partitioned_by_segment(plan, query):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", plan(query)
    )
    assert windows and all("_segment" in window for window in windows)


def test_stuck_value_detection_filters_before_explode(plan):
    nodes = re.findall(r"^\(\d+\) (\w+)", plan(series.stuck_sensor_runs), re.MULTILINE)
    pre_explode_nodes = nodes[: nodes.index("Generate")]
    assert (pre_explode_nodes.count("Exchange"), pre_explode_nodes.count("Sort")) == (
        1,
        1,
    )
    assert "Filter" in pre_explode_nodes[pre_explode_nodes.index("Window") :]
