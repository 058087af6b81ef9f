"""Tests that segmenting a series changes how work is partitioned without affecting results."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aneroid.operators.asof import AsOfInput, asof_join
from aneroid.operators.runs import find_runs
from aneroid.operators.segments import SEGMENT, RunningAggregate, SegmentedSeries
from aneroid.operators.skew import (
    find_skewed_keys,
    join_many_to_many,
    lookup,
    prepare_for_skew_join,
)
from tests.support import assert_same_rows, at, collect_rows


def unsegmented_window():
    return Window.partitionBy("name").orderBy("time", "id")


@pytest.fixture(
    scope="module", params=[25, 600], ids=["tiny segments", "long segments"]
)
def rows(request):
    rng = Random(request.param)
    names = ["heavy"] * 6 + [None, None, "a", "b"]
    values = [1] * 7 + [2, None]
    return [
        (rng.choice(names), at(rng.randrange(5)), n, rng.choice(values))
        for n in range(request.param)
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(
        rows, "name string, time timestamp, id long, value long"
    ).cache()


@pytest.fixture(scope="module")
def series(table):
    return SegmentedSeries(table, ["name"], ["time", "id"])


def test_rank_matches_unsegmented_window(table, series):
    partition_window = Window.partitionBy("name")
    expected = table.select(
        "id",
        F.row_number().over(unsegmented_window()),
        F.count("*").over(partition_window),
    )
    assert_same_rows(
        collect_rows(series.rank(table), "id", "n", "total_rows"),
        collect_rows(expected),
    )


def test_running_aggregates_match_unsegmented_windows(table, series):
    value_expr = F.expr("value * pmod(id * 37, 101)")
    actual = series.running(
        table,
        total=RunningAggregate(F.sum, value_expr),
        record=RunningAggregate(F.max, value_expr, include_own_row=False),
        ahead=RunningAggregate(F.min, value_expr, from_the_end=True),
    )
    expected = table.select(
        "id",
        F.sum(value_expr).over(unsegmented_window()),
        F.max(value_expr).over(
            unsegmented_window().rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.min(value_expr).over(
            unsegmented_window().rowsBetween(0, Window.unboundedFollowing)
        ),
    )
    assert_same_rows(
        collect_rows(actual, "id", "total", "record", "ahead"), collect_rows(expected)
    )


def test_sliding_frames_span_segment_boundaries(table, series):
    def add_neighbor_ids(rows, window):
        return rows.withColumn(
            "near", F.collect_list("id").over(window.rowsBetween(-3, 3))
        )

    actual = series.sliding(table, 3, add_neighbor_ids)
    assert_same_rows(
        collect_rows(actual, "id", "near"),
        collect_rows(add_neighbor_ids(table, unsegmented_window()), "id", "near"),
    )


@pytest.mark.parametrize("min_length", [1, 4])
def test_runs_are_merged_across_segment_boundaries(rows, table, series, min_length):
    expected = []
    for name in {row[0] for row in rows}:
        group_rows = sorted(row[1:] for row in rows if row[0] == name)
        for value, run in (
            (value, list(run)) for value, run in groupby(group_rows, lambda row: row[2])
        ):
            ids = [row[1] for row in run]
            if len(run) >= min_length:
                expected.append(
                    (
                        name,
                        value,
                        ids[0],
                        ids[-1],
                        len(run),
                        run[-1] == group_rows[-1],
                        max(ids),
                    )
                )
    runs = find_runs(
        series, table.withColumn("top", F.col("id")), "value", min_length, ["top"]
    )
    columns = [
        "name",
        "value",
        "first.id AS a",
        "last.id AS b",
        "run_length",
        "is_final",
        "top",
    ]
    assert_same_rows(collect_rows(runs.selectExpr(*columns)), expected)


def test_skewed_key_with_identical_timestamps_is_split_evenly(spark):
    table = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "timestamp(0) AS time", "id"
    )
    assert len(find_skewed_keys(table, ["key"])) == 1
    segment_sizes = (
        SegmentedSeries(table, ["key"], ["time", "id"])
        .label(table)
        .groupBy("key", SEGMENT)
        .count()
    )
    avg_partition_size = 90_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert segment_sizes.select(F.max("count")).first()[0] < avg_partition_size / 2


@pytest.mark.parametrize("how", ["left", "semi", "anti"])
def test_salted_lookup_matches_broadcast_lookup(spark, table, how):
    labels = spark.createDataFrame(
        [("heavy", 1), (None, 2), ("c", 3)], "name string, label int"
    )
    salted = lookup(table, labels, ["name"], ["id"], how, broadcast_rows=2)
    assert_same_rows(
        collect_rows(salted), collect_rows(lookup(table, labels, ["name"], ["id"], how))
    )


def test_many_to_many_join_distributes_skewed_key_across_tasks(spark):
    left, right = (
        spark.range(100).selectExpr("id div 90 AS key", f"id AS {alias}")
        for alias in "ab"
    )
    pairs = join_many_to_many(left, right, ["key"], spread_by="a", task_pairs=100)
    assert_same_rows(collect_rows(pairs), collect_rows(left.join(right, "key")))
    partition_sizes = pairs.groupBy(F.spark_partition_id()).count()
    assert partition_sizes.select(F.max("count")).first()[0] < 90 * 90 / 3


def test_aqe_splits_skewed_join_with_prepared_aggregate(spark, capsys):
    skew_session = spark.newSession()
    skew_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skew_session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    skew_session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    facts = skew_session.range(200_000).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key", "id"
    )
    joined = facts.join(
        prepare_for_skew_join(facts.groupBy("key").count()), "key"
    ).select(F.sum("id"))
    joined.collect()
    joined.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize("direction", ["backward", "forward", "nearest"])
def test_asof_join_matches_brute_force_search(spark, direction):
    rng = Random(3)
    probes, samples = (
        [(rng.randrange(2), at(rng.randrange(90)), n) for n in range(60)] for _ in "ab"
    )
    signs = {"backward": [-1], "forward": [1], "nearest": [-1, 1]}[direction]

    def find_best_match(key, time):
        candidates = [
            ((sample_time - time).total_seconds() / 60, n)
            for sample_key, sample_time, n in samples
            if sample_key == key
        ]
        within_tolerance = [
            (abs(gap), gap, n)
            for gap, n in candidates
            if any(0 <= gap * s <= 3 for s in signs)
        ]
        return min(within_tolerance)[2] if within_tolerance else None

    join_inputs = [
        AsOfInput(
            spark.createDataFrame(side, "key int, time timestamp, id int"), "time", "id"
        )
        for side in (probes, samples)
    ]
    matched = asof_join(*join_inputs, ["key"], direction, tolerance=180_000_000)
    expected = [(n, find_best_match(key, time)) for key, time, n in probes]
    assert_same_rows(
        collect_rows(matched.selectExpr("id", "match.id AS other")), expected
    )
