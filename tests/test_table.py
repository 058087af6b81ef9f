"""Tests for atomic table writes, scratch storage and concurrent actions."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from aneroid.sources.files import Folder
from aneroid.sources.keys import KeySet
from aneroid.sources.overlap import run_concurrently
from aneroid.sources.scratch import (
    CHECKPOINT_CONF_KEY,
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
)
from aneroid.sources.table import MergeTable, Table
from tests.support import at, sorted_rows

SCHEMA = "time timestamp, amount bigint"
FIRST, SECOND = date(2024, 1, 1), date(2024, 1, 2)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        [(at(hours=hours), amount) for hours, amount in pairs], SCHEMA
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, tmp_path / "a table", SCHEMA, "time")
    table.append(rows((0, 1), (23.9, 2), (24, 3)))
    return table


def collect_amounts(rows) -> list[int]:
    return [amount for (amount,) in sorted_rows(rows, "amount")]


def test_missing_table_reads_as_empty_dataframe_with_schema(spark, tmp_path):
    empty_df = Table(spark, tmp_path / "absent", SCHEMA, "time").read()
    assert (empty_df.dtypes, empty_df.count()) == (
        [("time", "timestamp"), ("amount", "bigint")],
        0,
    )


def test_partition_overwrite_preserves_other_partitions_and_existing_snapshots(
    table, rows
):
    snapshot_df = table.read()
    unchanged_parts = table.parts()[SECOND]
    table.replace(rows((1, 9)), {FIRST})
    assert (collect_amounts(table.read()), collect_amounts(snapshot_df)) == (
        [3, 9],
        [1, 2, 3],
    )
    assert table.parts()[SECOND] == unchanged_parts
    table.replace(rows(), {FIRST})
    assert collect_amounts(table.read()) == [3]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        f"date={FIRST}"
    ] * 2


def test_replace_from_preserves_rows_before_cutoff(table, rows):
    table.replace_from(rows((1, 8), (12, 9)), at(hours=12))
    assert collect_amounts(table.read()) == [1, 9]


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows((0, 7), (24, 0)).withColumn(
        "amount", F.expr("IF(amount > 0, amount, raise_error('lost'))")
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, rebalance=False)
    table.append(rows((0, 4)))
    assert collect_amounts(table.read()) == [1, 2, 3, 4]


def test_direct_parquet_read_fails_instead_of_returning_replaced_rows(
    spark, table, rows
):
    table.replace(rows((1, 9)))
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_upsert_rewrites_only_parts_with_matching_keys(table, rows):
    [unchanged_part] = table.parts()[FIRST]
    table.append(rows((1, 4), (2, 5), (3, 6)))
    table.upsert(rows((30, 4)), KeySet(rows((0, 4), (0, 5)), ["amount"]))
    assert (
        collect_amounts(table.read({FIRST})),
        collect_amounts(table.read({SECOND})),
    ) == ([1, 2, 6], [3, 4])
    assert unchanged_part in table.parts()[FIRST]


def test_append_is_idempotent_per_label(table, rows):
    for label in ("load-1", "load-11", "load-1"):
        table.append(rows((0, 5)), label)
    assert collect_amounts(table.read()) == [1, 2, 3, 5, 5]
    with pytest.raises(ValueError, match="label"):
        table.append(rows(), "load*")


def test_merge_table_compaction_limits_part_count_and_preserves_totals(table, rows):
    totals_table = MergeTable(
        table, lambda df: df.groupBy("time").agg(F.sum("amount").alias("amount")), 2
    )
    unchanged_parts = table.parts()[SECOND]
    for batch_id in range(4):
        totals_table.add(rows((0, 10)), f"load-{batch_id}")
        assert len(table.parts()[FIRST]) <= 2
    assert collect_amounts(totals_table.read()) == [2, 3, 41]
    assert table.parts()[SECOND] == unchanged_parts


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_CONF_KEY) in path for path in files)


def test_checkpointer_keeps_only_latest_checkpoint_and_discard_rejects_other_folders(
    spark, tmp_path
):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_CONF_KEY))
    checkpointer = IterationCheckpointer()
    df = spark.range(3)
    existing_paths = set(checkpoint_dir.iterdir())
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id + 1 AS id"))
    assert sorted_rows(df) == [(3,), (4,), (5,)]
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).discard()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONF_KEY):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_run_concurrently_inherits_local_properties_and_waits_for_all_actions_before_raising(
    spark,
):
    spark_context = spark.sparkContext
    completed_counts = []
    spark_context.setLocalProperty("purpose", "trial")
    results = run_concurrently(
        spark, lambda: 1, lambda: spark_context.getLocalProperty("purpose")
    )
    spark_context.setLocalProperty("purpose", None)
    assert results == [1, "trial"]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            lambda: 1 / 0,
            lambda: completed_counts.append(spark.range(3).count()),
        )
    assert completed_counts == [3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
