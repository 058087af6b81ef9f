"""Lookups and appends avoid unnecessary scans. Payloads are synthetic test data."""

from pathlib import Path
from unittest.mock import PropertyMock, patch

import duckdb
import pytest
from pyspark.sql import Observation

from aneroid.jobs.ingest import ingest_attempts
from aneroid.jobs.uploads import append_uploads
from aneroid.schemas import CYCLE_KEY
from aneroid.sources.cycle_calendar import CycleDateIndex
from aneroid.sources.keys import KeySet
from aneroid.sources.readings import ROW_GROUP_CONF_KEY, ReadingsTable
from aneroid.sources.scratch import materialize_with_count
from aneroid.sources.table import DEFAULT_PARTITION_DATE, Table
from aneroid.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_cycle_attempts,
    make_df,
    make_reading,
    count_scanned_rows,
    sorted_rows,
)

STATIONS, CYCLES = 500, 4 * 144


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory) -> ReadingsTable:
    """Create four days of readings for even station IDs, with 4,000 rows per row group."""
    session = spark.newSession()
    session.conf.set(ROW_GROUP_CONF_KEY, 4000)
    table = Warehouse(session, tmp_path_factory.mktemp("fleet")).readings
    table.append(
        session.range(STATIONS * CYCLES).selectExpr(
            "id",
            f"id % {STATIONS} * 2 AS station_id",
            f"id div {STATIONS} AS cycle_id",
            "xxhash64(id) AS upload_id",
            f"timestamp_seconds({int(at(0).timestamp())} + cycle_id * 600) AS created_at",
        )
    )
    return table


def test_station_lookup_skips_most_row_groups(readings):
    matched_df = readings.lookup("station_id", [400])
    assert matched_df.count() == CYCLES
    assert count_scanned_rows(matched_df) < 0.06 * STATIONS * CYCLES
    assert (
        readings.lookup("station_id", [0, 400], at(days=1), at(days=2)).count()
        == 2 * 144
    )


def test_bloom_filters_skip_row_groups_that_min_max_stats_cannot(readings):
    assert count_scanned_rows(readings.lookup("station_id", [401])) == 0
    upload_id = readings.lookup("id", [123_456]).first().upload_id
    assert 0 < count_scanned_rows(readings.lookup("upload_id", [upload_id])) <= 4 * 4000
    parquet_glob = Path(readings.data_path, "*", "*", "*.parquet")
    sql = "SELECT DISTINCT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset > 0"
    columns = duckdb.connect().execute(sql, [str(parquet_glob)]).fetchall()
    assert sorted(columns) == [("id",), ("station_id",), ("upload_id",)]
    with pytest.raises(ValueError, match="looked up by"):
        readings.lookup("created_at", [0])


def test_lookup_of_old_and_new_cycles_skips_intermediate_cycles(readings):
    keys = readings.spark.createDataFrame(
        [(0, 3), (998, 3), (0, 575), (998, 575)], CYCLE_KEY
    )
    matched_df = readings.matching(KeySet(keys, CYCLE_KEY))
    assert matched_df.count() == 4
    assert count_scanned_rows(matched_df) <= STATIONS * CYCLES / 2


def test_lookup_of_sparse_cycle_ids_returns_all_matches(readings):
    keys = readings.spark.range(-3000, 3000, 50).selectExpr(
        "4L AS station_id", "id AS cycle_id"
    )
    assert readings.matching(KeySet(keys, CYCLE_KEY)).count() == 12


def test_cycle_date_index_returns_all_partitions_including_preexisting(spark, tmp_path):
    schema = "cycle_id bigint, time timestamp"

    def make_cycles_df(*pairs: tuple[int, int]):
        return spark.createDataFrame(
            [(cycle_id, at(days=day)) for cycle_id, day in pairs], schema
        )

    def expected_dates(*day_offsets: int) -> set:
        return {
            DEFAULT_PARTITION_DATE,
            *[at(days=offset).date() for offset in day_offsets],
        }

    table = Table(spark, tmp_path / "cycles", schema, "time")
    table.append(make_cycles_df((0, 0), (144, 1), (-1, 2), (2**62, 3)))
    index = CycleDateIndex(table)
    assert index.dates(make_cycles_df((0, 0))) is None
    for batch_df in (
        make_cycles_df((288, 2)),
        make_cycles_df((0, 9), (0, 9)),
        make_cycles_df(),
    ):
        index.enter(batch_df, "time")
    assert index.dates(make_cycles_df((0, 5))) == expected_dates(0, 9)
    assert index.dates(make_cycles_df((-1, 5), (2**62, 5)), "time") == expected_dates(
        2, 3, 5
    )
    assert (
        index.dates(make_cycles_df((10_000, 0)))
        == index.dates(make_cycles_df())
        == expected_dates()
    )


def test_append_does_not_count_or_rescan_written_rows(spark, warehouse):
    attempts = make_df(
        spark,
        "attempts",
        make_cycle_attempts(1, [20], [20], [20])
        + make_cycle_attempts(2, [20], [20], [20]),
    )
    uploads = make_df(
        spark, "uploads", [dict(upload_id=1, station_id=1, cycle_id=3, body="")]
    )
    with patch.object(type(attempts), "count", side_effect=AssertionError("counted")):
        with patch.object(
            ReadingsTable, "_scan_folders", side_effect=AssertionError("read")
        ):
            ingest_attempts(warehouse, attempts)
        append_uploads(warehouse, uploads)
    assert sorted_rows(warehouse.readings.read(), "id", "cycle_id") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_count_falls_back_to_files_when_observed_metrics_are_missing(spark):
    with patch.object(Observation, "get", PropertyMock(return_value={})):
        assert materialize_with_count(spark.range(10), "id < 7")[1] == 7


def test_nonempty_writes_record_commit_stats(spark, warehouse):
    assert warehouse.readings.receipts().isEmpty()
    initial_df = make_df(
        spark, "readings", [make_reading(n, at(n)) for n in range(1, 6)]
    )
    warehouse.readings.append(initial_df)
    warehouse.readings.append(initial_df.limit(0))
    updates_df = make_df(spark, "readings", [make_reading(1, at(days=2))])
    warehouse.readings.upsert(updates_df, KeySet(initial_df.filter("id < 3"), ["id"]))
    assert sorted_rows(warehouse.readings.receipts()) == [
        (1, 5, 1, 5, at(1), at(5)),
        (3, 4, 1, 5, at(3), at(days=2)),
    ]
