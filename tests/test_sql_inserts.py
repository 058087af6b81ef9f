"""Tests for SQL inserts and jobs writing to one table. Payloads and form bodies are synthetic."""

import uuid
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from aneroid.jobs.compaction import compact_readings
from aneroid.jobs.ingest import import_history, ingest_attempts
from aneroid.jobs.sql import run_sql
from aneroid.jobs.uploads import append_uploads
from aneroid.sources import catalog
from aneroid.sources.keys import KeySet
from aneroid.sources.warehouse import Warehouse
from tests.support import (
    at,
    make_cycle_attempts,
    make_df,
    make_reading,
    collect_rows,
    sorted_rows,
    run_with_failures_before_writes,
)

INSERT_WITH_TIMESTAMP_SQL = (
    "INSERT INTO weather (station_id, ds1820_temp, created_at) VALUES "
)


def timestamp_literal(day: int, hour: int = 0) -> str:
    return f"TIMESTAMP '2024-01-{day:02d} {hour:02d}:00:00Z'"


@pytest.fixture
def namespace(spark, warehouse) -> str:
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_views(warehouse.readings, name)
    import_history(warehouse, make_df(spark, "readings", [make_reading(70, at(0), 10)]))
    return name


@pytest.fixture
def session(spark, namespace):
    def create_session() -> SparkSession:
        new_session = spark.newSession()
        new_session.sql(f"USE {namespace}")
        return new_session

    return create_session


def test_inserts_are_immediately_visible_to_all_readers(session, warehouse):
    write_session, read_session = session(), session()
    for count, temp in enumerate((20, 30), start=2):
        write_session.sql(
            f"{INSERT_WITH_TIMESTAMP_SQL} (1, {temp}, {timestamp_literal(1)})"
        )
        assert (
            read_session.table("weather").count()
            == warehouse.readings.read().count()
            == count
        )
        for view in ("weather_daily", "weather_hourly"):
            assert collect_rows(read_session.table(view), "temp_avg") == [
                (5 + temp / 2,)
            ]
    write_session.sql("INSERT INTO weather (ds1820_temp) VALUES (1), (1), (1)")
    quantiles = read_session.sql("FROM weather_quantiles(7)")
    assert sorted_rows(quantiles, "temp_avg") == [(1,), (1,), (1,), (10,), (20,), (30,)]
    assert (
        read_session.sql(f"FROM weather_quantiles(4, {timestamp_literal(2)})").count()
        == 3
    )
    assert warehouse.readings_between(start=at(days=1)).count() == 3
    assert warehouse.readings.read({date(2024, 1, 1)}).count() == 3


def test_insert_generates_id_and_timestamp_and_rounds_values(spark, namespace):
    start_time = datetime.now(UTC)
    values = "VALUES (-0.0005, 0.25), (:temp, 99.94)"
    statement = f"INSERT INTO weather (ds1820_temp, am2302_humidity) {values}"
    run_sql(spark.newSession(), namespace, statement, {"temp": 1.2345})
    read_session = spark.newSession()
    inserted = run_sql(read_session, namespace, "SELECT * FROM weather WHERE id > 70")
    assert sorted_rows(inserted, "id") == [(71,), (72,)]
    assert sorted_rows(inserted, "ds1820_temp", "am2302_humidity", "bmp180_temp") == [
        (Decimal("-0.001"), Decimal("0.3"), None),
        (Decimal("1.235"), Decimal("99.9"), None),
    ]
    [(created_at,)] = set(collect_rows(inserted, "created_at"))
    assert start_time <= created_at <= datetime.now(UTC)
    assert read_session.catalog.currentDatabase() == "default"


@pytest.mark.parametrize("ansi", [True, False])
def test_insert_with_one_overflowing_value_writes_no_rows(session, warehouse, ansi):
    write_session = session()
    write_session.conf.set("spark.sql.ansi.enabled", ansi)
    with pytest.raises(Exception, match="OVERFLOW"):
        write_session.sql(
            "INSERT INTO weather (am2302_humidity) SELECT id FROM range(0, 101, 1, 16)"
        )
    warehouse.readings.file_inserts()
    assert (
        write_session.table("weather").count() == warehouse.readings.read().count() == 1
    )


def test_loads_compaction_and_view_creation_preserve_inserts_without_reusing_ids(
    spark, session, warehouse, namespace
):
    write_session = session()
    write_session.sql(f"{INSERT_WITH_TIMESTAMP_SQL} (1, 11, {timestamp_literal(3)})")
    catalog.create_views(warehouse.readings, namespace)
    catalog.create_views(warehouse.readings, f"{namespace}_again")
    assert spark.table(f"{namespace}_again.weather_daily").count() == 2
    write_session.sql(f"{INSERT_WITH_TIMESTAMP_SQL} (1, 12, {timestamp_literal(2)})")
    attempts = make_df(spark, "attempts", make_cycle_attempts(1, [13], [13], [13]))
    run_with_failures_before_writes(lambda: ingest_attempts(warehouse, attempts))
    write_session.sql(
        f"{INSERT_WITH_TIMESTAMP_SQL} (1, 14, {timestamp_literal(2)}), (1, 14, {timestamp_literal(2)})"
    )
    compact_readings(warehouse)
    write_session.sql(
        "INSERT INTO weather (id, station_id, cycle_id, ds1820_temp) VALUES (70, 1, 5, 15)"
    )
    uploads = [
        dict(upload_id=n, station_id=1, cycle_id=n, body="ds1820_temp=16")
        for n in (5, 6)
    ]
    append_uploads(warehouse, make_df(spark, "uploads", uploads))
    expected = [(70, 10), (71, 11), (72, 12), (73, 13), (74, 14), (76, 15), (77, 16)]
    tables = write_session.table("weather"), spark.table(f"{namespace}_again.weather")
    for table in (*tables, warehouse.readings.read()):
        assert sorted_rows(table, "id", "ds1820_temp") == expected


def test_insert_directory_is_reported_unused_only_after_merge(session, warehouse):
    session().sql(f"{INSERT_WITH_TIMESTAMP_SQL} (1, 11, NULL)")
    assert warehouse.readings.unused_folders() == []
    warehouse.readings.file_inserts()
    assert ["write=sql-" in name for name in warehouse.readings.unused_folders()] == [
        True
    ]
    assert warehouse.readings.read().filter("created_at IS NULL").isEmpty()


def test_views_show_no_duplicates_while_inserts_are_merged(spark, session, warehouse):
    read_session = session()
    original_sql = spark.sql
    observed_averages = set()
    read_session.sql(f"{INSERT_WITH_TIMESTAMP_SQL} (1, 20, {timestamp_literal(1)})")

    def run_and_record_averages(statement: str):
        result = original_sql(statement)
        observed_averages.update(
            collect_rows(read_session.table("weather_hourly"), "temp_avg")
        )
        return result

    with patch.object(spark, "sql", run_and_record_averages):
        warehouse.readings.file_inserts()
    assert observed_averages == {(15,)}


def test_concurrent_insert_does_not_reuse_ids_assigned_by_job(
    spark, session, warehouse
):
    readings = warehouse.readings
    batch = make_df(spark, "readings", [make_reading(0, at(5), 11)]).drop("id")
    batch_with_ids = readings.with_new_ids(batch, ["created_at"])
    session().sql(f"{INSERT_WITH_TIMESTAMP_SQL} (2, 12, {timestamp_literal(1)})")
    readings.upsert(batch_with_ids, KeySet(batch, ["station_id", "created_at"]))
    readings.file_inserts()
    assert sorted_rows(readings.read(), "id", "ds1820_temp") == [
        (70, 10),
        (71, 11),
        (72, 12),
    ]


def test_job_commits_nothing_on_id_conflict(spark, namespace, warehouse):
    batch = make_df(spark, "readings", [make_reading(0, at(5), 11)]).drop("id")
    batch_with_ids = warehouse.readings.with_new_ids(batch, ["created_at"])
    run_sql(
        spark.newSession(),
        namespace,
        f"{INSERT_WITH_TIMESTAMP_SQL} (2, 12, {timestamp_literal(1)})",
    )
    with pytest.raises(RuntimeError, match="another writer issued ids"):
        warehouse.readings.append(batch_with_ids)
    assert sorted_rows(warehouse.readings.read(), "id", "ds1820_temp") == [
        (70, 10),
        (71, 12),
    ]


def test_merge_skips_insert_that_may_still_be_committing(session, warehouse):
    for temp in (11, 12):
        session().sql(
            f"{INSERT_WITH_TIMESTAMP_SQL} (1, {temp}, {timestamp_literal(1)})"
        )
    Path(warehouse.readings.data_path, "_temporary").mkdir()
    warehouse.readings.file_inserts()
    stored = sorted_rows(warehouse.readings.read(), "id", "ds1820_temp")
    assert stored == [(None, 12), (70, 10), (71, 11)]


def test_namespace_is_bound_to_one_warehouse(spark, namespace, tmp_path):
    other_warehouse = Warehouse(spark, tmp_path / "other")
    with pytest.raises(ValueError, match="holds .*warehouse/readings"):
        catalog.create_views(other_warehouse.readings, namespace)
    import_history(
        other_warehouse,
        make_df(spark, "readings", [make_reading(1, at(0)), make_reading(2, at(0))]),
    )
    assert spark.table(f"{namespace}.weather").count() == 1
    with pytest.raises(ValueError, match="not been set up"):
        run_sql(spark, "default", "SELECT 1")


def test_run_sql_raises_when_temp_view_shadows_table(session, namespace):
    write_session = session()
    catalog.create_temp_views(make_df(write_session, "readings", []))
    with pytest.raises(ValueError, match="hides"):
        run_sql(
            write_session,
            namespace,
            f"{INSERT_WITH_TIMESTAMP_SQL} (1, 11, {timestamp_literal(1)})",
        )


def test_warehouse_path_supports_special_characters(spark, tmp_path):
    readings = Warehouse(spark, tmp_path / "hourly 100% café").readings
    name = "odd_folder"
    catalog.create_views(readings, name)
    run_sql(
        spark.newSession(),
        name,
        f"{INSERT_WITH_TIMESTAMP_SQL} (1, 11, {timestamp_literal(1)})",
    )
    readings.append(make_df(spark, "readings", [make_reading(2, at(0))]))
    assert sorted_rows(spark.table(f"{name}.weather"), "id") == [(1,), (2,)]


def test_view_filter_prunes_date_partitions(spark, session, warehouse):
    rows = [make_reading(100 + n, at(30, hours=12 * n), n) for n in range(28)]
    warehouse.readings.append(make_df(spark, "readings", rows))
    for file in Path(warehouse.root).glob("readings/_data/*/*/*.parquet"):
        if file.parent.name != "date=2024-01-05":
            file.write_text("deliberately corrupted for the test")
    read_session = session()
    daily_df = read_session.sql(
        f"SELECT * FROM weather_daily WHERE day = {timestamp_literal(5)}"
    )
    assert {Path(name).parent.name for name in daily_df.inputFiles()} == {
        "date=2024-01-05"
    }
    assert collect_rows(daily_df, "day", "temp_avg") == [(at(days=4), 8.5)]
    read_session.sql(
        f"{INSERT_WITH_TIMESTAMP_SQL} (1, 11, {timestamp_literal(5, 12)}), (1, 50, {timestamp_literal(6)})"
    )
    hourly_df = read_session.sql(
        f"SELECT * FROM weather_hourly WHERE hour >= {timestamp_literal(5)} AND hour < {timestamp_literal(6)}"
    )
    assert collect_rows(hourly_df, "hour", "temp_avg") == [
        (at(days=4), 8),
        (at(days=4, hours=12), 10),
    ]
