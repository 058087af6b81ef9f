"""End-to-end CLI tests, from input files to output files. All inputs are synthetic."""

import uuid

import pytest

from aneroid.cli import build_parser, main
from aneroid.jobs.summaries import hourly_summary
from aneroid.schemas import MEASUREMENT_TYPES
from aneroid.sources.inputs import get_table_path
from aneroid.streaming.rollups import LocalDailyRollup
from tests.support import (
    at,
    make_cycle_attempts,
    make_df,
    make_reading,
    collect_rows,
    sorted_rows,
    write_tables,
)


@pytest.fixture
def table(tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        readings=[make_reading(7, at(0), 10)],
        attempts=make_cycle_attempts(1, [-4], [-4], [-4], start=at(10)),
        uploads=[
            dict(
                upload_id=1,
                station_id=1,
                cycle_id=2,
                received_at=at(20),
                body="ds1820_temp=3",
            )
        ],
        stations=[dict(station_id=1, time_zone="America/Chicago")],
    )
    return lambda name: get_table_path(data_dir, name)


def test_batch_commands_build_and_query_warehouse(spark, warehouse, table, tmp_path):
    root = warehouse.root
    main(["import-history", table("readings"), root])
    main(["list-resends", table("uploads"), table("responses"), root])
    main(["ingest", table("attempts"), root, "--signed", "--tries", "2"])
    main(["repair", table("attempts"), root, "--signed"])
    main(["append-uploads", table("uploads"), root])
    main(["compact", root, "--dates", "2024-01-01"])
    main(["merge-spool", table("attempts"), table("spool_lines"), root])
    main(["merge-hourly", table("readings"), root, "monday"])
    main(
        [
            "rollup",
            root,
            "week",
            "--start",
            "2024-01-01",
            "--output",
            str(tmp_path / "weeks"),
        ]
    )
    main(
        ["downsample", root, "2", "--per-station", "--output", str(tmp_path / "points")]
    )
    main(
        [
            "sql",
            root,
            "SELECT temp_avg FROM weather_daily",
            "--output",
            str(tmp_path / "days"),
        ]
    )

    assert collect_rows(spark.read.parquet(str(tmp_path / "days"))) == [(3,)]
    assert sorted_rows(warehouse.readings.read(), "id", "ds1820_temp") == [
        (7, 10),
        (8, -4),
        (9, 3),
    ]
    assert (warehouse.resend.read().count(), warehouse.attempts.read().count()) == (
        1,
        3,
    )
    assert collect_rows(hourly_summary(warehouse), "temp_avg") == [(10,)]
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "weeks")), "week", "temp_avg"
    ) == [(at(0), -0.5)]
    assert sorted_rows(spark.read.parquet(str(tmp_path / "points")), "row_count") == [
        (1,),
        (2,),
    ]


def test_stream_command_processes_available_data_and_exits(spark, table, tmp_path):
    source_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "output")
    make_df(spark, "readings", [make_reading(1, at(0), 10)]).write.parquet(source_dir)
    main(["stream", "daily", source_dir, output_dir, "--stations", table("stations")])
    daily_df = LocalDailyRollup(
        spark, output_dir, stations=make_df(spark, "stations", [])
    ).result()
    assert collect_rows(daily_df, "local_date", "temp_avg") == [
        (at(days=-1).date(), 10)
    ]


def test_stream_appends_to_imported_csv_history(spark, warehouse, tmp_path):
    export_path, attempts_dir, output_dir = (
        str(tmp_path / name) for name in ("export.csv", "feed", "live")
    )
    header = ",".join(["id", *MEASUREMENT_TYPES, "created_at"])
    (tmp_path / "export.csv").write_text(
        f"{header}\n41,20.125,,,,,2024-01-01 01:00:00.25+01\n"
    )
    attempts = make_cycle_attempts(1, [21], [21], [21]) + make_cycle_attempts(
        2, [22], [22], [22], start=at(hours=2)
    )
    make_df(spark, "attempts", attempts).write.parquet(attempts_dir)

    main(["import-history", export_path, warehouse.root, "--csv-of-station", "1"])
    (tmp_path / "posts").mkdir()
    source_dirs = [str(tmp_path / "posts"), attempts_dir]
    for _ in range(2):
        main(
            [
                "stream",
                "collector",
                *source_dirs,
                output_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
    stored_rows = sorted_rows(
        warehouse.readings.read(), "id", "station_id", "ds1820_temp", "created_at"
    )
    assert stored_rows == [
        (41, 1, 20.125, at(seconds=0.25)),
        (42, 1, 21, at(seconds=5)),
        (43, 1, 22, at(hours=2, seconds=5)),
    ]


def test_applies_saved_model_to_new_readings(spark, tmp_path):
    training_dir, inference_dir, model_dir, output_dir = (
        str(tmp_path / name) for name in ("past", "later", "store", "out")
    )
    training_rows = [make_reading(n, at(n), 20, am2302_temp=22) for n in range(20)]
    make_df(spark, "readings", training_rows).write.parquet(training_dir)
    make_df(
        spark, "readings", [make_reading(30, at(days=9), None, am2302_temp=12)]
    ).write.parquet(inference_dir)
    main(["model", "impute", training_dir, model_dir, "--cutoff", "2024-01-02"])
    main(
        [
            "model",
            "impute",
            inference_dir,
            model_dir,
            "--cutoff",
            "2024-01-02",
            "--output",
            output_dir,
        ]
    )
    assert collect_rows(spark.read.parquet(output_dir), "filled_temp") == [(10,)]


def test_query_command_prints_predefined_query_result(spark, table, tmp_path, capsys):
    main(["query", "metric_stats", str(tmp_path / "tables")])
    assert "|10.0" in capsys.readouterr().out


def test_stream_command_parses_two_sources_in_order():
    args = build_parser().parse_args(
        ["stream", "upload-acks", "posts", "replies", "out"]
    )
    assert (args.feeds, args.output) == (["posts", "replies"], "out")


def test_lookup_by_station_returns_imported_and_inserted_rows(
    spark, warehouse, tmp_path
):
    (tmp_path / "exports").mkdir()
    for station_id in (1, 2):
        line = "1\t20.5\t\\N\t\\N\t\\N\t\\N\t2024-01-01 01:00:00+01\n"
        (tmp_path / "exports" / f"station-{station_id}.tsv").write_text(line)
    main(["import-exports", str(tmp_path / "exports"), warehouse.root])
    statement = "INSERT INTO weather (station_id, ds1820_temp) VALUES (2, 7)"
    main(["insert", warehouse.root, f"test_{uuid.uuid4().hex}", statement])
    main(["file-inserts", warehouse.root])
    main(
        [
            "lookup",
            warehouse.root,
            "station_id",
            "2",
            "--output",
            str(tmp_path / "found"),
        ]
    )
    result_df = spark.read.parquet(str(tmp_path / "found"))
    assert sorted_rows(result_df, "id", "source_id", "ds1820_temp") == [
        (2, 1, 20.5),
        (3, None, 7),
    ]


def test_finish_flag_flushes_json_lines_stream(spark, tmp_path, capsys):
    source_dir = tmp_path / "feed"
    make_df(spark, "attempts", make_cycle_attempts(1, [21], [21], [21])).write.json(
        str(source_dir)
    )
    (source_dir / "junk.json").write_text("no attempt")
    options = ["--format", "json", "--watermark", "5", "--finish"]
    main(["stream", "revisions", str(source_dir), str(tmp_path / "output"), *options])
    assert "|added" in capsys.readouterr().out
