"""Tests for importing station database exports. Lines are synthetic, some deliberately malformed."""

import gzip
from decimal import Decimal

import pytest

from aneroid.jobs.compaction import compact_readings
from aneroid.jobs.exports import import_exports
from aneroid.jobs.ingest import import_history
from aneroid.sources.exports import read_exports
from tests.support import (
    at,
    make_df,
    make_reading,
    collect_rows,
    sorted_rows,
    run_with_failures_before_writes,
)

MIDNIGHT = "2024-01-01 00:00:00+00"


def make_export_line(source_id="1", temp="20.5", time=MIDNIGHT, humidity=r"\N") -> str:
    return "\t".join([source_id, temp, r"\N", humidity, r"\N", "1000", time])


@pytest.fixture
def export(tmp_path):
    def write_export(name: str, *lines: str, end: str = "\n") -> str:
        path = tmp_path / "exports" / name
        content = "".join(line + end for line in lines).encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)
        return str(tmp_path / "exports")

    return write_export


def test_parses_timezone_offsets_and_rounds_values(spark, export):
    timestamps = [
        "2024-01-01 02:00:02.5+02",
        "2024-01-01 05:45:03+05:45",
        "2023-12-31 20:30:04.000001-03:30",
        "2024-01-01 00:50:01+00:49:56",
    ]
    temps = ["-0.0005", "1e2", r"\N", "999.999"]
    lines = [
        make_export_line(str(n), *fields)
        for n, fields in enumerate(zip(temps, timestamps, strict=True))
    ]
    exports_df = read_exports(spark, export("station-7.tsv", *lines, end="\r\n"))
    assert sorted_rows(
        exports_df, "station_id", "created_at", "ds1820_temp", "reason"
    ) == [
        (7, at(seconds=2.5), Decimal("-0.001"), None),
        (7, at(seconds=3), 100, None),
        (7, at(seconds=4, microseconds=1), None, None),
        (7, at(seconds=5), Decimal("999.999"), None),
    ]


def test_invalid_lines_are_quarantined_with_station_text_and_reason(warehouse, export):
    invalid_lines = {
        "1\t20.5\t20.5": "field_count",
        f"{make_export_line()}\t": "field_count",
        "": "field_count",
        make_export_line(source_id=r"\N"): "source_id",
        make_export_line(source_id="1.5"): "source_id",
        make_export_line(source_id=str(2**63)): "source_id",
        make_export_line(temp=""): "ds1820_temp",
        make_export_line(temp="NaN"): "ds1820_temp",
        make_export_line(humidity="99.95"): "am2302_humidity",
        make_export_line(time=r"\N"): "created_at",
        make_export_line(time="2024-01-01 00:00:00"): "created_at",
        make_export_line(time="2024-02-30 00:00:00+01"): "created_at",
    }
    export("notes.txt", make_export_line())
    assert (
        import_exports(
            warehouse,
            export("station_id=-3/a.txt", *invalid_lines, make_export_line("2")),
        )
        == 1
    )
    quarantined = collect_rows(
        warehouse.bad_export_lines.read(), "station_id", "bad_line", "reason"
    )
    expected = [
        (None, make_export_line(), "no_station"),
        *[(-3, *line_and_reason) for line_and_reason in invalid_lines.items()],
    ]
    assert sorted(quarantined, key=repr) == sorted(expected, key=repr)


def test_import_reassigns_conflicting_ids_and_is_idempotent(spark, warehouse, export):
    import_history(
        warehouse, make_df(spark, "readings", [make_reading(2, at(0), station_id=9)])
    )
    export("station_1.txt.gz", make_export_line("1"), make_export_line("2"), "cut off")
    export_dir = export(
        "north/station_2/dump.txt",
        make_export_line("1", "3"),
        make_export_line("1", "3"),
    )
    run_with_failures_before_writes(lambda: import_exports(warehouse, export_dir))
    columns = "id", "station_id", "source_id"
    expected = [(2, 9, None), (3, 1, 1), (4, 1, 2), (5, 2, 1)]
    assert sorted_rows(warehouse.readings.read(), *columns) == expected

    compact_readings(warehouse)
    export(
        "later/station_1.txt",
        make_export_line("1"),
        make_export_line("2"),
        make_export_line("3", "4"),
    )
    assert import_exports(warehouse, export_dir) == 1
    assert sorted_rows(warehouse.readings.read(), *columns) == [
        *expected[:2],
        (5, 2, 1),
        (6, 1, 3),
    ]
    assert warehouse.bad_export_lines.read().count() == 1


def test_extracts_station_id_with_custom_path_pattern(spark, export):
    exports_df = read_exports(
        spark, export("12.tsv", make_export_line()), r"/(\d+)\.tsv$"
    )
    assert collect_rows(exports_df, "station_id") == [(12,)]
