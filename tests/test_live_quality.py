"""Streaming incident and bad-line handling. Lines are synthetic, some deliberately malformed."""

import json
import os
from datetime import datetime
from queue import Queue
from unittest.mock import patch

import pytest

from aneroid.functions import strict_json
from aneroid.jobs.ingest import ingest_attempts
from aneroid.operators.decode import decode
from aneroid.operators.incidents import quality_log
from aneroid.sources.feed import Feed
from aneroid.sources.spool import parse_lines
from aneroid.streaming.collector import Collector
from aneroid.streaming.job import MicroBatch
from aneroid.streaming.quality import BatchReport, LoggedIngest
from aneroid.streaming.rollups import FleetRollup
from tests.support import (
    at,
    run_with_failures_after_writes,
    make_cycle_attempts,
    make_df,
    make_reading,
    collect_rows,
    count_shuffles_with_column,
    sorted_rows,
)


def as_line(row: dict | str) -> str:
    return row if isinstance(row, str) else json.dumps(row, default=datetime.isoformat)


@pytest.fixture
def send_lines(tmp_path):
    def write_lines(table: str, *rows: dict | str) -> Feed:
        (source_dir := tmp_path / table).mkdir(exist_ok=True)
        file_index = len(list(source_dir.iterdir()))
        (file := source_dir / f"{file_index}.jsonl").write_bytes(
            "\n".join(map(as_line, rows)).encode()
        )
        os.utime(file, (at(file_index).timestamp(),) * 2)
        return Feed(str(source_dir), files_per_batch=1, file_format="json")

    return write_lines


def test_later_attempts_insert_update_and_retract_incidents(
    spark, tmp_path, send_lines
):
    reports = Queue()
    job = LoggedIngest(spark, tmp_path / "output", report=reports.put)
    first_batch = (
        make_cycle_attempts(1, [20], [20])
        + make_cycle_attempts(2, [30], [20], [20])
        + make_cycle_attempts(3, [20], [20], [20])[:1]
    )
    second_batch = (
        make_cycle_attempts(1, [], [], [20])
        + make_cycle_attempts(2, [30, 21])
        + make_cycle_attempts(3, [], [None, 20], [20])
    )
    late_attempt = make_cycle_attempts(4, [None])[0] | {"received_at": at(21)}
    for batch_id, (rows, cumulative_rows) in enumerate(
        [(first_batch, first_batch), (second_batch, first_batch + second_batch)]
    ):
        job.catch_up(
            send_lines("attempts", *rows, late_attempt, *["{"] * batch_id, "", "  ")
        )
        expected_df = quality_log(decode(make_df(spark, "attempts", cumulative_rows)))
        assert sorted_rows(job.incidents()) == sorted_rows(expected_df)
        expected_report = BatchReport(
            batch_id, len(rows) + 1, 1, batch_id, expected_df.count()
        )
        assert (
            reports.get(timeout=60)
            == sorted_rows(job.batch_reports())[-1]
            == expected_report
        )
    assert sorted_rows(job.problems(), "cycle_id", "incident") == [
        (None, "bad_line"),
        (2, "high_deviation"),
        (3, "read_failed"),
    ]
    assert (job.result().count(), job.late_attempts().count()) == (3, 1)
    assert len(spark.streams._jsqm.listListeners()) == 0


def test_bad_lines_are_quarantined_unchanged_exactly_once_despite_failures(
    spark, tmp_path, send_lines
):
    rows = make_cycle_attempts(1, [None, 20], [20], [20])
    invalid_fields = [
        {"station_id": "1"},
        {"payload": 5},
        {"received_at": None},
        {"observed_at": "noon"},
    ]
    bad_lines = [
        as_line(rows[1] | {"attempt_no": 1} | override) for override in invalid_fields
    ]
    bad_lines += [
        "half\ra line",
        "ü",
        "ü",
        "null",
        f"[{as_line(rows[0])}]",
        as_line(rows[0]) + "}",
    ]
    send_lines("attempts", *bad_lines[:6])
    source = send_lines("attempts", rows[0], *bad_lines[6:], *rows[1:])
    run_with_failures_after_writes(
        lambda: LoggedIngest(spark, tmp_path / "output").catch_up(source)
    )
    job = LoggedIngest(spark, tmp_path / "output")
    assert sorted_rows(job.bad_lines(), "bad_line") == sorted(
        (line,) for line in bad_lines
    )
    assert all(
        path.endswith(".jsonl")
        for (path,) in collect_rows(job.bad_lines(), "file_path")
    )
    assert collect_rows(job.incidents(), "incident", "attempt_no") == [
        ("read_failed", 1)
    ]
    assert sorted_rows(job.batch_reports()) == [(0, 0, 0, 6, 0), (1, 4, 0, 4, 1)]


def test_streaming_job_continues_after_bad_lines(spark, tmp_path, send_lines):
    job = FleetRollup(spark, tmp_path / "output")
    bad_lines = [
        '{"id": 3',
        as_line(make_reading(4, at(0), 1000)),
        as_line(make_reading(5, None, 1)),
    ]
    source = send_lines(
        "readings", make_reading(1, at(0), 10.5), *bad_lines, make_reading(2, at(1))
    )
    assert collect_rows(job.run(source), "row_count", "temp_avg") == [(2, 10.5)]
    assert sorted_rows(job.bad_lines(), "bad_line") == [(line,) for line in bad_lines]


def test_collector_logs_incidents_to_warehouse_and_preserves_batch_cycles(
    spark, tmp_path, warehouse, send_lines
):
    ingested_rows = make_cycle_attempts(1, [None, 20], [20], [20])
    ingest_attempts(
        warehouse, make_df(spark, "attempts", ingested_rows), with_incidents=True
    )
    upload = dict(
        upload_id=1, station_id=1, cycle_id=3, received_at=at(0), body="ds1820_temp=3"
    )
    job = Collector(spark, tmp_path / "output", warehouse=warehouse)
    attempts_source = send_lines(
        "attempts",
        ingested_rows[-1],
        "no read",
        *make_cycle_attempts(2, [90, 20], [20], [20]),
    )
    assert (
        job.run(send_lines("uploads", "no post", upload), attempts_source).count() == 3
    )
    incidents = sorted_rows(warehouse.incidents.read(), "cycle_id", "incident")
    assert incidents == [(1, "read_failed"), (2, "sanity_failed")]
    assert warehouse.unstored_cycles.read().isEmpty()
    assert sorted_rows(job.bad_lines(), "bad_line") == [("no post",), ("no read",)]


def test_cleaned_cycles_and_incidents_are_written_without_extra_shuffle(
    spark, tmp_path, send_lines
):
    job = LoggedIngest(spark, tmp_path / "output")
    source = send_lines("attempts", *make_cycle_attempts(1, [None, 20], [20], [20]))
    assert (
        count_shuffles_with_column("(?:tallies|seq)", lambda: job.catch_up(source)) == 0
    )
    assert collect_rows(job.incidents(), "incident") == [("read_failed",)]


def test_flat_json_fast_path_matches_strict_parser(spark, monkeypatch):
    attempt = make_cycle_attempts(1, [], [], [20])[0]
    overrides = [
        {},
        {"payload": None},
        {"payload": "ü\\}"},
        {"attempt_no": 2**31},
        {"note": -1.5},
    ]
    flat_lines = [
        as_line(attempt | override)
        for override in [*overrides, {"cycle_id": "1"}, {"observed_at": 5}]
    ]
    flat_lines += [
        as_line(dict(reversed(attempt.items()))),
        flat_lines[0][:-1] + ',"payload":null}',
    ]
    fallback_lines = [
        as_line(attempt | {"payload": value}) for value in (5, True, {}, "x" * 40_000)
    ]
    fallback_lines += [
        flat_lines[0] * 2,
        flat_lines[0][:-1],
        flat_lines[0].replace("\\n", "\\q"),
        flat_lines[0][:-1] + ',"a":01}',
    ]
    lines = spark.createDataFrame(
        list(enumerate(flat_lines + fallback_lines)), "n int, line_text string"
    )
    fast_path_df = lines.filter(
        strict_json.is_flat_object(lines.line_text, ["payload"])
    )
    assert sorted_rows(fast_path_df) == list(enumerate(flat_lines))
    parsed = sorted_rows(parse_lines(lines))
    monkeypatch.setattr(strict_json, "is_flat_object", lambda text, _: text.isNull())
    assert parsed == sorted_rows(parse_lines(lines))


def test_collector_does_not_materialize_cleaned_cycles_twice(
    spark, tmp_path, warehouse, send
):
    upload = dict(
        upload_id=1, station_id=1, cycle_id=1, received_at=at(0), body="ds1820_temp=3"
    )
    attempts_source = send(
        "attempts",
        make_cycle_attempts(1, [20], [20], [20])
        + make_cycle_attempts(2, [21], [20], [20]),
    )
    job = Collector(spark, tmp_path / "output", warehouse=warehouse)
    with patch.object(
        MicroBatch, "keep", autospec=True, side_effect=MicroBatch.keep
    ) as keep_spy:
        readings = job.run(send("uploads", [upload]), attempts_source)
    assert sorted_rows(readings, "cycle_id", "ds1820_temp") == [(1, 3), (2, 21)]
    assert keep_spy.called and all(
        "reads" not in call.args[1].columns for call in keep_spy.mock_calls
    )
