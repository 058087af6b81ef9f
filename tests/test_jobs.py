"""Batch jobs are idempotent: retries and reruns produce the same tables.

All payloads, form bodies and spool lines are synthetic test data.
"""

import json
import re
from datetime import date, datetime
from unittest.mock import patch

import pytest

from aneroid.jobs import compaction, ingest, repair, spool, summaries, uploads
from aneroid.operators.rollups import finalize_stats, station_sums
from aneroid.schemas import CYCLE_KEY
from aneroid.sources.files import Folder
from aneroid.sources.inputs import scan
from aneroid.sources.keys import KeySet
from tests.support import (
    InjectedFailure,
    at,
    make_cycle_attempts,
    make_df,
    make_payload,
    make_reading,
    collect_rows,
    sorted_rows,
    run_with_failures_before_writes,
)

SATURATED = make_payload(2, 20, humidity=99.95)


def test_pipeline_writes_each_record_exactly_once(spark, warehouse):
    rows = (
        make_cycle_attempts(1, [None, 20], [20], [20])
        + make_cycle_attempts(2, [30], [30], [30], start=at(10))
        + make_cycle_attempts(3, [20], [SATURATED], [20])
        + make_cycle_attempts(4, [20], [], [20])
    )
    attempts = make_df(spark, "attempts", rows + rows)
    run_with_failures_before_writes(
        lambda: summaries.attempts_to_daily(warehouse, attempts)
    )
    assert sorted_rows(warehouse.readings.read(), "id", "cycle_id") == [(1, 1), (2, 2)]
    unstored = warehouse.unstored_cycles.read()
    assert sorted_rows(unstored, "cycle_id", "outcome", "am2302_humidity") == [
        (3, "rejected", 99.95),
        (4, "aborted", None),
    ]
    assert sorted_rows(warehouse.incidents.read().groupBy("cycle_id").count()) == [
        (1, 1),
        (4, 4),
    ]
    assert collect_rows(
        warehouse.daily_summary.read(), "day", "row_count", "temp_avg"
    ) == [(at(0), 2, 25)]


def test_incremental_load_looks_up_only_incoming_keys(spark, warehouse, capsys):
    history = [
        row
        for n in range(40)
        for row in make_cycle_attempts(n, [20], [20], [20], start=at(hours=6 * n))
    ]
    ingest.ingest_attempts(warehouse, make_df(spark, "attempts", history))
    batch_df = make_df(
        spark,
        "attempts",
        history[-3:] + make_cycle_attempts(40, [20], [20], [20], start=at(days=10)),
    )
    warehouse.readings.matching(KeySet(batch_df, CYCLE_KEY)).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(cycle_id,39)" in plan
    assert re.search(
        r"BroadcastHashJoin LeftSemi.*\n(.*(Project|Filter).*\n)+.*Scan parquet", plan
    )
    ingest.ingest_attempts(
        warehouse, batch_df.union(make_df(spark, "attempts", history[:3]))
    )
    assert sorted_rows(warehouse.readings.read(), "id", "cycle_id") == [
        (n + 1, n) for n in range(41)
    ]


def test_cycle_completed_by_later_load_leaves_no_stale_records(spark, warehouse):
    rows = make_cycle_attempts(1, [20], [20], [20])
    for batch in (rows[:1] + make_cycle_attempts(2, [20]), rows):
        ingest.ingest_attempts(
            warehouse, make_df(spark, "attempts", batch), with_incidents=True
        )
    assert collect_rows(warehouse.readings.read(), "cycle_id") == [(1,)]
    for table in (warehouse.unstored_cycles, warehouse.incidents):
        assert set(collect_rows(table.read(), "cycle_id")) == {(2,)}


def test_scan_reads_attempts_from_json_lines(spark, tmp_path):
    attempts = make_df(
        spark, "attempts", make_cycle_attempts(1, [20, None], [20], [20])
    )
    attempts.write.json(str(tmp_path / "lines"))
    assert sorted_rows(
        scan(spark, tmp_path / "lines", "attempts", "json")
    ) == sorted_rows(attempts)


def test_uploads_are_appended_once_with_ids_above_existing_max(spark, warehouse):
    ingest.import_history(
        warehouse, make_df(spark, "readings", [make_reading(70, at(0), 1)])
    )
    upload_values = [
        (1, 1, at(0), "ds1820_temp=1"),
        (2, 2, at(10), "ds1820_temp=oops"),
        (3, 2, at(10), "ds1820_temp=3"),
        (4, 2, at(11), "ds1820_temp=4"),
        (5, 3, None, "ds1820_temp=5"),
        (6, 4, at(10), "ds1820_temp=6"),
    ]
    rows = [
        dict(upload_id=u, station_id=1, cycle_id=c, received_at=t, body=b)
        for u, c, t, b in upload_values
    ]
    uploads.append_uploads(warehouse, make_df(spark, "uploads", rows[:3]))
    run_with_failures_before_writes(
        lambda: uploads.append_uploads(warehouse, make_df(spark, "uploads", rows * 2))
    )
    stored_rows = sorted_rows(warehouse.readings.read(), "id", "ds1820_temp")
    assert stored_rows == [(70, 1), (71, 3), (72, 6), (73, 5)]
    rejected_rows = collect_rows(warehouse.refused_uploads.read(), "body", "status")
    assert rejected_rows == [("ds1820_temp=oops", "not_numeric")]


def test_history_import_is_idempotent_and_rejects_conflicting_ids(spark, warehouse):
    for _ in range(2):
        ingest.import_history(
            warehouse, make_df(spark, "readings", [make_reading(1, at(0))])
        )
    conflicting_df = make_df(spark, "readings", [make_reading(1, at(0), station_id=2)])
    with pytest.raises(ValueError, match="ids"):
        ingest.import_history(warehouse, conflicting_df)
    assert collect_rows(warehouse.readings.read(), "id", "station_id") == [(1, 1)]


def test_resend_list_excludes_stored_cycles(spark, warehouse):
    upload_rows = [
        dict(upload_id=n, station_id=1, cycle_id=n, received_at=at(n))
        for n in (1, 2, 3)
    ]
    response_rows = [dict(station_id=1, cycle_id=3, body="{}", replied_at=at(3))]
    tables = {
        "uploads": upload_rows,
        "responses": response_rows,
        "readings": [make_reading(1, at(1))],
    }
    uploads.refresh_resend_list(
        warehouse, *[make_df(spark, *table) for table in tables.items()]
    )
    assert collect_rows(warehouse.resend.read(), "cycle_id", "last_outcome") == [
        (2, "no_reply")
    ]


def test_late_attempts_insert_update_move_and_delete_readings(spark, warehouse):
    days = [at(days=offset) for offset in range(6)]
    on_time_rows = (
        make_cycle_attempts(1, [20], [20], [20], start=days[0])
        + make_cycle_attempts(2, [30], [20], [20], start=days[1])
        + make_cycle_attempts(3, [20], [40], [20], start=days[2])
        + make_cycle_attempts(4, [20], [20], start=days[3])
        + make_cycle_attempts(5, [20], [20], [20], start=at(days=5, seconds=-6))
    )
    late_rows = [
        make_cycle_attempts(2, [30, 21], start=days[1])[-1],
        make_cycle_attempts(3, [], [40, SATURATED], start=days[2])[-1],
        make_cycle_attempts(4, [], [], [20], start=days[3])[-1],
        make_cycle_attempts(5, [20, 20], start=at(days=5, seconds=-6))[-1],
    ]
    summaries.attempts_to_daily(warehouse, make_df(spark, "attempts", on_time_rows))
    unaffected_partition = warehouse.readings.parts()[date(2024, 1, 1)]
    tables = make_df(spark, "attempts", on_time_rows + late_rows), make_df(
        spark, "attempts", late_rows
    )
    run_with_failures_before_writes(
        lambda: repair.reprocess_late_dates(warehouse, *tables)
    )

    readings = sorted_rows(
        warehouse.readings.read(), "id", "cycle_id", "ds1820_temp", "created_at"
    )
    assert [(*row[:3], row[3].day) for row in readings] == [
        (1, 1, 20, 1),
        (2, 2, 21, 2),
        (4, 5, 20, 6),
        (5, 4, 20, 4),
    ]
    assert warehouse.readings.parts()[date(2024, 1, 1)] == unaffected_partition
    assert collect_rows(warehouse.unstored_cycles.read(), "cycle_id", "outcome") == [
        (3, "rejected")
    ]
    incidents = sorted_rows(warehouse.incidents.read(), "cycle_id", "incident")
    assert incidents == [(2, "high_deviation"), (3, "high_deviation")]
    summary = sorted_rows(warehouse.daily_summary.read(), "day", "temp_avg")
    assert summary == [(days[0], 20), (days[1], 21), (days[3], 20), (days[5], 20)]


def test_range_read_prunes_date_partitions(spark, warehouse):
    ingest.import_history(
        warehouse,
        make_df(spark, "readings", [make_reading(n, at(days=n)) for n in range(5)]),
    )
    assert len(warehouse.readings_between(at(days=1), at(days=2)).inputFiles()) == 2
    assert sorted_rows(warehouse.readings_between(start=at(days=3)), "id") == [(4,)]
    assert sorted_rows(warehouse.readings_between(end=at(days=1)), "id") == [(0,), (1,)]


def test_compaction_deduplicates_keeping_lowest_id(spark, warehouse):
    for row in (
        make_reading(3, at(0), 20),
        make_reading(2, at(0), 20),
        make_reading(4, at(0)),
        make_reading(5, at(0)),
    ):
        warehouse.readings.append(make_df(spark, "readings", [row]))
    run_with_failures_before_writes(lambda: compaction.compact_readings(warehouse))
    assert sorted_rows(warehouse.readings.read(), "id", "ds1820_temp") == [
        (2, 20),
        (4, None),
    ]
    assert sorted_rows(warehouse.dropped_readings.read(), "id") == [(3,), (5,)]
    assert len(warehouse.readings.read().inputFiles()) == 1


def test_cycle_dropped_as_duplicate_is_not_reingested(spark, warehouse):
    duplicates_df = make_df(
        spark,
        "attempts",
        make_cycle_attempts(1, [20], [20], [20])
        + make_cycle_attempts(2, [20], [20], [20]),
    )
    ingest.ingest_attempts(warehouse, duplicates_df)
    compaction.compact_readings(warehouse)
    ingest.ingest_attempts(warehouse, duplicates_df)
    assert collect_rows(warehouse.readings.read(), "id") == [(1,)]


def test_hourly_summary_merges_each_load_exactly_once(spark, warehouse):
    readings = make_df(
        spark, "readings", [make_reading(n, at(25 * n), n) for n in range(70)]
    )

    def merge_all():
        for load_id in (2, 0, 1, 2):
            summaries.merge_hourly(
                warehouse, readings.filter(f"id % 3 = {load_id}"), f"load-{load_id}"
            )

    run_with_failures_before_writes(merge_all)
    expected_df = finalize_stats(station_sums(readings, "hour"))
    assert sorted_rows(summaries.hourly_summary(warehouse)) == sorted_rows(expected_df)


def make_spool_line(attempt_no: int, payload: str | None) -> str:
    key = dict(station_id=1, cycle_id=1, sensor_ord=1, attempt_no=attempt_no)
    return json.dumps(key | dict(observed_at="2024-02-01T00:00:00Z", payload=payload))


def test_spool_merge_upserts_without_overwriting_payloads_with_null(spark, warehouse):
    spool.store_attempts(
        warehouse,
        make_df(spark, "attempts", make_cycle_attempts(1, ["a", None, "c"]) * 2),
    )
    lines = [
        make_spool_line(1, "x"),
        make_spool_line(1, None),
        make_spool_line(2, "x"),
        make_spool_line(2, "b"),
        make_spool_line(3, "c"),
        make_spool_line(4, None),
        "{",
    ]
    rows = [
        dict(line_id=n, file_id=7, line_no=n + 1, line_text=text)
        for n, text in enumerate(lines)
    ]
    run_with_failures_before_writes(
        lambda: spool.merge_spool(warehouse, make_df(spark, "spool_lines", rows))
    )
    assert sorted_rows(
        warehouse.attempts.read(), "observed_at", "payload", "merge_action"
    ) == [
        (at(seconds=5), "a", "kept"),
        (at(seconds=10), "b", "updated"),
        (at(seconds=15), "c", "kept"),
        (at(days=31), None, "inserted"),
    ]
    assert collect_rows(
        warehouse.bad_lines.read(), "file_id", "line_no", "bad_line"
    ) == [(7, 7, "{")]


def test_backfill_recovers_cycle_and_updates_its_date_despite_failures(
    spark, warehouse
):
    attempts = make_df(
        spark,
        "attempts",
        make_cycle_attempts(1, [], [20], [20])
        + make_cycle_attempts(2, [30], [30], [30]),
    )
    recovered_line = dict(
        line_id=1,
        file_id=1,
        line_no=1,
        line_text=make_spool_line(1, make_payload(1, 21)),
    )
    lines = make_df(spark, "spool_lines", [recovered_line])
    original_publish = Folder.publish_text
    failed_paths = set()

    def fail_once_per_table(folder, name, text):
        if (
            name.startswith("000000000002")
            and len(failed_paths) < 2
            and folder.path not in failed_paths
        ):
            failed_paths.add(folder.path)
            original_publish(folder, name, text)
            raise InjectedFailure
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", fail_once_per_table):
        for _ in range(2):
            with pytest.raises(InjectedFailure):
                spool.backfill(warehouse, attempts, lines)
    report_df = spool.backfill(warehouse, attempts, lines)
    assert sorted_rows(report_df, *report_df.columns[1:8]) == [
        (at(0), 1, 1, 0, 0, 0, 30),
        (at(days=31), 1, 1, 0, 0, 0, 21),
    ]
    assert sorted_rows(warehouse.readings.read(), "id", "cycle_id") == [(1, 2), (2, 1)]


@pytest.mark.parametrize("job", ["repair", "backfill"])
def test_reprocessing_partial_or_complete_cycles_preserves_uploaded_readings(
    spark, warehouse, job
):
    base_upload = dict(station_id=1, received_at=at(1), body="ds1820_temp=7")
    upload_rows = [base_upload | dict(upload_id=n, cycle_id=n) for n in (1, 2)]
    uploads.append_uploads(warehouse, make_df(spark, "uploads", upload_rows))
    uploaded_readings = sorted_rows(warehouse.readings.read())
    attempt_rows = (
        make_cycle_attempts(1, [20])
        + make_cycle_attempts(2, [20], [20], [20])
        + make_cycle_attempts(3, [20], [20], [20])
    )
    attempts = make_df(spark, "attempts", attempt_rows)
    if job == "repair":
        repair.reprocess_late_dates(warehouse, attempts, attempts)
    else:
        json_lines = [
            json.dumps(row, default=datetime.isoformat) for row in attempt_rows
        ]
        spool_rows = [
            dict(line_id=n, line_text=text) for n, text in enumerate(json_lines)
        ]
        spool.backfill(
            warehouse, attempts.limit(2), make_df(spark, "spool_lines", spool_rows)
        )
    assert sorted_rows(warehouse.readings.read())[:2] == uploaded_readings
    assert sorted_rows(warehouse.readings.read(), "id", "cycle_id")[2:] == [(3, 3)]
    assert (
        warehouse.unstored_cycles.read().isEmpty()
        and warehouse.incidents.read().isEmpty()
    )


def test_spool_scan_quarantines_bad_lines_unchanged(warehouse, tmp_path):
    spool_dir = tmp_path / "spool"
    spool_dir.mkdir()
    (spool_dir / "station.jsonl").write_bytes(
        f"{make_spool_line(1, 'ü')}\r\n\n  \nhalf\ra line\n".encode()
    )
    for _ in range(2):
        assert sorted_rows(spool.scan_spool(warehouse, spool_dir), "payload") == [
            (None,),
            ("ü",),
        ]
    quarantined = collect_rows(warehouse.bad_lines.read(), "file_path", "bad_line")
    assert quarantined == [(f"file:{spool_dir}/station.jsonl", "half\ra line")]
