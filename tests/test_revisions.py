"""Tests for closing, reopening and retracting cycles. All payloads are synthetic."""

from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest

from aneroid.operators.ingest import ingest
from aneroid.operators.rollups import rollup_hourly
from aneroid.sources.inputs import load
from aneroid.streaming.hourly import HourlyAggregateTable
from aneroid.streaming.ingest import IngestToHourly
from aneroid.streaming.job import StreamJob
from aneroid.streaming.quality import LoggedIngest
from aneroid.streaming.replay import replay
from aneroid.streaming.revisions import CycleRevisions
from tests.support import (
    at,
    run_with_failures_after_writes,
    make_cycle_attempts,
    make_df,
    make_payload,
    make_reading,
    collect_rows,
    sorted_rows,
)

SATURATED = make_payload(2, 20, humidity=99.95)

# The first cycle of each of eight days.
WEEK_OF_ATTEMPTS = [
    row
    for day in range(8)
    for row in make_cycle_attempts(144 * day, [30], [20], [20], start=at(days=day))
]


def with_received_at(
    rows: list[dict], minutes: float = 0, **offsets: float
) -> list[dict]:
    return [row | {"received_at": at(minutes, **offsets)} for row in rows]


@contextmanager
def later_days_unreadable(job: StreamJob, *tables: str):
    original_contents = {
        file: file.read_bytes()
        for table in tables
        for file in Path(job.output).glob(
            f"{table}/_data/*/date=2024-01-0[2-8]/*.parquet"
        )
    }
    assert len(original_contents) == 7 * len(tables)
    for file in original_contents:
        file.write_text("deliberately corrupted for the test")
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def assert_summary_is_current(job: CycleRevisions) -> None:
    recomputed = rollup_hourly(job.warehouse.readings.read())
    assert sorted_rows(job.hourly().drop("row_count")) == collect_rows(recomputed)


def test_idle_cycle_is_finalized_and_timer_cleared_until_reopened(
    spark, tmp_path, send
):
    job = CycleRevisions(spark, tmp_path / "output", cadence=timedelta(minutes=5))
    job.catch_up(
        send(
            "attempts",
            with_received_at(make_cycle_attempts(1, [30], [20], [20], start=at(7)), 10),
        )
    )
    job.catch_up(send("attempts", with_received_at(make_cycle_attempts(2, [20]), 30)))
    assert job.result().isEmpty() and job.open_cycles().count() == 2

    published = job.run(
        send(
            "attempts",
            with_received_at(make_cycle_attempts(2, [], [20]), 30, microseconds=1),
        )
    )
    assert collect_rows(published, "cycle_id", "closed_at", "change_kind") == [
        (1, at(30), "added")
    ]
    assert collect_rows(job.open_cycles(), "cycle_id") == [(2,)]
    status = sorted_rows(job.cycles(), "cycle_id", "slot", "ds1820_temp", "is_final")
    assert status == [(1, at(5), 30, True), (2, None, None, False)]

    job.catch_up(
        send(
            "attempts",
            with_received_at(make_cycle_attempts(1, [30, 21], start=at(7))[1:], days=2),
        )
    )
    assert sorted_rows(job.cycles(), "cycle_id", "is_final") == [(1, False), (2, True)]
    job.finish()
    assert job.open_cycles().isEmpty()
    assert sorted_rows(job.result())[0] == collect_rows(published)[0]
    assert collect_rows(job.warehouse.readings.read(), "id", "ds1820_temp") == [(1, 21)]


def test_all_change_kinds_are_published_exactly_once_despite_crashes(
    spark, tmp_path, send
):
    initial_reads = make_cycle_attempts(1, [20], [40])
    missing_read = make_cycle_attempts(1, [], [], [20])
    retry_read = make_cycle_attempts(1, [], [40, 30], start=at(hours=1))[1:]
    saturated_read = make_cycle_attempts(1, [], [40, 30, SATURATED], start=at(hours=1))[
        2:
    ]
    extra_sensor_read = make_cycle_attempts(1, [], [], [], [5])
    other_cycle = with_received_at(make_cycle_attempts(2, [10], [10], [10]))
    send(
        "attempts",
        [
            *other_cycle,
            *with_received_at(initial_reads * 2),
            *with_received_at(missing_read, 21),
            *with_received_at(retry_read, 60),
        ],
    )
    source = send(
        "attempts",
        [
            *with_received_at(retry_read, 60),
            *with_received_at(saturated_read, 90),
            *with_received_at(extra_sensor_read, 120),
        ],
    )
    job = CycleRevisions(spark, tmp_path / "output")
    run_with_failures_after_writes(lambda: (job.catch_up(source), job.finish()))
    revisions = job.result().filter("cycle_id = 1")
    assert sorted_rows(
        revisions, "revision_no", "closed_at", "read_count", "change_kind"
    ) == [
        (1, at(20), 2, "same"),
        (2, at(41), 3, "added"),
        (3, at(80), 4, "changed"),
        (4, at(110), 5, "removed"),
        (5, at(140), 6, "same"),
    ]
    assert collect_rows(job.warehouse.readings.read(), "cycle_id") == [(2,)]
    assert_summary_is_current(job)


def test_revising_old_cycle_skips_unaffected_partitions(spark, tmp_path, send):
    job = CycleRevisions(spark, tmp_path / "output")
    job.catch_up(send("attempts", WEEK_OF_ATTEMPTS))
    job.finish()
    with later_days_unreadable(
        job, "warehouse/readings", "hourly_sums", "reads", "revisions"
    ):
        job.catch_up(
            send(
                "attempts",
                with_received_at(
                    make_cycle_attempts(0, [30, 21], start=at(hours=1))[1:], days=8
                ),
            )
        )
        job.finish()
    hourly_rows = sorted_rows(job.hourly(), "hour", "temp_avg")
    assert hourly_rows[:2] == [(at(hours=1), 21), (at(days=1), 30)]
    assert_summary_is_current(job)


def test_replacing_old_reading_and_incidents_skips_unaffected_partitions(
    spark, tmp_path, send
):
    job = LoggedIngest(spark, tmp_path / "output")
    job.catch_up(send("attempts", WEEK_OF_ATTEMPTS))
    with later_days_unreadable(job, "cycles", "incidents"):
        job.catch_up(
            send("attempts", make_cycle_attempts(0, [30, 21], start=at(days=8))[1:])
        )
    stored = sorted_rows(job.result(), "cycle_id", "ds1820_temp")
    assert stored == [(0, 21), *[(144 * day, 30) for day in range(1, 8)]]
    incident_times = collect_rows(job.incidents().filter("cycle_id = 0"), "created_at")
    assert [time.date() for (time,) in incident_times] == [at(days=8).date()]


def test_out_of_order_files_within_tolerance_produce_same_revisions(
    spark, tmp_path, send
):
    job = CycleRevisions(spark, tmp_path / "output", disorder=timedelta(hours=1))
    send(
        "attempts",
        with_received_at(make_cycle_attempts(1, [20], [20]))
        + with_received_at(make_cycle_attempts(1, [20, 20])[1:], 40),
    )
    job.catch_up(
        send("attempts", with_received_at(make_cycle_attempts(1, [], [], [20]), 20))
    )
    job.finish()
    assert collect_rows(job.result(), "closed_at", "read_count") == [(at(60), 4)]


def test_out_of_order_replay_matches_batch_ingest(spark, tmp_path, awkward_dir):
    job = CycleRevisions(spark, tmp_path / "output")
    attempts = load(spark, awkward_dir, "attempts")
    replay(job, (attempts, "sensor_ord"))
    job.finish()
    expected = ingest(attempts)
    assert sorted_rows(job.warehouse.readings.read(), *expected.columns) == sorted_rows(
        expected
    )
    assert_summary_is_current(job)


def test_zero_watermark_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="quiet"):
        CycleRevisions(spark, tmp_path, watermark=timedelta(0)).finish()


def test_retractions_restore_aggregates_exactly(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("aneroid.sources.table.MAX_PARTS", 1)
    hourly_table = HourlyAggregateTable(spark, tmp_path)
    empty_df = make_df(spark, "readings", [])
    valid_df = make_df(
        spark,
        "readings",
        [make_reading(1, at(0), 0.001), make_reading(2, at(1), 0.001)],
    )
    rows_to_retract = [
        make_reading(3, at(2), 999.999, am2302_humidity=50),
        make_reading(4, at(days=1), -5),
    ]
    hourly_table.apply(
        empty_df, valid_df.union(make_df(spark, "readings", rows_to_retract)), "load"
    )
    for _ in range(2):
        hourly_table.apply(
            make_df(spark, "readings", rows_to_retract), empty_df, "withdrawal"
        )
    assert collect_rows(hourly_table.statistics()) == [
        (at(0), 2, 0.001, 0, None, None, None, None)
    ]


def test_revised_reading_is_retracted_from_original_hour(spark, tmp_path, send):
    job = IngestToHourly(spark, tmp_path / "output")
    first_batch = make_cycle_attempts(1, [30], [20], [20]) + make_cycle_attempts(
        2, [22], [22], [22], start=at(days=3)
    )
    assert sorted_rows(job.run(send("attempts", first_batch)), "temp_avg") == [
        (22,),
        (30,),
    ]
    revised = job.run(
        send("attempts", make_cycle_attempts(1, [30, 21], start=at(days=7))[1:])
    )
    assert sorted_rows(revised, "hour", "temp_avg") == [
        (at(days=3), 22),
        (at(days=7), 21),
    ]
    assert len(list(Path(job.output).glob("hourly_sums/_data/*/date=2024-01-04"))) == 1
