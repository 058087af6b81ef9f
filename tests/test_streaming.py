"""The continuous jobs across stops, restarts and late rows. Payloads are made up for the tests."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aneroid.jobs.ingest import import_history, ingest_attempts
from aneroid.jobs.uploads import append_uploads
from aneroid.plans import collector, streams
from aneroid.sources import catalog
from aneroid.sources.feed import Feed, split_into_batches
from aneroid.sources.files import Folder
from aneroid.sources.inputs import load, get_table_path
from aneroid.sources.warehouse import Warehouse
from aneroid.streaming.alerts import DeviationAlerts, FailureAlerts
from aneroid.streaming.collector import Collector
from aneroid.streaming.ingest import Ingest, IngestToHourly
from aneroid.streaming.rollups import FleetRollup, HourlyRollup, LocalDailyRollup
from aneroid.streaming.stations import CurrentConditions, SlotReadings, StationSessions
from aneroid.streaming.uploads import UploadAcks
from tests.support import (
    assert_matches_sql,
    at,
    make_cycle_attempts,
    write_source_file,
    make_df,
    make_payload,
    make_reading,
    collect_rows,
    sorted_rows,
)

ATTEMPTS = {"attempts": "received_at"}
READINGS = {"readings": "id"}

# Per job: its input tables with their order of arrival, and the statement of its result.
JOBS = {
    Collector: (
        {"uploads": "body"} | ATTEMPTS,
        f"SELECT * EXCLUDE (origin, history_id) FROM ({collector.COLLECTED_READINGS_SQL})",
    ),
    Ingest: (ATTEMPTS, streams.STREAM_INGEST_SQL),
    IngestToHourly: (ATTEMPTS, streams.STREAM_ATTEMPTS_TO_HOURLY_SQL),
    FailureAlerts: (ATTEMPTS, streams.STREAM_FAILURE_ALERTS_SQL),
    UploadAcks: (
        {"uploads": "upload_id", "responses": "body"},
        streams.STREAM_UPLOAD_ACKS_SQL,
    ),
    DeviationAlerts: (READINGS, streams.STREAM_DEVIATION_ALERTS_SQL),
    FleetRollup: (READINGS, streams.STREAM_ROLLUPS_SQL),
    HourlyRollup: (READINGS, streams.STREAM_ROLLUP_HOURLY_SQL),
    LocalDailyRollup: (READINGS, streams.STREAM_ROLLUP_DAILY_SQL),
    SlotReadings: (READINGS, streams.STREAM_SLOT_READINGS_SQL),
    CurrentConditions: (READINGS, streams.STREAM_CURRENT_CONDITIONS_SQL),
    StationSessions: (READINGS, streams.STREAM_STATION_SESSIONS_SQL),
}


@pytest.fixture(scope="class")
def troubled_runs(request, spark, awkward_dir, tmp_path_factory):
    """Each job's result and number of crashes, one after the second write to each of its tables."""
    publish, crashed = Folder.publish_text, set()

    def publish_and_crash(folder, name, text):
        publish(folder, name, text)
        if int(name.split(".")[0]) == 2 and folder.path not in crashed:
            crashed.add(folder.path)
            raise OSError("simulated crash")

    def run(kind, root):
        feeds = []
        for table, order in JOBS[kind][0].items():
            rows = pq.read_table(get_table_path(awkward_dir, table)).sort_by(order)
            size = len(rows) // 3 + 1
            feeds.append(
                [
                    write_source_file(root / table, rows.slice(n * size, size))
                    for n in range(3)
                ][-1]
            )
        register = {"stations": load(spark, awkward_dir, "stations")}
        options = register if kind is LocalDailyRollup else {}
        if kind is Collector:
            options = {
                "warehouse": Warehouse(spark, root),
                "load_time": collector.LOAD_TIME,
            }
            import_history(options["warehouse"], load(spark, awkward_dir, "readings"))
        crashes = 0
        while True:
            try:
                return (
                    kind(spark, root / "output", **options).run(*feeds).toArrow(),
                    crashes,
                )
            except StreamingQueryException as error:
                assert "simulated crash" in str(error)
                crashes += 1

    with (
        patch.object(Folder, "publish_text", publish_and_crash),
        # The third batch then also merges what the first two left on disk.
        patch("aneroid.sources.table.MAX_PARTS", 2),
        ThreadPoolExecutor(4) as pool,
    ):
        selected = [item for item in request.session.items if item.cls is request.cls]
        return {
            kind: pool.submit(run, kind, tmp_path_factory.mktemp(kind.__name__))
            for kind in (item.callspec.params["kind"] for item in selected)
        }


class TestRestarts:
    @pytest.mark.parametrize("kind", JOBS, ids=lambda kind: kind.__name__)
    def test_no_row_is_lost_or_counted_twice(self, troubled_runs, awkward_dir, kind):
        result, crashes = troubled_runs[kind].result()
        assert crashes > 0
        if kind is Collector:
            assert len(result["id"].unique()) == len(result)
            result = result.drop(
                ["id", "upload_id", "received_at", "streamed", "source_id"]
            )
        assert_matches_sql(result, JOBS[kind][1], awkward_dir)


def test_a_reading_is_published_at_once_and_revised_later(spark, tmp_path, send):
    job = Ingest(spark, tmp_path / "output")
    rows = make_cycle_attempts(1, [30, 21], [20], [20], start=at(10, seconds=-6))
    rows += make_cycle_attempts(
        2, [20], [make_payload(2, 40, humidity=99.95), 20], [20]
    )
    late = make_cycle_attempts(3, [20])[0] | {"received_at": at(21)}
    first = [row for row in rows if row["attempt_no"] == 1] + [late]

    assert collect_rows(
        job.run(send("attempts", first)), "cycle_id", "ds1820_temp"
    ) == [(1, 30)]
    assert collect_rows(job.rejected_cycles(), "cycle_id", "am2302_humidity") == [
        (2, 99.95)
    ]
    revised = job.run(send("attempts", [*rows, late]))
    assert sorted_rows(revised, "cycle_id", "ds1820_temp", "slot") == [
        (1, 21, at(0)),
        (2, 20, at(0)),
    ]
    assert job.rejected_cycles().count() == 0
    assert collect_rows(job.late_attempts(), "cycle_id") == [(3,)]


def test_a_cycle_may_resume_hours_later_although_spark_keeps_no_state(
    spark, tmp_path, send
):
    job = Ingest(spark, tmp_path / "output")
    send("attempts", make_cycle_attempts(1, [21], [20], [20]))
    send("attempts", make_cycle_attempts(2, [20], [20], [20], start=at(hours=5)))
    [query] = job.start(
        send("attempts", make_cycle_attempts(1, [21, 22], start=at(hours=30))[1:])
    )
    query.awaitTermination()
    assert sorted_rows(
        job.result(), "cycle_id", "ds1820_temp", "slot", "created_at"
    ) == [
        (1, 21, at(0), at(hours=30, seconds=10)),
        (2, 20, at(hours=5), at(hours=5, seconds=5)),
    ]
    assert query.lastProgress["stateOperators"] == []


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_failure_alerts_do_not_depend_on_the_order_of_files(
    spark, tmp_path, send, files_per_batch
):
    for station in (3, 2, 1, 3):
        feed = send(
            "attempts",
            make_cycle_attempts(
                1, [None] * 6, start=at(days=station), station_id=station
            ),
        )
    alerts = FailureAlerts(spark, tmp_path / "output").run(
        Feed(feed.path, files_per_batch)
    )
    expected = [(station, 6) for station in (1, 2, 3) for _ in range(6)]
    assert sorted_rows(alerts, "station_id", "attempt_count") == expected


def test_views_show_batch_loads_uploads_and_the_collector(
    spark, tmp_path, warehouse, send
):
    def post(cycle_id: int, temp: int) -> dict:
        key = dict(upload_id=cycle_id, station_id=1, cycle_id=cycle_id)
        return key | dict(received_at=at(cycle_id), body=f"ds1820_temp={temp}")

    namespace = f"test_{uuid.uuid4().hex}"
    catalog.create_views(warehouse.readings, namespace)
    ingest_attempts(
        warehouse, make_df(spark, "attempts", make_cycle_attempts(1, [11], [11], [11]))
    )
    append_uploads(warehouse, make_df(spark, "uploads", [post(2, 12)]))
    job = Collector(spark, tmp_path / "output", warehouse=warehouse)
    job.run(
        send("uploads", []),
        send(
            "attempts",
            make_cycle_attempts(1, [11]) + make_cycle_attempts(3, [13], [13], [13]),
        ),
    )
    assert collect_rows(spark.table(f"{namespace}.weather_daily"), "temp_avg") == [
        (12,)
    ]
    job.run(send("uploads", [post(3, 16)]), send("attempts", []))
    stored = sorted_rows(spark.table(f"{namespace}.weather"), "id", "ds1820_temp")
    assert stored == [(1, 11), (2, 12), (3, 16)]
    analyst = spark.newSession()
    analyst.sql(f"USE {namespace}")
    points = analyst.sql("FROM weather_quantiles(2)")
    assert collect_rows(points, "temp_avg") == [(11.5,), (16,)]


def test_a_watermark_makes_periods_final(spark, tmp_path, send):
    job = FleetRollup(spark, tmp_path / "output", grain="day", watermark="20 minutes")
    job.run(
        send(
            "readings",
            [make_reading(1, at(0), 10), make_reading(2, at(10, days=1), 30)],
        )
    )
    job.run(
        send(
            "readings",
            [make_reading(3, at(1), 20), make_reading(4, at(30, days=1), 30)],
        )
    )
    days = job.run(send("readings", [make_reading(5, at(2), 50)]))
    assert sorted_rows(days, "day", "temp_avg") == [(at(0), 15), (at(days=1), 30)]


def test_a_late_reading_unites_two_sessions(spark, tmp_path, send):
    job = StationSessions(spark, tmp_path / "output")
    apart = job.run(
        send("readings", [make_reading(1, at(-30)), make_reading(2, at(30))])
    )
    assert sorted_rows(apart, "started_at", "went_silent") == [
        (at(-30), True),
        (at(30), False),
    ]
    assert collect_rows(job.run(send("readings", [make_reading(3, at(0))]))) == [
        (1, at(-30), at(30), 3, False)
    ]


def test_an_alert_is_withdrawn_when_later_reads_succeed(spark, tmp_path, send):
    job = FailureAlerts(spark, tmp_path / "output")
    fast_clock = make_cycle_attempts(9, [20], station_id=2)[0] | {
        "observed_at": at(days=400)
    }
    assert (
        job.run(
            send("attempts", [*make_cycle_attempts(1, [None] * 6), fast_clock])
        ).count()
        == 6
    )
    alerts = job.run(
        send(
            "attempts",
            make_cycle_attempts(1, [None] * 6)
            + make_cycle_attempts(2, [20] * 6, start=at(10)),
        )
    )
    assert collect_rows(alerts, "period_start", "attempt_count", "failed_count") == [
        (at(-50), 6, 6)
    ]


def test_streaks_and_open_alerts_carry_over_between_runs(spark, tmp_path, send):
    job = DeviationAlerts(spark, tmp_path / "output")
    temps = [30, 30, 30, 20, 30, 30, 30, 20, 20, 20]
    rows = [
        make_reading(n, at(n), t, am2302_temp=20, bmp180_temp=20)
        for n, t in enumerate(temps)
    ]
    assert job.run(send("readings", rows[:2])).count() == 0
    assert collect_rows(job.run(send("readings", rows[2:8]))) == [
        (1, 2, at(2), None, None)
    ]
    assert collect_rows(job.run(send("readings", rows[8:]))) == [
        (1, 2, at(2), 9, at(9))
    ]


def test_either_side_of_an_acknowledgement_may_come_first(spark, tmp_path, send):
    job = UploadAcks(spark, tmp_path / "output")
    posts = [
        dict(upload_id=n, station_id=1, cycle_id=n, received_at=at(-5, days=9 * n))
        for n in (1, 2)
    ]
    replies = [
        post | dict(body="{}", replied_at=post["received_at"] + timedelta(minutes=10))
        for post in posts
    ]
    waiting = job.run(send("uploads", posts[:1]), send("responses", replies[1:]))
    assert collect_rows(waiting, "upload_id", "outcome") == [(1, "no_reply")]
    answered = job.run(send("uploads", posts[1:]), send("responses", replies[:1]))
    assert sorted_rows(answered, "upload_id", "outcome") == [(1, "ok"), (2, "ok")]


@pytest.mark.parametrize("order_by", ["id", "created_at"])
def test_successive_loads_hold_all_rows_in_order(spark, fleet_dir, order_by):
    readings = load(spark, fleet_dir, "readings")
    loads = [
        sorted_rows(rows, order_by) for rows in split_into_batches(readings, order_by)
    ]
    assert len(loads) == 3 and all(loads)
    assert [row for rows in loads for row in rows] == sorted_rows(readings, order_by)
