"""Generate random input tables with a high proportion of edge cases.

All payloads, form bodies, responses and spool lines, valid or malformed, are synthetic test data.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from aneroid.schemas import ATTEMPT_KEY, MEASUREMENT_TYPES
from tests.support import make_payload

SKEWED_STATION_ID = 1
STATION_IDS = [SKEWED_STATION_ID] * 5 + [-7, 2, 3, 4, 5, 6, 7, 8, 2**62]

_MIDNIGHT = datetime(2024, 3, 31, tzinfo=UTC)
_ONE_MICROSECOND = timedelta(microseconds=1)
_TEMPERATURES = [
    None,
    -20,
    -19.9,
    0,
    15,
    15.1,
    20,
    20,
    20,
    20.1,
    21,
    25,
    25.1,
    26,
    59.9,
    60,
    85,
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "no data",
    "no data",
    "Fühler\n",
    "null",
    "{}",
    "[1]",
    '{"temp": 20',
]
_MALFORMED_PAYLOADS += [f"{byte * 9}: crc=00 YES\nt=20000" for byte in ("00 ", "Ab ")]
_NUMBERS = [
    "",
    "20",
    "-21.25",
    "99.94",
    "99.95",
    "5.",
    ".5",
    "%2D3.5",
    "1e1",
    "NAN",
    "2%",
    "1+",
]
_REPLIES = [
    None,
    None,
    "",
    "null",
    "<html>",
    "{}",
    "[]",
    '{"error":null}',
    '{"error":false}',
]
_REPLIES += [
    '{"error":"ü"}',
    '{"error":1,"error":null}',
    '{"error":null} x',
    '{"Error":1}',
]


def _random_time_near_slot(rng: Random, n_slots: int) -> datetime:
    jitter = rng.choice(
        [timedelta(0)] * 3
        + [_ONE_MICROSECOND, -_ONE_MICROSECOND, timedelta(seconds=rng.uniform(0, 600))]
    )
    return _MIDNIGHT + timedelta(minutes=10 * rng.randrange(-6, n_slots)) + jitter


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_readings(rng: Random) -> list[dict]:
    station_times = [
        (rng.choice(STATION_IDS), _random_time_near_slot(rng, 300)) for _ in range(2500)
    ]
    station_times += [(SKEWED_STATION_ID, _MIDNIGHT + timedelta(hours=5))] * 300
    station_times += [
        (2, datetime(1969, 12, 31, 23, minute, tzinfo=UTC)) for minute in (5, 20, 55)
    ]
    rows, values = [], {}
    choices = dict.fromkeys(MEASUREMENT_TYPES, _TEMPERATURES) | {
        "am2302_humidity": [None, 0, 45.5, 60, 99.9],
        "bmp180_pressure": [None, -1, 0, 800, 800.01, 1000, 1013.25, 1199.99, 1200],
    }
    for i, (station_id, created_at) in enumerate(sorted(station_times)):
        for name, options in choices.items():
            if name not in values or rng.random() < 0.25:
                values[name] = rng.choice(options)
        arrival_order = i + (rng.random() < 0.1) * rng.randrange(100)
        rows.append(
            dict(
                id=arrival_order, station_id=station_id, created_at=created_at, **values
            )
        )
    rows.sort(key=lambda row: row["id"])
    return [row | {"id": 3 * i - 50} for i, row in enumerate(rows)]


def _reads(rng: Random) -> dict[int, tuple]:
    """Generate one sensor's measurements for one cycle, keyed by attempt number."""
    temperatures = [rng.choice([20, 20, 20, 30])] * 20 + _TEMPERATURES[1:]
    return {
        attempt_no: (
            rng.choice(temperatures),
            rng.choice([45.55] * 9 + [99.95, 100]),
            rng.choice([1000.005] * 9 + [0, 700]),
        )
        for attempt_no in range(rng.choice([0, 1, 1, 1, 2]), rng.choice([2, 4, 8, 22]))
    }


def _generate_attempts(rng: Random) -> list[dict]:
    max_delay = timedelta(minutes=20)
    delays = [timedelta(seconds=1)] * 9 + [
        max_delay,
        max_delay + _ONE_MICROSECOND,
        -9 * max_delay,
        99 * max_delay,
    ]
    rows = []
    for cycle_key in sorted(
        {(rng.choice(STATION_IDS), rng.randrange(90)) for _ in range(300)}
    ):
        started_at = _random_time_near_slot(rng, 12) + timedelta(days=10)
        retry_interval = timedelta(seconds=rng.choice([0, 5, 5, 18_000]))
        reliability = rng.choice([0.1, 0.8, 0.8, 1])
        for sensor_ord in rng.choice(
            [(1, 2, 3)] * 4 + [(1, 2, 3, 4)] * 2 + [(0, 2, 9)]
        ):
            for attempt_no, values in _reads(rng).items():
                row = dict(
                    zip(ATTEMPT_KEY, (*cycle_key, sensor_ord, attempt_no), strict=True)
                )
                is_well_formed = rng.random() < reliability
                row["payload"] = (
                    make_payload(sensor_ord, *values)
                    if is_well_formed
                    else rng.choice(_MALFORMED_PAYLOADS)
                )
                row["observed_at"] = started_at + attempt_no * retry_interval
                row["received_at"] = row["observed_at"] + rng.choice(delays)
                rows.append(row)
    return rows


def _generate_spool_lines(rng: Random, attempts: list[dict]) -> list[dict]:
    overrides = [{}] * 6 + [
        {"cycle_id": 1000},
        {"payload": "mended"},
        {"payload": None},
        {"payload": 5},
        {"attempt_no": 1.0},
        {"attempt_no": 2**31},
        {"station_id": "1"},
        {"station_id": 2**63},
        {"observed_at": "2024-02-30T00:00:00Z"},
        {"observed_at": "2024-04-01T05:45:00.25+05:45", "cycle_id": 1001},
        {"observed_at": "2024-04-01T00:00:00"},
        {"extra": {"payload": 1}},
    ]
    lines = [None, "", "  ", "\t", "null", "[]", "17", '{"station_id":1']
    for attempt in rng.choices(attempts[:150], k=300):
        record = {name: attempt[name] for name in (*ATTEMPT_KEY, "payload")}
        record["observed_at"] = attempt["observed_at"].isoformat()
        lines.append(
            json.dumps(record | rng.choice(overrides))
            + rng.choice([""] * 9 + [" ", "x"])
        )
    return [
        dict(line_id=i, file_id=i // 50, line_no=i % 50 + 1, line_text=line)
        for i, line in enumerate(lines)
    ]


def _generate_uploads(rng: Random, readings: list[dict]) -> list[dict]:
    rows = []
    for upload_id in range(400):
        field_names = rng.choices(
            [*MEASUREMENT_TYPES, "note", "ds1820%5ftemp", "xds1820_temp"],
            k=rng.randrange(4),
        )
        body = "&".join(
            rng.choice([f"{name}={rng.choice(_NUMBERS)}"] * 9 + [name])
            for name in field_names
        )
        reading = rng.choice(readings)
        rows.append(
            dict(
                upload_id=upload_id,
                station_id=reading["station_id"],
                cycle_id=rng.randrange(40),
                received_at=rng.choice(
                    [None, reading["created_at"], *[_random_time_near_slot(rng, 3)] * 4]
                ),
                body=rng.choice([body] * 20 + [None]),
            )
        )
    return rows


def _generate_stations() -> list[dict]:
    columns = ("station_id", "time_zone", "latitude", "longitude", "elevation_m")
    stations = [
        (SKEWED_STATION_ID, None, None, None, None),
        (-7, "Asia/Kathmandu", -16.0, 179.95, 9000.0),
        (2, "Europe/Madrid", -16.0, -179.95, -500.0),
        (3, "Australia/Lord_Howe", -16.0, -179.95, 9000.5),
        (4, "europe/madrid", -16.0, -179.95, 0.0),
        (5, "+02:00", -16.0, -179.75, 44330.0),
        (6, "", -16.2, -179.65, 120.0),
        (7, "America/St_Johns", 999.0, 999.0, float("nan")),
        (9, "Mars/Olympus", -16.0, 179.9, 1.0),
    ]
    return [dict(zip(columns, row, strict=True)) for row in stations]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    readings = _generate_readings(rng)
    attempts = _generate_attempts(rng)
    responses = [
        dict(
            station_id=rng.choice(STATION_IDS),
            cycle_id=rng.randrange(45),
            body=rng.choice(_REPLIES + ["{}"] * 4),
            replied_at=_random_time_near_slot(rng, 6),
        )
        for _ in range(500)
    ]
    barometer_feed = [
        dict(
            station_id=rng.choice(STATION_IDS),
            sampled_at=_random_time_near_slot(rng, 100),
            temp_c=rng.choice([None, 20.5]),
            pressure_pa=rng.choice(
                [None, -1, 0, 80000, 80001, 99000, 101325, 119999, 120000]
            ),
        )
        for _ in range(900)
    ]
    return {
        "readings": readings,
        "attempts": _add_duplicates(rng, attempts),
        "spool_lines": _generate_spool_lines(rng, attempts),
        "uploads": _add_duplicates(rng, _generate_uploads(rng, readings)),
        "responses": _add_duplicates(rng, responses),
        "barometer_feed": _add_duplicates(rng, barometer_feed),
        "stations": _generate_stations(),
    }
