"""Tests for parsing form bodies, API responses and spool lines. All test data is synthetic."""

import json
from decimal import Decimal

from aneroid.operators.uploads import conform_readings, upload_outcomes
from aneroid.sources.spool import parse_lines
from tests.support import at, make_df, sorted_rows

# Form body -> expected (status, humidity).
BODY_CASES = {
    "am2302_humidity=45.25": ("ok", "45.3"),
    "am2302_humidity=%2D45.25": ("ok", "-45.3"),
    "am2302_humidity=45.2499999999999999999999999999999999999999999999": ("ok", "45.2"),
    "am2302_humidity=4.525e%2B1": ("ok", "45.3"),
    "am2302_humidity=.05": ("ok", "0.1"),
    "am2302_humidity=5.": ("ok", "5.0"),
    "am2302_humidity=0e999": ("ok", "0.0"),
    "am2302_humidity=1e-99999999999": ("ok", "0.0"),
    "%61m2302%5Fhumidity=1": ("ok", "1.0"),
    "am2302_humidity=x&note=a%26b&am2302_humidity=2": ("ok", "2.0"),
    "am2302_humidity=2&am2302_humidity": ("ok", None),
    "am2302_humidity=2&am2302_humidity=": ("ok", None),
    "old_am2302_humidity=x&AM2302_HUMIDITY=x&am2302_humidity+=x": ("ok", None),
    "note=am2302_humidity=x&am2302_humidity%3Dx": ("ok", None),
    "": ("ok", None),
    None: ("ok", None),
    "am2302_humidity=99.95": ("overflow", None),
    "am2302_humidity=1&ds1820_temp=1e99999999999": ("overflow", None),
    "am2302_humidity=100&ds1820_temp=NAN": ("not_numeric", None),
    "am2302_humidity=+1": ("not_numeric", None),
    "am2302_humidity=1%0A": ("not_numeric", None),
    "am2302_humidity=2%": ("not_numeric", None),
    "am2302_humidity=%ff": ("not_numeric", None),
    "am2302_humidity=1=2": ("not_numeric", None),
    "am2302_humidity=1d": ("not_numeric", None),
}

# Response body -> expected (outcome, error).
REPLY_CASES = {
    None: ("transport_error", None),
    "": ("decode_error", None),
    "<html>": ("decode_error", None),
    "null": ("decode_error", None),
    '{"error":null}<hr>': ("decode_error", None),
    '{"error":"denied"}': ("api_error", "denied"),
    '{"error":"null"}': ("api_error", "null"),
    '{"error":""}': ("api_error", ""),
    '{"error":false}': ("api_error", False),
    '{"error":null,"error":0}': ("api_error", 0),
    '{"error":"a","error":{"code":1,"code":2}}': ("api_error", {"code": 2}),
    '{"error":1,"error":null}': ("ok", None),
    '{"Error":1,"queue":{"error":1}}': ("ok", None),
    '[{"error":1}]': ("ok", None),
    "false": ("ok", None),
}


def test_conform_readings_rounds_exactly_and_rejects_invalid_values(spark):
    uploads = make_df(
        spark,
        "uploads",
        [dict(upload_id=n, body=body) for n, body in enumerate(BODY_CASES)],
    )
    rows = sorted_rows(
        conform_readings(uploads), "upload_id", "body", "status", "am2302_humidity"
    )
    expected = {
        body: (status, humidity and Decimal(humidity))
        for body, (status, humidity) in BODY_CASES.items()
    }
    assert {body: (status, humidity) for _, body, status, humidity in rows} == expected


def test_upload_outcomes_classifies_responses_strictly(spark):
    responses = make_df(
        spark,
        "responses",
        [dict(cycle_id=n, body=body) for n, body in enumerate(REPLY_CASES)],
    )
    rows = sorted_rows(upload_outcomes(responses), "cycle_id", "outcome", "error_json")
    outcomes = [
        (outcome, error_json and json.loads(error_json))
        for _, outcome, error_json in rows
    ]
    assert dict(zip(REPLY_CASES, outcomes, strict=True)) == REPLY_CASES


def test_spool_timestamps_require_valid_datetime_and_utc_offset(spark):
    timestamp_cases = {
        "2024-01-01T00:10:02.794Z": at(10, seconds=2.794),
        "2024-01-01T05:55:00+05:45": at(10),
        "2023-12-31T19:10:00-0500": at(10),
        "2024-01-01T01:10+01": at(10),
        "2024-01-01T00:10:00": None,
        "2024-01-01 00:10:00Z": None,
        "2023-02-29T00:00:00Z": None,
        "2024-01-01T25:00:00Z": None,
        "2024-01-01T00:00:00+99:00": None,
        "2024-01-01": None,
        1704067200: None,
    }
    attempt_key = dict(station_id=1, cycle_id=1, sensor_ord=1, attempt_no=1)
    lines = [
        dict(
            line_id=n,
            line_text=json.dumps(attempt_key | {"observed_at": raw_timestamp}),
        )
        for n, raw_timestamp in enumerate(timestamp_cases)
    ]
    parsed_rows = sorted_rows(
        parse_lines(make_df(spark, "spool_lines", lines)), "line_id", "observed_at"
    )
    assert (
        dict(
            zip(
                timestamp_cases,
                (timestamp for _, timestamp in parsed_rows),
                strict=True,
            )
        )
        == timestamp_cases
    )
