"""Tests for payload decoders and range checks. All payloads, valid or corrupt, are synthetic."""

import json
import re
from random import Random

import pytest
from pyspark.sql import functions as F

from aneroid.functions import payloads, strict_json
from aneroid.functions.checksum import crc8
from aneroid.functions.limits import Limits, Range
from aneroid.operators import checks, decode
from aneroid.sensors import STANDARD_SENSORS, Sensor
from tests.support import make_cycle_attempts, make_df, collect_rows, sorted_rows

DS1820_PREFIX = "2d 00 : crc=19 YES\n2d 00 t="
AM2302_TEMPLATE = "Humidity = {} % Temperature = {} *C"

# Decoder -> payload -> expected (temperature, humidity, pressure), or None if parsing fails.
CASES = {
    payloads.ds1820: {
        f"{DS1820_PREFIX}22625\n": (22.625, None, None),
        f"{DS1820_PREFIX}0": (0, None, None),
        f"{DS1820_PREFIX}85000\n": (85, None, None),
        f"{DS1820_PREFIX}1000\ncrc=5d NO\nt=2000\n": (2, None, None),
        "crc=\n😀 YESt=5": (0.005, None, None),
        f"{DS1820_PREFIX}-1250\n": None,
        f"{DS1820_PREFIX}22625\r\n": None,
        f"{DS1820_PREFIX}22625\n\n": None,
        f"{DS1820_PREFIX}22625 ": None,
        f"{DS1820_PREFIX}2262５\n": None,
        "t=5 crc=19 YES": None,
        "crc=19 NO\nt=22625\n": None,
        "crc=19 yes\nt=22625\n": None,
    },
    payloads.ds1820_signed: {
        f"{DS1820_PREFIX}-1250\n": (-1.25, None, None),
        f"{DS1820_PREFIX}1250\n": (1.25, None, None),
        f"{DS1820_PREFIX}--1250\n": None,
    },
    payloads.am2302: {
        AM2302_TEMPLATE.format("45.60", "21.30"): (21.3, 45.6, None),
        AM2302_TEMPLATE.format("45.60", "-12.30"): (12.3, 45.6, None),
        AM2302_TEMPLATE.format("100.00", "21.30"): (21.3, 0, None),
        AM2302_TEMPLATE.format("05.60", "21.30") + "\n": (21.3, 5.6, None),
        AM2302_TEMPLATE.format("45.60", "21.30") + " = 70.34 *F": (70.34, 45.6, None),
        "45.60\r21.30 (70.34)": (70.34, 45.6, None),
        "11.11\n22.22 33.33\n44.44 55.55": (33.33, 22.22, None),
        AM2302_TEMPLATE.format("45.60", "5.30"): None,
        "45.60\n21.30": None,
        "45.6021.30": None,
    },
    payloads.am2302_signed: {
        AM2302_TEMPLATE.format("100.00", "-5.30"): (-5.3, 100, None),
        "45.6021.30": (21.3, 45.6, None),
        "1.00 " * 8000 + "2.00": (2, 1, None),
        "45.60\n21.30": None,
    },
    payloads.bmp180: {
        '{"temp": 21.4, "pressure": 1013.25}\n': (21.4, None, 1013.25),
        ' {"pressure": 9.8e2,\n"chip": {"temp": 41}, "temp": -3}': (-3, None, 980),
        '{"temp": 1, "temp": 2, "pressure": 3, "pressure": "3"}': (2, None, None),
        '{"temp": -0.5, "pressure": 980}': (-0.5, None, 980),
        '{"TEMP": 1, "pressure": true}': (None, None, None),
        '[{"temp": 4}]': (None, None, None),
        "{}": (None, None, None),
        "42": (None, None, None),
        '"null"': (None, None, None),
        '{"temp": 021.4, "pressure": 1013.25}': None,
        '{"temp": 21.4, "pressure": 1013.25}\nslow bus': None,
        '{"temp": NaN}': None,
        "{'temp': 1}": None,
        " null\n": None,
        "1]": None,
        "1,2": None,
    },
}


def apply_decoder(spark, rule, texts) -> list:
    payloads_df = spark.createDataFrame(
        list(enumerate(texts)), "place int, text string"
    )
    return [
        value
        for _, value in sorted(
            collect_rows(payloads_df.select("place", rule(F.col("text"))))
        )
    ]


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_decoder_returns_expected_values(spark, rule):
    cases = {**CASES[rule], "": None, None: None}
    decoded = [
        reading and tuple(reading.values())
        for reading in apply_decoder(spark, rule, cases)
    ]
    assert dict(zip(cases, decoded, strict=True)) == cases


def test_json_validation_matches_stdlib_parser(spark):
    def is_non_null_json(text):
        try:
            return json.loads(text, parse_constant=int) is not None
        except ValueError:
            return False

    rng = Random(0)
    tokens = [
        *'{}[],:" \n\t\f\\-.e0',
        "1",
        "null",
        "true",
        "NaN",
        '"a"',
        '{"a":',
        "[]",
        "'a'",
        "/**/",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20_000)]
    results = apply_decoder(spark, strict_json.holds_value, texts)
    assert [
        text
        for text, actual in zip(texts, results, strict=True)
        if actual != is_non_null_json(text)
    ] == []
    assert sum(results) > 500


def test_am2302_signed_parses_numbers_left_to_right(spark):
    def reference_decode(text):
        matches_by_line = [
            re.findall(r"-?[0-9]+\.[0-9]{2}", line) for line in text.split("\n")
        ]
        return next(
            (
                (float(matches[-1]), float(matches[0]), None)
                for matches in matches_by_line
                if len(matches) > 1
            ),
            None,
        )

    rng = Random(0)
    texts = [
        "".join(rng.choices(["1", "23", ".45", ".", "-", " ", "\n"], k=14))
        for _ in range(5000)
    ]
    decoded = [
        reading and tuple(reading.values())
        for reading in apply_decoder(spark, payloads.am2302_signed, texts)
    ]
    assert decoded == [reference_decode(text) for text in texts]


def test_crc8_matches_published_check_value(spark):
    assert spark.range(1).select(crc8(F.lit(list(b"123456789")))).first()[0] == 161


def test_sanity_check_uses_exclusive_bounds_and_skips_null_and_zero(spark):
    valid_rows = [
        (-19.999, -5.0, 800.01),
        (59.999, 150.0, 1199.99),
        (0.0, 0.0, 0.0),
        (None, None, None),
    ]
    invalid_rows = [
        (-20.0, None, None),
        (60.0, None, None),
        (20.0, None, 800.0),
        (None, None, 1200.0),
    ]
    schema = "temperature double, humidity double, pressure double"
    decoded_df = spark.createDataFrame(valid_rows + invalid_rows, schema).withColumn(
        "parsed", F.lit(True)
    )
    assert (
        collect_rows(checks.sanity_flag(decoded_df), "sane")
        == [(True,)] * 4 + [(False,)] * 4
    )
    assert collect_rows(checks.check_pressure(decoded_df), "pressure_ok")[1:4] == [
        (True,),
        (False,),
        (None,),
    ]
    humidity_checked_df = checks.sanity_flag(decoded_df, Limits(humidity=Range(0, 100)))
    assert collect_rows(humidity_checked_df, "sane")[:3] == [
        (False,),
        (False,),
        (True,),
    ]


def test_supports_custom_sensor_with_name_and_decoder(spark):
    custom_sensor = Sensor(
        "Probe",
        lambda text: payloads.parse_temperature(text, r"tenths:(\d+)", per_degree=10),
    )
    attempts_df = make_df(
        spark,
        "attempts",
        make_cycle_attempts(1, [20], [], [], ["tenths:215"], ["tenths:215"]) * 2,
    )
    decoded_df = decode.decode_attempts(attempts_df, [*STANDARD_SENSORS, custom_sensor])
    assert sorted_rows(
        decoded_df, "sensor_ord", "sensor_name", "temperature", "sane"
    ) == [
        (1, "DS1820", 20, True),
        (4, "Probe", 21.5, True),
        (5, None, None, False),
    ]


def test_bmp180_uses_last_duplicate_key_even_with_nested_duplicates(spark):
    json_payloads = [
        '{"temp":1,"temp":{"a":1,"a":2},"pressure":900}',
        '{"temp":{"a":1,"a":2,"pressure":5},"temp":2}',
        '{"temp":3,"temp":"3","pressure":-1e1}',
    ]
    decoded_df = decode.decode_bmp180(
        make_df(spark, "attempts", make_cycle_attempts(1, [], [], json_payloads))
    )
    actual = sorted_rows(decoded_df, "attempt_no", "temperature", "pressure")
    assert actual == [(1, None, 900), (2, 2, None), (3, None, -10)]


def test_humidity_check_uses_custom_limits(spark):
    humidity_df = spark.createDataFrame(
        [(None,), (0.0,), (50.0,), (100.0,)], "humidity double"
    )
    checked_df = checks.check_humidity(humidity_df, limits=Range(0, 100))
    assert sorted_rows(checked_df) == [
        (None, None),
        (0, False),
        (50, True),
        (100, False),
    ]
