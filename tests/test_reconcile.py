"""Tests for the retry rules, using cycles with manually derived expected outcomes."""

from decimal import Decimal

import pytest

from aneroid.operators import selection
from aneroid.operators.decode import decode
from aneroid.operators.incidents import quality_log
from aneroid.operators.ingest import clean_cycles, ingest, ingest_signed
from aneroid.operators.reconcile import reconcile_cycles
from aneroid.plans.cycles import EXTRA
from aneroid.sensors import STANDARD_SENSORS, RetryPolicy
from tests.support import (
    at,
    make_cycle_attempts,
    make_df,
    make_payload,
    collect_rows,
    sorted_rows,
)

# A synthetic payload that no decoding rule can parse.
BAD_READ = "no data"
LOW_PRESSURE_PAYLOADS = [
    make_payload(3, 22, pressure=700),
    make_payload(3, 23, pressure=750),
    BAD_READ,
]

# Each scenario lists the reads of the three sensors, followed by the expected status,
# pass count, attempts used and temperatures.
SCENARIOS = {
    "clean": ([20], [21], [22], ("agreed", 1, 1, 1, 1, 20, 21, 22)),
    "first sane read wins": (
        [BAD_READ, 85, 20, 19],
        [21],
        [22],
        ("agreed", 1, 3, 1, 1, 20, 21, 22),
    ),
    "silence aborts": (
        [20],
        [BAD_READ, BAD_READ, BAD_READ, 21],
        [22],
        ("aborted", 1, 1, 3, 0, None, None, None),
    ),
    "absent sensor aborts": ([], [21], [22], ("aborted", 1, 3, 0, 0, None, None, None)),
    "last parsed is the fallback": (
        [20],
        [21],
        LOW_PRESSURE_PAYLOADS,
        ("agreed", 1, 1, 1, 3, 20, 21, 23),
    ),
    "outlier is read again": ([30, 20], [21], [22], ("agreed", 1, 2, 1, 1, 20, 21, 22)),
    "exactly five passes": ([26], [21], [20], ("agreed", 1, 1, 1, 1, 26, 21, 20)),
    "doubles decide": ([20.1, 16], [15.1], [15], ("agreed", 1, 2, 1, 1, 16, 15.1, 15)),
    "first outlier, not worst": (
        [10, 34],
        [20, 33],
        [35, 21],
        ("agreed", 1, 2, 2, 1, 34, 33, 35),
    ),
    "second pass": (
        [30, 30, 30, 20],
        [21, 23],
        [22, 24],
        ("agreed", 2, 4, 2, 2, 20, 23, 24),
    ),
    "outlier stays": (
        [30] * 6 + [20],
        [21, 21],
        [22, 22],
        ("outlier", 2, 6, 2, 2, 30, 21, 22),
    ),
    "held value prevents an abort": (
        [30],
        [21],
        [22],
        ("outlier", 2, 16, 4, 4, 30, 21, 22),
    ),
    "bad replaces sane": (
        [30] + [85] * 15,
        [21] * 2,
        [22] * 2,
        ("outlier", 2, 16, 2, 2, 85, 21, 22),
    ),
    "last possible read": (
        [85] * 17 + [20],
        [21] * 2,
        [22] * 2,
        ("agreed", 2, 18, 2, 2, 20, 21, 22),
    ),
}
OUTCOME_COLUMNS = ["status", "passes", "used_1", "used_2", "used_3"]
TEMPERATURE_COLUMNS = ["ds1820_temp", "am2302_temp", "bmp180_temp"]


def decode_cycle(spark, *sensor_reads, listed=STANDARD_SENSORS):
    return decode(
        make_df(spark, "attempts", make_cycle_attempts(1, *sensor_reads)), listed
    )


def test_scenarios_match_expected_outcomes_with_duplicate_rows(spark):
    rows = [
        row
        for cycle_id, scenario in enumerate(SCENARIOS.values())
        for row in make_cycle_attempts(cycle_id, *scenario[:3])
    ]
    reconciled = reconcile_cycles(decode(make_df(spark, "attempts", rows + rows[::-1])))
    outcomes = collect_rows(
        reconciled.orderBy("cycle_id"), *OUTCOME_COLUMNS, *TEMPERATURE_COLUMNS
    )
    assert dict(zip(SCENARIOS, outcomes, strict=True)) == {
        name: s[3] for name, s in SCENARIOS.items()
    }


@pytest.mark.parametrize(
    ("policy", "ending"),
    [
        (RetryPolicy(threshold=10), ("agreed", 1, 1, 1, 1)),
        (RetryPolicy(deviation_tries=0, reread_tries=0), ("outlier", 1, 1, 1, 1)),
        (
            RetryPolicy(tries=1, deviation_tries=1, reread_tries=4),
            ("agreed", 4, 8, 4, 4),
        ),
    ],
)
def test_retry_policy_controls_attempts_used(spark, policy, ending):
    reads = decode_cycle(spark, [30] * 7 + [20], [21], [22])
    assert collect_rows(reconcile_cycles(reads, policy=policy), *OUTCOME_COLUMNS) == [
        ending
    ]


def test_retry_policy_rejects_zero_tries():
    with pytest.raises(ValueError, match="tries"):
        RetryPolicy(tries=0)


def test_outlier_detection_uses_lower_median_for_four_sensors(spark):
    sensors = [*STANDARD_SENSORS, EXTRA]
    selected = selection.select_attempt(
        decode_cycle(spark, [10], [20], [30], [40], listed=sensors), sensors
    )
    flagged = selection.first_outlier(selection.deviation_flag(selected))
    assert sorted_rows(
        flagged, "sensor_ord", "median_temp", "is_outlier", "is_first_outlier"
    ) == [
        (1, 20, True, True),
        (2, 20, False, False),
        (3, 20, True, False),
        (4, 20, True, False),
    ]


def test_quality_log_lists_incidents_in_order(spark):
    log = quality_log(
        decode_cycle(
            spark, [BAD_READ, 30, 30, 85, BAD_READ, BAD_READ, 20], [21, 21], [22]
        )
    )
    columns = [
        "seq",
        "incident",
        "sensor_ord",
        "attempt_no",
        "temperature",
        "median_temp",
    ]
    assert sorted_rows(log, *columns) == [
        (1, "read_failed", 1, 1, None, None),
        (2, "high_deviation", 1, 2, 30, 22),
        (3, "high_deviation", 1, 3, 30, 22),
        (4, "sanity_failed", 1, 4, 85, None),
        (5, "read_failed", 1, 5, 85, None),
        (6, "read_failed", 1, 6, 85, None),
        (7, "fallback_used", 1, 6, 85, None),
        (8, "high_deviation", 1, 6, 85, 22),
        (9, "full_reread", 1, 6, 85, 22),
        (10, "read_failed", 3, 2, 22, None),
        (11, "read_failed", 3, 3, 22, None),
        (12, "read_failed", 3, 4, 22, None),
        (13, "fallback_used", 3, 4, 22, None),
    ]


def test_quality_log_stops_at_abort(spark):
    log = quality_log(decode_cycle(spark, [20], [], [BAD_READ]))
    assert sorted_rows(log, "seq", "incident", "sensor_ord")[2:] == [
        (3, "read_failed", 2),
        (4, "aborted", 2),
    ]


def test_values_round_half_away_from_zero_and_overflow_rejects_cycle(spark):
    rows = (
        make_cycle_attempts(
            1,
            [21.25, BAD_READ],
            [make_payload(2, 21.25, humidity=99.94)],
            [make_payload(3, 21.25, pressure=1000.005)],
        )
        + make_cycle_attempts(2, [20], [make_payload(2, 20, humidity=99.95)], [20])
        + make_cycle_attempts(3, [20], [20], [make_payload(3, 20, pressure=101325)])
    )
    attempts = make_df(spark, "attempts", rows)
    outcomes = sorted_rows(clean_cycles(attempts), "cycle_id", "outcome")
    assert outcomes == [(1, "stored"), (2, "rejected"), (3, "rejected")]
    expected_values = map(Decimal, ["21.250", "21.3", "99.9", "21.3", "1000.01"])
    assert collect_rows(ingest(attempts)) == [(1, 1, *expected_values, at(seconds=10))]


def test_ingest_signed_recovers_negative_temperatures(spark):
    rows = (
        make_cycle_attempts(1, [-3.25], [-3.25], [-3.25])
        + make_cycle_attempts(2, [1], [-10.5], [0])
        + make_cycle_attempts(3, [20], [20], [20])
    )
    signed = ingest_signed(make_df(spark, "attempts", rows))
    assert sorted_rows(signed, "cycle_id", "am2302_temp", "versus_standard") == [
        (1, Decimal("-3.3"), "recovered"),
        (2, Decimal("-10.5"), "changed"),
        (3, Decimal("20.0"), "same"),
    ]
