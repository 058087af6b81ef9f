"""Reconcile a cycle's final values when its thermometers disagree.

Each retry changes the median, which determines the next retry, so window functions cannot
express the logic. An aggregated cycle is one small row, so reconciliation is a fold over that
row: each step compares the sensors with the median and produces a *check*. The list of checks is
the cycle's full trace, from which its final values, cost and incidents are derived.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions.evaluation import bind, built_once, evaluate_once
from aneroid.operators.cycles import (
    aggregate_cycles,
    last_parsed_read,
    parsed_count,
    attempts_used_after_selection,
)
from aneroid.schemas import CYCLE_KEY
from aneroid.sensors import (
    DEFAULT_POLICY,
    STANDARD_SENSORS,
    RetryPolicy,
    Sensor,
    result_columns,
)

# The only check of an aborted cycle. Sensors after ``silent_sensor`` were never read.
_ABORTED_CHECK_SQL = """struct(
    transform(_used, (count, place) -> IF(place < silent_sensor, count, 0)) AS used,
    double(NULL) AS median,
    int(NULL) AS outlier
)"""


@dataclass(frozen=True)
class _CheckExpressions:
    """Check expressions for an aggregated cycle. ``used`` is an array of attempts per sensor."""

    tallies: list[Column]
    tries: Column
    threshold: Column
    per_pass: int

    def silent_sensor(self) -> Column:
        return _first_matching_sensor(
            [parsed_count(tally, self.tries) == 0 for tally in self.tallies]
        )

    def first_used(self) -> Column:
        zero = F.lit(0)
        return F.array(
            [
                attempts_used_after_selection(tally, zero, self.tries)
                for tally in self.tallies
            ]
        )

    def temperatures(self, used: Column) -> Column:
        latest_reads = [
            last_parsed_read(tally, used[index])
            for index, tally in enumerate(self.tallies)
        ]
        return F.array([read["temperature"] for read in latest_reads])

    def compare(self, used: Column, temperatures: Column) -> Column:
        sensor_count, zero = len(self.tallies), F.lit(0.0)
        median = F.coalesce(F.sort_array(temperatures)[(sensor_count - 1) // 2], zero)
        values = [
            F.coalesce(temperatures[index], zero) for index in range(sensor_count)
        ]
        outlier = _first_matching_sensor(
            [F.abs(value - median) > self.threshold for value in values]
        )
        return F.struct(
            used.alias("used"), median.alias("median"), outlier.alias("outlier")
        )

    def extend(self, checks: Column, check_index: Column) -> Column:
        """Apply one fold step: retry the last outlier, or all sensors at the start of a pass."""
        last_check = F.get(checks, check_index - 1)
        outlier = last_check["outlier"]
        starts_pass = check_index % self.per_pass == 0

        def advance_attempts(index: int) -> Column:
            tries = F.when(starts_pass | (outlier == index + 1), self.tries).otherwise(
                0
            )
            return attempts_used_after_selection(
                self.tallies[index], last_check["used"][index], tries
            )

        def build_check(used: Column) -> Column:
            return bind(
                self.temperatures(used),
                lambda temperatures: self.compare(used, temperatures),
            )

        next_check = bind(
            F.array([advance_attempts(index) for index in range(len(self.tallies))]),
            build_check,
        )
        return F.when(outlier.isNull(), checks).otherwise(
            F.concat(checks, F.array(next_check))
        )


def _first_matching_sensor(conditions: list[Column]) -> Column:
    """Return the ``sensor_ord`` of the first sensor whose condition is true, or null."""
    return F.coalesce(
        *[F.when(condition, ordinal) for ordinal, condition in enumerate(conditions, 1)]
    )


def _tally_columns(sensor_count: int) -> list[Column]:
    return [F.expr(f"tallies[{index}]") for index in range(sensor_count)]


@built_once
def _trace_steps(
    sensor_count: int, policy: RetryPolicy, tries: str | None, threshold: str | None
) -> list[dict[str, Column]]:
    """Build the trace columns, grouped into steps in dependency order."""
    check_exprs = _CheckExpressions(
        _tally_columns(sensor_count),
        F.col(tries) if tries else F.lit(policy.tries),
        F.col(threshold) if threshold else F.lit(policy.threshold),
        policy.checks_per_pass,
    )
    check_indices = F.lit(list(range(1, policy.max_checks))).cast("array<int>")
    # Most cycles end after the first check, so evaluate it outside the slower fold.
    checks = (
        F.when(F.col("silent_sensor").isNotNull(), F.array(F.expr(_ABORTED_CHECK_SQL)))
        .when(F.col("_first.outlier").isNull(), F.array("_first"))
        .otherwise(F.aggregate(check_indices, F.array("_first"), check_exprs.extend))
    )
    return [
        {
            "silent_sensor": check_exprs.silent_sensor(),
            "_used": check_exprs.first_used(),
        },
        {"_temperatures": check_exprs.temperatures(F.col("_used"))},
        {"_first": check_exprs.compare(F.col("_used"), F.col("_temperatures"))},
        {"checks": evaluate_once(checks)},
    ]


def trace_cycles(
    cycles: DataFrame,
    sensor_count: int,
    policy: RetryPolicy,
    tries: str | None = None,
    threshold: str | None = None,
) -> DataFrame:
    """Add ``silent_sensor`` and ``checks`` to aggregated cycles.

    ``silent_sensor`` is the first sensor with no parsed read in its first selection, which aborts
    the cycle; it is null otherwise. Each check holds the cumulative attempts ``used`` per sensor,
    the ``median`` and the first ``outlier``, if any. An aborted cycle has one check, with only
    ``used`` set. ``tries`` and ``threshold`` name columns that override the policy per row.
    """
    for step in _trace_steps(sensor_count, policy, tries, threshold):
        cycles = cycles.withColumns(step)
    return cycles.drop("_used", "_temperatures", "_first")


@built_once
def _outcome_columns(
    sensor_count: int, policy: RetryPolicy
) -> tuple[Column, dict[str, Column]]:
    """Build the expressions for a traced cycle's final reads and outcome columns."""
    final_check = F.element_at("checks", -1)
    is_aborted = F.col("silent_sensor").isNotNull()
    used = final_check["used"]
    sensors_agree = final_check["outlier"].isNull()
    final_reads = [
        last_parsed_read(tally, used[index])
        for index, tally in enumerate(_tally_columns(sensor_count))
    ]
    outcome_cols = {
        "status": F.when(is_aborted, "aborted")
        .when(sensors_agree, "agreed")
        .otherwise("outlier"),
        "passes": F.expr(f"int((size(checks) - 1) div {policy.checks_per_pass} + 1)"),
        "used": used,
    }
    return evaluate_once(F.when(~is_aborted, F.array(final_reads))), outcome_cols


def finalize_cycles(
    traced: DataFrame, sensors: Sequence[Sensor], policy: RetryPolicy
) -> DataFrame:
    """Add ``status``, ``passes``, ``used`` and the final measurements to traced cycles."""
    final_reads, outcome_cols = _outcome_columns(len(sensors), policy)
    measurements = {
        column: F.expr(f"_held[{index}].{quantity}")
        for index, sensor in enumerate(sensors)
        for quantity, column in sensor.columns.items()
    }
    return (
        traced.withColumn("_held", final_reads)
        .withColumns(outcome_cols | measurements)
        .drop("_held")
    )


def reconcile_aggregated(
    cycles: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Add the trace and outcome columns to aggregated cycles without a shuffle."""
    return finalize_cycles(trace_cycles(cycles, len(sensors), policy), sensors, policy)


def total_attempts_used() -> Column:
    """Return the total attempts used by a finalized cycle across all its sensors."""
    return F.expr("aggregate(used, 0L, (total, count) -> total + count)")


def reconcile_cycles(
    decoded: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per cycle with its status, cost and unrounded final measurements.

    The status is ``agreed``, ``outlier`` if the retry budget ran out first, or ``aborted``, in
    which case the measurements are null.
    """
    aggregated = aggregate_cycles(decoded, len(sensors), policy.max_attempts)
    cycles = reconcile_aggregated(aggregated, sensors, policy)
    used_exprs = [f"used[{index}] AS used_{index + 1}" for index in range(len(sensors))]
    return cycles.selectExpr(
        *CYCLE_KEY, "status", "passes", *used_exprs, *result_columns(sensors)
    )


def compare_policies(
    decoded: DataFrame,
    tries: Sequence[int],
    thresholds: Sequence[float],
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    baseline: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report the cost and changes from ``baseline`` for each ``tries`` and threshold combination.

    The reads are decoded and shuffled once; only the fold is repeated per combination.
    """
    max_tries_policy = replace(baseline, tries=max(baseline.tries, *tries))
    measurements = F.struct(*result_columns(sensors))
    param_grid = [
        F.struct(F.lit(try_count).alias("tries"), F.lit(threshold).alias("threshold"))
        for try_count, threshold in product(tries, thresholds)
    ]
    aggregated = aggregate_cycles(decoded, len(sensors), max_tries_policy.max_attempts)
    scenarios = (
        reconcile_aggregated(aggregated, sensors, baseline)
        .select("reads", "tallies", measurements.alias("baseline"))
        .select("*", F.inline(F.array(param_grid)))
    )
    traced = trace_cycles(scenarios, len(sensors), baseline, "tries", "threshold")
    status_counts = [
        F.count_if(F.col("status") == status).alias(f"{status}_cycles")
        for status in ("agreed", "outlier", "aborted")
    ]
    return (
        finalize_cycles(traced, sensors, baseline)
        .groupBy("tries", "threshold")
        .agg(
            *status_counts,
            F.count_if(F.col("passes") > 1).alias("second_passes"),
            F.sum(total_attempts_used()).alias("reads_used"),
            F.count_if(measurements != F.col("baseline")).alias("changed_cycles"),
        )
    )
