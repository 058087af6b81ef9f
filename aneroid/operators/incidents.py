"""Data quality log of the incidents that occur while reconciling each cycle's values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.operators.cycles import (
    aggregate_cycles,
    last_parsed_read,
    is_attempt_bit_set,
)
from aneroid.operators.reconcile import trace_cycles
from aneroid.schemas import CYCLE_KEY, QUANTITIES
from aneroid.sensors import DEFAULT_POLICY, STANDARD_SENSORS, RetryPolicy, Sensor

INCIDENT_FIELDS = (
    "station_id bigint, cycle_id bigint, seq int, incident string, sensor_ord int, attempt_no int, "
    "temperature double, humidity double, pressure double, median_temp double, created_at timestamp"
)


def _explode_trace_steps(traced_cycles: DataFrame) -> DataFrame:
    """Explode traced cycles into one row per attempt used and one per outlier detected.

    Each check has one step (``turn``) per sensor, covering the attempts used since the previous
    check, and a final step for the outlier, if any, flagged by ``is_finding``.
    """
    prior_attempts = "coalesce(get(checks, check_no - 1).used[turn], 0)"
    return (
        traced_cycles.select("*", F.posexplode("checks").alias("check_no", "check"))
        .withColumn("turn", F.expr("explode(sequence(0, size(tallies)))"))
        .withColumn("is_finding", F.expr("turn = size(tallies)"))
        .withColumn("sensor_ord", F.expr("IF(is_finding, check.outlier, turn + 1)"))
        .withColumn("last_no", F.expr("get(check.used, sensor_ord - 1)"))
        .withColumn(
            "first_no", F.expr(f"IF(is_finding, last_no, {prior_attempts} + 1)")
        )
        .filter("first_no <= last_no")
        .withColumn("attempt_no", F.explode(F.sequence("first_no", "last_no")))
    )


def list_incidents(traced_cycles: DataFrame, policy: RetryPolicy) -> DataFrame:
    """Return one row per incident, with the sensor's last parsed read as of that attempt."""
    summary = F.expr("tallies[sensor_ord - 1]")
    attempt_no = F.col("attempt_no")
    is_outlier = F.col("is_finding")
    failure_reason = (
        F.when(is_outlier, "high_deviation")
        .when(is_attempt_bit_set(summary["parsed"], attempt_no), "sanity_failed")
        .otherwise("read_failed")
    )
    action_taken = F.expr(f"""CASE
        WHEN is_finding AND check_no + 1 = {policy.max_checks} THEN 'outlier_ignored'
        WHEN is_finding AND (check_no + 1) % {policy.checks_per_pass} = 0 THEN 'full_reread'
        WHEN is_finding OR attempt_no < last_no THEN NULL
        WHEN held IS NULL THEN 'aborted'
        ELSE 'fallback_used'
    END""")
    cycle_window = Window.partitionBy(*CYCLE_KEY).orderBy(
        "check_no", "turn", "attempt_no", "part"
    )
    return (
        _explode_trace_steps(traced_cycles)
        .filter(is_outlier | ~is_attempt_bit_set(summary["sane"], attempt_no))
        .withColumn("held", last_parsed_read(summary, attempt_no))
        .withColumn("median_temp", F.when(is_outlier, F.col("check.median")))
        .select(
            "*",
            F.posexplode(F.array(failure_reason, action_taken)).alias(
                "part", "incident"
            ),
        )
        .filter("incident IS NOT NULL")
        .select(
            *CYCLE_KEY,
            F.row_number().over(cycle_window).alias("seq"),
            "incident",
            "sensor_ord",
            "attempt_no",
            *[f"held.{quantity}" for quantity in QUANTITIES],
            "median_temp",
            "created_at",
        )
    )


def quality_log(
    decoded: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one row per incident; ``seq`` numbers a cycle's incidents in order of occurrence."""
    cycles = aggregate_cycles(decoded, len(sensors), policy.max_attempts)
    return list_incidents(trace_cycles(cycles, len(sensors), policy), policy)
