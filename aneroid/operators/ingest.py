"""Transform raw device reads into typed readings with a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.functions.evaluation import evaluate_once
from aneroid.operators.cycles import aggregate_cycles
from aneroid.operators.decode import decode
from aneroid.operators.reconcile import reconcile_aggregated
from aneroid.schemas import CYCLE_KEY, MEASUREMENT_TYPES
from aneroid.sensors import (
    DEFAULT_POLICY,
    SIGNED_SENSORS,
    STANDARD_SENSORS,
    RetryPolicy,
    Sensor,
)

# Maximum delay between observation and arrival at the collector before a read counts as late.
ALLOWED_DELAY = 20 * clock.MINUTE


def is_late(allowed_delay: int = ALLOWED_DELAY) -> Column:
    """Return whether an attempt was received more than ``allowed_delay`` after its observation."""
    return clock.elapsed_micros("observed_at", "received_at") > allowed_delay


def conform_cycles(cycles: DataFrame) -> DataFrame:
    """Add ``rounded`` (the measurements cast to their storage types) and the cycle's ``outcome``.

    The outcome is ``aborted`` for an aborted cycle, ``rejected`` if a rounded value overflows its
    type, and ``stored`` otherwise.
    """
    rounded = F.struct(
        *[
            F.col(name).try_cast(dtype).alias(name)
            for name, dtype in MEASUREMENT_TYPES.items()
        ]
    )
    overflow_condition = " OR ".join(
        f"({name} IS NOT NULL AND rounded.{name} IS NULL)" for name in MEASUREMENT_TYPES
    )
    outcome = (
        F.when(F.col("status") == "aborted", "aborted")
        .when(F.expr(overflow_condition), "rejected")
        .otherwise("stored")
    )
    return cycles.withColumn("rounded", evaluate_once(rounded)).withColumn(
        "outcome", outcome
    )


def clean_cycles(
    attempts: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Decode the attempts, aggregate them into cycles, then reconcile and conform every cycle."""
    cycles = aggregate_cycles(
        decode(attempts, sensors), len(sensors), policy.max_attempts
    )
    return conform_cycles(reconcile_aggregated(cycles, sensors, policy))


def to_readings(cleaned_cycles: DataFrame) -> DataFrame:
    """Return the readings of the cleaned cycles whose outcome is ``stored``."""
    return cleaned_cycles.filter("outcome = 'stored'").select(
        *CYCLE_KEY, "rounded.*", "created_at"
    )


def ingest(
    attempts: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return one typed reading per cycle that is neither aborted nor rejected.

    ``created_at`` is the cycle's last observation time, so reprocessing is deterministic.
    """
    return to_readings(clean_cycles(attempts, sensors, policy))


def compare_readings(old_readings: DataFrame, new_readings: DataFrame) -> DataFrame:
    """Return each cycle's ``old`` and ``new`` reading as structs, with the type of ``change``."""
    reading = F.struct(*MEASUREMENT_TYPES, "created_at")
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
        .otherwise("same")
    )
    return (
        old_readings.select(*CYCLE_KEY, reading.alias("old"))
        .join(new_readings.select(*CYCLE_KEY, reading.alias("new")), CYCLE_KEY, "full")
        .withColumn("change", change_type)
    )


def ingest_signed(
    attempts: DataFrame, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Ingest with sign-aware decoding; ``versus_standard`` compares it with standard decoding."""
    sensor_count = len(STANDARD_SENSORS)
    # Decode each read twice, offsetting the second copy's ordinal to select the signed sensor.
    ordinal_sql = f"IF(sensor_ord BETWEEN 1 AND {sensor_count}, sensor_ord + IF(signed, {sensor_count}, 0), 0)"
    duplicated = attempts.withColumn("signed", F.explode(F.lit([False, True])))
    decoded = decode(
        duplicated.withColumn("sensor_ord", F.expr(ordinal_sql)),
        [*STANDARD_SENSORS, *SIGNED_SENSORS],
    ).withColumn("sensor_ord", F.expr(f"sensor_ord - IF(signed, {sensor_count}, 0)"))
    cycles = aggregate_cycles(
        decoded, sensor_count, policy.max_attempts, F.col("signed")
    )
    return (
        conform_cycles(reconcile_aggregated(cycles, SIGNED_SENSORS, policy))
        .filter("outcome = 'stored'")
        .groupBy(*CYCLE_KEY, "created_at")
        .agg(
            F.expr("max(IF(signed, rounded, NULL)) AS new"),
            F.expr("max(IF(signed, NULL, rounded)) AS old"),
        )
        .filter("new IS NOT NULL")
        .selectExpr(
            *CYCLE_KEY,
            "new.*",
            "created_at",
            "IF(old IS NULL, 'recovered', IF(old = new, 'same', 'changed')) AS versus_standard",
        )
    )
