"""Hardware and network health reports computed from raw sensor reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.operators.coverage import slot_start
from aneroid.operators.decode import decode, filter_by_sensors
from aneroid.operators.ingest import ALLOWED_DELAY
from aneroid.operators.reconcile import total_attempts_used
from aneroid.operators.runs import find_runs
from aneroid.operators.segments import SegmentedSeries
from aneroid.schemas import ATTEMPT_KEY

DEVICE_KEY = ["station_id", "sensor_ord"]

# Length, in slots, of the sliding window over which failures are counted.
ALERT_SLOTS = clock.HOUR // clock.SLOT


def _counts(**conditions: str) -> list[Column]:
    return [
        F.expr(f"count_if({condition})").alias(name)
        for name, condition in conditions.items()
    ]


def sensor_health_daily(attempts: DataFrame) -> DataFrame:
    """Count distinct reads and failures by type per station, sensor and UTC day."""
    day = clock.floor_time("observed_at", clock.DAY).alias("day")
    reads = (
        decode(filter_by_sensors(attempts))
        .select(*ATTEMPT_KEY, day, "parsed", "sane")
        .distinct()
    )
    return (
        reads.groupBy(*DEVICE_KEY, "day")
        .agg(
            F.count("*").alias("attempt_count"),
            *_counts(
                unparsed_count="NOT parsed", out_of_range_count="parsed AND NOT sane"
            ),
            F.count_distinct("cycle_id").alias("cycle_count"),
            *_counts(first_try_count="sane AND attempt_no = 1"),
        )
        .withColumn(
            "failure_rate",
            F.expr("(unparsed_count + out_of_range_count) / attempt_count"),
        )
    )


def cycle_outcomes_daily(cleaned_cycles: DataFrame) -> DataFrame:
    """Count cleaned cycles by outcome and sum the attempts used, per station and UTC day."""
    day = clock.floor_time("created_at", clock.DAY).alias("day")
    return cleaned_cycles.groupBy("station_id", day).agg(
        F.count("*").alias("cycle_count"),
        *_counts(
            aborted_cycles="outcome = 'aborted'",
            rejected_cycles="outcome = 'rejected'",
            stored_cycles="outcome = 'stored'",
            stored_outliers="outcome = 'stored' AND status = 'outlier'",
            second_passes="passes > 1",
        ),
        F.sum(total_attempts_used()).alias("reads_used"),
    )


def failure_streaks(attempts: DataFrame, min_cycles: int = 3) -> DataFrame:
    """Find maximal runs of at least ``min_cycles`` cycles in which a sensor had no sane read."""
    cycles = (
        decode(filter_by_sensors(attempts))
        .groupBy(*DEVICE_KEY, "cycle_id")
        .agg(
            F.min("observed_at").alias("observed_at"),
            F.max("observed_at").alias("ended_at"),
            (~F.max("sane")).alias("failed"),
        )
    )
    series = SegmentedSeries(attempts, DEVICE_KEY, ["observed_at", "cycle_id"])
    return (
        find_runs(series, cycles, "failed", min_cycles, highest=["ended_at"])
        .filter("failed")
        .selectExpr(
            *DEVICE_KEY,
            "first.cycle_id AS first_cycle_id",
            "last.cycle_id AS last_cycle_id",
            "run_length AS cycle_count",
            "first.observed_at AS started_at",
            "ended_at",
            "is_final AS ongoing",
        )
    )


def arrival_delay_profile(
    attempts: DataFrame, allowed_delay: int = ALLOWED_DELAY
) -> DataFrame:
    """Compute exact arrival delay percentiles, in microseconds, per UTC hour of event time."""
    delays = attempts.select(
        *ATTEMPT_KEY,
        clock.floor_time("observed_at", clock.HOUR).alias("hour"),
        clock.elapsed_micros("observed_at", "received_at").alias("delay"),
    )
    ranks = {f"p{p}_delay_us": f"({p} * total_rows + 99) div 100" for p in (50, 99)}
    skip_condition = " AND ".join(
        f"{rank} NOT BETWEEN n AND last_n" for rank in ranks.values()
    )
    agg_exprs = [
        f"max(IF(n = {rank}, delay, NULL)) AS {name}" for name, rank in ranks.items()
    ]
    series = SegmentedSeries(delays, ["hour"], ["delay", *ATTEMPT_KEY])
    deduplicated = delays.distinct()
    percentiles = (
        series.rank(deduplicated, skip=F.expr(skip_condition))
        .groupBy("hour")
        .agg(*map(F.expr, agg_exprs))
    )
    conditions = {"early_count": "delay < 0", "late_count": f"delay > {allowed_delay}"}
    return (
        deduplicated.groupBy("hour")
        .agg(
            *_counts(attempt_count="true", **conditions),
            F.max("delay").alias("max_delay_us"),
        )
        .join(percentiles, "hour")
        .select("hour", "attempt_count", *conditions, *ranks, "max_delay_us")
    )


def count_failures(decoded: DataFrame) -> DataFrame:
    """Count total and failed (not ``sane``) reads per station, sensor and slot."""
    by_slot = decoded.groupBy(*DEVICE_KEY, slot_start("observed_at"))
    return by_slot.agg(
        F.count("*").alias("attempt_count"), *_counts(failed_count="NOT sane")
    )


def add_failure_counts(counts: DataFrame, period: str = "slot") -> DataFrame:
    """Sum the output of :func:`count_failures` by station, sensor and ``period``."""
    totals = [F.sum(name).alias(name) for name in ("attempt_count", "failed_count")]
    return counts.groupBy(*DEVICE_KEY, period).agg(*totals)


def failure_alerts(
    counts: DataFrame, window_slots: int = ALERT_SLOTS, min_attempts: int = 6
) -> DataFrame:
    """Return sliding windows of ``window_slots`` slots in which most of a sensor's reads failed."""
    window_starts = F.array(
        *[
            clock.shift_time("slot", -offset * clock.SLOT)
            for offset in range(window_slots)
        ]
    )
    exploded = counts.withColumn("period_start", F.explode(window_starts))
    window_counts = add_failure_counts(exploded, "period_start")
    return window_counts.filter(
        f"attempt_count >= {min_attempts} AND 2 * failed_count > attempt_count"
    )
