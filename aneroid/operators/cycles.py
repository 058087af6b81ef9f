"""Aggregation of each cycle's reads into one compact row, and accessors for that row.

Missing and failed attempts are equivalent, so only successfully parsed reads are kept. Each
sensor also has a summary struct in ``tallies``: ``parsed`` and ``sane`` are bitmasks of its
attempts, with attempt 1 as the least significant bit, and ``start`` is its offset in ``reads``.
A sensor's progress through a cycle is then a single number, the count of attempts used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.schemas import CYCLE_KEY, QUANTITIES

AGGREGATED_CYCLE_FIELDS = (
    "station_id bigint, cycle_id bigint, reads array<struct<sensor_ord int, attempt_no int, "
    "temperature double, humidity double, pressure double>>, "
    "tallies array<struct<parsed bigint, sane bigint, start int>>, "
    "started_at timestamp, created_at timestamp"
)

_ATTEMPT_MASK_BITS = 62


def aggregate_cycles(
    decoded: DataFrame,
    sensor_count: int,
    max_attempts: int,
    *extra_keys: Column,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per cycle: sorted ``reads``, ``tallies``, and first and last timestamps.

    Collecting reads into a set deduplicates them before the shuffle and leaves at most
    ``max_attempts`` entries per sensor, regardless of the cycle's row count. Supports streaming
    DataFrames. Any ``extra`` aggregate expressions are appended to the output.
    """
    if max_attempts > _ATTEMPT_MASK_BITS:
        raise ValueError(
            f"a policy may use up to {_ATTEMPT_MASK_BITS} reads per sensor: {max_attempts}"
        )
    is_usable = f"parsed AND attempt_no BETWEEN 1 AND {max_attempts}"
    read = F.when(F.expr(is_usable), F.struct("sensor_ord", "attempt_no", *QUANTITIES))

    def bitmask_sql(sensor_ord: int, flag: str) -> str:
        condition = f"sensor_ord = {sensor_ord} AND {flag} AND {is_usable}"
        return f"bit_or(IF({condition}, shiftleft(1L, attempt_no - 1), 0L))"

    def summary_sql(sensor_ord: int) -> str:
        preceding_counts = [
            f"bit_count({bitmask_sql(other, 'parsed')})"
            for other in range(1, sensor_ord)
        ]
        mask_fields = ", ".join(
            f"{bitmask_sql(sensor_ord, flag)} AS {flag}" for flag in ("parsed", "sane")
        )
        return f"struct({mask_fields}, {' + '.join(['0', *preceding_counts])} AS start)"

    return decoded.groupBy(*CYCLE_KEY, *extra_keys).agg(
        F.sort_array(F.collect_set(read)).alias("reads"),
        F.expr(
            f"array({', '.join(map(summary_sql, range(1, sensor_count + 1)))})"
        ).alias("tallies"),
        F.min("observed_at").alias("started_at"),
        F.max("observed_at").alias("created_at"),
        *extra,
    )


def explode_cycles(cycles: DataFrame) -> DataFrame:
    """Explode aggregated cycles into decoded rows that can be re-aggregated with new reads."""
    is_sane = is_attempt_bit_set(
        F.expr("tallies[read.sensor_ord - 1].sane"), F.col("read.attempt_no")
    )
    # Pad with two failed reads to preserve the first and last timestamps even if nothing parsed.
    reads = F.posexplode(F.expr("concat(reads, array(NULL, NULL))")).alias(
        "place", "read"
    )
    return cycles.select("*", reads).select(
        *CYCLE_KEY,
        "read.*",
        F.expr("read IS NOT NULL AS parsed"),
        F.coalesce(is_sane, F.lit(False)).alias("sane"),
        F.expr("IF(place = 0, started_at, created_at) AS observed_at"),
    )


def is_attempt_bit_set(bitmask: Column, attempt_no: Column) -> Column:
    """Return whether an attempt's bit is set in a ``parsed`` or ``sane`` bitmask."""
    return F.getbit(bitmask, attempt_no - 1) == 1


def attempts_used_after_selection(
    summary: Column, attempts_used: Column, max_tries: Column
) -> Column:
    """Advance ``attempts_used`` through the next sane read, by at most ``max_tries`` attempts."""
    remaining_mask = F.call_function("shiftright", summary["sane"], attempts_used)
    next_sane_offset = F.bit_count(remaining_mask.bitwiseXOR(remaining_mask - 1))
    return attempts_used + F.least(next_sane_offset, max_tries)


def parsed_count(summary: Column, attempts_used: Column) -> Column:
    """Count parsed reads in the first ``attempts_used`` attempts; needs ``attempts_used >= 1``."""
    return F.bit_count(
        F.call_function("shiftleft", summary["parsed"], 64 - attempts_used)
    )


def last_parsed_read(summary: Column, attempts_used: Column) -> Column:
    """Return the last parsed read in a sensor's first ``attempts_used`` attempts, or null."""
    count = parsed_count(summary, attempts_used)
    return F.when(count > 0, F.get("reads", summary["start"] + count - 1))
