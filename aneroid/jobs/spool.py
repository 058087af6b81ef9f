"""Recover device reads from station spool files."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.jobs.repair import reprocess_late_dates
from aneroid.jobs.summaries import attempts_to_daily
from aneroid.operators.skew import task_count
from aneroid.schemas import ATTEMPT_KEY, CYCLE_KEY
from aneroid.sensors import DEFAULT_POLICY, STANDARD_SENSORS, RetryPolicy, Sensor
from aneroid.sources.keys import KeySet
from aneroid.sources.scratch import materialize
from aneroid.sources.spool import parse_lines, read_lines
from aneroid.sources.table import collect_distinct_dates
from aneroid.sources.warehouse import Warehouse


def scan_spool(warehouse: Warehouse, folder: str) -> DataFrame:
    """Parse a folder of JSON Lines files, and quarantine the invalid lines of each new file."""
    parsed = materialize(parse_lines(read_lines(warehouse.spark, folder)))
    warehouse.bad_lines.append_new(
        parsed.filter("NOT is_valid"), ["file_path", "bad_line"]
    )
    return parsed.drop("file_path")


def store_attempts(warehouse: Warehouse, attempts: DataFrame) -> None:
    """Deduplicate attempts and append those that are not already stored."""
    num_partitions = task_count(warehouse.spark, attempts.count())
    stored = warehouse.attempts.matching(KeySet(attempts, ATTEMPT_KEY))
    # A single shuffle both co-locates duplicates and range-partitions the rows by time.
    deduped = (
        attempts.join(stored.select(*ATTEMPT_KEY), ATTEMPT_KEY, "anti")
        .repartitionByRange(num_partitions, "observed_at", *ATTEMPT_KEY)
        .distinct()
    )
    warehouse.attempts.append(
        deduped.withColumn("merge_action", F.lit("kept")), rebalance=False
    )


def merge_spool(warehouse: Warehouse, spool_lines: DataFrame) -> DataFrame:
    """Upsert spooled attempts: insert missing ones and update payloads that differ.

    If an attempt has several lines, the last one wins. Only parts with updates are rewritten.
    Returns the valid lines.
    """
    parsed = materialize(parse_lines(spool_lines))
    warehouse.bad_lines.append_new(parsed.filter("NOT is_valid"), ["line_id"])

    last_line = F.max_by(F.struct("observed_at", "payload"), "line_id").alias("line")
    valid = parsed.filter("is_valid")
    latest = valid.groupBy(*ATTEMPT_KEY).agg(last_line)
    stored = warehouse.attempts.matching(KeySet(valid, ATTEMPT_KEY))
    changes = materialize(
        latest.join(stored, ATTEMPT_KEY, "left")
        .filter(
            "observed_at IS NULL OR coalesce(line.payload, payload) IS DISTINCT FROM payload"
        )
        .selectExpr(
            *ATTEMPT_KEY,
            "coalesce(observed_at, line.observed_at) AS observed_at",
            "line.payload",
            "received_at",
            "IF(observed_at IS NULL, 'inserted', 'updated') AS merge_action",
        )
    )
    updates = changes.filter("merge_action = 'updated'")
    dates = collect_distinct_dates(updates, "observed_at")
    warehouse.attempts.upsert(changes, KeySet(updates, ATTEMPT_KEY), dates)
    return valid


def _build_daily_report(warehouse: Warehouse, before: DataFrame) -> DataFrame:
    day = clock.floor_time("created_at", clock.DAY).alias("day")
    sources = [
        (before, F.lit("stored_before")),
        (warehouse.readings.read(), F.lit("stored_cycles")),
        (warehouse.unstored_cycles.read(), F.concat("outcome", F.lit("_cycles"))),
        (warehouse.incidents.read(), F.lit("incident_count")),
    ]
    summary = warehouse.daily_summary.read().drop("row_count")
    tagged_dfs = [
        df.select("station_id", day, kind.alias("kind")) for df, kind in sources
    ]
    cycle_kinds = ["stored_cycles", "aborted_cycles", "rejected_cycles"]
    kinds = ["stored_before", *cycle_kinds, "incident_count"]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            tagged_dfs,
            summary,
        )
        .groupBy("station_id", "day")
        .agg(
            *[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds],
            *[F.max(statistic).alias(statistic) for statistic in summary.columns[2:]],
        )
        .filter(f"{' + '.join(cycle_kinds)} > 0")
    )


def backfill(
    warehouse: Warehouse,
    attempts: DataFrame,
    spool_lines: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Load attempts and their downstream tables, then propagate spooled reads to every table.

    Only cycles affected by the spool lines are reprocessed. Returns, per station and UTC day, the
    pre-merge reading count, cycle counts by outcome, the incident count and the six statistics.
    """
    had_attempts = bool(warehouse.attempts.parts())
    store_attempts(warehouse, attempts)
    # A rerun must see the reads that an earlier run has already merged.
    stored = warehouse.attempts.read()
    loaded = KeySet(attempts, CYCLE_KEY).among(stored) if had_attempts else stored
    attempts_to_daily(warehouse, loaded, sensors, policy)
    before = warehouse.readings.read()
    recovered = merge_spool(warehouse, spool_lines)
    reprocess_late_dates(
        warehouse, warehouse.attempts.read(), recovered, sensors, policy
    )
    return _build_daily_report(warehouse, before)
