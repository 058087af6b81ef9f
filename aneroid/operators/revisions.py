"""Change feed that records a cycle's reading each time the cycle closes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.operators.cycles import aggregate_cycles
from aneroid.operators.ingest import conform_cycles
from aneroid.operators.reconcile import reconcile_aggregated
from aneroid.operators.skew import prepare_for_skew_join
from aneroid.schemas import CYCLE_KEY, MEASUREMENT_FIELDS
from aneroid.sensors import DEFAULT_POLICY, STANDARD_SENSORS, RetryPolicy, Sensor

_READING_TYPE = f"struct<{MEASUREMENT_FIELDS}, created_at timestamp>"

# A revision holds the cycle's ``old`` and ``new`` reading, each null if absent.
REVISION_FIELDS = (
    "station_id bigint, cycle_id bigint, revision_no int, closed_at timestamp, read_count bigint, "
    f"change_kind string, old {_READING_TYPE}, new {_READING_TYPE}, started_at timestamp"
)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each cycle's latest revision as a struct column named ``last``."""
    revision = F.struct("revision_no", "closed_at", "read_count", "new", "started_at")
    return revisions.groupBy(*CYCLE_KEY).agg(
        F.max_by(revision, "revision_no").alias("last")
    )


def next_revisions(
    close_events: DataFrame,
    reads: DataFrame,
    published: DataFrame,
    quiet_period: int,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the revisions to append to ``published`` for cycles that close at ``closed_at``.

    A close event covers the cycle's distinct decoded ``reads`` received at least ``quiet_period``
    before it. An event with no new reads produces no revision, so closing is idempotent. Published
    revisions are immutable, so an event before the latest one is clamped to that revision's time.
    """
    latest = latest_revisions(published)
    closed_at = F.greatest("closed_at", "last.closed_at").alias("closed_at")
    close_times = (
        close_events.join(latest, CYCLE_KEY, "left")
        .select(*CYCLE_KEY, closed_at)
        .distinct()
    )
    is_covered = clock.elapsed_micros("received_at", "closed_at") >= quiet_period
    aggregated = aggregate_cycles(
        reads.join(prepare_for_skew_join(close_times), CYCLE_KEY).filter(is_covered),
        len(sensors),
        policy.max_attempts,
        F.col("closed_at"),
        extra=[F.count("*").alias("read_count")],
    )
    cycle_window = Window.partitionBy(*CYCLE_KEY).orderBy("closed_at")
    row_number = F.row_number().over(cycle_window)
    old = F.col("old")
    new = F.col("new")
    revision_cols = {
        "revision_no": row_number + F.zeroifnull("last.revision_no"),
        "old": F.when(row_number == 1, F.col("last.new")).otherwise(
            F.lag(new).over(cycle_window)
        ),
    }
    change_kind = F.when(old.eqNullSafe(new), "same").when(old.isNull(), "added")
    return (
        conform_cycles(reconcile_aggregated(aggregated, sensors, policy))
        .selectExpr(
            *[*CYCLE_KEY, "closed_at", "read_count", "started_at"],
            "IF(outcome = 'stored', struct(rounded.*, created_at), NULL) AS new",
        )
        .join(latest, CYCLE_KEY, "left")
        .filter("read_count > zeroifnull(last.read_count)")
        .withColumns(revision_cols)
        .withColumn(
            "change_kind",
            change_kind.when(new.isNull(), "removed").otherwise("changed"),
        )
        .drop("last")
    )


def net_changes(revisions: DataFrame) -> DataFrame:
    """Collapse consecutive revisions into one ``old`` and ``new`` reading per changed cycle."""
    endpoint_aggs = F.min_by("old", "revision_no").alias("old"), F.max_by(
        "new", "revision_no"
    ).alias("new")
    return (
        revisions.groupBy(*CYCLE_KEY)
        .agg(*endpoint_aggs)
        .filter("old IS DISTINCT FROM new")
    )


def extract_readings(changes: DataFrame, reading_col: str) -> DataFrame:
    """Flatten the non-null structs in ``reading_col`` (``old`` or ``new``) into readings."""
    return changes.filter(F.isnotnull(reading_col)).select(
        *CYCLE_KEY, f"{reading_col}.*"
    )
