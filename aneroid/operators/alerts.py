"""Alerts for stations whose three thermometers persistently disagree.

The rule is a per-station state machine, but it is evaluated without iterating over the rows.
A reading that completes a streak is flagged ``decisive``. An alert opens at the first of a run of
deviating decisive readings and closes at the first decisive reading after that run.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from aneroid.operators.runs import find_runs
from aneroid.operators.segments import RunningAggregate, SegmentedSeries
from aneroid.schemas import THERMOMETERS
from aneroid.sensors import MAX_DEVIATION
from aneroid.sources.scratch import materialize

ALERT_FIELDS = (
    "station_id bigint, opened_id bigint, opened_at timestamp, "
    "closed_id bigint, closed_at timestamp"
)

# Per-station state: the latest eligible readings, and the one that ``opened`` the current alert.
ALERT_STATE_FIELDS = "station_id bigint, id bigint, created_at timestamp, deviates boolean, opened boolean"

# Number of consecutive readings required to open or close an alert.
STREAK_LENGTH = 3

_DEVIATION_COLUMNS = ["station_id", "id", "created_at", "deviates"]


def _flag_deviations(readings: DataFrame, threshold: float) -> DataFrame:
    temp_columns = list(THERMOMETERS.values())
    max_gap = F.expr("greatest(ordered[1] - ordered[0], ordered[2] - ordered[1])")
    return (
        readings.dropna(subset=temp_columns)
        .withColumn("ordered", F.sort_array(F.array(*temp_columns)))
        .withColumn("deviates", max_gap > threshold)
        .select(*_DEVIATION_COLUMNS)
    )


def _mark_streaks(rows: DataFrame, in_order: WindowSpec) -> DataFrame:
    previous_flags = F.array(
        *[F.lag("deviates", lag).over(in_order) for lag in range(1, STREAK_LENGTH)]
    )
    return rows.withColumns(
        {
            "decisive": previous_flags == F.array_repeat("deviates", STREAK_LENGTH - 1),
            "recent": F.lead("id", STREAK_LENGTH - 1).over(in_order).isNull(),
        }
    )


def _with_next_reading(rows: DataFrame, in_order: WindowSpec) -> DataFrame:
    return rows.withColumn("next", F.lead(F.struct("id", "created_at")).over(in_order))


def update_alerts(
    readings: DataFrame,
    state: DataFrame,
    threshold: float = MAX_DEVIATION,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Process readings in id order and return the open or newly closed alerts and the new state.

    A reading is eligible if it has all three temperatures and is later than all preceding ones.
    ``state`` comes from the previous call, or is empty. ``keep`` materializes results used twice.
    """
    rows = _flag_deviations(readings, threshold).unionByName(
        state.filter("NOT opened").select(*_DEVIATION_COLUMNS)
    )
    series = SegmentedSeries(rows, ["station_id"], ["id", "created_at"])
    high_watermark = RunningAggregate(F.max, F.col("created_at"), include_own_row=False)
    eligible = series.running(rows, seen=high_watermark).filter(
        "seen IS NULL OR created_at > seen"
    )
    marked = keep(series.sliding(eligible, STREAK_LENGTH - 1, _mark_streaks))

    decisive = marked.filter("decisive").select(*_DEVIATION_COLUMNS)
    decisive = decisive.unionByName(state.filter("opened").select(*_DEVIATION_COLUMNS))
    transitions = find_runs(series, decisive, "deviates").select(
        "station_id", "first.*", "deviates"
    )
    open_events = keep(
        series.sliding(transitions, 1, _with_next_reading).filter("deviates")
    )

    alerts = open_events.selectExpr(
        "station_id",
        "id AS opened_id",
        "created_at AS opened_at",
        "next.id AS closed_id",
        "next.created_at AS closed_at",
    )
    recent = marked.filter("recent").selectExpr(*_DEVIATION_COLUMNS, "false AS opened")
    still_open = open_events.filter("next IS NULL").selectExpr(
        *_DEVIATION_COLUMNS, "true AS opened"
    )
    return alerts, recent.unionByName(still_open)


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate to one row per alert, which is closed if any of its input rows is closed."""
    close_aggs = [F.max(name).alias(name) for name in ("closed_id", "closed_at")]
    return alerts.groupBy("station_id", "opened_id", "opened_at").agg(*close_aggs)
