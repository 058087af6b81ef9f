"""Repair stored readings affected by late-arriving device reads."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.jobs.ingest import OUTCOME_COLUMNS, TRACE_COLUMNS
from aneroid.jobs.summaries import refresh_daily_summary
from aneroid.operators.incidents import list_incidents
from aneroid.operators.ingest import clean_cycles, to_readings
from aneroid.schemas import CYCLE_KEY, ID_SORT_COLUMNS, MEASUREMENT_TYPES
from aneroid.sensors import DEFAULT_POLICY, STANDARD_SENSORS, RetryPolicy, Sensor
from aneroid.sources.keys import KeySet
from aneroid.sources.scratch import materialize
from aneroid.sources.table import collect_distinct_dates
from aneroid.sources.warehouse import Warehouse


def replace_readings(
    warehouse: Warehouse,
    stored: DataFrame,
    wanted: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    dates: Collection[date] | None = None,
) -> None:
    """Replace the ``stored`` readings with the ``wanted`` readings (one per cycle).

    A cycle present in both keeps its id and is not rewritten if unchanged. Duplicates dropped by
    compaction are not reinserted. ``materialize_fn`` materializes the change set for reuse.
    Pass the ``dates`` of the stored readings to prune all other dates from the scan.
    """
    readings = warehouse.readings
    content = F.struct(*[name for name in readings.schema.names if name != "id"])
    changes = materialize_fn(
        stored.select(*CYCLE_KEY, "id", content.alias("old"))
        .join(
            readings.conform(wanted).select(*CYCLE_KEY, content.alias("new")),
            CYCLE_KEY,
            "full",
        )
        .filter("old IS DISTINCT FROM new")
        .drop("old")
    )
    changed_keys = KeySet(changes, CYCLE_KEY, repeats=False)
    upserts = changes.filter("new IS NOT NULL").select("id", "new.*")
    dropped = warehouse.dropped_readings.matching(changed_keys)
    inserts = upserts.filter("id IS NULL").drop("id").join(dropped, CYCLE_KEY, "anti")
    with_ids = readings.with_new_ids(inserts, ID_SORT_COLUMNS, changed_keys.size)
    readings.upsert(
        upserts.filter("id IS NOT NULL").unionByName(with_ids), changed_keys, dates
    )


def reprocess_late_dates(
    warehouse: Warehouse,
    attempts: DataFrame,
    late_attempts: DataFrame,
    sensors: Sequence[Sensor] = STANDARD_SENSORS,
    policy: RetryPolicy = DEFAULT_POLICY,
) -> None:
    """Reprocess the cycles in ``late_attempts`` from all ``attempts``, including the late ones.

    Retained readings keep their ids. The incident log and daily summary are also updated if they
    exist. Cycles stored from an upload are skipped: the station's upload is the source of truth,
    regardless of any reads that arrive later.
    """
    cycles = materialize(late_attempts.select(*CYCLE_KEY).distinct())
    uploaded = warehouse.readings.matching(KeySet(cycles, CYCLE_KEY)).filter(
        "upload_id IS NOT NULL"
    )
    affected_keys = KeySet(
        materialize(cycles.join(uploaded, CYCLE_KEY, "anti")), CYCLE_KEY
    )
    affected_attempts = affected_keys.among(attempts)
    cleaned = clean_cycles(affected_attempts, sensors, policy)
    cleaned = materialize(cleaned.select(*OUTCOME_COLUMNS, *TRACE_COLUMNS))
    if warehouse.incidents.exists():
        warehouse.incidents.upsert(list_incidents(cleaned, policy), affected_keys)
    warehouse.unstored_cycles.upsert(
        cleaned.filter("outcome != 'stored'"), affected_keys
    )

    stored = warehouse.readings.matching(affected_keys)
    lineage = stored.drop("id", *MEASUREMENT_TYPES, "created_at")
    replace_readings(
        warehouse, stored, to_readings(cleaned).join(lineage, CYCLE_KEY, "left")
    )
    if warehouse.daily_summary.exists():
        refresh_daily_summary(
            warehouse, collect_distinct_dates(affected_attempts, "observed_at")
        )
