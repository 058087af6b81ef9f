"""Ingest rows that stations cleaned locally and uploaded to the collector."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.operators.uploads import (
    conform_readings,
    first_accepted,
    resend_backlog,
    stored_upload_keys,
)
from aneroid.schemas import CYCLE_KEY, ID_SORT_COLUMNS
from aneroid.sources.scratch import materialize, materialize_with_count
from aneroid.sources.table import collect_distinct_dates
from aneroid.sources.warehouse import Warehouse


def with_created_at(uploads: DataFrame, load_time: datetime | None) -> DataFrame:
    """Add ``created_at`` from ``received_at``, falling back to ``load_time``, then to now."""
    fallback = clock.literal(load_time or datetime.now(UTC))
    return uploads.withColumn("created_at", F.coalesce("received_at", fallback))


def drop_replayed_uploads(warehouse: Warehouse, uploads: DataFrame) -> DataFrame:
    """Drop uploads whose station and timestamp match a stored reading with a null ``cycle_id``."""
    stored = warehouse.readings.read(collect_distinct_dates(uploads, "received_at"))
    replayed_keys = stored_upload_keys(stored.filter("cycle_id IS NULL"), uploads)
    # Null timestamps bypass the join: they never match and would skew into one task per station.
    return (
        uploads.filter("received_at IS NOT NULL")
        .join(replayed_keys, ["station_id", "received_at"], "anti")
        .unionByName(uploads.filter("received_at IS NULL"))
    )


def append_uploads(
    warehouse: Warehouse, uploads: DataFrame, load_time: datetime | None = None
) -> None:
    """Append each cycle's first valid upload unless already stored, and quarantine rejected ones.

    Stored readings are matched by cycle key, or by station and timestamp if ``cycle_id`` is null.
    Uploads without a timestamp default to the load time.
    """
    rejected_body = F.expr("IF(status = 'ok', NULL, body)")
    conformed = materialize(conform_readings(uploads).withColumn("body", rejected_body))
    rejected = conformed.filter("status != 'ok'").distinct()
    warehouse.refused_uploads.append_new(rejected, ["upload_id"])

    accepted = materialize(warehouse.unknown(first_accepted(conformed), CYCLE_KEY))
    new_readings, count = materialize_with_count(
        with_created_at(drop_replayed_uploads(warehouse, accepted), load_time)
    )
    with_ids = warehouse.readings.with_new_ids(new_readings, ID_SORT_COLUMNS, count)
    warehouse.readings.append(with_ids, rebalance=False)


def refresh_resend_list(
    warehouse: Warehouse, uploads: DataFrame, responses: DataFrame, readings: DataFrame
) -> DataFrame:
    """Overwrite the resend table with unacknowledged, unstored cycles; return the full backlog."""
    backlog = materialize(resend_backlog(uploads, responses, readings))
    warehouse.resend.replace(backlog.filter("NOT already_stored"))
    return backlog
