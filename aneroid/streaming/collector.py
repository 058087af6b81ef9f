"""The collector as a single streaming job that writes directly to a warehouse's readings table."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.jobs.repair import replace_readings
from aneroid.jobs.uploads import with_created_at, drop_replayed_uploads
from aneroid.operators.ingest import to_readings
from aneroid.operators.uploads import conform_readings, first_accepted
from aneroid.schemas import CYCLE_KEY, MEASUREMENT_FIELDS
from aneroid.sources.keys import KeySet
from aneroid.sources.overlap import run_concurrently
from aneroid.sources.table import Table
from aneroid.sources.warehouse import Warehouse
from aneroid.streaming.job import MicroBatch
from aneroid.streaming.quality import LoggedIngest


@dataclass(kw_only=True)
class Collector(LoggedIngest):
    """Ingests uploads and raw device reads into the readings table and assigns their ids.

    A cycle's reading comes from its first valid upload, falling back to its device reads,
    regardless of arrival order, and keeps its id when updated. Readings written by batch jobs are
    left unchanged, as are their incidents. Incidents for all other cycles go to the warehouse's
    log. An upload without a timestamp gets ``load_time``, which defaults to the batch's time.
    """

    inputs = ("uploads", "attempts")
    _progress_name = "collector"

    warehouse: Warehouse
    load_time: datetime | None = None

    def result(self) -> DataFrame:
        return self.warehouse.readings.read()

    @property
    def _incidents(self) -> Table:
        return self.warehouse.incidents

    @cached_property
    def _accepted(self) -> Table:
        schema = (
            "station_id bigint, cycle_id bigint, upload_id bigint, received_at timestamp, "
            f"{MEASUREMENT_FIELDS}, created_at timestamp"
        )
        return self._table("accepted_uploads", schema, "created_at")

    def _logged_on(self, cycles: DataFrame) -> None:
        # No partition pruning: batch jobs also write to this log, possibly under other dates.
        return None

    def _accept(self, batch: MicroBatch, uploads: DataFrame) -> DataFrame:
        """Upsert and return the first valid upload for each cycle in ``uploads``."""
        conformed = batch.keep(
            with_created_at(conform_readings(uploads), self.load_time)
        )
        rejected = conformed.filter("status != 'ok'").distinct()
        self.warehouse.refused_uploads.append_new(rejected, ["upload_id"])
        affected_keys = KeySet(conformed, CYCLE_KEY)
        existing = self._accepted.matching(affected_keys).withColumn(
            "status", F.lit("ok")
        )
        candidates = conformed.select(*existing.columns).union(existing)
        return self._accepted.upsert(
            first_accepted(candidates, "created_at"), affected_keys
        )

    def _take_in(
        self, batch: MicroBatch, uploads: DataFrame, attempts: DataFrame
    ) -> DataFrame:
        uploaded, cleaned = run_concurrently(
            self.spark,
            lambda: self._accept(batch, uploads),
            lambda: self._clean(batch, attempts),
        )
        affected_cycles = uploaded.select(*CYCLE_KEY).union(cleaned.select(*CYCLE_KEY))
        affected_keys = KeySet(affected_cycles, CYCLE_KEY, repeats=False)
        accepted = batch.keep(self._accepted.matching(affected_keys))
        upload_readings = batch.keep(drop_replayed_uploads(self.warehouse, accepted))
        # Cycles cleaned in this batch are already available, so only look up the others.
        upload_only = batch.keep(
            uploaded.select(*CYCLE_KEY).join(cleaned, CYCLE_KEY, "anti")
        )
        existing_cycles = self._cycles.matching(
            KeySet(upload_only, CYCLE_KEY, repeats=False)
        )
        updates = (
            KeySet(upload_readings, CYCLE_KEY, repeats=False)
            .removed_from(to_readings(cleaned.unionByName(existing_cycles)))
            .unionByName(upload_readings, allowMissingColumns=True)
            .withColumn("streamed", F.lit(True))
        )
        stored = batch.keep(self.warehouse.readings.matching(affected_keys))
        batch_job_keys = KeySet(
            stored.filter("streamed IS NULL"), CYCLE_KEY, repeats=False
        )
        if batch_job_keys.size:
            updates, cleaned = batch_job_keys.removed_from(
                updates
            ), batch_job_keys.removed_from(cleaned)

        unstored = cleaned.filter("outcome != 'stored'")
        cleaned_keys = KeySet(cleaned, CYCLE_KEY, repeats=False)
        run_concurrently(
            self.spark,
            lambda: replace_readings(
                self.warehouse, stored.filter("streamed"), updates, batch.keep
            ),
            lambda: self.warehouse.unstored_cycles.upsert(unstored, cleaned_keys),
        )
        return cleaned
