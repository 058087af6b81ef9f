"""Streaming join of uploads with their replies."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aneroid.operators.skew import lookup
from aneroid.operators.uploads import match_replies, upload_outcomes
from aneroid.schemas import CYCLE_KEY
from aneroid.sources.table import MergeTable, collect_distinct_dates
from aneroid.streaming.job import MicroBatch, StreamJob

_UPLOAD_COLUMNS = ["upload_id", *CYCLE_KEY, "received_at"]
_REPLY_COLUMNS = [*CYCLE_KEY, "replied_at", "outcome"]
_REPLY_SCHEMA = (
    "station_id bigint, cycle_id bigint, replied_at timestamp, outcome string"
)


def _union_uploads_and_replies(uploads: DataFrame, replies: DataFrame) -> DataFrame:
    return uploads.select(*_UPLOAD_COLUMNS).unionByName(
        replies.select(*_REPLY_COLUMNS), allowMissingColumns=True
    )


def _select_uploads(events: DataFrame) -> DataFrame:
    return events.filter("upload_id IS NOT NULL").select(*_UPLOAD_COLUMNS)


def _select_replies(events: DataFrame) -> DataFrame:
    return events.filter("upload_id IS NULL").select(*_REPLY_COLUMNS)


def _get_earliest_reply(answers: DataFrame) -> DataFrame:
    reply = F.when(F.col("outcome").isNotNull(), F.struct("replied_at", "outcome"))
    return (
        answers.groupBy(*_UPLOAD_COLUMNS)
        .agg(F.min(reply).alias("reply"))
        .select(*_UPLOAD_COLUMNS, "reply.*")
    )


class UploadAcks(StreamJob):
    """Matches each upload to its first on-time reply. Either may arrive first, with any delay.

    A stream-stream join would need unbounded state for this. Instead, both sides are stored in
    date-partitioned tables, and each batch rejoins its own cycles within the affected partitions.
    """

    inputs = ("uploads", "responses")

    def _follow(self, uploads: DataFrame, responses: DataFrame) -> StreamingQuery:
        replies = upload_outcomes(responses)
        events = _union_uploads_and_replies(uploads, replies)
        return self._launch("acks", events, self._match)

    def result(self) -> DataFrame:
        return self._answers.read().selectExpr(
            "upload_id",
            *CYCLE_KEY,
            "replied_at",
            "coalesce(outcome, IF(received_at IS NULL, 'unstamped', 'no_reply')) AS outcome",
        )

    @cached_property
    def _replies(self) -> MergeTable:
        table = self._table("replies", _REPLY_SCHEMA, "replied_at")
        return MergeTable(table, lambda df: df.distinct())

    @cached_property
    def _answers(self) -> MergeTable:
        schema = f"upload_id bigint, received_at timestamp, {_REPLY_SCHEMA}"
        return MergeTable(
            self._table("answers", schema, "received_at"), _get_earliest_reply
        )

    def _match(self, batch: MicroBatch) -> None:
        events = batch.keep(batch.rows.distinct())
        new_uploads = _select_uploads(events)
        self._replies.add(_select_replies(events), batch.label)

        # Include adjacent dates, since an upload and its reply may fall on either side of midnight.
        batch_dates = collect_distinct_dates(events, "received_at", "replied_at")
        dates = {
            day + timedelta(days=offset) for day in batch_dates for offset in (-1, 0, 1)
        }
        cycle_keys = batch.keep(events.select(*CYCLE_KEY).distinct())
        existing = _union_uploads_and_replies(
            self._answers.table.read(dates), self._replies.table.read(dates)
        )
        candidates = batch.keep(
            lookup(existing, cycle_keys, CYCLE_KEY, ["upload_id", "replied_at"], "semi")
        )
        with_timestamp = new_uploads.unionByName(_select_uploads(candidates)).filter(
            "received_at IS NOT NULL"
        )
        acks = match_replies(
            batch.keep(with_timestamp.distinct()), _select_replies(candidates)
        )
        missing_timestamp = new_uploads.filter("received_at IS NULL")
        self._answers.add(
            acks.unionByName(missing_timestamp, allowMissingColumns=True), batch.label
        )
