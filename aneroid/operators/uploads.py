"""Parsing and reconciliation of station uploads and the collector's responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock, forms, strict_json
from aneroid.functions.evaluation import evaluate_once
from aneroid.operators.asof import AsOfInput, asof_join
from aneroid.operators.skew import prepare_for_skew_join
from aneroid.operators.spans import with_session_start
from aneroid.schemas import CYCLE_KEY, MEASUREMENT_TYPES

FAILURE_OUTCOMES = ("transport_error", "decode_error", "api_error")

# Fast path: nearly all replies match this exactly and need no parsing.
_SUCCESS_RESPONSE_BODY = '{"error":null}'

# Maximum delay for a reply to be matched to an upload.
REPLY_TIMEOUT = 10 * clock.MINUTE


def conform_readings(uploads: DataFrame) -> DataFrame:
    """Add each form body's validation ``status`` and, if ``ok``, its five rounded measurements.

    The status is ``not_numeric`` if any value is not a number, else ``overflow`` if any does not
    fit its storage type. Missing values become null and do not fail validation.
    """
    body = F.col("body")
    raw_values = F.struct(
        *[
            forms.extract_form_value(body, name).alias(name)
            for name in MEASUREMENT_TYPES
        ]
    )
    rounded_values = F.struct(
        *[
            forms.round_numeric_string(F.col(f"_written.{name}"), data_type).alias(name)
            for name, data_type in MEASUREMENT_TYPES.items()
        ]
    )
    numeric_flags = F.array(
        *[forms.is_decimal_number(F.col(f"_written.{m}")) for m in MEASUREMENT_TYPES]
    )
    has_overflow = " OR ".join(
        f"(_written.{m} IS NOT NULL AND _rounded.{m} IS NULL)"
        for m in MEASUREMENT_TYPES
    )
    status = (
        F.when(F.array_contains(numeric_flags, False), "not_numeric")
        .when(F.expr(has_overflow), "overflow")
        .otherwise("ok")
    )
    return (
        uploads.withColumn("_written", evaluate_once(raw_values))
        .withColumn("_rounded", evaluate_once(rounded_values))
        .withColumn("status", status)
        .withColumns(
            {
                m: F.expr(f"IF(status = 'ok', _rounded.{m}, NULL)")
                for m in MEASUREMENT_TYPES
            }
        )
        .drop("_written", "_rounded")
    )


def first_accepted(conformed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each cycle's accepted upload with the lowest ``upload_id``, plus ``extra_columns``."""
    upload = F.struct("upload_id", "received_at", *MEASUREMENT_TYPES, *extra_columns)
    return (
        conformed.filter("status = 'ok'")
        .groupBy(*CYCLE_KEY)
        .agg(F.min_by(upload, "upload_id").alias("upload"))
        .select(*CYCLE_KEY, "upload.*")
    )


def stored_upload_keys(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the distinct ``station_id`` and ``received_at`` keys of the stored readings.

    Only readings within the time range of the uploads are shuffled.
    """
    start_time, end_time = (
        uploads.select(aggregate("received_at")).scalar()
        for aggregate in (F.min, F.max)
    )
    in_range = readings.filter(F.col("created_at").between(start_time, end_time))
    return prepare_for_skew_join(
        in_range.selectExpr("station_id", "created_at AS received_at").distinct()
    )


def upload_outcomes(responses: DataFrame) -> DataFrame:
    """Replace each reply's ``body`` with its ``outcome`` and, for an API error, ``error_json``.

    Any top-level ``error`` member other than null is an error, even ``false``.
    """
    body = F.col("body")
    error_text = strict_json.members(body, "error string")["error"]
    outcome = (
        F.when(body.isNull(), "transport_error")
        .when(body == _SUCCESS_RESPONSE_BODY, "ok")
        .when(~strict_json.holds_value(body), "decode_error")
        .when(error_text.isNotNull(), "api_error")
        .otherwise("ok")
    )
    # When read as text, every value type except string is already serialized as JSON.
    error_variant = strict_json.members(body, "error variant")["error"]
    is_string = strict_json.string(error_variant) == error_text
    error_json = F.when(is_string, F.to_json(error_variant)).otherwise(error_text)
    return (
        responses.withColumn("outcome", evaluate_once(outcome))
        .withColumn("error_json", F.when(F.col("outcome") == "api_error", error_json))
        .drop("body")
    )


def resend_backlog(
    uploads: DataFrame, responses: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return the cycles without an ``ok`` reply; ``already_stored`` flags those stored anyway."""
    stored_uploads = uploads.join(
        stored_upload_keys(readings, uploads), ["station_id", "received_at"], "semi"
    )
    cycle_events = (
        upload_outcomes(responses.distinct())
        .unionByName(uploads.select(*CYCLE_KEY, "upload_id"), allowMissingColumns=True)
        .unionByName(
            stored_uploads.selectExpr(*CYCLE_KEY, "true AS stored"),
            allowMissingColumns=True,
        )
    )
    latest_first_key = (
        "IF(outcome IS NULL, NULL, struct(-unix_micros(replied_at) AS age, outcome))"
    )
    return (
        cycle_events.groupBy(*CYCLE_KEY)
        .agg(
            F.count("outcome").alias("reply_count"),
            F.expr(f"coalesce(min({latest_first_key}).outcome, 'no_reply')").alias(
                "last_outcome"
            ),
            F.min("upload_id").alias("upload_id"),
            (F.count("stored") > 0).alias("already_stored"),
            F.count_if(F.col("outcome") == "ok").alias("acknowledgements"),
        )
        .filter("acknowledgements = 0")
        .drop("acknowledgements")
    )


def collector_outages(responses: DataFrame) -> DataFrame:
    """Find runs of consecutive slots in which more than half of the fleet's replies failed."""
    slot = clock.floor_time("replied_at", clock.SLOT).alias("slot")
    counts = (
        upload_outcomes(responses.distinct())
        .groupBy(slot, "station_id", "outcome")
        .count()
    )

    def count_replies(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, count, 0))")

    outage_slots = (
        counts.groupBy("slot")
        .agg(
            (count_replies("outcome != 'ok'") > count_replies("outcome = 'ok'")).alias(
                "is_down"
            )
        )
        .filter("is_down")
        .select("slot", clock.shift_time("slot", clock.SLOT).alias("slot_end"))
    )
    return (
        counts.join(
            with_session_start(outage_slots, [], "slot", "slot_end", max_pause=0),
            "slot",
        )
        .groupBy(F.col("spell_start").alias("outage_start"))
        .agg(
            F.max("slot_end").alias("outage_end"),
            F.sum("count").alias("reply_count"),
            *[
                count_replies(f"outcome = '{outcome}'").alias(f"{outcome}s")
                for outcome in FAILURE_OUTCOMES
            ],
            F.expr(
                "count(DISTINCT IF(outcome != 'ok', station_id, NULL)) AS station_count"
            ),
        )
    )


def _alphabetical_rank(outcome_col: str) -> Column:
    return F.array_position(
        F.lit(sorted([*FAILURE_OUTCOMES, "ok"])), F.col(outcome_col)
    )


def match_replies(
    uploads: DataFrame, replies: DataFrame, timeout: int = REPLY_TIMEOUT
) -> DataFrame:
    """Add the ``replied_at`` and ``outcome`` of each timestamped upload's first reply.

    ``replies`` are classified responses. Both columns are null if none arrived within ``timeout``.
    """
    ranked = replies.withColumn("rank", _alphabetical_rank("outcome"))
    matched = asof_join(
        AsOfInput(uploads, "received_at", "upload_id"),
        AsOfInput(ranked, "replied_at", "rank"),
        CYCLE_KEY,
        "forward",
        timeout,
    )
    return matched.select(*uploads.columns, "match.replied_at", "match.outcome")
