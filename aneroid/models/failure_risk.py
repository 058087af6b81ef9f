"""Predict whether a sensor's next first read attempt will fail, based on its recent history."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.operators.decode import decode, filter_by_sensors
from aneroid.operators.health import DEVICE_KEY
from aneroid.operators.skew import prepare_for_skew_join
from aneroid.schemas import SENSOR_KEY
from aneroid.sensors import STANDARD_SENSORS
from aneroid.sources.scratch import materialize

# Lookback windows for the history features: one slot, half an hour, two hours and one day.
_LOOKBACK_SLOTS = (1, 3, 12, 144)

# Smoothing prior with the weight of one read, so short histories do not produce extreme odds.
_PRIOR_FAILURE_RATE = 0.15


def _log_odds(slots: int) -> Column:
    lookback = (
        Window.partitionBy(*DEVICE_KEY).orderBy("slot_no").rangeBetween(-slots, -1)
    )
    failures = (
        F.coalesce(F.sum("failures").over(lookback), F.lit(0)) + _PRIOR_FAILURE_RATE
    )
    successes = F.coalesce(F.sum("successes").over(lookback), F.lit(0)) + (
        1 - _PRIOR_FAILURE_RATE
    )
    return F.log(failures / successes)


def _features() -> list[Column]:
    encoded_ordinals = range(2, len(STANDARD_SENSORS) + 1)
    one_hot = [
        (F.col("sensor_ord") == ordinal).cast("double") for ordinal in encoded_ordinals
    ]
    return [*map(_log_odds, _LOOKBACK_SLOTS), *one_hot]


def label_first_attempts(attempts: DataFrame) -> DataFrame:
    """Return the deduplicated first attempts per sensor and cycle, with a ``failed`` label."""
    first_attempts = decode(filter_by_sensors(attempts).filter("attempt_no = 1"))
    return first_attempts.selectExpr(
        *SENSOR_KEY, "observed_at", "NOT sane AS failed"
    ).distinct()


def _slot_no() -> Column:
    return clock.period_index("observed_at", clock.SLOT).alias("slot_no")


def _build_sensor_history(examples: DataFrame) -> DataFrame:
    """Count outcomes per sensor and slot, and add ``record``, the features from earlier slots."""
    slot_counts = examples.groupBy(*DEVICE_KEY, _slot_no()).agg(
        F.count_if("failed").alias("failures"),
        F.count_if(~F.col("failed")).alias("successes"),
    )
    return slot_counts.withColumn("record", F.array(*_features()))


def train_risk_model(examples: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a logistic regression to the output of :func:`label_first_attempts`.

    Features are rounded and aggregated into weighted rows first, so each solver iteration scans
    few rows. One neutral example keeps the model defined when the input is empty.
    """
    neutral_example = examples.sparkSession.range(1).selectExpr(
        f"array_repeat(0D, {len(_features())}) AS record",
        "0.5D AS failures",
        "0.5D AS successes",
    )
    rounded_features = "transform(record, value -> rint(10 * value) / 10) AS record"
    training_data = (
        _build_sensor_history(examples)
        .selectExpr(rounded_features, "failures", "successes")
        .unionByName(neutral_example)
        .groupBy("record")
        .agg(
            F.expr("sum(failures + successes) AS weight"),
            F.sum("failures").alias("failures"),
        )
        .select(
            array_to_vector(F.col("record")).alias("features"),
            F.expr("failures / weight AS label"),
            "weight",
        )
    )
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=1e-3, tol=1e-3
    )
    return estimator.fit(materialize(training_data))


def predict_failure_risk(
    examples: DataFrame, model: GeneralizedLinearRegressionModel
) -> DataFrame:
    """Add ``risk``, the predicted failure probability, to :func:`label_first_attempts` rows."""
    # Scoring with a column expression is several times faster than ``model.transform``.
    terms = [
        F.col("record")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    risk = 1 / (1 + F.exp(-sum(terms, model.intercept)))
    risks = _build_sensor_history(examples).select(
        *DEVICE_KEY, "slot_no", risk.alias("risk")
    )
    scored = examples.select("*", _slot_no()).join(
        prepare_for_skew_join(risks), [*DEVICE_KEY, "slot_no"]
    )
    return scored.select(*examples.columns, "risk")
