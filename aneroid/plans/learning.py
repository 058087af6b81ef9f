"""Queries that train, save and apply models on the input tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from aneroid.jobs import learning
from aneroid.models import fusion
from aneroid.models.store import ModelStore
from aneroid.sources.inputs import load

# Models are trained on data before these cutoffs and applied to the rest.
READINGS_CUTOFF = datetime(2024, 4, 1, tzinfo=UTC)
ATTEMPTS_CUTOFF = datetime(2024, 4, 10, tzinfo=UTC)


def impute_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the primary temperature from the other sensors, for use when its thermometer fails."""
    readings = load(spark, data_dir, "readings")
    return learning.impute(ModelStore.in_scratch(spark), readings, READINGS_CUTOFF)


def forecast_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's hourly temperature three hours ahead."""
    tables = load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    return learning.predict_temperature(
        ModelStore.in_scratch(spark), *tables, READINGS_CUTOFF
    )


def read_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from a sensor's recent history whether its first attempt in the next cycle will fail."""
    attempts = load(spark, data_dir, "attempts")
    return learning.predict_failures(
        ModelStore.in_scratch(spark), attempts, ATTEMPTS_CUTOFF
    )


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by the shape of their daily temperature curve."""
    tables = load(spark, data_dir, "readings"), load(spark, data_dir, "stations")
    return learning.cluster_stations(ModelStore.in_scratch(spark), *tables)


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from each reading's five measurements."""
    return learning.score_anomalies(
        ModelStore.in_scratch(spark), load(spark, data_dir, "readings")
    )


def thermometer_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each thermometer's noise, bias and drift from its deviations from the others."""
    errors = fusion.fit_thermometer_errors(load(spark, data_dir, "readings"))
    return fusion.errors_by_sensor(errors)


def sensor_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true temperature and its uncertainty for every reading."""
    return learning.fuse(
        ModelStore.in_scratch(spark), load(spark, data_dir, "readings")
    )
