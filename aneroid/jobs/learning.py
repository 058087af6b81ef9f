"""Train models, persist them in a model store and load them for batch inference."""

from datetime import datetime

from pyspark.ml.regression import (
    GeneralizedLinearRegressionModel,
    LinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.models import (
    anomalies,
    failure_risk,
    forecast,
    fusion,
    imputation,
    profiles,
)
from aneroid.models.store import ModelStore
from aneroid.sources.scratch import materialize


def _is_before(time_column: str, cutoff: datetime) -> Column:
    return F.col(time_column) < clock.literal(cutoff)


def impute(store: ModelStore, readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Impute main temperatures from ``cutoff`` on. Train on earlier data if no model exists."""
    is_train = _is_before("created_at", cutoff)
    offsets = store.table(
        "offsets", lambda: imputation.fit_offsets(readings.filter(is_train))
    )
    return imputation.impute_temperature(readings.filter(~is_train), offsets)


def predict_temperature(
    store: ModelStore, readings: DataFrame, stations: DataFrame, cutoff: datetime
) -> DataFrame:
    """Forecast each station hour from ``cutoff`` on. Train on earlier data if no model exists."""
    features = materialize(forecast.build_forecast_features(readings, stations))
    model = store.model(
        "forecast",
        LinearRegressionModel,
        lambda: forecast.train_forecaster(features, cutoff),
    )
    return forecast.forecast_temperature(
        features.filter(~_is_before("hour", cutoff)), model
    )


def predict_failures(
    store: ModelStore, attempts: DataFrame, cutoff: datetime
) -> DataFrame:
    """Score each first attempt from ``cutoff`` on. Train on earlier data if no model exists."""
    labeled = materialize(failure_risk.label_first_attempts(attempts))
    is_train = _is_before("observed_at", cutoff)
    model = store.model(
        "failure_risk",
        GeneralizedLinearRegressionModel,
        lambda: failure_risk.train_risk_model(labeled.filter(is_train)),
    )
    return failure_risk.predict_failure_risk(labeled, model).filter(~is_train)


def cluster_stations(
    store: ModelStore, readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Assign each station to the nearest daily profile centroid. Fit centroids if none exist."""
    daily_profiles = materialize(profiles.daily_profiles(readings, stations))
    centroids = store.table(
        "cluster_centres", lambda: profiles.fit_centroids(daily_profiles)
    )
    return profiles.assign_clusters(daily_profiles, centroids)


def score_anomalies(store: ModelStore, readings: DataFrame) -> DataFrame:
    """Compute each reading's anomaly score. Train on the same readings if no model exists."""
    stats = store.table("usual_values", lambda: anomalies.fit_feature_stats(readings))
    correlations = store.table(
        "correlations", lambda: anomalies.fit_correlations(readings, stats)
    )
    return anomalies.score_readings(readings, stats, correlations)


def fuse(store: ModelStore, readings: DataFrame) -> DataFrame:
    """Fuse each reading's temperatures. Train on the same readings if no model exists."""
    errors = store.table(
        "thermometer_errors", lambda: fusion.fit_thermometer_errors(readings)
    )
    return fusion.fuse_temperatures(readings, errors)
