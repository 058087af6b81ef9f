"""Forecast each station's hourly temperature a few hours ahead.

A single fleet-wide linear model predicts the change from the current temperature. Station-specific
behaviour is captured by features from the station's history, so new stations need no training.
"""

import math
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock, geo
from aneroid.operators.series import hourly_temperatures

HORIZON_HOURS = 3

_LOOKBACK_DAYS = 7


def _features() -> list[Column]:
    # The solar features matter most while a station has no daily history yet.
    solar_angle = F.col("solar_hour") * (2 * math.pi / 24)
    history_weight = F.expr("known_days / (known_days + 1)")
    fourier = [
        trig_fn(harmonic * solar_angle)
        for harmonic in (1, 2)
        for trig_fn in (F.sin, F.cos)
    ]
    deltas = [
        F.expr("temp - hour_ago"),
        F.expr("temp - horizon_ago"),
        F.expr("temp - day_mean"),
    ]
    seasonal = [
        F.col("usual_change") * history_weight,
        F.col("usual_last_hour") * history_weight,
    ]
    features = [
        *seasonal,
        *deltas,
        *fourier,
        *[term * (1 - history_weight) for term in (*fourier, *deltas)],
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]


def build_forecast_features(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return ``features`` as of the end of each station hour, with the future ``actual_temp``.

    The windows run over hourly means, so they hold at most 24 rows per station per day.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour_no")
    same_hour_window = Window.partitionBy("station_id", F.pmod("hour_no", 24)).orderBy(
        "hour_no"
    )
    lookback_window = same_hour_window.rangeBetween(-24 * _LOOKBACK_DAYS, -24)

    def mean_temp(start: int, end: int) -> Column:
        return F.avg("temp").over(station_window.rangeBetween(start, end))

    longitudes = stations.filter(geo.has_valid_coordinates()).select(
        "station_id", "longitude"
    )
    return (
        hourly_temperatures(readings)
        .join(longitudes, "station_id", "left")
        .withColumn("hour_no", clock.period_index("hour", clock.HOUR))
        .withColumns(
            {
                "solar_hour": F.expr("pmod(hour_no, 24) + longitude / 15"),
                "actual_temp": mean_temp(HORIZON_HOURS, HORIZON_HOURS),
                "hour_ago": mean_temp(-1, -1),
                "horizon_ago": mean_temp(-HORIZON_HOURS, -HORIZON_HOURS),
                "day_mean": mean_temp(-23, 0),
            }
        )
        .withColumn("change", F.expr("actual_temp - temp"))
        .withColumns(
            {
                "usual_change": F.avg("change").over(lookback_window),
                "usual_last_hour": F.avg(F.expr("temp - hour_ago")).over(
                    lookback_window
                ),
                "known_days": F.count("change").over(lookback_window),
            }
        )
        .select(
            "station_id",
            "hour",
            F.col("temp").alias("current_temp"),
            "actual_temp",
            "change",
            array_to_vector(F.array(*_features())).alias("features"),
        )
    )


def train_forecaster(examples: DataFrame, cutoff: datetime) -> LinearRegressionModel:
    """Fit the model to the examples whose label was fully observed by ``cutoff``.

    One neutral example is added so that an empty training set yields a "no change" forecast.
    """
    label_known_at = clock.shift_time("hour", (HORIZON_HOURS + 1) * clock.HOUR)
    training_data = examples.filter(label_known_at <= clock.literal(cutoff)).dropna(
        subset="change"
    )
    zero_features = array_to_vector(F.array_repeat(F.lit(0.0), len(_features())))
    neutral_example = examples.sparkSession.range(1).select(zero_features, F.lit(0.0))
    estimator = LinearRegression(labelCol="change", regParam=0.05, solver="normal")
    return estimator.fit(
        training_data.select("features", "change").union(neutral_example)
    )


def forecast_temperature(
    examples: DataFrame, model: LinearRegressionModel
) -> DataFrame:
    """Return the current, actual and forecast temperature for each example."""
    forecasts = model.transform(examples).selectExpr(
        "*", "current_temp + prediction AS forecast_temp"
    )
    return forecasts.select(
        "station_id", "hour", "current_temp", "actual_temp", "forecast_temp"
    )
