"""Evaluate the models on held-out data or data with known ground truth."""

import math
from random import Random
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from aneroid.jobs.learning import predict_failures, score_anomalies
from aneroid.models import forecast, fusion, imputation, profiles
from aneroid.models.store import ModelStore
from aneroid.plans import learning
from aneroid.plans.decoding import DECODED
from aneroid.plans.statements import (
    LOCAL_READINGS_SQL,
    PLAUSIBLE_READINGS_SQL,
    READINGS_SQL,
)
from aneroid.sources.inputs import load
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    make_reading,
    collect_rows,
    sorted_rows,
    sql_rows,
)


def usable(column: str) -> str:
    return f"CASE WHEN {column} > -20 AND {column} < 60 THEN {column}::DOUBLE END"


def test_imputation_outperforms_copying_secondary_sensor(spark, fleet_dir):
    query = f"""
        SELECT id, {usable("ds1820_temp")},
            coalesce({usable("am2302_temp")}, {usable("bmp180_temp")}) AS copied
        FROM {READINGS_SQL} WHERE created_at >= '2024-04-01' AND copied IS NOT NULL"""
    baseline_rows = sql_rows(query, fleet_dir)
    rows = collect_rows(
        learning.impute_temperature(spark, fleet_dir).drop("station_id")
    )
    assert_same_rows([row[:2] for row in rows], [row[:2] for row in baseline_rows])
    assert all(
        filled == (predicted if actual is None else actual)
        for _, actual, predicted, filled in rows
    )
    mae = mean(
        abs(predicted - actual)
        for _, actual, predicted, _ in rows
        if actual is not None
    )
    assert mae <= 0.6 * mean(
        abs(baseline - actual)
        for _, actual, baseline in baseline_rows
        if actual is not None
    )


def test_imputation_falls_back_to_fleet_offset_then_raw_secondary_value(spark):
    train_df = make_df(
        spark,
        "readings",
        [make_reading(n, at(n), 20, am2302_temp=22) for n in range(20)],
    )
    test_rows = [
        make_reading(1, at(0), None, 9, am2302_temp=12),
        make_reading(2, at(0), 85, 9, bmp180_temp=15),
    ]
    imputed = imputation.impute_temperature(
        make_df(spark, "readings", test_rows), imputation.fit_offsets(train_df)
    )
    assert sorted_rows(imputed, "id", "actual_temp", "filled_temp") == [
        (1, None, 10),
        (2, None, 15),
    ]


def test_forecast_outperforms_persistence_baseline(spark, fleet_dir):
    query = f"""
        WITH hours AS (
            SELECT station_id, date_trunc('hour', created_at) AS hour, avg(ds1820_temp) AS mean
            FROM {PLAUSIBLE_READINGS_SQL} GROUP BY ALL
        )
        SELECT now.*, later.mean FROM hours now LEFT JOIN hours later
            ON later.station_id = now.station_id AND later.hour = now.hour + INTERVAL 3 HOURS
        WHERE now.hour >= '2024-04-01'"""
    rows = collect_rows(learning.forecast_temperature(spark, fleet_dir))
    assert_same_rows([row[:4] for row in rows], sql_rows(query, fleet_dir))
    assert all(math.isfinite(row[4]) for row in rows)
    current, actual, predicted = np.array(
        [row[2:] for row in rows if row[3] is not None]
    ).T
    assert np.abs(predicted - actual).mean() <= 0.6 * np.abs(current - actual).mean()


def test_forecast_has_no_data_leakage_and_matches_after_model_reload(
    spark, fleet_dir, tmp_path
):
    readings = load(spark, fleet_dir, "readings")
    stations = load(spark, fleet_dir, "stations")
    cutoff = learning.READINGS_CUTOFF
    store = ModelStore(spark, tmp_path)
    all_features = forecast.build_forecast_features(readings, stations).cache()
    pre_cutoff_features = forecast.build_forecast_features(
        readings.filter(F.col("created_at") < cutoff), stations
    ).cache()
    model = forecast.train_forecaster(all_features, cutoff)
    store.model(
        "forecast",
        type(model),
        lambda: forecast.train_forecaster(pre_cutoff_features, cutoff),
    )
    full_data_forecast = forecast.forecast_temperature(
        all_features.filter(F.col("hour") < cutoff), model
    )
    pre_cutoff_forecast = forecast.forecast_temperature(
        pre_cutoff_features, store.model("forecast", type(model), pytest.fail)
    )
    assert_same_rows(
        collect_rows(full_data_forecast.drop("actual_temp")),
        collect_rows(pre_cutoff_forecast.drop("actual_temp")),
    )


def test_failure_risk_outperforms_base_rate(spark, fleet_dir):
    query = f"""
        SELECT station_id, cycle_id, sensor_ord, observed_at, NOT sane FROM {DECODED}
        WHERE attempt_no = 1 AND sensor_ord IN (1, 2, 3)"""
    labeled_rows = sql_rows(query, fleet_dir)
    base_rate = mean(
        row[4] for row in labeled_rows if row[3] < learning.ATTEMPTS_CUTOFF
    )
    rows = collect_rows(learning.read_failure_risk(spark, fleet_dir))
    assert_same_rows(
        [row[:5] for row in rows],
        [row for row in labeled_rows if row[3] >= learning.ATTEMPTS_CUTOFF],
    )
    failed, risk = np.array([row[4:] for row in rows]).T
    assert 0 <= risk.min() <= risk.max() <= 1
    assert ((risk - failed) ** 2).mean() <= 0.9 * ((base_rate - failed) ** 2).mean()


def test_failure_risk_has_no_leakage_from_current_or_future_attempts(spark, fleet_dir):
    attempts = load(spark, fleet_dir, "attempts")
    is_before_cutoff = F.col("observed_at") < learning.ATTEMPTS_CUTOFF
    masked_df = attempts.withColumn(
        "payload", F.when(is_before_cutoff, F.col("payload"))
    )

    def get_first_risk_per_sensor(attempts):
        predictions = predict_failures(
            ModelStore.in_scratch(spark), attempts, learning.ATTEMPTS_CUTOFF
        )
        return collect_rows(
            predictions.groupBy("station_id", "sensor_ord").agg(
                F.min_by("risk", "observed_at")
            )
        )

    assert_same_rows(
        get_first_risk_per_sensor(masked_df), get_first_risk_per_sensor(attempts)
    )


def test_clusters_are_compact_and_stations_are_assigned_to_nearest_centroid(
    spark, fleet_dir
):
    query = f"""
        SELECT station_id, list(mean ORDER BY local_hour) FROM (
            SELECT station_id, hour(wall_clock) AS local_hour, avg({usable("ds1820_temp")}) AS mean
            FROM {LOCAL_READINGS_SQL} GROUP BY ALL
        ) GROUP BY ALL HAVING count(mean) = 24 ORDER BY 1"""
    stations, means = map(np.array, zip(*sql_rows(query, fleet_dir), strict=True))
    rows = sorted_rows(learning.station_profile_clusters(spark, fleet_dir))
    ids, vectors, cluster_ids, distances = map(np.array, zip(*rows, strict=True))
    assert list(ids) == list(stations) and set(cluster_ids) == {1, 2, 3, 4}
    assert vectors == pytest.approx(means - means.mean(axis=1, keepdims=True), abs=1e-9)
    centroids = np.array(
        [vectors[cluster_ids == cluster_id].mean(axis=0) for cluster_id in (1, 2, 3, 4)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(rows)), cluster_ids - 1], abs=1e-9
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=0.01)
    assert (distances**2).sum() <= 0.7 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    rows = [(n, [float(n % 2)] * 24) for n in range(6)]
    profiles_df = spark.createDataFrame(rows, "station_id long, profile array<double>")
    assignments = profiles.assign_clusters(
        profiles_df, profiles.fit_centroids(profiles_df)
    )
    assert (
        sorted_rows(assignments, "cluster_no", "distance")
        == [(1, 0)] * 3 + [(2, 0)] * 3
    )


def true_temperature(reading_id: int) -> float:
    return 15 + 8 * math.sin(reading_id * 2 * math.pi / 144)


def generate_week_of_readings(drifting_column: str | None = None) -> list[dict]:
    """Generate a week of synthetic readings from thermometers with known noise, bias and drift."""
    rng, rows = Random(0), []
    sensor_params = {
        "ds1820_temp": (0, 0.2, 3),
        "am2302_temp": (1, 0.3, 1),
        "bmp180_temp": (-0.5, 0.25, 1),
    }
    for reading_id in range(7 * 144):
        row = make_reading(reading_id, at(10 * reading_id))
        for column, (bias, noise, decimals) in sensor_params.items():
            drift = 0.2 * reading_id / 144 if column == drifting_column else 0
            row[column] = round(
                rng.gauss(true_temperature(reading_id) + bias + drift, noise), decimals
            )
        row["am2302_humidity"] = round(
            rng.gauss(105 - 3 * true_temperature(reading_id), 2), 1
        )
        row["bmp180_pressure"] = round(rng.gauss(1000, 3), 2)
        rows.append(row)
    return rows


def test_detects_multivariate_anomalies(spark):
    rows = generate_week_of_readings()
    rows[36]["am2302_humidity"] = 85
    rows[300]["bmp180_temp"] = round(true_temperature(300) + 2.5, 1)
    rows[500].update(bmp180_pressure=970, ds1820_temp=None)
    rows[600] = make_reading(600, at(6000))
    rows[720]["ds1820_temp"] = 18
    readings = make_df(spark, "readings", rows)
    scores = score_anomalies(ModelStore.in_scratch(spark), readings).cache()
    assert scores.count() == len(rows)
    assert sorted_rows(scores.filter("is_anomaly"), "id", "suspect") == [
        (36, "am2302_humidity"),
        (300, "bmp180_temp"),
        (500, "bmp180_pressure"),
        (720, "ds1820_temp"),
    ]
    assert collect_rows(scores.filter("anomaly_score IS NULL"), "id") == [(600,)]


@pytest.mark.parametrize("drifting", ["ds1820_temp", "am2302_temp"])
def test_fusion_recovers_sensor_errors_and_true_temperature(spark, drifting):
    rows = generate_week_of_readings(drifting)
    for row in rows[::50]:
        row["bmp180_temp"] = 45
    readings = make_df(spark, "readings", rows)
    errors = fusion.fit_thermometer_errors(readings).cache()
    expected_errors = {"DS1820": (0, 0.2), "AM2302": (1, 0.3), "BMP180": (-0.5, 0.25)}
    for _, name, _, bias, drift, noise, shift, *_ in collect_rows(
        fusion.errors_by_sensor(errors)
    ):
        assert shift is None
        assert (bias, noise) == pytest.approx(expected_errors[name], abs=0.06)
        assert drift == pytest.approx(
            0.2 if drifting.startswith(name.lower()) else 0, abs=0.02
        )

    fused = sorted_rows(
        fusion.fuse_temperatures(readings, errors), "id", "fused_temp", "uncertainty"
    )
    residuals = np.array(
        [temp - true_temperature(reading_id) for reading_id, temp, _ in fused]
    )
    assert residuals.std() < 0.16 and abs(residuals.mean()) < 0.05
    assert (
        0.92
        < (np.abs(residuals) < 2 * np.array([row[2] for row in fused])).mean()
        < 0.995
    )


def test_fusion_handles_missing_sensors(spark):
    rows = [
        make_reading(1, at(0), 20, 1),
        make_reading(2, at(0), None, 2),
        make_reading(3, at(0), 85, 3, bmp180_temp=9),
    ]
    readings = make_df(spark, "readings", rows)
    fused = fusion.fuse_temperatures(readings, fusion.fit_thermometer_errors(readings))
    assert sorted_rows(fused, "id", "fused_temp", "sensors_used") == [
        (1, 20, 1),
        (2, None, 0),
        (3, 9, 1),
    ]


def test_anomaly_scoring_compares_secondary_sensors_when_primary_is_null(spark):
    rows = generate_week_of_readings()
    for row in rows[100:200]:
        row["ds1820_temp"] = None
    rows[150]["bmp180_temp"] = round(rows[150]["bmp180_temp"] + 4, 1)
    rows[160].update(am2302_temp=None, bmp180_temp=55)
    scores = score_anomalies(
        ModelStore.in_scratch(spark), make_df(spark, "readings", rows)
    )
    assert sorted_rows(scores.filter("is_anomaly"), "id", "feature_count") == [
        (150, 4),
        (160, 3),
    ]


@pytest.mark.parametrize("knocked", ["DS1820", "AM2302"])
def test_level_shift_is_not_classified_as_drift(spark, knocked):
    rows = generate_week_of_readings()
    column = f"{knocked.lower()}_temp"
    for row in rows[600:]:
        row[column] = round(row[column] + 3, 1)
    errors = fusion.fit_thermometer_errors(make_df(spark, "readings", rows))
    biases = {"DS1820": 0, "AM2302": 1, "BMP180": -0.5}
    for _, name, _, bias, drift, _, *shift, _ in collect_rows(
        fusion.errors_by_sensor(errors)
    ):
        assert bias == pytest.approx(biases[name], abs=0.08) and abs(drift) < 0.03
        assert shift == (
            [pytest.approx(3, abs=0.15), at(6000)] if name == knocked else [None] * 2
        )


def test_two_sensor_fusion_rejects_spikes_using_adjacent_readings(spark):
    rows = [row | {"bmp180_temp": None} for row in generate_week_of_readings()]
    rows[108]["ds1820_temp"] = rows[400]["am2302_temp"] = 54
    readings = make_df(spark, "readings", rows)
    errors = fusion.fit_thermometer_errors(readings).cache()
    missing_sensor_df = fusion.errors_by_sensor(errors).filter("sensor_name = 'BMP180'")
    assert collect_rows(
        missing_sensor_df, "bias", "drift_per_day", "noise", "hour_count"
    ) == [(None,) * 3 + (0,)]
    fused = fusion.fuse_temperatures(readings, errors)
    for reading_id, temp, uncertainty in collect_rows(
        fused, "id", "fused_temp", "uncertainty"
    ):
        assert abs(temp - true_temperature(reading_id)) < 1 and uncertainty < 1
