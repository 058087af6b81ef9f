"""Multivariate anomaly detection over each reading's five measurements.

Each station has its own climate and sensor biases, so every feature is first standardised using
that station's median and spread. Correlations between features, such as humidity falling as
temperature rises, are then fitted across all stations. The score is the Mahalanobis distance
over a reading's non-null features.
"""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions import kernels
from aneroid.functions.moments import unscaled_value_sql
from aneroid.operators.distributions import exact_percentiles_by_column
from aneroid.operators.skew import lookup
from aneroid.schemas import COMMON_MEASUREMENT_TYPE, MEASUREMENT_TYPES, THERMOMETERS

# A feature is a measurement minus a baseline. A thermometer's baseline is the first non-null
# thermometer before it, so the features cover all of a reading's values for any pattern of nulls.
_THERMOMETERS = list(THERMOMETERS.values())
_TERMS = [(name, None) for name in MEASUREMENT_TYPES] + [
    (name, baseline) for baseline, name in combinations(_THERMOMETERS, 2)
]
# Subtracting unscaled integers is as exact as subtracting mixed-scale decimals, and much faster.
_UNITS = {
    name: unscaled_value_sql(name, COMMON_MEASUREMENT_TYPE.scale)
    for name in _THERMOMETERS
}
_FEATURES = [
    (
        f"({_UNITS[name]} - {_UNITS[baseline]}) / {10**COMMON_MEASUREMENT_TYPE.scale}"
        if baseline
        else f"double({name})"
    )
    for name, baseline in _TERMS
]
_INDEXES = range(len(_FEATURES))
_PAIRS = list(combinations(_INDEXES, 2))

# Lower bound on a feature's spread, equal to the coarsest sensor resolution.
_MIN_SPREAD = 0.1

# Values with a larger absolute z-score are excluded when fitting correlations.
_MAX_INLIER_Z_SCORE = 4

# Chi-squared critical values at p = 1e-5, for 1 to 5 features (degrees of freedom).
_CHI2_CRITICAL_VALUES = [19.51, 23.03, 25.90, 28.47, 30.86]

# Keeps the correlation matrix invertible even when features are collinear.
_MIN_EIGENVALUE = 0.02


def fit_feature_stats(readings: DataFrame) -> DataFrame:
    """Estimate an outlier-robust centre and spread for each feature, per station."""
    features = {
        f"feature{index}": F.expr(feature) for index, feature in enumerate(_FEATURES)
    }
    one_sigma_percentiles = {"low": 16, "centre": 50, "high": 84}
    estimates = [
        estimate
        for index, name in enumerate(features)
        for estimate in (
            f"{name}.centre AS centre{index}",
            f"IF({name}.centre IS NULL, NULL, "
            f"greatest(({name}.high - {name}.low) / 2, {_MIN_SPREAD})) AS spread{index}",
        )
    ]
    non_empty = readings.dropna(how="all", subset=list(MEASUREMENT_TYPES))
    percentiles = exact_percentiles_by_column(
        non_empty, ["station_id"], features, one_sigma_percentiles
    )
    return percentiles.selectExpr("station_id", *estimates)


def _standardise_features(readings: DataFrame, feature_stats: DataFrame) -> DataFrame:
    z_scores = [
        f"(({feature}) - centre{index}) / spread{index} AS z{index}"
        for index, feature in enumerate(_FEATURES)
    ]
    return lookup(readings, feature_stats, ["station_id"], spread_by=["id"]).selectExpr(
        "*", *z_scores
    )


def fit_correlations(readings: DataFrame, feature_stats: DataFrame) -> DataFrame:
    """Return one row of pairwise correlations of the standardised features across all stations."""

    def correlation_sql(i: int, j: int) -> str:
        flat_index = i * len(_FEATURES) + j
        transposed_index = j * len(_FEATURES) + i
        denominator = (
            f"sqrt(sum(squares[{flat_index}]) * sum(squares[{transposed_index}]))"
        )
        return f"coalesce(try_divide(sum(products[{flat_index}]), {denominator}), 0D) AS z{i}_z{j}"

    z_scores = _standardise_features(readings, feature_stats).select(
        [f"z{index}" for index in _INDEXES]
    )
    partial_sums = z_scores.mapInArrow(
        lambda batches: (
            kernels.sum_inlier_products(batch, _MAX_INLIER_Z_SCORE) for batch in batches
        ),
        "products array<double>, squares array<double>",
    )
    return partial_sums.selectExpr(*[correlation_sql(*pair) for pair in _PAIRS])


def _feature_indexes(mask: int) -> list[int]:
    """Return the feature indexes for a bitmask of non-null measurements."""
    present = [name for bit, name in enumerate(MEASUREMENT_TYPES) if mask >> bit & 1]
    baseline, *others = [name for name in present if name in _THERMOMETERS] or [None]
    return [
        _TERMS.index((name, baseline if name in others else None)) for name in present
    ]


def _precision_matrices(correlations: DataFrame) -> np.ndarray:
    """Return the inverse feature correlation matrix for each bitmask of non-null measurements."""
    matrix = np.eye(len(_FEATURES))
    for (i, j), value in zip(_PAIRS, correlations.first(), strict=True):
        matrix[i, j] = matrix[j, i] = value
    inverses = np.zeros((2 ** len(MEASUREMENT_TYPES), *matrix.shape))
    for mask, inverse in enumerate(inverses):
        block = np.ix_(_feature_indexes(mask), _feature_indexes(mask))
        eigenvalues, eigenvectors = np.linalg.eigh(matrix[block])
        inverse[block] = (
            eigenvectors / eigenvalues.clip(_MIN_EIGENVALUE)
        ) @ eigenvectors.T
    return inverses


def _feature_sensitivities(measurement: str) -> list[int]:
    """Return the partial derivative of each feature with respect to ``measurement``."""
    return [
        (measurement == name) - (measurement == baseline) for name, baseline in _TERMS
    ]


def score_readings(
    readings: DataFrame, feature_stats: DataFrame, correlations: DataFrame
) -> DataFrame:
    """Compute each reading's ``anomaly_score``, ``is_anomaly`` and, for anomalies, ``suspect``.

    The suspect is the single measurement whose correction would lower the score most. A reading
    with no features has a null score.
    """
    mask = " + ".join(
        f"IF(z{bit} IS NULL, 0, {2**bit})" for bit in range(len(MEASUREMENT_TYPES))
    )
    measurements = sorted(MEASUREMENT_TYPES, reverse=True)
    model = _precision_matrices(correlations), np.array(
        [_feature_sensitivities(name) for name in measurements]
    )

    @F.pandas_udf("squared double, cause int")
    def mahalanobis_udf(
        z_scores: pd.DataFrame, spreads: pd.DataFrame, masks: pd.Series
    ) -> pd.DataFrame:
        arrays = z_scores.to_numpy(float), spreads.to_numpy(float), masks.to_numpy()
        return kernels.mahalanobis(*arrays, *model)

    z_scores, spreads = (
        F.struct([f"{name}{i}" for i in _INDEXES]) for name in ("z", "spread")
    )
    critical_value = F.get(F.lit(_CHI2_CRITICAL_VALUES), F.col("feature_count") - 1)
    suspect = F.get(F.lit(measurements), F.col("distance.cause"))
    return (
        _standardise_features(readings, feature_stats)
        .withColumn("mask", F.expr(mask))
        .withColumn("distance", mahalanobis_udf(z_scores, spreads, "mask"))
        .withColumns(
            {"feature_count": F.bit_count("mask"), "squared": F.col("distance.squared")}
        )
        .withColumn(
            "is_anomaly", F.coalesce(F.col("squared") > critical_value, F.lit(False))
        )
        .withColumn("suspect", F.when(F.col("is_anomaly"), suspect))
        .selectExpr(
            "id",
            "station_id",
            "created_at",
            "feature_count",
            "IF(feature_count > 0, sqrt(squared), NULL) AS anomaly_score",
            "is_anomaly",
            "suspect",
        )
    )
