"""Impute the main temperature from the two secondary thermometers.

The model is a lookup table of each secondary thermometer's typical offset and its spread.
Medians and percentile ranges make it robust to spikes in the training data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions.limits import TEMPERATURE
from aneroid.operators.agreement import (
    UNITS_PER_DEGREE,
    SECONDARY,
    differences_from_main,
)
from aneroid.operators.distributions import exact_percentiles
from aneroid.operators.skew import lookup
from aneroid.schemas import THERMOMETERS

# Stations with fewer paired readings than this fall back to the fleet-wide estimate.
_MIN_PAIRS = 12

# Lower bound on the spread, in degrees: half of a thermometer's resolution.
_MIN_SPREAD = 0.05


def fit_offsets(readings: DataFrame) -> DataFrame:
    """Return offsets and spreads per station, plus a fleet-wide row with a null ``station_id``."""
    differences = differences_from_main(readings).withColumn(
        "station_id", F.explode(F.array("station_id", F.lit(None)))
    )
    percentiles = {
        "low": 16,
        "middle": 50,
        "high": 84,
    }  # The median and one sigma on each side.
    fit = F.struct(
        (F.col("middle") / UNITS_PER_DEGREE).alias("offset"),
        F.greatest(
            F.expr("(high - low) / 2") / UNITS_PER_DEGREE, F.lit(_MIN_SPREAD)
        ).alias("spread"),
    )
    return (
        exact_percentiles(
            differences, ["station_id", "sensor_name"], "difference", percentiles
        )
        .filter(F.col("value_count") >= _MIN_PAIRS)
        .groupBy("station_id")
        .agg(
            *[
                F.max(F.when(F.col("sensor_name") == s, fit)).alias(s.lower())
                for s in SECONDARY
            ]
        )
    )


def impute_temperature(readings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Return the actual and estimated main temperature for readings with a valid secondary one.

    The estimate is the inverse-variance weighted mean of the corrected secondary temperatures.
    """
    fleet_offsets = offsets.filter("station_id IS NULL")
    default_fit = F.expr("struct(0D AS offset, 1D AS spread)")
    weights, weighted_temps = [], []
    for sensor in SECONDARY:
        fit = F.coalesce(
            sensor.lower(), fleet_offsets.select(sensor.lower()).scalar(), default_fit
        )
        corrected = TEMPERATURE.usable(THERMOMETERS[sensor]) - fit["offset"]
        weights.append(
            F.when(corrected.isNotNull(), fit["spread"] ** -2).otherwise(0.0)
        )
        weighted_temps.append(F.coalesce(corrected * fit["spread"] ** -2, F.lit(0.0)))
    return (
        lookup(readings, offsets, ["station_id"], spread_by=["id"])
        .select(
            "id",
            "station_id",
            TEMPERATURE.usable("ds1820_temp").cast("double").alias("actual_temp"),
            F.try_divide(sum(weighted_temps), sum(weights)).alias("estimated_temp"),
        )
        .filter("estimated_temp IS NOT NULL")
        .withColumn("filled_temp", F.coalesce("actual_temp", "estimated_temp"))
    )
