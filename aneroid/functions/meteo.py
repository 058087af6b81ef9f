"""Meteorological quantities derived from sensor measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aneroid.functions.limits import PRESSURE, TEMPERATURE

# Coefficients of the Magnus formula over water.
_MAGNUS_FACTOR = 17.62
_MAGNUS_CELSIUS = 243.12

# Constants of the international barometric formula, and the supported elevation range in metres.
_ATMOSPHERE_HEIGHT_M = 44330
_BAROMETRIC_EXPONENT = 5.255
_ELEVATIONS_M = (-500, 9000)


def dew_point(temperature: str, humidity: str) -> Column:
    """Compute the dew point in Celsius, or null if temperature is out of range or humidity <= 0."""
    temp_c = F.col(temperature).cast("double")
    humidity_pct = F.col(humidity).cast("double")
    gamma = F.log(humidity_pct / 100) + _MAGNUS_FACTOR * temp_c / (
        _MAGNUS_CELSIUS + temp_c
    )
    return F.when(
        TEMPERATURE.holds(temperature) & (humidity_pct > 0),
        _MAGNUS_CELSIUS * gamma / (_MAGNUS_FACTOR - gamma),
    )


def sea_level_pressure(pressure: str, elevation_m: str) -> Column:
    """Compute sea-level pressure, or null if the pressure or elevation is out of range."""
    pressure_ratio = F.pow(
        1 - F.col(elevation_m) / _ATMOSPHERE_HEIGHT_M, _BAROMETRIC_EXPONENT
    )
    return F.when(
        PRESSURE.holds(pressure) & F.col(elevation_m).between(*_ELEVATIONS_M),
        F.col(pressure).cast("double") / pressure_ratio,
    )
