"""Clean, store and aggregate readings from a fleet of weather stations with Spark."""

__version__ = "0.1.0"
