"""Enrich readings using station metadata: time zone and elevation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock, meteo
from aneroid.operators.rollups import (
    finalize_stats,
    merge_sums,
    metric_stats,
    metric_sums,
)
from aneroid.operators.skew import lookup

# IANA names that Spark accepts although the JVM does not list them.
_UNLISTED_ZONES = ("EST", "GMT+0", "GMT-0", "HST", "MST")


def _is_iana_zone(stations: DataFrame) -> Column:
    java = stations.sparkSession._jvm.java
    jvm_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zones = (
        *_UNLISTED_ZONES,
        *(zone for zone in jvm_zones if not zone.startswith("SystemV/")),
    )
    return F.expr(f"time_zone IN {zones}")


def with_local_time(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``zone_used``, ``local_date`` and ``local_hour``. Missing or invalid zones use UTC."""
    zones = stations.filter(_is_iana_zone(stations)).select("station_id", "time_zone")
    hour_of_day = F.pmod(clock.period_index("_wall_clock", clock.HOUR), 24)
    return (
        lookup(readings, zones, ["station_id"], spread_by=["id"])
        .withColumn("zone_used", F.coalesce("time_zone", F.lit("UTC")))
        .withColumn(
            "_wall_clock", F.from_utc_timestamp("created_at", F.col("zone_used"))
        )
        .withColumn("local_date", clock.utc_date("_wall_clock"))
        .withColumn("local_hour", hour_of_day.cast("int"))
        .drop("time_zone", "_wall_clock")
    )


def rollup_local_daily(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute metric statistics per station and calendar day in the station's time zone."""
    local_readings = with_local_time(readings, stations)
    return metric_stats(local_readings, ["station_id", "local_date", "zone_used"])


def diurnal_profile(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute metric statistics and the number of days with data per station and local hour."""
    group_keys = ["station_id", "local_hour"]
    sums_by_date = metric_sums(
        with_local_time(readings, stations), [*group_keys, "local_date"]
    )
    return finalize_stats(
        merge_sums(sums_by_date, group_keys, F.count("*").alias("day_count"))
    )


def derived_metrics(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``dew_point`` and ``sea_level_pressure``, which are comparable across stations."""
    elevations = stations.select("station_id", "elevation_m")
    derived_cols = {
        "dew_point": meteo.dew_point("ds1820_temp", "am2302_humidity"),
        "sea_level_pressure": meteo.sea_level_pressure(
            "bmp180_pressure", "elevation_m"
        ),
    }
    enriched = lookup(readings, elevations, ["station_id"], spread_by=["id"])
    return enriched.withColumns(derived_cols).drop("elevation_m")
