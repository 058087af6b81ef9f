"""Compare stations with their geographic neighbours.

Stations with identical coordinates form one *site*. Deviations are computed between sites, so
co-located stations do not cause join fan-out. Outages are computed between grid cells. Offsets
depend on the difference along every link, and need one row of three numbers per pair of
neighbours.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock, geo, kernels
from aneroid.functions.search import array_literal_sql
from aneroid.operators.coverage import reading_gaps
from aneroid.operators.distributions import cumulative_counts, lower_median, value_at
from aneroid.operators.graphs import solve_node_levels, connected_components
from aneroid.operators.segments import SegmentedSeries
from aneroid.operators.series import plausible_temperatures
from aneroid.operators.skew import join_many_to_many, prepare_for_skew_join
from aneroid.operators.spans import with_session_start
from aneroid.sensors import MAX_DEVIATION
from aneroid.sources.scratch import materialize

# Stations within this distance are assumed to have the same weather.
NEIGHBOUR_RADIUS_KM = 25

# Block size for comparing hourly means between two tiles: stations per tile and days per period.
_TILE_STATIONS, _PERIOD_DAYS = 512, 32


def station_sites(stations: DataFrame) -> DataFrame:
    """Return the ``site`` (a coordinate struct) of each station with valid coordinates."""
    site = F.struct("latitude", "longitude").alias("site")
    return stations.filter(geo.has_valid_coordinates()).select("station_id", site)


def _self_join_within_radius(
    locations: DataFrame, key_col: str, radius_km: float
) -> DataFrame:
    """Pair each key with every ``nearby`` key whose ``site`` is in range, including itself.

    Points are bucketed into cubic cells twice as wide as the radius, so each location probes at
    most eight cells.
    """
    chord_radius = geo.chord_length(radius_km)
    points = locations.select(key_col, "site.*").select(
        key_col, geo.unit_vector().alias("point")
    )

    def cell_index(axis: str, offset: float = 0.0) -> Column:
        return F.floor((F.col(f"point.{axis}") + offset) / (2 * chord_radius))

    candidates = points.select(
        F.col(key_col).alias("nearby"),
        F.col("point").alias("nearby_point"),
        *[cell_index(axis).alias(axis) for axis in geo.AXES],
    )
    probes = points
    for axis in geo.AXES:
        cell_range = F.sequence(
            cell_index(axis, -chord_radius), cell_index(axis, chord_radius)
        )
        probes = probes.withColumn(axis, F.explode(cell_range))
    return (
        join_many_to_many(probes, candidates, list(geo.AXES), spread_by=key_col)
        .filter(geo.is_within_distance("point", "nearby_point", radius_km))
        .select(key_col, "nearby")
    )


def nearby_sites(
    stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Pair each ``site`` with every ``nearby_site`` within the radius, including itself."""
    sites = station_sites(stations).select("site").distinct()
    return _self_join_within_radius(sites, "site", radius_km).toDF(
        "site", "nearby_site"
    )


def neighbour_links(
    stations: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Return each pair of neighbouring stations once, with ``station_id < neighbour_id``."""
    pairs = _self_join_within_radius(station_sites(stations), "station_id", radius_km)
    return pairs.toDF("station_id", "neighbour_id").filter("station_id < neighbour_id")


def neighbour_deviation(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    threshold: float = MAX_DEVIATION,
    min_neighbours: int = 2,
) -> DataFrame:
    """Compare each station's hourly median temperature with the median across its neighbours.

    The two middle values of a site's neighbourhood are computed once, including its own stations.
    A station's leave-one-out median is one of the two, depending on which side its value falls.
    """
    temperatures = plausible_temperatures(readings).select(
        "station_id",
        clock.floor_time("created_at", clock.HOUR).alias("hour"),
        F.col("ds1820_temp").alias("hour_temp"),
    )
    medians = lower_median(temperatures, ["station_id", "hour"], "hour_temp")
    hourly = materialize(medians.join(station_sites(stations), "station_id"))
    site_counts = hourly.groupBy(
        F.col("site").alias("nearby_site"), "hour", "hour_temp"
    ).count()
    nearby_counts = site_counts.join(nearby_sites(stations, radius_km), "nearby_site")
    median_bounds = (
        cumulative_counts(nearby_counts, ["site", "hour"], "hour_temp", weight="count")
        .groupBy("site", "hour")
        .agg(
            F.expr("int(max(total) - 1)").alias("neighbour_count"),
            value_at("hour_temp", "total div 2").alias("lower"),
            value_at("hour_temp", "total div 2 + 1").alias("upper"),
        )
        .filter(F.col("neighbour_count") >= min_neighbours)
    )
    return (
        hourly.join(prepare_for_skew_join(median_bounds), ["site", "hour"])
        .withColumn("neighbour_temp", F.expr("IF(hour_temp > lower, lower, upper)"))
        .select("station_id", "hour", "hour_temp", "neighbour_count", "neighbour_temp")
        .withColumn("is_outlier", F.expr("abs(hour_temp - neighbour_temp)") > threshold)
    )


def _grid_cell(radius_km: float) -> Column:
    """Return the grid cell of ``point``, sized so that all points in a cell are neighbours."""
    cell_size = 0.99 * geo.chord_length(radius_km) / math.sqrt(3)
    return F.array(*[F.floor(F.col(f"point.{axis}") / cell_size) for axis in geo.AXES])


def _overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Return each overlapping (``spell``, ``other``) pair once, for cells one or two steps apart."""
    offsets = [
        list(offset) for offset in product(range(-2, 3), repeat=3) if offset > (0, 0, 0)
    ]
    days = F.sequence(
        clock.period_index("start", clock.DAY), clock.period_index("end", clock.DAY)
    )
    intervals_by_day = intervals.withColumn("day", F.explode(days))
    candidates = intervals_by_day.select(
        "cell", "day", F.struct("spell", "start", "end").alias("other")
    )
    return (
        intervals_by_day.withColumn(
            "step",
            F.explode(F.expr(array_literal_sql(offsets, "array<array<bigint>>"))),
        )
        .withColumn(
            "cell", F.zip_with("cell", "step", lambda coord, offset: coord + offset)
        )
        .join(candidates, ["cell", "day"])
        .filter("start < other.end AND other.start < end")
        .selectExpr("spell", "other.spell AS other")
        .distinct()
    )


def _linked_intervals(gaps: DataFrame, radius_km: float) -> DataFrame:
    """Return cross-cell interval pairs with linked gaps. The semi join stops at the first match."""
    intervals = gaps.groupBy("cell", "spell").agg(
        F.min("gap_start").alias("start"), F.max("gap_end").alias("end")
    )
    distinct_gaps = gaps.select("spell", "point", "gap_start", "gap_end").distinct()
    candidates = distinct_gaps.toDF(
        "partner_spell", "partner_point", "partner_start", "partner_end"
    )
    is_linked = geo.is_within_distance("point", "partner_point", radius_km) & F.expr(
        "other = partner_spell AND gap_start < partner_end AND partner_start < gap_end"
    )
    probes = distinct_gaps.join(_overlapping_intervals(intervals), "spell")
    return (
        probes.join(candidates, is_linked, "semi")
        .selectExpr("spell AS node", "other")
        .distinct()
    )


def shared_outages(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_slots: int = 3,
) -> DataFrame:
    """Label each gap of at least ``min_slots`` with the outage it shares with nearby stations.

    An outage is a connected component of gaps that overlap between neighbours, identified by its
    first gap. Overlapping gaps within a cell are merged into an interval (``spell``) without a
    pairwise join, and the intervals are then linked. Stations without a gap are ignored.
    """
    locations = (
        stations.filter(geo.has_valid_coordinates())
        .select("station_id", geo.unit_vector().alias("point"))
        .withColumn("cell", _grid_cell(radius_km))
    )
    gaps = materialize(
        reading_gaps(readings)
        .filter(F.col("missed_slots") >= min_slots)
        .join(locations, "station_id", "left")
        .withColumn("gap", F.struct("gap_start", "station_id"))
    )
    gap_starts = (
        gaps.filter("cell IS NOT NULL")
        .groupBy("cell", "gap_start")
        .agg(F.min("gap").alias("first_gap"), F.max("gap_end").alias("gap_end"))
    )
    sessionized = with_session_start(
        gap_starts, ["cell"], "gap_start", "gap_end", max_pause=-1
    ).withColumn(
        "spell", F.min("first_gap").over(Window.partitionBy("cell", "spell_start"))
    )
    join_keys = ["cell", "gap_start"]
    gaps = materialize(
        gaps.join(sessionized.select(*join_keys, "spell"), join_keys, "left")
    )
    components = prepare_for_skew_join(
        connected_components(_linked_intervals(gaps.dropna(subset="cell"), radius_km))
    )
    labelled_gaps = materialize(
        gaps.withColumn("node", F.coalesce("spell", "gap"))
        .join(components, "node", "left")
        .selectExpr(
            "station_id", "gap_start", "gap_end", "coalesce(component, node) AS outage"
        )
    )
    outages = labelled_gaps.groupBy("outage").agg(
        F.max("gap_end").alias("outage_end"),
        F.count_distinct("station_id").alias("station_count"),
    )
    return labelled_gaps.join(prepare_for_skew_join(outages), "outage").selectExpr(
        "station_id",
        "gap_start",
        "gap_end",
        "outage.gap_start AS outage_start",
        "outage.station_id AS outage_station_id",
        "outage_end",
        "station_count",
    )


def _assign_tiles(stations: DataFrame, radius_km: float) -> DataFrame:
    """Assign each station with valid coordinates a ``tile``: a bounded bucket in grid order."""
    point = geo.unit_vector()
    cell_size = 2 * geo.chord_length(radius_km)
    station_cells = (
        stations.filter(geo.has_valid_coordinates() & F.isnotnull("station_id"))
        .groupBy("station_id")
        .agg(
            *[F.min(F.floor(point[axis] / cell_size)).alias(axis) for axis in geo.AXES]
        )
    )
    ranked = SegmentedSeries(station_cells, [], [*geo.AXES, "station_id"]).rank(
        station_cells
    )
    return ranked.selectExpr("station_id", f"n div {_TILE_STATIONS} AS tile")


def link_differences(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_hours: int = 24,
) -> DataFrame:
    """Return the mean temperature ``difference`` (station minus neighbour) for each link.

    Links need at least ``min_hours`` hours in common. A station's hourly means are replicated
    once per tile that contains its neighbours, rather than once per neighbour.
    """
    hour = F.pmod(clock.period_index("created_at", clock.HOUR), 24)
    hourly_means = [
        F.expr(f"avg(temp) FILTER (WHERE hour = {hour_index})")
        for hour_index in range(24)
    ]
    station_days = (
        plausible_temperatures(readings)
        .withColumns({"hour": hour, "temp": F.col("ds1820_temp").cast("double")})
        .groupBy("station_id", clock.period_index("created_at", clock.DAY).alias("day"))
        .agg(F.array(hourly_means).alias("means"))
        .withColumn("period", F.floor(F.col("day") / _PERIOD_DAYS))
        .transform(materialize)
    )
    tiles = materialize(_assign_tiles(stations, radius_km))
    links = materialize(
        neighbour_links(stations, radius_km)
        .join(tiles, "station_id")
        .join(tiles.toDF("neighbour_id", "neighbour_tile"), "neighbour_id")
    )
    pair_keys = ["station_id", "neighbour_id"]
    block_keys = ["tile", "neighbour_tile", "period"]
    block_stations = links.select(
        "tile", "neighbour_tile", F.explode(F.array(*pair_keys)).alias("station_id")
    )
    block_links = links.join(
        station_days.select("station_id", "period").distinct(), "station_id"
    )
    block_means = station_days.join(block_stations.distinct(), "station_id")
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Both sides share lineage, so assign new column IDs to avoid ambiguous references.
    block_links, block_means = (
        df.toDF(*df.columns)
        .repartition(num_partitions, *block_keys)
        .groupBy(*block_keys)
        for df in (block_links, block_means)
    )
    partial_sums = block_links.cogroup(block_means).applyInArrow(
        kernels.compare_hours,
        "station_id bigint, neighbour_id bigint, hours bigint, excess double",
    )
    return (
        partial_sums.groupBy(*pair_keys)
        .agg(F.sum("hours").alias("hours"), F.sum("excess").alias("excess"))
        .filter(F.col("hours") >= max(min_hours, 1))
        .selectExpr(*pair_keys, "excess / hours AS difference")
    )


def network_offsets(
    readings: DataFrame,
    stations: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    min_hours: int = 24,
) -> DataFrame:
    """Estimate each station's temperature offset from its network, fitting all links jointly."""
    links = link_differences(readings, stations, radius_km, min_hours)
    return solve_node_levels(links.toDF("node", "other", "difference")).selectExpr(
        "node AS station_id",
        "component AS network_id",
        "int(degree) AS link_count",
        "level AS temp_offset",
    )
