"""Coverage metrics for stations that are expected to report one reading per time slot."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.operators.spans import with_session_start

SLOTS_PER_DAY = clock.DAY // clock.SLOT

# A gap between readings longer than this counts as downtime and ends the session.
SESSION_GAP = 30 * clock.MINUTE

_SLOTS_PER_MASK = 48


def slot_start(time_col: str) -> Column:
    """Truncate ``time_col`` to the start of its slot, aliased as ``slot``."""
    return clock.floor_time(time_col, clock.SLOT).alias("slot")


def first_per_slot(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by station and slot, keeping the one with the lowest id."""
    reading = F.struct(*[name for name in readings.columns if name != "station_id"])
    by_slot = readings.groupBy("station_id", slot_start("created_at"))
    return by_slot.agg(F.min_by(reading, "id").alias("first")).select(
        "station_id", "slot", "first.*"
    )


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Return each maximal run of empty slots between two filled slots of a station.

    Readings are reduced to distinct slots before sorting, at most 144 per station and day.
    """
    filled_slots = readings.select("station_id", slot_start("created_at")).distinct()
    previous_slot = F.lag("slot").over(Window.partitionBy("station_id").orderBy("slot"))
    missed_slots = (
        clock.period_index("slot", clock.SLOT)
        - clock.period_index("previous", clock.SLOT)
        - 1
    )
    return (
        filled_slots.withColumn("previous", previous_slot)
        .select(
            "station_id",
            clock.shift_time("previous", clock.SLOT).alias("gap_start"),
            F.col("slot").alias("gap_end"),
            missed_slots.alias("missed_slots"),
        )
        .filter("missed_slots > 0")
    )


def slot_completeness_daily(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the fraction of slots filled per station and day, including stations with no data.

    Filled slots are tracked as bitmasks to allow partial aggregation before the shuffle.
    """
    day = clock.floor_time("created_at", clock.DAY).alias("day")
    slot_index = f"int(pmod(unix_micros(created_at), {clock.DAY}) div {clock.SLOT})"
    filled_slots_sql = " + ".join(
        f"bit_count(bit_or(IF({slot_index} div {_SLOTS_PER_MASK} = {mask_index}, "
        f"shiftleft(1L, {slot_index} % {_SLOTS_PER_MASK}), 0L)))"
        for mask_index in range(SLOTS_PER_DAY // _SLOTS_PER_MASK)
    )
    daily_counts = readings.groupBy("station_id", day).agg(
        F.count("*").alias("row_count"), F.expr(filled_slots_sql).alias("filled_slots")
    )
    # Scalar subquery with one element per day in the data, exploded for every station.
    all_days = readings.select(day).distinct().select(F.collect_list("day")).scalar()
    station_days = (
        readings.selectExpr("station_id", "false AS registered")
        .unionByName(stations.selectExpr("station_id", "true AS registered"))
        .groupBy("station_id")
        .agg(F.max("registered").alias("registered"))
        .withColumn("days", all_days)
        .select("station_id", F.explode("days").alias("day"), "registered")
    )
    return (
        station_days.join(daily_counts, ["station_id", "day"], "left")
        .fillna(0, ["row_count", "filled_slots"])
        .withColumn("completeness", F.col("filled_slots") / SLOTS_PER_DAY)
    )


def merge_sessions(sessions: DataFrame, max_pause: int = SESSION_GAP) -> DataFrame:
    """Merge a station's sessions that overlap or are at most ``max_pause`` apart."""
    return (
        with_session_start(
            sessions, ["station_id"], "started_at", "ended_at", max_pause
        )
        .groupBy("station_id", F.col("spell_start").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"), F.sum("row_count").alias("row_count"))
    )


def station_sessions(readings: DataFrame, max_pause: int = SESSION_GAP) -> DataFrame:
    """Sessionize readings per station, returning each session's start, end and row count."""
    partial_sessions = readings.groupBy(
        "station_id", clock.period_index("created_at", max_pause)
    ).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count("*").alias("row_count"),
    )
    return merge_sessions(partial_sessions, max_pause)


def flag_silence(sessions: DataFrame, max_pause: int = SESSION_GAP) -> DataFrame:
    """Add ``went_silent``: the session ended over ``max_pause`` before the latest end overall."""
    latest_end = sessions.select(F.max("ended_at")).scalar()
    idle_micros = F.unix_micros(latest_end) - F.unix_micros("ended_at")
    return sessions.withColumn("went_silent", idle_micros > max_pause)
