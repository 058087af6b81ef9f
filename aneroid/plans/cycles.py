"""Queries that select and reconcile each cycle's measurements from its read attempts."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.functions import payloads
from aneroid.jobs.ingest import log_incidents
from aneroid.operators import ingest as cleaning
from aneroid.operators import reconcile, selection
from aneroid.operators.decode import decode
from aneroid.operators.skew import lookup
from aneroid.plans.decoding import DECODED, decoded_sql
from aneroid.plans.statements import (
    ATTEMPT_KEY_SQL,
    ATTEMPTS_SQL,
    CYCLE_KEY_SQL,
    MEASUREMENT_COLUMNS_SQL,
    STORAGE_TYPES,
)
from aneroid.schemas import CYCLE_KEY, SENSOR_KEY
from aneroid.sensors import STANDARD_SENSORS, Sensor, result_columns
from aneroid.sources.inputs import load
from aneroid.sources.warehouse import Warehouse

# Add-on thermometer installed as the fourth sensor at a few stations.
EXTRA = Sensor(
    "EXTRA",
    lambda text: payloads.parse_temperature(text, r"\AT=(-?\d+(?:\.\d+)?)\n?\z"),
)

WHAT_IF_TRIES = (1, 2, 3)
WHAT_IF_THRESHOLDS = (3, 5, 8)


def _cycle_trace_sql(
    decoded: str, sensors: int = 3, tries: int = 3, threshold: int = 5
) -> str:
    """Build CTEs for each sensor's six candidate ``selections`` and the outlier checks (``compared``)."""
    outlier_check_sql = f"""
        SELECT *,
            list_transform(depths, lambda depth, i: options[i][depth]) AS held,
            list_transform(held, lambda h: h.temperature) AS temps,
            coalesce(list_sort(temps, 'ASC', 'NULLS FIRST')[{(sensors + 1) // 2}], 0) AS middle,
            list_position(
                list_transform(temps, lambda t: abs(coalesce(t, 0) - middle) > {threshold}), true
            ) AS outlier
        FROM checks"""
    return f"""
        WITH RECURSIVE reads AS MATERIALIZED {decoded},
        usable AS (FROM reads WHERE parsed AND attempt_no >= 1),
        selections AS (
            SELECT {CYCLE_KEY_SQL}, place AS sensor_ord, 0 AS depth, 0 AS used_before, 0 AS used,
                list(attempt_no) FILTER (sane AND sensor_ord = place) AS sane_numbers
            FROM (SELECT *, unnest(range(1, {sensors + 1}))::INT AS place FROM reads)
            GROUP BY {CYCLE_KEY_SQL}, place
            UNION ALL
            SELECT {CYCLE_KEY_SQL}, sensor_ord, depth + 1, used,
                least(used + {tries}, list_min(list_filter(sane_numbers, lambda n: n > used))),
                sane_numbers
            FROM selections WHERE depth < 6
        ), sensor_options AS (
            SELECT s.station_id, s.cycle_id, s.sensor_ord,
                bool_or(r.attempt_no IS NULL) AS is_silent,
                list(struct_pack(used, temperature, humidity, pressure) ORDER BY depth) AS options
            FROM selections s ASOF LEFT JOIN usable r
                ON s.station_id = r.station_id AND s.cycle_id = r.cycle_id
                AND s.sensor_ord = r.sensor_ord AND s.used >= r.attempt_no
            WHERE depth > 0 GROUP BY ALL
        ), checks AS (
            SELECT {CYCLE_KEY_SQL}, list(options ORDER BY sensor_ord) AS options,
                min(sensor_ord) FILTER (is_silent) AS silent, 1 AS check_no, list(1) AS depths
            FROM sensor_options GROUP BY {CYCLE_KEY_SQL}
            UNION ALL
            SELECT {CYCLE_KEY_SQL}, options, silent, check_no + 1,
                list_transform(depths, lambda d, i: d + (check_no = 3 OR i = outlier)::INT)
            FROM ({outlier_check_sql}) WHERE silent IS NULL AND outlier IS NOT NULL AND check_no < 6
        ), compared AS ({outlier_check_sql})"""


def reconciled_sql(decoded: str = DECODED, sensors: int = 3, **settings: int) -> str:
    """Build SQL for each cycle's status, attempts used, unrounded values and timestamps."""
    return f"""(
        {_cycle_trace_sql(decoded, sensors, **settings)}
        SELECT {CYCLE_KEY_SQL}, started_at, created_at,
            CASE WHEN silent > 0 THEN 'aborted' WHEN outlier > 0 THEN 'outlier' ELSE 'agreed' END
                AS status,
            CASE WHEN check_no > 3 THEN 2 ELSE 1 END AS passes,
            list_transform(held, lambda h, i: CASE WHEN i > silent THEN 0 ELSE h.used END) AS used,
            CASE WHEN silent IS NULL THEN held END AS kept,
            kept[1].temperature AS ds1820_temp, kept[2].temperature AS am2302_temp,
            kept[2].humidity AS am2302_humidity, kept[3].temperature AS bmp180_temp,
            kept[3].pressure AS bmp180_pressure
        FROM compared JOIN (
            SELECT {CYCLE_KEY_SQL}, min(observed_at) AS started_at, max(observed_at) AS created_at
            FROM reads GROUP BY ALL
        ) USING ({CYCLE_KEY_SQL})
        QUALIFY check_no = max(check_no) OVER (PARTITION BY {CYCLE_KEY_SQL})
    )"""


def cleaned_sql(decoded: str = DECODED) -> str:
    """Build SQL that rounds reconciled values to their storage types and adds each cycle's outcome."""
    cast_exprs = {
        name: f"TRY_CAST({name}::VARCHAR AS {sql_type})"
        for name, sql_type in STORAGE_TYPES.items()
    }
    cast_failed_sql = " OR ".join(
        f"({name} IS NULL) != ({expr} IS NULL)" for name, expr in cast_exprs.items()
    )
    return f"""(
        SELECT * REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in cast_exprs.items())}),
            CASE WHEN status = 'aborted' THEN status WHEN {cast_failed_sql} THEN 'rejected' ELSE 'stored' END
                AS outcome
        FROM {reconciled_sql(decoded)}
    )"""


def ingested_sql(decoded: str = DECODED) -> str:
    """Build SQL for the readings that can be stored."""
    cleaned = cleaned_sql(decoded)
    return f"SELECT {CYCLE_KEY_SQL}, {MEASUREMENT_COLUMNS_SQL}, created_at FROM {cleaned} WHERE outcome = 'stored'"


def _load_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode(load(spark, data_dir, "attempts"))


def carry_last_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each sensor's last parsed measurement across failed attempts."""
    return selection.forward_fill_last_parsed(load(spark, data_dir, "attempts"))


CARRY_LAST_PARSED_SQL = f"""
WITH reads AS MATERIALIZED {DECODED}
SELECT own.station_id, own.cycle_id, own.sensor_ord, own.attempt_no, own.parsed,
    held.attempt_no AS held_attempt_no, held.temperature, held.humidity, held.pressure
FROM reads own ASOF LEFT JOIN (FROM reads WHERE parsed) held USING ({ATTEMPT_KEY_SQL})
"""


def select_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each sensor's first usable attempt per cycle."""
    return selection.select_attempt(_load_decoded(spark, data_dir))


SELECT_ATTEMPT_SQL = f"""
SELECT {CYCLE_KEY_SQL}, sensor_ord, attempt_no IS NOT NULL AS has_data, sane IS false AS used_fallback,
    attempt_no, temperature, humidity, pressure
FROM (SELECT DISTINCT {CYCLE_KEY_SQL}, unnest([1, 2, 3]) AS sensor_ord FROM attempts)
LEFT JOIN (
    FROM {DECODED} WHERE parsed AND attempt_no IN (1, 2, 3)
    QUALIFY row_number() OVER (
        PARTITION BY {CYCLE_KEY_SQL}, sensor_ord ORDER BY NOT sane, if(sane, attempt_no, -attempt_no)
    ) = 1
) USING ({CYCLE_KEY_SQL}, sensor_ord)
"""


def complete_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the initial selections to cycles in which every sensor has data."""
    return selection.complete_cycles(select_attempt(spark, data_dir))


COMPLETE_CYCLES_SQL = f"""
SELECT * FROM ({SELECT_ATTEMPT_SQL}) QUALIFY count(attempt_no) OVER (PARTITION BY {CYCLE_KEY_SQL}) = 3
"""


def cycle_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median of each complete cycle's initially selected temperatures."""
    medians = selection.cycle_median(complete_cycles(spark, data_dir))
    return medians.select(*CYCLE_KEY, "median_temp").distinct()


CYCLE_MEDIAN_SQL = f"""
SELECT {CYCLE_KEY_SQL}, quantile_disc(coalesce(temperature, 0), 0.5) AS median_temp
FROM ({COMPLETE_CYCLES_SQL}) GROUP BY ALL
"""


def pivot_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each complete cycle's initial selections into one row of five measurements."""
    return selection.pivot_cycle(complete_cycles(spark, data_dir))


PIVOT_CYCLE_SQL = f"""
SELECT {CYCLE_KEY_SQL}, max(temperature) FILTER (sensor_ord = 1) AS ds1820_temp,
    max(temperature) FILTER (sensor_ord = 2) AS am2302_temp, max(humidity) AS am2302_humidity,
    max(temperature) FILTER (sensor_ord = 3) AS bmp180_temp, max(pressure) AS bmp180_pressure
FROM ({COMPLETE_CYCLES_SQL}) GROUP BY ALL
"""


def deviation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each complete cycle's initial temperatures with their median, and flag outliers."""
    flagged = selection.first_outlier(
        selection.deviation_flag(complete_cycles(spark, data_dir))
    )
    return flagged.select(
        *SENSOR_KEY,
        "temperature",
        "median_temp",
        "deviation",
        "is_outlier",
        "is_first_outlier",
    )


DEVIATION_FLAG_SQL = f"""
SELECT *, is_outlier AND count_if(is_outlier) OVER (PARTITION BY {CYCLE_KEY_SQL} ORDER BY sensor_ord) = 1
    AS is_first_outlier
FROM (
    SELECT {CYCLE_KEY_SQL}, sensor_ord, temperature,
        quantile_disc(coalesce(temperature, 0), 0.5) OVER (PARTITION BY {CYCLE_KEY_SQL}) AS median_temp,
        abs(coalesce(temperature, 0) - median_temp) AS deviation, deviation > 5 AS is_outlier
    FROM ({COMPLETE_CYCLES_SQL})
)
"""


def first_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sensor to be retried in each cycle that has an outlier."""
    first_outliers = deviation_flag(spark, data_dir).filter("is_first_outlier")
    return first_outliers.drop("is_outlier", "is_first_outlier")


FIRST_OUTLIER_SQL = f"""
SELECT * EXCLUDE (is_outlier, is_first_outlier) FROM ({DEVIATION_FLAG_SQL}) WHERE is_first_outlier
"""


def reconcile_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each cycle's final values, replacing outliers with later attempts within a retry budget."""
    return reconcile.reconcile_cycles(_load_decoded(spark, data_dir))


RECONCILE_CYCLES_SQL = f"""
SELECT {CYCLE_KEY_SQL}, status, passes, used[1] AS used_1, used[2] AS used_2, used[3] AS used_3, {MEASUREMENT_COLUMNS_SQL}
FROM {reconciled_sql()}
"""


def reconcile_extra_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cycles that include the add-on thermometer, using all four sensors."""
    sensors = [*STANDARD_SENSORS, EXTRA]
    attempts = load(spark, data_dir, "attempts")
    extra_sensor_cycles = (
        attempts.filter(f"sensor_ord = {len(sensors)}").select(*CYCLE_KEY).distinct()
    )
    matched_attempts = lookup(
        attempts, extra_sensor_cycles, CYCLE_KEY, ["sensor_ord", "attempt_no"], "semi"
    )
    reconciled = reconcile.reconcile_cycles(decode(matched_attempts, sensors), sensors)
    return reconciled.select(*CYCLE_KEY, "status", "passes", *result_columns(sensors))


_EQUIPPED = f"(FROM {ATTEMPTS_SQL} QUALIFY bool_or(sensor_ord = 4) OVER (PARTITION BY {CYCLE_KEY_SQL}))"

RECONCILE_EXTRA_SENSOR_SQL = f"""
SELECT {CYCLE_KEY_SQL}, status, passes, {MEASUREMENT_COLUMNS_SQL}, kept[4].temperature AS extra_temp
FROM {reconciled_sql(decoded_sql(_EQUIPPED, sensors=4), sensors=4)}
"""


def reconcile_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retry counts and deviation thresholds by attempts used and effect on cycle results."""
    return reconcile.compare_policies(
        _load_decoded(spark, data_dir), WHAT_IF_TRIES, WHAT_IF_THRESHOLDS
    )


_EVERY_SETTING = " UNION ALL ".join(
    f"SELECT *, {tries} AS tries, {threshold} AS threshold, [{MEASUREMENT_COLUMNS_SQL}] AS measured "
    f"FROM {reconciled_sql('(FROM decoded)', tries=tries, threshold=threshold)}"
    for tries in WHAT_IF_TRIES
    for threshold in WHAT_IF_THRESHOLDS
)

RECONCILE_WHAT_IF_SQL = f"""
WITH decoded AS MATERIALIZED {DECODED}, cases AS MATERIALIZED ({_EVERY_SETTING})
SELECT tries, threshold,
    count(*) FILTER (status = 'agreed') AS agreed_cycles,
    count(*) FILTER (status = 'outlier') AS outlier_cycles,
    count(*) FILTER (status = 'aborted') AS aborted_cycles,
    count(*) FILTER (passes = 2) AS second_passes,
    sum(list_sum(used))::BIGINT AS reads_used,
    count(*) FILTER (measured IS DISTINCT FROM usual) AS changed_cycles
FROM cases
JOIN (SELECT {CYCLE_KEY_SQL}, measured AS usual FROM cases WHERE tries = 3 AND threshold = 5)
    USING ({CYCLE_KEY_SQL})
GROUP BY ALL
"""


def quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every data quality incident found while cleaning attempts, in order, and return the log."""
    warehouse = Warehouse.in_scratch(spark)
    log_incidents(warehouse, load(spark, data_dir, "attempts"))
    return warehouse.incidents.read().drop("created_at")


_INCIDENTS_OF_STORY = f"""
made AS (
    SELECT {CYCLE_KEY_SQL}, sensor_ord, used_before, used, sane_numbers, silent, min(check_no) AS check_no
    FROM selections JOIN compared USING ({CYCLE_KEY_SQL})
    WHERE depths[sensor_ord] = depth AND sensor_ord <= coalesce(silent, 3) GROUP BY ALL
), events AS (
    SELECT {CYCLE_KEY_SQL}, [check_no, sensor_ord, attempt_no, 0] AS moment, sensor_ord, attempt_no,
        if(parsed, 'sanity_failed', 'read_failed') AS incident, NULL::DOUBLE AS median_temp
    FROM (SELECT *, unnest(range(used_before + 1, used + 1))::INT AS attempt_no FROM made)
    LEFT JOIN reads USING ({ATTEMPT_KEY_SQL}) WHERE sane IS NOT true
    UNION ALL
    SELECT {CYCLE_KEY_SQL}, [check_no, sensor_ord, used, 1], sensor_ord, used,
        if(silent = sensor_ord, 'aborted', 'fallback_used'), NULL
    FROM made WHERE list_contains(sane_numbers, used) IS NOT true
    UNION ALL
    SELECT {CYCLE_KEY_SQL}, [check_no, 4], outlier, held[outlier].used, 'high_deviation', middle
    FROM compared WHERE silent IS NULL AND outlier > 0
    UNION ALL
    SELECT {CYCLE_KEY_SQL}, [check_no, 5], outlier, held[outlier].used,
        if(check_no = 3, 'full_reread', 'outlier_ignored'), middle
    FROM compared WHERE outlier > 0 AND check_no IN (3, 6)
)
SELECT events.station_id, events.cycle_id,
    row_number() OVER (PARTITION BY events.station_id, events.cycle_id ORDER BY moment)::INT AS seq,
    incident, events.sensor_ord, events.attempt_no, temperature, humidity, pressure, median_temp
FROM events ASOF LEFT JOIN usable USING ({ATTEMPT_KEY_SQL})
"""


def incidents_sql(decoded: str = DECODED) -> str:
    """Build SQL that lists every data quality incident in the decoded attempts."""
    return f"{_cycle_trace_sql(decoded)}, {_INCIDENTS_OF_STORY}"


QUALITY_LOG_SQL = incidents_sql()


def ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform raw attempts into typed readings without storing them."""
    return cleaning.ingest(load(spark, data_dir, "attempts"))


INGEST_SQL = ingested_sql()


def ingest_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess raw attempts with sign-aware parsers, recovering cold-weather cycles."""
    return cleaning.ingest_signed(load(spark, data_dir, "attempts"))


INGEST_SIGNED_SQL = f"""
SELECT {CYCLE_KEY_SQL}, {MEASUREMENT_COLUMNS_SQL}, created_at,
    CASE WHEN usual IS NULL THEN 'recovered' WHEN usual IS DISTINCT FROM [{MEASUREMENT_COLUMNS_SQL}] THEN 'changed'
        ELSE 'same' END AS versus_standard
FROM ({ingested_sql(decoded_sql(signed=True))})
LEFT JOIN (SELECT {CYCLE_KEY_SQL}, [{MEASUREMENT_COLUMNS_SQL}] AS usual FROM ({INGEST_SQL})) USING ({CYCLE_KEY_SQL})
"""
