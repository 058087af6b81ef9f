"""Queries that rank readings by time and downsample them for charting."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.operators import downsample as ranking
from aneroid.operators import shape
from aneroid.plans.statements import READINGS_SQL, metric_statistics_sql
from aneroid.plans.summaries import IN_RANGE
from aneroid.sources import catalog
from aneroid.sources.inputs import load

FLEET_QUANTILES = 200
STATION_QUANTILES = 48


def _bucketed_sql(quantiles: int, where: str = "true", series: str = "") -> str:
    return f"""(
        SELECT *, row_number() OVER ({series} ORDER BY created_at, id) AS n,
            count(*) OVER ({series}) AS total_rows,
            n // greatest(total_rows // {quantiles - 1}, 1) AS bucket
        FROM {READINGS_SQL} WHERE {where}
    )"""


_BUCKET_SUMMARY = (
    f"""quantile_disc(created_at, 0.5) AS "time", {metric_statistics_sql("stddev")}"""
)


def with_total_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the station's total row count to every reading."""
    counted = ranking.with_total_count(
        load(spark, data_dir, "readings"), by=["station_id"]
    )
    return counted.select("id", "station_id", "total_rows")


WITH_TOTAL_COUNT_SQL = """
SELECT id, station_id, count(*) OVER (PARTITION BY station_id) AS total_rows FROM readings
"""


def time_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to each station's readings in time order."""
    ranked = ranking.time_rank(load(spark, data_dir, "readings"), by=["station_id"])
    return ranked.select("id", "station_id", "created_at", "n")


TIME_RANK_SQL = f"""
SELECT id, station_id, created_at,
    row_number() OVER (PARTITION BY station_id ORDER BY created_at, id) AS n
FROM {READINGS_SQL}
"""


def median_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median reading timestamp for each station."""
    return ranking.median_time(load(spark, data_dir, "readings"), by=["station_id"])


MEDIAN_TIME_SQL = f"""
SELECT station_id, quantile_disc(created_at, 0.5) AS median_time FROM {READINGS_SQL} GROUP BY ALL
"""


def station_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's full history: time range, median time, means and standard deviations."""
    return ranking.series_stats(load(spark, data_dir, "readings"))


STATION_STATS_SQL = f"""
SELECT station_id, count(*) AS row_count, min(created_at) AS first_at,
    quantile_disc(created_at, 0.5) AS median_time, max(created_at) AS last_at, {metric_statistics_sql()}
FROM {READINGS_SQL} GROUP BY station_id
"""


def equal_count_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every reading's global time rank and chart bucket, for drill-down."""
    ranked = ranking.time_rank(load(spark, data_dir, "readings"))
    bucketed = ranking.equal_count_bucket(ranked, FLEET_QUANTILES)
    return bucketed.select("id", "created_at", "n", "total_rows", "bucket")


EQUAL_COUNT_BUCKET_SQL = f"""
SELECT id, created_at, n, total_rows, bucket FROM {_bucketed_sql(FLEET_QUANTILES)}
"""


def downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the full history to about 200 chart points using equal-count buckets."""
    return ranking.downsample(load(spark, data_dir, "readings"), FLEET_QUANTILES)


DOWNSAMPLE_SQL = f"""
SELECT bucket, count(*) AS row_count, {_BUCKET_SUMMARY}
FROM {_bucketed_sql(FLEET_QUANTILES)} GROUP BY bucket ORDER BY bucket
"""


def station_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each station to about 48 chart points, clamping the bucket size for short series."""
    readings = load(spark, data_dir, "readings")
    return ranking.downsample(
        readings, STATION_QUANTILES, by=["station_id"], clamp=True
    )


STATION_DOWNSAMPLE_SQL = f"""
SELECT station_id, bucket, count(*) AS row_count, {_BUCKET_SUMMARY}
FROM {_bucketed_sql(STATION_QUANTILES, series="PARTITION BY station_id")} GROUP BY 1, 2
"""


def sql_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL table function, and call it with every combination of optional time bounds."""
    catalog.create_temp_views(load(spark, data_dir, "readings"))
    return spark.sql("""
        SELECT 'range' AS call_name, * FROM weather_quantiles(
            50, TIMESTAMP '2024-03-31 00:00:00Z', TIMESTAMP '2024-04-02 00:00:00Z'
        )
        UNION ALL
        SELECT 'since', * FROM weather_quantiles(24, start_time => TIMESTAMP '2024-04-01 00:00:00Z')
        UNION ALL
        SELECT 'until', * FROM weather_quantiles(100, end_time => TIMESTAMP '2024-04-01 00:00:00Z')
        UNION ALL
        SELECT 'whole', * FROM weather_quantiles(2)
    """)


SQL_DOWNSAMPLE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS call_name, {_BUCKET_SUMMARY} "
    f"FROM {_bucketed_sql(quantiles, where)} GROUP BY bucket"
    for name, quantiles, where in [
        ("range", 50, IN_RANGE),
        ("since", 24, "created_at > '2024-04-01'"),
        ("until", 100, "created_at <= '2024-04-01'"),
        ("whole", 2, "true"),
    ]
)


def downsample_keep_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each station's temperatures to 100 original readings, preserving peaks."""
    return shape.downsample_keep_shape(load(spark, data_dir, "readings"))
