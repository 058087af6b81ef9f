"""SQL access to the readings: the ``weather`` table, two live views and a table function.

``weather`` is a Parquet catalog table whose partitions are the current parts of a warehouse's
readings. The views and the function read it through two helper views, ``weather_rows`` and
``weather_hours``, which are refreshed whenever a job writes.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from aneroid.functions import clock
from aneroid.functions.moments import METRIC_TERMS, statistics_sql, sums_sql
from aneroid.operators.downsample import (
    bucket_middle_sql,
    bucket_width_sql,
    is_interior_sql,
)
from aneroid.schemas import METRICS
from aneroid.sources.files import Folder
from aneroid.sources.readings import (
    INSERT_PREFIX,
    INSERTED_AT_SQL,
    PLACE_SQL,
    ReadingsTable,
)

VIEW_GRAINS = {"weather_daily": "day", "weather_hourly": "hour"}

_SUMS = ", ".join(sums_sql(METRIC_TERMS))
_MERGED_SUMS = ", ".join(sums_sql({name: name for name in METRIC_TERMS}))

# Readings that share a whole-minute timestamp are split into blocks of at most 2**20 ids.
_TIEBREAKER_BITS = 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_METRIC_COLUMNS = ", ".join(METRICS.values())


def _summary_sql(source: str, grain: str, period_expr: str) -> str:
    return f"""
        SELECT {grain}, {", ".join(statistics_sql())}
        FROM (SELECT {period_expr} AS {grain}, {_SUMS} FROM {source} GROUP BY ALL)
        ORDER BY {grain}
    """


def _rollup_sql(source: str, grain: str, zone: str) -> str:
    return _summary_sql(
        source, grain, clock.period_start_sql("created_at", grain, zone)
    )


def _pruning_rollup_sql(prefix: str, grain: str) -> str:
    """Build a UTC rollup query in which filtering on the period prunes date partitions.

    The day is derived from the partition column alone, so Spark does not even list other dates.
    The hour is not, so it is joined from a calendar view to enable dynamic partition pruning.
    """
    rows_view = f"{prefix}weather_rows"
    if grain == "day":
        return _summary_sql(
            rows_view, grain, f"timestamp_micros(unix_date(date) * {clock.DAY})"
        )
    hour_expr = clock.floor_time_sql("created_at", clock.HOUR)
    with_hours = f"""(
        SELECT /*+ BROADCAST(calendar) */ calendar.hour, {_METRIC_COLUMNS}
        FROM {rows_view} stored JOIN {prefix}weather_hours calendar
            ON stored.date = calendar.date AND {hour_expr} = calendar.hour
        WHERE is_filed
        UNION ALL SELECT {hour_expr}, {_METRIC_COLUMNS} FROM {rows_view} WHERE NOT is_filed
    )"""
    return _summary_sql(with_hours, grain, "hour")


def _rows_sql(prefix: str, hidden: Collection[str] = ()) -> str:
    """Build a readings query that skips ``hidden`` partitions and fills in values inserts omit."""
    partition = f"concat('write=', write, '/date=', coalesce(string(date), '{_NULL_PARTITION}'))"
    is_visible = (
        f"{partition} NOT IN ({', '.join(map(repr, sorted(hidden)))})"
        if hidden
        else "true"
    )
    is_inserted = f"write LIKE '{INSERT_PREFIX}%'"
    timestamp = f"coalesce(created_at, {INSERTED_AT_SQL})"
    return f"""
        SELECT id, {_METRIC_COLUMNS}, created_at, date, true AS is_filed
        FROM {prefix}weather WHERE {is_visible} AND NOT {is_inserted}
        UNION ALL SELECT {PLACE_SQL}, {_METRIC_COLUMNS}, {timestamp}, {clock.utc_date_sql(timestamp)}, false
        FROM {prefix}weather WHERE {is_visible} AND {is_inserted}
    """


def _hours_sql(partitions: Collection[str] = ()) -> str:
    """Build a query that generates the 24 hours of each partition date."""
    dates = sorted({name.rpartition("=")[2] for name in partitions} - {_NULL_PARTITION})
    return f"""
        SELECT date, timestamp_micros((unix_date(date) * 24L + number) * {clock.HOUR}) AS hour
        FROM explode(CAST(array({", ".join(map(repr, dates))}) AS array<date>)) AS dates(date)
        LATERAL VIEW explode(sequence(0, 23)) AS number
    """


def _partitions_sql(partitions: Collection[str], separator: str) -> str:
    specs = [name.replace("=", "='").replace("/", "', ") for name in sorted(partitions)]
    clauses = separator.join(f"PARTITION ({spec}')" for spec in specs)
    return clauses.replace(repr(_NULL_PARTITION), "null")


def _current_partitions(readings: ReadingsTable) -> set[str]:
    parts, inserts = readings.contents()
    return {
        f"write={write}/date={day}" for day, writes in parts.items() for write in writes
    } | {
        f"write={insert}/{date_dir}"
        for insert in inserts
        for date_dir in Folder(
            readings.spark, f"{readings.data_path}/write={insert}"
        ).names("date=*")
    }


def _refresh_partitions_and_views(readings: ReadingsTable, namespace: str) -> None:
    """Add new partitions as hidden, switch the views atomically, then drop stale partitions."""
    sql = readings.spark.sql
    prefix = f"`{namespace}`."
    registered = {name for (name,) in sql(f"SHOW PARTITIONS {prefix}weather").collect()}
    current = _current_partitions(readings)
    new = current - registered
    stale = registered - current
    if new:
        sql(f"ALTER VIEW {prefix}weather_hours AS {_hours_sql(registered | current)}")
        sql(f"ALTER VIEW {prefix}weather_rows AS {_rows_sql(prefix, hidden=new)}")
        sql(
            f"ALTER TABLE {prefix}weather ADD IF NOT EXISTS {_partitions_sql(new, ' ')}"
        )
    sql(f"ALTER VIEW {prefix}weather_rows AS {_rows_sql(prefix, hidden=stale)}")
    if stale:
        sql(f"ALTER TABLE {prefix}weather DROP {_partitions_sql(stale, ', ')}")


def _get_namespaces_folder(readings: ReadingsTable) -> Folder:
    return Folder(readings.spark, f"{readings.path}/_namespaces")


def _get_readings_location(spark: SparkSession, namespace: str) -> str | None:
    """Return the path of the readings that back a namespace's ``weather`` table.

    Return None if the table does not exist, or an empty string if it is not a readings table.
    """
    if not spark.catalog.tableExists(f"`{namespace}`.weather"):
        return None
    details = spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.weather").collect()
    location = {name: value for name, value, _ in details}.get("Location", "")
    return location.removesuffix("/_data") if location.endswith("/_data") else ""


def refresh_views(readings: ReadingsTable) -> None:
    """Refresh every namespace registered for the table to reflect the latest write."""
    for name in _get_namespaces_folder(readings).names("*.txt"):
        namespace = name.removesuffix(".txt")
        if (
            _get_readings_location(readings.spark, namespace)
            == Folder(readings.spark, readings.path).uri
        ):
            _refresh_partitions_and_views(readings, namespace)


def get_readings_table(spark: SparkSession, namespace: str) -> ReadingsTable:
    """Return the readings table that :func:`create_views` registered in a namespace."""
    if not (path := _get_readings_location(spark, namespace)):
        raise ValueError(
            f"the namespace {namespace} has not been set up over any readings"
        )
    return ReadingsTable(spark, path, refresh_views)


def _create_table(readings: ReadingsTable, prefix: str) -> None:
    data_folder = Folder(readings.spark, readings.data_path)
    data_folder.create()
    created_at_ddl = "created_at TIMESTAMP"
    columns = readings.schema.toDDL().replace(
        created_at_ddl, f"{created_at_ddl} DEFAULT now()"
    )
    # Each statement writes a new partition, so sessions with cached file listings still see it.
    # Output committer v1 moves files into place only after all tasks have succeeded.
    readings.spark.sql(f"""
        CREATE TABLE {prefix}weather (
            {columns}, write STRING DEFAULT concat('{INSERT_PREFIX}', unix_micros(now())), date DATE
        )
        USING parquet OPTIONS ('mapreduce.fileoutputcommitter.algorithm.version' = '1')
        PARTITIONED BY (write, date) LOCATION {data_folder.uri!r}
    """)


def create_views(readings: ReadingsTable, namespace: str, zone: str = "UTC") -> None:
    """Create ``weather``, both rollup views and ``weather_quantiles`` over a warehouse's readings.

    They persist in the catalog, are shared by all its sessions, and reflect each write as soon as
    it commits. Creating them does not read or modify any rows. Raises ``ValueError`` if the
    namespace has a different ``weather`` table. Spark resolves table functions only in the current
    namespace, so callers must ``USE`` it.

    ``INSERT INTO weather`` takes a column list that excludes ``id``, ``write`` and ``date``.
    Omitted columns default to null, except ``created_at``, which defaults to the statement time.
    """
    sql = readings.spark.sql
    prefix = f"`{namespace}`."
    expected_uri = Folder(readings.spark, readings.path).uri
    existing_uri = _get_readings_location(readings.spark, namespace)
    if existing_uri is None:
        sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
        _create_table(readings, prefix)
    elif existing_uri != expected_uri:
        raise ValueError(
            f"{namespace}.weather holds {existing_uri or 'other data'}, and not {expected_uri}"
        )
    sql(f"CREATE VIEW IF NOT EXISTS {prefix}weather_rows AS {_rows_sql(prefix)}")
    sql(f"CREATE VIEW IF NOT EXISTS {prefix}weather_hours AS {_hours_sql()}")
    if not _get_namespaces_folder(readings).names(f"{namespace}.txt"):
        _get_namespaces_folder(readings).publish_text(f"{namespace}.txt", "")
    _refresh_partitions_and_views(readings, namespace)
    rows_view = f"{prefix}weather_rows"
    is_utc = zone == "UTC"
    for view, grain in VIEW_GRAINS.items():
        query = (
            _pruning_rollup_sql(prefix, grain)
            if is_utc
            else _rollup_sql(rows_view, grain, zone)
        )
        sql(f"CREATE OR REPLACE VIEW {prefix}{view} AS {query}")
    sql(f"CREATE OR REPLACE FUNCTION {prefix}{_downsample_sql(rows_view, dated=True)}")


def _downsample_sql(source: str, dated: bool) -> str:
    """The definition of ``weather_quantiles(quantiles, start_time, end_time)`` over ``source``.

    It downsamples the readings after ``start_time`` up to ``end_time``, in blocks of a minute, so
    the one window without a key follows the calendar and not the data. A block is sorted only if
    a bucket ends or has its middle there; any other is summed up before the shuffle.
    """
    predicates = [
        "(start_time IS NULL OR created_at > start_time)",
        "(end_time IS NULL OR created_at <= end_time)",
    ]
    if dated:
        predicates += [
            f"(start_time IS NULL OR date >= {clock.utc_date_sql('start_time')})",
            f"(end_time IS NULL OR date <= {clock.utc_date_sql('end_time')})",
        ]
    statistics_ddl = ", ".join(
        f"{metric}_avg DOUBLE, {metric}_stddev DOUBLE" for metric in METRICS
    )
    return f"""weather_quantiles(
            quantiles INT, start_time TIMESTAMP DEFAULT NULL, end_time TIMESTAMP DEFAULT NULL
        )
        RETURNS TABLE (time TIMESTAMP, {statistics_ddl})
        RETURN
        WITH chosen AS (
            SELECT
                *,
                {clock.floor_time_sql("created_at", clock.MINUTE)} AS minute,
                IF(created_at = minute, id >> {_TIEBREAKER_BITS}, {2**62}) AS ids
            FROM {source}
            WHERE {" AND ".join(predicates)}
        ),
        counted AS (
            SELECT
                minute AS block_minute,
                ids AS block_ids,
                sum(count(*)) OVER (ORDER BY minute, ids) - count(*) + 1 AS n,
                sum(count(*)) OVER (ORDER BY minute, ids) AS last_n,
                sum(count(*)) OVER () AS total_rows
            FROM chosen
            GROUP BY minute, ids
        ),
        blocks AS (
            SELECT *, {is_interior_sql("width")} AS is_interior
            FROM (SELECT *, {bucket_width_sql("quantiles")} AS width FROM counted)
        ),
        pieces AS (
            SELECT
                n AS first_n,
                total_rows,
                width,
                IF(is_interior, NULL, created_at) AS at,
                IF(is_interior, NULL, id) AS tie,
                {_SUMS}
            FROM chosen JOIN blocks ON minute <=> block_minute AND ids <=> block_ids
            GROUP BY ALL
        ),
        ranked AS (
            SELECT *, first_n - 1 + row_number() OVER (PARTITION BY first_n ORDER BY at, tie) AS n
            FROM pieces
        ),
        buckets AS (
            SELECT
                bucket,
                max(IF(n = {bucket_middle_sql("bucket", "width")}, at, NULL)) AS time,
                {_MERGED_SUMS}
            FROM (SELECT *, n div width AS bucket FROM ranked)
            GROUP BY bucket
        )
        SELECT time, {", ".join(statistics_sql("stddev"))} FROM buckets ORDER BY bucket
    """


def register_downsample(spark: SparkSession, source: str) -> None:
    """Register a temporary ``weather_quantiles`` function over a table or view. Reads no rows."""
    definition = _downsample_sql(source, dated="date" in spark.table(source).columns)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def create_temp_views(readings: DataFrame, zone: str = "UTC") -> None:
    """Register readings as the temp view ``weather``, with both rollups and the table function."""
    spark = readings.sparkSession
    readings.createOrReplaceTempView("weather")
    for view, grain in VIEW_GRAINS.items():
        query = _rollup_sql("weather", grain, zone)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {query}")
    register_downsample(spark, "weather")
