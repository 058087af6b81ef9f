"""Fast approximate aggregations using compact sketches that can be stored and merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.functions import clock
from aneroid.functions.search import binary_search_sql
from aneroid.operators.decode import decode, filter_by_sensors
from aneroid.operators.rollups import metric_stats, unpivot_metrics
from aneroid.schemas import ATTEMPT_KEY, CYCLE_KEY
from aneroid.sources.scratch import materialize

VALUE_SKETCH_FIELDS = "day timestamp, metric string, value_count bigint, sketch binary"
ACTIVITY_SKETCH_FIELDS = "hour timestamp, stations binary, cycles binary"

# Sketch sizes and their resulting errors.
_BOUNDARY_RELATIVE_ERROR = (
    0.0005  # a bucket boundary is off by at most 0.05 % of the rows
)
_KLL_SIZE = 4_096  # a quantile has a rank error of about 0.07 %
_HLL_BITS = 15  # a distinct count has a relative error of about 0.6 %

_NUM_SHARDS = 256


def _periods(time_col: str, grains: Sequence[str]) -> Column:
    """Generate one row per grain, with the ``period_start`` of the period containing ``time_col``."""
    stack_args = [
        arg
        for grain in grains
        for arg in (F.lit(grain), clock.period_start(time_col, grain))
    ]
    return F.stack(F.lit(len(grains)), *stack_args).alias("grain", "period_start")


def approx_downsample(readings: DataFrame, buckets: int = 100) -> DataFrame:
    """Compute exact statistics over time buckets of similar row count, in two scans with no sort."""
    probabilities = [i / buckets for i in range(1, buckets + 1)]
    timestamps = readings.select(F.unix_micros("created_at").alias("micros"))
    bucket_ends = [
        int(end)
        for end in timestamps.approxQuantile(
            "micros", probabilities, _BOUNDARY_RELATIVE_ERROR
        )
    ]
    search_exprs = binary_search_sql(
        "unix_micros(created_at)", bucket_ends[:-1], "bigint", "index"
    )
    bucketed = readings.selectExpr("*", *search_exprs).withColumn(
        "bucket", F.col("index") + 1
    )
    spine = readings.sparkSession.range(1).select(
        F.posexplode(F.lit(bucket_ends).cast("array<bigint>")).alias("index", "end")
    )
    return (
        spine.selectExpr("index + 1 AS bucket", "timestamp_micros(end) AS end_time")
        .join(metric_stats(bucketed, ["bucket"], "stddev"), "bucket", "left")
        .fillna(0, ["row_count"])
        .orderBy("bucket")
    )


def _shard() -> Column:
    """Return a shard id for a two-stage merge, so no task merges all of a period's partial sketches."""
    return (F.spark_partition_id() % _NUM_SHARDS).alias("shard")


def _merge_value_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*by).agg(
        F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )


def value_sketches(readings: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch per metric and UTC day, across all stations."""
    day = clock.floor_time("created_at", clock.DAY).alias("day")
    sketch = F.kll_sketch_agg_double(F.col("value").cast("double"), _KLL_SIZE)
    shards = unpivot_metrics(readings, [day, _shard()]).groupBy(
        "day", "metric", "shard"
    )
    partial_sketches = shards.agg(
        F.count("*").alias("value_count"), sketch.alias("sketch")
    )
    return _merge_value_sketches(partial_sketches, ["day", "metric"])


def estimate_quantiles(
    sketches: DataFrame,
    grains: Sequence[str] = ("day", "week"),
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate each metric's percentiles per period, using only :func:`value_sketches` output."""
    group_keys = ["grain", "period_start", "metric"]
    merged = _merge_value_sketches(
        sketches.select("*", _periods("day", grains)), group_keys
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)).alias(
            f"p{percentile:02d}"
        )
        for percentile in percentiles
    ]
    return merged.select(*group_keys, "value_count", *estimates)


def _merge_activity_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    unions = [F.hll_union_agg(name).alias(name) for name in ("stations", "cycles")]
    return sketches.groupBy(*by).agg(*unions)


def activity_sketches(attempts: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct stations and cycles per UTC hour."""
    hour = clock.floor_time("observed_at", clock.HOUR).alias("hour")
    partial_sketches = attempts.groupBy(hour, _shard()).agg(
        F.hll_sketch_agg("station_id", _HLL_BITS).alias("stations"),
        F.hll_sketch_agg(F.xxhash64(*CYCLE_KEY), _HLL_BITS).alias("cycles"),
    )
    return _merge_activity_sketches(partial_sketches, ["hour"])


def estimate_activity(
    sketches: DataFrame, grains: Sequence[str] = ("hour", "day")
) -> DataFrame:
    """Estimate active stations and cycles per period, using only :func:`activity_sketches` output."""
    group_keys = ["grain", "period_start"]
    return _merge_activity_sketches(
        sketches.select("*", _periods("hour", grains)), group_keys
    ).select(
        *group_keys,
        F.hll_sketch_estimate("stations").alias("station_count"),
        F.hll_sketch_estimate("cycles").alias("cycle_count"),
    )


def frequent_failures(attempts: DataFrame) -> DataFrame:
    """Return each sensor's most frequent unparseable payloads.

    Exactly those with at least 1 % of the sensor's failures are listed, so at most 100 per sensor.
    Payloads can be long, so their hashes are shuffled and counted, and only heavy hitters are fetched.
    """
    payloads = filter_by_sensors(attempts).filter("payload IS NOT NULL")
    hashed = payloads.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    counts = materialize(
        decode(hashed)
        .filter("NOT parsed")
        .select(*ATTEMPT_KEY, "digest")
        .distinct()
        .groupBy("sensor_ord", "digest")
        .agg(
            F.count("*").alias("estimated_count"),
            F.min(F.struct(*ATTEMPT_KEY)).alias("example"),
        )
    )
    totals = counts.groupBy("sensor_ord").agg(
        F.sum("estimated_count").alias("failed_total")
    )
    heavy_hitters = (
        counts.join(F.broadcast(totals), "sensor_ord")
        .filter("100 * estimated_count >= failed_total")
        .select("example.*", "estimated_count", "failed_total")
    )
    matched = payloads.join(F.broadcast(heavy_hitters), ATTEMPT_KEY)
    return matched.select(
        "sensor_ord", "payload", "estimated_count", "failed_total"
    ).distinct()
