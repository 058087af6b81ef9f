"""Skewed key detection and skew-tolerant joins."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Session setting: a key with fewer rows than this is never worth splitting.
MIN_SPLIT_ROWS_SETTING = "spark.aneroid.minShareRows"

# Maximum row count for broadcasting a table with a few narrow columns.
BROADCAST_ROWS = 1_000_000

# Maximum number of row pairs that one task should produce for one join key.
MAX_PAIRS_PER_TASK = 1_000_000

# Session setting: approximate maximum number of rows that one task should sort or hold.
TASK_ROWS_SETTING = "spark.aneroid.taskRows"

_SPLITS_PER_PARTITION = 4
_MAX_SPLITS = 32_768
_SAMPLES_PER_SPLIT = 16


def _tasks_needed(spark: SparkSession, count: int) -> int:
    return -(-count // int(spark.conf.get(TASK_ROWS_SETTING, "500000")))


def task_count(spark: SparkSession, count: int) -> int:
    """Return a task count for ``count`` rows that uses all cores and bounds the rows per task.

    Spark sizes tasks by compressed bytes, and never exceeds its shuffle partition count.
    """
    return max(spark.sparkContext.defaultParallelism, _tasks_needed(spark, count))


def key_hash_sql(keys: Sequence[str]) -> str:
    """Build SQL that hashes the ``keys`` columns to one bigint, regardless of their types."""
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"


def key_hash_in_sql(keys: Sequence[str], hashes: Iterable[int]) -> str:
    """Build a SQL predicate that checks whether a row's key hash is in ``hashes``."""
    literals = ", ".join(f"{value}L" for value in hashes)
    return f"{key_hash_sql(keys)} IN ({literals})" if literals else "false"


def find_skewed_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_exprs: Sequence[str] = (),
    count: int | None = None,
) -> dict[int, list[tuple[int, ...]]]:
    """Map the hash of each skewed key to the split points that divide its rows evenly.

    A key is skewed if it has more rows than an average shuffle partition or than a task should
    hold, and a split is about a quarter of that. ``order_exprs`` are integer SQL expressions that
    order a key's rows. The estimate comes from a sample of at most about half a million rows,
    regardless of input size. It affects only how work is distributed, never the results. The rows
    are counted first, unless an exact or approximate ``count`` is given.
    """
    conf = df.sparkSession.conf
    total_rows = df.count() if count is None else count
    num_partitions = max(
        int(conf.get("spark.sql.shuffle.partitions")),
        _tasks_needed(df.sparkSession, total_rows),
    )
    num_splits = min(
        num_partitions * _SPLITS_PER_PARTITION,
        total_rows // int(conf.get(MIN_SPLIT_ROWS_SETTING, "5000")),
        _MAX_SPLITS,
    )
    if num_splits < 2:
        return {}
    stride = min(_SAMPLES_PER_SPLIT, total_rows // num_splits)
    positions = df.selectExpr(key_hash_sql(keys), *order_exprs)
    sample = positions.sample(fraction=num_splits * stride / total_rows, seed=0)
    positions_by_key = defaultdict(list)
    for key_hash, *position in sorted(sample.collect()):
        positions_by_key[key_hash].append(tuple(position))
    return {
        key_hash: key_positions[stride - 1 : -1 : stride]
        for key_hash, key_positions in positions_by_key.items()
        if len(key_positions) > stride * max(num_splits / num_partitions, 1)
    }


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate for a join on its grouping keys whose other side may be skewed.

    Spark splits a skewed join partition only if both sides come directly from a shuffle,
    and an aggregate that is already partitioned by the keys would not be shuffled again.
    """
    return aggregated.hint("rebalance")


def broadcast_if_small(
    df: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow table and mark it for broadcast if it has at most ``broadcast_rows`` rows."""
    return F.broadcast(df) if df.count() <= broadcast_rows else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the shared ``keys`` with null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup(
    facts: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``facts`` to a narrow ``lookup_table`` that has at most one row per key.

    The lookup table is counted, and broadcast if small. Otherwise both sides are shuffled, and
    the facts of each skewed key are salted across as many tasks as they need, using the hash of
    their ``spread_by`` columns. Only the lookup rows for those keys are replicated.
    """
    if lookup_table.count() <= broadcast_rows:
        return join_null_safe(facts, F.broadcast(lookup_table), keys, how)
    skewed_keys = find_skewed_keys(facts, keys)
    max_splits = max(
        (len(split_points) + 1 for split_points in skewed_keys.values()), default=1
    )
    num_salts = F.when(
        F.expr(key_hash_in_sql(keys, skewed_keys)), max_splits
    ).otherwise(1)
    salted = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated = lookup_table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    spread_by: str,
    task_pairs: int = MAX_PAIRS_PER_TASK,
) -> DataFrame:
    """Inner join with salting, so no task produces much more than ``task_pairs`` pairs per key.

    Spark detects skew from a join's input size, which is a poor predictor of many-to-many output.
    """
    combined_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false")
    )
    pair_count = F.expr("double(count_if(is_left)) * count_if(NOT is_left)")
    salt_counts = (
        combined_keys.groupBy(*keys)
        .agg(F.ceil(pair_count / task_pairs).alias("_salts"))
        .filter("_salts > 0")
    )
    salted = left.join(salt_counts, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_salts")
    )
    replicated = right.join(salt_counts, keys).selectExpr(
        "*", "explode(sequence(0, _salts - 1)) AS _salt"
    )
    salted_keys = [*keys, "_salts", "_salt"]
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = salted.repartition(num_partitions, *salted_keys)
    return repartitioned.join(replicated.hint("merge"), salted_keys).drop(
        "_salts", "_salt"
    )
