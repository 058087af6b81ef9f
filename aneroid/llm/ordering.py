"""Running totals over groups that may be too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value: Column,
    by: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over the preceding rows in each ``by`` group.

    Each group is ordered by ``bucket`` and then by ``order_by``. A task processes either the rows
    of one bucket or one total per bucket. Totals carry into later buckets as leading offset rows.
    """
    df = df.withColumns(
        {"_bucket": bucket, "_value": value.cast("long"), "_real": F.lit(True)}
    )

    def sum_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[Column | str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_value").over(running_window) - F.col("_value")

    bucket_offsets = (
        df.groupBy(*by, "_bucket")
        .agg(F.sum("_value").alias("_value"))
        .withColumns({"_value": sum_preceding(by, ["_bucket"]), "_real": F.lit(False)})
    )
    return (
        df.unionByName(bucket_offsets, allowMissingColumns=True)
        .withColumn(output_col, sum_preceding([*by, "_bucket"], ["_real", *order_by]))
        .filter("_real")
        .drop("_bucket", "_value", "_real")
    )


def with_running_aggregates(
    df: DataFrame,
    aggregate: Callable[[str], Column],
    values: dict[str, Column],
    by: Sequence[str],
    bucket: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a running aggregate per group for each of ``values``, including the current row.

    Groups are ordered and partitioned as in :func:`with_exclusive_cumsum`. ``aggregate`` must be
    able to merge its own partial results, as a sum can.
    """
    df = df.withColumns({**values, "_bucket": bucket, "_real": F.lit(True)})
    preceding_buckets = (
        Window.partitionBy(*by)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_window = Window.partitionBy(*by, "_bucket").orderBy("_real", *order_by)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_aggregates = (
        df.groupBy(*by, "_bucket")
        .agg(
            *[aggregate(name).alias(name) for name in values],
            F.lit(False).alias("_real")
        )
        .withColumns({name: aggregate(name).over(preceding_buckets) for name in values})
        .dropna("all", subset=list(values))
    )
    return (
        df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .filter("_real")
        .drop("_bucket", "_real")
    )
