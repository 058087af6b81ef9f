"""Find runs of equal values in a series (gaps and islands), including runs that span segments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.operators.segments import SEGMENT, SegmentedSeries


def _find_partial_runs(
    series: SegmentedSeries,
    df: DataFrame,
    value_cols: Sequence[str],
    min_length: int,
    highest: Sequence[str] = (),
    skip_nulls: bool = False,
) -> DataFrame:
    """Find each segment's runs that reach ``min_length`` or touch a boundary, per ``_column``.

    ``_opens`` and ``is_final`` flag a segment's first and last run. Each run is derived from its
    last row, so all columns share one sort and the many short runs are never aggregated.
    """
    partition_by, order_by = (
        ", ".join(f"`{name}`" for name in names)
        for names in ([*series.by, SEGMENT], series.order)
    )
    window_spec = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    offset_window = f"{'IGNORE NULLS' if skip_nulls else ''} OVER ({window_spec})"
    marker_exprs = []
    start_exprs = []
    max_exprs = []
    fields_by_condition = {}
    for i, name in enumerate(value_cols):
        value_col = f"`{name}`"
        count_col = f"`{name if skip_nulls else series.order[0]}`"
        marker_exprs += [
            f"count({count_col}) {running_window} AS _place{i}",
            f"{value_col} <=> lag({value_col}) {offset_window} AS _repeats{i}",
            f"{value_col} <=> lead({value_col}) {offset_window} AS _goes_on{i}",
            f"lead({count_col}) {offset_window} IS NULL AS _final{i}",
        ]
        is_run_start = f"{count_col} IS NOT NULL AND (_place{i} = 1 OR NOT _repeats{i})"
        start_exprs += [
            f"last(IF({is_run_start}, `{column}`, NULL), true) {running_window} AS _start{i}_{j}"
            for j, column in enumerate([f"_place{i}", *series.order])
        ]
        max_exprs += [
            f"max(struct(_start{i}_0, `{column}` AS peak)) {running_window} AS _peak{i}_{j}"
            for j, column in enumerate(highest)
        ]
        first_fields = [
            f"_start{i}_{j} AS `{column}`" for j, column in enumerate(series.order, 1)
        ]
        run_length = f"_place{i} - _start{i}_0 + 1"
        is_first_run = f"_start{i}_0 = 1"
        should_emit = f"_final{i} OR NOT _goes_on{i} AND ({is_first_run} OR {run_length} >= {min_length})"
        fields_by_condition[f"{count_col} IS NOT NULL AND ({should_emit})"] = [
            f"'{name}' AS _column, {value_col} AS _value, {run_length} AS run_length",
            f"struct({', '.join(first_fields)}) AS first, struct({order_by}) AS last",
            f"_final{i} AS is_final, {is_first_run} AS _opens",
            *[f"_peak{i}_{j}.peak AS `{column}`" for j, column in enumerate(highest)],
        ]
    runs_sql = ", ".join(
        f"IF({condition}, struct({', '.join(fields)}), NULL)"
        for condition, fields in fields_by_condition.items()
    )
    return (
        series.spread(df)
        .selectExpr("*", *marker_exprs)
        .selectExpr("*", *start_exprs)
        .selectExpr("*", *max_exprs)
        .filter(" OR ".join(fields_by_condition))
        .select(*series.by, SEGMENT, F.expr(f"inline(array({runs_sql}))"))
        .filter("_column IS NOT NULL")
    )


def _merge_partial_runs(
    partial_runs: DataFrame, by: list[str], value_col: str, max_aggs: list[Column]
) -> DataFrame:
    """Merge runs that continue across segment boundaries.

    Only boundary runs share one window partition per series; the rest stay partitioned by segment.
    """
    window = Window.partitionBy(*by, "_group").orderBy("first")
    is_continuation = F.col("_opens") & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(window)
    )
    marker_cols = {
        "_run": F.count_if(~is_continuation).over(window),
        "is_final": F.col("is_final") & F.lead("first").over(window).isNull(),
    }
    return (
        partial_runs.withColumn(
            "_group", F.expr(f"IF(_opens OR is_final, NULL, {SEGMENT})")
        )
        .withColumns(marker_cols)
        .groupBy(*by, "_group", "_run", value_col)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("run_length").alias("run_length"),
            F.max("is_final").alias("is_final"),
            *max_aggs,
        )
    )


def find_runs(
    series: SegmentedSeries,
    df: DataFrame,
    value_col: str,
    min_length: int = 1,
    highest: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of at least ``min_length`` rows with equal ``value_col``.

    ``first`` and ``last`` are structs of the order columns at the run's endpoints, ``run_length``
    is its row count and ``is_final`` flags a run that ends the series. Each column in ``highest``
    is aggregated to its maximum over the run.
    """
    runs = _find_partial_runs(
        series, df, [value_col], min_length, highest
    ).withColumnRenamed("_value", value_col)
    if series.cut_count:
        runs = _merge_partial_runs(
            runs, series.by, value_col, [F.max(name).alias(name) for name in highest]
        )
    output_cols = [
        *series.by,
        value_col,
        "first",
        "last",
        "run_length",
        "is_final",
        *highest,
    ]
    return runs.filter(F.col("run_length") >= min_length).select(*output_cols)


def find_runs_by_column(
    series: SegmentedSeries,
    df: DataFrame,
    value_cols: Sequence[str],
    min_length: int = 1,
) -> DataFrame:
    """Find runs like :func:`find_runs` for several columns at once, skipping nulls per column.

    Each run has its source column's ``name``, and its ``value`` in the columns' common type.
    """
    runs = _find_partial_runs(series, df, value_cols, min_length, skip_nulls=True)
    if series.cut_count:
        runs = _merge_partial_runs(runs, [*series.by, "_column"], "_value", [])
    renamed = runs.withColumnsRenamed({"_column": "name", "_value": "value"})
    output_cols = [
        *series.by,
        "name",
        "value",
        "first",
        "last",
        "run_length",
        "is_final",
    ]
    return renamed.filter(F.col("run_length") >= min_length).select(*output_cols)
