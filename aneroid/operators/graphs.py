"""Iterative graph algorithms on edge-list DataFrames.

Each iteration is checkpointed to a scratch table, which truncates the query plan and limits
recomputation after an executor failure to one iteration. Each checkpoint replaces the last.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.functions import kernels
from aneroid.operators.skew import prepare_for_skew_join
from aneroid.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_count,
)

# The solver has converged once every node's level is within this of the mean implied by its edges.
SOLVER_TOLERANCE = 1e-7

# Maximum number of edges in a component that is solved within a single task.
MAX_EDGES_PER_TASK = 4_000_000


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    return edges.join(_min_parents(edges), "node").selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each node's parent with that parent's minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(prepare_for_skew_join(grandparents), "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _memberships(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "explode(array(node, parent)) AS node", "parent AS component"
    )


def connected_components(input_edges: DataFrame, is_stored: bool = False) -> DataFrame:
    """Label each endpoint of the edges (``node``, ``other``) with its component's minimum node.

    Alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): the edge count never increases, and long chains shrink
    geometrically. Nodes may be of any orderable type. Returns ``node`` and ``component``.

    The input is checkpointed first, unless ``is_stored`` indicates it is already materialized.
    """
    checkpointer = IterationCheckpointer()
    edges = input_edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    if not is_stored:
        edges = checkpointer.advance(edges)
    while True:
        edges = checkpointer.advance(_large_star(_small_star(edges)).distinct())
        labels = _memberships(edges).groupBy("node")
        if (
            labels.agg(F.expr("min(component) < max(component) AS torn"))
            .filter("torn")
            .isEmpty()
        ):
            return labels.agg(F.min("component").alias("component"))


def _with_laplacian_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``response``, the product of the graph Laplacian and the ``direction`` vector."""
    directions = state.selectExpr("node AS other", "direction").hint("shuffle_hash")
    neighbor_sums = (
        edges.join(directions, "other")
        .groupBy("node")
        .agg(F.sum("direction").alias("pull"))
    )
    joined = state.hint("shuffle_hash").join(neighbor_sums, "node")
    return joined.withColumn("response", F.expr("degree * direction - pull")).drop(
        "pull"
    )


def _conjugate_gradients(edges: DataFrame) -> DataFrame:
    """Compute each node's ``degree`` and ``level``; ``edges`` must include both directions."""
    state = edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.sum("difference").alias("residual"),
        F.avg("difference").alias("direction"),
        F.lit(0.0).alias("level"),
    )
    checkpointer = IterationCheckpointer()
    while True:
        state = checkpointer.advance(_with_laplacian_product(state, edges))
        max_residual, residual_norm_sq, curvature, cross_term, response_norm_sq = (
            state.selectExpr(
                "coalesce(max(abs(residual / degree)), 0)",
                "sum(residual * residual / degree)",
                "sum(direction * response)",
                "sum(residual * response / degree)",
                "sum(response * response / degree)",
            ).first()
        )
        if max_residual <= SOLVER_TOLERANCE:
            return state
        alpha = residual_norm_sq / curvature
        beta = max(
            1 + alpha * (alpha * response_norm_sq - 2 * cross_term) / residual_norm_sq,
            0.0,
        )
        residual = F.col("residual") - alpha * F.col("response")
        state = state.withColumns(
            {
                "level": F.col("level") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("degree") + beta * F.col("direction"),
            }
        )


def _solve_levels_local(edges: DataFrame) -> DataFrame:
    return edges.groupBy("component").applyInArrow(
        lambda component: kernels.solve_component_levels(component, SOLVER_TOLERANCE),
        "node bigint, degree bigint, level double",
    )


def _solve_levels_distributed(edges: DataFrame) -> DataFrame:
    """Solve for levels, partitioning edges once so iterations shuffle only per-node values."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, node, other, difference, other, node, -difference) AS (node, other, difference)"
    )
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_edges = bidirectional_edges.repartition(
        num_partitions, "other"
    ).persist()
    try:
        return _conjugate_gradients(partitioned_edges).select("node", "degree", "level")
    finally:
        partitioned_edges.unpersist()


def solve_node_levels(
    edges: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Fit node levels to measured differences by least squares, with zero mean per component.

    ``edges`` has one row per edge: the integer endpoints ``node`` and ``other``, and their
    ``difference`` (first minus second). Returns ``node``, ``component``, ``degree`` and ``level``.
    Components with up to ``task_links`` edges are solved within one task, so their iterations
    trigger no Spark jobs. Larger ones use a distributed version of the same method.
    """
    edges = materialize(edges)
    components = materialize(connected_components(edges, is_stored=True))
    labelled_edges = edges.join(components, "node")
    size_flags = labelled_edges.groupBy("component").agg(
        (F.count("*") > task_links).alias("is_large")
    )
    size_flags, large_count = materialize_with_count(size_flags, "is_large")
    flagged_edges = labelled_edges.join(size_flags, "component")
    solved = _solve_levels_local(flagged_edges.filter("NOT is_large"))
    if large_count:
        solved = solved.union(
            _solve_levels_distributed(flagged_edges.filter("is_large"))
        )
    levels = components.join(materialize(solved), "node")
    means = levels.groupBy("component").agg(F.avg("level").alias("mean"))
    return levels.join(prepare_for_skew_join(means), "component").selectExpr(
        "node", "component", "degree", "level - mean AS level"
    )
