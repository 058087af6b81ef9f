"""Exact top-k inner product search over integer vectors, with pivot-based pruning.

Based on Micó, Oncina and Vidal's LAESA (1994). The index stores each vector's distance to a set
of pivots. By the triangle inequality, ``d(q, x)`` is at least ``max |d(q, p) - d(x, p)|``, and since
``2 q·x = |q|² + |x|² - d(q, x)²``, this gives an upper bound on the inner product. Candidates are
scored in descending order of this bound, until the k-th best score exceeds all remaining bounds.

Vectors are partitioned into regions by nearest pivot, and each region is split into blocks. A
query first searches one block of its own region. The k-th score from that block is then used as a
threshold to prune regions whose distance bounds rule out an equal or higher score.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.llm.tasks import Batches, map_batches, map_groups
from aneroid.llm.words import sizes_to_offsets
from aneroid.sources.scratch import materialize

# Number of vectors sampled for pivot selection. Pivots affect performance only, not results.
PIVOT_SAMPLE_SIZE = 1024

# Upper limit on the average number of vector components per block of candidates or queries.
BLOCK_COMPONENTS = 2**22

# Scores that overflow a long are clamped to +/- this value and raise an error only if returned.
_OVERFLOW = 2**63 - 1

# Upper bounds are padded by this fraction of the largest squared distance to cover rounding error.
_ROUNDING_MARGIN = 1e-6

_INITIAL_BATCH_SIZE = 64


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise each ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Drops rows with a null id or embedding, or with any null or non-finite component.
    Raises an error if a component overflows a long. Other columns are ignored.
    """

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        message = F.format_string("a component of vector %d overflows a long", "vec_id")
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            F.raise_error(message)
        )

    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_embeddings = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform("embedding", quantise_component).alias("vector")
    return valid_embeddings.select(F.col("vec_id").cast("long"), vector)


def _to_padded_matrix(rows: Sequence[np.ndarray], min_width: int = 0) -> np.ndarray:
    """Stack integer vectors into a zero-padded matrix with at least ``min_width`` columns."""
    matrix = np.zeros((len(rows), max([min_width, *map(len, rows)])), np.int64)
    for target, row in zip(matrix, rows, strict=True):
        target[: len(row)] = row
    return matrix


def _unpack_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(packed, dtype) for packed in column.to_pylist()]


def _distances(points: np.ndarray, pivot: np.ndarray) -> np.ndarray:
    diffs = np.subtract(
        points, np.pad(pivot, (0, points.shape[1] - len(pivot))), dtype=float
    )
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting from the origin."""
    pivots = [np.zeros(sample.shape[1], np.int64)]
    min_dists = _distances(sample, pivots[0])
    while len(pivots) < n_pivots and min_dists.any():
        pivots.append(sample[min_dists.argmax()])
        min_dists = np.minimum(min_dists, _distances(sample, pivots[-1]))
    return np.array(pivots)


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add regions and pivot distances. Arrays are packed as binary for much faster transfer."""

    def compute_distances(batches: Batches) -> Batches:
        for batch in batches:
            points = _to_padded_matrix(
                batch["vector"].to_numpy(zero_copy_only=False), pivots.shape[1]
            )
            dists = np.column_stack([_distances(points, pivot) for pivot in pivots])
            packed = [[row.tobytes() for row in matrix] for matrix in (points, dists)]
            columns = [batch["vec_id"], dists.argmin(axis=1), *packed]
            yield pa.record_batch(columns, ["vec_id", "region", "vector", "distances"])

    schema = "vec_id long, region long, vector binary, distances binary"
    return materialize(
        map_batches(vectors.select("vec_id", "vector"), compute_distances, schema)
    )


def _region_distance_bounds(batches: Batches) -> Batches:
    for batch in batches:
        dists = np.array(_unpack_arrays(batch["distances"], np.float64))
        for region in np.unique(batch["region"]):
            region_dists = dists[batch["region"].to_numpy() == region]
            columns = (
                region,
                np.arange(region_dists.shape[1]),
                len(region_dists),
                region_dists.min(axis=0),
                region_dists.max(axis=0),
            )
            names = ["region", "pivot", "size", "nearest", "farthest"]
            yield pa.record_batch(
                [*map(np.array, np.broadcast_arrays(*columns))], names
            )


@dataclass(frozen=True)
class Regions:
    """Per-region statistics: vector count and minimum and maximum distance to each pivot."""

    sizes: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, n_pivots: int) -> "Regions":
        """Aggregate a pivot distance table, collecting at most one row per (region, pivot)."""
        schema = "region long, pivot long, size long, nearest double, farthest double"
        bounds = map_batches(
            table.select("region", "distances"), _region_distance_bounds, schema
        )
        summary = np.zeros((3, n_pivots, n_pivots))
        aggregates = F.sum("size"), F.min("nearest"), F.max("farthest")
        for region, pivot, *stats in (
            bounds.groupBy("region", "pivot").agg(*aggregates).collect()
        ):
            summary[:, region, pivot] = stats
        return cls(summary[0, :, 0].astype(np.int64), *summary[1:])

    def within_reach(self, batches: Batches) -> Batches:
        """Append the ``regions`` whose upper bound meets each query's minimum score (``floor``)."""
        for batch in batches:
            candidate_regions = []
            min_scores = batch["floor"].to_pylist()
            for query_dists, min_score in zip(
                _unpack_arrays(batch["distances"], np.float64), min_scores, strict=True
            ):
                min_dists = np.maximum(
                    self.nearest - query_dists, query_dists - self.farthest
                ).max(axis=1, initial=0)
                margins = (
                    _ROUNDING_MARGIN
                    * self.farthest.max(axis=1, initial=query_dists.max()) ** 2
                )
                upper_bounds = (
                    query_dists[0] ** 2 + self.farthest[:, 0] ** 2 - min_dists**2
                ) / 2 + margins
                candidate_regions.append(
                    np.flatnonzero(
                        (upper_bounds.clip(-_OVERFLOW) >= min_score) & (self.sizes > 0)
                    )
                )
            yield batch.append_column(
                "regions", pa.array(candidate_regions, pa.list_(pa.int64()))
            )


def _select_exact_dtype(max_norm: float) -> type:
    """Return the fastest dtype with exact partial inner products for norms up to ``max_norm``."""
    limits = {np.float32: 2**23, np.float64: 2**52, np.int64: 2**62, object: math.inf}
    return next(dtype for dtype, limit in limits.items() if max_norm**2 < limit)


def _inner_products(points: np.ndarray, query: np.ndarray) -> np.ndarray:
    scores = points @ query
    return (
        scores.clip(-_OVERFLOW, _OVERFLOW) if scores.dtype == object else scores
    ).astype(np.int64)


def _search_cell(k: int, cell: pa.Table) -> pa.Table:
    """Return each query's top ``k`` in one block, pruning by its minimum score (``floor``)."""
    ids = cell["vec_id"].to_numpy()
    min_scores = cell["floor"].fill_null(0).to_numpy()
    points = _to_padded_matrix(_unpack_arrays(cell["vector"], np.int64))
    dists = np.array(_unpack_arrays(cell["distances"], np.float64))
    is_query = cell["floor"].is_valid().to_numpy()
    candidates = np.flatnonzero(~is_query)
    dists_by_pivot = np.ascontiguousarray(dists[candidates].T, np.float32)
    diffs = np.empty_like(dists_by_pivot)
    # The first pivot is the origin, so the distances to it are the vector norms.
    squared_norms = dists[candidates, 0] ** 2
    points = points.astype(_select_exact_dtype(dists[:, 0].max()))
    margin = _ROUNDING_MARGIN * dists.max() ** 2
    results = [np.zeros((0, 4), np.int64)]
    for query in np.flatnonzero(is_query):
        np.subtract(dists_by_pivot, dists[query, :, None].astype(np.float32), out=diffs)
        min_dists = np.abs(diffs, out=diffs).max(axis=0).astype(float)
        upper_bounds = (
            (dists[query, 0] ** 2 + squared_norms - min_dists**2) / 2 + margin
        ).clip(-_OVERFLOW)
        order = np.flatnonzero(
            (upper_bounds >= min_scores[query]) & (ids[candidates] != ids[query])
        )
        order = order[np.argsort(-upper_bounds[order])]
        top_ids = scores = np.zeros(0, np.int64)
        n_scored = 0
        while n_scored < len(order) and (
            len(top_ids) < k or upper_bounds[order[n_scored]] >= scores[-1]
        ):
            batch = candidates[order[n_scored : 4 * n_scored + _INITIAL_BATCH_SIZE]]
            top_ids = np.append(top_ids, ids[batch])
            scores = np.append(
                scores, _inner_products(points.take(batch, 0), points[query])
            )
            top_with_ties = np.flatnonzero(scores >= np.sort(scores)[-k:][0])
            top = top_with_ties[
                np.lexsort((top_ids[top_with_ties], -scores[top_with_ties]))[:k]
            ]
            top_ids = top_ids[top]
            scores = scores[top]
            n_scored = n_scored + len(batch)
        results.append(
            np.column_stack(np.broadcast_arrays(ids[query], top_ids, scores, n_scored))
        )
    return pa.table(
        list(np.concatenate(results).T), ["query_id", "vec_id", "score", "scored"]
    )


def _lookup_by_region(values: np.ndarray) -> Column:
    return F.lit(values.tolist())[F.col("region").cast("int")].cast("long")


def _salt_bucket(n_buckets: np.ndarray, salt: str) -> Column:
    """Hash each row into one of its region's ``n_buckets`` salt buckets."""
    return F.pmod(
        F.xxhash64(F.lit(salt), "vec_id"), _lookup_by_region(np.maximum(n_buckets, 1))
    )


def _explode_salt_buckets(n_buckets: np.ndarray) -> Column:
    return F.explode(
        F.when(
            _lookup_by_region(n_buckets) > 0,
            F.sequence(F.lit(0), _lookup_by_region(n_buckets) - 1),
        )
    )


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


@dataclass(frozen=True)
class PivotIndex:
    """Search index of ``pivots``, a ``table`` of vectors and distances, and region statistics."""

    pivots: np.ndarray
    table: DataFrame
    regions: Regions

    @classmethod
    def build(cls, vectors: DataFrame, n_pivots: int = 32) -> "PivotIndex":
        """Build an index over all rows of ``vectors``, as returned by :func:`quantise`."""
        sample = (
            vectors.orderBy(F.xxhash64("vec_id")).limit(PIVOT_SAMPLE_SIZE).toArrow()
        )
        pivots = _select_farthest_pivots(
            _to_padded_matrix(sample["vector"].to_numpy()), n_pivots
        )
        table = _with_pivot_distances(vectors, pivots)
        return cls(pivots, table, Regions.of(table, len(pivots)))

    def block_winners(
        self, queries: DataFrame, k: int, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Return each query's top ``k`` per searched block, with the ``scored`` candidate count."""
        queries = _with_pivot_distances(queries, self.pivots)
        sizes = self.regions.sizes
        block_rows = max(block_components // sum(self.pivots.shape), 1)
        n_blocks = -(-sizes // min(block_rows, sizes.sum() // self._tasks + 1))
        salted_queries = queries.withColumn("block", _salt_bucket(n_blocks, "block"))
        initial_probes = salted_queries.withColumn("floor", F.lit(-_OVERFLOW))
        initial_results = materialize(
            self._visit(initial_probes, k, n_blocks, block_rows)
        )
        min_scores = (
            _top_k(initial_results, k)
            .filter(F.col("rank") == k)
            .select("query_id", "score")
        )
        bounded_queries = salted_queries.join(
            min_scores.toDF("vec_id", "floor"), "vec_id", "left"
        )
        bounded_queries = bounded_queries.withColumn(
            "floor", F.coalesce("floor", F.lit(-_OVERFLOW))
        )
        schema = f"{bounded_queries.schema.toDDL()}, regions array<long>"
        remaining_probes = (
            materialize(map_batches(bounded_queries, self.regions.within_reach, schema))
            .withColumn("home", F.array("region", "block"))
            .withColumn("region", F.explode("regions"))
            .withColumn("block", _explode_salt_buckets(n_blocks))
            .filter("array(region, block) != home")
        )
        return initial_results.union(
            self._visit(
                remaining_probes.drop("home", "regions"), k, n_blocks, block_rows
            )
        )

    @property
    def _tasks(self) -> int:
        return int(self.table.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def _visit(
        self, probes: DataFrame, k: int, n_blocks: np.ndarray, group_size: int
    ) -> DataFrame:
        """Search the probed blocks, salting queries into groups (``party``) of bounded size."""
        n_groups = np.zeros_like(n_blocks)
        for region, count in probes.groupBy("region").count().collect():
            n_groups[region] = math.ceil(count / group_size / max(n_blocks[region], 1))
        candidates = self.table.withColumn("block", _salt_bucket(n_blocks, "block"))
        rows = probes.withColumn("party", _salt_bucket(n_groups, "party")).unionByName(
            candidates.withColumn("party", _explode_salt_buckets(n_groups)),
            allowMissingColumns=True,
        )
        cell_offset = _lookup_by_region(
            sizes_to_offsets(np.maximum(n_blocks, 1) * n_groups)
        )
        cell = (
            cell_offset + F.col("block") * _lookup_by_region(n_groups) + F.col("party")
        )
        # Cells are compute-heavy for their size, so partition them evenly and prevent coalescing.
        partitioned = rows.withColumn("cell", cell.cast("int")).repartitionById(
            self._tasks, "cell"
        )
        schema = "query_id long, vec_id long, score long, scored long"
        return map_groups(partitioned, ["cell"], partial(_search_cell, k), schema)

    def search(
        self, queries: DataFrame, k: int, block_components: int = BLOCK_COMPONENTS
    ) -> DataFrame:
        """Return each query's top ``k`` matches by inner product.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. Candidates with
        the query's own id are excluded; if fewer than ``k`` remain, all are returned. Ties are
        broken by lowest id. Shorter vectors are zero-padded. Duplicate candidates are ranked
        separately, and queries with the same id share one ranking. The result is empty if there
        are no queries or candidates. Scoring is exact for vectors of any magnitude, and an
        error is raised only if a returned score overflows a long.
        """
        if k < 1:
            raise ValueError(f"k must be positive, unlike {k}")
        distinct_queries = queries.select("vec_id", "vector").distinct()
        error = F.raise_error(
            F.format_string("a score of query %d overflows a long", "query_id")
        )
        score = F.when(F.abs("score") < _OVERFLOW, F.col("score")).otherwise(error)
        top_matches = _top_k(
            self.block_winners(distinct_queries, k, block_components), k
        )
        return top_matches.withColumn("score", score)
