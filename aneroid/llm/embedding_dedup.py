"""Find near-duplicate embeddings with cross-polytope LSH, verified by cosine similarity.

1. Exact duplicates are grouped into one class, which is hashed once.
2. A large group of near-duplicates would collide in dozens of buckets, so it becomes a *cluster*
   (the ``crowd`` column) and is verified once. Its *core* lies within half the threshold angle of
   its centroid. By the triangle inequality, all core pairs are linked and need no comparison.
3. Every other pair is verified in the first bucket it shares. Buckets and clusters are split
   into tiles of bounded size, and each task compares two tiles.
4. Tasks return link counts and a spanning forest instead of all pairs, and the forests are merged.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.llm.cross_polytope import CrossPolytopeLsh, normalize_vectors, padded_width
from aneroid.llm.tasks import Batches, map_batches, map_groups, slice_by_weight
from aneroid.llm.words import Ragged, sizes_to_offsets
from aneroid.operators.graphs import connected_components
from aneroid.operators.skew import lookup, broadcast_if_small
from aneroid.sources.scratch import materialize

# Upper bound on the average number of vectors per tile.
TILE_VECTORS = 1024

# The minimum bucket size that triggers clustering. Up to 8 centroids are fitted on a sample of
# 64 vectors. They only affect where a pair is verified, never whether it is linked.
_CROWDED_BUCKET = 4
_MOST_CENTRES = 8
_CENTRE_SAMPLE = 64

# Safety margin on the core's cosine threshold, much larger than any rounding error.
_CORE_MARGIN = 1e-9

_HASHED_COMPONENTS = 2**16


@dataclass(frozen=True)
class _VectorSpace:
    """The binary format of packed vectors and the cosine threshold for linking them."""

    kind: str
    width: int
    threshold: float

    def matrix(self, packed: pa.Array) -> np.ndarray:
        """Unpack vectors to float64, scaling each by a power of two so squares cannot overflow."""
        matrix = np.zeros((len(packed), self.width))
        for row, buffer in zip(matrix, packed.to_pylist(), strict=True):
            components = np.frombuffer(buffer, self.kind)
            row[: len(components)] = components
        return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Add a ``digest`` of each vector, which is null if the vector has no defined direction."""
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    element_type = "float" if is_float32 else "double"
    # The NaN check also rejects null components, because array_contains then returns null.
    has_direction = f"""NOT array_contains(vector, {element_type}('NaN'))
        AND greatest(array_max(vector), -array_min(vector)) NOT IN (0, double('Infinity'))"""
    digest = "named_struct('high', xxhash64(1, vector), 'low', xxhash64(2, vector))"
    return (
        embeddings.filter("vec_id IS NOT NULL")
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            f"CAST(embedding AS array<{element_type}>) AS vector",
        )
        .withColumn("digest", F.expr(f"IF({has_direction}, {digest}, NULL)"))
    )


def _group_exact_duplicates(vectors: DataFrame) -> DataFrame:
    """Return one row per ID, with the ``class_id`` and number of ``copies`` of its vector."""
    digests = materialize(
        vectors.groupBy("vec_id").agg(
            F.min("digest").alias("digest"),
            F.max(F.when(F.isnotnull("digest"), F.size("vector"))).alias("length"),
        )
    )
    duplicates = materialize(
        digests.groupBy("digest")
        .agg(F.min("vec_id").alias("class_id"), F.count("digest").alias("copies"))
        .filter("copies > 1")
    )
    return lookup(digests, duplicates, ["digest"], ["vec_id"]).withColumns(
        {
            "class_id": F.coalesce("class_id", "vec_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )


def _hash_vectors(
    hashing: CrossPolytopeLsh, tables: int, space: _VectorSpace, batches: Batches
) -> Batches:
    for batch in batches:
        for rows in slice_by_weight(
            batch, np.full(len(batch), space.width), _HASHED_COMPONENTS
        ):
            vectors = rows["vector"].to_numpy(zero_copy_only=False)
            packed = pa.array([vector.tobytes() for vector in vectors])
            keys = hashing.keys(normalize_vectors(space.matrix(packed)), tables)
            key_lists = pa.FixedSizeListArray.from_arrays(keys.ravel(), keys.shape[1])
            columns = [
                rows["vec_id"],
                rows["copies"],
                packed,
                key_lists.cast(pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["vec_id", "copies", "vector", "keys"])


def _bucket_collisions(points: DataFrame) -> DataFrame:
    """Return the ``key`` and ``size`` of each bucket that a point shares with other points."""
    probes = points.selectExpr("vec_id", "explode(keys) AS key")
    shared_buckets = materialize(
        probes.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize(lookup(probes, shared_buckets, ["key"], ["vec_id"], "inner"))


def _find_anchor_buckets(collisions: DataFrame) -> DataFrame:
    """Find the largest bucket within two hops of each point. Near-duplicates usually share it."""
    large_buckets = collisions.filter(F.col("size") >= _CROWDED_BUCKET)
    point_max = large_buckets.groupBy("vec_id").agg(
        F.max(F.struct("size", "key")).alias("largest")
    )
    bucket_max = (
        large_buckets.join(point_max, "vec_id")
        .groupBy("key")
        .agg(F.max("largest").alias("largest"))
    )
    candidates = lookup(large_buckets, materialize(bucket_max), ["key"], ["vec_id"])
    anchors = candidates.groupBy("vec_id").agg(F.max("largest").alias("largest"))
    return materialize(
        anchors.selectExpr("vec_id", "largest.key AS anchor", "largest.size")
    )


def _fit_centroids(space: _VectorSpace, sample: pa.Table) -> pa.Table:
    """Fit centroids greedily: average a vector with its neighbors, then repeat on the rest."""
    unit_vectors = normalize_vectors(space.matrix(sample.sort_by("draw")["vector"]))
    centroids = []
    while len(unit_vectors) and len(centroids) < _MOST_CENTRES:
        is_neighbor = unit_vectors @ unit_vectors[0] >= space.threshold
        centroids.append(unit_vectors[is_neighbor].sum(axis=0))
        unit_vectors = unit_vectors[~is_neighbor]
    unit_centroids = normalize_vectors(np.array(centroids)).astype(np.float32)
    return pa.table(
        {"anchor": sample["anchor"][:1], "centres": [unit_centroids.tobytes()]}
    )


def _assign_clusters(space: _VectorSpace, batches: Batches) -> Batches:
    core_cosine = math.sqrt((1 + space.threshold) / 2) + _CORE_MARGIN
    for batch in batches:
        cosines = np.full((len(batch), _MOST_CENTRES), -1.0)
        unit_vectors = normalize_vectors(space.matrix(batch["vector"]))
        for row, vector, packed in zip(
            cosines, unit_vectors, batch["centres"].to_pylist(), strict=True
        ):
            centroids = np.frombuffer(packed, np.float32).reshape(-1, space.width)
            row[: len(centroids)] = normalize_vectors(centroids.astype(float)) @ vector
        # Cluster keys are negative so that they sort before all bucket keys.
        cluster_keys = ~(
            batch["anchor"].to_numpy() * _MOST_CENTRES + cosines.argmax(axis=1)
        )
        columns = [
            batch["vec_id"],
            batch["copies"],
            cluster_keys,
            cosines.max(axis=1) >= core_cosine,
        ]
        members = pa.record_batch(columns, ["vec_id", "copies", "crowd", "in_core"])
        yield members.filter(cosines.max(axis=1) >= space.threshold)


def _cluster_points(
    points: DataFrame, collisions: DataFrame, space: _VectorSpace
) -> DataFrame:
    """Return points linked to a centroid, with their cluster (``crowd``) and ``in_core`` flag."""
    anchored = materialize(
        points.drop("keys").join(
            broadcast_if_small(_find_anchor_buckets(collisions)), "vec_id"
        )
    )
    presampled = anchored.filter(F.pmod(F.xxhash64("vec_id"), "size") < _CENTRE_SAMPLE)
    sample_rank = F.row_number().over(
        Window.partitionBy("anchor").orderBy(F.xxhash64("vec_id"))
    )
    sample = presampled.withColumn("draw", sample_rank).filter(
        F.col("draw") <= _CENTRE_SAMPLE
    )
    fit = partial(_fit_centroids, space)
    centroids = materialize(
        map_groups(sample, ["anchor"], fit, "anchor long, centres binary")
    )
    rows_per_64_mb = 2**24 // (_MOST_CENTRES * space.width)
    with_centroids = lookup(
        anchored, centroids, ["anchor"], ["vec_id"], "inner", rows_per_64_mb
    )
    schema = "vec_id long, copies long, crowd long, in_core boolean"
    return materialize(
        map_batches(with_centroids, partial(_assign_clusters, space), schema)
    )


def _build_candidate_groups(collisions: DataFrame, clusters: DataFrame) -> DataFrame:
    """List the candidates for each ``key``. Pairs within the same ``party`` are skipped there."""
    bucket_members = collisions.join(clusters, "vec_id", "left").selectExpr(
        "key", "vec_id", "crowd AS party"
    )
    return bucket_members.union(
        clusters.selectExpr("crowd", "vec_id", "IF(in_core, 0L, NULL)")
    )


def _cells(meetings: DataFrame, tile_vectors: int) -> DataFrame:
    """Assign each point a ``tile`` per key and replicate it to each ``cell``, a task's tile pair.

    The largest ``party`` gets the last tiles, which are not paired with each other. Buckets with
    identical members are deduplicated to the first, since the others would verify no pairs.
    """
    party_stats = meetings.groupBy("key", "party").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("vec_id")).alias("visitors")
    )
    largest = F.max(
        F.struct(F.expr("IF(party IS NULL, 0, size) AS size"), "party")
    ).alias("top")
    tile_counts = (
        party_stats.groupBy("key")
        .agg(
            F.sum("size").alias("size"),
            F.bit_xor("visitors").alias("visitors"),
            largest,
        )
        .filter("size > greatest(top.size, 1)")
        .groupBy("visitors", "size", F.col("key") < 0)
        .agg(F.min("key").alias("key"), F.min("top").alias("top"))
        .withColumn("apart", F.expr(f"IF(size > {tile_vectors}, top.size, 0)"))
        .selectExpr(
            "key",
            "IF(apart > 0, top.party, NULL) AS top_party",
            f"ceil((size - apart) / {tile_vectors}) AS open_tiles",
            f"ceil(apart / {tile_vectors}) AS top_tiles",
        )
    )
    tile_expr = """IF(party = top_party,
        open_tiles + pmod(xxhash64(vec_id), top_tiles), pmod(xxhash64(vec_id), open_tiles))"""
    paired_tiles_expr = (
        "sequence(0, open_tiles + IF(tile < open_tiles, top_tiles, 0) - 1)"
    )
    return (
        lookup(meetings, materialize(tile_counts), ["key"], ["vec_id"], "inner")
        .withColumn("tile", F.expr(tile_expr))
        .withColumn("other", F.explode(F.expr(paired_tiles_expr)))
        .selectExpr(
            "key", "sort_array(array(tile, other)) AS cell", "tile", "vec_id", "party"
        )
    )


def _drop_already_compared(
    adjacency: np.ndarray, keys: pa.ListArray, left: np.ndarray, right: np.ndarray
):
    """Clear, in place, the links between ``left`` and ``right`` rows that share a key."""
    unique_keys, codes = np.unique(keys.flatten(), return_inverse=True)
    row_keys = Ragged(codes, sizes_to_offsets(keys.value_lengths().to_numpy()))
    is_left_key = np.zeros(len(unique_keys), np.int32)
    for row in np.flatnonzero(adjacency.any(axis=1) & (row_keys.sizes[left] > 0)):
        neighbors = np.flatnonzero(adjacency[row])
        right_keys = row_keys.take(right[neighbors])
        is_left_key[row_keys[left[row]]] = 1
        adjacency[row, neighbors] = (
            Ragged(is_left_key[right_keys.values], right_keys.bounds).sums() == 0
        )
        is_left_key[row_keys[left[row]]] = 0


def _label_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label ``size`` nodes with the lowest node in their component, given edges ``src``-``dst``."""
    roots = np.arange(size)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        for _ in range(size.bit_length()):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _verify_cell(space: _VectorSpace, cell: pa.Table) -> pa.Table:
    ids, copies, tiles = (
        cell[name].to_numpy() for name in ("vec_id", "copies", "tile")
    )
    left_tile, right_tile = cell["cell"][0].as_py()
    left = np.flatnonzero(tiles == left_tile)
    right = np.flatnonzero(tiles == right_tile)
    vectors = space.matrix(cell["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    adjacency = cosines >= space.threshold
    if left_tile == right_tile:
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        party_ids = cell["party"].fill_null(1).to_numpy()
        adjacency &= (party_ids[left, None] != party_ids[right]) | (
            party_ids[right] > 0
        )
        _drop_already_compared(adjacency, cell["earlier"].combine_chunks(), left, right)
    degrees = np.zeros(len(ids), np.int64)
    degrees[left] += adjacency @ copies[right]
    degrees[right] += copies[left] @ adjacency
    src, dst = np.nonzero(adjacency)
    roots = ids[_label_components(len(ids), left[src], right[dst])]
    return pa.table({"node": ids, "other": roots, "partners": degrees}).filter(
        degrees > 0
    )


def _build_spanning_forest(
    points: DataFrame, space: _VectorSpace, tile_vectors: int
) -> DataFrame:
    """Build spanning forest edges (``node``, ``other``) with partial degrees in ``partners``."""
    collisions = _bucket_collisions(points)
    clusters = _cluster_points(points, collisions, space)
    tiled_points = (
        broadcast_if_small(
            materialize(
                _cells(_build_candidate_groups(collisions, clusters), tile_vectors)
            )
        )
        .join(points, "vec_id")
        .withColumn(
            "earlier", F.filter("keys", lambda bucket_key: bucket_key < F.col("key"))
        )
        .drop("keys")
    )
    # Cells can be compute-heavy for their size, so prevent coalescing of small partitions.
    repartitioned = tiled_points.repartition(
        _get_shuffle_partitions(tiled_points), "key", "cell"
    )
    schema = "node long, other long, partners long"
    verified = map_groups(
        repartitioned, ["key", "cell"], partial(_verify_cell, space), schema
    )
    core = clusters.filter("in_core")
    sizes = core.groupBy("crowd").agg(
        F.min("vec_id").alias("first"), F.sum("copies").alias("size")
    )
    core_edges = lookup(core, materialize(sizes), ["crowd"], ["vec_id"])
    return materialize(
        verified.union(core_edges.selectExpr("vec_id", "first", "size - copies"))
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def link_embeddings(
    embeddings: DataFrame,
    hashing: CrossPolytopeLsh = CrossPolytopeLsh(),
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """Link ``embeddings`` (``vec_id``, ``embedding``) whose cosine similarity meets the threshold.

    Returns one row per ID: ``vec_id``, ``n_links`` (to other vectors), ``component_id`` (the
    lowest ID in the connected component) and ``class_id`` (the lowest ID with an identical vector).
    Similarity uses double precision and the threshold is inclusive. There are no false positives.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never
    linked. Shorter vectors are zero-padded. Rows with a null ID are dropped, and rows that share
    an ID are deduplicated to the valid vector with the lowest hash. Other columns are ignored,
    regardless of their names. Empty input returns no rows.
    """
    vectors = _with_digest(embeddings)
    classes = _group_exact_duplicates(vectors)
    width = padded_width(classes.agg(F.max("length")).first()[0] or 0)
    dtype = "f4" if dict(vectors.dtypes)["vector"] == "array<float>" else "f8"
    space = _VectorSpace(dtype, width, hashing.threshold)
    representatives = (
        vectors.repartition(_get_shuffle_partitions(vectors), "vec_id", "digest")
        .join(classes.filter("vec_id = class_id"), ["vec_id", "digest"])
        .distinct()
        .select("vec_id", "copies", "vector")
    )
    schema = "vec_id long, copies long, vector binary, keys array<long>"
    hashed = map_batches(
        representatives,
        partial(_hash_vectors, hashing, hashing.tables(width), space),
        schema,
    )
    forest = _build_spanning_forest(materialize(hashed), space, tile_vectors)
    labels = connected_components(
        forest.filter("node != other").select("node", "other").distinct()
    )
    degrees = forest.groupBy("node").agg(F.sum("partners"))
    linked = materialize(
        degrees.join(labels, "node").toDF("class_id", "partners", "component_id")
    )
    return lookup(classes, linked, ["class_id"], ["vec_id"]).selectExpr(
        "vec_id",
        "copies - 1 + zeroifnull(partners) AS n_links",
        "coalesce(component_id, class_id) AS component_id",
        "class_id",
    )


def deduplicate_embeddings(
    embeddings: DataFrame, hashing: CrossPolytopeLsh = CrossPolytopeLsh()
) -> DataFrame:
    """Keep rows whose ID is null or the lowest in their component, preserving all columns."""
    duplicates = (
        link_embeddings(embeddings, hashing)
        .filter("vec_id != component_id")
        .select("vec_id")
    )
    duplicate_ids = broadcast_if_small(materialize(duplicates))
    return embeddings.join(
        duplicate_ids, embeddings["vec_id"] == duplicate_ids["vec_id"], "anti"
    )
