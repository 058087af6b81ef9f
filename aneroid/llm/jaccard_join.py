"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an equivalence class, identified by its lowest id.
2. Classes are partitioned into neighbourhoods (blocks) using the signatures from
   :class:`Similarity`, so that no link (matching pair) crosses neighbourhoods. Most classes have no
   candidate match, and their text is filtered out before the join.
3. Each neighbourhood is split into tiles of bounded size. A task indexes one tile in a count-vector
   R-tree, probes it with another tile and verifies the pairs that the bound does not prune.
4. Tasks return link counts and a spanning forest, never all pairs, and the forests are merged.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.llm.count_tree import find_similar_sets
from aneroid.llm.shingles import Similarity
from aneroid.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    text_slices,
    select_texts,
)
from aneroid.operators.graphs import connected_components
from aneroid.operators.skew import broadcast_if_small, prepare_for_skew_join
from aneroid.sources.scratch import materialize, materialize_with_count

# The target tile weight is that of an average shuffle partition, clamped to these limits. A set's
# weight is its shingle count plus a fixed overhead for its point in the R-tree.
TILE_WEIGHTS = (100_000, 1_000_000)
_POINT_WEIGHT = 512


def _profile_texts(similarity: Similarity, batches: Batches) -> Batches:
    for batch in text_slices(batches):
        sets = similarity.sets(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "digest": [
                    xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets))
                ],
                "n_shingles": sets.sizes,
                "n_bands": np.bincount(
                    similarity.bands(sets.sizes)[0], minlength=len(sets)
                ),
            }
        )


def _group_exact_duplicates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per id, with its ``class_id`` and the size of that class as ``copies``."""
    schema = "doc_id long, text_hash long, digest binary, n_shingles long, n_bands long"
    profile = F.struct("text_hash", "digest", "n_shingles", "n_bands")
    profiles = materialize(
        map_batches(texts, partial(_profile_texts, similarity), schema)
        .groupBy("doc_id")
        .agg(F.min(profile).alias("profile"), F.count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "profile.*")
        .withColumn(
            "digest", F.expr("IF(n_shingles > 0, digest, binary(concat('#', doc_id)))")
        )
    )
    classes = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies")
    )
    return materialize(
        profiles.join(prepare_for_skew_join(classes), "digest").drop("digest")
    )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def generate_signatures(batches: Batches) -> Batches:
        for batch in text_slices(batches):
            sets = similarity.sets(batch["text"])
            row, band, slack = similarity.bands(sets.sizes)
            signatures = similarity.signatures(sets.take(row), band)
            # Pack the slack with the band parity, which distinguishes a document's two bands.
            slack_and_parity = (2 * slack + band % 2).astype(np.int32)
            yield pa.record_batch(
                {
                    "signature": signatures.values.view(np.int64),
                    "doc_id": np.repeat(
                        batch["doc_id"].to_numpy()[row], signatures.sizes
                    ),
                    "stance": np.repeat(slack_and_parity, signatures.sizes),
                }
            )

    return map_batches(
        select_texts(texts),
        generate_signatures,
        "signature long, doc_id long, stance int",
    )


def _slack() -> Column:
    return F.shiftright("stance", 1)


def _holders(signatures: DataFrame) -> DataFrame:
    return signatures.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("first"),
        F.min("stance").alias("stance"),
    )


def _exceeds_band_slack(parity: int) -> Column:
    """Return 1 if a document's signature count in its even or odd band exceeds the slack, or 0."""
    in_band = F.col("stance") % 2 == parity
    return F.when(F.count_if(in_band) > F.max(F.when(in_band, _slack())), 1).otherwise(
        0
    )


def _find_candidates(
    texts: DataFrame, classes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one text per class, pruning those with too many unique signatures to have a match."""
    pruned_band_counts = (
        _holders(_compute_signatures(texts, similarity))
        .filter("holders = 1")
        .groupBy(F.col("first").alias("doc_id"))
        .agg((_exceeds_band_slack(0) + _exceeds_band_slack(1)).alias("closed_bands"))
    )
    candidates, n_duplicate_ids = materialize_with_count(
        classes.filter("doc_id = class_id")
        .join(pruned_band_counts, "doc_id", "left")
        .filter("coalesce(closed_bands, 0) < n_bands OR n_rows > 1 AND n_bands > 0")
        .select("doc_id", "text_hash", "n_shingles", "copies", "n_rows"),
        "n_rows > 1",
    )
    joined = texts.join(broadcast_if_small(candidates), ["doc_id", "text_hash"])
    deduplicated = joined.dropDuplicates(["doc_id"]) if n_duplicate_ids else joined
    weight = F.col("n_shingles") + _POINT_WEIGHT
    return materialize(
        deduplicated.select("doc_id", "text", "copies", weight.alias("weight"))
    )


def _group_candidates(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Connect candidates to the lowest id with each of their rarest signatures; label components."""
    signatures = _compute_signatures(candidates, similarity)
    shared = _holders(signatures).filter("holders > 1").drop("stance")
    by_frequency = Window.partitionBy("doc_id", "stance").orderBy(
        "holders", "signature"
    )
    edges = (
        signatures.join(prepare_for_skew_join(shared), "signature", "left")
        .repartition("doc_id")
        .withColumn("rarity", F.row_number().over(by_frequency))
        .filter((F.col("rarity") <= _slack() + 1) & (F.col("first") != F.col("doc_id")))
        .selectExpr("doc_id AS node", "first AS other")
        .distinct()
    )
    return connected_components(edges).toDF("doc_id", "neighbourhood")


def _join_cell(similarity: Similarity, count_links: bool, cell: pa.Table) -> pa.Table:
    ids = cell["doc_id"].to_numpy()
    copies = cell["copies"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(cell[flag].to_numpy()) for flag in ("is_host", "is_guest")
    )
    roots = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    sets = similarity.sets(cell["text"])
    components = None if count_links else roots
    for probe_row, matches in find_similar_sets(
        sets, build_rows, probe_rows, similarity.fraction, components
    ):
        link_counts[probe_row] = copies[matches].sum()
        roots_to_merge = np.append(roots[matches], roots[probe_row])
        if roots_to_merge.min() < roots_to_merge.max():
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    forest = pa.table({"node": ids, "other": roots, "partners": link_counts})
    return forest.filter((roots != ids) | (link_counts > 0))


class _Tiling:
    """Candidates grouped by neighbourhood and split into tiles small enough for one task."""

    def __init__(
        self, candidates: DataFrame, similarity: Similarity, limits: tuple[int, int]
    ):
        self._texts = candidates.drop("weight")
        self._similarity = similarity
        n_partitions = int(
            candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_weight = candidates.agg(F.sum("weight")).first()[0] or 0
        self._tile_weight = int(np.clip(total_weight // n_partitions, *limits))
        members = candidates.select("doc_id", "weight").join(
            _group_candidates(candidates, similarity), "doc_id"
        )
        self.members = materialize(self.cut(members))

    def cut(self, members: DataFrame) -> DataFrame:
        """Hash each member to a ``tile``; ``tiles`` is the tile count for its neighbourhood."""
        n_tiles = F.least(F.ceil(F.sum("weight") / self._tile_weight), F.count("*"))
        tile_counts = members.groupBy("neighbourhood").agg(n_tiles.alias("tiles"))
        return (
            members.select("doc_id", "neighbourhood", "weight")
            .join(prepare_for_skew_join(tile_counts), "neighbourhood")
            .withColumn("tile", F.pmod(F.xxhash64("doc_id"), "tiles"))
        )

    def probe(self, probes: DataFrame, count_links: bool = False) -> DataFrame:
        """Probe every tile with each tile of ``probes`` in the same neighbourhood.

        Returns a spanning forest of the links as (``node``, ``other``) edges. With ``count_links``,
        ``partners`` is the number of documents in other classes that a probe row matches.
        """
        probe_tiles = probes.groupBy("neighbourhood").agg(
            (F.max("tile") + 1).alias("guest_tiles")
        )
        cells_sql = """explode(array_union(
            transform(sequence(0, guest_tiles - 1), guest -> array(tile, guest)),
            IF(guest_tile IS NULL, array(),
               transform(sequence(0, tiles - 1), host -> array(host, guest_tile)))))"""
        replicated = (
            self.members.join(prepare_for_skew_join(probe_tiles), "neighbourhood")
            .join(probes.selectExpr("doc_id", "tile AS guest_tile"), "doc_id", "left")
            .join(self._texts, "doc_id")
            .withColumn("cell", F.expr(cells_sql))
            .selectExpr(
                "*", "tile = cell[0] AS is_host", "guest_tile <=> cell[1] AS is_guest"
            )
            .select(
                "neighbourhood",
                "cell",
                "doc_id",
                "text",
                "copies",
                "is_host",
                "is_guest",
            )
        )
        join_cell = partial(_join_cell, self._similarity, count_links)
        schema = "node long, other long, partners long"
        return materialize(
            map_groups(replicated, ["neighbourhood", "cell"], join_cell, schema)
        )

    def spanning_links(self) -> DataFrame:
        """Build a spanning forest of all links without comparing every pair of tiles.

        The first tile is a random sample, so probing with it connects most of a near-duplicate
        cluster. Any link still needed has an endpoint outside the largest component, so only
        those members are used as probes in the second pass.
        """
        forest = self.probe(self.members.filter("tile = 0"))
        remaining = self.members.filter("tile > 0")
        if remaining.isEmpty():
            return forest
        labelled = _with_components(remaining, forest, "doc_id")
        largest = labelled.groupBy("neighbourhood", "component_id").count()
        largest = largest.groupBy("neighbourhood").agg(
            F.max(F.struct("count", "component_id"))["component_id"].alias(
                "component_id"
            )
        )
        outside_largest = labelled.join(
            largest.select("component_id"), "component_id", "anti"
        )
        probes, n_probes = materialize_with_count(outside_largest)
        return forest.union(self.probe(self.cut(probes))) if n_probes else forest


def _with_components(df: DataFrame, forest: DataFrame, node_col: str) -> DataFrame:
    edges = forest.filter("node != other")
    labels = connected_components(edges, is_stored=True).toDF(node_col, "component_id")
    labelled = df.join(prepare_for_skew_join(labels), node_col, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", node_col))


def jaccard_join(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    count_links: bool = True,
    tile_weights: tuple[int, int] = TILE_WEIGHTS,
) -> DataFrame:
    """Self-join ``documents`` (``doc_id``, ``text``) on Jaccard similarity.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its
    connected component), ``n_links`` (matches with other documents), ``class_id`` (the lowest id
    with an identical set) and ``n_rows``. Counting takes time proportional to the number of links
    between distinct sets. Without ``count_links`` the count is null, and the cost of a
    near-duplicate cluster is roughly linear in its size.

    Rows with a null id are dropped. Rows that share an id are treated as one document, using the
    text with the lowest hash. Shingles are compared by 64-bit hash, and texts are never truncated.
    Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    with_ids = select_texts(documents).filter("doc_id IS NOT NULL")
    texts = with_ids.withColumn("text_hash", F.xxhash64("text"))
    classes = _group_exact_duplicates(texts, similarity)
    tiling = _Tiling(
        _find_candidates(texts, classes, similarity), similarity, tile_weights
    )
    if count_links:
        forest = tiling.probe(tiling.members, count_links=True)
        link_counts = (
            forest.groupBy("node").agg(F.sum("partners")).toDF("class_id", "partners")
        )
        classes = classes.join(prepare_for_skew_join(link_counts), "class_id", "left")
        n_links = F.expr("copies - 1 + coalesce(partners, 0)")
        classes = classes.hint("rebalance")
    else:
        forest = tiling.spanning_links()
        n_links = F.lit(None).cast("long")
    return _with_components(classes, forest, "class_id").select(
        "doc_id",
        "n_shingles",
        "component_id",
        n_links.alias("n_links"),
        "class_id",
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row, with all its columns, for the lowest id in each near-duplicate cluster.

    Rows with a null id or no words belong to no cluster and are kept.
    """
    clusters = jaccard_join(documents, similarity, count_links=False)
    duplicates, n_duplicate_ids = materialize_with_count(
        clusters.filter("doc_id != component_id OR n_rows > 1"), "doc_id = component_id"
    )
    unique_docs = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    if not n_duplicate_ids:
        return unique_docs
    duplicate_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    by_text_hash = Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
    deduplicated = (
        documents.join(broadcast_if_small(duplicate_ids), "doc_id", "semi")
        .select("doc_id", F.struct("*").alias("row"))
        .withColumn("place", F.row_number().over(by_text_hash))
        .filter("place = 1")
        .select("row.*")
    )
    return unique_docs.unionByName(deduplicated)
