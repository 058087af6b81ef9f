import math

import numpy as np
import pytest

from aneroid.llm import embedding_dedup, queries
from aneroid.llm.cross_polytope import (
    CrossPolytopeLsh,
    normalize_vectors,
    hadamard_transform,
)
from aneroid.llm.embedding_dedup import deduplicate_embeddings, link_embeddings
from tests.llm.corpus import table
from tests.support import sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, vector string, digest int, copies int, key int"


def generate_vectors_at_cosine(rng, unit_vectors, cosine):
    """Generate a random vector with the given cosine similarity to each unit vector."""
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - unit_vectors * np.vecdot(unit_vectors, orthogonal)[:, None]
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def generate_cluster(rng, size, cosine_to_centre, centre=None):
    centre = normalize_vectors(rng.normal(size=(1, 64))) if centre is None else centre
    return generate_vectors_at_cosine(
        rng, centre.repeat(size, axis=0), cosine_to_centre
    )


def brute_force(vectors):
    """Compute each vector's link count and connected component by comparing all pairs."""
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    labels = np.arange(len(vectors))
    while (
        labels != (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = new_labels
    return adjacency.sum(axis=1) - 1, labels


def collect_links(spark, vectors, *args):
    links_df = link_embeddings(
        table(spark, EMBEDDING_SCHEMA, list(enumerate(vectors.tolist()))), *args
    )
    return np.array(sorted_rows(links_df, "vec_id", "n_links", "component_id")).T[1:]


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(16)] for i in range(16)]
    )
    columns = np.random.default_rng(0).normal(size=(16, 3))
    expected = matrix @ columns
    hadamard_transform(columns)
    assert np.allclose(columns, expected)


@pytest.mark.parametrize("used, width", [(3, 64), (64, 64), (300, 512)])
def test_lsh_meets_target_recall_at_threshold(used, width):
    rng = np.random.default_rng(used)
    lsh = CrossPolytopeLsh()
    base_vectors = normalize_vectors(rng.normal(size=(600, used)))
    sides = np.pad(
        [base_vectors, generate_vectors_at_cosine(rng, base_vectors, 0.9)],
        [(0, 0), (0, 0), (0, width - used)],
    )
    left_keys, right_keys = (lsh.keys(side, lsh.tables(width)) for side in sides)
    assert (
        np.mean([bool({*a} & {*b}) for a, b in zip(left_keys, right_keys, strict=True)])
        > 0.94
    )
    assert all(len({*keys}) == len(keys) for keys in left_keys)


def test_multiprobe_needs_fewer_tables_and_unrelated_vectors_rarely_collide():
    assert (
        CrossPolytopeLsh(probes=8).tables(64)
        < CrossPolytopeLsh(probes=2).tables(64) / 4
    )
    unrelated_vectors = normalize_vectors(
        np.random.default_rng(1).normal(size=(2000, 64))
    )
    keys = CrossPolytopeLsh().keys(unrelated_vectors, CrossPolytopeLsh().tables(64))
    assert keys.size - len(np.unique(keys)) < 100


def test_high_recall_against_brute_force_with_no_false_positives(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.normal(size=(1000, 64)))
    neighbours = [
        generate_vectors_at_cosine(rng, base_vectors[:500], 0.9 + 1e-9),
        generate_vectors_at_cosine(rng, base_vectors[500:], 0.9 - 1e-9),
    ]
    vectors = np.vstack([base_vectors, *neighbours])
    (actual, _), (expected, _) = collect_links(spark, vectors), brute_force(vectors)
    assert expected.sum() == 1000 and (actual <= expected).all()
    assert actual.sum() / expected.sum() > 0.94


def test_varied_cluster_shapes_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(3)
    centre = normalize_vectors(rng.normal(size=(1, 64)))
    chain = [centre]
    for _ in range(40):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.96))
    concentric_clusters = [
        generate_cluster(rng, 60, cosine, centre)
        for cosine in (0.999, 0.975, 0.95, 0.9001)
    ]
    nearby_cluster = generate_cluster(
        rng, 80, 0.995, generate_vectors_at_cosine(rng, centre, 0.89)
    )
    other_clusters = [generate_cluster(rng, size, 0.96) for size in (2, 3, 5, 9, 100)]
    vectors = np.vstack([*chain, *concentric_clusters, nearby_cluster, *other_clusters])
    vectors = rng.permutation(np.vstack([vectors, vectors[::7], 3 * vectors[::50]]))
    actual = collect_links(
        spark, vectors, CrossPolytopeLsh(recall=1 - 1e-9, key_bits=21), 32
    )
    assert actual.tolist() == np.array(brute_force(vectors)).tolist()


def test_links_dense_cluster_without_pairwise_comparisons(spark, monkeypatch):
    original_cells = embedding_dedup._cells
    captured_dfs = []

    def cells_spy(*args):
        captured_dfs.append(original_cells(*args))
        return captured_dfs[0]

    monkeypatch.setattr(embedding_dedup, "_cells", cells_spy)
    n_links, components = collect_links(
        spark, generate_cluster(np.random.default_rng(4), 10_000, 0.985)
    )
    assert set(n_links) == {9_999} and set(components) == {0}
    assert captured_dfs[0].count() == 0


def test_handles_edge_case_vectors_and_ids(spark):
    unlinked_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf],
        [-1.0],
    ]
    linked_vectors = [
        [1.0],
        [1.0],
        [1e300, 1e299],
        [1e-300, 0.0, 0.0],
        [5.0] + [0.01] * 999,
    ]
    rows = [
        *enumerate(linked_vectors),
        *enumerate(unlinked_vectors + unlinked_vectors[:-1], start=10),
    ]
    input_df = table(
        spark, EMBEDDING_SCHEMA, [*rows, rows[2], (3, None), (None, [1.0])]
    )
    expected = [(i, 4, 0) for i in range(5)] + [(i, 0, i) for i in range(10, 25)]
    assert sorted_rows(link_embeddings(input_df).drop("class_id")) == expected
    deduplicated_df = deduplicate_embeddings(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted_rows(deduplicated_df, "vec_id") == [
        (None,),
        (0,),
        *[(i,) for i in range(10, 25)],
    ]


def test_cosine_threshold_is_inclusive(spark):
    vectors = np.array([[1.0, 0.0], [3.0, 4.0], [3.0, -4.000001]])
    n_links, _ = collect_links(
        spark, vectors, CrossPolytopeLsh(threshold=0.6, recall=1 - 1e-9, key_bits=7)
    )
    assert n_links.tolist() == [1, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(table(spark, EMBEDDING_SCHEMA, [])).isEmpty()


def test_query_matches_brute_force(spark, fleet_dir):
    rows = sorted_rows(
        queries.load(spark, fleet_dir, "embeddings"), "vec_id", "embedding"
    )
    ids, vectors = map(np.array, zip(*rows, strict=True))
    n_links, labels = brute_force(vectors)
    expected = zip(ids, n_links, ids[labels], ids == ids[labels], strict=True)
    assert sorted_rows(queries.duplicate_embeddings(spark, fleet_dir)) == list(expected)
