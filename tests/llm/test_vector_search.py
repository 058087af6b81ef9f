import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aneroid.llm import queries
from aneroid.llm.vector_search import PivotIndex, quantise
from tests.llm.corpus import assert_agrees_with_sql, table
from tests.support import sorted_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, vector string"


def brute_force(vectors, k):
    quantised = [[math.floor(256 * x) for x in vector] for vector in vectors]
    for query_id, query in enumerate(quantised):
        scores = [
            (-sum(map(math.prod, zip(query, candidate))), i)
            for i, candidate in enumerate(quantised)
        ]
        top_k = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        yield from (
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(top_k, start=1)
        )


def test_multi_block_search_matches_brute_force_on_edge_cases(spark):
    rng = np.random.default_rng(6)
    valid = (rng.normal(size=(150, 6)) * rng.random((150, 1))).tolist()
    valid += [valid[0]] * 80 + [
        [],
        [0.0] * 6,
        [1.0],
        [-0.001] * 9,
        [-8e6, 1e-3],
        [-8e6, 5e-3],
    ]
    invalid = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    vectors = quantise(
        table(spark, EMBEDDING_SCHEMA, [*enumerate(valid + invalid), (None, [1.0])])
    )
    actual = PivotIndex.build(vectors, n_pivots=8).search(
        vectors, k=5, block_components=1500
    )
    assert sorted_rows(actual) == list(brute_force(valid, 5))


def test_search_prunes_most_candidates_in_low_dimensions(spark):
    points = np.random.default_rng(7).normal(size=(16_000, 3))
    vectors = quantise(table(spark, EMBEDDING_SCHEMA, list(enumerate(points.tolist()))))
    index = PivotIndex.build(vectors)
    query_vectors = vectors.filter("vec_id < 10")
    assert index.block_winners(query_vectors, 5).agg(F.avg("scored")).first()[0] < 400
    scores = np.floor(256 * points[:10]) @ np.floor(256 * points).T
    np.fill_diagonal(scores, -np.inf)
    expected = np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    assert [row[2] for row in sorted_rows(index.search(query_vectors, 5))] == expected


def test_search_prunes_most_blocks_on_clustered_data(spark):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(24, 64)).repeat(250, axis=0) + rng.normal(
        0, 0.2, (6000, 64)
    )
    vectors = quantise(table(spark, EMBEDDING_SCHEMA, list(enumerate(points.tolist()))))
    index = PivotIndex.build(vectors)
    query_vectors = vectors.filter("vec_id % 50 = 0")
    blocks_per_query = index.block_winners(query_vectors, 5).count() / (5 * 120)
    assert np.count_nonzero(index.regions.sizes) >= 24 and blocks_per_query < 3
    scores = np.floor(256 * points[::50]) @ np.floor(256 * points).T
    scores[np.arange(120), np.arange(0, 6000, 50)] = -np.inf
    expected = np.argsort(-scores, kind="stable")[:, :5].ravel().tolist()
    assert [row[2] for row in sorted_rows(index.search(query_vectors, 5))] == expected


def test_large_norm_vectors_raise_only_if_returned_score_or_component_overflows(spark):
    embeddings = [
        [1.0, 0.0],
        [2e7, 0.0],
        [0.5, 0.0],
        [0.25, 1e16],
        [-3e16, 0.0],
        [1e14 + 1, -1e16],
    ]
    vectors = quantise(table(spark, EMBEDDING_SCHEMA, list(enumerate(embeddings))))
    index = PivotIndex.build(vectors)
    query_vector = vectors.filter("vec_id = 0")
    assert (
        sorted_rows(index.search(query_vector, 4))
        == list(brute_force(embeddings, 4))[:4]
    )
    with pytest.raises(Exception, match="score of query 0 overflows"):
        index.search(query_vector, 5).collect()
    with pytest.raises(Exception, match="component of vector 7 overflows"):
        quantise(table(spark, EMBEDDING_SCHEMA, [(7, [1e300])])).collect()


def test_search_handles_fewer_than_k_candidates(spark):
    for embeddings in ([], [[1.0], [2.0]]):
        vectors = quantise(table(spark, EMBEDDING_SCHEMA, list(enumerate(embeddings))))
        actual = PivotIndex.build(vectors).search(vectors, 5)
        assert sorted_rows(actual) == list(brute_force(embeddings, 5))


def test_query_agrees_with_sql(spark, fleet_dir):
    result = queries.nearest_vectors(spark, fleet_dir)
    assert_agrees_with_sql(result, queries.NEAREST_VECTORS_SQL, fleet_dir)
