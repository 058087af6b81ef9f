import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from aneroid.llm import queries
from aneroid.llm.count_tree import CountTree, find_similar_sets
from aneroid.llm.jaccard_join import drop_near_duplicates, jaccard_join
from aneroid.llm.shingles import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    generate_words,
    split_words,
)
from tests.support import sorted_rows


def get_shingles(text, width):
    words = split_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(texts, similarity):
    shingle_sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    return {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and Fraction(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        >= similarity.fraction
    }


def generate_near_duplicates(seed):
    """Generate texts with single edits, cumulative edits, suffixes, duplicates and edge cases."""
    rng, texts = random.Random(seed), []
    for length in (2, 6, 12, 30, 90, 400):
        base = cumulative_edit = generate_words(rng, length)
        for step in range(10):
            pos = rng.randrange(length)
            cumulative_edit = (
                cumulative_edit[:pos]
                + generate_words(rng, rng.randrange(3))
                + cumulative_edit[pos + 1 :]
            )
            single_edit = (
                base[:pos] + generate_words(rng, rng.randrange(3)) + base[pos + 1 :]
            )
            texts += [
                cumulative_edit,
                single_edit,
                base + [f"tail{n}" for n in range(step)],
            ]
    joined_texts = [" ".join(text) for text in texts]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *rng.sample(joined_texts, len(joined_texts)),
        joined_texts[-1].upper(),
    ]


@pytest.mark.parametrize("width, threshold", [(1, 0.5), (2, 0.75), (3, 0.9), (5, 0.8)])
def test_count_tree_and_signatures_have_no_false_negatives(width, threshold):
    texts = generate_near_duplicates(width)
    similarity = Similarity(width, threshold)
    shingle_sets = similarity.sets(pa.array(texts))
    expected = brute_force_links(texts, similarity)
    non_empty_rows = np.flatnonzero(shingle_sets.sizes)
    matches = find_similar_sets(
        shingle_sets, non_empty_rows, non_empty_rows, similarity.fraction
    )
    assert {
        (a, b) for a, neighbours in matches for b in neighbours if a < b
    } == expected
    rows, bands, slack = similarity.bands(shingle_sets.sizes)
    signatures = similarity.signatures(shingle_sets.take(rows), bands)
    prefixes = [set() for _ in texts]
    for i, row in enumerate(rows):
        prefixes[row] |= set(np.sort(signatures[i])[: slack[i] + 1])
    assert all(
        prefixes[a] & prefixes[b] or np.array_equal(shingle_sets[a], shingle_sets[b])
        for a, b in expected
    )


def test_count_tree_prunes_unrelated_candidates():
    counts = np.random.default_rng(0).poisson(1, (500, 128))
    tree = CountTree(counts, counts.sum(axis=1), np.arange(500))
    assert tree.candidates(counts[7], counts[7].sum(), Fraction(4, 5)).tolist() == [7]


@pytest.mark.parametrize("count_links", [True, False])
def test_join_matches_brute_force_when_clusters_span_many_tiles(spark, count_links):
    texts = generate_near_duplicates(9)
    similarity = Similarity(3, 0.9)
    links, components = brute_force_links(texts, similarity), list(range(len(texts)))
    for a, b in links:
        low, high = sorted((components[a], components[b]))
        components = [low if label == high else label for label in components]
    expected = [
        (
            doc_id,
            len(get_shingles(text, 3)),
            components[doc_id],
            sum(doc_id in link for link in links),
        )
        for doc_id, text in enumerate(texts)
    ]
    input_df = documents(spark, list(enumerate(texts)))
    joined_df = jaccard_join(
        input_df, similarity, count_links, tile_weights=(2500, 2500)
    )
    actual = sorted_rows(joined_df, "doc_id", "n_shingles", "component_id", "n_links")
    assert actual == [(*row[:3], row[3] if count_links else None) for row in expected]


def test_large_cluster_needs_one_verified_pair_per_member():
    rng = random.Random(5)
    similarity = Similarity(3, 0.9)
    base = generate_words(rng, 200)
    texts = [
        " ".join([*base[: i % 200], f"own{i}", *base[i % 200 + 1 :]])
        for i in range(1000)
    ]
    shingle_sets = similarity.sets(pa.array(texts))
    rows = np.arange(1000)
    components = np.arange(1000)
    n_pairs = 0
    for row, neighbours in find_similar_sets(
        shingle_sets, rows[:300], rows, similarity.fraction, components
    ):
        components[np.isin(components, components[neighbours])] = components[row]
        n_pairs += len(neighbours)
    assert n_pairs == 999 and len(set(components)) == 1


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = " ".join(generate_words(random.Random(1), 30_000))
    rows = [
        (1, text),
        (1, text),
        (2, text + " more"),
        (None, text),
        (3, None),
        (4, None),
    ]
    input_df = documents(spark, [*rows, (5, "one text"), (5, "another text")])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (3,), (4,), (5,)]


def test_drops_duplicates_when_ids_are_unique(spark):
    text, other_text = (
        " ".join(generate_words(random.Random(seed), 200)) for seed in (1, 2)
    )
    rows = [
        (3, text),
        (1, text + " more"),
        (2, text.upper()),
        (4, other_text),
        (5, None),
        (None, text),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert sorted_rows(deduplicated_df, "doc_id") == [(None,), (1,), (4,), (5,)]


def test_query_matches_sql(spark, fleet_dir):
    result_df = queries.similar_documents(spark, fleet_dir)
    assert_agrees_with_sql(result_df, queries.SIMILAR_DOCUMENTS_SQL, fleet_dir)
