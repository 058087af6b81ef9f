import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aneroid.llm import queries
from aneroid.llm.lexical_search import Bm25, LexicalIndex, extract_query_terms, search
from aneroid.llm.presence_masks import TermBitmaps
from aneroid.llm.words import Ragged, sizes_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_agrees_with_sql,
    documents,
    generate_words,
    table,
    split_words,
)
from tests.support import collect_rows, sorted_rows

ITEM_SCHEMA = "item_id long, text string, term string, doc_id long"
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(rows, items, k, k1=20, b=50):
    term_freqs = [
        (doc_id, Counter(split_words(text, TERM_PATTERN))) for doc_id, text in rows
    ]
    term_freqs = [
        (doc_id, tf) for doc_id, tf in term_freqs if tf and doc_id is not None
    ]
    n_docs = len(term_freqs)
    total_length = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id] |= set(split_words(text, TERM_PATTERN))

    def score_term(term, tf):
        idf = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
        length_norm = 100 - b + b * tf.total() * n_docs // total_length
        return idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))

    for item_id, terms in query_terms.items():
        scores = [
            (-sum(score_term(t, tf) for t in terms & tf.keys()), doc_id)
            for doc_id, tf in term_freqs
        ]
        top_k = sorted(entry for entry in scores if entry[0])[:k]
        yield from (
            (item_id, rank, doc_id, -score)
            for rank, (score, doc_id) in enumerate(top_k, start=1)
        )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(13)
    texts = [
        " ".join(generate_words(rng, rng.randrange(1, 80), 400)) for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, "w1 " * 70_000 + "last", *[texts[0]] * 60]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True),
        (None, "w1 w2"),
    ]
    query_texts = [
        " ".join(generate_words(rng, length, 400)).upper()
        for length in (1, 2, 5, 30, 64, 5000)
    ]
    items = [
        (None, "w3"),
        *enumerate([*query_texts, *EDGE_CASE_TEXTS, texts[0], "unheard", "LAST, last"]),
    ]
    return [*rows, rows[5]], [*items, items[2], (1, "w77")]


@given(
    st.integers(0, 10**6), st.integers(1, 90), st.integers(1, 200), st.integers(1, 9)
)
def test_term_bitmaps_return_top_k_with_tied_scores(seed, n_terms, n_docs, k):
    rng = np.random.default_rng(seed)
    has_term = rng.random((n_terms, n_docs)) < rng.random((n_terms, 1)) ** 3
    has_term[:, 0] = True
    term_scores = has_term * rng.integers(0, 3, has_term.shape)
    doc_ids = rng.permutation(n_docs)
    postings = Ragged(np.nonzero(has_term)[1], sizes_to_offsets(has_term.sum(axis=1)))
    terms = np.flatnonzero(rng.random(n_terms) < 0.8)
    actual = TermBitmaps(doc_ids, postings, term_scores[has_term]).best(
        terms, k, floor=2
    )
    scores = zip(-term_scores[terms].sum(axis=0), doc_ids, strict=True)
    expected = sorted(entry for entry in scores if entry[0] <= -2)[:k]
    assert list(zip(-actual.scores, actual.doc_ids, strict=True)) == expected


def test_search_matches_brute_force_on_edge_cases(spark, corpus):
    rows, items = corpus
    actual = search(documents(spark, rows), table(spark, ITEM_SCHEMA, items), k=50)
    assert sorted_rows(actual) == list(brute_force(rows, items, 50))


def test_persisted_multi_segment_index_matches_brute_force_across_query_blocks(
    spark, tmp_path, corpus
):
    rows, items = corpus
    original_index = LexicalIndex.build(documents(spark, rows), segment_documents=12)
    original_index.table.write.parquet(str(tmp_path / "index"))
    loaded_index = LexicalIndex(spark.read.parquet(str(tmp_path / "index")))
    terms = extract_query_terms(table(spark, ITEM_SCHEMA, items))
    actual = loaded_index.search(terms, 7, Bm25(k1=12, b=75), block_terms=150)
    assert sorted_rows(actual) == list(brute_force(rows, items, 7, k1=12, b=75))


def test_search_prunes_most_matching_documents(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(["the", *generate_words(rng, 40)])) for doc_id in range(6000)
    ]
    terms = extract_query_terms(
        table(spark, ITEM_SCHEMA, [(1, "the w2 w300 w500 w700")])
    )
    segment_top_k = LexicalIndex.build(documents(spark, rows)).segment_winners(
        terms, k=5
    )
    assert segment_top_k.agg(F.max("scored")).first()[0] < 300


def test_empty_input_returns_no_rows(spark):
    for rows, items in (([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])):
        assert (
            collect_rows(
                search(documents(spark, rows), table(spark, ITEM_SCHEMA, items), 5)
            )
            == []
        )


def test_query_agrees_with_sql(spark, fleet_dir):
    result = queries.ranked_documents(spark, fleet_dir)
    assert_agrees_with_sql(result, queries.RANKED_DOCUMENTS_SQL, fleet_dir)
