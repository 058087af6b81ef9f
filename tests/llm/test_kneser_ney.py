import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aneroid.llm import kneser_ney, queries
from aneroid.llm.gram_blocks import Grams
from aneroid.llm.kneser_ney import (
    LanguageModel,
    estimate_discounts,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, split_words
from tests.support import assert_same_rows, collect_rows

START, END = "<start> ", "<end> "


def get_ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceModel:
    def __init__(self, texts, order):
        ngram_counts = Counter(
            ngram for text in texts for ngram in get_ngrams(text, order)
        )
        self.words = Counter(ngram[-1] for ngram in ngram_counts.elements())
        self.followers = defaultdict(Counter)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts = Counter(ngram_counts.values())
            self.discounts[length] = estimate_discounts(
                [counts_of_counts[count] for count in range(5)]
            )
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        next_word_counts = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        discount_mass = sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        return (
            next_word_counts[ngram[-1]]
            - discounts[min(next_word_counts[ngram[-1]], 3)]
            + discount_mass * lower_order_prob
        ) / next_word_counts.total()


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([0, 100, 50, 20, 10]) == pytest.approx((0, 0.5, 1.4, 2))
    assert estimate_discounts([0, 100, 0, 20, 10]) == (0, 0.5, 1, 1.5)


def test_ngram_blocks_round_trip():
    rng = np.random.default_rng(9)
    word_ids = [rng.choice([1, 300, 2**33], 500), rng.integers(0, 40, 500)]
    blocks = Grams(word_ids, [np.full(500, 2**31)]).blocks(shard_bits=3)
    restored = Grams.from_blocks(blocks.values(), order=2)
    actual = dict(
        zip(zip(*restored.words, strict=True), restored.counts[0], strict=True)
    )
    assert actual == {
        ngram: n * 2**31 for ngram, n in Counter(zip(*word_ids, strict=True)).items()
    }


def test_fan_out_per_hop_is_bounded():
    assert [kneser_ney.address_bits_per_hop(bits) for bits in (0, 10, 14, 25)] == [
        [0],
        [10],
        [7, 14],
        [8, 16, 25],
    ]


@pytest.mark.parametrize("order, fan_out_bits", [(1, 10), (3, 10), (3, 3), (4, 10)])
def test_scores_match_reference_model(
    spark, tmp_path, monkeypatch, order, fan_out_bits
):
    monkeypatch.setattr(kneser_ney, "_FAN_OUT_BITS", fan_out_bits)
    rng = random.Random(order)
    texts = [" ".join(generate_words(rng, length, 60)) for length in (4000, *range(50))]
    train_texts = [*texts[:40], *texts[1:4], *EDGE_CASE_TEXTS[:4]]
    texts = [*texts, *EDGE_CASE_TEXTS]
    reference = ReferenceModel(train_texts, order)
    context = get_ngrams(texts[0], order)[9][:-1]
    probabilities = [
        reference.probability((*context, word))
        for word in [*reference.words, "unknown"]
    ]
    assert sum(probabilities) == pytest.approx(1)
    smoothed_total = reference.words.total() + len(reference.words) + 1
    expected = []
    for doc_id, text in enumerate(texts):
        ngrams = get_ngrams(text, order)
        counts = [reference.words[ngram[-1]] for ngram in ngrams]
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(math.log10(reference.probability(ngram)) for ngram in ngrams)
        expected.append(
            (doc_id, len(ngrams), np.count_nonzero(counts).item(), base_score, score)
        )
    train_df = documents(spark, [(None, text) for text in train_texts])
    train_language_model(
        train_df, str(tmp_path), order, shard_entries=50 if order == 3 else 2000
    )
    scores_df = LanguageModel(tmp_path).score(documents(spark, list(enumerate(texts))))
    assert_same_rows(collect_rows(scores_df.drop("perplexity")), expected)


def test_scores_with_model_trained_on_empty_corpus(spark, tmp_path):
    model = train_language_model(documents(spark, []), str(tmp_path))
    assert collect_rows(model.score(documents(spark, [(None, "a b")]))) == [
        (None, 3, 0, 0, 0, 1)
    ]


def test_held_out_texts_are_excluded_from_training_and_score_above_unigram_baseline(
    spark, fleet_dir
):
    scores_df = queries.language_model_scores(spark, fleet_dir)
    rows = scores_df.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)
    assert all(row.n_known == row.n_tokens for row in rows if not row.held_out)
    assert (
        scores_df.filter("held_out")
        .agg(F.expr("sum(score) > sum(base_score)"))
        .first()[0]
    )
