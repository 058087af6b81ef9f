import random
from collections import Counter
from pathlib import Path

import pytest

from aneroid.llm import mixing, queries
from aneroid.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_worker,
    table,
    split_words,
)
from tests.support import collect_rows, sorted_rows

RECIPE = mixing.MixConfig(block_words=16, shard_blocks=50)
WEIGHTS = {"B": 5, "a": 2, "empty": 1, "tiny": 5, "é": 2, None: 1}


def generate_rows():
    rng = random.Random(4)
    sources = rng.choices(["B", "a", "é", None], [1, 12, 2, 3], k=300)
    rows = [
        (i, "w " * rng.randrange(200), None, source) for i, source in enumerate(sources)
    ]
    edge_case_rows = [(None, text, None, "a") for text in EDGE_CASE_TEXTS]
    small_source_rows = [
        (900, None, None, "empty"),
        (901, "five words and no more", None, "tiny"),
    ]
    return [*rows, *edge_case_rows, rows[0], *small_source_rows]


def reference_targets(sizes):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in WEIGHTS.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def run_mix(docs, config=RECIPE):
    doc_sizes = mixing.compute_document_sizes(docs)
    return mixing.mix_sources(
        doc_sizes, mixing.cyclic_weights(doc_sizes, (5, 2, 1)), config
    )


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix(documents(spark, generate_rows()))


def test_sampled_word_counts_approximate_capped_targets(mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in generate_rows():
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    rows = mix.taken().collect()
    assert len(rows) == len(generate_rows())
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert sum(row.taken % row.size > 0 for row in rows if row.size) <= len(targets)


def test_block_order_follows_sainte_lague_apportionment(mix):
    sources = {row.source: row for row in mix.sources.collect()}
    slots = sorted_rows(mix.seats, "seat", "source", "block")
    allocated = Counter()
    for position, (slot, source, _) in enumerate(slots):
        eligible = [s for s in WEIGHTS if allocated[s] * 16 + 0.5 <= sources[s].target]
        expected_source = max(
            eligible, key=lambda s: sources[s].target / (2 * allocated[s] + 1)
        )
        assert (slot, source) == (position, expected_source)
        allocated[source] += 1
    assert {slot[1:] for slot in slots} == {
        (s, block) for s in allocated for block in range(allocated[s])
    }
    quotas = Counter((slot // 50, source) for slot, source, _ in slots)
    assert {row[:2]: row[2] for row in collect_rows(mix.quotas())} == quotas


def test_only_last_block_of_each_source_may_be_partial(mix):
    block_sizes = mix.spans().groupBy("seat").sum("n_words").join(mix.seats, "seat")
    blocks = sorted_rows(block_sizes, "source", "block", "sum(n_words)")
    last_block = {source: block for source, block, _ in blocks}
    assert all(
        size == 16 or block == last_block[source] and size < 16
        for source, block, size in blocks
    )


def test_long_document_spans_multiple_blocks(spark):
    docs = documents(
        spark, [(1, "word " * 700_000, None, "a"), (2, "word " * 350_000, None, "b")]
    )
    mixed = run_mix(docs, mixing.MixConfig())
    assert sorted_rows(mixed.taken(), "size", "taken") == [
        (350_000, 300_000),
        (700_000, 750_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_mix(documents(spark, [])).taken().isEmpty()


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark, mix):
    shuffled = documents(spark, generate_rows()[::-1]).repartition(5)
    assert sorted_rows(run_mix(shuffled).spans()) == sorted_rows(mix.spans())
    reseeded = run_mix(
        shuffled, mixing.MixConfig(block_words=16, shard_blocks=50, seed=1)
    )
    first, second = (
        sorted_rows(result.taken(), "doc_id", "taken") for result in (mix, reseeded)
    )
    assert first != second


def test_excludes_sources_with_zero_or_missing_weight(spark):
    docs = documents(
        spark, [(i, "a b", None, source) for i, source in enumerate("xxyz")]
    )
    weights = table(spark, "source string, weight double", [("x", 1.0), ("y", 0.0)])
    repeated = mixing.repeat_documents(
        docs, mixing.mix_sources(mixing.compute_document_sizes(docs), weights)
    )
    assert repeated.columns == docs.columns
    assert sorted_rows(repeated, "doc_id") == [(0,), (0,), (1,), (1,)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_default_block_size_meets_targets_across_scale_factors(spark, fleet_dir, scale):
    mixed = queries.standard_mix(
        queries.load(spark, Path(fleet_dir).with_name(scale), "documents")
    )
    assert mixed.block_words == mixing.MixConfig().block_words
    for _, target, sampled_words in collect_rows(
        mixed.taken().groupBy("source", "target").sum("taken")
    ):
        assert sampled_words == pytest.approx(target, abs=0.5)


def test_source_mix_does_not_use_python_workers(spark, fleet_dir):
    assert not uses_python_worker(lambda: queries.source_mix(spark, fleet_dir))
    assert uses_python_worker(
        lambda: materialize(queries.licence_labels(spark, fleet_dir))
    )
