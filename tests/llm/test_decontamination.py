"""Tests for benchmark decontamination. All benchmark items and documents are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from aneroid.llm.decontamination import (
    BenchmarkIndex,
    OverlapRule,
    drop_contaminated,
    find_overlaps,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    table,
    split_words,
)
from tests.support import sorted_rows

ITEM_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PROMPT = "Read the following question with care and then choose the best answer below"


def passages(words):
    """Yield the match key and word positions of each 10-word subsequence in a 13-word window."""
    for start in range(len(words)):
        for rest in combinations(range(start + 1, min(start + 13, len(words))), 9):
            yield tuple((i - start, words[i]) for i in (start, *rest)), (start, *rest)


def phrases(words):
    """Yield each n-gram shorter than 10 words along with its word positions."""
    for start in range(len(words)):
        for stop in range(start + 1, min(start + 9, len(words)) + 1):
            yield tuple(words[start:stop]), range(start, stop)


def brute_force(texts, items):
    inverted_index = defaultdict(dict)
    for item_id, item in enumerate(split_words(item, WORD_PATTERN) for item in items):
        inverted_index[tuple(item)][item_id] = range(len(item))
        for key, positions in passages(item):
            inverted_index[key].setdefault(item_id, positions)
    for doc_id, text in enumerate(split_words(text, WORD_PATTERN) for text in texts):
        alignments = defaultdict(set)
        for key, positions in (*passages(text), *phrases(text)):
            for item_id, item_positions in inverted_index.get(key, {}).items():
                alignments[item_id] |= {*zip(positions, item_positions, strict=True)}
        for item_id, pairs in sorted(alignments.items()):
            yield doc_id, item_id, min(pairs)[0], max(pairs)[0], len(
                {item_pos for _, item_pos in pairs}
            )


def test_overlaps_match_brute_force(spark):
    rng = random.Random(2)
    items = [generate_words(rng, length) for length in (*range(1, 11), 13, 14, 25, 140)]
    items += [PROMPT.split() + generate_words(rng, length) for length in (0, 2, 8, 20)]
    items += [
        items[12],
        items[13][30:70],
        ["la"] * 30,
        [word.upper() for word in items[4]],
    ]
    texts = EDGE_CASE_TEXTS[:4]
    for _ in range(200):
        edit_rate = rng.choice([0, 0, 0.1, 0.25, 0.4])
        leaked_words = [
            word if rng.random() >= edit_rate else "other" for word in rng.choice(items)
        ]
        padding = [generate_words(rng, rng.choice([0, 12])) for _ in range(2)]
        texts.append(
            ", ".join(
                padding[0] + leaked_words[rng.choice([0, 0, 4]) :] + padding[1]
            ).upper()
        )
    items = [" ".join(item) for item in items] + [None, ""]
    expected = list(brute_force(texts + items, items))
    benchmark_df = table(spark, ITEM_SCHEMA, 2 * list(enumerate(items)))
    overlaps_df = find_overlaps(
        documents(spark, 2 * list(enumerate(texts + items))), benchmark_df
    )
    assert {item_id for _, item_id, *_ in expected} >= set(range(22))
    assert sorted_rows(overlaps_df, *overlaps_df.columns[:5]) == expected


def test_document_matches_every_item_containing_shared_passage(spark):
    prefix = " ".join(f"word{i}" for i in range(60))
    items = [
        f"{prefix} {PROMPT}",
        f"{PROMPT} at once",
        f"Now {PROMPT}",
        f"Now {PROMPT}",
    ]
    benchmark_df = table(
        spark, ITEM_SCHEMA, list(enumerate([*items, "Is it so?", "is it so"]))
    )
    overlaps_df = find_overlaps(
        documents(spark, [(1, f"a b {PROMPT} c"), (2, "is it so")]), benchmark_df
    )
    assert sorted_rows(overlaps_df, *overlaps_df.columns[:6]) == [
        *[
            (1, item_id, 2, 14, 13, n_words)
            for item_id, n_words in enumerate([73, 15, 14, 14])
        ],
        *[(2, item_id, 0, 2, 3, 3) for item_id in (4, 5)],
    ]


def test_detects_short_questions_and_cjk_text(spark):
    items = [
        "Who wrote the novel Pride and Prejudice?",
        "《红楼梦》的作者是哪一位清代小说家？",
        "何時ですか",
    ]
    texts = [
        items[0],
        f"问题:{items[1]}答案",
        "红楼梦的作者是哪一个清代小说家",
        f"今は{items[2]}。",
        "作者是谁",
    ]
    benchmark_df = table(spark, ITEM_SCHEMA, list(enumerate(items)))
    overlaps_df = find_overlaps(
        documents(spark, list(enumerate(texts + EDGE_CASE_TEXTS))), benchmark_df
    )
    assert sorted_rows(
        overlaps_df, "doc_id", "item_id", "matched_words", "item_words"
    ) == [
        (0, 0, 7, 7),
        (1, 1, 15, 15),
        (2, 1, 14, 15),
        (3, 2, 5, 5),
    ]


def test_shared_prompt_does_not_cause_join_explosion(spark):
    def make_rows_with_prompt(prefix):
        return [
            (i, f"{PROMPT} {prefix}{i}a {prefix}{i}b {prefix}{i}c") for i in range(2000)
        ]

    index = BenchmarkIndex(table(spark, ITEM_SCHEMA, make_rows_with_prompt("item")))
    input_df = documents(
        spark,
        [*make_rows_with_prompt("doc"), (5000, make_rows_with_prompt("item")[7][1])],
    )
    assert index.hits(input_df).count() < 300 * 2001
    actual = sorted_rows(
        index.overlaps(input_df), "doc_id", "item_id", "matched_words", "n_items"
    )
    assert actual == [
        *[(i, 0, 13, 2000) for i in (*range(2000), 5000)],
        (5000, 7, 15, 1),
    ]
    expected_members = {(group_id, i) for i in range(2000) for group_id in (0, i)}
    assert sorted_rows(index.members()) == sorted(expected_members)


def test_drops_only_contaminated_rows_regardless_of_id(spark):
    rng = random.Random(3)
    item, long_text = (" ".join(generate_words(rng, length)) for length in (20, 50_000))
    fragments = [" ".join(item.split()[start:][:7]) for start in (0, 7)]
    clean_rows = [
        (None, "clean"),
        (1, long_text),
        (2, None),
        (3, fragments[0]),
        (4, fragments[1]),
    ]
    input_df = documents(spark, [*clean_rows, (1, f"{long_text} {item}"), (None, item)])
    clean_df = drop_contaminated(input_df, table(spark, ITEM_SCHEMA, [(None, item)]))
    assert clean_df.columns == input_df.columns
    assert sorted_rows(clean_df, "doc_id", "text") == clean_rows
    assert drop_contaminated(input_df, table(spark, ITEM_SCHEMA, [])).count() == 7


def test_ignores_items_below_configured_min_length(spark):
    input_df = documents(spark, [(1, "Yes, indeed"), (2, "So is it true?")])
    benchmark_df = table(spark, ITEM_SCHEMA, [(1, "yes"), (2, "Is it true?")])
    assert drop_contaminated(input_df, benchmark_df).isEmpty()
    assert sorted_rows(
        drop_contaminated(input_df, benchmark_df, shortest_item=2), "doc_id"
    ) == [(1,)]


def test_rejects_lossy_masks():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111", "11011011"))
