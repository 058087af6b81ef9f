from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aneroid.llm import licence_texts, queries, words
from aneroid.llm.licence_texts import NOTICES, STANDARD_TEMPLATES, Template
from aneroid.llm.licences import Scanner, scan_licences
from aneroid.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, assert_agrees_with_sql, documents
from tests.support import collect_rows


def scan(templates, *texts):
    word_hashes = words.hash_words(pa.array(texts), words.ALPHANUMERIC)
    return Scanner(templates, min_match=4, max_gap=16).scan(word_hashes)


@given(
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=1, max_size=4),
    st.text("abcd"),
)
def test_matching_statistics_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for stop, (state, length) in enumerate(
        automaton.matching_statistics(text), start=1
    ):
        suffixes = [text[start:stop] for start in range(stop + 1)]
        longest = next(
            suffix for suffix in suffixes if any(suffix in seq for seq in sequences)
        )
        assert length == len(longest)
        assert sorted(automaton.endings[state]) == [
            (seq_index, end)
            for seq_index, seq in enumerate(sequences)
            for end in range(len(seq) + 1)
            if longest and seq[:end].endswith(longest)
        ]


@given(
    st.lists(st.text("ab", min_size=1, max_size=5), min_size=1, max_size=4),
    st.lists(st.text("abc"), min_size=1),
)
def test_finds_all_phrase_occurrences(phrases, texts):
    results = scan(
        [Template("x", " ".join(phrase)) for phrase in phrases], *map(" ".join, texts)
    )
    for text, findings in zip(texts, results, strict=True):
        assert sorted(
            (finding.first_word, finding.template) for finding in findings
        ) == [
            (offset, phrase_index)
            for offset in range(len(text))
            for phrase_index, phrase in enumerate(phrases)
            if text.startswith(phrase, offset)
        ]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.label)
def test_exact_notice_takes_precedence_over_similar_templates(notice):
    (findings,) = scan(
        NOTICES, f"two words {notice.text} between {notice.text.upper()}"
    )
    assert [(finding.label, finding.coverage) for finding in findings] == [
        (notice.label, 1)
    ] * 2
    assert findings[0].first_word == 2


def test_chaining_tolerates_edits_but_not_reordering_or_large_gaps():
    # The licence is deliberately corrupted for the test.
    edited = licence_texts.MIT.replace("this software", "the Widget kit").replace(
        "merge, ", ""
    )
    lines = licence_texts.MIT.splitlines()
    reordered = " ".join(reversed(lines))
    with_gaps = (" x" * 40 + " ").join(lines)
    results = scan(STANDARD_TEMPLATES, edited, reordered, with_gaps)
    assert [[finding.label for finding in findings] for findings in results] == [
        ["mit"],
        [],
        [],
    ]
    assert results[0][0].covered_words == results[0][0].template_last + 1 - 3


@given(
    st.lists(
        st.tuples(st.integers(0, 50), st.integers(4, 9), st.integers(1, 20)), max_size=7
    )
)
def test_best_chain_matches_brute_force(fragments):
    template = [f"t{i}" for i in range(60)]
    text = []
    matches = []
    for start, length, gap in fragments:
        matches.append((len(text), start, length))
        text += template[start : start + length] + ["other"] * gap

    def count_covered_words(chain):
        total = chain[0][2]
        for (offset, start, length), (next_offset, next_start, next_length) in pairwise(
            chain
        ):
            added_words = min(next_length, next_start + next_length - start - length)
            if (
                added_words <= 0
                or max(next_offset - offset, next_start - start) - length > 16
            ):
                return 0
            total += added_words
        return total

    chains = [
        chain
        for size in range(len(matches))
        for chain in combinations(matches, size + 1)
    ]
    (findings,) = scan([Template("x", " ".join(template), 0.01)], " ".join(text))
    max_covered_words = max((finding.covered_words for finding in findings), default=0)
    assert max_covered_words == max(map(count_covered_words, chains), default=0)


def test_distinguishes_similar_licences():
    # The last header is deliberately corrupted for the test.
    kinds = ("Library General", "Rather Different General")
    texts = [f"SPDX-License-Identifier: {name}" for name in ("MIT-0", "MIT")]
    texts += [licence_texts.MIT_GRANT]
    texts += [licence_texts.GNU_HEADER.format(kind=kind, version=2) for kind in kinds]
    results = scan(STANDARD_TEMPLATES, *texts)
    labels = [",".join({finding.label for finding in findings}) for findings in results]
    assert labels == ["mit-0", "mit", "mit", "lgpl", "gpl-2"]
    assert results[-1][0].inserted_words == 2 and results[-1][0].coverage < 1


def test_scan_handles_edge_cases(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "under the",
        "mit license",
        "filler " * 200_000 + "CC_BY-NC; cc by nc",
    ]
    result = scan_licences(documents(spark, 2 * [(None, text) for text in texts]))
    offsets = [starts for (starts,) in collect_rows(result, "findings.first_word")]
    assert sorted(offsets) == [[]] * (2 * len(texts) - 2) + [[200_000, 200_003]] * 2
    assert scan_licences(documents(spark, [])).isEmpty()


def test_query_agrees_with_sql_and_adds_labels(spark, fleet_dir):
    result = queries.licence_labels(spark, fleet_dir)
    assert_agrees_with_sql(result, queries.BASE_PHRASE_PLACES_SQL, fleet_dir)
    assert not result.filter("labels = 'gpl-3' AND n_base = 0 AND score = 1").isEmpty()
