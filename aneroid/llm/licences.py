"""Licence detection using a word-level generalised suffix automaton of licence templates.

Streaming a text through the automaton gives its matching statistics: for each word, the longest
template substring that ends there. A phrase is detected when it is a suffix of that substring.
For notices, long matches that are consecutive in both the text and the template are chained to
tolerate names, years and small edits, and the chain must reach the template's minimum coverage.
Words inserted in the text count as additional unmatched template words.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from aneroid.llm import words
from aneroid.llm.licence_texts import STANDARD_TEMPLATES, Template
from aneroid.llm.suffix_automaton import SuffixAutomaton
from aneroid.llm.tasks import Batches, map_batches, text_slices, select_texts
from aneroid.llm.words import Ragged

_PREFILTER_BITS = 22


class Finding(NamedTuple):
    """A match between a text and the template at index ``template``. Word positions are 0-based."""

    first_word: int
    last_word: int
    template: int
    template_first: int
    template_last: int
    covered_words: int
    coverage: float = 0.0
    label: str = ""

    @property
    def inserted_words(self) -> int:
        """The number of words by which the text span exceeds the template span."""
        return max(
            self.last_word - self.first_word - self.template_last + self.template_first,
            0,
        )


_ARROW_TYPES = {int: pa.int64(), float: pa.float64(), str: pa.string()}
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            name: _ARROW_TYPES[py_type]
            for name, py_type in Finding.__annotations__.items()
        }
    )
)


def _extend_chain(chain: Finding, match: Finding, max_gap: int) -> Finding | None:
    """Extend ``chain`` with ``match`` if it follows within ``max_gap`` in text and template."""
    gaps = (
        match.first_word - chain.last_word - 1,
        match.template_first - chain.template_last - 1,
    )
    added_words = match.covered_words + min(*gaps, 0)
    if added_words <= 0 or max(gaps) > max_gap:
        return None
    ends = {"last_word": match.last_word, "template_last": match.template_last}
    return chain._replace(covered_words=chain.covered_words + added_words, **ends)


def _find_best_chains(matches: list[Finding], max_gap: int) -> list[Finding]:
    """Return the best chain ending at each match, given one template's matches in text order."""
    chains, window_start = [], 0
    for match in matches:
        min_last_word = match.first_word - max_gap - 1
        while (
            window_start < len(chains)
            and chains[window_start].last_word < min_last_word
        ):
            window_start += 1
        extended = filter(
            None,
            [_extend_chain(chain, match, max_gap) for chain in chains[window_start:]],
        )
        chains.append(max([match, *extended], key=lambda chain: chain.covered_words))
    return chains


class Scanner:
    """Finds ``templates`` in the hashed words of texts."""

    def __init__(self, templates: Sequence[Template], min_match: int, max_gap: int):
        texts = pa.array([template.text for template in templates], pa.string())
        hashed = words.hash_words(texts, words.ALPHANUMERIC)
        if min_match < 1 or not len(hashed) or not hashed.sizes.all():
            raise ValueError(
                "need templates that all have words, and a positive min_match"
            )
        self._templates = templates
        self._min_match = min_match
        self._max_gap = max_gap
        self._lengths = hashed.sizes.tolist()
        self._automaton = SuffixAutomaton(
            [hashed[row].tolist() for row in range(len(hashed))]
        )
        self._shortest = min(min_match, *self._lengths)
        self._screen = np.zeros(2**_PREFILTER_BITS, bool)
        self._screen[self._screen_places(hashed)] = True

    def _screen_places(self, texts: Ragged) -> np.ndarray:
        ngram_hashes = words.window_hashes(texts.values, "1" * self._shortest)
        return (ngram_hashes >> (64 - _PREFILTER_BITS)).view(np.int64)

    def _stretches(self, texts: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, start, stop)`` for each span that may contain a long enough match."""
        positions = np.flatnonzero(self._screen[self._screen_places(texts)])
        positions = positions[
            positions + self._shortest <= texts.bounds[texts.owners_at(positions) + 1]
        ]
        rows = texts.owners_at(positions)
        run_starts = np.flatnonzero(np.diff(positions + rows, prepend=-2) > 1)
        for start, stop in pairwise([*run_starts, len(positions)]):
            yield int(rows[start]), int(positions[start]), int(
                positions[stop - 1]
            ) + self._shortest

    def _matches(self, tokens: list[int], offset: int) -> Iterator[Finding]:
        """Yield full phrase matches, and maximal notice matches of at least ``min_match`` words."""
        statistics = [*self._automaton.matching_statistics(tokens), (0, 0)]
        for last, ((state, length), (_, next_length)) in enumerate(
            pairwise(statistics), offset
        ):
            for template_id in self._automaton.wholes[state]:
                size = self._lengths[template_id]
                if size <= length and self._is_phrase(template_id):
                    yield Finding(last - size + 1, last, template_id, 0, size - 1, size)
            if length >= max(next_length, self._min_match):
                for template_id, end in self._automaton.endings[state]:
                    if not self._is_phrase(template_id):
                        first = last - length + 1
                        yield Finding(
                            first, last, template_id, end - length, end - 1, length
                        )

    def _is_phrase(self, template_id: int) -> bool:
        return self._templates[template_id].min_coverage >= 1

    def _findings(
        self, matches: dict[int, list[Finding]], n_words: int
    ) -> list[Finding]:
        """Return non-overridden phrases and, where notices overlap, the one covering most words."""
        phrases, notices = [], []
        for template_id, template_matches in matches.items():
            template = self._templates[template_id]
            is_phrase = self._is_phrase(template_id)
            for chain in (
                template_matches
                if is_phrase
                else _find_best_chains(template_matches, self._max_gap)
            ):
                coverage = chain.covered_words / (
                    self._lengths[template_id] + chain.inserted_words
                )
                if coverage >= template.min_coverage:
                    finding = chain._replace(coverage=coverage, label=template.label)
                    (phrases if is_phrase else notices).append(finding)
        is_covered = np.zeros(n_words, bool)
        selected_notices = []
        notices.sort(key=lambda chain: (-chain.covered_words, -chain.coverage, chain))
        for notice in notices:
            span = is_covered[notice.first_word : notice.last_word + 1]
            if not span.any():
                span[:] = True
                selected_notices.append(notice)
        overridden = {
            (phrase.first_word, self._templates[phrase.template].instead_of)
            for phrase in phrases
        }
        selected_phrases = [
            phrase
            for phrase in phrases
            if (phrase.first_word, phrase.label) not in overridden
        ]
        return sorted(selected_phrases + selected_notices)

    def scan(self, texts: Ragged) -> list[list[Finding]]:
        """Return the findings for each text, ordered by start position."""
        matches = defaultdict(lambda: defaultdict(list))
        for row, start, stop in self._stretches(texts):
            tokens = texts.values[start:stop].tolist()
            offset = start - int(texts.bounds[row])
            for match in self._matches(tokens, offset):
                matches[row][match.template].append(match)
        return [
            self._findings(matches[row], n_words) if row in matches else []
            for row, n_words in enumerate(texts.sizes)
        ]


_get_scanner = lru_cache(maxsize=2)(Scanner)


def _scan_batches(settings: tuple, batches: Batches) -> Batches:
    for batch in text_slices(batches):
        texts = words.hash_words(batch["text"], words.ALPHANUMERIC)
        findings = pa.array(_get_scanner(*settings).scan(texts), _FINDINGS_TYPE)
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": texts.sizes,
            "findings": findings,
        }
        yield pa.record_batch(columns)


def scan_licences(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    min_match: int = 4,
    max_gap: int = 16,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and licence ``findings`` (see :class:`Finding`) for each row.

    Words are runs of letters and digits, and A-Z is lower-cased. Chains consist of matches of at
    least ``min_match`` words with at most ``max_gap`` words between them. Every occurrence is
    reported, including overlapping phrases, unless one overrides the other via ``instead_of``. A
    null text has no words, and long texts are scanned in full. Ids may be null or duplicated, since
    each row is scanned independently, without a shuffle. Empty input returns no rows. Other columns
    are ignored, regardless of their names.
    """
    settings = tuple(templates), min_match, max_gap
    _get_scanner(*settings)
    schema = f"doc_id long, n_words long, findings {from_arrow_type(_FINDINGS_TYPE).simpleString()}"
    return map_batches(
        select_texts(documents), partial(_scan_batches, settings), schema
    )
