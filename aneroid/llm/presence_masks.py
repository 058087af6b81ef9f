"""Exact top-k retrieval within one segment, grouping documents by the query terms they contain.

Transposing a query's term bitmaps gives each document a term presence mask. The sum of those
terms' maximum contributions is an upper bound on the document's score. Distinct masks are
evaluated in descending order of upper bound, stopping once the k-th best score exceeds it.
"""

from itertools import batched
from typing import NamedTuple

import numpy as np

from aneroid.llm.words import Ragged, sizes_to_offsets

# Terms per batch, chosen so that a group id and the batch's presence bits fit in one integer.
_MASK_BITS = 40


class TopKResult(NamedTuple):
    """Top documents in descending score order. ``scored`` is the number of documents evaluated."""

    doc_ids: np.ndarray
    scores: np.ndarray
    scored: int


class TermBitmaps:
    """A bitmap index of the documents that contain each term, with their score contributions.

    ``postings`` has a sorted, non-empty list of positions in ``doc_ids`` for each term, and
    ``contributions`` has one integer per posting.
    """

    def __init__(
        self, doc_ids: np.ndarray, postings: Ragged, contributions: np.ndarray
    ):
        self._doc_ids = doc_ids
        self._contributions = contributions
        self._highest = np.maximum.reduceat(contributions, postings.bounds[:-1])
        self._bitmaps = np.zeros((len(postings), len(doc_ids) // 64 + 1), "<u8")
        word_indices, bit_offsets = np.divmod(
            postings.values.astype(np.uint64), np.uint64(64)
        )
        flat_indices = postings.owners * self._bitmaps.shape[1] + word_indices.view(
            np.int64
        )
        np.bitwise_or.at(
            self._bitmaps.reshape(-1), flat_indices, np.uint64(1) << bit_offsets
        )
        popcounts = np.bitwise_count(self._bitmaps)
        self._ones_before = (
            np.cumsum(popcounts, dtype=np.uint32).reshape(popcounts.shape) - popcounts
        )

    def best(self, terms: np.ndarray, k: int, floor: int) -> TopKResult:
        """Return the top ``k`` documents scoring at least ``floor``, breaking ties by lower id."""
        groups, upper_bounds = self._group_by_mask(terms)
        doc_ids = scores = np.zeros(0, np.int64)
        start = 0
        while start < (n_candidate_groups := np.count_nonzero(upper_bounds >= floor)):
            stop = min(2 * start + k, n_candidate_groups)
            doc_indices = groups.values[groups.bounds[start] : groups.bounds[stop]]
            doc_ids = np.append(doc_ids, self._doc_ids[doc_indices])
            scores = np.append(scores, self._score(terms, doc_indices))
            candidates = np.flatnonzero(scores >= floor)
            top_k = candidates[
                np.lexsort((doc_ids[candidates], -scores[candidates]))[:k]
            ]
            doc_ids = doc_ids[top_k]
            scores = scores[top_k]
            start = stop
            if len(scores) == k:
                floor = scores[-1]
        return TopKResult(doc_ids, scores, int(groups.bounds[start]))

    def _group_by_mask(self, terms: np.ndarray) -> tuple[Ragged, np.ndarray]:
        """Return each distinct mask's documents and score upper bound, highest bound first."""
        n_docs = len(self._doc_ids)
        group_ids = np.zeros(n_docs, np.int64)
        upper_bounds = np.zeros(1, np.int64)
        for term_batch in map(list, batched(terms, _MASK_BITS)):
            bitmaps = self._bitmaps[term_batch].view(np.uint8)
            shifts = np.arange(len(term_batch))
            present = np.unpackbits(bitmaps, axis=1, count=n_docs, bitorder="little")
            doc_masks = np.bitwise_or.reduce(present << shifts[:, None])
            masks, group_ids = np.unique(
                group_ids << _MASK_BITS | doc_masks, return_inverse=True
            )
            batch_bounds = (masks[:, None] >> shifts & 1) @ self._highest[term_batch]
            upper_bounds = upper_bounds[masks >> _MASK_BITS] + batch_bounds
        groups = Ragged(np.argsort(group_ids), sizes_to_offsets(np.bincount(group_ids)))
        order = np.argsort(-upper_bounds)
        return groups.take(order), upper_bounds[order]

    def _score(self, terms: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Sum term contributions per document, locating each by the popcount of preceding bits."""
        word_indices = doc_indices // 64
        bits = np.uint64(1) << (doc_indices % 64).astype(np.uint64)
        scores = np.zeros(len(doc_indices), np.int64)
        for term_batch in batched(terms, _MASK_BITS):
            indices = np.ix_(term_batch, word_indices)
            words = self._bitmaps[indices]
            offsets = self._ones_before[indices] + np.bitwise_count(
                words & (bits - np.uint64(1))
            )
            scores += self._contributions.take(offsets, mode="clip").sum(
                axis=0, where=words & bits > 0
            )
        return scores
