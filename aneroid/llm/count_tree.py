"""An R-tree over count vectors, and a task-local set similarity join that uses it.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes" (2017). A set's elements are hashed into groups and the group counts form a point. The
overlap of two sets is at most the sum of the element-wise minima of their points. The same upper
bound applies to every set in a bounding box, using the box's upper corner.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from aneroid.llm.words import Ragged

_FAN_OUT = 16
_FEWEST_GROUPS, _MOST_GROUPS = 32, 2048


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether two sets with this overlap and combined size meet the Jaccard threshold."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _bulk_load_order(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order ``rows`` for compact nodes by recursively splitting on the highest-variance axis."""
    if len(rows) <= _FAN_OUT:
        return rows
    split_axis = points[rows].var(axis=0).argmax()
    rows = rows[np.argsort(points[rows, split_axis], kind="stable")]
    split = 2 ** ((len(rows) - 1).bit_length() - 1)
    return np.concatenate(
        [_bulk_load_order(points, side) for side in (rows[:split], rows[split:])]
    )


class CountTree:
    """A bulk-loaded R-tree over the given ``rows`` of ``counts``; ``sizes`` holds the set sizes."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, rows: np.ndarray):
        self._rows = _bulk_load_order(np.column_stack([counts, sizes]), rows)
        self._levels = [(counts[self._rows], sizes[self._rows])]
        while len(self._levels[0][0]) > _FAN_OUT:
            corners, min_sizes = self._levels[0]
            offsets = np.arange(0, len(corners), _FAN_OUT)
            parents = np.maximum.reduceat(corners, offsets), np.minimum.reduceat(
                min_sizes, offsets
            )
            self._levels.insert(0, parents)

    def candidates(
        self, point: np.ndarray, size: int, threshold: Fraction
    ) -> np.ndarray:
        """Return the candidate rows for a query set, pruning by the overlap upper bound."""
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                _meets_threshold(max_overlap, size + min_sizes[nodes], threshold)
            ]
        return self._rows[nodes]


def find_similar_sets(
    sets: Ragged,
    indexed_rows: np.ndarray,
    query_rows: np.ndarray,
    threshold: Fraction,
    components: np.ndarray | None = None,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of the ``query_rows`` with its similar ``indexed_rows``, excluding self-matches.

    If connected ``components`` labels are given, one match from each other component is enough.
    The caller may merge components between iterations.
    """
    _, codes, frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    # Elements unique to one set cannot add to an overlap, so dropping them tightens the bound.
    shared = Ragged(codes, sets.bounds).keep(frequencies[codes] > 1)
    sizes = sets.sizes
    num_groups = int(np.clip(np.median(sizes), _FEWEST_GROUPS, _MOST_GROUPS))
    bins = shared.owners * num_groups + shared.values % num_groups
    counts = (
        np.bincount(bins, minlength=len(sets) * num_groups)
        .astype(np.int32)
        .reshape(-1, num_groups)
    )
    tree = CountTree(counts, sizes, indexed_rows)
    in_query = np.zeros(len(frequencies), np.int64)

    def verify(row: int, candidates: np.ndarray) -> np.ndarray:
        candidate_sets = shared.take(candidates)
        in_query[shared[row]] = 1
        overlap = Ragged(in_query[candidate_sets.values], candidate_sets.bounds).sums()
        in_query[shared[row]] = 0
        return candidates[
            _meets_threshold(overlap, sizes[row] + sizes[candidates], threshold)
        ]

    for row in query_rows:
        candidates = tree.candidates(counts[row], sizes[row], threshold)
        if components is None:
            yield row, verify(row, candidates[candidates != row])
            continue
        candidates = candidates[components[candidates] != components[row]]
        first_idx = np.unique(components[candidates], return_index=True)[1]
        matches = verify(row, candidates[first_idx])
        remaining = np.delete(candidates, first_idx)
        remaining = remaining[~np.isin(components[remaining], components[matches])]
        yield row, (
            np.append(matches, verify(row, remaining)) if len(remaining) else matches
        )
