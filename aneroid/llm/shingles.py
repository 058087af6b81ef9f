"""Word shingle sets, and the blocking signatures that route similar sets to the same task."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from aneroid.llm import words
from aneroid.llm.words import Ragged

_MAX_SET_SIZE = 2**31
_SPARE_GROUPS = 8


@dataclass(frozen=True)
class Similarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms one shingle. A null or blank text has none and never matches.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"need at least one word and a threshold in (0, 1], unlike {self}"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a ratio of integers, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        word_hashes = words.hash_words(texts, words.WHITESPACE_SEPARATED)
        padded = word_hashes.pad(0, after=self.shingle_words - 1)
        windows = words.window_hashes(padded.values, "1" * self.shingle_words)
        counts = np.maximum(
            word_hashes.sizes - self.shingle_words + 1, word_hashes.sizes > 0
        )
        shingles = Ragged(
            windows[words.concat_ranges(padded.bounds[:-1], counts)],
            words.sizes_to_offsets(counts),
        )
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first = shingles.values != np.roll(shingles.values, 1)
        is_first[shingles.bounds[:-1][counts > 0]] = True
        return shingles.keep(is_first)

    def _slack(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of matching sets, given the smaller ``size``."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return size * (denominator - numerator) // numerator

    @cached_property
    def _band_tops(self) -> np.ndarray:
        """Size band upper bounds, spaced so matching sets fall in the same or adjacent bands."""
        upper_bounds = [0]
        while upper_bounds[-1] < _MAX_SET_SIZE:
            upper_bounds.append(
                int(upper_bounds[-1] * max(Fraction(3, 2), 1 / self.fraction)) + 1
            )
        return np.array(upper_bounds)

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the size bands to probe for each set, as arrays of row, band and slack.

        A pair is compared in the band of its smaller set. Sets so small that they can only match
        an identical set are skipped.
        """
        min_match_size = -(
            -sizes * self.fraction.numerator // self.fraction.denominator
        )
        own_band, lower_band = np.searchsorted(self._band_tops, [sizes, min_match_size])
        rows = np.concatenate(
            [np.arange(len(sizes)), np.flatnonzero(lower_band < own_band)]
        )
        band = np.concatenate([own_band, lower_band[lower_band < own_band]])
        slack = self._slack(np.minimum(sizes[rows], self._band_tops[band]))
        return rows[slack > 0], band[slack > 0], slack[slack > 0]

    def signatures(self, sets: Ragged, band: np.ndarray) -> Ragged:
        """Partition each set's shingles into groups and return one content hash per group.

        A band has more groups than its maximum slack. Matching sets therefore differ in at most
        ``slack`` signatures, and share one of their first ``slack + 1`` under any common ordering.
        """
        n_groups = self._slack(self._band_tops[band]) * 5 // 4 + _SPARE_GROUPS
        offsets = words.sizes_to_offsets(n_groups)
        rows = sets.owners
        group_ids = offsets[rows] + (
            (sets.values >> 34).astype(np.int64) * n_groups[rows] >> 30
        )
        groups = Ragged(
            sets.values,
            words.sizes_to_offsets(np.bincount(group_ids, minlength=offsets[-1])),
        )
        salts = words.mix64(words.concat_ranges(band << 40, n_groups).astype(np.uint64))
        return Ragged(groups.sums() + salts, offsets)
