"""Read-only maps from 64-bit hashes to counts, stored as sorted arrays that workers memory-map.

The leading bits of a hash select a shard and the next bits a bucket of about eight entries, so only
the remainder is stored. Rows of counts repeat often, so they are dictionary-encoded.
"""

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from aneroid.llm import files
from aneroid.llm.words import GOLDEN_GAMMA, sizes_to_offsets, mix64

_BUCKET_ENTRIES = 16

# Shards are memory-mapped on first access. A process is limited to about 65,000 mappings.
_MAX_OPEN_SHARDS = 2**13

# Chunk size that keeps hashes in the CPU cache across all mixing steps.
_CACHED_ROWS = 2**14


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def hash_rows(
    columns: Sequence[np.ndarray], earlier: np.ndarray | None = None
) -> np.ndarray:
    """Compute one hash per row across columns of non-negative integers.

    Pass the hashes of any preceding columns as ``earlier`` to extend them incrementally.
    """
    hashes = np.zeros(len(columns[0]), np.uint64) if earlier is None else earlier.copy()
    for start in range(0, len(hashes), _CACHED_ROWS):
        chunk = slice(start, start + _CACHED_ROWS)
        for column in columns:
            hashes[chunk] = mix64(
                hashes[chunk] + column[chunk].astype(np.uint64) + GOLDEN_GAMMA
            )
    return hashes


def leading_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the ``n_bits`` most significant bits of each hash as an integer."""
    return (hashes >> 1 >> (63 - n_bits)).view(np.int64)


def position_mask(n_keys: int) -> np.uint64:
    """Return a mask of low bits wide enough to index ``n_keys`` keys."""
    return np.uint64(2 ** n_keys.bit_length() - 1)


def sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort uint64 keys in ascending order, returning the sort indices and sorted keys.

    A direct sort is several times faster than argsort, so the low bits of each key are replaced
    with its index. Keys that differ only in those bits are ordered in a second pass.
    """
    low_bits = position_mask(len(keys))
    tagged = keys & ~low_bits
    tagged |= np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    order = (tagged & low_bits).view(np.int64)
    if not np.bitwise_or.reduce(keys) & low_bits:
        return order, np.bitwise_and(tagged, ~low_bits, out=tagged)
    sorted_keys = keys.take(order, out=tagged, mode="clip")
    if np.any(sorted_keys[1:] < sorted_keys[:-1]):
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return order.take(fixup_order), sorted_keys.take(fixup_order)
    return order, sorted_keys


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the last run's end offset."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash, sorted by hash, and the inverse indices."""
    order, sorted_hashes = sort_keys(hashes)
    bounds = run_bounds(sorted_hashes)
    increments = np.zeros(len(hashes), np.min_scalar_type(len(bounds)))
    increments[bounds[1:-1]] = 1
    inverse = np.empty_like(increments)
    inverse[order] = np.cumsum(increments, dtype=increments.dtype)
    return order.take(bounds[:-1]), inverse


def _split_hashes(
    hashes: np.ndarray, shard_bits: int, bucket_bits: int, remainder_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    suffixes = hashes << shard_bits
    remainders = (
        suffixes << bucket_bits >> (64 - 8 * np.dtype(remainder_dtype).itemsize)
    )
    return leading_bits(suffixes, bucket_bits), remainders.astype(remainder_dtype)


def write_shard(
    path: str,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    shard_bits: int,
    remainder_dtype: np.dtype,
) -> None:
    """Write one shard's ``hashes``, which must be in ascending order, and their ``columns``.

    ``remainder_dtype`` sets how much of each hash is stored. 64 bits is lossless. With 32 bits,
    the false positive rate is at most 4 in 1,000,000,000 lookups, regardless of size.
    """
    bucket_bits = (len(hashes) // _BUCKET_ENTRIES).bit_length()
    buckets, remainders = _split_hashes(
        hashes, shard_bits, bucket_bits, remainder_dtype
    )
    encoded = pa.array(hash_rows(columns)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = np.empty(len(encoded.dictionary), np.int64)
    rows[codes] = np.arange(len(codes))
    arrays = {
        "buckets": downcast_integers(
            sizes_to_offsets(np.bincount(buckets, minlength=2**bucket_bits))
        ),
        "remainders": remainders,
        "codes": downcast_integers(codes),
        "rows": np.column_stack(
            [downcast_integers(column[rows]) for column in columns]
        ).ravel(),
    }
    files.write_arrays(path, arrays)


class HashArrays:
    """A map sharded across ``paths``, whose length is a power of two. None marks an empty shard."""

    def __init__(self, paths: Sequence[str | None], width: int):
        self._paths, self._width = paths, width
        self._shard_bits = len(paths).bit_length() - 1
        self._open = lru_cache(_MAX_OPEN_SHARDS)(files.read_arrays)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's counts (zeros if absent) in the common dtype of the queried shards."""
        first_indices, inverse = distinct(hashes)
        unique_hashes = hashes.take(first_indices)
        result = np.zeros((len(unique_hashes), self._width), np.uint8)
        shard_ids = leading_bits(unique_hashes, self._shard_bits)
        for start, stop in pairwise(run_bounds(shard_ids)):
            if path := self._paths[shard_ids[start]]:
                counts = self._search(self._open(path), unique_hashes[start:stop])
                result = result.astype(np.result_type(result, counts), copy=False)
                result[start:stop] = counts
        return result.take(inverse, axis=0)

    def _search(self, shard: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
        stored = shard["remainders"]
        offsets = shard["buckets"]
        bucket_bits = (len(offsets) - 1).bit_length() - 1
        buckets, remainders = _split_hashes(
            hashes, self._shard_bits, bucket_bits, stored.dtype
        )
        low = offsets.take(buckets).astype(np.int64)
        high = offsets[1:].take(buckets).astype(np.int64)
        high -= 1
        is_nonempty = low <= high
        for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
            step = np.minimum(high - low, 2**bit)
            step *= stored.take(low + step, mode="clip") <= remainders
            low += step
        is_hit = is_nonempty & (stored.take(low, mode="clip") == remainders)
        codes = shard["codes"].take(low, mode="clip")
        return (
            shard["rows"].reshape(-1, self._width).take(codes, axis=0) * is_hit[:, None]
        )
