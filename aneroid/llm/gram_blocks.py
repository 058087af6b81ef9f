"""Pre-aggregate n-gram counts and pack them into compressed blocks for the shuffle.

Most n-grams in a corpus are distinct, so as rows they would take several times its size. A block
stores the n-grams that one task sends to one shard in columnar form, at about four bytes each.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from aneroid.llm.hash_arrays import (
    hash_rows,
    leading_bits,
    downcast_integers,
    position_mask,
    run_bounds,
    sort_keys,
)
from aneroid.llm.words import Ragged, sizes_to_offsets


def _compress_block(
    columns: list[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Encode a header of column widths, followed by separately entropy-coded byte planes."""
    stream = compressor.compressobj()
    parts = [bytes([len(columns), *[column.itemsize for column in columns]])]
    for column in columns:
        for plane in column.view(np.uint8).reshape(len(column), -1).T:
            parts.append(stream.compress(plane.tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _decompress_block(
    block: bytes, decompressor: zstandard.ZstdDecompressor
) -> list[np.ndarray]:
    widths = list(block[1 : 1 + block[0]])
    payload = decompressor.decompressobj().decompress(block[1 + block[0] :])
    planes = np.frombuffer(payload, np.uint8).reshape(sum(widths), -1)
    return [
        np.ascontiguousarray(planes[start:stop].T).view(f"u{stop - start}").ravel()
        for start, stop in pairwise(sizes_to_offsets(widths))
    ]


def _sum_runs(counts: np.ndarray, order: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Reorder ``counts`` by ``order`` and sum each run delimited by ``bounds``."""
    sum_dtype = np.min_scalar_type(int(counts.sum()))
    return downcast_integers(
        Ragged(counts.take(order).astype(sum_dtype), bounds).sums()
    )


@dataclass(frozen=True)
class Grams:
    """N-grams as one array of word IDs per position, with any number of additive ``counts``."""

    words: list[np.ndarray]
    counts: list[np.ndarray]

    def added_up(self) -> tuple[np.ndarray, "Grams"]:
        """Sum counts per distinct n-gram and return the sorted hashes and aggregated n-grams."""
        order, hashes = sort_keys(hash_rows(self.words))
        bounds = run_bounds(hashes)
        first_indices = order.take(bounds[:-1])
        word_columns = [
            downcast_integers(ids.take(first_indices)) for ids in self.words
        ]
        totals = [_sum_runs(counts, order, bounds) for counts in self.counts]
        return hashes.take(bounds[:-1]), Grams(word_columns, totals)

    def blocks(self, shard_bits: int) -> dict[int, bytes]:
        """Partially aggregate the counts and encode one block per non-empty shard.

        A single sort orders the n-grams by shard, first word and as many hash bits as still fit.
        This makes nearly all duplicates adjacent; the rest are aggregated in the receiving shard.
        """
        hashes = hash_rows(self.words)
        id_bits = int(self.words[0].max(initial=1)).bit_length()
        spare_bits = 64 - shard_bits - id_bits
        id_mask = np.uint64(2**id_bits - 1 << spare_bits)
        spare_mask = np.uint64(2**spare_bits - 1)
        hashes &= ~(id_mask | spare_mask & position_mask(len(hashes)))
        hashes |= self.words[0].astype(np.uint64) << spare_bits
        order, keys = sort_keys(hashes)
        suffix_words = [ids.take(order) for ids in self.words[1:]]
        bounds = run_bounds(keys, *suffix_words)
        keys, *columns = (column.take(bounds[:-1]) for column in (keys, *suffix_words))
        columns += [_sum_runs(counts, order, bounds) for counts in self.counts]
        shards = leading_bits(keys, shard_bits)
        compressor = zstandard.ZstdCompressor(level=1)

        def encode_block(rows: slice) -> bytes:
            first_word_ids = ((keys[rows] & id_mask) >> spare_bits).view(np.int64)
            deltas = downcast_integers(np.diff(first_word_ids, prepend=0))
            return _compress_block(
                [deltas, *[downcast_integers(column[rows]) for column in columns]],
                compressor,
            )

        shard_ranges = pairwise(run_bounds(shards))
        return {
            int(shards[start]): encode_block(slice(start, stop))
            for start, stop in shard_ranges
        }

    @classmethod
    def from_blocks(cls, blocks: Iterable[bytes], order: int) -> "Grams":
        """Decode and concatenate blocks of n-grams with ``order`` words each."""
        decompressor = zstandard.ZstdDecompressor()
        decompressed = (_decompress_block(block, decompressor) for block in blocks)
        decoded = [
            [downcast_integers(np.cumsum(deltas)), *rest]
            for deltas, *rest in decompressed
        ]
        columns = [np.concatenate(parts) for parts in zip(*decoded, strict=True)]
        return cls(columns[:order], columns[order:])
