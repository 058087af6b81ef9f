"""Vectorized word splitting and hashing for batches of text within a Spark task."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE_BYTE = ord(" ")

# Spark-compatible regex matching one word under the ``WHITESPACE_SEPARATED`` rule.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def _rule(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps non-word bytes to spaces."""
    lowered = [bytes([code]).lower() for code in range(256)]
    return b"".join(
        byte if re.fullmatch(word_byte_pattern, byte) else b" " for byte in lowered
    )


# Word-splitting rules. Non-ASCII characters are always treated as word characters.
WHITESPACE_SEPARATED = _rule(WORD_PATTERN.encode())
ALPHANUMERIC = _rule(rb"[a-z0-9\x80-\xff]")
LETTERS = _rule(rb"[a-z\x80-\xff]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective uint64 bit mixer with full avalanche."""
    shifted = values >> 30
    values = values ^ shifted
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (27, 31), strict=True):
        values *= multiplier
        values ^= np.right_shift(values, shift, out=shifted)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def window_hashes(values: np.ndarray, mask: str) -> np.ndarray:
    """Hash each sliding window of ``len(mask)`` values, using the positions where the mask is 1."""
    hashes = np.zeros(max(len(values) - len(mask) + 1, 0), np.uint64)
    for offset, bit in enumerate(mask):
        hashes *= GOLDEN_GAMMA
        if bit == "1":
            hashes += values[offset : offset + len(hashes)]
    return mix64(hashes)


@dataclass(frozen=True)
class Ragged:
    """Ragged array with one row per text. Row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def owners_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        starts = self.bounds[rows]
        sizes = self.bounds[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)
        )

    def keep(self, wanted: np.ndarray) -> "Ragged":
        """Filter the values in each row by the boolean mask ``wanted``."""
        return Ragged(self.values[wanted], sizes_to_offsets(wanted)[self.bounds])

    def pad(self, fill_value: int, before: int = 0, after: int = 0) -> "Ragged":
        """Pad the start and end of each row with ``fill_value``."""
        bounds = sizes_to_offsets(self.sizes + before + after)
        values = np.full(bounds[-1], fill_value, self.values.dtype)
        values[concat_ranges(bounds[:-1] + before, self.sizes)] = self.values
        return Ragged(values, bounds)

    def sums(self) -> np.ndarray:
        """Return the sum of each row in the values' dtype, wrapping on overflow."""
        prefix_sums = np.zeros(len(self.values) + 1, self.values.dtype)
        np.cumsum(self.values, out=prefix_sums[1:])
        return np.diff(prefix_sums[self.bounds])


def normalised_bytes(texts: pa.Array, rule: bytes) -> Ragged:
    """Return each text's UTF-8 bytes, translated by ``rule`` and prefixed with a space.

    The buffer is padded with eight spaces after the last text.
    """
    raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    joined = b" ".join([b"", *raw, b" " * 7]).translate(rule)
    return Ragged(
        np.frombuffer(joined, np.uint8),
        sizes_to_offsets([len(text) + 1 for text in raw]),
    )


def hash_words(texts: pa.Array, rule: bytes) -> Ragged:
    """Return a 64-bit hash of each word in each text. Null text yields an empty row."""
    text = normalised_bytes(texts, rule)
    boundaries = np.flatnonzero(np.diff(text.values != SPACE_BYTE)) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(text.values) - 7, "<u8", text.values, strides=(1,))

    def read_uint64(word_indices: np.ndarray | slice, byte_offset: int) -> np.ndarray:
        mask = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offset, 8)]
        return uint64_view[starts[word_indices] + byte_offset] & mask

    hashes = mix64(
        read_uint64(slice(None), 0) + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        hashes[pending] = mix64(hashes[pending] + read_uint64(pending, offset))
        pending = pending[lengths[pending] > offset + 8]
    for word in pending:
        hashes[word] = xxhash.xxh3_64_intdigest(
            text.values[starts[word] :][: lengths[word]]
        )
    return Ragged(hashes, np.searchsorted(starts, text.bounds))
