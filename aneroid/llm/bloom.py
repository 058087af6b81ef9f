"""A Bloom filter of 64-bit hashes, built with Spark and probed inside tasks.

It prunes non-matching hashes before a join. It uses 64 bits per hash, capped at 128 MiB. Beyond
the cap the false positive rate rises, which affects performance but not results.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD_COUNT_RANGE = (2**10, 2**24)
_BITS_PER_HASH = 6


def broadcast_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a hash column's filter. High bits select a word, low bits its bitmask."""
    num_words = int(np.clip(2 ** hashes.count().bit_length(), *_WORD_COUNT_RANGE))
    masks = [f"shiftleft(1L, int(hash >> {6 * i} & 63))" for i in range(_BITS_PER_HASH)]
    nonzero_words = (
        hashes.toDF("hash")
        .groupBy(F.expr(f"int(hash >> 40 & {num_words - 1}) AS word"))
        .agg(F.expr(f"bit_or({' | '.join(masks)}) AS bits"))
        .toArrow()
    )
    bloom = np.zeros(num_words, np.uint64)
    bloom[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return hashes.sparkSession.sparkContext.broadcast(bloom)


def probe_filter(bloom: Broadcast | None, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes the filter may contain, or all indices if ``bloom`` is None."""
    if bloom is None:
        return np.arange(len(hashes))
    words = bloom.value[(hashes >> 40).view(np.int64) & (len(bloom.value) - 1)]
    indices = np.flatnonzero(words >> (hashes & 63) & 1)
    words, hashes = words[indices], hashes[indices]
    is_set = np.ones(len(indices), np.uint64)
    for i in range(1, _BITS_PER_HASH):
        is_set &= words >> (hashes >> (6 * i) & 63)
    return indices[is_set > 0]
