import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from aneroid.llm.hash_arrays import (
    HashArrays,
    distinct,
    leading_bits,
    sort_keys,
    write_shard,
)

# Sample near both ends of the uint64 range so keys often repeat or differ only in their low bits.
KEYS = st.lists(
    st.integers(0, 20) | st.integers(2**64 - 20, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@given(KEYS)
def test_sort_keys_is_stable(keys):
    sort_indices, sorted_keys = sort_keys(np.array(keys, np.uint64))
    assert sort_indices.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert sorted_keys.tolist() == sorted(keys)


@given(KEYS)
def test_distinct_returns_unique_and_inverse_indices(keys):
    hashes = np.array(keys, np.uint64)
    unique_indices, inverse_indices = distinct(hashes)
    assert hashes[unique_indices].tolist() == sorted(set(keys))
    assert hashes[unique_indices][inverse_indices].tolist() == keys


def test_lookup_handles_small_counts_large_counts_and_empty_shards(tmp_path):
    hashes = np.unique(np.random.default_rng(4).integers(0, 2**64, 4000, np.uint64))
    shards = leading_bits(hashes, 2)
    is_stored = (shards != 2) & (np.arange(len(hashes)) % 3 > 0)
    counts = (np.arange(len(hashes)) % 200 + 1 + (shards == 1) * 2**40) * is_stored
    paths = [
        None if shard == 2 else str(tmp_path / f"{shard}.arrow") for shard in range(4)
    ]
    for shard in (0, 1, 3):
        shard_mask = is_stored & (shards == shard)
        write_shard(
            paths[shard], hashes[shard_mask], [counts[shard_mask]], 2, np.uint32
        )
    table = HashArrays(paths, 1)
    assert (
        table.lookup(np.tile(hashes[::-1], 2))[:, 0].tolist()
        == 2 * counts[::-1].tolist()
    )
    assert table.lookup(hashes[:0]).shape == (0, 1)
    first_shard_hashes = hashes[shards == 0]
    partial_table = HashArrays([paths[0], *[str(tmp_path / "absent")] * 3], 1)
    assert (
        partial_table.lookup(first_shard_hashes).tolist()
        == table.lookup(first_shard_hashes).tolist()
    )
