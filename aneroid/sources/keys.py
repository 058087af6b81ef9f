"""Look up the keys of a small batch in a large table without shuffling the whole table."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aneroid.operators.skew import BROADCAST_ROWS, key_hash_sql

# Lookups use one key range per bucket of 2**7 cycle ids (about a day), falling back to a single
# range above 16 buckets.
_STRETCHES, _STRETCH_BITS = 16, 7

# Bloom filter sizing: keys per 64-bit word, and bits that each key sets in its word.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 4


def cycle_bucket() -> Column:
    """Return the bucket number for a row's ``cycle_id``."""
    return F.shiftright("cycle_id", _STRETCH_BITS)


def _range_predicate_sql(name: str, lowest: int | None, highest: int | None) -> str:
    return (
        "false" if lowest is None else f"`{name}` >= {lowest} AND `{name}` <= {highest}"
    )


class KeySet:
    """The values of the ``key`` columns in ``rows``, which should be cheap to recompute.

    When there are too many keys to broadcast, a size-bounded Bloom filter is broadcast instead.
    Only stored rows that pass it are shuffled for the exact join. Pass ``repeats=False`` if
    duplicate keys are rare, to skip the deduplication shuffle on every use.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str], repeats: bool = True):
        self._key = list(key)
        self._values = rows.select(*key).distinct() if repeats else rows.select(*key)
        self._kinds = dtypes = dict(self._values.dtypes)
        self._numbers = [name for name in key if dtypes[name] in ("int", "bigint")]
        self._is_narrow = set(dtypes.values()) <= {"int", "bigint", "timestamp"}

    @property
    def size(self) -> int:
        """The number of keys."""
        return sum(stats["_size"] for stats in self._boxes)

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the set (semi join).

        Key ranges are pushed down to the scan to skip row groups outside them, including those
        between an old cycle and recent ones. There is no lookback limit, so keys of any age match.
        """
        predicates = [
            " AND ".join(
                [
                    "true",
                    *[
                        _range_predicate_sql(name, *stats[name])
                        for name in self._numbers
                    ],
                ]
            )
            for stats in self._boxes
        ]
        candidates = df.filter(" OR ".join(predicates) or "false")
        if self._is_worth_sifting(df):
            candidates, _ = self._sifted(candidates)
        return candidates.join(self._joinable, self._key, "semi")

    def removed_from(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set (anti join)."""
        if not self._is_worth_sifting(df):
            return df.join(self._joinable, self._key, "anti")
        candidates, unmatched = self._sifted(df)
        return candidates.join(self._joinable, self._key, "anti").unionByName(unmatched)

    def _is_worth_sifting(self, df: DataFrame) -> bool:
        is_hash_compatible = self._kinds.items() <= set(df.dtypes)
        return self._is_narrow and is_hash_compatible and self.size > BROADCAST_ROWS

    def _sifted(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches using a Bloom filter."""
        key_hash = key_hash_sql(self._key)
        num_words = min(self.size // _KEYS_PER_WORD, BROADCAST_ROWS)
        word_index = F.expr(
            f"({key_hash} >>> {6 * _BITS_PER_KEY}) % {num_words}"
        ).alias("_word")
        bitmask = " | ".join(
            f"shiftleft(1L, int({key_hash} >> {6 * i} & 63))"
            for i in range(_BITS_PER_KEY)
        )
        bloom = self._values.groupBy(word_index).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        probed = df.select("*", word_index).join(F.broadcast(bloom), "_word", "left")
        might_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
        return tuple(
            probed.filter(predicate).drop("_word", "_bits")
            for predicate in (might_match, ~might_match)
        )

    @cached_property
    def _boxes(self) -> list[Row]:
        ranges = [
            F.array(F.min(name), F.max(name)).alias(name) for name in self._numbers
        ]
        agg_exprs = [F.count("*").alias("_size"), *ranges]
        if "cycle_id" in self._numbers:
            buckets = self._values.groupBy(cycle_bucket()).agg(*agg_exprs)
            if len(bucket_stats := buckets.take(_STRETCHES + 1)) <= _STRETCHES:
                return bucket_stats
        return self._values.agg(*agg_exprs).collect()

    @property
    def _joinable(self) -> DataFrame:
        can_broadcast = self._is_narrow and self.size <= BROADCAST_ROWS
        return (
            F.broadcast(self._values)
            if can_broadcast
            else self._values.hint("rebalance")
        )
