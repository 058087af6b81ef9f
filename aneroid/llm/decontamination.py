"""Detect benchmark contamination in training data with spaced seeds, allowing word substitutions.

A seed is the hash of a window of words in which a mask ignores some positions (Ma, Tromp and Li,
"PatternHunter", 2002). Document and benchmark seeds are joined, and each hit is verified by
comparing the surrounding words. Bloom filters drop non-matching hashes before the join.

Benchmark items often share a prompt, and comparing each of them with every document containing it
would be a Cartesian product. Around seeds that are duplicated in the benchmark, both sides instead
hash whole *passages*: every combination of the required number of words within a window. Equal
hashes need no verification, and a passage is matched to the first item containing it, so each hash
joins to at most one benchmark row. A document's passages are aggregated per set of items that
share them before being expanded to the individual items.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aneroid.functions.evaluation import with_once
from aneroid.llm import words
from aneroid.llm.bloom import broadcast_filter, probe_filter
from aneroid.llm.hash_arrays import run_bounds, sort_keys
from aneroid.llm.tasks import Batches, map_batches, text_slices, select_texts
from aneroid.operators.skew import join_many_to_many, broadcast_if_small
from aneroid.sources.scratch import materialize

# Scripts written without spaces, and non-ASCII punctuation and whitespace.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}\p{Tibetan}]"
)
_SEPARATORS = r"[^\x00-\x7F\P{P}]|[^\x00-\x7F\P{Z}]"

_MAX_BROADCAST_KEYS = 250_000
_PASSAGE_STARTS = 4096

_KEY_FIELDS = "id long, text_hash long, n_words long, word long, key long, context array<int>, shape long"
_SPAN_AGGREGATES = (
    "min(first_word) AS first_word",
    "max(last_word) AS last_word",
    "max(n_items) AS n_items",
)


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap when at least ``matches`` of ``window`` aligned words are equal.

    Words are runs of letters and digits, with A-Z lowercased. In scripts without spaces, each
    character is a word. Any item with fewer than ``matches`` words overlaps only where it occurs
    in full. The ``masks`` are validated to be lossless: for every placement of substituted words,
    at least one mask still matches.
    """

    window: int = 13
    matches: int = 10
    masks: tuple[str, ...] = (
        "111111",
        "11011011",
        "11100111",
        "110101011",
        "1110000000111",
    )

    def __post_init__(self):
        if not 0 < self.matches <= self.window <= 24:
            raise ValueError("need 0 < matches <= window <= 24")
        if not all(self._is_hit(set(positions)) for positions in self.shapes):
            raise ValueError(f"the masks {self.masks} would miss some overlaps")

    def _is_hit(self, matched: set[int]) -> bool:
        return any(
            all(
                start + offset in matched
                for offset, bit in enumerate(mask)
                if bit == "1"
            )
            for mask in self.masks
            for start in matched
        )

    @cached_property
    def shapes(self) -> np.ndarray:
        """All combinations of word offsets in a passage, relative to its first word."""
        tail_offsets = combinations(range(1, self.window), self.matches - 1)
        return np.array([(0, *offsets) for offsets in tail_offsets])

    @property
    def lead(self) -> int:
        """The maximum number of words preceding a seed in a window that contains it."""
        return self.window - min(map(len, self.masks))

    @property
    def context(self) -> int:
        """The number of words compared around a seed."""
        return self.lead + self.window


class _TextBatch:
    """Extracts join keys from a batch of texts: seeds with a context, other keys with a shape."""

    def __init__(self, rows: pa.RecordBatch, rule: OverlapRule):
        normalized = pc.replace_substring_regex(
            rows["text"], _UNSPACED_SCRIPTS, r" \0 "
        )
        normalized = pc.replace_substring_regex(normalized, _SEPARATORS, " ")
        self._rows, self._rule = rows, rule
        self._text = words.hash_words(normalized, words.ALPHANUMERIC)

    def seeds(self, wanted: Broadcast | None = None) -> Batches:
        """Yield seeds passing the ``wanted`` filter, with the words that can share their window."""
        for mask, seeds in self._seeds.items():
            starts = self._fitting(probe_filter(wanted, seeds), len(mask))
            positions = starts[:, None] + np.arange(-self._rule.lead, self._rule.window)
            invalid = (
                self._text.owners_at(positions) != self._text.owners_at(starts)[:, None]
            )
            invalid |= positions < starts[:, None] + len(mask) - self._rule.window
            context = self._text.values.take(positions.ravel(), mode="clip").astype(
                np.int32
            )
            offsets = np.arange(len(starts) + 1, dtype=np.int32) * self._rule.context
            contexts = pa.ListArray.from_arrays(
                offsets, pa.array(context, mask=invalid.ravel())
            )
            yield self._keys(starts, seeds[starts], context=contexts)

    def passages(self, near: Broadcast, wanted: Broadcast | None = None) -> Batches:
        """Yield the first and last occurrences of ``wanted`` passages around seeds in ``near``."""
        hits = np.concatenate(
            [probe_filter(near, seeds) for seeds in self._seeds.values()]
        )
        starts = np.unique(
            np.maximum(np.unique(hits)[:, None] - np.arange(self._rule.lead + 1), 0)
        )
        shapes = self._rule.shapes
        offsets = np.arange(self._rule.window)
        for chunk in np.array_split(starts, len(starts) // _PASSAGE_STARTS + 1):
            windows = self._text.values.take(chunk[:, None] + offsets, mode="clip")
            positional_hashes = words.mix64(
                windows + offsets.astype(np.uint64) * words.GOLDEN_GAMMA
            )
            keys = sum(positional_hashes[:, column] for column in shapes.T).ravel()
            matched = probe_filter(wanted, keys)
            positions = chunk[matched // len(shapes)]
            shape = shapes[matched % len(shapes)]
            in_bounds = np.flatnonzero(positions + shape[:, -1] < self._ends(positions))
            order, sorted_keys = sort_keys(keys[matched[in_bounds]])
            runs = run_bounds(
                sorted_keys, self._text.owners_at(positions[in_bounds[order]])
            )
            selected = in_bounds[order[np.union1d(runs[:-1], runs[1:] - 1)]]
            yield self._keys(
                positions[selected],
                keys[matched[selected]],
                shape=(1 << shape[selected]).sum(axis=1),
            )

    def short_texts(self) -> Batches:
        """Yield a single phrase key for each text that is too short for a passage."""
        for length in range(1, self._rule.matches):
            starts = self._text.bounds[:-1][self._text.sizes == length]
            yield self._keys(
                starts,
                self._phrases(length)[starts],
                shape=np.full(len(starts), 2**length - 1),
            )

    def phrases(self, lengths: Sequence[int], wanted: Broadcast) -> Batches:
        """Yield the n-grams of the given ``lengths`` that pass the ``wanted`` filter."""
        for length in lengths:
            keys = self._phrases(length)
            starts = self._fitting(probe_filter(wanted, keys), length)
            yield self._keys(starts, keys[starts])

    def _phrases(self, length: int) -> np.ndarray:
        return ~words.window_hashes(self._text.values, "1" * length)

    @cached_property
    def _seeds(self) -> dict[str, np.ndarray]:
        return {
            mask: words.window_hashes(self._text.values, mask) + np.uint64(mask_index)
            for mask_index, mask in enumerate(self._rule.masks)
        }

    def _ends(self, positions: np.ndarray) -> np.ndarray:
        return self._text.bounds[self._text.owners_at(positions) + 1]

    def _fitting(self, starts: np.ndarray, length: int) -> np.ndarray:
        return starts[starts + length <= self._ends(starts)]

    def _keys(
        self, starts: np.ndarray, keys: np.ndarray, **overrides: pa.Array
    ) -> pa.RecordBatch:
        row_indices = self._text.owners_at(starts)
        columns = {
            "id": self._rows["id"].take(row_indices),
            "text_hash": self._rows["text_hash"].take(row_indices),
            "n_words": self._text.sizes[row_indices],
            "word": starts - self._text.bounds[row_indices],
            "key": keys.view(np.int64),
            "context": pa.nulls(len(starts), pa.list_(pa.int32())),
            "shape": pa.nulls(len(starts), pa.int64()),
        }
        return pa.record_batch(columns | overrides)


def _keys(
    texts: DataFrame, rule: OverlapRule, *finders: Callable[[_TextBatch], Batches]
) -> DataFrame:
    """Extract join keys from (id, text) rows, applying all ``finders`` in a single pass."""

    def extract_keys(batches: Batches) -> Batches:
        for rows in text_slices(batches):
            text_batch = _TextBatch(rows, rule)
            yield from (
                keys for finder in finders for keys in finder(text_batch) if len(keys)
            )

    input_df = texts.toDF("id", "text").withColumn("text_hash", F.xxhash64("text"))
    return map_batches(input_df, extract_keys, _KEY_FIELDS)


def _match_bitmasks(rule: OverlapRule) -> tuple[Column, Column]:
    """Build bitmasks of a hit's ``equal`` words, and of those in windows that satisfy the rule."""
    equal_bits = [
        f"IF(doc.context[{position}] = item.context[{position}], {2**position}L, 0L)"
        for position in range(rule.context)
    ]
    windows = [
        f"(equal & {(2**rule.window - 1) << start}L)" for start in range(rule.lead + 1)
    ]
    qualifying = [
        f"IF(bit_count({window}) >= {rule.matches}, {window}, 0L)" for window in windows
    ]
    verified_bits = f"coalesce(item.shape << {rule.lead}, {' | '.join(qualifying)})"
    return F.expr(" | ".join(equal_bits)), F.expr(verified_bits)


def _merge_match_bitmasks(matches: DataFrame, by: Sequence[str]) -> DataFrame:
    """OR the ``places`` bitmasks, each offset by its ``item_word``, into aligned 64-bit blocks."""
    blocks_expr = """stack(2, item_word >> 6, places << (item_word & 63),
        (item_word >> 6) + 1, places >>> 1 >>> (63 - (item_word & 63))) AS (block, found)"""
    return (
        matches.selectExpr("*", blocks_expr)
        .filter("found != 0")
        .groupBy(*by, F.expr("64 * block AS item_word"))
        .agg(F.bit_or("found").alias("places"), *map(F.expr, _SPAN_AGGREGATES))
    )


def _aggregate_by_pair(matches: DataFrame) -> DataFrame:
    """Aggregate matches to one row per (document, item) pair."""
    pair_columns = ["doc_id", "text_hash", "item_id", "item_hash", "item_words"]
    return (
        _merge_match_bitmasks(matches, pair_columns)
        .groupBy(*pair_columns)
        .agg(
            F.expr("sum(bit_count(places)) AS matched_words"),
            *map(F.expr, _SPAN_AGGREGATES),
        )
        .selectExpr(
            *[
                "doc_id",
                "item_id",
                "first_word",
                "last_word",
                "matched_words",
                "item_words",
            ],
            *["matched_words / item_words AS coverage", "n_items", "text_hash"],
        )
    )


class BenchmarkIndex:
    """Maps each join key of a ``benchmark`` (``item_id``, ``text``) to its first occurrence."""

    def __init__(self, benchmark: DataFrame, rule: OverlapRule = OverlapRule()):
        items = benchmark.selectExpr(
            "bigint(item_id) AS id", "string(text) AS text"
        ).distinct()
        texts = materialize(
            items.groupBy("text").agg(
                F.min("id").alias("id"), F.count("*").alias("n_items")
            )
        )
        extract_keys = partial(_keys, texts.select("id", "text"), rule)
        seeds = materialize(
            extract_keys(_TextBatch.seeds).filter(F.col("n_words") >= rule.matches)
        )
        self._rule = rule
        self._items = items.selectExpr("id AS member_id", "xxhash64(text) AS text_hash")
        self._repeated = materialize(
            seeds.groupBy("key").count().filter("count > 1").select("key")
        )
        self._passages = partial(
            _TextBatch.passages, near=broadcast_filter(self._repeated)
        )
        self._places = materialize(
            seeds.join(self._repeated, "key", "anti")
            .unionByName(extract_keys(self._passages, _TextBatch.short_texts))
            .join(
                texts.selectExpr("xxhash64(text) AS text_hash", "n_items"), "text_hash"
            )
        )
        first_occurrence = F.min(
            F.struct("id", "text_hash", "word", "n_words", "shape", "context")
        )
        self._firsts = materialize(
            self._places.groupBy("key", "text_hash", "n_items")
            .agg(first_occurrence.alias("first"))
            .groupBy("key")
            .agg(F.min("first").alias("first"), F.sum("n_items").alias("n_items"))
            .select("key", "first.*", "n_items")
        )

    def members(self) -> DataFrame:
        """Map each ``item_id`` credited with passages to every ``member_id`` containing one."""
        first_items = self._firsts.selectExpr("key", "id AS item_id")
        item_texts = (
            self._places.join(first_items, "key")
            .select("item_id", "text_hash")
            .distinct()
        )
        return (
            item_texts.join(self._items, "text_hash")
            .select("item_id", "member_id")
            .distinct()
        )

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return the overlapping (document, item) pairs. See :func:`find_overlaps`."""
        postings = materialize(self._holders())
        key_groups = postings.filter("is_first").select("key", "sharers")
        matches = self._matches(documents).join(
            broadcast_if_small(key_groups, _MAX_BROADCAST_KEYS), "key"
        )
        group_matches = materialize(
            _merge_match_bitmasks(matches, ["doc_id", "text_hash", "sharers"])
        )
        items = (
            postings.select("sharers", "text_hash", "item_words", "shift")
            .distinct()
            .join(self._items, "text_hash")
            .withColumnsRenamed({"member_id": "item_id", "text_hash": "item_hash"})
        )
        item_matches = join_many_to_many(
            group_matches, items, ["sharers"], spread_by="doc_id"
        )
        return _aggregate_by_pair(
            item_matches.withColumn("item_word", F.expr("int(item_word + shift)"))
        )

    def overlaps(self, documents: DataFrame) -> DataFrame:
        """Summarize :meth:`pairs`, attributing each shared passage only to its first item.

        This avoids row explosion from common prompts. :meth:`members` lists the other items.
        """
        return _aggregate_by_pair(self._matches(documents))

    def _holders(self) -> DataFrame:
        """Return each (key, text) pair with its word offset ``shift`` from the key's first text.

        Keys have the same ``sharers`` hash if they occur in the same texts at the same shifts.
        """
        key_window = Window.partitionBy("key")
        return (
            self._places.groupBy("key", "text_hash")
            .agg(F.min(F.struct("id", "text_hash", "word", "n_words")).alias("own"))
            .withColumn("first", F.min("own").over(key_window))
            .withColumn("shift", F.expr("own.word - first.word"))
            .withColumn(
                "sharers", F.bit_xor(F.xxhash64("text_hash", "shift")).over(key_window)
            )
            .selectExpr("*", "own.n_words AS item_words", "own = first AS is_first")
            .drop("own", "first")
        )

    def _matches(self, documents: DataFrame) -> DataFrame:
        return self.hits(documents).selectExpr(
            "*",
            f"word + bit_count((places & -places) - 1) - {self._rule.lead} AS first_word",
            f"word + length(bin(places)) - 1 - {self._rule.lead} AS last_word",
        )

    def hits(self, documents: DataFrame) -> DataFrame:
        """Return verified hits with a match bitmask, ``places``, that starts before ``word``."""
        short_items = self._firsts.filter(F.col("n_words") < self._rule.matches)
        lengths = [
            length for (length,) in short_items.select("n_words").distinct().collect()
        ]
        key_filter = broadcast_filter(self._firsts.select("key"))
        finders = [_TextBatch.seeds, partial(_TextBatch.phrases, lengths=lengths)]
        if not self._repeated.isEmpty():
            finders.append(self._passages)
        item_keys = broadcast_if_small(self._firsts, _MAX_BROADCAST_KEYS).alias("item")
        equal_bits, verified_bits = _match_bitmasks(self._rule)
        return (
            _keys(
                select_texts(documents),
                self._rule,
                *[partial(f, wanted=key_filter) for f in finders],
            )
            .alias("doc")
            .join(item_keys, "key")
            .withColumn("equal", equal_bits)
            .transform(with_once, "places", verified_bits)
            .filter("places != 0")
            .selectExpr(
                *["doc.id AS doc_id", "doc.text_hash", "doc.word", "places", "key"],
                *["item.id AS item_id", "item.text_hash AS item_hash", "n_items"],
                *["int(item.word) AS item_word", "item.n_words AS item_words"],
            )
        )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per overlapping document (``doc_id``, ``text``) and item (``item_id``, ``text``).

    ``first_word`` and ``last_word`` are the zero-based, inclusive bounds of the overlap in the
    document. ``coverage`` is ``matched_words / item_words``, the fraction of the item matched. A
    passage counts for every item containing it, at its first occurrence in that item. ``n_items``
    is the maximum number of items sharing any of the row's passages.

    Null and empty texts never overlap, long texts are not truncated, and duplicate rows count
    once. IDs may be null or non-unique; ``text_hash``, the ``xxhash64`` of the document text,
    then distinguishes the rows. Empty input returns no rows. Other columns are ignored, regardless
    of their names.
    """
    return BenchmarkIndex(benchmark, rule).pairs(documents)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    shortest_item: int = 1,
) -> DataFrame:
    """Drop the ``documents`` that overlap with any benchmark item, preserving all columns.

    All items count by default. Raise ``shortest_item`` to ignore short answers such as "yes".
    """
    hits = BenchmarkIndex(benchmark, rule).hits(documents)
    contaminated = hits.filter(F.col("item_words") >= shortest_item).select(
        "doc_id", "text_hash"
    )
    contaminated = broadcast_if_small(materialize(contaminated.distinct()))
    join_condition = [
        documents["doc_id"].eqNullSafe(contaminated["doc_id"]),
        F.xxhash64(documents["text"]) == contaminated["text_hash"],
    ]
    return documents.join(contaminated, join_condition, "anti")
