"""Build a prefix trie of conversations to measure the savings from sharing common prefixes.

1. Deduplicate identical conversations into one weighted sequence with a list of their ids.
2. Expand only the distinct sequences into prefixes. Find the leaves with an anti-join that drops
   every sequence that is a proper prefix of another.
3. Aggregate the weighted prefixes into nodes. A node's savings are attributed only to its minimum
   ``conv_id``, so a subtree's total is a sum of suffix sums and needs no iteration over depths.

Each sequence has a 128-bit key: the XOR of its turn hashes, each mixed with its depth (Zobrist,
1970). XOR allows partial aggregation before a shuffle, so no conversation is collected in full.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.llm.ordering import with_running_aggregates, with_exclusive_cumsum
from aneroid.llm.tasks import Batches, map_batches
from aneroid.llm.words import WORD_PATTERN
from aneroid.operators.skew import lookup
from aneroid.sources.scratch import materialize

# Tasks process conversations in chunks of 2**12 turn numbers, and end lists in pieces of at
# most 2**14 ids.
_STRETCH_BITS, _PIECE_BITS = 12, 14

_HALVES = ("high", "low")
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie stored as two DataFrames, both keyed by ``node``.

    ``nodes`` has the ``parent`` key, ``depth``, the minimum ``conv_id`` of the node and of its
    parent, ``n_convs``, ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``.
    ``end_lists`` has the sorted ``conv_ids`` that end at each node, split and ordered by ``piece``.
    """

    nodes: DataFrame
    end_lists: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text`` (null for the root)."""
        turn_texts = turns.select("conv_id", "depth", "role", "text")
        return self.nodes.join(turn_texts, ["conv_id", "depth"], "left")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the digest of their comma-separated end list.

        SHA-256 has no partial aggregation, so a single task streams all of a node's pieces.
        """
        ids = F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast("binary")
        pieces = self.end_lists.select("node.*", "piece", ids.alias("ids"))
        sorted_df = pieces.repartition(*_HALVES).sortWithinPartitions(*_HALVES, "piece")
        digests = map_batches(
            sorted_df.drop("piece"),
            _compute_digests,
            "high long, low long, digest string",
        )
        node_digests = digests.selectExpr(
            "struct(high, low) AS node", "digest AS ends_sha256"
        )
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(node_digests, "node", "left").fillna(
            {"ends_sha256": empty_digest}
        )


def _compute_digests(batches: Batches) -> Batches:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        pieces = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for node, node_pieces in groupby(pieces, key=lambda piece: piece[:2]):
            digest = hashlib.sha256(next(node_pieces)[2])
            for *_, ids in node_pieces:
                digest.update(b"," + ids)
            yield *node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows, strict=True)), [*_HALVES, "digest"])


def _chunk_index(position_col: str) -> Column:
    return F.shiftright(position_col, _STRETCH_BITS)


def number_turns(conversations: DataFrame) -> DataFrame:
    """Number the turns of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) in order.

    Returns ``conv_id``, ``depth`` (1-based), ``role``, ``text``, a ``digest`` of role and text, and
    the text's ``n_words``. Texts are shuffled only if selected downstream or needed to break a tie.

    A null role or text is treated as empty. Null turn numbers sort first, and ties are broken by
    role and text. Duplicate rows count as separate turns. Rows with a null id are dropped, and
    extra columns are ignored regardless of name. There is no limit on text length.
    """
    turns = conversations.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    duplicate_keys = materialize(
        turns.groupBy("conv_id", "turn").count().filter("count > 1")
    )
    hash_cols = [
        F.xxhash64(F.lit(half), "role", "text").alias(half) for half in _HALVES
    ]
    enriched = lookup(
        turns, duplicate_keys, ["conv_id", "turn"], ["role", "text"]
    ).withColumns(
        {
            "tie": F.when(F.col("count") > 1, F.struct("role", "text")),
            "digest": F.struct(*hash_cols),
            "n_words": F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long"),
        }
    )
    numbered = with_exclusive_cumsum(
        enriched,
        "earlier",
        F.lit(1),
        ["conv_id"],
        _chunk_index("turn"),
        ["turn", "tie"],
    )
    depth = (F.col("earlier") + 1).alias("depth")
    return numbered.select("conv_id", depth, "role", "text", "digest", "n_words")


def _key_increments(turns: DataFrame, empty_convs: DataFrame | None) -> DataFrame:
    """Return each turn's XOR increment to its sequence key, plus a zero increment for the root."""
    conv_ids = turns.filter("depth = 1").select("conv_id")
    if empty_convs is not None:
        conv_ids = conv_ids.union(empty_convs.select("conv_id").dropna()).distinct()
    increments = [
        F.xxhash64(f"digest.{half}", "depth").alias(f"{half}_step") for half in _HALVES
    ]
    root_rows = conv_ids.selectExpr("conv_id", "0L", "0L", "0L", "0L")
    turn_rows = turns.withColumn("depth", F.col("depth").cast("long"))
    return turn_rows.select("conv_id", "depth", "n_words", *increments).union(root_rows)


def _build_end_lists(increments: DataFrame) -> DataFrame:
    sequence_key = F.struct(
        *[F.bit_xor(f"{half}_step").alias(half) for half in _HALVES]
    )
    return (
        increments.groupBy("conv_id")
        .agg(sequence_key.alias("node"))
        .groupBy("node", F.shiftright("conv_id", _PIECE_BITS).alias("piece"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))
    )


def _expand_prefixes(increments: DataFrame, sequences: DataFrame) -> DataFrame:
    """Return every prefix of each sequence, including the empty prefix and the full sequence."""
    deduped = lookup(
        increments, sequences.drop("node"), ["conv_id"], ["depth"], "inner"
    )
    step_cols = {half: F.col(f"{half}_step") for half in _HALVES}
    prefixes = with_running_aggregates(
        deduped, F.bit_xor, step_cols, ["conv_id"], _chunk_index("depth"), ["depth"]
    )
    parent_key = F.struct(
        *[F.col(half).bitwiseXOR(step_cols[half]).alias(half) for half in _HALVES]
    )
    return prefixes.select(
        F.struct(*_HALVES).alias("node"),
        F.when(F.col("depth") > 0, parent_key).alias("parent"),
        *["depth", "n_words", "conv_id", "weight"],
    )


def _compute_subtree_stats(
    sequences: DataFrame, prefixes: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute each node's ``n_leaves`` and ``saved_tokens`` from suffix sums over its sequences."""
    proper_prefixes = nodes.selectExpr("parent AS node").distinct()
    leaves = sequences.join(proper_prefixes, "node", "anti").selectExpr(
        "node", "1L AS is_leaf"
    )
    contributions = (
        nodes.join(leaves, "node", "left")
        .selectExpr("conv_id", "depth", "is_leaf", "(n_convs - 1) * n_words AS saving")
        .filter("is_leaf = 1 OR saving > 0")
    )
    entries = prefixes.select("conv_id", "depth", "node").unionByName(
        contributions, True
    )
    sum_cols = {"n_leaves": F.col("is_leaf"), "saved_tokens": F.col("saving")}
    bottom_up_order = [F.desc("depth"), F.isnotnull("node")]
    return (
        with_running_aggregates(
            entries,
            F.sum,
            sum_cols,
            ["conv_id"],
            -_chunk_index("depth"),
            bottom_up_order,
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols])
    )


def build_trie(turns: DataFrame, empty_convs: DataFrame | None = None) -> PrefixTrie:
    """Build a prefix trie from ``turns``, the output of :func:`number_turns`.

    Each distinct prefix of turns is a node, whose members are the conversations that start with
    it. A node saves its last turn's word count for every member but one. The ``conv_id``s in
    ``empty_convs`` are members of the root even if they have no turns. If there are no
    conversations, the trie has no nodes, not even a root.
    """
    increments = _key_increments(
        materialize(turns.select("conv_id", "depth", "digest", "n_words")), empty_convs
    )
    end_lists = materialize(_build_end_lists(increments))
    sequences = materialize(
        end_lists.groupBy("node").agg(
            F.expr("min(conv_ids[0]) AS conv_id"),
            F.sum(F.size("conv_ids")).alias("weight"),
        )
    )
    prefixes = materialize(_expand_prefixes(increments, sequences))
    nodes = materialize(
        prefixes.groupBy("node", "parent", "depth", "n_words").agg(
            F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs")
        )
    )
    child_counts = nodes.groupBy("parent").count().toDF("node", "n_children")
    # A parent with a single member has the same conv_id as its child, so it needs no lookup.
    shared_nodes = nodes.filter("n_convs > 1").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id"
    )
    enriched = (
        lookup(nodes, shared_nodes, ["parent"], ["node"])
        .join(child_counts, "node", "left")
        .join(_compute_subtree_stats(sequences, prefixes, nodes), "node")
        .selectExpr(
            *["node", "parent", "conv_id", "depth"],
            "IF(depth > 0, coalesce(parent_conv_id, conv_id), NULL) AS parent_conv_id",
            "n_convs",
            "zeroifnull(n_children) AS n_children",
            *["n_leaves", "saved_tokens"],
        )
    )
    return PrefixTrie(enriched, end_lists)
