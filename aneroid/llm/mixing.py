"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

Each source's documents are concatenated in a seeded order that repeats every epoch. This stream is
truncated at the source's target and split into blocks of equal word count; only the last may be
shorter. The mix has one seat (output position) per block. Each source has the quotients
``target / 1, target / 3, target / 5, ...`` and seats are assigned in descending quotient order, so
every shard, and every prefix of the mix, is close to the target weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.llm.ordering import with_exclusive_cumsum
from aneroid.llm.words import WORD_PATTERN
from aneroid.operators.skew import join_null_safe, lookup, prepare_for_skew_join
from aneroid.sources.scratch import materialize

# The number of words a source contributes: its target, rounded to an integer.
_ROUNDED_TARGET_SQL = "bigint(round(target))"


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample ``budget`` times the corpus size, with at most ``max_epochs`` epochs."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(f"sizes must be positive, unlike in {self}")


@dataclass(frozen=True)
class Mix:
    """A data mix and the allocations that define it.

    ``sources``: ``source``, ``source_size``, ``weight`` and ``target``.
    ``documents``: ``doc_id``, ``source``, ``size`` and the ``offset`` in the source's stream.
    ``seats``: each ``seat`` of the mix with its ``shard``, ``source`` and ``block`` of the stream.
    """

    sources: DataFrame
    documents: DataFrame
    seats: DataFrame
    block_words: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """Count the ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def spans(self) -> DataFrame:
        """Return each seat's document spans: ``n_words`` words from the 0-based ``first_word``."""
        block_words = self.block_words
        blocks_sql = f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
        block_spans = (
            self.documents.filter("size > 0")
            .withColumn(
                "epoch", F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
            )
            .withColumn("start", F.expr("epoch * source_size + offset"))
            .filter(f"start < {_ROUNDED_TARGET_SQL}")
            .withColumn("block", F.expr(blocks_sql))
            .withColumn(
                "first_word", F.expr(f"greatest(block * {block_words} - start, 0)")
            )
            .withColumn(
                "stop", F.expr(f"least((block + 1) * {block_words} - start, size)")
            )
            .withColumn(
                "n_words",
                F.expr(f"least(stop, {_ROUNDED_TARGET_SQL} - start) - first_word"),
            )
        )
        return join_null_safe(
            block_spans, self.seats, ["source", "block"], "inner"
        ).select(
            "shard",
            "seat",
            "source",
            "doc_id",
            "epoch",
            "offset",
            "first_word",
            "n_words",
        )

    def taken(self) -> DataFrame:
        """Return ``documents`` with ``taken``, the number of words sampled, including repeats."""
        join_keys = ["source", "doc_id", "offset"]
        totals = self.spans().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        joined = join_null_safe(self.documents, totals, join_keys)
        return joined.withColumn("taken", F.expr("IF(size > 0, coalesce(taken, 0), 0)"))


def compute_document_sizes(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``source`` and ``size``, the word count (0 for a null text).

    Other columns are ignored, regardless of their names.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    return materialize(documents.select("doc_id", "source", size.alias("size")))


def cyclic_weights(doc_sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in pattern]), source_index % len(pattern)
    )
    return doc_sizes.select("source").distinct().withColumn("weight", weight)


def _allocate_budget(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the budget by weight, redistributing what a source cannot supply (water-filling).

    Sources are ordered by how soon they are exhausted. Assuming a prefix of them is exhausted gives
    the rest a candidate level, in words per unit of weight. The true level is the highest of these.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    source_weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    running_window = Window.orderBy(F.try_divide("supply", "weight"), "source")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exhausted_supply = F.sum("supply").over(running_window) - F.col("supply")
    remaining_budget = (
        config.budget * F.sum("source_size").over(full_window) - exhausted_supply
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(running_window)
        + F.col("weight")
    )
    return (
        join_null_safe(source_sizes, source_weights, ["source"])
        .withColumn("weight", F.expr("greatest(nanvl(weight, 0D), 0D)"))
        .withColumn(
            "supply", F.expr(f"IF(weight > 0, {config.max_epochs} * source_size, 0)")
        )
        .withColumn(
            "level",
            F.coalesce(F.try_divide(remaining_budget, remaining_weight), F.lit(0.0)),
        )
        .withColumn(
            "target",
            F.least("supply", F.col("weight") * F.max("level").over(full_window)),
        )
        .drop("level")
    )


def _apportion_blocks(
    sources: DataFrame, block_words: int, shard_blocks: int
) -> DataFrame:
    """Assign a seat per block by descending quotient. ``turn`` is the 0-based index per source."""
    block_counts = sources.selectExpr(
        "source",
        "target",
        f"({_ROUNDED_TARGET_SQL} + {block_words - 1}) DIV {block_words} n_bids",
    )
    n_seats = block_counts.agg(F.sum("n_bids")).first()[0] or 0
    # Generate quotients in chunks, so that no array or task holds all those of a large source.
    quotients = (
        block_counts.filter("n_bids > 0")
        .withColumn("run_length", F.ceil(F.sqrt("n_bids")))
        .withColumn("run", F.expr("explode(sequence(0, n_bids - 1, run_length))"))
        .repartition("source", "run")
        .withColumn(
            "turn",
            F.expr("explode(sequence(run, least(run + run_length, n_bids) - 1))"),
        )
        .withColumn("quotient", F.expr("target / (2 * turn + 1)"))
    )
    # Reciprocal quotients are evenly spaced, with about ``n_seats`` below ``2 / block_words``.
    bucket = F.floor(F.lit(math.sqrt(n_seats) * block_words / 2) / F.col("quotient"))
    order_by = [F.desc("quotient"), F.asc_nulls_last("source")]
    seats = with_exclusive_cumsum(quotients, "seat", F.lit(1), [], bucket, order_by)
    return seats.withColumn("shard", F.expr(f"seat DIV {shard_blocks}"))


def _with_shuffled_offsets(
    df: DataFrame,
    output_col: str,
    value_sql: str,
    id_cols: Sequence[str],
    n_buckets_sql: str,
    seed: int,
) -> DataFrame:
    """Add the exclusive cumulative sum of ``value_sql`` per source, in a seeded random order."""
    row_hash = F.xxhash64(F.lit(seed), "source", *id_cols)
    bucket = F.pmod(row_hash, F.expr(n_buckets_sql))
    return with_exclusive_cumsum(
        df, output_col, F.expr(value_sql), ["source"], bucket, [row_hash, *id_cols]
    )


def mix_sources(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> Mix:
    """Mix the output of :func:`compute_document_sizes` by ``weights`` (``source``, ``weight``).

    Each shard's quota for a source is filled by seeded sampling from that source's blocks, so
    repeats are spread across shards. At most one document per source is truncated. The result
    depends on the seed, but not on the order or partitioning of the rows.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words contribute nothing. Duplicate rows and rows with a null id count as separate documents.
    Quotient ties go to the source that sorts first. A long document spans multiple blocks, and
    empty input gives an empty mix. The unpartitioned windows process one row per source.
    """
    sources = materialize(_allocate_budget(doc_sizes, weights, config))
    apportioned = _apportion_blocks(sources, config.block_words, config.shard_blocks)
    seats = _with_shuffled_offsets(
        materialize(apportioned), "block", "1", ["turn"], "run_length", config.seed
    )
    enriched_docs = lookup(
        doc_sizes, sources.drop("weight", "supply"), ["source"], ["doc_id"]
    )
    streams = _with_shuffled_offsets(
        enriched_docs,
        "offset",
        "size",
        ["doc_id", "size"],
        "ceil(sqrt(n_docs))",
        config.seed,
    )
    return Mix(
        sources.select("source", "source_size", "weight", "target"),
        materialize(streams.drop("n_docs")),
        seats.select("seat", "shard", "source", "block"),
        config.block_words,
        config.max_epochs,
    )


def repeat_documents(documents: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row of ``documents`` as many times as the mix samples it, rounding half up."""
    copies = mix.taken().filter("size > 0").groupBy("doc_id", "source")
    copies = prepare_for_skew_join(
        copies.agg(F.expr("int(round(sum(taken) / sum(size))) AS copies"))
    )
    rows = documents.select("doc_id", "source", F.struct("*").alias("row"))
    sampled = join_null_safe(
        rows, copies.filter("copies > 0"), ["doc_id", "source"], "inner"
    )
    return sampled.select(F.inline(F.array_repeat("row", "copies")))
