"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained in Spark.

The model is unpruned. Each order takes one shuffle, keyed by the hash of the whole n-gram to avoid
skew from frequent words or contexts. The task that aggregates a shard writes it as a sorted hash
array and emits, for the next lower order, each n-gram's contribution to the continuation count of
its suffix and to the statistics of its context. Scoring memory-maps those arrays and needs no
shuffle.

For a large model, partitioning directly by shard would produce blocks of only a few n-grams. Each
task therefore writes to a bounded number of shard ranges, which relay tasks split further.

Texts are split on whitespace with A-Z lower-cased, and an end token is appended. Words and n-grams
are identified by 64-bit hashes.
"""

import json
from collections.abc import Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import PurePath

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aneroid.llm import files, hash_arrays, words
from aneroid.llm.gram_blocks import Grams
from aneroid.llm.hash_arrays import HashArrays, hash_rows
from aneroid.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    text_slices,
    select_texts,
)
from aneroid.llm.words import Ragged
from aneroid.sources.scratch import materialize

# Upper bound on the average number of entries per model shard.
SHARD_ENTRIES = 2**20

# A task partitions its n-grams into at most 2**10 blocks.
_FAN_OUT_BITS = 10

# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# Id 0 is reserved for unknown words. Start tokens left-pad the context and are never predicted.
_START_ID, _FIRST_WORD_ID = 1, 2
_END_HASH = 0

_COUNTED_BYTES, _SCORED_BYTES = 2**23, 2**21

# Below the highest order, an entry stores its count and its context statistics: the total count of
# the words that follow it, and how many of them have a count of 1, 2 and 3+.
_CONTEXT_COLUMNS = 5

# A row holds either a block being routed to a shard or the report for a shard already written.
_MESSAGES = pa.schema(
    {"shard": pa.int64(), "block": pa.binary(), "report": pa.string()}
)
_MESSAGE_FIELDS = "shard long, block binary, report string"


def _hash_tokens(rows: pa.RecordBatch) -> Ragged:
    """Hash the tokens of each text, in slices that fit the CPU cache."""
    parts = [
        words.hash_words(part["text"], words.WHITESPACE_SEPARATED).pad(
            _END_HASH, after=1
        )
        for part in text_slices([rows])
    ]
    sizes = np.concatenate([part.sizes for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), words.sizes_to_offsets(sizes)
    )


def _shard_bits(entries: int, shard_entries: int) -> int:
    return (entries // shard_entries).bit_length()


def _distribute_files(
    rows: DataFrame, folder: str, names: Sequence[str | None]
) -> tuple[str | None, ...]:
    """Return the model file paths, and have Spark copy remote files to every executor."""
    paths = tuple(name and f"{folder}/{name}" for name in names)
    if not files.to_local_path(folder):
        for path in filter(None, paths):
            rows.sparkSession.sparkContext.addFile(path)
    return paths


@lru_cache(maxsize=8)
def _open_hash_arrays(paths: tuple[str | None, ...], width: int) -> HashArrays:
    local_paths = [
        path and (files.to_local_path(path) or SparkFiles.get(PurePath(path).name))
        for path in paths
    ]
    return HashArrays(local_paths, width)


def _count_words(batches: Batches) -> Batches:
    for batch in text_slices(batches, _COUNTED_BYTES):
        hashes, counts = np.unique(_hash_tokens(batch).values, return_counts=True)
        yield pa.record_batch({"word": hashes.view(np.int64), "count": counts})


def _write_vocabulary_shard(
    folder: str, shard_bits: int, entries: pa.Table
) -> pa.Table:
    shard = entries["shard"][0].as_py()
    hashes = entries["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    counts = entries["count"].to_numpy()[order]
    # Assign small ids to frequent words to keep the encoded blocks small.
    ids = (
        _FIRST_WORD_ID
        + (np.argsort(np.argsort(-counts, kind="stable")) << shard_bits)
        + shard
    )
    name = files.unique_file_name(f"words-{shard:06d}", ".arrow")
    hash_arrays.write_shard(
        f"{folder}/{name}", hashes[order], [ids, counts], shard_bits, np.uint64
    )
    return pa.table({"shard": [shard], "file": [name]})


def _build_vocabulary(texts: DataFrame, folder: str, shard_entries: int) -> dict:
    partial_counts = map_batches(texts, _count_words, "word long, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    n_words, n_tokens = counts.selectExpr("count(*)", "coalesce(sum(count), 0)").first()
    bits = _shard_bits(n_words, shard_entries)
    sharded = counts.withColumn("shard", F.expr(f"word >>> 1 >>> {63 - bits}"))
    write_shard = partial(_write_vocabulary_shard, folder, bits)
    names = dict(
        map_groups(sharded, ["shard"], write_shard, "shard long, file string").collect()
    )
    shard_files = [names.get(shard) for shard in range(2**bits)]
    return {"n_words": n_words, "n_tokens": n_tokens, "vocabulary": shard_files}


def _blocks_to_messages(blocks: dict[int, bytes]) -> list[dict]:
    return [{"shard": shard, "block": block} for shard, block in blocks.items()]


def address_bits_per_hop(shard_bits: int) -> list[int]:
    """Return the number of shard id bits used to route a block at each hop."""
    n_hops = max(-(-shard_bits // _FAN_OUT_BITS), 1)
    return [shard_bits * hop // n_hops for hop in range(1, n_hops + 1)]


def _split_blocks(order: int, address_bits: int, received: pa.Table) -> pa.Table:
    blocks = received["block"].drop_null().to_pylist()
    output_blocks = (
        Grams.from_blocks(blocks, order).blocks(address_bits) if blocks else {}
    )
    reports = received.filter(received["report"].is_valid()).to_pylist()
    return pa.Table.from_pylist(_blocks_to_messages(output_blocks) + reports, _MESSAGES)


def _route_blocks(messages: DataFrame, order: int, shard_bits: int) -> DataFrame:
    """Route blocks through the remaining hops. Each range has as many relays as shards."""
    for current_bits, next_bits in pairwise(address_bits_per_hop(shard_bits)):
        relay = F.pmod(F.xxhash64("block"), F.lit(2 ** (shard_bits - current_bits)))
        salted = messages.withColumn("relay", relay)
        split = partial(_split_blocks, order, next_bits)
        messages = map_groups(salted, ["shard", "relay"], split, _MESSAGE_FIELDS)
    return messages


def _count_ngrams(
    vocabulary: tuple, order: int, address_bits: int, batches: Batches
) -> Batches:
    for batch in text_slices(batches, _COUNTED_BYTES):
        tokens = _hash_tokens(batch)
        word_ids = hash_arrays.downcast_integers(
            _open_hash_arrays(vocabulary, 2).lookup(tokens.values)[:, 0]
        )
        padded_ids = (
            Ragged(word_ids, tokens.bounds).pad(_START_ID, before=order - 1).values
        )
        ends = np.flatnonzero(padded_ids != _START_ID)
        id_columns = [padded_ids[ends - offset] for offset in reversed(range(order))]
        ngrams = Grams(id_columns, [np.ones(len(ends), bool)])
        yield pa.RecordBatch.from_pylist(
            _blocks_to_messages(ngrams.blocks(address_bits)), _MESSAGES
        )


def _lower_order_counts(ngrams: Grams) -> Grams:
    """Return suffix continuation counts, then context statistics, for distinct n-grams."""
    observed = ngrams.counts[0] > 0
    ids = [column[observed] for column in ngrams.words]
    count = ngrams.counts[0][observed]
    zeros = np.zeros(len(count), bool)
    context_stats = [count, count == 1, count == 2, count > 2]
    return Grams(
        [np.concatenate(pair) for pair in zip(ids[1:], ids[:-1], strict=True)],
        [
            np.concatenate([~zeros, zeros]),
            *[np.concatenate([zeros, n]) for n in context_stats],
        ],
    )


def _write_ngram_shard(
    folder: str, order: int, shard_bits: int, address_bits: int, received: pa.Table
) -> pa.Table:
    shard = received["shard"][0].as_py()
    reports = received["report"].drop_null().to_pylist()
    blocks = received["block"].drop_null().to_pylist()
    output_blocks = {}
    if blocks:
        hashes, ngrams = Grams.from_blocks(blocks, order).added_up()
        name = files.unique_file_name(f"{order}-grams-{shard:06d}", ".arrow")
        hash_arrays.write_shard(
            f"{folder}/{name}", hashes, ngrams.counts, shard_bits, np.uint32
        )
        counts = ngrams.counts[0].astype(np.int64)
        spectrum = np.bincount(np.minimum(counts, 5), minlength=6).tolist()
        report = {
            "order": order,
            "file": name,
            "total": int(counts.sum()),
            "spectrum": spectrum,
        }
        reports.append(json.dumps(report))
        if order > 1:
            output_blocks = _lower_order_counts(ngrams).blocks(address_bits)
    report_messages = [{"shard": shard, "report": report} for report in reports]
    return pa.Table.from_pylist(
        _blocks_to_messages(output_blocks) + report_messages, _MESSAGES
    )


def estimate_discounts(spectrum: Sequence[int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts.

    ``spectrum[c]`` is the number of n-grams with count ``c``.
    """
    if not all(spectrum[1:5]):
        return FALLBACK_DISCOUNTS
    ratio = spectrum[1] / (spectrum[1] + 2 * spectrum[2])
    discounts = [c - (c + 1) * ratio * spectrum[c + 1] / spectrum[c] for c in (1, 2, 3)]
    return (0.0, *discounts) if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _build_order_metadata(reports: dict[int, dict], n_shards: int) -> dict:
    spectrum = [
        sum(report["spectrum"][count] for report in reports.values())
        for count in range(6)
    ]
    total = sum(report["total"] for report in reports.values())
    return {
        "files": [reports.get(shard, {}).get("file") for shard in range(n_shards)],
        "discounts": estimate_discounts(spectrum),
        "as_context": [total, spectrum[1], spectrum[2], sum(spectrum[3:])],
    }


def train_language_model(
    documents: DataFrame, path: str, order: int = 3, shard_entries: int = SHARD_ENTRIES
) -> "LanguageModel":
    """Train a model on the ``text`` of ``documents`` and write it to the shared folder ``path``.

    Null text is treated as empty and yields only the end token. Duplicate rows are each counted. A
    model trained on no rows has an empty vocabulary and assigns every text a probability of 1.
    Texts are never truncated, and other columns are ignored, regardless of name.
    """
    if order < 1:
        raise ValueError(f"the order must be positive, unlike {order}")
    folder = files.create_output_folder(documents.sparkSession, path)
    texts = documents.select(F.col("text").cast("string"))
    manifest = _build_vocabulary(texts, folder, shard_entries)
    bits = _shard_bits(manifest["n_tokens"], shard_entries)
    vocabulary = _distribute_files(texts, folder, manifest["vocabulary"])
    count_ngrams = partial(
        _count_ngrams, vocabulary, order, address_bits_per_hop(bits)[0]
    )
    messages = map_batches(texts, count_ngrams, _MESSAGE_FIELDS)
    for length in range(order, 0, -1):
        write_shard = partial(
            _write_ngram_shard, folder, length, bits, address_bits_per_hop(bits)[0]
        )
        messages = map_groups(
            _route_blocks(messages, length, bits),
            ["shard"],
            write_shard,
            _MESSAGE_FIELDS,
        )
    reports = [{} for _ in range(order)]
    for message in messages.collect():
        report = json.loads(message.report)
        reports[report["order"] - 1][message.shard] = report
    manifest["orders"] = [_build_order_metadata(shards, 2**bits) for shards in reports]
    files.publish_manifest(documents.sparkSession, folder, manifest)
    return LanguageModel(folder)


class LanguageModel:
    """A trained Kneser-Ney model stored at ``path``."""

    def __init__(self, path: str):
        self.path = str(path).rstrip("/")
        self.manifest = files.read_manifest(self.path)

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each row of ``documents`` (``doc_id``, ``text``), regardless of its id.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens), ``score`` (the log10
        probability of the text), ``perplexity`` and ``base_score`` (the log10 probability under a
        unigram baseline with add-one smoothing). Null text is treated as empty.
        """
        vocabulary = _distribute_files(
            documents, self.path, self.manifest["vocabulary"]
        )
        ngram_paths = [
            _distribute_files(documents, self.path, order["files"])
            for order in self.manifest["orders"]
        ]
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        scored = map_batches(
            select_texts(documents),
            partial(self._score, vocabulary, ngram_paths),
            schema,
        )
        return scored.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))

    def _score(
        self, vocabulary: tuple, ngram_paths: list[tuple], batches: Batches
    ) -> Batches:
        smoothed_total = self.manifest["n_tokens"] + self.manifest["n_words"] + 1
        for batch in text_slices(batches, _SCORED_BYTES):
            tokens = _hash_tokens(batch)
            unique_indices, inverse = hash_arrays.distinct(tokens.values)
            ids, counts = (
                _open_hash_arrays(vocabulary, 2)
                .lookup(tokens.values[unique_indices])
                .T.astype(np.int64)
            )
            probabilities = self._probabilities(
                ids, Ragged(inverse, tokens.bounds), ngram_paths
            )
            baseline = np.log10((counts + 1) / smoothed_total)
            starts = tokens.bounds[:-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": tokens.sizes,
                    "n_known": np.add.reduceat(
                        (counts > 0).take(inverse), starts, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(baseline.take(inverse), starts),
                    "score": np.add.reduceat(np.log10(probabilities), starts),
                }
            )

    def _probabilities(
        self, ids: np.ndarray, texts: Ragged, ngram_paths: list[tuple]
    ) -> np.ndarray:
        """Compute token probabilities by interpolating from the lowest order to the highest.

        The base distribution is uniform over the vocabulary plus one unknown word. ``texts`` holds
        each token as an index into ``ids``, so that each word is looked up only once.
        """
        indices = texts.pad(len(ids), before=len(ngram_paths) - 1).values.astype(
            np.intp
        )
        ids = np.append(ids, _START_ID)
        tokens = ids.take(indices)
        hashes = hash_rows([ids])
        probabilities = np.full(len(ids), 1 / (self.manifest["n_words"] + 1))
        contexts = np.array([self.manifest["orders"][0]["as_context"]])
        for length, paths in enumerate(ngram_paths, start=1):
            entries = _open_hash_arrays(
                paths, _CONTEXT_COLUMNS if length < len(ngram_paths) else 1
            ).lookup(hashes)
            discounts = np.array(self.manifest["orders"][length - 1]["discounts"])
            counts, totals = entries[:, 0], contexts[:, 0]
            backoff_mass = sum(
                contexts[:, count] * discounts[count] for count in (1, 2, 3)
            )
            mass = (
                counts - discounts[np.minimum(counts, 3)] + backoff_mass * probabilities
            )
            np.divide(mass, totals, out=probabilities, where=totals > 0)
            if length == 1:
                per_word = probabilities, entries, hashes
                probabilities, entries, hashes = (
                    array.take(indices, axis=0) for array in per_word
                )
            if length < len(ngram_paths):
                contexts = np.roll(entries, 1, axis=0)[:, 1:]
                hashes = hash_rows([tokens], earlier=np.roll(hashes, 1))
        return probabilities[tokens != _START_ID]
