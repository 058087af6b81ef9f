"""Token ids in raw binary shards, with constant-time lookup by document key.

A store is a folder with three kinds of files:

- ``tokens-*.bin``: raw little-endian token ids. Read in manifest order, the shards contain all
  documents sorted by ``doc_id``, each followed by the end-of-document token (``end_id``).
- ``index-*.arrow``: the index for one hash bucket of keys. Contains a minimal perfect hash
  function and, per slot, the key's fingerprint, shard, offset and token count.
- ``manifest.json``: the token id dtype, the tokenizer version and the committed files.

A key is ``(doc_id, copy)``, where ``copy`` is the zero-based row number within a ``doc_id``.
"""

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aneroid.llm import files
from aneroid.llm.ordering import with_exclusive_cumsum
from aneroid.llm.perfect_hash import PerfectHash, fingerprints
from aneroid.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    slice_by_weight,
    text_slices,
    select_texts,
)
from aneroid.llm.tokenizing import SLICE_BYTES, Vocabulary
from aneroid.llm.words import sizes_to_offsets
from aneroid.sources.scratch import materialize

# Target number of keys per index file, which also sizes the task that builds or reads it.
KEYS_PER_BUCKET = 2**20

_IDS_PER_BATCH = 2**21
_INDEX_ENTRY_COLUMNS = ("shard", "offset", "n_tokens")


def _keys(doc_ids: pa.Array, copies: np.ndarray) -> np.ndarray:
    """Encode keys as integer pairs. A null id maps to 0, with copies numbered down from -1."""
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return np.column_stack(
        [doc_ids.fill_null(0).to_numpy(), np.where(is_null, ~copies, copies)]
    )


def _bucket_column(n_buckets: int) -> Column:
    return F.crc32(F.concat_ws(":", "doc_id", "copy")) % n_buckets


def _bucket_for_key(doc_id: int | None, copy: int, n_buckets: int) -> int:
    return (
        zlib.crc32((f"{copy}" if doc_id is None else f"{doc_id}:{copy}").encode())
        % n_buckets
    )


def _write_shard(
    folder: str, vocabulary: Vocabulary, end_id: int, id_type: str, batches: Batches
) -> Batches:
    slices = text_slices(batches, SLICE_BYTES)
    first_slice = next(slices, None)
    if first_slice is None:
        return
    shard = TaskContext.get().partitionId()
    tokens_written = 0
    file_name = files.unique_file_name(f"tokens-{shard:06d}", ".bin")
    with files.open_output(f"{folder}/{file_name}") as sink:
        for rows in chain([first_slice], slices):
            token_ids = vocabulary.encode(rows["text"]).pad(end_id, after=1)
            sink.write(token_ids.values.astype(id_type))
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "file": pa.repeat(file_name, len(rows)),
                    "shard": np.full(len(rows), shard),
                    "offset": tokens_written + token_ids.bounds[:-1],
                    "n_tokens": token_ids.sizes,
                }
            )
            tokens_written += len(token_ids.values)


def _write_index(folder: str, entries: pa.Table) -> pa.Table:
    keys = _keys(entries["doc_id"], entries["copy"].to_numpy())
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    arrays = {
        name: entries[name].to_numpy()[slot_order] for name in _INDEX_ENTRY_COLUMNS
    }
    arrays |= {"fingerprint": fingerprints(keys)[slot_order], **perfect_hash._asdict()}
    bucket = entries["bucket"][0].as_py()
    name = files.unique_file_name(f"index-{bucket:06d}", ".arrow")
    files.write_arrays(f"{folder}/{name}", arrays)
    return pa.table({"bucket": [bucket], "file": [name]})


def write_token_store(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    bucket_keys: int = KEYS_PER_BUCKET,
) -> "TokenStore":
    """Tokenize ``documents`` (``doc_id``, ``text``) into a new store at ``path`` on shared storage.

    Texts are shuffled once to range-partition them by id, and each partition is streamed to one
    shard. Null text is treated as empty and stored as just ``end_id``. Null ids sort last.
    Rows with duplicate ids are all stored, ordered by text hash. Long texts are not truncated,
    and empty input produces an empty store. Other columns are ignored, regardless of their
    names.
    """
    spark = documents.sparkSession
    folder = files.create_output_folder(spark, path)
    id_type = "<u2" if max(vocabulary.highest_id, end_id) < 2**16 else "<u4"
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    entries = materialize(
        map_batches(
            select_texts(documents)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys),
            partial(_write_shard, folder, vocabulary, end_id, id_type),
            "doc_id long, file string, shard long, offset long, n_tokens long",
        )
    )
    shards = sorted(
        entries.groupBy("shard", "file").agg(F.sum("n_tokens"), F.count("*")).collect()
    )
    shard_offsets = sizes_to_offsets(
        [n_tokens for _, _, n_tokens, _ in shards]
    ).tolist()
    n_documents = sum(count for *_, count in shards)
    n_buckets = max(n_documents // bucket_keys + 1, len(shards))
    bucketed = with_exclusive_cumsum(
        entries.drop("file"), "copy", F.lit(1), ["doc_id"], F.col("shard"), ["offset"]
    ).withColumn("bucket", _bucket_column(n_buckets))
    index_files = map_groups(
        bucketed, ["bucket"], partial(_write_index, folder), "bucket long, file string"
    )
    file_by_bucket = dict(index_files.collect())
    manifest = {
        "tokenizer": vocabulary.version,
        "id_type": id_type,
        "end_id": end_id,
        "n_documents": n_documents,
        "n_tokens": shard_offsets[-1],
        "shards": [
            {"shard": row.shard, "file": row.file, "start": start}
            for row, start in zip(shards, shard_offsets[:-1], strict=True)
        ],
        "index": [file_by_bucket.get(bucket) for bucket in range(n_buckets)],
    }
    files.publish_manifest(spark, folder, manifest)
    return TokenStore(folder)


_open_index = lru_cache(maxsize=16)(files.read_arrays)


class TokenStore:
    """Reader for a committed store. :meth:`get` runs locally; :meth:`read` bulk-reads via Spark."""

    def __init__(self, path: str):
        self.path = str(path).rstrip("/")
        self.manifest = files.read_manifest(self.path)
        self._shards = {shard["shard"]: shard for shard in self.manifest["shards"]}
        self._id_type = np.dtype(self.manifest["id_type"])

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, including ``end_id``, or None if the key is not found."""
        keys = _keys(pa.array([doc_id], pa.int64()), np.array([copy]))
        _, entries = self._find(
            _bucket_for_key(doc_id, copy, len(self.manifest["index"])), keys
        )
        return next(self._payloads(entries), None)

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up each row of ``keys`` (``doc_id``, ``copy``), dropping keys that are not found.

        Returns the key columns, ``start`` (the document's global token offset), ``n_tokens``
        and ``ids`` (little-endian unsigned 32-bit integers). Only keys and offsets are shuffled.
        """
        lookup_keys = keys.select(
            F.col("doc_id").cast("long"), F.col("copy").cast("long")
        )
        bucket = _bucket_column(len(self.manifest["index"]))
        lookup_keys = lookup_keys.filter("copy >= 0").withColumn("bucket", bucket)
        entries = map_batches(
            lookup_keys.hint("rebalance", "bucket").sortWithinPartitions("bucket"),
            self._locate_batches,
            "doc_id long, copy long, shard long, offset long, n_tokens long",
        )
        # Small offset rows expand into large payloads, so Spark must not coalesce these partitions.
        by_shard = entries.repartition(
            len(self._shards) or 1, "shard", F.expr("offset DIV 262144")
        )
        return map_batches(
            by_shard.sortWithinPartitions("shard", "offset"),
            self._fetch_batches,
            "doc_id long, copy long, start long, n_tokens long, ids binary",
        )

    def _find(self, bucket: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found in a bucket, and their shard, offset and token count."""
        file_name = self.manifest["index"][bucket]
        if file_name is None:
            return np.zeros(len(keys), bool), np.zeros(
                (0, len(_INDEX_ENTRY_COLUMNS)), np.int64
            )
        index = _open_index(f"{self.path}/{file_name}")
        slots = PerfectHash(*[index[field] for field in PerfectHash._fields]).slots(
            keys
        )
        found = (slots >= 0) & (index["fingerprint"][slots] == fingerprints(keys))
        return found, np.column_stack(
            [index[field][slots[found]] for field in _INDEX_ENTRY_COLUMNS]
        )

    def _payloads(self, entries: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the token ids for each index entry. ``entries`` must be sorted by shard."""
        itemsize = self._id_type.itemsize
        for shard in np.unique(entries[:, 0]).tolist():
            with files.open_input(
                f"{self.path}/{self._shards[shard]['file']}"
            ) as source:
                for _, offset, n_tokens in entries[entries[:, 0] == shard].tolist():
                    raw = source.read_at(n_tokens * itemsize, offset * itemsize)
                    yield np.frombuffer(raw, self._id_type)

    def _locate_batches(self, batches: Batches) -> Batches:
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            for bucket in np.unique(buckets):
                rows = batch.filter(buckets == bucket)
                found, entries = self._find(
                    bucket, _keys(rows["doc_id"], rows["copy"].to_numpy())
                )
                key_columns = {
                    name: rows[name].filter(found) for name in ("doc_id", "copy")
                }
                yield pa.record_batch(
                    key_columns
                    | dict(zip(_INDEX_ENTRY_COLUMNS, entries.T, strict=True))
                )

    def _fetch_batches(self, batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_weight(
                batch, batch["n_tokens"].to_numpy(), _IDS_PER_BATCH
            ):
                entries = np.column_stack(
                    [rows[name].to_numpy() for name in _INDEX_ENTRY_COLUMNS]
                )
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "copy": rows["copy"],
                        "start": [
                            self._shards[shard]["start"] + offset
                            for shard, offset, _ in entries
                        ],
                        "n_tokens": rows["n_tokens"],
                        "ids": [
                            ids.astype("<u4").tobytes()
                            for ids in self._payloads(entries)
                        ],
                    }
                )


def get_document_keys(documents: DataFrame) -> DataFrame:
    """Return the keys that :func:`write_token_store` assigns to ``documents``."""
    counts = documents.select("doc_id").groupBy("doc_id").count()
    return counts.selectExpr("doc_id", "explode(sequence(0L, count - 1)) AS copy")


def read_back_checksums(store: TokenStore, documents: DataFrame) -> DataFrame:
    """Read each document back by key, replacing its token ids with their CRC32 checksum."""
    stored = store.read(get_document_keys(documents))
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )
