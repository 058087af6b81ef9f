"""Exact top-k search with integer BM25 scoring and term presence masks.

Documents are indexed within their input partitions, in segments of bounded size, which avoids
shuffling text and prevents skew from frequent terms. A task searches one segment for one block of
queries, and receives only the postings for that block's terms; see
:mod:`aneroid.llm.presence_masks`. A pilot sample of segments is searched first, and its k-th best
score lets the remaining segments prune most of their masks.

Terms are runs of letters and digits with A-Z lower-cased, identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aneroid.llm import bloom, words
from aneroid.llm.hash_arrays import downcast_integers, run_bounds, sort_keys
from aneroid.llm.presence_masks import TermBitmaps
from aneroid.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    text_slices,
    select_texts,
)
from aneroid.llm.words import Ragged
from aneroid.operators.skew import lookup, broadcast_if_small
from aneroid.sources.scratch import materialize

# A segment is flushed once it reaches either limit. Its last document may overshoot the term limit.
SEGMENT_DOCUMENTS, _SEGMENT_TERMS = 2**14, 2**22

# Average total number of query terms per block.
BLOCK_TERMS = 2**14

# One in this many segments is searched in the pilot pass.
_PILOT_SAMPLE_DIVISOR = 16

_MAX_BROADCAST_BLOCKS = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters as integers: ``k1`` in tenths and ``b`` in percent.

    In a corpus of N documents and L terms, a term with document frequency df has the IDF weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has the length norm
    m = 100 - b + b n N div L. A term that occurs tf times in it contributes its weight times
    10**9 tf div (1000 tf + k1 m) to the score.
    """

    k1: int = 20
    b: int = 50

    def __post_init__(self):
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(f"need k1 >= 0 and b from 0 to 100, unlike {self}")


def _pack_slices(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``values`` into an Arrow binary array."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _tokenize_documents(
    wanted: Broadcast | None, batches: Batches
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the id, length and Bloom-filtered terms of each document with at least one term."""
    for batch in text_slices(batches):
        terms = words.hash_words(batch["text"], words.ALPHANUMERIC)
        indices = bloom.probe_filter(wanted, terms.values)
        filtered = Ragged(terms.values[indices], np.searchsorted(indices, terms.bounds))
        ids = batch["doc_id"]
        for row, (doc_id, length) in enumerate(
            zip(ids.to_pylist(), terms.sizes, strict=True)
        ):
            if length:
                yield doc_id, length, filtered[row]


def _build_postings(segment: int, documents: list[tuple]) -> Batches:
    """Yield a null-term header row of document ids and lengths, then a posting list per term."""
    ids, lengths, terms = zip(*documents, strict=True)
    order, sorted_terms = sort_keys(np.concatenate(terms))
    doc_indices = np.repeat(
        np.arange(len(ids), dtype=np.uint16), list(map(len, terms))
    )[order]
    posting_bounds = run_bounds(sorted_terms, doc_indices)
    sorted_terms = sorted_terms[posting_bounds[:-1]]
    doc_indices = doc_indices[posting_bounds[:-1]]
    bounds = run_bounds(sorted_terms)

    def build_batch(
        term: pa.Array, offsets: np.ndarray, documents: np.ndarray, counts: np.ndarray
    ):
        return pa.record_batch(
            {
                "segment": np.full(len(term), segment),
                "term": term,
                "n_documents": np.diff(offsets),
                "n_terms": Ragged(counts, offsets).sums(),
                "documents": _pack_slices(documents, offsets),
                "counts": _pack_slices(downcast_integers(counts), offsets),
            }
        )

    yield build_batch(
        pa.nulls(1, pa.int64()),
        np.array([0, len(ids)]),
        np.array(ids),
        np.array(lengths),
    )
    yield build_batch(
        pa.array(sorted_terms[bounds[:-1]].view(np.int64)),
        bounds,
        doc_indices,
        np.diff(posting_bounds),
    )


def _build_index_segments(
    wanted: Broadcast | None, segment_documents: int, batches: Batches
) -> Batches:
    segment = TaskContext.get().partitionId()
    documents = []
    n_terms = 0
    for document in _tokenize_documents(wanted, batches):
        documents.append(document)
        n_terms += len(document[2])
        if len(documents) == segment_documents or n_terms >= _SEGMENT_TERMS:
            yield from _build_postings(segment, documents)
            # This stride keeps ids unique and rotates a task's segments through the pilot sample.
            segment = segment + 2**32 + 1
            documents = []
            n_terms = 0
    if documents:
        yield from _build_postings(segment, documents)


def _tokenize_queries(batches: Batches) -> Batches:
    for batch in text_slices(batches):
        terms = words.hash_words(batch["text"], words.ALPHANUMERIC)
        item_ids = batch["item_id"].take(terms.owners)
        yield pa.record_batch(
            {"item_id": item_ids, "term": terms.values.view(np.int64)}
        )


def extract_query_terms(items: DataFrame) -> DataFrame:
    """Return one row per item and distinct ``term`` in ``items`` (``item_id``, ``text``)."""
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    return materialize(
        map_batches(texts, _tokenize_queries, "item_id long, term long").distinct()
    )


def _unpack_values(packed: pa.ChunkedArray, count: int) -> np.ndarray:
    """Decode ``count`` equal-width integers from the concatenated rows of a binary column."""
    content = b"".join(packed.to_pylist())
    return np.frombuffer(content, f"u{len(content) // count}").astype(np.int64)


def _search_cell(
    k: int, bm25: Bm25, n_documents: int, n_terms: int, cell: pa.Table
) -> pa.Table:
    """Return the top ``k`` documents in one segment for each query in one block."""
    cell = cell.sort_by("term", null_placement="at_start")
    header, postings = cell.slice(0, 1), cell.slice(1)
    item_ids = []
    results = [np.zeros((0, 3), np.int64)]
    if len(postings):
        segment_size = header["n_documents"][0].as_py()
        doc_freqs = postings["n_documents"].to_numpy()
        lengths = _unpack_values(header["counts"], segment_size).astype(object)
        norms = (100 - bm25.b + bm25.b * n_documents * lengths // n_terms).astype(
            np.int64
        )
        doc_indices = Ragged(
            _unpack_values(postings["documents"], doc_freqs.sum()),
            words.sizes_to_offsets(doc_freqs),
        )
        term_freqs = _unpack_values(postings["counts"], doc_freqs.sum())
        tf_weights = (
            10**9
            * term_freqs
            // (1000 * term_freqs + bm25.k1 * norms[doc_indices.values])
        )
        term_scores = tf_weights * np.repeat(postings["weight"].to_numpy(), doc_freqs)
        bitmaps = TermBitmaps(
            _unpack_values(header["documents"], segment_size), doc_indices, term_scores
        )
        vocabulary = postings["term"].to_numpy()
        for query in header["queries"][0].as_py():
            positions = np.searchsorted(vocabulary, query["terms"])
            term_indices = positions[
                vocabulary.take(positions, mode="clip") == query["terms"]
            ]
            top_k = bitmaps.best(term_indices, k, query["floor"])
            item_ids += [query["item_id"]] * len(top_k.doc_ids)
            results.append(np.column_stack(np.broadcast_arrays(*top_k)))
    columns = [pa.array(item_ids, pa.int64()), *np.concatenate(results).T]
    return pa.table(columns, ["item_id", "doc_id", "score", "scored"])


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    ranked = candidates.select("item_id", rank.alias("rank"), "doc_id", "score")
    return ranked.filter(F.col("rank") <= k)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index. Its ``table`` can be saved and reloaded for later searches."""

    table: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        only: DataFrame | None = None,
        segment_documents: int = SEGMENT_DOCUMENTS,
    ) -> "LexicalIndex":
        """Index ``documents`` (``doc_id``, ``text``) for all terms, or for those in ``only``."""
        if not 0 < segment_documents <= 2**16:
            raise ValueError(
                f"a segment holds 1 to 65,536 documents, not {segment_documents}"
            )
        term_filter = (
            None if only is None else bloom.broadcast_filter(only.select("term"))
        )
        texts = select_texts(documents).filter("doc_id IS NOT NULL")
        count_fields = "n_documents long, n_terms long"
        packed_fields = "documents binary, counts binary"
        schema = f"segment long, term long, {count_fields}, {packed_fields}"
        build_segments = partial(_build_index_segments, term_filter, segment_documents)
        return cls(materialize(map_batches(texts, build_segments, schema)))

    def segment_winners(
        self,
        terms: DataFrame,
        k: int,
        bm25: Bm25 = Bm25(),
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Return each query's candidates per segment, with the number of documents ``scored``."""
        headers = self.table.filter("term IS NULL")
        totals = headers.selectExpr(
            "zeroifnull(sum(n_documents))", "sum(n_terms)"
        ).first()
        n_blocks = terms.count() // block_terms + 1
        terms = terms.withColumn(
            "block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))
        )
        term_blocks = broadcast_if_small(self._routes(terms, totals[0]))
        blocks = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))
        search = partial(_search_cell, k, bm25, *totals)
        n_partitions = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))

        def search_segments(segment_filter: str, queries: DataFrame) -> DataFrame:
            query_list = F.collect_list(F.struct("item_id", "terms", "floor")).alias(
                "queries"
            )
            block_queries = materialize(queries.groupBy("block").agg(query_list))
            block_headers = headers.filter(segment_filter).withColumn("block", blocks)
            cells = (
                lookup(
                    block_headers,
                    block_queries,
                    ["block"],
                    ["segment"],
                    "inner",
                    _MAX_BROADCAST_BLOCKS,
                )
                .unionByName(
                    self.table.filter(segment_filter).join(term_blocks, "term"), True
                )
                .drop("n_terms")
                .repartition(n_partitions, "segment", "block")
            )
            schema = "item_id long, doc_id long, score long, scored long"
            return materialize(map_groups(cells, ["segment", "block"], search, schema))

        queries = terms.groupBy("block", "item_id").agg(
            F.collect_list("term").alias("terms")
        )
        pilot_results = search_segments(
            f"segment % {_PILOT_SAMPLE_DIVISOR} = 0",
            queries.withColumn("floor", F.lit(1)),
        )
        min_scores = (
            _select_top_k(pilot_results, k)
            .filter(F.col("rank") == k)
            .selectExpr("item_id", "score AS floor")
        )
        bounded_queries = queries.join(min_scores, "item_id", "left").fillna(
            {"floor": 1}
        )
        return pilot_results.union(
            search_segments(f"segment % {_PILOT_SAMPLE_DIVISOR} != 0", bounded_queries)
        )

    def search(
        self,
        terms: DataFrame,
        k: int,
        bm25: Bm25 = Bm25(),
        block_terms: int = BLOCK_TERMS,
    ) -> DataFrame:
        """Rank documents as in :func:`search`, given the output of :func:`extract_query_terms`."""
        if k < 1:
            raise ValueError(f"k must be positive, unlike {k}")
        return _select_top_k(self.segment_winners(terms, k, bm25, block_terms), k)

    def _routes(self, terms: DataFrame, n_documents: int) -> DataFrame:
        """Map each indexed query term to its IDF ``weight`` and each ``block`` that uses it."""
        distinct_terms = broadcast_if_small(terms.select("term").distinct())
        idf_ratio = f"double({2 * n_documents + 2}) / (2 * sum(n_documents) + 1)"
        weights = (
            self.table.join(distinct_terms, "term", "semi")
            .groupBy("term")
            .agg(F.expr(f"floor(1000 * ln({idf_ratio})) AS weight"))
        )
        return materialize(
            terms.select("term", "block").distinct().join(weights, "term")
        )


def search(
    documents: DataFrame, items: DataFrame, k: int, bm25: Bm25 = Bm25()
) -> DataFrame:
    """Return each item's top ``k`` documents: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Ranks start at 1. Only positive scores are returned, and ties are broken by ascending id.
    Repeated terms in an item count once. Null and empty texts have no terms: such documents are
    not counted, and such items return no results. Texts may be of any length, and either table may
    be empty. Documents with a null id are dropped, and duplicates are counted and ranked
    separately. Items with the same id, including null, form one query. Other columns are ignored,
    regardless of their names.
    """
    terms = extract_query_terms(items)
    return LexicalIndex.build(documents, only=terms).search(terms, k, bm25)
