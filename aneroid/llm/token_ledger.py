"""Token totals by source, language and tokenizer version, maintained incrementally from deltas.

A delta is a row of signed counts. Totals are sums of deltas, so a batch's cost depends only on
its own rows, batches can be committed in any order, and documents never need to be recounted.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aneroid.llm.tasks import Batches, map_batches, text_slices
from aneroid.llm.tokenizing import SLICE_BYTES, Vocabulary
from aneroid.llm.words import WORD_PATTERN
from aneroid.sources.table import MergeTable, Table

# The tokenizer version recorded for whitespace-separated word counts.
WORDS = "words"

GROUP_COLUMNS = ("source", "lang", "tokenizer")

_GROUP_FIELDS = "source string, lang string, tokenizer string"


def _select_with_metadata(
    documents: DataFrame, tokenizer: str, value_col: Column
) -> DataFrame:
    metadata_cols = [F.col(name).cast("string") for name in ("source", "lang")]
    return documents.select(
        F.col("doc_id").cast("long"),
        *metadata_cols,
        F.lit(tokenizer).alias("tokenizer"),
        value_col,
    )


def _count_batch_tokens(vocabulary: Vocabulary, batches: Batches) -> Batches:
    for batch in text_slices(batches, SLICE_BYTES):
        counts = pa.array(vocabulary.encode(batch["text"]).sizes)
        yield batch.drop_columns("text").append_column("n_tokens", counts)


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for each row.

    Null text is treated as empty, and long text is not truncated. Empty input returns no rows.
    Extra columns are ignored regardless of name.
    """
    texts = _select_with_metadata(
        documents, vocabulary.version, F.col("text").cast("string")
    )
    schema = f"doc_id long, {_GROUP_FIELDS}, n_tokens long"
    return map_batches(texts, partial(_count_batch_tokens, vocabulary), schema)


def count_words(documents: DataFrame) -> DataFrame:
    """Count whitespace-separated words, with the same output schema as :func:`count_tokens`."""
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    return _select_with_metadata(
        documents, WORDS, n_words.cast("long").alias("n_tokens")
    )


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *GROUP_COLUMNS,
        f"{sign}L AS n_docs",
        f"{sign}L * coalesce(n_tokens, 0) AS n_tokens",
    )


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for inserted documents, given their counts."""
    return _signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return the deltas for deleted documents, given their previous counts."""
    return _signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the deltas for documents whose count, source, language or tokenizer has changed."""
    return delete_deltas(before).union(insert_deltas(after))


def _sum_deltas(changes: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_docs", "n_tokens")]
    return (
        changes.groupBy(*GROUP_COLUMNS)
        .agg(*sums)
        .filter("n_docs != 0 OR n_tokens != 0")
    )


class TokenLedger:
    """Token totals stored at ``path``. Concurrent writers are not supported.

    A null source or language forms its own group, null counts are zero, and duplicate rows are all
    counted. Groups that net to zero are dropped. A delete with no prior insert leaves a negative
    total, which a later insert offsets. An empty batch leaves the totals unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        table = Table(spark, path, f"{_GROUP_FIELDS}, n_docs long, n_tokens long")
        self._sums = MergeTable(table, _sum_deltas)

    def commit(self, batch_id: str, changes: DataFrame) -> bool:
        """Apply ``changes`` atomically, unless ``batch_id`` has already been committed.

        Returns whether they were applied. Batch ids consist of letters, digits, ``-`` and ``_``.
        """
        if self._sums.table.has_applied(batch_id):
            return False
        self._sums.add(_sum_deltas(changes), batch_id)
        return True

    def totals(self) -> DataFrame:
        """Return ``n_docs`` and ``n_tokens`` per ``source``, ``lang`` and ``tokenizer``."""
        return self._sums.read()

    def rollups(self) -> DataFrame:
        """Return :meth:`totals` plus subtotal rows flagged by ``all_sources`` and ``all_langs``."""
        cube = self.totals().cube(*GROUP_COLUMNS)
        return cube.agg(
            (F.grouping("source") == 1).alias("all_sources"),
            (F.grouping("lang") == 1).alias("all_langs"),
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_tokens").alias("n_tokens"),
        ).filter("tokenizer IS NOT NULL")
