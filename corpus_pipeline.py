"""Build token shards from raw documents: language ID, dedup, decontamination, mixing, tokenization.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and
processes the full output of the previous stage. All stages but the last preserve their input
columns, regardless of name. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from aneroid.llm import language, queries
from aneroid.llm.decontamination import drop_contaminated
from aneroid.llm.jaccard_join import drop_near_duplicates
from aneroid.llm.mixing import repeat_documents
from aneroid.llm.tasks import prefer_small_batches
from aneroid.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty or in no identifiable language, and correct ``lang``.

    The text model is trained on the labelled rows of the ``documents`` table in ``sf_dir``.
    """
    model = language.train_text_model(queries.load(spark, sf_dir, "documents"))
    return language.filter_identified(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster linked at 80% Jaccard similarity of five-word shingles.

    Duplicate rows are kept once. Rows with no ID or no words are retained.
    """
    prefer_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a passage from ``benchmark`` in ``sf_dir``. Keep rows with null text."""
    return drop_contaminated(docs, queries.load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times so that sources match their target weights.

    A null source is treated as its own source. Documents with no words are dropped.
    """
    return repeat_documents(docs, queries.standard_mix(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token IDs, then read them back and return its location, length and checksum.

    Copies of a document are numbered by ``copy``. Null text is stored as empty text.
    """
    prefer_small_batches(spark)
    return queries.store_and_verify(docs)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each one's output."""
    docs = queries.load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
