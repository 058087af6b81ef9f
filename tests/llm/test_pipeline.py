from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aneroid.llm.queries import load
from aneroid.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(docs := materialize(stage(spark, docs, data_dir)))
    return results


def ids(df):
    return Counter(doc_id for (doc_id,) in collect_rows(df, "doc_id"))


def test_each_stage_produces_expected_documents(spark, fleet_dir):
    samples = load(spark, fleet_dir, "documents").filter(
        "lang = 'en' AND n_chars > 2000"
    )
    sample_words = {word for row in samples.take(20) for word in row.text.split()}
    vocabulary = sorted(filter(str.isalpha, sample_words))
    clean = [(i, " ".join(vocabulary[i::30]), "en", "ab"[i % 2]) for i in range(30)]
    benchmark_text = load(spark, fleet_dir, "benchmark").first().text
    duplicates = [
        (40, *clean[0][1:]),
        (41, clean[1][1] + " one more", "en", "a"),
        clean[2],
    ]
    contaminated = (
        50,
        " ".join([*reversed(vocabulary[::20]), benchmark_text]),
        None,
        None,
    )
    input_df = documents(
        spark,
        [*clean, *duplicates, contaminated, *enumerate(EDGE_CASE_TEXTS[:3], start=60)],
    )
    identified, deduplicated, decontaminated, mixed, tokens = run_stages(
        spark, input_df, fleet_dir
    )
    assert (
        identified.dtypes
        == deduplicated.dtypes
        == decontaminated.dtypes
        == mixed.dtypes
        == input_df.dtypes
    )
    assert ids(identified) == Counter([*range(30), 2, 40, 41, 50])
    assert ids(deduplicated) == Counter([*range(30), 50])
    assert ids(decontaminated) == Counter(range(30))
    assert mixed.agg(F.expr("avg(int(source = 'a'))")).first()[0] == pytest.approx(
        5 / 7, abs=0.04
    )
    assert ids(tokens) == ids(mixed)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
