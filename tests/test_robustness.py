"""Tests that all built-in queries handle empty tables and ML queries handle edge-case data."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from aneroid.plans import learning
from aneroid.plans.index import QUERIES
from tests.support import collect_rows, write_tables

ML_QUERY_NAMES = [
    name for name, query in QUERIES.items() if query.run.__module__ == learning.__name__
]


def test_queries_handle_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with ThreadPoolExecutor(max_workers=4) as pool:
        row_counts = pool.map(
            lambda query: len(query.run(spark, data_dir).collect()), QUERIES.values()
        )
    nonempty = {
        name: count for name, count in zip(QUERIES, row_counts, strict=True) if count
    }
    assert nonempty == {"metric_stats": 1}


@pytest.mark.parametrize("name", ML_QUERY_NAMES)
def test_models_return_finite_values_on_edge_case_data(spark, awkward_dir, name):
    rows = collect_rows(QUERIES[name].run(spark, awkward_dir))
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
