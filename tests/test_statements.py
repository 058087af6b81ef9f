"""Check that each predefined query with a reference SQL statement returns the same result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from aneroid.plans.collector import (
    COLLECTED_READINGS_SQL,
    INSERTED_UPLOADS_SQL,
    sql_insert,
    stream_collector,
)
from aneroid.plans.index import QUERIES
from aneroid.plans.uploads import APPENDED_UPLOADS_SQL, readings_append
from tests.support import assert_matches_sql, sql_rows

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.fixture(scope="module", params=["fleet_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since planning dominates runtime on small tables."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query_matches_its_statement
    }

    def run_query(name: str):
        return QUERIES[name].run(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_query, name)
        for name in QUERIES_WITH_SQL
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_statement(results, data_dir, name):
    result = results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, QUERIES[name].sql, data_dir)


def test_appended_uploads_match_reference_sql(spark, data_dir):
    appended = readings_append(spark, data_dir).toArrow()
    assert_matches_sql(
        appended.drop(["id", "created_at"]), APPENDED_UPLOADS_SQL, data_dir
    )
    [(max_id,)] = sql_rows("SELECT max(id) FROM readings", data_dir)
    rows = appended.to_pylist()
    assert sorted(row["id"] for row in rows) == list(
        range(max_id + 1, max_id + 1 + len(rows))
    )
    assert all(
        row["created_at"] and row["received_at"] in (None, row["created_at"])
        for row in rows
    )


def test_collected_readings_match_reference_sql(spark, fleet_dir):
    collected = stream_collector(spark, fleet_dir).toArrow()
    assert_matches_sql(collected.drop(["id"]), COLLECTED_READINGS_SQL, fleet_dir)
    assert len(collected["id"].unique()) == len(collected)
    origins = collected.sort_by("id")["origin"].to_pylist()
    assert "history" not in origins[origins.count("history") :]


def test_inserted_uploads_match_reference_sql(spark, data_dir):
    inserted = sql_insert(spark, data_dir).toArrow()
    assert_matches_sql(
        inserted.drop(["id", "created_at"]), INSERTED_UPLOADS_SQL, data_dir
    )
    [(max_id,)] = sql_rows("SELECT max(id) FROM readings", data_dir)
    rows = inserted.to_pylist()
    assert sorted(row["id"] for row in rows) == list(
        range(max_id + 1, max_id + 1 + len(rows))
    )
    assert all(row["received_at"] in (None, row["created_at"]) for row in rows)
    [default_created_at] = {
        row["created_at"] for row in rows if row["received_at"] is None
    }
    assert default_created_at is not None
