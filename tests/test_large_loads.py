"""Large loads avoid shuffling most of a table. All attempts and spool lines are synthetic."""

import json
from datetime import datetime
from unittest.mock import patch

from aneroid.jobs import spool
from aneroid.schemas import CYCLE_KEY
from aneroid.sources import keys
from tests.support import (
    make_cycle_attempts,
    make_df,
    count_shuffles_with_column,
    sorted_rows,
)


def make_spool_df(spark, attempt_rows: list[dict]):
    json_lines = [json.dumps(row, default=datetime.isoformat) for row in attempt_rows]
    spool_rows = [
        dict(line_id=n, file_id=1, line_no=n, line_text=text)
        for n, text in enumerate(json_lines)
    ]
    return make_df(spark, "spool_lines", spool_rows)


def test_key_set_above_broadcast_threshold_prefilters_and_matches_exactly(
    spark, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_ROWS", 100)
    stored_df = spark.range(5000).selectExpr(
        "nullif(id % 7, 6) AS station_id", "id AS cycle_id"
    )
    key_set = keys.KeySet(stored_df.filter("cycle_id % 20 = 0"), CYCLE_KEY)
    duplicated_df = stored_df.union(stored_df)
    predicate = "cycle_id % 20 = 0 AND station_id IS NOT NULL"
    assert sorted_rows(key_set.among(duplicated_df)) == sorted_rows(
        duplicated_df.filter(predicate)
    )
    assert sorted_rows(key_set.removed_from(duplicated_df)) == sorted_rows(
        duplicated_df.filter(f"NOT ({predicate})")
    )
    assert key_set._sifted(stored_df)[0].count() < 400


def test_attempts_are_shuffled_once_on_write_and_not_on_merge(spark, warehouse):
    attempts = make_df(spark, "attempts", make_cycle_attempts(1, ["a", None]) * 2)
    lines = make_spool_df(spark, make_cycle_attempts(1, ["a", "b", "c"]))
    assert (
        count_shuffles_with_column(
            "payload", lambda: spool.store_attempts(warehouse, attempts)
        )
        == 1
    )
    # Only quarantined lines and changed rows are repartitioned by date, not the stored attempts.
    assert (
        count_shuffles_with_column("date", lambda: spool.merge_spool(warehouse, lines))
        == 2
    )
    merged = sorted_rows(warehouse.attempts.read(), "payload", "merge_action")
    assert merged == [("a", "kept"), ("b", "updated"), ("c", "inserted")]


def test_initial_backfill_cleans_attempts_without_lookup_join(spark, warehouse, capsys):
    attempts = make_df(
        spark,
        "attempts",
        make_cycle_attempts(1, [20], [20]) + make_cycle_attempts(2, [20], [20], [20]),
    )
    with patch.object(
        spool, "attempts_to_daily", wraps=spool.attempts_to_daily
    ) as pipeline_spy:
        report_df = spool.backfill(
            warehouse,
            attempts,
            make_spool_df(spark, make_cycle_attempts(1, [], [], [20])),
        )
    pipeline_spy.call_args.args[1].explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted_rows(report_df, "stored_before", "stored_cycles") == [(1, 2)]
