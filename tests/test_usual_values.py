"""Tests that per-station feature statistics are exact, even for stations too large for one task."""

from random import Random

import pytest

from aneroid.models.anomalies import fit_feature_stats
from tests.support import assert_same_rows, at, make_df, make_reading, collect_rows


def centre_and_spread(values: list[float]) -> tuple[float, float]:
    p16, median, p84 = (
        sorted(values)[-(-p * len(values) // 100) - 1] for p in (16, 50, 84)
    )
    return median, max((p84 - p16) / 2, 0.1)


@pytest.mark.parametrize("crowd", [0, 900], ids=["even fleet", "heavy station"])
def test_fit_feature_stats_explodes_features_only_for_skewed_stations(
    spark, capsys, crowd
):
    rng = Random(0)
    rows = [
        make_reading(
            n,
            at(n),
            rng.randrange(9000) / 1000,
            station_id,
            am2302_temp=rng.randrange(90) / 10,
        )
        for n, station_id in enumerate([*range(100)] * 7 + [0] * crowd)
    ]
    null_rows = [make_reading(-1, at(0), None, 0), make_reading(-2, at(0), None, 500)]
    stats_df = fit_feature_stats(make_df(spark, "readings", rows + null_rows))
    stats_df.explain()
    assert ("Generate" in capsys.readouterr().out) == bool(crowd)
    expected = []
    for station_id in range(100):
        station_rows = [row for row in rows if row["station_id"] == station_id]
        temp_stats = centre_and_spread([row["ds1820_temp"] for row in station_rows])
        bias_stats = centre_and_spread(
            [row["am2302_temp"] - row["ds1820_temp"] for row in station_rows]
        )
        expected.append((station_id, *temp_stats, *bias_stats, None, None))
    columns = [f"{name}{index}" for index in (0, 5, 4) for name in ("centre", "spread")]
    assert_same_rows(collect_rows(stats_df, "station_id", *columns), expected)
