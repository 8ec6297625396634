"""Test that sketches and randomized estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from formbook.models.isotonic import calibration_maps
from formbook.operators.coverage import coverage_by_season, season_sketches
from formbook.plans import league
from formbook.workspace import materialize, create_literal_df
from tests import by_hand
from tests.made_up import make_game, write_tables


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def held_out(data_dir):
    return by_hand.split(by_hand.table("scored_history", data_dir))[1]


def test_approx_counts_are_accurate_and_independent_of_team_order_and_partitioning(
    spark,
):
    def estimate_coverage(num_partitions, team_col, opponent_col):
        games_df = spark.range(0, 200_000, 1, num_partitions).selectExpr(
            "int(2020 + id % 2) as season",
            f"string(id) as {team_col}",
            f"string(id + 1) as {opponent_col}",
            "0D as home_score",
            "0D as away_score",
        )
        return sorted(
            coverage_by_season(materialize(season_sketches(games_df))).collect()
        )

    estimates = estimate_coverage(1, "home_team", "away_team")
    assert estimates[1] == pytest.approx(
        (2021, 100_000, 200_000, 100_000, 200_001, 200_000), rel=0.03
    )
    assert estimate_coverage(7, "away_team", "home_team") == estimates


def test_new_season_reuses_stored_sketches_without_historical_games(
    spark, tmp_path, folder
):
    for season, away_team in [(2020, "B"), (2021, "C")]:
        input_dir = write_tables(
            tmp_path / away_team,
            games=[make_game("g", season, 1, None, "A", away_team)],
        )
        rows = league.approx_distinct_matchups(
            spark, input_dir, seasons=[season], output_dir=folder.path
        ).collect()
    assert sorted(rows) == [(2020, 1, 2, 1, 2, 1), (2021, 1, 2, 1, 3, 2)]


def reference_isotonic_regression(games: np.ndarray, wins: np.ndarray) -> list[float]:
    """Fit each point by the max-min formula: the max over starts of the min mean of an interval containing it."""
    games, wins, num_points = (
        np.append(0, np.cumsum(games)),
        np.append(0, np.cumsum(wins)),
        len(games),
    )

    def min_interval_mean(start: int, point: int) -> float:
        return (
            (wins[point + 1 :] - wins[start]) / (games[point + 1 :] - games[start])
        ).min()

    return [
        max(min_interval_mean(start, point) for start in range(point + 1))
        for point in range(num_points)
    ]


def test_calibration_preserves_long_monotonic_curve(cramped):
    rows = [
        ("f", wins / 80, int(index < wins)) for wins in range(81) for index in range(80)
    ]
    calibration_df = calibration_maps(
        create_literal_df(cramped, rows, "name string, p_home double, home_win int"),
        "name",
    )
    assert sorted(row.calibrated_p for row in calibration_df.collect()) == [
        wins / 80 for wins in range(81)
    ]


def test_calibration_pools_adjacent_violators_across_blocks(any_session):
    rng = np.random.default_rng(4)
    probabilities = rng.integers(0, 301, 900) / 300
    outcomes = {
        "sound": rng.random(900) < probabilities,
        "backwards": rng.random(900) > probabilities,
    }
    rows = [
        (name, float(p), int(won))
        for name, wins in outcomes.items()
        for p, won in zip(probabilities, wins, strict=True)
    ]
    calibration_df = calibration_maps(
        create_literal_df(
            any_session, rows, "name string, p_home double, home_win int"
        ),
        "name",
    )
    for _, curve in calibration_df.toPandas().sort_values("p_home").groupby("name"):
        assert curve.games.sum() == 900
        np.testing.assert_allclose(
            curve.calibrated_p,
            reference_isotonic_regression(curve.games, curve.home_wins),
        )
