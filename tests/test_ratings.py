"""Compare ratings with dense reference solutions, including with salted team keys and broadcast joins disabled."""

import random

import numpy as np
import pandas as pd
import pytest

from formbook import settings
from formbook.models.holdout import TrainingError
from formbook.plans import league
from formbook.ratings import bradley_terry, fixed_point, linear
from tests import by_hand
from tests.made_up import make_game, write_tables

KEY = ["season", "team"]


@pytest.fixture(scope="module")
def uneven_dir(tmp_path_factory):
    """Write a season with a high-degree team, ties, an unbeaten team and a disconnected pair, plus a tiny season."""
    rng = random.Random(5)
    matchups = [(2020, *rng.sample("ABCDEé", 2)) for _ in range(20)] + [
        (2020, team, "TOUR") for team in "AABCDEé"
    ]
    scores = [[7 * rng.randint(0, 3) for _ in range(2)] for _ in matchups]
    matchups += [
        (2020, "unbeaten", "A"),
        (2020, "x", "y"),
        (2020, "x", "A"),
        (2021, "A", "x"),
        (2021, "x", "A"),
    ]
    scores += [(9, 0), (3, 3), (3, float("nan")), (1, 0), (1, 5)]
    games = [
        make_game(
            f"g{i}", season, rng.choice([None, 1, 2, 2, 7]), None, home, away, *score
        )
        for i, ((season, home, away), score) in enumerate(
            zip(matchups, scores, strict=True)
        )
    ]
    return write_tables(tmp_path_factory.mktemp("uneven"), games=games + games[:3])


@pytest.fixture(scope="module")
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(settings.BLOCK_ROWS_KEY, "2")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(
    params=[("spark", "odd_dir"), ("small_tasks", "uneven_dir")], ids="-".join
)
def case(request):
    """Return a session, an input directory and the completed games in that directory."""
    session, data_dir = map(request.getfixturevalue, request.param)
    return session, data_dir, by_hand.table("results", data_dir)


def build_incidence_matrix(results: pd.DataFrame, teams: pd.Index) -> np.ndarray:
    """Return a game-by-team matrix with 1 for the home team and -1 for the away team."""
    matrix = np.zeros((len(results), len(teams)))
    for row, game in enumerate(results.itertuples()):
        matrix[row, teams.get_loc((game.season, game.home_team))] = 1
        matrix[row, teams.get_loc((game.season, game.away_team))] = -1
    assert np.abs(matrix).sum(axis=0).min() > 0
    return matrix


def test_long_chain_forms_one_connected_component(any_session, tmp_path):
    codes = [f"t{i:04}" for i in random.Random(2).sample(range(500), 500)]
    games = [
        make_game(home, 2020, 1, None, home, away, 1, 0)
        for home, away in zip(codes, codes[1:], strict=False)
    ]
    pools_df = league.rating_pools(any_session, write_tables(tmp_path, games=games))
    assert pools_df.groupBy("pool", "pool_teams", "pool_games").count().collect() == [
        ("t0000", 500, 499, 500)
    ]


def test_team_strength_model_requires_both_labels(spark, tmp_path):
    with pytest.raises(TrainingError, match="only one label"):
        league.team_strength_model(
            spark,
            write_tables(
                tmp_path, games=[make_game("g", 2020, 1, None, "A", "B", 1, 0)]
            ),
        )


def test_linear_ratings_are_accurate_for_high_degree_team(spark):
    """TOUR hosts each opponent once, beats the first by ten points and ties with all others."""
    num_games = 200_000
    results_df = spark.range(num_games).selectExpr(
        "2020 as season",
        "'TOUR' as home_team",
        "string(id) as away_team",
        "10D * int(id = 0) as home_score",
    )
    results_df = results_df.selectExpr("*", "0D as away_score")
    pagerank_row = (
        linear.compute_win_graph_pagerank(results_df).where("team = 'TOUR'").first()
    )
    assert pagerank_row.strength == pytest.approx(
        1.85 * (num_games + 1) / (num_games + 1.85), rel=0.0008
    )
    ratings = dict(
        linear.compute_adjusted_margins(results_df)
        .where("team in ('TOUR', '0')")
        .select("team", "rating")
        .collect()
    )
    assert ratings == pytest.approx(
        {"TOUR": 10 / (num_games + 2), "0": 5 / (num_games + 2) - 5}, abs=0.005
    )


def test_bradley_terry_is_accurate_for_high_degree_team(spark):
    """TOUR wins three of every four games, both home and away, each against a different opponent."""
    num_games = 40_000
    results_df = spark.range(num_games).selectExpr(
        "2020 as season",
        "if(id % 2 = 0, 'TOUR', string(id)) as home_team",
        "if(id % 2 = 0, string(id), 'TOUR') as away_team",
        "double((id % 2 = 0) = (id % 8 > 1)) as home_score",
        "0.5D as away_score",
    )
    # By symmetry, there are only three distinct strengths: TOUR, the teams it beat and the teams it lost to.
    design = np.array([[1, -1, 0], [1, 0, -1]])
    games = num_games * np.array([0.75, 0.25])
    wins = np.array([1, 0])
    expected = np.zeros(3)
    team_counts = np.array([1, *games])
    for _ in range(30):
        win_probs = by_hand.sigmoid(design @ expected)
        hessian = (design.T * games * win_probs * (1 - win_probs)) @ design + np.diag(
            team_counts
        )
        expected += np.linalg.solve(
            hessian, design.T @ (games * (wins - win_probs)) - team_counts * expected
        )
    ratings_df = (
        bradley_terry.fit_team_strengths(results_df)
        .where("team in ('TOUR', '2', '0')")
        .sort("team", ascending=False)
    )
    actual = ratings_df.select("strength", "home_advantage").collect()
    np.testing.assert_allclose(actual, np.outer(expected, [1, 0]), atol=0.003)


def test_anderson_acceleration_converges_quickly_on_ill_conditioned_system():
    rng = np.random.default_rng(1)
    adjacency = np.triu(rng.poisson(0.2, (60, 60)), 1)
    adjacency[0, 1] = 1_000_000
    adjacency += adjacency.T
    system = np.diag(adjacency.sum(axis=0) + 1) - adjacency
    margins = rng.normal(0, 30, 60)
    mixer, values, iterates, scaled_residuals = (
        fixed_point._AndersonMixer(),
        np.zeros(60),
        [],
        [],
    )
    for _ in range(59):
        residual = margins - system @ values
        if np.abs(residual).max() <= 1e-4:
            break
        iterates = [values + residual / system.diagonal(), *iterates][: mixer.depth]
        scaled_residuals = [residual / np.sqrt(system.diagonal()), *scaled_residuals][
            : mixer.depth
        ]
        weights = mixer.shares(
            [scaled_residuals[0] @ other for other in scaled_residuals]
        )
        values, scaled_residuals[0] = (
            weights @ history[: len(weights)]
            for history in (iterates, scaled_residuals)
        )
        iterates[0] = values
    assert np.abs(residual).max() <= 1e-4
    np.testing.assert_allclose(values, np.linalg.solve(system, margins), atol=1e-4)
