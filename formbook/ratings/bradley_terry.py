"""Bradley-Terry model with home advantage, estimating team strengths from wins and losses only.

There is one coefficient per team and season, too many for Spark ML, which keeps them all on one machine.
For a fixed home advantage the seasons are independent, so they are solved like the other ratings.
An outer root search adjusts the advantage until expected home wins match observed home wins.
"""

import math
from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from formbook.models.holdout import TrainingError
from formbook.operators.league import records_by_opponent
from formbook.ratings.blocks import Blocks
from formbook.ratings.fixed_point import ConvergenceError
from formbook.ratings.graph import Graph
from formbook.schema import TEAM_SEASON_KEYS
from formbook.workspace import create_empty_df

MAX_SEARCH_STEPS = 100


def fit_team_strengths(results: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Fit a strength per season and team, plus a global home advantage, in log odds.

    Minimizes the total log loss of the home-win label plus an L2 penalty of half the sum of squared strengths.
    """
    # The label is the home win, so a tie counts as a success for the away team.
    pairings = records_by_opponent(
        results,
        visits="count_if(side = 'away')",
        home_wins="count_if(side = 'home' and win = 1)",
        successes="count_if(if(side = 'home', win = 1, margin >= 0))",
    ).drop("wins", "losses", "margin")
    with Graph(
        pairings,
        "sum(games) as games",
        "sum(home_wins) as home_wins",
        "sum(successes) as constant",
        "1 as diagonal",
    ) as graph:
        num_games, home_wins = graph.teams.selectExpr(
            "sum(games) div 2", "sum(home_wins)"
        ).first()
        if not num_games:
            schema = "season int, team string, games long, strength double, home_advantage double"
            return create_empty_df(results.sparkSession, schema)
        if home_wins in (0, num_games):
            raise TrainingError(
                "the games have only one label, so the home advantage would be infinite"
            )
        with Blocks(graph, "games", "visits") as blocks:
            strengths, advantage = _solve_home_advantage(
                blocks,
                home_wins,
                math.log(home_wins / (num_games - home_wins)),
                tolerance,
            )
    return strengths.selectExpr(
        *TEAM_SEASON_KEYS,
        "games",
        "value as strength",
        f"{advantage!r}D as home_advantage",
    )


def _solve_home_advantage(
    blocks: Blocks, home_wins: int, advantage: float, tolerance: float
) -> tuple[DataFrame, float]:
    """Apply the secant method to observed minus expected home wins, which decreases as the advantage increases."""
    initial_state = blocks.nodes.withColumn("value", lit(0.0))
    prev_solution = None
    prev_point = None
    for _ in range(MAX_SEARCH_STEPS):
        terms_fn = partial(_compute_equation_terms, advantage)
        solution = blocks.solve(
            initial_state,
            terms_fn,
            tolerance,
            max_step=1.0,
            tallies=("home_expected", "home_variance"),
        )
        if prev_solution:
            prev_solution.discard()
        residual, variance = solution.rows.selectExpr(
            f"{home_wins} - sum(home_expected)", "sum(home_variance)"
        ).first()
        # The residual's rate of decrease would equal the variance if the strengths did not absorb part of each change.
        secant_slope = (
            (prev_point[1] - residual) / (advantage - prev_point[0])
            if prev_point
            else variance
        )
        step = residual / (secant_slope if 0 < secant_slope < variance else variance)
        if abs(step) <= (tolerance if prev_point else tolerance / 1000):
            return blocks.teams_with(solution), advantage
        prev_point = (advantage, residual)
        advantage = advantage + min(max(step, -1), 1)
        initial_state = solution.rows.select(*initial_state.columns)
        prev_solution = solution
    raise ConvergenceError(
        f"the home advantage did not settle in {MAX_SEARCH_STEPS} steps"
    )


def _compute_equation_terms(
    advantage: float,
    pairs: Mapping[str, np.ndarray],
    own: np.ndarray,
    opposing: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute the per-pairing terms of the optimality condition: strength = observed - expected successes.

    For a fixed advantage, the L2 penalty bounds every strength's error by the largest equation residual (``gap``).
    """
    home_games = pairs["visits"]
    away_games = pairs["games"] - pairs["visits"]
    home_prob, away_prob = (
        (1 + np.tanh((own - opposing + offset) / 2)) / 2
        for offset in (advantage, -advantage)
    )
    home_variance = home_games * home_prob * (1 - home_prob)
    variance = home_variance + away_games * away_prob * (1 - away_prob)
    return {
        "pull": -home_games * home_prob - away_games * away_prob,
        "coupling": variance,
        "stiffness": variance,
        "home_expected": home_games * home_prob,
        "home_variance": home_variance,
    }
