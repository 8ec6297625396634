"""Ratings computed by solving a linear system with one equation per team and season."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.keys import lookup_join
from formbook.operators.league import records_by_opponent
from formbook.ratings.blocks import Blocks
from formbook.ratings.graph import Graph
from formbook.schema import TEAM_SEASON_KEYS

# PageRank damping factor: the fraction of a team's strength propagated to the teams that beat it.
DAMPING = 0.85


def compute_adjusted_margins(results: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fit ratings whose differences best explain the margins, using least squares with a ridge penalty of 1.

    The penalty makes every row of the system sum to 1, so each rating's error is bounded by the
    largest residual, and ``tolerance`` is in points.
    """
    agg_exprs = (
        "sum(games) as games",
        "sum(games) + 1 as diagonal",
        "sum(margin) as constant",
    )
    with Graph(
        records_by_opponent(results).drop("wins", "losses"), *agg_exprs
    ) as graph:
        solution = _solve_linear_system(graph, "games", tolerance)
    return solution.selectExpr(
        *TEAM_SEASON_KEYS, "games", "constant / games as pdpg", "value as rating"
    )


def compute_win_graph_pagerank(
    results: DataFrame, tolerance: float = 0.0008
) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, normalized to a mean of 1 per season.

    Redistributing the rank of dangling nodes (unbeaten teams) only rescales the solution, so the iteration
    omits it and the final normalization restores it. With all constants at 1, the largest residual bounds
    the relative error of each value and of their mean, so ``tolerance`` bounds the result's relative error.
    """
    # Solve for each team's strength per loss, which is the amount it propagates for each lost game.
    agg_exprs = (
        "sum(wins) as wins",
        "sum(losses) as losses",
        "greatest(sum(losses), 1) as diagonal",
        "1D as constant",
    )
    with Graph(
        records_by_opponent(results).drop("games", "margin"), *agg_exprs
    ) as graph:
        strength_per_loss = _solve_linear_system(
            graph, "losses", tolerance / (2 + tolerance), DAMPING
        )
    solution = strength_per_loss.withColumn("value", expr("value * diagonal"))
    season_means = solution.groupBy("season").agg(expr("avg(value) as mean"))
    return lookup_join(solution, season_means, ["season"]).selectExpr(
        *TEAM_SEASON_KEYS, "wins", "losses", "value / mean as strength"
    )


def _solve_linear_system(
    graph: Graph, weight_col: str, tolerance: float, factor: float = 1.0
) -> DataFrame:
    """Solve for each team's ``value`` so that no equation's absolute residual exceeds ``tolerance``.

    The equation is ``diagonal * value = constant + factor * sum(weight * opponent_value)``, where ``diagonal`` and
    ``constant`` are per-team aggregates, and the weight is ``weight_col`` on the edge from the opponent to the team.
    """

    def compute_edge_terms(
        edges: Mapping[str, np.ndarray],
        own_values: np.ndarray,
        opponent_values: np.ndarray,
    ) -> dict[str, np.ndarray]:
        coupling = factor * edges[weight_col]
        return {
            "pull": coupling * opponent_values,
            "coupling": coupling,
            "stiffness": np.zeros_like(own_values),
        }

    with Blocks(graph, weight_col) as blocks:
        initial_state = blocks.nodes.selectExpr("*", "constant / diagonal as value")
        return blocks.teams_with(
            blocks.solve(initial_state, compute_edge_terms, tolerance)
        )
