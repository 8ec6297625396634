"""Rating pools: connected components of the matchup graph. Ratings are comparable only within a pool."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.components import component_roots
from formbook.operators.keys import lookup_join
from formbook.operators.league import records_by_opponent
from formbook.schema import TEAM_SEASON_KEYS
from formbook.workspace import ScratchTable, materialize


def find_rating_pools(results: DataFrame) -> DataFrame:
    """Return each team's pool per season, labeled by its smallest team code, with the pool's team and game counts."""
    endpoint_exprs = (
        "struct(season, team) as node",
        "struct(season, opponent as team) as other",
    )
    with (
        ScratchTable(
            records_by_opponent(results).selectExpr(*endpoint_exprs, "games")
        ) as edges,
        component_roots(edges.filter("node < other")) as roots,
    ):
        game_counts = edges.groupBy("node").agg(expr("sum(games) as games"))
        members = materialize(
            game_counts.join(roots, "node").selectExpr(
                "node.*", "root.team as root", "games"
            )
        )
    pools = members.groupBy("season", "root").agg(
        expr("min(team) as pool"),
        expr("count(1) as pool_teams"),
        expr("sum(games) div 2 as pool_games"),
    )
    return lookup_join(members, pools, ["season", "root"]).select(
        *TEAM_SEASON_KEYS, "pool", "pool_teams", "pool_games"
    )
