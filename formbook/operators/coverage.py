"""Approximate distinct counts of teams and matchups in the game history, using mergeable theta sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.sides import build_team_log

SKETCH_SCHEMA = "season int, games bigint, teams binary, matchups binary"

# A theta sketch keeps the 2^14 smallest hashes (128 KB): exact up to that cardinality, within about 1% above it.
_SKETCH_LG_K = 14


def season_sketches(games: DataFrame) -> DataFrame:
    """Compute each season's game count and theta sketches of its teams and unordered team pairs."""
    return (
        build_team_log(games)
        .groupBy("season")
        .agg(
            expr("count_if(side = 'home') as games"),
            expr(f"theta_sketch_agg(xxhash64(team), {_SKETCH_LG_K}) as teams"),
            expr(
                f"theta_sketch_agg(if(team < opponent, xxhash64(team, opponent), null), {_SKETCH_LG_K}) as matchups"
            ),
        )
    )


def coverage_by_season(sketches: DataFrame) -> DataFrame:
    """Estimate distinct teams and matchups, both per season and cumulatively."""
    seasons_sql = ", ".join(
        str(row.season) for row in sketches.select("season").collect()
    )
    sketch_cols = ("teams", "matchups")
    season_aggs = (
        f"max_by(theta_sketch_estimate({name}), season) as approx_{name}"
        for name in sketch_cols
    )
    cumulative_aggs = (
        f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_LG_K})) as approx_{name}_to_date"
        for name in sketch_cols
    )
    return (
        sketches.selectExpr(
            "*", f"explode(cast(array({seasons_sql}) as array<int>)) as through"
        )
        .filter("season <= through")
        .groupBy("through")
        .agg(
            *map(
                expr, ["max_by(games, season) as games", *season_aggs, *cumulative_aggs]
            )
        )
        .withColumnRenamed("through", "season")
    )
