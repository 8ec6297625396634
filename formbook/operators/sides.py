"""Reshape between one row per game and one row per (game, team)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.keys import lookup_join, with_bloom_flag

SIDES = ("home", "away")

# Sort order for a team's games: by time (nulls last), then home before away, then by ID.
GAME_ORDER = ("game_time is null", "game_time", "side = 'away'", "game_id")
GAME_SORT_KEY = "struct({} as untimed, {}, {} as away, {})".format(*GAME_ORDER)


def build_team_log(games: DataFrame) -> DataFrame:
    """Unpivot each game into a home team row and an away team row in a single pass over ``games``.

    A win requires both scores to be non-null. The margin treats a null score as 0, so it is never null.
    Columns other than the teams and scores are copied to both rows.
    """
    side_structs = (
        f"struct('{side}' as side, {side}_team as team, {other_side}_team as opponent, "
        f"{side}_score as points_for, {other_side}_score as points_against)"
        for side, other_side in (SIDES, reversed(SIDES))
    )
    return (
        games.selectExpr("*", f"inline(array({', '.join(side_structs)}))")
        .drop("home_team", "away_team", "home_score", "away_score")
        .selectExpr(
            "*",
            "if(points_for > points_against, 1, 0) as win",
            "coalesce(points_for, 0) - coalesce(points_against, 0) as margin",
        )
    )


def pivot_by_game(
    team_log: DataFrame, shared_cols: Sequence[str], side_exprs: Mapping[str, str]
) -> DataFrame:
    """Pivot a team log to one row per game without a join.

    ``shared_cols`` lists the columns, besides ``game_id`` and ``season``, that are equal on both rows. Each
    ``name: expression`` entry in ``side_exprs`` produces ``home_<name>`` and ``away_<name>``. The result is
    partitioned by the join keys for betting lines, and includes the teams if the log has an ``opponent`` column.
    """
    team_sides = SIDES if "opponent" in team_log.columns else ()
    team_cols = (
        expr(f"if(side = '{side}', team, opponent) as {side}_team")
        for side in team_sides
    )
    aggs = (
        expr(f"max(if(side = '{side}', {expression}, null)) as {side}_{name}")
        for side in SIDES
        for name, expression in side_exprs.items()
    )
    return (
        team_log.repartition("game_id", "season")
        .groupBy("game_id", "season", *shared_cols, *team_cols)
        .agg(*aggs)
    )


def join_sides(games: DataFrame, team_lookup: DataFrame) -> DataFrame:
    """Join a lookup table keyed by team or (season, team) twice, as ``home_*`` and ``away_*`` columns."""
    season_key = ["season"] if "season" in team_lookup.columns else []
    for side in SIDES:
        prefixed_cols = (
            f"{name} as {side}_{name}"
            for name in team_lookup.columns
            if name != "season"
        )
        games = lookup_join(
            games,
            team_lookup.selectExpr(*season_key, *prefixed_cols),
            [*season_key, f"{side}_team"],
        )
    return games


def with_team_prefilter_flag(
    games: DataFrame, teams: DataFrame, flag_col: str
) -> DataFrame:
    """Flag games that match ``teams`` by team or (season, team). The Bloom filter allows false positives."""
    season = ["season"] if "season" in teams.columns else []
    for side in SIDES:
        games = with_bloom_flag(
            games,
            [*season, f"{side}_team"],
            teams.select(*season, "team"),
            f"_{side}_passes",
        )
    return games.withColumn(flag_col, expr("_home_passes or _away_passes")).drop(
        "_home_passes", "_away_passes"
    )


def explode_teams(games: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each game into one row per team, selecting ``keep_cols`` followed by ``team``."""
    return games.selectExpr(*keep_cols, "explode(array(home_team, away_team)) as team")


def prefilter_games_by_teams(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Bloom-filter games by team or (season, team) without shuffling them. False positives may remain."""
    return (
        with_team_prefilter_flag(games, teams, "_involved")
        .filter("_involved")
        .drop("_involved")
    )
