"""Betting lines. A negative spread favors the home team."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.columns import number_column
from formbook.operators.keys import drop_conflicting_rows, lookup_join
from formbook.operators.schedule import filter_seasons, with_label
from formbook.operators.sides import build_team_log
from formbook.schema import (
    LINE_KEYS,
    SPREAD_COLUMN_ALIASES,
    TEAM_SEASON_KEYS,
    find_first_column,
    require_columns,
)

FAVORITE_BY_NAME = "if(team_favorite_id = home_team, 1, 0)"
FAVORITE_BY_SIGN = "if(spread_line < 0, 1, 0)"


def get_line_keys(lines: DataFrame) -> list[str]:
    """Return the join keys present in ``lines``. A provider may omit the season."""
    return [name for name in LINE_KEYS if name in lines.columns]


def cast_line_keys(raw_lines: DataFrame) -> DataFrame:
    """Cast ``game_id``, which may arrive as a number, to string and ``season``, if present, to int."""
    require_columns(raw_lines, ["game_id"], "the table of betting lines")
    cast_exprs = {
        "game_id": "cast(game_id as string)",
        "season": "try_cast(season as int)",
    }
    return raw_lines.withColumns(
        {name: expr(cast_exprs[name]) for name in get_line_keys(raw_lines)}
    )


def filter_lines_by_season(
    lines: DataFrame | None, seasons: Collection[int] | None
) -> DataFrame | None:
    """Filter lines to the given seasons if they have a ``season`` column."""
    return (
        filter_seasons(lines, seasons)
        if lines is not None and "season" in lines.columns
        else lines
    )


def normalize_lines(raw_lines: DataFrame) -> DataFrame:
    """Select and cast the keys, plus ``spread_line`` and ``team_favorite_id`` if the provider sends them."""
    value_columns = []
    if spread_column := find_first_column(raw_lines, SPREAD_COLUMN_ALIASES):
        value_columns.append(
            number_column(raw_lines, spread_column).alias("spread_line")
        )
    if "team_favorite_id" in raw_lines.columns:
        value_columns.append(
            expr("cast(team_favorite_id as string) as team_favorite_id")
        )
    return cast_line_keys(raw_lines).select(*get_line_keys(raw_lines), *value_columns)


def with_all_line_columns(lines: DataFrame) -> DataFrame:
    """Add any missing value columns to normalized lines as typed nulls."""
    column_types = {"spread_line": "double", "team_favorite_id": "string"}
    value_exprs = (
        name if name in lines.columns else f"cast(null as {dtype}) as {name}"
        for name, dtype in column_types.items()
    )
    return lines.selectExpr(*get_line_keys(lines), *value_exprs)


def summarize_line_versions(lines: DataFrame) -> DataFrame:
    """Count source rows and distinct line versions per game, keeping the line if there is only one version."""
    return (
        with_all_line_columns(lines)
        .groupBy(*LINE_KEYS, "spread_line", "team_favorite_id")
        .agg(expr("count(1) as copies"))
        .groupBy(*LINE_KEYS)
        .agg(
            expr("if(count(1) = 1, max(spread_line), null) as spread_line"),
            expr("if(count(1) = 1, max(team_favorite_id), null) as team_favorite_id"),
            expr("sum(copies) as source_rows"),
            expr("count(1) as versions"),
        )
    )


def with_market_features(games: DataFrame, lines: DataFrame | None) -> DataFrame:
    """Add ``spread_line`` and ``home_favorite``. Conflicting lines for a game are treated as missing.

    The input schemas determine the rules for the whole table. The spread comes from the lines, falling
    back to the schedule's own ``spread_line``. The favorite is ``team_favorite_id`` or, if that column
    is absent, the side that the spread favors.
    """
    if lines is not None and not set(lines.columns) <= set(LINE_KEYS):
        if "spread_line" in lines.columns:
            games = games.drop("spread_line")
        games = games.join(
            drop_conflicting_rows(lines, get_line_keys(lines)),
            get_line_keys(lines),
            "left",
        )
    if "spread_line" not in games.columns:
        games = games.withColumn("spread_line", expr("cast(null as double)"))
    favorite_expr = (
        FAVORITE_BY_NAME if "team_favorite_id" in games.columns else FAVORITE_BY_SIGN
    )
    return games.withColumn("home_favorite", expr(favorite_expr))


def join_raw_lines(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join ``games`` to all of their lines, without resolving conflicts, and apply both favorite rules.

    Spark splits skewed partitions on either side of an inner join, but not on the right side of a left join,
    so this uses an inner join and unions in the games without a line.
    """
    games = games.select("game_id", "home_team")
    matched = lookup_join(games, with_all_line_columns(lines), ["game_id"], "inner")
    unmatched = lookup_join(
        games, lines.select("game_id").distinct(), ["game_id"], "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        "game_id",
        "home_team",
        "spread_line",
        "team_favorite_id",
        f"{FAVORITE_BY_NAME} as favorite_by_name",
        f"{FAVORITE_BY_SIGN} as favorite_by_sign",
    )


def _compute_cover_margins(results: DataFrame, lines: DataFrame) -> DataFrame:
    """Return played games that have a spread, with the home team's margin against the spread."""
    games_with_spread = with_market_features(
        results, with_all_line_columns(lines)
    ).filter("spread_line is not null")
    return games_with_spread.selectExpr(
        "*", "home_score - away_score + spread_line as home_cover"
    )


def compute_baseline_accuracy(results: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the per-season accuracy of picking the home team, the named favorite or the spread favorite."""
    return (
        with_label(_compute_cover_margins(results, lines))
        .groupBy("season")
        .agg(
            expr("count(1) as games"),
            expr("avg(home_win) as home_accuracy"),
            expr(f"avg(int({FAVORITE_BY_NAME} = home_win)) as named_accuracy"),
            expr(f"avg(int({FAVORITE_BY_SIGN} = home_win)) as sign_accuracy"),
            expr("avg(abs(home_cover)) as spread_mae"),
        )
    )


def compute_cover_records(results: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the record against the spread and the mean cover margin per season and team."""
    return (
        build_team_log(_compute_cover_margins(results, lines))
        .selectExpr(
            *TEAM_SEASON_KEYS, "if(side = 'home', home_cover, -home_cover) as cover"
        )
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            expr("count_if(cover > 0) as covers"),
            expr("count_if(cover = 0) as pushes"),
            expr("count_if(cover < 0) as misses"),
            expr("avg(cover) as mean_cover_margin"),
        )
    )
