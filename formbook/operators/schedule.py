"""Typing, filtering and dating a schedule of games."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from formbook.functions.times import week_calendar
from formbook.operators.columns import number_column, time_column
from formbook.operators.keys import drop_exact_duplicates
from formbook.schema import (
    GAME_KEYS,
    LABEL,
    TIME_COLUMN_ALIASES,
    find_first_column,
    require_columns,
)

log = logging.getLogger(__name__)

REGULAR_SEASON = "REG"
GAME_TYPES = ("PRE", REGULAR_SEASON, "POST")
SCORE_COLUMNS = ("home_score", "away_score")


def normalize_games(
    raw: DataFrame, keep: Sequence[str] = (), time_format: str | None = None
) -> DataFrame:
    """A provider's schedule under fixed names and types, with the columns in ``keep`` unchanged.

    Repeated rows stay. A schedule without a ``game_type`` column holds regular-season games only.
    """
    require_columns(raw, (*GAME_KEYS, *SCORE_COLUMNS, *keep), "the schedule")
    return raw.select(
        expr("cast(game_id as string) as game_id"),
        expr("try_cast(season as int) as season"),
        expr("try_cast(try_cast(week as double) as int) as week"),
        (
            "game_type"
            if "game_type" in raw.columns
            else lit(REGULAR_SEASON).alias("game_type")
        ),
        time_column(
            raw, find_first_column(raw, TIME_COLUMN_ALIASES), time_format
        ).alias("game_time"),
        expr("cast(home_team as string) as home_team"),
        expr("cast(away_team as string) as away_team"),
        *(number_column(raw, score).alias(score) for score in SCORE_COLUMNS),
        *keep,
    )


def deduplicate_games(games: DataFrame) -> DataFrame:
    """One row per game. Later filters on season, type or team still reach the scan."""
    return drop_exact_duplicates(games, "game_id", "season")


def regular_season(games: DataFrame) -> DataFrame:
    """The games whose type is exactly ``REG``."""
    return games.filter(f"game_type = '{REGULAR_SEASON}'")


def played(games: DataFrame) -> DataFrame:
    """The games that have both scores."""
    return games.filter("home_score is not null and away_score is not null")


def filter_timed_games(games: DataFrame) -> DataFrame:
    """The games whose start is known."""
    return games.filter("game_time is not null")


def filter_seasons(rows: DataFrame, seasons: Collection[int] | None) -> DataFrame:
    """The rows of the given seasons; ``None`` stands for all."""
    if seasons is None:
        return rows
    return rows.filter(
        f"season in ({', '.join(f'{season:d}' for season in seasons) or 'null'})"
    )


def collect_seasons(rows: DataFrame) -> list[int]:
    """The seasons that occur: a short list, however many rows there are."""
    return sorted(row.season for row in rows.select("season").distinct().collect())


def filter_week(games: DataFrame, season: int, week: int) -> DataFrame:
    """The games of one week. Apply it after computing form, which needs the other weeks."""
    return games.filter(f"season = {season:d} and week = {week:d}")


def get_week_with_history(games: DataFrame, season: int, week: int) -> DataFrame:
    """Each regular-season game of a season once, with ``is_target`` true for those of the week.

    A game without a week is history but never a target, and neither is a preseason game of the same number.
    """
    history = deduplicate_games(
        filter_seasons(regular_season(games), [season]).drop("game_type")
    )
    return history.withColumn("is_target", expr(f"week <=> {week:d}"))


def with_label(games: DataFrame) -> DataFrame:
    """Add ``home_win``: 1 for a strictly greater home score, else 0, also for unplayed games."""
    return games.withColumn(LABEL, expr("if(home_score > away_score, 1, 0)"))


def needs_fallback_calendar(games: DataFrame, per_season: bool = False) -> Column:
    """The condition that a game belongs to a schedule without any readable date.

    One readable date switches the fallback off, because real and stand-in dates can't be compared.
    With ``per_season`` every season is a schedule of its own. The check runs at once, so make it
    before ``distinct_games``, where it is a mere scan.
    """
    if not per_season:
        if undated := filter_timed_games(games).isEmpty():
            log.warning(
                "no game time is readable, so games are dated by their week; is the time format right?"
            )
        return lit(undated)
    counts = games.groupBy("season").agg(expr("count(game_time) as dated"))
    if undated := sorted(row.season for row in counts.filter("dated = 0").collect()):
        log.warning(
            "no game time of the seasons %s is readable, so their games are dated by their week",
            undated,
        )
    return col("season").isin(undated)


def with_fallback_calendar(games: DataFrame, needed: Column) -> DataFrame:
    """Where ``needed``, date games by season and week. ``time_source`` tells where a time came from."""
    calendar = week_calendar(col("season"), col("week"))
    own_source = expr("if(game_time is null, 'none', 'gameday')")
    return games.withColumns(
        {
            "game_time": when(needed, calendar).otherwise(col("game_time")),
            "time_source": when(needed, "calendar").otherwise(own_source),
        }
    )
