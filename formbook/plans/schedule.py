"""Schedule views: game filters, start times, outcome labels and train/validation splits."""

from pyspark.sql import DataFrame, SparkSession

from formbook.models import holdout
from formbook.operators import schedule
from formbook.operators.sides import build_team_log
from formbook.schema import GAME_KEYS, LABEL
from formbook.settings import (
    CURRENT_SEASON,
    FIRST_SEASON,
    HELD_OUT_SEASONS,
    LAST_SEASON,
    season_range,
)
from formbook.sources.inputs import Inputs


def regular_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated regular-season games."""
    return Inputs(spark, data_dir).regular_games.select(
        *GAME_KEYS, "game_time", *schedule.SCORE_COLUMNS
    )


def week_slice(
    spark: SparkSession, data_dir: str, *, season: int = CURRENT_SEASON, week: int = 1
) -> DataFrame:
    """Return the season's games used to predict a week, with that week's games flagged as ``is_target``."""
    return schedule.get_week_with_history(
        Inputs(spark, data_dir).games, season, week
    ).select(*GAME_KEYS, "is_target")


def outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the binary home-win label to each regular-season game."""
    return schedule.with_label(Inputs(spark, data_dir).regular_games).select(
        "game_id", *schedule.SCORE_COLUMNS, LABEL
    )


def resolve_game_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each game's start time from whichever time column the provider sends; null if unparseable."""
    return schedule.deduplicate_games(
        Inputs(spark, data_dir).games.select("game_id", "season", "game_time")
    )


def fallback_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's start time and whether it is original, imputed or unknown.

    Form and rest features need ordered games, so a season with no parseable dates gets them from its week numbers.
    """
    games = Inputs(spark, data_dir).games.select(
        "game_id", "season", "week", "game_time"
    )
    return schedule.with_fallback_calendar(
        schedule.deduplicate_games(games),
        schedule.needs_fallback_calendar(games, per_season=True),
    )


def team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the schedule into two rows per game, one for each team.

    Points, win and margin are from that team's perspective, so home and away games can be aggregated together.
    """
    team_log = build_team_log(
        schedule.deduplicate_games(Inputs(spark, data_dir).games.drop("game_type"))
    )
    outcome_columns = ("points_for", "points_against", "win", "margin")
    return team_log.select(
        "game_id",
        "side",
        "season",
        "week",
        "game_time",
        "team",
        "opponent",
        *outcome_columns,
    )


def last_seasons(
    spark: SparkSession, data_dir: str, *, count: int = HELD_OUT_SEASONS
) -> DataFrame:
    """Return the latest seasons that have regular-season games."""
    return holdout.last_seasons(
        schedule.regular_season(Inputs(spark, data_dir).games), count
    )


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    held_out: int = HELD_OUT_SEASONS,
) -> DataFrame:
    """Label each regular-season game and assign it to the training or validation split.

    The latest seasons are held out in full, because a random split would leak future data into
    training.
    """
    inputs = Inputs(spark, data_dir)
    seasons = season_range(first_season, last_season)
    labeled = schedule.with_label(
        schedule.filter_seasons(inputs.regular_games, seasons)
    ).select("game_id", "season", LABEL)
    return holdout.split_holdout(labeled, held_out, inputs.scheduled_in(seasons)).rows
