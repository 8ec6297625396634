"""Plans for pre-game features, covering individual steps and complete feature tables."""

from pyspark.sql import DataFrame, SparkSession

from formbook.models import scaling
from formbook.models.holdout import HoldoutSplit
from formbook.models.linear import LinearModel
from formbook.operators import features, form, lines
from formbook.operators.keys import add_new_columns
from formbook.operators.schedule import filter_week, with_label
from formbook.operators.sides import SIDES, join_sides
from formbook.operators.teams import with_geography, with_team_details
from formbook.plans._steps import (
    build_features_with_conflict_report,
    build_lazy_holdout,
    build_materialized_holdout,
)
from formbook.schema import (
    FEATURE_GROUPS,
    FEATURES,
    GAME_KEYS,
    LABEL,
    TEAM_COLUMN_ALIASES,
)
from formbook.settings import (
    CURRENT_SEASON,
    CURRENT_WEEK,
    FIRST_SEASON,
    LAST_SEASON,
    season_range,
)
from formbook.sources.inputs import Inputs
from formbook.sources.tables import SeasonTable
from formbook.workspace import resolve_output_folder

_TEAM_LOG_KEYS = ("game_id", "side", "team")


def prior_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's season stats, keyed by the following season for use as priors.

    A team that missed a season has no row for the next one; there is no fallback to older seasons.
    """
    return form.prior_season_stats(Inputs(spark, data_dir).regular_games)


def join_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both teams' prior-season rates to each game, with nulls for a team that missed that season."""
    games = Inputs(spark, data_dir).regular_games
    return join_sides(games, form.prior_season_stats(games)).select(
        "game_id", *FEATURE_GROUPS["priors"]
    )


def trailing_form(
    spark: SparkSession,
    data_dir: str,
    *,
    length: int = form.RECENT_GAMES,
    across_seasons: bool = False,
) -> DataFrame:
    """Compute rolling wins and mean margin over the team's previous ``length`` games, per game and side.

    The window excludes the current game to avoid target leakage.
    """
    team_log = form.form_log(
        Inputs(spark, data_dir).regular_games, length, across_seasons
    )
    return team_log.select(
        *_TEAM_LOG_KEYS, "prior_games", "prior_wins", "prior_win_pct", "prior_pdpg"
    )


def trailing_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win rate over its previous three games, spanning seasons as in training."""
    return trailing_form(spark, data_dir, across_seasons=True).drop("prior_pdpg")


def trailing_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean margin over its previous three games, spanning seasons as in training."""
    return trailing_form(spark, data_dir, across_seasons=True).select(
        *_TEAM_LOG_KEYS, "prior_pdpg"
    )


def rest_days(
    spark: SparkSession,
    data_dir: str,
    *,
    default_rest_days: int = form.UNKNOWN_REST_DAYS,
) -> DataFrame:
    """Return the team's previous game ID and whole days of rest, per game and side.

    ``default_rest_days`` is used for a team's first game and wherever a timestamp is missing.
    """
    team_log = form.form_log(
        Inputs(spark, data_dir).regular_games, length=1, unknown_rest=default_rest_days
    )
    return team_log.select(*_TEAM_LOG_KEYS, "previous_game_id", "days_rest")


def join_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per game with both teams' recent form and rest days."""
    games = form.with_recent_form(Inputs(spark, data_dir).regular_games)
    return games.select(
        "game_id", *FEATURE_GROUPS["form"], "home_days_rest", "away_days_rest"
    )


def rest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home rest days minus away rest days for each game."""
    return form.with_recent_form(Inputs(spark, data_dir).regular_games).select(
        "game_id", "rest_diff"
    )


def join_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw schedule rows to raw betting lines, applying both rules for identifying the favorite.

    Rows are not deduplicated, so the result can be used to audit duplicates and lines whose named favorite
    contradicts the spread's sign. If the lines have no join key, every game is returned without a line.
    """
    inputs = Inputs(spark, data_dir)
    return lines.join_raw_lines(inputs.games, inputs.joinable_lines)


def favorite_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's unambiguous spread and a flag for whether the home team is the favorite."""
    inputs = Inputs(spark, data_dir)
    return lines.with_market_features(
        inputs.regular_games, inputs.feature_lines
    ).select("game_id", *FEATURE_GROUPS["market"])


def join_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both teams' conference, division and location to each game."""
    inputs = Inputs(spark, data_dir)
    detail_columns = (
        f"{side}_{name}" for side in SIDES for name in TEAM_COLUMN_ALIASES
    )
    return with_team_details(inputs.regular_games, inputs.teams).select(
        "game_id", *detail_columns
    )


def same_group_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag divisional and conference games."""
    return with_geography(join_teams(spark, data_dir)).select(
        "game_id", "divisional_game", "conference_game"
    )


def travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance in km between the teams' home locations for each game, or 0 if unknown."""
    return features.conform_features(
        with_geography(join_teams(spark, data_dir)), ["game_id"], ["away_travel_km"]
    )


def conform_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the market features to the model's full schema, filling all other features with 0."""
    inputs = Inputs(spark, data_dir)
    return features.conform_features(
        lines.with_market_features(
            with_label(inputs.regular_games), inputs.feature_lines
        )
    )


def context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten features that depend only on the schedule and team locations.

    Covers all game types and seasons, and supports leagues without betting lines.
    """
    inputs = Inputs(spark, data_dir)
    return features.context_features(inputs.games, inputs.teams)


def join_new_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    week: int = CURRENT_WEEK,
) -> DataFrame:
    """Compute a season's context features and join them to the given week's games."""
    inputs = Inputs(spark, data_dir)
    context = features.context_features(inputs.scheduled_in([season]), inputs.teams)
    return add_new_columns(
        filter_week(inputs.regular_games, season, week).select(*GAME_KEYS),
        context,
        ["game_id"],
    )


def training_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    across_seasons: bool = True,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the training table: keys, label and 16 features per regular-season game.

    Line and team keys ignored due to conflicts are written to ``disagreements``. If ``across_seasons`` is
    false, form and rest reset each season, as they do at inference time.
    """
    seasons = season_range(first_season, last_season)
    inputs = Inputs(spark, data_dir).reconciled(seasons)
    output = resolve_output_folder(spark, output_dir)
    training_features = build_features_with_conflict_report(
        inputs, lambda: inputs.build_features(seasons, across_seasons), output
    )
    return training_features.selectExpr(*GAME_KEYS, LABEL, *FEATURES)


def store_training_features(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Precompute the training features and write them, with game scores, to ``training_features``.

    Feature computation dominates the cost of training, experiment and monitoring jobs. These jobs read the
    stored table instead when ``spark.formbook.storedFeatures`` points to it, and reject it if they need
    different seasons from those last written. Returns the number of games stored per season.
    """
    seasons = season_range(first_season, last_season)
    training_features = Inputs(spark, data_dir).build_features(seasons)
    table = SeasonTable(
        resolve_output_folder(spark, output_dir) / "training_features",
        training_features.schema,
    )
    table.replace(training_features, seasons)
    return (
        table.read(seasons)
        .groupBy("season")
        .count()
        .withColumnRenamed("count", "games")
    )


def inference_frame(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    week: int = CURRENT_WEEK,
) -> DataFrame:
    """Build the unlabeled feature rows needed to predict one week.

    Form and rest use only the given season; priors use the previous season.
    """
    return filter_week(
        Inputs(spark, data_dir).serving_features([season]), season, week
    ).selectExpr(*GAME_KEYS, *FEATURES)


def _fit_scaling(split: HoldoutSplit) -> LinearModel:
    return scaling.training_summary(split.train, needs_both_labels=False).scaling()


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and scale used to standardize each feature, fitted on the training seasons only."""
    statistics = _fit_scaling(build_lazy_holdout(Inputs(spark, data_dir))).to_table(
        spark
    )
    return statistics.filter(f"feature in {FEATURES}").drop("weight")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize every game's features to z-scores.

    The mean and standard deviation are fitted on the training split only, to avoid leaking holdout data.
    """
    split = build_materialized_holdout(
        Inputs(spark, data_dir).training_features(), keep=["game_id"]
    )
    return scaling.standardize(split.rows, _fit_scaling(split)).selectExpr(
        "game_id", "split_name", *FEATURES
    )
