"""Plans for team standings, records and ratings, based on regular-season games."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formbook.operators import coverage, form, league
from formbook.operators.features import game_features
from formbook.operators.schedule import filter_seasons
from formbook.operators.sides import build_team_log
from formbook.ratings import bradley_terry, elo, linear, pools
from formbook.settings import TRAINING_SEASONS
from formbook.sources.inputs import Inputs
from formbook.sources.tables import SeasonTable
from formbook.workspace import resolve_output_folder


def team_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, wins, and points for and against by season and team.

    Game counts include scheduled games that have not been played.
    """
    return form.season_totals(build_team_log(Inputs(spark, data_dir).regular_games))


def division_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's record and division rank per season.

    Teams tied on every criterion share a rank.
    """
    inputs = Inputs(spark, data_dir)
    return league.division_standings(inputs.results, inputs.teams)


def season_to_date_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's season-to-date record from completed games that started earlier, per game and side.

    This is the cumulative version of the three-game form. Games with the same start time are excluded.
    """
    return form.season_to_date(Inputs(spark, data_dir).regular_games)


def head_to_head_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams' head-to-head record before each game, across all seasons.

    Wins and margin are relative to the current game's home and away teams, regardless of past venues.
    """
    return form.head_to_head(Inputs(spark, data_dir).regular_games)


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest win streak, with its first and last games, and the team's current streak.

    Streaks span seasons, but a tie ends them.
    """
    return league.win_streaks(Inputs(spark, data_dir).results)


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's win rate and its opponents' mean win rate per season.

    This distinguishes strong teams from easy schedules. Opponent win rates exclude games against the team.
    """
    return league.strength_of_schedule(Inputs(spark, data_dir).results)


def home_advantage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home wins, ties and margins by season and matchup type (division, conference or other).

    Rows labeled ``all`` are subtotals.
    """
    inputs = Inputs(spark, data_dir)
    return league.home_advantage(inputs.results, inputs.teams)


def rest_advantage_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home wins by rest advantage and away-team travel distance.

    This is a model-free check of whether the two features carry any signal.
    """
    inputs = Inputs(spark, data_dir)
    features = game_features(
        inputs.games, None, inputs.feature_teams, TRAINING_SEASONS, across_seasons=True
    )
    return league.rest_and_travel_outcomes(features)


def team_travel_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and maximum travel distance to away games by season and team.

    Trips with a missing location are counted separately to distinguish low totals from missing data.
    """
    inputs = Inputs(spark, data_dir)
    return league.summarize_team_travel(inputs.regular_games, inputs.teams)


def approx_distinct_matchups(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] | None = None,
    output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct team and matchup counts, per season and cumulatively.

    One sketch is stored per season. If ``seasons`` is given, only those are read and their sketches rebuilt.
    """
    games = filter_seasons(Inputs(spark, data_dir).regular_games, seasons)
    table = SeasonTable(
        resolve_output_folder(spark, output_dir) / "season_sketches",
        coverage.SKETCH_SCHEMA,
    )
    table.replace(coverage.season_sketches(games), seasons or ())
    return coverage.coverage_by_season(table.read())


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly Elo rating for every season, starting at 1500 in its first week.

    ``rating_before`` uses only earlier weeks, so it is safe to use as a feature.
    """
    return elo.weekly_elo(Inputs(spark, data_dir).results)


def opponent_adjusted_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit team ratings, in points, whose differences best explain the season's margins.

    Unlike raw point differential per game, these ratings are not inflated by weak opponents.
    """
    return linear.compute_adjusted_margins(Inputs(spark, data_dir).results)


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's PageRank in the season's win graph, normalized to a mean of 1.

    Beating a team with many wins contributes more than beating a winless team.
    """
    return linear.compute_win_graph_pagerank(Inputs(spark, data_dir).results)


def team_strength_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Bradley-Terry model: log odds of winning per season and team, plus a shared home advantage.

    Margins are ignored, so blowouts don't distort the fit.
    """
    return bradley_terry.fit_team_strengths(Inputs(spark, data_dir).results)


def rating_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each team to a rating pool: its connected component in the season's matchup graph.

    Teams in different pools have no common opponents, so their ratings are not comparable.
    """
    return pools.find_rating_pools(Inputs(spark, data_dir).results)
