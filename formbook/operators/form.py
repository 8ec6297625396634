"""Point-in-time team form features. Only earlier games are used, which prevents data leakage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from formbook.functions.times import whole_days_between
from formbook.operators.schedule import filter_timed_games
from formbook.operators.sides import GAME_ORDER, pivot_by_game, build_team_log
from formbook.operators.timeline import Timeline, with_preceding_totals
from formbook.schema import TEAM_SEASON_KEYS

# Rolling window size for recent form, and the default days of rest when the actual gap is unknown.
RECENT_GAMES = 3
UNKNOWN_REST_DAYS = 14

# Maps each per-side feature to its source column in the output of ``with_history``.
FORM_FEATURES = {
    "recent_win_pct_3": "prior_win_pct",
    "recent_pdpg_3": "prior_pdpg",
    "days_rest": "days_rest",
}


def season_totals(team_log: DataFrame) -> DataFrame:
    """Aggregate games, wins and points per season and team. Unplayed games count as games without a win."""
    return team_log.groupBy(*TEAM_SEASON_KEYS).agg(
        expr("count(1) as games"),
        expr("sum(win) as wins"),
        expr("sum(coalesce(points_for, 0)) as points_for"),
        expr("sum(coalesce(points_against, 0)) as points_against"),
    )


def with_rates(totals: DataFrame) -> DataFrame:
    """Add win percentage and point differential per game to season totals."""
    return totals.selectExpr(
        "*", "wins / games as win_pct", "(points_for - points_against) / games as pdpg"
    )


def prior_season_stats(games: DataFrame) -> DataFrame:
    """Return each team's season rates, keyed by the following season."""
    rates = with_rates(season_totals(build_team_log(games)))
    return rates.selectExpr(
        "season + 1 as season", "team", "win_pct as prev_win_pct", "pdpg as prev_pdpg"
    )


def priors_of_playing_teams(games: DataFrame) -> DataFrame:
    """Return prior-season rates for each season a team plays; null if it had no games the season before."""
    prior_window = "over (partition by team order by season range between 1 preceding and 1 preceding)"
    return with_rates(season_totals(build_team_log(games))).selectExpr(
        *TEAM_SEASON_KEYS,
        f"max(win_pct) {prior_window} as prev_win_pct",
        f"max(pdpg) {prior_window} as prev_pdpg",
    )


def form_log(
    games: DataFrame,
    length: int = RECENT_GAMES,
    across_seasons: bool = True,
    unknown_rest: int = UNKNOWN_REST_DAYS,
) -> DataFrame:
    """Build the team log with each team's form over its previous ``length`` games and its days of rest.

    An unplayed game counts toward the window as a non-win with margin 0. Form defaults to 0 when
    there are no previous games.
    """
    return with_history(build_team_log(games), length, across_seasons, unknown_rest)


def with_history(
    team_log: DataFrame,
    length: int = RECENT_GAMES,
    across_seasons: bool = True,
    unknown_rest: int = UNKNOWN_REST_DAYS,
) -> DataFrame:
    """Add the rolling form and rest columns of ``form_log`` to any subset of a team log."""
    if length < 1:
        raise ValueError(f"the history must hold at least one game, not {length}")
    timeline = Timeline(
        team_log, ["team"] if across_seasons else ["team", "season"], GAME_ORDER
    )
    history = timeline.look_back(
        length,
        {
            "prior_games": "count(1)",
            "prior_wins": "sum(win)",
            "prior_pdpg": "avg(margin)",
            "previous_game_id": "last(game_id)",
            "previous_game_time": "last(game_time)",
        },
    )
    rest_days = whole_days_between(col("previous_game_time"), col("game_time"))
    return history.withColumns(
        {
            "prior_games": expr("int(prior_games)"),
            "prior_wins": expr("int(coalesce(prior_wins, 0))"),
            "prior_win_pct": expr("if(prior_games > 0, prior_wins / prior_games, 0)"),
            "prior_pdpg": expr("coalesce(prior_pdpg, 0)"),
            "days_rest": coalesce(rest_days, lit(unknown_rest)),
        }
    )


def with_recent_form(
    games: DataFrame, across_seasons: bool = True, bare: bool = False
) -> DataFrame:
    """Return one row per game with its keys, scores and schedule spread, and both teams' recent form and rest.

    If ``bare``, keep only the game ID and season alongside form and rest, to reduce shuffle size.
    """
    team_log = form_log(games, across_seasons=across_seasons)
    if bare:
        pivoted = pivot_by_game(team_log.drop("opponent"), [], FORM_FEATURES)
    else:
        shared_cols = [
            name for name in ("week", "spread_line") if name in games.columns
        ]
        pivoted = pivot_by_game(
            team_log, shared_cols, {"score": "points_for", **FORM_FEATURES}
        )
    return pivoted.selectExpr("*", "home_days_rest - away_days_rest as rest_diff")


def season_to_date(games: DataFrame) -> DataFrame:
    """Compute each side's season record over earlier played games, for every game with a start time."""
    team_log = build_team_log(filter_timed_games(games)).selectExpr(
        "game_id",
        "side",
        "team",
        "season",
        "game_time",
        "points_for - points_against as lead",
    )
    aggregations = {
        "games_before": ("sum", "int(lead is not null)"),
        "wins_before": ("sum", "int(lead > 0)"),
        "total_lead": ("sum", "lead"),
    }
    return with_preceding_totals(
        team_log, ["team", "season"], ["game_time"], "game_id", aggregations
    ).selectExpr(
        "game_id",
        "side",
        "team",
        "games_before",
        "wins_before",
        "wins_before / greatest(games_before, 1) as win_pct",
        "total_lead / greatest(games_before, 1) as pdpg",
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Compute the teams' record over earlier played meetings at either venue, for every game with a start time."""
    meetings = filter_timed_games(games).selectExpr(
        "game_id",
        "game_time",
        "least(home_team, away_team) as first_team",
        "greatest(home_team, away_team) as second_team",
        "home_team < away_team as first_is_home",
        "if(home_team < away_team, home_score - away_score, away_score - home_score) as first_lead",
    )
    aggregations = {
        "meetings": ("sum", "int(first_lead is not null)"),
        "first_wins": ("sum", "int(first_lead > 0)"),
        "second_wins": ("sum", "int(first_lead < 0)"),
        "total_lead": ("sum", "first_lead"),
        "last_meeting": ("max", "if(first_lead is not null, game_time, null)"),
    }
    history = with_preceding_totals(
        meetings, ["first_team", "second_team"], ["game_time"], "game_id", aggregations
    )
    return history.selectExpr(
        "game_id",
        "meetings",
        "if(first_is_home, first_wins, second_wins) as home_team_wins",
        "if(first_is_home, second_wins, first_wins) as away_team_wins",
        "try_divide(if(first_is_home, total_lead, 0 - total_lead), meetings) as mean_margin",
        "last_meeting",
    )
