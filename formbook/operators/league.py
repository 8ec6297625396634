"""League standings and summaries. ``results`` holds deduplicated games that have both scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from formbook.operators.form import season_totals
from formbook.operators.keys import lookup_join
from formbook.operators.schedule import filter_timed_games
from formbook.operators.sides import GAME_ORDER, build_team_log
from formbook.operators.teams import with_geography, with_team_details
from formbook.operators.timeline import Timeline, with_preceding_totals
from formbook.schema import TEAM_SEASON_KEYS
from formbook.workspace import materialize


def records_by_opponent(
    results: DataFrame, *group_columns: str, **aggregations: str
) -> DataFrame:
    """Aggregate each team's record against each opponent by season and the team log's ``group_columns``.

    Every pair appears in both directions. ``aggregations`` are additional SQL aggregates over the team log.
    """
    return (
        build_team_log(results)
        .groupBy("season", *group_columns, "team", "opponent")
        .agg(
            expr("count(1) as games"),
            expr("sum(win) as wins"),
            expr("count_if(margin < 0) as losses"),
            expr("sum(margin) as margin"),
            *(expr(agg_expr).alias(name) for name, agg_expr in aggregations.items()),
        )
    )


def division_standings(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's record and division rank by win percentage, division wins, then point differential."""
    division_keys = ["season", "conference", "division"]
    records = (
        build_team_log(with_team_details(results, teams))
        .selectExpr(
            "*",
            "if(side = 'home', home_conference, away_conference) as conference",
            "if(side = 'home', home_division, away_division) as division",
            "home_conference = away_conference and home_division = away_division as in_division",
        )
        .filter("conference is not null and division is not null")
        .groupBy(*TEAM_SEASON_KEYS, "conference", "division")
        .agg(
            expr("sum(win) as wins"),
            expr("count_if(margin < 0) as losses"),
            expr("count_if(margin = 0) as ties"),
            expr("avg(win) as win_pct"),
            expr("sum(margin) as point_diff"),
            expr("count_if(win = 1 and in_division) as division_wins"),
        )
    )
    rank_order = ["-win_pct", "-division_wins", "-point_diff"]
    ranked = with_preceding_totals(
        materialize(records), division_keys, rank_order, "team", {"ahead": ("sum", "1")}
    )
    return ranked.selectExpr(*records.columns, "int(ahead + 1) as place")


def win_streaks(results: DataFrame) -> DataFrame:
    """Compute each team's longest and current win streaks. Ties for the longest go to the earliest streak."""
    # The running count of non-wins is the streak id: each group is one tie or loss and the wins that follow it.
    streak_log = Timeline(
        build_team_log(filter_timed_games(results)), ["team"], GAME_ORDER
    ).running({"run": ("sum", "1 - win")})
    won_game_expr = "if(win = 1, struct(game_time, side = 'away', game_id), null)"
    streaks = streak_log.groupBy("team", "run").agg(
        expr("count(1) as games"),
        expr("sum(win) as wins"),
        expr(f"min({won_game_expr}).game_id as first_game_id"),
        expr(f"max({won_game_expr}).game_id as last_game_id"),
    )
    return (
        streaks.groupBy("team")
        .agg(
            expr("sum(games) as games"),
            expr("max(struct(wins, -run, first_game_id, last_game_id)) as best"),
            expr("max_by(wins, run) as current_streak"),
        )
        .selectExpr(
            "team",
            "games",
            "best.wins as longest_streak",
            "best.first_game_id",
            "best.last_game_id",
            "current_streak",
        )
    )


def strength_of_schedule(results: DataFrame) -> DataFrame:
    """Compute the mean opponent win percentage per season and team, excluding head-to-head games."""
    opponent_records = season_totals(build_team_log(results)).selectExpr(
        "season", "team as opponent", "games as opponent_games", "wins as opponent_wins"
    )
    return (
        lookup_join(
            records_by_opponent(results), opponent_records, ["season", "opponent"]
        )
        .selectExpr(
            "*", "try_divide(opponent_wins - losses, opponent_games - games) as share"
        )
        .selectExpr("*", "if(share is null, 0, games) as rated")
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            expr("sum(games) as games"),
            expr("sum(wins) / sum(games) as win_pct"),
            expr("sum(rated) as rated_games"),
            expr("try_divide(sum(rated * share), sum(rated)) as opponent_win_pct"),
        )
    )


def home_advantage(results: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate the home team's record by season and matchup type; ``all`` marks a subtotal."""
    matchup_expr = "if(divisional_game = 1, 'division', if(conference_game = 1, 'conference', 'other'))"
    matchup_totals = (
        with_geography(with_team_details(results, teams))
        .groupBy("season", expr(f"{matchup_expr} as matchup"))
        .agg(
            expr("count(1) as games"),
            expr("count_if(home_score > away_score) as home_wins"),
            expr("count_if(home_score = away_score) as ties"),
            expr("sum(home_score - away_score) as margin"),
        )
    )
    sum_exprs = (
        F.sum(name).alias(name) for name in ("games", "home_wins", "ties", "margin")
    )
    with_subtotals = matchup_totals.cube("season", "matchup").agg(*sum_exprs)
    return with_subtotals.selectExpr(
        "coalesce(string(season), 'all') as season_label",
        "coalesce(matchup, 'all') as matchup",
        "games",
        "home_wins",
        "ties",
        "home_wins / games as home_win_pct",
        "margin / games as mean_margin",
    )


def rest_and_travel_outcomes(features: DataFrame) -> DataFrame:
    """Compute the home win rate by rest advantage (clamped to +/-7 days) and away travel distance band."""
    travel_band_expr = (
        "case when away_travel_km = 0 then 'none' when away_travel_km < 1000 then 'short' "
        "when away_travel_km < 3000 then 'medium' else 'long' end"
    )
    return features.groupBy(
        expr("int(least(greatest(rest_diff, -7), 7)) as rest_band"),
        expr(f"{travel_band_expr} as travel_band"),
    ).agg(
        expr("count(1) as games"),
        expr("sum(home_win) as home_wins"),
        expr("avg(home_win) as home_win_pct"),
    )


def summarize_team_travel(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate one-way distances to away games per season and team. Unknown distances count as 0 km."""
    return (
        with_geography(with_team_details(games, teams))
        .groupBy("season", expr("away_team as team"))
        .agg(
            expr("count(1) as away_games"),
            expr("count_if(away_travel_km is null) as unknown_trips"),
            expr("coalesce(sum(away_travel_km), 0) as total_km"),
            expr("coalesce(max(away_travel_km), 0) as longest_km"),
        )
    )
