"""Replay a season's weekly runs on point-in-time data and grade their picks."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from formbook.operators.features import game_features
from formbook.operators.keys import latest, apply_bloom_filter
from formbook.operators.schedule import filter_seasons, played, normalize_games
from formbook.operators.updates import (
    STATE_COLUMNS,
    UPDATE_ORDER,
    build_download_states,
)
from formbook.schema import FEATURE_GROUPS
from formbook.workspace import ScratchTable

# Week -> run timestamp. Timestamps must increase with the week.
RunTimes = Mapping[int, datetime]


def get_schedules_as_of_runs(
    raw_games: DataFrame, updates: DataFrame, season: int, runs: RunTimes
) -> DataFrame:
    """Return a snapshot of the games in ``season`` and the previous season as of just before each ``run``.

    An update becomes visible at its ``received_at``, and a downloaded row at its ``updated_at``.
    """
    columns = (*STATE_COLUMNS, *UPDATE_ORDER, "removed")
    seasons = (season - 1, season)
    game_keys = (
        normalize_games(raw_games)
        .select("game_id", "season")
        .union(updates.selectExpr("string(game_id)", "season"))
    )
    raw_games, updates = (
        apply_bloom_filter(
            df.withColumn("game_id", expr("string(game_id)")),
            filter_seasons(game_keys, seasons),
            ["game_id"],
        )
        for df in (raw_games, updates)
    )
    states = updates.selectExpr(*columns, "received_at as known_at").unionByName(
        build_download_states(raw_games).selectExpr(*columns, "updated_at as known_at")
    )
    run_cases = " ".join(
        f"when known_at < timestamp_ntz '{time}' then {week}"
        for week, time in sorted(runs.items())
    )
    visible_states = states.selectExpr(
        *columns, f"case {run_cases} end as first_run"
    ).filter("first_run is not null")

    # Deduplication leaves at most one row per game and run. The latest state so far is valid until the game's next row.
    run_window = "over (partition by game_id order by first_run)"
    intervals = latest(
        visible_states, ["game_id", "first_run"], UPDATE_ORDER
    ).selectExpr(
        f"max(struct({', '.join((*UPDATE_ORDER, *STATE_COLUMNS))}, removed)) {run_window} as state",
        "first_run",
        f"lead(first_run, 1, {max(runs) + 1}) {run_window} as next_run",
    )
    snapshots = intervals.withColumn("run", explode(lit(list(runs)))).filter(
        "run >= first_run and run < next_run"
    )
    return filter_seasons(
        snapshots.select(*(f"state.{name}" for name in columns), "run").filter(
            "not removed"
        ),
        seasons,
    )


def build_features_as_of_runs(
    schedules: DataFrame, teams: DataFrame, season: int, runs: RunTimes
) -> ScratchTable:
    """Build all non-market features for the games in each run's week, using that run's normalized schedule.

    Predictions treat seasons independently, except for the priors. Each run is therefore mapped to its own pair
    of synthetic seasons, so one pass builds the features for all runs. Games must be unique within a run.
    """
    rekeyed = schedules.withColumns(
        {"season": expr("season + 2 * run"), "game_id": expr("run || ':' || game_id")}
    )
    with ScratchTable(rekeyed.drop("run")) as games:
        synthetic_seasons = [season + 2 * week for week in runs]
        features = game_features(
            games,
            None,
            teams,
            synthetic_seasons,
            across_seasons=False,
            has_copies=False,
        )
        original_keys = {
            "season": lit(season),
            "game_id": expr("substr(game_id, instr(game_id, ':') + 1)"),
        }
        run_week_features = features.filter(f"season = {season} + 2L * week")
        return ScratchTable(
            run_week_features.withColumns(original_keys).drop(*FEATURE_GROUPS["market"])
        )


def grade_weeks(picks: DataFrame, final_games: DataFrame, runs: RunTimes) -> DataFrame:
    """Return weekly counts of graded, correct and expected correct picks, with weekly and cumulative accuracy."""
    winner_expr = "case when home_score > away_score then home_team when away_score > home_score then away_team end"
    picked_games = apply_bloom_filter(played(final_games), picks, ["game_id"])
    results = picked_games.selectExpr(
        "game_id", "true as is_graded", f"{winner_expr} as winner"
    )
    run_time_cases = " ".join(
        f"when {week} then timestamp_ntz '{time}'" for week, time in runs.items()
    )
    cumulative_window = "over (partition by season order by week)"
    return (
        picks.join(results, "game_id", "left")
        .groupBy("season", "week")
        .agg(
            expr("count(1) as picks"),
            expr("count(is_graded) as graded"),
            expr("count_if(pred_winner = winner) as correct"),
            expr("sum(if(is_graded, win_prob / 100, 0)) as expected_correct"),
        )
        .selectExpr(
            "week",
            f"case week {run_time_cases} end as run_time",
            "* except (season, week)",
            "try_divide(correct, graded) as accuracy",
            f"try_divide(sum(correct) {cumulative_window}, sum(graded) {cumulative_window}) as accuracy_to_date",
        )
    )
