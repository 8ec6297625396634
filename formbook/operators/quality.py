"""Data quality checks for input issues that would cause join fan-out or silently zero out features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from formbook.operators.keys import conflicting_keys, reconcile
from formbook.operators.lines import get_line_keys, with_all_line_columns
from formbook.operators.schedule import GAME_TYPES
from formbook.operators.sides import join_sides
from formbook.schema import FEED_ID_AND_TIME_COLUMNS, LINE_KEYS
from formbook.workspace import create_empty_df, create_literal_df

# Check name -> SQL for the violation count of one game, or of one orphan line key (``copies`` is null).
_GAME_CHECKS = {
    "repeated_games": "copies - 1",
    "odd_type": f"copies > 0 and (game_type is null or game_type not in {GAME_TYPES})",
    "no_week": "copies > 0 and week is null",
    "no_time": "copies > 0 and game_time is null",
    "one_score": "(home_score is null) != (away_score is null)",
    "unknown_team": "copies > 0 and (home_agreed is null or away_agreed is null)",
    "no_line": "agreed is null",
    "orphan_lines": "copies is null",
    "conflicting_lines": "not agreed",
}
_TEAM_CHECKS = {"conflicting_teams": "not agreed"}
CHECK_NAMES = (*_GAME_CHECKS, *_TEAM_CHECKS)


def input_faults(games: DataFrame, lines: DataFrame, teams: DataFrame) -> DataFrame:
    """Return one row per failed check and offending key (a game and season, or a team)."""
    team_status = reconcile(teams, ["team"]).select("team", "agreed")
    line_status = reconcile(with_all_line_columns(lines), LINE_KEYS).select(
        *LINE_KEYS, "agreed"
    )
    game_counts = games.groupBy(*games.columns).agg(F.expr("count(1) as copies"))
    game_status = join_sides(game_counts, team_status).join(
        line_status, list(LINE_KEYS), "full"
    )
    return _find_violations(game_status, _GAME_CHECKS, *LINE_KEYS).unionByName(
        _find_violations(team_status, _TEAM_CHECKS, "team"), allowMissingColumns=True
    )


def _find_violations(df: DataFrame, checks: Mapping[str, str], *keys: str) -> DataFrame:
    check_structs = (
        f"struct('{name}' as check_name, bigint({expr}) as violations)"
        for name, expr in checks.items()
    )
    return df.selectExpr(f"inline(array({', '.join(check_structs)}))", *keys).filter(
        "violations > 0"
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count violations per check, reporting zero for checks that passed."""
    zero_counts = create_literal_df(
        violations.sparkSession,
        ((name, 0) for name in CHECK_NAMES),
        "check_name string, violations long",
    )
    all_checks = violations.select(*zero_counts.columns).unionByName(zero_counts)
    return all_checks.groupBy("check_name").agg(F.expr("sum(violations) as violations"))


def disagreements(lines: DataFrame | None, teams: DataFrame) -> DataFrame:
    """Return the line and team keys with conflicting rows, which feature computation treats as missing."""
    conflicts = create_empty_df(
        teams.sparkSession, "check_name string, game_id string, season int, team string"
    )
    keys_by_check = {"conflicting_teams": conflicting_keys(teams, ["team"])}
    if lines is not None:
        keys_by_check["conflicting_lines"] = conflicting_keys(
            lines, get_line_keys(lines)
        )
    for name, keys in keys_by_check.items():
        conflicts = conflicts.unionByName(
            keys.withColumn("check_name", lit(name)), allowMissingColumns=True
        )
    return conflicts


def summarize_feed_lateness(feed: DataFrame, feed_name: str) -> DataFrame:
    """Count a feed's duplicate and late-arriving messages (over an hour, day or week) per arrival month."""
    id_column, time_column = FEED_ID_AND_TIME_COLUMNS[feed_name]
    late_counts = (
        F.expr(f"count_if(delay > interval 1 {unit}) as over_one_{unit}")
        for unit in ("hour", "day", "week")
    )
    return (
        feed.groupBy(
            id_column, "received_at", F.expr(f"received_at - {time_column} as delay")
        )
        .agg(F.expr("count(1) - 1 as repeats"))
        .groupBy(
            lit(feed_name).alias("feed"),
            F.expr("trunc(date(received_at), 'month') as month"),
        )
        .agg(
            F.expr("count(1) as messages"),
            F.expr("sum(repeats) as repeats"),
            *late_counts,
        )
    )
