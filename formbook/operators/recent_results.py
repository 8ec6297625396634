"""A bounded buffer of each team's latest results, maintained incrementally without reading the full history.

Each state row holds a team's total ``results`` count and a contiguous array of ``recent`` results, newest first.
The buffer is longer than the form window, so a retracted game rarely forces a rebuild.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from formbook.operators.form import RECENT_GAMES
from formbook.operators.keys import lookup_join
from formbook.operators.sides import GAME_SORT_KEY

RECENT_RESULTS_SCHEMA = """team string, results long, recent array<struct<
    place struct<untimed boolean, game_time timestamp_ntz, away boolean, game_id string>, win int, margin double>>"""

# SQL predicate: retractions have left too few buffered results to compute form.
NEEDS_REBUILD = f"size(recent) < least(results, {RECENT_GAMES})"

_RESULT_STRUCT = f"struct({GAME_SORT_KEY} as place, win, margin) as result"


def _get_latest_results(results: DataFrame, buffer_size: int) -> DataFrame:
    """Collect each team's latest results. Spark applies the rank limit first, so even hot keys shuffle few rows."""
    recency_rank = row_number().over(Window.partitionBy("team").orderBy(desc("result")))
    latest_results = results.withColumn("age", recency_rank).filter(
        f"age <= {buffer_size:d}"
    )
    return latest_results.groupBy("team").agg(
        expr("sort_array(collect_list(result), false) as recent")
    )


def apply_result_changes(
    state: DataFrame, change_log: DataFrame, buffer_size: int
) -> DataFrame:
    """Return updated state for the teams in ``change_log``, where ``sign`` is 1 to add a result and -1 to retract it."""
    teams = (
        change_log.groupBy("team")
        .agg(expr("sum(sign) as gained"))
        .join(state, "team", "left")
    )
    signed_results = change_log.selectExpr("team", "sign", _RESULT_STRUCT).union(
        teams.selectExpr("team", "1", "explode(recent)")
    )
    net_results = (
        signed_results.groupBy("team", "result")
        .agg(expr("sum(sign) as copies"))
        .filter("copies > 0")
    )
    # Drop additions that precede a truncated buffer's oldest entry, since unbuffered results may be newer than them.
    cutoffs = teams.selectExpr(
        "team",
        "coalesce(results, 0) + gained as results",
        "if(results > size(recent), array_min(recent), null) as edge",
    )
    trim_expr = "filter(coalesce(recent, array()), result -> coalesce(result.place >= edge.place, true)) as recent"
    return cutoffs.join(
        _get_latest_results(net_results, buffer_size), "team", "left"
    ).selectExpr("team", "results", trim_expr)


def rebuild_recent_results(
    state: DataFrame, team_log: DataFrame, buffer_size: int
) -> DataFrame:
    """Rebuild the buffers of the teams in ``state`` from the team log of all played games."""
    results = lookup_join(
        team_log, state.select("team"), ["team"], "left_semi"
    ).selectExpr("team", _RESULT_STRUCT)
    return state.drop("recent").join(_get_latest_results(results, buffer_size), "team")


def compute_current_form(state: DataFrame) -> DataFrame:
    """Compute each team's form going into its next game."""

    def mean_expr(field: str) -> str:
        return f"reduce(recent.{field}, 0D, (total, value) -> total + value) / size(recent)"

    return state.withColumn("recent", F.slice("recent", 1, RECENT_GAMES)).selectExpr(
        "team",
        "size(recent) as recent_games",
        f"{mean_expr('win')} as recent_win_pct_3",
        f"{mean_expr('margin')} as recent_pdpg_3",
        "recent[0].place.game_id as last_game_id",
        "recent[0].place.game_time as last_game_time",
    )
