"""Picks and pick reports derived from the home win probability, ``p_home``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, row_number, when

from formbook.functions.probability import percentage, is_home_pick
from formbook.operators.sides import build_team_log

REPORT_SCHEMA = "season int, week int, game_id string, away_team string, home_team string, pred_winner string, win_prob double"
REPORT_ORDER = ("season", "week", "game_id")


def get_report_sort_columns() -> list[Column]:
    """Return the report sort order: season, week and game id, with nulls last."""
    return [asc_nulls_last(name) for name in REPORT_ORDER]


def with_pick(predictions: DataFrame) -> DataFrame:
    """Add the predicted winner, ``pred_winner``, and its win probability, ``pick_probability``."""
    home_picked = is_home_pick(col("p_home"))
    return predictions.withColumns(
        {
            "pred_winner": when(home_picked, col("home_team")).otherwise(
                col("away_team")
            ),
            "pick_probability": expr("greatest(p_home, 1 - p_home)"),
        }
    )


def build_pick_report(predictions: DataFrame, *leading_columns: str) -> DataFrame:
    """Build the published pick report, with ``leading_columns`` first and the win probability as a percentage."""
    win_prob = percentage(col("pick_probability")).alias("win_prob")
    return with_pick(predictions).select(
        *leading_columns,
        *REPORT_ORDER,
        "away_team",
        "home_team",
        "pred_winner",
        win_prob,
    )


def with_previous_pick(report: DataFrame, previous_report: DataFrame) -> DataFrame:
    """Add each game's pick from the previous report, if any, and flag whether the pick changed."""
    return report.join(
        previous_report.selectExpr("game_id", "pred_winner as previous_winner"),
        "game_id",
        "left",
    ).selectExpr(
        *report.columns,
        "previous_winner",
        "coalesce(previous_winner != pred_winner, false) as pick_changed",
    )


def get_most_confident_misses(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most confident losing picks per season.

    Spark applies the rank limit before the shuffle, so no task receives a whole season.
    """
    confidence_window = Window.partitionBy("season").orderBy(
        desc("pick_probability"), "game_id"
    )
    return (
        with_pick(predictions)
        .selectExpr(
            "*",
            "if(pred_winner = home_team, away_score - home_score, home_score - away_score) as lost_by",
        )
        .filter("lost_by > 0")
        .withColumn("place", row_number().over(confidence_window))
        .filter(f"place <= {top_n:d}")
        .select(
            "season", "place", "game_id", "pred_winner", "pick_probability", "lost_by"
        )
    )


def projected_wins(predictions: DataFrame) -> DataFrame:
    """Project each team's win total as its wins so far plus its win probabilities in the remaining games."""
    is_unplayed = "points_for is null or points_against is null"
    return (
        build_team_log(predictions)
        .groupBy("team")
        .agg(
            expr(f"count_if(not ({is_unplayed})) as played"),
            expr(f"count_if({is_unplayed}) as remaining"),
            expr("sum(win) as wins"),
            expr(
                f"sum(win) + sum(if({is_unplayed}, if(side = 'home', p_home, 1 - p_home), 0)) as projected_wins"
            ),
        )
    )
