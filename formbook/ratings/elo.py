"""Elo ratings updated weekly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.sides import build_team_log
from formbook.schema import TEAM_SEASON_KEYS
from formbook.workspace import ScratchTable, create_empty_df, read_in_single_scan

# Every team starts a season at the same rating. A lead of ELO_SCALE points means odds of ten to one,
# and a rating changes by at most ELO_K_FACTOR points per week.
ELO_INITIAL_RATING = 1500.0
ELO_SCALE = 400.0
ELO_K_FACTOR = 20.0

RATINGS_SCHEMA = "season int, week int, team string, games long, rating_before double, rating_after double"

# The statement is the same for every week, so Spark compiles its generated code only once.
_WEEKLY_UPDATE_SQL = f"""
SELECT season, max(week) AS week, team, count(week) AS games, max(rating) AS rating_before,
       max(rating) + {ELO_K_FACTOR}D * coalesce(avg(points - 1 / (1 + pow(10, (opposing - rating) / {ELO_SCALE}D))), 0)
           AS rating_after
FROM (
    SELECT log.season, log.team, coalesce(own.rating_after, {ELO_INITIAL_RATING}D) AS rating,
           log.week, points, coalesce(other.rating_after, {ELO_INITIAL_RATING}D) AS opposing
    FROM {{log}} log
    LEFT JOIN {{ratings}} own ON own.season = log.season AND own.team = log.team
    LEFT JOIN {{ratings}} other ON other.season = log.season AND other.team = log.opponent
    UNION ALL
    SELECT season, team, rating_after, NULL, NULL, NULL FROM {{ratings}}
)
GROUP BY season, team
"""


def weekly_elo(results: DataFrame, prior_ratings: DataFrame | None = None) -> DataFrame:
    """Compute each team's rating before and after every week in which it played.

    All games in a week use the start-of-week ratings, so their order doesn't matter. Each pass handles
    one week across all seasons and reads two directories: that week's partition of games and the previous
    pass's ratings, where idle teams are carried forward with zero games.

    To resume seasons in progress, pass their ``prior_ratings`` and only the results of later weeks.
    """
    team_log = build_team_log(results.filter("week is not null"))
    team_log = team_log.selectExpr(
        *TEAM_SEASON_KEYS, "week", "opponent", "(sign(margin) + 1) / 2 as points"
    )
    spark = results.sparkSession
    log_table = ScratchTable(team_log.hint("rebalance", "week"), partition_by="week")
    ratings = create_empty_df(spark, RATINGS_SCHEMA)
    weekly_tables = []
    if prior_ratings is not None:
        ratings = prior_ratings.groupBy(*TEAM_SEASON_KEYS).agg(
            expr("max_by(rating_after, week) as rating_after")
        )
    with log_table as log_df:
        for week in log_table.folder.numbered("week"):
            weekly_tables.append(
                ScratchTable(
                    spark.sql(
                        _WEEKLY_UPDATE_SQL,
                        log=log_df.filter(f"week = {week}"),
                        ratings=ratings,
                    )
                )
            )
            ratings = weekly_tables[-1].rows
    return (
        read_in_single_scan(weekly_tables).filter("games > 0")
        if weekly_tables
        else create_empty_df(spark, RATINGS_SCHEMA)
    )
