"""Bookmaker spread quotes over time. The data may be skewed: one game can have a large share of all quotes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.keys import drop_exact_duplicates, latest, lookup_join
from formbook.operators.timeline import Timeline

QUOTE_ORDER = ("quoted_at", "quote_id")

# This struct sorts chronologically, so min and max return the first and last quote.
QUOTE_STRUCT = "struct(quoted_at, quote_id, spread)"


def filter_valid_quotes(feed: DataFrame) -> DataFrame:
    """Keep quotes that have a spread. The spread is missing while a bookmaker has suspended betting."""
    return feed.filter("spread is not null and not isnan(spread)").drop("received_at")


def get_closing_quotes(
    quotes: DataFrame, games: DataFrame, *game_columns: str
) -> DataFrame:
    """Return each bookmaker's latest quote before each game starts, with ``game_columns`` joined from the game."""
    start_times = games.select("game_id", "game_time", *game_columns)
    pregame_quotes = (
        lookup_join(quotes, start_times, ["game_id"], "inner")
        .filter("quoted_at < game_time")
        .drop("game_time")
    )
    return latest(pregame_quotes, ["game_id", "book"], QUOTE_ORDER)


def compute_bookmaker_accuracy(quotes: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the accuracy and error of closing spreads per bookmaker and season.

    A positive ``mean_error`` means that home teams did better than the bookmaker expected.
    """
    return (
        get_closing_quotes(quotes, results, "season", "home_score", "away_score")
        .groupBy("book", "season")
        .agg(
            expr("count(1) as games"),
            expr("avg(int((spread < 0) = (home_score > away_score))) as sign_accuracy"),
            expr("avg(home_score - away_score + spread) as mean_error"),
            expr("avg(abs(home_score - away_score + spread)) as spread_mae"),
        )
    )


def compute_closing_consensus(quotes: DataFrame, games: DataFrame) -> DataFrame:
    """Compute the median and range of the bookmakers' closing spreads per game."""
    return (
        get_closing_quotes(quotes, games)
        .groupBy("game_id")
        .agg(
            expr("count(1) as books"),
            expr("median(spread) as consensus_spread"),
            expr("min(spread) as min_spread"),
            expr("max(spread) as max_spread"),
            expr("max(quoted_at) as last_quoted_at"),
        )
        .selectExpr("*", "int(consensus_spread < 0) as home_favorite")
    )


def summarize_line_movement(quotes: DataFrame) -> DataFrame:
    """Summarize the number and size of spread moves and the number of favorite flips per game and bookmaker."""
    timeline = Timeline(
        drop_exact_duplicates(quotes, "quote_id"), ["game_id", "book"], QUOTE_ORDER
    )
    return (
        timeline.look_back(1, {"previous": "last(spread)"})
        .groupBy("game_id", "book")
        .agg(
            expr("count(1) as quotes"),
            expr(f"min({QUOTE_STRUCT}).spread as first_spread"),
            expr(f"max({QUOTE_STRUCT}).spread as last_spread"),
            expr("count_if(spread != previous) as moves"),
            expr("coalesce(sum(abs(spread - previous)), 0) as total_movement"),
            expr("count_if((spread < 0) != (previous < 0)) as favorite_flips"),
        )
    )
