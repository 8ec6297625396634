"""Process and evaluate home win probabilities from third-party forecasters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, when

from formbook.functions.probability import is_correct, log_loss, is_home_pick
from formbook.operators.keys import drop_exact_duplicates, latest, lookup_join
from formbook.operators.picks import build_pick_report
from formbook.operators.schedule import with_label
from formbook.operators.timeline import Timeline
from formbook.schema import GAME_KEYS, LABEL

FORECAST_KEYS = ("forecaster", "game_id")
FORECAST_ORDER = ("issued_at", "forecast_id")


def filter_valid_forecasts(feed: DataFrame) -> DataFrame:
    """Keep forecasts with a probability in [0, 1], dropping nulls, percentages and sentinel values."""
    return feed.filter("p_home >= 0 and p_home <= 1").drop("received_at")


def latest_picks(forecasts: DataFrame, games: DataFrame) -> DataFrame:
    """Return each forecaster's latest pick for each game, in the weekly report format."""
    latest_forecasts = latest(forecasts, FORECAST_KEYS, FORECAST_ORDER)
    return build_pick_report(
        lookup_join(latest_forecasts, games.select(*GAME_KEYS), ["game_id"], "inner"),
        "forecaster",
    )


def latest_pregame_forecasts(forecasts: DataFrame, games: DataFrame) -> DataFrame:
    """Return each forecaster's latest forecast before each distinct game's ``game_time``, with its other columns."""
    pregame_forecasts = lookup_join(forecasts, games, ["game_id"], "inner").filter(
        "issued_at < game_time"
    )
    return latest(pregame_forecasts.drop("game_time"), FORECAST_KEYS, FORECAST_ORDER)


def label_forecasts(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Return each forecaster's latest pre-game forecast for each played game, with season and label."""
    return latest_pregame_forecasts(
        forecasts, with_label(results).select("game_id", "season", "game_time", LABEL)
    )


def score_forecasters(labeled_forecasts: DataFrame) -> DataFrame:
    """Compute accuracy, log loss and Brier score per forecaster and season."""
    p_home, label = col("p_home"), col(LABEL)
    return labeled_forecasts.groupBy("forecaster", "season").agg(
        expr("count(1) as games"),
        avg(is_correct(p_home, label).cast("int")).alias("accuracy"),
        avg(log_loss(p_home, label)).alias("log_loss"),
        avg(F.pow(p_home - label, 2)).alias("brier"),
    )


def compare_with_model(
    labeled_forecasts: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compare each forecaster's log loss with the model's on the same games.

    A positive ``gain`` means the forecaster does better; ``gain_error`` is its standard error.
    """
    label = col(LABEL)
    model_probs = predictions.selectExpr("game_id", "p_home as model_p_home")
    return (
        lookup_join(labeled_forecasts, model_probs, ["game_id"], "inner")
        .withColumns(
            {
                "own": log_loss(col("p_home"), label),
                "model": log_loss(col("model_p_home"), label),
            }
        )
        .groupBy("forecaster")
        .agg(
            expr("count(1) as games"),
            expr("avg(own) as log_loss"),
            expr("avg(model) as model_log_loss"),
            expr("avg(model - own) as gain"),
            expr("stddev_samp(model - own) / sqrt(count(1)) as gain_error"),
        )
    )


def pick_changes(forecasts: DataFrame) -> DataFrame:
    """Return forecasts whose pick differs from the same forecaster's previous pick for the game."""
    timeline = Timeline(
        drop_exact_duplicates(forecasts, "forecast_id"), FORECAST_KEYS, FORECAST_ORDER
    )
    lag_exprs = {
        "previous_forecast_id": "last(forecast_id)",
        "previous_p_home": "last(p_home)",
    }
    picks_home = is_home_pick(col("p_home"))
    new_pick = when(picks_home, "home").otherwise("away").alias("new_pick")
    return (
        timeline.look_back(1, lag_exprs)
        .filter(picks_home != is_home_pick(col("previous_p_home")))
        .select(
            "forecast_id", *FORECAST_KEYS, "issued_at", "p_home", new_pick, *lag_exprs
        )
    )


def against_market(forecasts: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each forecast to the latest quote at or before its issue time, and flag underdog picks.

    Forecasts and quotes are unioned into one timeline per game, which avoids a many-to-many join.
    """
    forecast_events = drop_exact_duplicates(forecasts, "forecast_id").selectExpr(
        "game_id",
        "issued_at as moment",
        "true as is_forecast",
        "forecast_id as id",
        "forecaster",
        "p_home",
    )
    quote_events = drop_exact_duplicates(quotes.drop("book"), "quote_id").selectExpr(
        "game_id",
        "quoted_at as moment",
        "false as is_forecast",
        "quote_id as id",
        "spread",
    )
    events = forecast_events.unionByName(quote_events, allowMissingColumns=True)
    return (
        Timeline(events, ["game_id"], ["moment", "is_forecast", "id"])
        .running(
            {"offer": ("max", "if(is_forecast, null, struct(moment, id, spread))")}
        )
        .filter("is_forecast")
        .selectExpr(
            "id as forecast_id",
            "game_id",
            "forecaster",
            "p_home",
            "offer.id as quote_id",
            "offer.spread",
        )
        .withColumn("against_market", is_home_pick(col("p_home")) != expr("spread < 0"))
    )
