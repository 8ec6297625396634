"""Jobs that replay archived feeds through the streaming queries, to backfill tables or test a change.

Each job returns its table after the final delivery. To run continuously, pass the result of
``read_feed_stream`` to the function in ``formbook.streaming`` and start the writer it returns.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from formbook.operators.features import game_features
from formbook.plans._steps import load_model
from formbook.settings import CURRENT_SEASON
from formbook.sources.inputs import Inputs
from formbook.streaming import games, grading, online, quotes
from formbook.streaming.feeds import replay_archives
from formbook.streaming.live_table import LiveTable
from formbook.workspace import materialize, resolve_output_folder

DEFAULT_DELIVERIES = 3


def _replay_feeds(
    inputs: Inputs,
    feed_names: Sequence[str],
    job: Callable[..., LiveTable],
    deliveries: int,
    output_dir: str | None,
    state_partitions: int | None = None,
    **static_inputs,
) -> DataFrame:
    output = resolve_output_folder(inputs.spark, output_dir) / "streams" / job.__name__
    archives = {name: inputs.raw(name) for name in feed_names}
    return replay_archives(
        archives, partial(job, **static_inputs), output, deliveries, state_partitions
    )


def stream_current_games(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the change feed into a table of each game's latest state, excluding withdrawn games."""
    inputs = Inputs(spark, data_dir)
    return _replay_feeds(
        inputs,
        ["game_updates"],
        games.current_games,
        deliveries,
        output_dir,
        state_partitions,
    )


def stream_team_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the change feed into games, wins and points per season and team.

    A correction or withdrawal retracts the game's previous contribution.
    """
    return _replay_feeds(
        Inputs(spark, data_dir),
        ["game_updates"],
        games.team_totals,
        deliveries,
        output_dir,
    )


def stream_team_form(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute each team's rolling three-game form ahead of its next game from the change feed."""
    return _replay_feeds(
        Inputs(spark, data_dir),
        ["game_updates"],
        games.team_form,
        deliveries,
        output_dir,
    )


def stream_line_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Aggregate the quote stream into first, last, min, max and mean spread per game and hourly tumbling window."""
    inputs = Inputs(spark, data_dir)
    return _replay_feeds(
        inputs,
        ["line_quotes"],
        quotes.line_windows,
        deliveries,
        output_dir,
        state_partitions,
    )


def stream_quote_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Detect bursts in the quote stream during which a game's spread moved by at least one point.

    A burst signals news, so the published pick may be stale.
    """
    inputs = Inputs(spark, data_dir)
    return _replay_feeds(
        inputs,
        ["line_quotes"],
        quotes.quote_bursts,
        deliveries,
        output_dir,
        state_partitions,
    )


def stream_rescore_games(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    deliveries: int = DEFAULT_DELIVERIES,
    state_partitions: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rescore a season's picks using each game's latest spread from the quote stream."""
    inputs = Inputs(spark, data_dir)
    model = load_model(inputs, output_dir)
    features = materialize(
        game_features(
            inputs.games, None, inputs.feature_teams, [season], across_seasons=False
        )
    )
    static_inputs = {"features": features, "model": model}
    return _replay_feeds(
        inputs,
        ["line_quotes"],
        quotes.rescored_games,
        deliveries,
        output_dir,
        state_partitions,
        **static_inputs,
    )


def stream_forecast_grading(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = DEFAULT_DELIVERIES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream forecasts and results into a log of correct and incorrect picks.

    A corrected result appends a new grade and retains the previous one.
    """
    feed_names = ["forecasts", "game_updates"]
    return _replay_feeds(
        Inputs(spark, data_dir),
        feed_names,
        grading.forecast_grades,
        deliveries,
        output_dir,
    )


def stream_online_model(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 5,
    output_dir: str | None = None,
) -> DataFrame:
    """Run online learning on a copy of the model: predict each batch of games, then train on its results.

    Compare ``p_home`` with ``saved_p_home`` to see whether online learning would help. Features use the schedule
    as of the batch's arrival, so later updates never change a prediction.
    """
    inputs = Inputs(spark, data_dir)
    static_inputs = {
        "known": inputs.reconciled(None),
        "start": load_model(inputs, output_dir),
    }
    return _replay_feeds(
        inputs,
        ["game_updates"],
        online.online_predictions,
        deliveries,
        output_dir,
        **static_inputs,
    )
