"""Online learning of the win model from streaming game results."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from formbook.folders import Folder
from formbook.models.linear import LinearModel
from formbook.models.newton import (
    SIZE,
    sum_loss_terms,
    weight_vector,
    with_weight_vector,
)
from formbook.operators.keys import apply_bloom_filter
from formbook.operators.schedule import played, regular_season, collect_seasons
from formbook.operators.updates import normalize_updates
from formbook.schema import FEATURE_TABLE_SCHEMA, LABEL
from formbook.sources.inputs import Inputs
from formbook.sources.schedule_store import ScheduleStore
from formbook.sources.tables import AppendTable, SnapshotTable
from formbook.streaming.live_table import LiveTable, create_live_table
from formbook.workspace import ScratchTable, create_literal_df

PREDICTION_COLUMNS = (
    "game_id",
    "season",
    "model_version",
    LABEL,
    "saved_p_home",
    "p_home",
)


class OnlineModel:
    """Model weights and their precision (inverse covariance) matrix, versioned by batch.

    Each batch updates the weights with one Newton step on its log loss, regularized by the precision
    accumulated so far, as in an extended Kalman filter. The ``start`` model is the prior, weighted
    as ``prior_games`` games with a 50% win probability.
    """

    def __init__(self, root: Folder, start: LinearModel, prior_games: int):
        self._start = start
        self._prior = np.eye(SIZE) * prior_games / 4
        self._table = SnapshotTable(
            root, "weights array<double>, precision array<array<double>>"
        )

    def after(self, batch_id: int | None = None) -> tuple[LinearModel, np.ndarray]:
        """Return the model and precision matrix after training on the given batch, by default the latest."""
        state = self._table.read(batch_id).first()
        if state is None:
            return self._start, self._prior
        return with_weight_vector(self._start, state.weights), np.array(state.precision)

    def learn(self, games: DataFrame, batch_id: int) -> None:
        """Update the previous batch's model with the labeled ``games`` and save the result."""
        model, precision = self.after(batch_id - 1)
        (loss_terms,) = sum_loss_terms(games, [(model, lit(True))])
        precision = precision + loss_terms.curvature
        weights = weight_vector(model) - np.linalg.solve(precision, loss_terms.gradient)
        row = (weights.tolist(), precision.tolist())
        self._table.replace(
            create_literal_df(self._table.spark, [row], self._table.schema), batch_id
        )


class _PointInTimeSchedule:
    """A point-in-time view of the schedule as of each batch.

    The downloaded snapshot may be newer than the feed, so each of its rows is included only once a
    message has been received at or after the row's ``updated_at``.
    """

    def __init__(self, root: Folder, snapshot: DataFrame):
        self._download = snapshot
        self._store = ScheduleStore(root / "schedule")
        self._clock = AppendTable(root / "clock", "received_at timestamp_ntz")

    def after(self, batch: DataFrame, batch_id: int) -> DataFrame:
        self._clock.append(
            batch.selectExpr("max(received_at) as received_at"), batch_id
        )
        previous_cutoff, cutoff = (
            self._time_of(version) for version in (batch_id - 1, batch_id)
        )
        newly_visible = self._download.filter(
            f"updated_at <= {cutoff} and (updated_at <= {previous_cutoff}) is not true"
        )
        # Version 0 of the store holds the initial rows from the downloaded snapshot.
        return self._store.catch_up(newly_visible, batch, batch_id + 1)

    def _time_of(self, batch_id: int) -> str:
        """Return the latest ``received_at`` up to the given batch as a SQL literal."""
        max_received_at = (
            self._clock.read(batch_id).selectExpr("string(max(received_at))").first()[0]
        )
        return f"timestamp_ntz '{max_received_at}'" if max_received_at else "null"


def online_predictions(
    updates: DataFrame,
    output: Folder,
    known: Inputs,
    start: LinearModel,
    prior_games: int = 2000,
) -> LiveTable:
    """Predict each game using the model version from before its result arrived.

    ``p_home`` comes from the online model, trained on ``model_version`` batches at that point, and
    ``saved_p_home`` from the frozen ``start`` model. Each game is used for training once, in the first
    batch that leaves it marked as played. Its features use only the messages delivered so far, together
    with the lines, teams and earlier games in ``known``.
    """
    schedule = _PointInTimeSchedule(output, known.raw("games"))
    online_model = OnlineModel(output / "model", start, prior_games)
    schema = (
        f"{FEATURE_TABLE_SCHEMA}, model_version int, saved_p_home double, p_home double"
    )
    table = AppendTable(output / "predictions", schema)

    def append_predictions(inputs: Inputs, game_ids: DataFrame, batch_id: int) -> None:
        batch_games = apply_bloom_filter(
            played(inputs.games), game_ids, ["game_id"]
        ).join(game_ids.distinct(), "game_id")
        with ScratchTable(
            batch_games.join(table.read(batch_id - 1), "game_id", "left_anti")
        ) as newly_played:
            features = inputs.build_features(
                collect_seasons(newly_played), across_seasons=False, only=newly_played
            )
            baseline = start.predict(features).withColumnRenamed(
                "p_home", "saved_p_home"
            )
            model, _ = online_model.after(batch_id - 1)
            table.append(
                model.predict(baseline).withColumn("model_version", lit(batch_id)),
                batch_id,
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        inputs = known.with_schedule(schedule.after(batch, batch_id))
        # Feature building reads the schedule several times, so materialize it with changes merged and times parsed.
        with ScratchTable(regular_season(inputs.games)) as games:
            inputs.games = games
            append_predictions(inputs, batch.select("game_id"), batch_id)
        online_model.learn(table.added_in(batch_id), batch_id)

    return create_live_table(
        normalize_updates(updates),
        output,
        process_batch,
        lambda: table.read().select(*PREDICTION_COLUMNS),
    )
