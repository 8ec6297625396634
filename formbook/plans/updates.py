"""Batch jobs that apply the schedule's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formbook.operators import updates
from formbook.plans._steps import merge_schedule
from formbook.schema import LABEL
from formbook.settings import CURRENT_SEASON, FIRST_SEASON, season_range
from formbook.sources.elo_store import EloStore
from formbook.sources.feature_store import FeatureStore
from formbook.sources.inputs import Inputs
from formbook.sources.tables import store
from formbook.workspace import resolve_output_folder


def merge_game_updates(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored schedule and return the current state of each game.

    The latest change to a game wins, regardless of arrival order. ``origin`` indicates whether a game is
    unchanged from the download, updated or inserted.
    """
    merged_df = merge_schedule(
        Inputs(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return merged_df.select(*updates.STATE_COLUMNS, "updated_at", "origin")


def game_version_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Store the change feed as numbered game versions, each valid until the next change (SCD Type 2).

    Supports point-in-time lookups of the schedule behind an earlier prediction. No-op updates do not create
    a version.
    """
    history = updates.build_version_history(Inputs(spark, data_dir).updates)
    return store(history, resolve_output_folder(spark, output_dir) / "game_versions")


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = CURRENT_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally refresh the feature table from the change feed and return the inserts, updates and deletes.

    The first run backfills the table from the downloaded schedule. Later runs recompute only the affected games.
    A score correction affects the game itself, both teams' next three games and their next season.
    """
    seasons = season_range(first_season, last_season)
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    feature_store = FeatureStore(output / "features")
    feature_store.fill(inputs, seasons)
    changes = feature_store.refresh(
        inputs.with_schedule(merge_schedule(inputs, output)), seasons
    )
    return changes.select("game_id", "season", "change_type", "changed_features", LABEL)


def refresh_elo_ratings(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored Elo ratings from the change feed and return all rows, flagging recomputed ones as ``replayed``.

    The first run processes every week. Later runs resume a season from its earliest week with a new, corrected or
    withdrawn result, so a new week of results takes one pass and unaffected seasons are skipped.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    elo_store = EloStore(output / "elo")
    version = elo_store.refresh(
        inputs.with_schedule(merge_schedule(inputs, output)).results
    )
    return (
        elo_store.read()
        .withColumn("replayed", col("version").eqNullSafe(version))
        .drop("version")
    )


def record_known_at_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team's season record for each game and side, using only messages received before kickoff.

    Backtesting on the final schedule would leak late-arriving and corrected results.
    """
    return updates.compute_record_at_kickoff(Inputs(spark, data_dir).updates)
