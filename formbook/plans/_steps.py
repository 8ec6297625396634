"""Pipeline steps shared by multiple jobs."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from formbook.folders import Folder
from formbook.models.holdout import HoldoutSplit, split_holdout
from formbook.models.linear import LinearModel
from formbook.operators.quality import disagreements
from formbook.schema import FEATURES, LABEL
from formbook.settings import HELD_OUT_SEASONS, TRAINING_SEASONS
from formbook.sources.inputs import Inputs
from formbook.sources.registry import SavedModel, get_serving_registry
from formbook.sources.schedule_store import ScheduleStore
from formbook.sources.tables import SnapshotTable
from formbook.workspace import (
    ScratchTable,
    materialize,
    get_configured_output,
    run_concurrently,
)

log = logging.getLogger(__name__)


def build_features_with_conflict_report(
    inputs: Inputs, build_fn: Callable[[], DataFrame], output: Folder
) -> DataFrame:
    """Build features from reconciled inputs and concurrently write a report of the excluded conflicting keys."""
    features, _ = run_concurrently(
        inputs.spark, build_fn, lambda: _report_conflicts(inputs, output)
    )
    return features


def _report_conflicts(inputs: Inputs, output: Folder) -> None:
    """Write the betting line and team keys that have conflicting rows, and log their counts."""
    conflicts = disagreements(inputs.feature_lines, inputs.feature_teams)
    observation = Observation()
    folder = output / "disagreements"
    SnapshotTable(folder, conflicts.schema).replace(
        conflicts.observe(
            observation, expr("count(game_id) as lines"), expr("count(team) as teams")
        )
    )
    n_lines = observation.get["lines"]
    n_teams = observation.get["teams"]
    if n_lines or n_teams:
        log.warning(
            "ignoring the lines of %d games and %d teams whose rows disagree; see %s",
            n_lines,
            n_teams,
            folder,
        )


def merge_schedule(inputs: Inputs, output: Folder) -> DataFrame:
    """Upsert the download and the full change feed into the schedule stored in ``output``, and return the result."""
    return ScheduleStore(output / "schedule").catch_up(
        inputs.raw("games"), inputs.updates
    )


def build_materialized_holdout(
    features: DataFrame, held_out: int = HELD_OUT_SEASONS, keep: Sequence[str] = ()
) -> HoldoutSplit:
    """Materialize a feature table and return its holdout split, for jobs that scan it repeatedly."""
    return split_holdout(
        materialize(features.selectExpr("season", LABEL, *FEATURES, *keep)), held_out
    )


@contextmanager
def temporary_holdout(
    features: DataFrame, held_out: int = HELD_OUT_SEASONS
) -> Iterator[HoldoutSplit]:
    """Yield a holdout split backed by a scratch table, for jobs that don't read the features after the block exits."""
    with ScratchTable(features.selectExpr("season", LABEL, *FEATURES)) as df:
        yield split_holdout(df, held_out)


def build_lazy_holdout(inputs: Inputs) -> HoldoutSplit:
    """Return a lazy holdout split of the training features, for jobs that scan them once."""
    return split_holdout(
        inputs.training_features(),
        HELD_OUT_SEASONS,
        inputs.scheduled_in(TRAINING_SEASONS),
    )


def find_model(inputs: Inputs, output_dir: str | None) -> SavedModel:
    """Return the serving model: the latest in the output folder, falling back to the one in the input folder."""
    output = get_configured_output(inputs.spark, output_dir)
    if output and (latest_model := get_serving_registry(output).latest()):
        return latest_model
    log.info(
        "no trained model in %s; using the one among the inputs",
        output or "an output folder",
    )
    return SavedModel(inputs.folder)


def load_model(inputs: Inputs, output_dir: str | None) -> LinearModel:
    """Load the serving model's weights."""
    return find_model(inputs, output_dir).load()
