"""Plans for predicting with the active model: the latest in ``output_dir``, falling back to the input model."""

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from formbook.functions.parsing import ISO_8601
from formbook.models.explain import explain_picks
from formbook.models.linear import LinearModel
from formbook.operators import picks, title_odds, track_record
from formbook.operators.features import conform_features
from formbook.operators.lines import filter_lines_by_season, with_market_features
from formbook.operators.schedule import (
    filter_week,
    regular_season,
    collect_seasons,
    normalize_games,
)
from formbook.plans import training
from formbook.plans._steps import find_model, load_model, merge_schedule
from formbook.schema import GAME_KEYS
from formbook.settings import CURRENT_SEASON, CURRENT_WEEK, SEED, TEAM_TABLES
from formbook.sources import reports
from formbook.sources.inputs import Inputs
from formbook.sources.schedule_store import ScheduleStore
from formbook.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _build_week_report(
    inputs: Inputs, model: LinearModel, season: int, week: int
) -> DataFrame:
    return picks.build_pick_report(
        model.predict(filter_week(inputs.serving_features([season]), season, week))
    )


def _load_and_log_model(inputs: Inputs, output_dir: str | None) -> LinearModel:
    saved_model = find_model(inputs, output_dir)
    model = saved_model.load()
    accuracy = saved_model.accuracy()
    log.info(
        "held-out accuracy of the model: %s",
        "not on record" if accuracy is None else f"{accuracy:.3f}",
    )
    return model


def score_games(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the home win probability for every regular-season game in ``seasons`` (default: all)."""
    inputs = Inputs(spark, data_dir)
    return (
        load_model(inputs, output_dir)
        .predict(inputs.serving_features(seasons))
        .select(*GAME_KEYS, "p_home")
    )


def pick_winner(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the predicted winner and its win probability for every regular-season game."""
    return picks.with_pick(
        score_games(spark, data_dir, seasons=seasons, output_dir=output_dir)
    ).drop("p_home")


def prediction_report(
    spark: SparkSession,
    data_dir: str,
    *,
    seasons: Sequence[int] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the sorted pick report for entire seasons without writing it."""
    predictions = score_games(spark, data_dir, seasons=seasons, output_dir=output_dir)
    return picks.build_pick_report(predictions).orderBy(
        *picks.get_report_sort_columns()
    )


def predict_week(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    week: int = 1,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict one week's winners and write a CSV report named by season, week and run time."""
    inputs = Inputs(spark, data_dir)
    report = _build_week_report(
        inputs, _load_and_log_model(inputs, output_dir), season, week
    )
    folder = resolve_output_folder(spark, output_dir) / "reports"
    return reports.publish_week(
        report, folder, season, week, run_time or datetime.now()
    )


def predict_from_backup_feeds(
    spark: SparkSession,
    data_dir: str,
    tables: Mapping[str, DataFrame] | None = None,
    *,
    season: int = CURRENT_SEASON,
    week: int = CURRENT_WEEK,
    time_format: str = ISO_8601,
    team_sources: Sequence[str] = TEAM_TABLES,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a weekly report from backup feeds, and return it with the features sensitive to input format.

    ``tables`` overrides the tables in ``data_dir``. Unjoinable lines, missing teams and unparseable timestamps
    each log a warning and leave the affected features at their defaults, but the report is still written.
    """
    inputs = Inputs(spark, data_dir, tables, time_format, team_sources)
    model = _load_and_log_model(inputs, output_dir)
    predictions = materialize(
        model.predict(filter_week(inputs.serving_features([season]), season, week))
    )
    folder = resolve_output_folder(spark, output_dir) / "reports"
    report = reports.publish_week(
        picks.build_pick_report(predictions),
        folder,
        season,
        week,
        run_time or datetime.now(),
    )
    feature_columns = (
        "home_days_rest",
        "away_days_rest",
        "conference_game",
        "away_travel_km",
    )
    return report.join(
        predictions.select("game_id", *feature_columns), "game_id"
    ).select(*report.columns, *feature_columns)


def weekly_predictions(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    week: int = CURRENT_WEEK,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the current week's report, using the current time as the run time."""
    return predict_week(
        spark, data_dir, season=season, week=week, output_dir=output_dir
    )


def train_then_predict(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a model with the default settings, then write the season's week 1 report.

    The prediction step reloads the saved model, as a separate application would.
    """
    output_dir = resolve_output_folder(spark, output_dir).path
    training.train_evaluate(spark, data_dir, output_dir=output_dir)
    return predict_week(spark, data_dir, output_dir=output_dir)


def update_then_predict(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    week: int = 10,
    run_time: datetime = datetime(2025, 11, 5, 12),
    output_dir: str | None = None,
) -> DataFrame:
    """Apply change feed updates received before ``run_time`` and regenerate the week's report.

    Each pick is compared with the pick from the original schedule snapshot. The run time determines both the
    schedule version and the report name, so reruns reproduce them.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    model = load_model(inputs, output_dir)
    previous_report = _build_week_report(inputs, model, season, week)

    updates = inputs.updates.filter(f"received_at < timestamp_ntz '{run_time}'")
    schedule_store = ScheduleStore(output / "schedule_by_run_time")
    merged_schedule = schedule_store.catch_up(
        inputs.raw("games"), updates, version=int(f"{run_time:%Y%m%d%H%M%S}")
    )

    report = _build_week_report(
        inputs.with_schedule(merged_schedule), model, season, week
    )
    return picks.with_previous_pick(
        reports.publish_week(report, output / "reports", season, week, run_time),
        previous_report,
    )


def backfill_predictions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Backfill one report per season and week in a single pass over the schedule.

    Reruns keep existing reports and build features only for seasons with missing reports.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir) / "backfill"
    model = load_model(inputs, output_dir)
    seasons = collect_seasons(
        reports.filter_unreported_weeks(regular_season(inputs.games), folder)
    )
    return reports.publish_missing_weeks(
        picks.build_pick_report(model.predict(inputs.serving_features(seasons))), folder
    )


def season_track_record(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    weeks: int = 18,
    first_run: datetime = datetime(2025, 9, 3, 12),
    output_dir: str | None = None,
) -> DataFrame:
    """Replay a season's weekly runs on point-in-time schedules, then archive and evaluate the reports.

    Unlike a backtest on the final schedule, this avoids leakage from late-arriving results. Reruns keep
    completed reports, write the missing ones, and evaluate all of them against the latest results.
    """
    if weeks < 1:
        raise ValueError(f"at least one week is needed, not {weeks}")
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    model = load_model(inputs, output_dir)
    archive = output / "track_record"
    runs = {week: first_run + timedelta(weeks=week - 1) for week in range(1, weeks + 1)}
    if missing_runs := reports.get_unpublished_runs(archive, season, runs):
        raw_snapshots = track_record.get_schedules_as_of_runs(
            inputs.raw("games"), inputs.updates, season, missing_runs
        )
        schedules = normalize_games(raw_snapshots, ["run"], inputs.time_format)
        with track_record.build_features_as_of_runs(
            schedules, inputs.feature_teams, season, missing_runs
        ) as games:
            features = with_market_features(
                inputs.with_own_spread(games),
                filter_lines_by_season(inputs.feature_lines, [season]),
            )
            reports.publish_runs(
                picks.build_pick_report(model.predict(conform_features(features))),
                archive,
                season,
                missing_runs,
            )
    return track_record.grade_weeks(
        reports.read_runs(archive, season, runs), merge_schedule(inputs, output), runs
    )


def score_and_explain_games(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the pick and its top contributing feature for every training game.

    Use this to explain why the model favored a team.
    """
    inputs = Inputs(spark, data_dir)
    model = load_model(inputs, output_dir)
    return explain_picks(inputs.training_features(), model)


def projected_season_wins(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Project each team's win total as its wins to date plus its win probabilities in the remaining games."""
    inputs = Inputs(spark, data_dir)
    return picks.projected_wins(
        load_model(inputs, output_dir).predict(inputs.serving_features([season]))
    )


def division_title_odds(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    seed: int = SEED,
    trials: int = title_odds.DEFAULT_TRIALS,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate each team's division title probability by simulating the remaining games from model predictions."""
    inputs = Inputs(spark, data_dir)
    predictions = load_model(inputs, output_dir).predict(
        inputs.serving_features([season])
    )
    return title_odds.simulate_title_odds(predictions, inputs.teams, seed, trials)
