"""Plans for analyzing betting markets and external forecasts and evaluating their accuracy."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from formbook.folders import VersionedFolder
from formbook.models.blend import apply_blend, fit_blend
from formbook.models.isotonic import calibration_maps
from formbook.models.metrics import calibration, evaluate
from formbook.operators import forecasts, lines, quotes
from formbook.operators.keys import lookup_join
from formbook.operators.picks import with_pick
from formbook.operators.schedule import deduplicate_games, collect_seasons
from formbook.plans._steps import load_model
from formbook.schema import LABEL
from formbook.settings import CURRENT_SEASON
from formbook.sources.inputs import Inputs
from formbook.sources.registry import METRICS_FILE
from formbook.sources.reports import publish_forecaster_picks, write_metrics
from formbook.sources.tables import store
from formbook.workspace import ScratchTable, materialize, resolve_output_folder


def favorite_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-season accuracy of picking the home team, the named favorite and the spread favorite.

    A useful model must outperform these baselines.
    """
    inputs = Inputs(spark, data_dir)
    return lines.compute_baseline_accuracy(inputs.results, inputs.lines)


def spread_cover_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covers, pushes, losses and mean margin against the spread by season and team.

    A lopsided record indicates that the market consistently mispriced the team.
    """
    inputs = Inputs(spark, data_dir)
    return lines.compute_cover_records(inputs.results, inputs.lines)


def closing_consensus_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median closing spread across bookmakers for each game.

    Only pre-game quotes are used, because later ones reflect in-game information.
    """
    inputs = Inputs(spark, data_dir)
    start_times = deduplicate_games(
        inputs.games.select("game_id", "season", "game_time")
    )
    return quotes.compute_closing_consensus(inputs.quotes, start_times)


def bookmaker_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each bookmaker's closing spread error to help choose a source for the spread feature."""
    inputs = Inputs(spark, data_dir)
    return quotes.compute_bookmaker_accuracy(inputs.quotes, inputs.results)


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize spread changes, total movement and favorite flips over all quotes, per game and bookmaker.

    Large movements suggest news that the schedule-based features don't capture.
    """
    return quotes.summarize_line_movement(Inputs(spark, data_dir).quotes)


def latest_picks_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one CSV report per forecaster with the picks implied by its latest probabilities.

    Reports use the same format as the model's report for easy comparison. Each run writes to its own
    folder.
    """
    inputs = Inputs(spark, data_dir)
    report = forecasts.latest_picks(inputs.forecasts, inputs.regular_games)
    return publish_forecaster_picks(
        report,
        resolve_output_folder(spark, output_dir) / "reports",
        run_time or datetime.now(),
    )


def forecast_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to the latest quote as of its timestamp, and flag underdog picks.

    The flagged forecasts are those that disagree with the market.
    """
    inputs = Inputs(spark, data_dir)
    return forecasts.against_market(inputs.forecasts, inputs.quotes)


def pick_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts in which the forecaster changed its pick, each with the previous forecast."""
    return forecasts.pick_changes(Inputs(spark, data_dir).forecasts)


def _load_graded_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return forecasts.label_forecasts(inputs.forecasts, inputs.results)


def forecast_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, log loss and Brier score by forecaster and season.

    Only the latest pre-game forecast counts, so frequent revisions carry no extra weight.
    """
    return forecasts.score_forecasters(_load_graded_forecasts(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed home win rates in ten probability bins per forecaster.

    Gaps between the two indicate over- or underconfidence.
    """
    return calibration(_load_graded_forecasts(spark, data_dir), "forecaster")


def forecasters_against_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare each forecaster with the active model on the same games, to assess which are worth paying for."""
    inputs = Inputs(spark, data_dir)
    labeled_forecasts = materialize(
        forecasts.label_forecasts(inputs.forecasts, inputs.results)
    )
    predictions = load_model(inputs, output_dir).predict(
        inputs.serving_features(collect_seasons(labeled_forecasts))
    )
    return forecasts.compare_with_model(labeled_forecasts, predictions)


def recalibrate_forecasts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit and store an isotonic calibration map for each forecaster.

    The map converts predicted probabilities to observed rates while preserving their order.
    """
    maps = calibration_maps(_load_graded_forecasts(spark, data_dir), "forecaster")
    return store(maps, resolve_output_folder(spark, output_dir) / "calibration_maps")


def blend_forecasts(
    spark: SparkSession,
    data_dir: str,
    *,
    season: int = CURRENT_SEASON,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit blend weights for the model and forecasters on earlier seasons, then predict the given season.

    Only games with a forecast are included. Publishes a new ``blend`` version with the weights, plus accuracy
    and log loss for the model and the blend on the season's completed games. The active model is unchanged.
    """
    inputs = Inputs(spark, data_dir)
    start_times = inputs.regular_games.filter(f"season <= {season:d}").select(
        "game_id", "season", "game_time"
    )
    with ScratchTable(
        forecasts.latest_pregame_forecasts(inputs.forecasts, start_times).drop(
            *forecasts.FORECAST_ORDER
        )
    ) as latest_forecasts:
        predictions = load_model(inputs, output_dir).predict(
            inputs.serving_features(collect_seasons(latest_forecasts))
        )
        label_expr = f"int(home_score > away_score) as {LABEL}"
        games = predictions.selectExpr(
            "game_id", "home_team", "away_team", label_expr, "p_home as p_model"
        )
        scratch_table = ScratchTable(
            lookup_join(latest_forecasts, games, ["game_id"], "inner")
        )
    with scratch_table as blend_inputs:
        weights = fit_blend(blend_inputs.filter(f"season < {season}"))
        picks = materialize(
            apply_blend(blend_inputs.filter(f"season = {season}"), weights)
        )

    unpivot_expr = "stack(2, 'model', p_model, 'blend', p_blend) as (predictor, p_home)"
    metrics = evaluate(
        picks.filter(f"{LABEL} is not null").selectExpr(LABEL, unpivot_expr),
        "predictor",
    )
    with VersionedFolder(
        resolve_output_folder(spark, output_dir) / "blend"
    ).publishing() as staging_folder:
        weights.coalesce(1).write.parquet((staging_folder / "weights.parquet").path)
        write_metrics(metrics, staging_folder / METRICS_FILE)
    picks = with_pick(picks.selectExpr("*", "p_blend as p_home"))
    return picks.select(
        "game_id", "forecasters", LABEL, "p_model", "p_blend", "pred_winner"
    )
