"""Jobs that train and deploy the win model."""

from pyspark.sql import DataFrame, Row, SparkSession

from formbook.folders import Folder
from formbook.models.fitting import fit_win_model
from formbook.models.holdout import (
    TRAIN,
    VALIDATION,
    HoldoutSplit,
    check_held_out_count,
)
from formbook.models.linear import predict_with_each
from formbook.models.metrics import METRICS, evaluate
from formbook.plans._steps import (
    build_features_with_conflict_report,
    load_model,
    build_materialized_holdout,
    temporary_holdout,
)
from formbook.settings import FIRST_SEASON, HELD_OUT_SEASONS, LAST_SEASON, season_range
from formbook.sources.inputs import Inputs
from formbook.sources.registry import ModelRegistry, SavedModel, get_serving_registry
from formbook.workspace import resolve_output_folder, create_literal_df


def _extract_metrics(metrics_row: Row) -> dict[str, float]:
    return {name: metrics_row[name] for name in METRICS}


def _fit_and_save(
    split: HoldoutSplit, output: Folder
) -> tuple[SavedModel, dict[str, Row]]:
    """Fit on the training split, save with validation metrics, and return the saved model and per-split metrics."""
    model = fit_win_model(split.train)
    metrics = {
        row.split_name: row
        for row in evaluate(model.predict(split.rows), "split_name").collect()
    }
    return (
        get_serving_registry(output).save(model, _extract_metrics(metrics[VALIDATION])),
        metrics,
    )


def train_evaluate(
    spark: SparkSession,
    data_dir: str,
    *,
    first_season: int = FIRST_SEASON,
    last_season: int = LAST_SEASON,
    held_out: int = HELD_OUT_SEASONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a new win model and deploy it with its validation accuracy and log loss.

    The model is not refitted on the held-out seasons, so the stored metrics describe exactly what is served.
    An interrupted run leaves the previous model deployed.
    """
    check_held_out_count(held_out)
    seasons = season_range(first_season, last_season)
    inputs = Inputs(spark, data_dir).reconciled(seasons)
    output = resolve_output_folder(spark, output_dir)
    features = build_features_with_conflict_report(
        inputs, lambda: inputs.training_features(seasons), output
    )
    with temporary_holdout(features, held_out) as split:
        _, metrics = _fit_and_save(split, output)
    val_metrics = metrics[VALIDATION]
    return create_literal_df(
        spark,
        [
            (
                metrics[TRAIN].games,
                val_metrics.games,
                split.seasons[0],
                val_metrics.accuracy,
                val_metrics.log_loss,
            )
        ],
        "train_rows long, validation_rows long, first_validation_season int, accuracy double, log_loss double",
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train on the default seasons and return the saved model's 17-row weights table.

    The weights apply to standardized features, so their magnitudes are comparable.
    """
    with temporary_holdout(Inputs(spark, data_dir).training_features()) as split:
        saved_model, _ = _fit_and_save(split, resolve_output_folder(spark, output_dir))
    return saved_model.weights()


def model_roundtrip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the win model, then score the validation games with the reloaded model."""
    split = build_materialized_holdout(
        Inputs(spark, data_dir).training_features(), keep=["game_id"]
    )
    saved_model, _ = _fit_and_save(split, resolve_output_folder(spark, output_dir))
    return (
        saved_model.load()
        .predict(split.validation)
        .select("game_id", "season", "home_win", "p_home")
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train a candidate and promote it if its validation log loss is lower than the deployed model's.

    This makes scheduled retraining safe. The better model is served and the other is saved as ``runner_up``.
    """
    inputs = Inputs(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    current_model = load_model(inputs, output_dir)
    with temporary_holdout(inputs.training_features()) as split:
        models = {"current": current_model, "candidate": fit_win_model(split.train)}
        predictions = predict_with_each(split.validation, models, "model_name")
        metrics = {
            row.model_name: row for row in evaluate(predictions, "model_name").collect()
        }
    # The sort is stable, so the current model wins a tie.
    best_name, runner_up_name = sorted(models, key=lambda name: metrics[name].log_loss)
    ModelRegistry(output / "runner_up").save(
        models[runner_up_name], _extract_metrics(metrics[runner_up_name])
    )
    get_serving_registry(output).save(
        models[best_name], _extract_metrics(metrics[best_name])
    )
    return create_literal_df(
        spark,
        [(*metrics[name], name == best_name) for name in models],
        "model_name string, validation_rows long, accuracy double, log_loss double, in_service boolean",
    )
