"""Plans for monitoring the active model and its input features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from formbook.models import explain, metrics, profiling
from formbook.operators import picks
from formbook.plans._steps import (
    build_lazy_holdout,
    load_model,
    build_materialized_holdout,
)
from formbook.schema import FEATURES, LABEL
from formbook.settings import SEED, TRAINING_SEASONS
from formbook.sources.inputs import Inputs
from formbook.sources.reports import publish_metrics
from formbook.workspace import materialize, resolve_output_folder


def _score_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return load_model(inputs, output_dir).predict(inputs.training_features())


def _score_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return load_model(inputs, output_dir).predict(build_lazy_holdout(inputs).validation)


def accuracy(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute accuracy by week of the season to show how much it drops in early weeks."""
    return metrics.evaluate(_score_history(spark, data_dir, output_dir), "week").drop(
        "log_loss"
    )


def log_loss(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute log loss by label (home win or not) to show which class is harder to predict."""
    return metrics.evaluate(_score_history(spark, data_dir, output_dir), LABEL).drop(
        "accuracy"
    )


def metrics_json(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Evaluate the model on the combined holdout seasons and write the metrics as JSON."""
    holdout_metrics = metrics.evaluate(_score_validation(spark, data_dir, output_dir))
    return publish_metrics(
        holdout_metrics, resolve_output_folder(spark, output_dir) / "held_out_metrics"
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the model's accuracy and log loss for each season as JSON.

    Declining performance in recent seasons indicates that the model needs retraining.
    """
    season_metrics = metrics.evaluate(
        _score_history(spark, data_dir, output_dir), "season"
    )
    return publish_metrics(
        season_metrics, resolve_output_folder(spark, output_dir) / "season_metrics"
    )


def model_ranking_quality(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute the exact AUC and KS statistic for the model score and the spread baseline, per split.

    Both metrics ignore calibration, so they show whether the model ranks games better than the market.
    """
    inputs = Inputs(spark, data_dir)
    scorers = {
        "model": load_model(inputs, output_dir).score(),
        "spread": -col("spread_line"),
    }
    return metrics.ranking_quality(build_lazy_holdout(inputs).rows, scorers)


def model_calibration(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compare the model's predicted probabilities with observed win rates, per split."""
    inputs = Inputs(spark, data_dir)
    return metrics.calibration(
        load_model(inputs, output_dir).predict(build_lazy_holdout(inputs).rows),
        "split_name",
    )


def costliest_misses(
    spark: SparkSession,
    data_dir: str,
    *,
    top_n: int = 10,
    output_dir: str | None = None
) -> DataFrame:
    """Rank the ``top_n`` most confident incorrect picks in each season.

    Inspect these games first for bad inputs. Ties and unplayed games are excluded.
    """
    return picks.get_most_confident_misses(
        _score_history(spark, data_dir, output_dir), top_n
    )


def bootstrap_metric_intervals(
    spark: SparkSession,
    data_dir: str,
    *,
    resamples: int = 500,
    seed: int = SEED,
    output_dir: str | None = None
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for holdout accuracy and log loss.

    The intervals show how much of a change in the metrics could be sampling noise.
    """
    return metrics.bootstrap_intervals(
        _score_validation(spark, data_dir, output_dir), resamples, seed
    )


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    output_dir: str | None = None
) -> DataFrame:
    """Permute one feature at a time in the holdout set and report the increase in loss.

    A feature whose permutation does not increase the loss does not justify its data feed.
    """
    inputs = Inputs(spark, data_dir)
    model = load_model(inputs, output_dir)
    holdout = materialize(
        build_lazy_holdout(inputs).validation.selectExpr("game_id", LABEL, *FEATURES)
    )
    return explain.permutation_importance(holdout, model, seed)


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and serving features for the same games and count mismatches per feature.

    Training carries form and rest over from the previous season but serving does not, so early-week feature
    values differ from those the model was trained on.
    """
    inputs = Inputs(spark, data_dir).for_comparison()
    return profiling.compare_feature_tables(
        inputs.training_features(), inputs.serving_features(TRAINING_SEASONS)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI) for every holdout season.

    A high value indicates drift from the training distribution.
    """
    return profiling.feature_drift(
        build_materialized_holdout(Inputs(spark, data_dir).training_features())
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the features and the label.

    Strongly correlated features share weight, which matters when interpreting or pruning the model.
    """
    features = Inputs(spark, data_dir).training_features().selectExpr(LABEL, *FEATURES)
    return profiling.feature_correlations(materialize(features))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles and the exact minimum and maximum of each feature.

    Scaling is sensitive to outliers, and this finds them in a single pass without sorting.
    """
    return profiling.feature_quantiles(Inputs(spark, data_dir).training_features())
