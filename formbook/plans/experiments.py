"""Model experiments. None of these jobs affects the serving model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formbook.folders import VersionedFolder
from formbook.models import experiments, fitting
from formbook.models.linear import weights_table
from formbook.models.metrics import evaluate, margin_errors
from formbook.operators.keys import lookup_join
from formbook.operators.picks import with_pick
from formbook.operators.schedule import SCORE_COLUMNS, played
from formbook.operators.teams import get_consistent_teams
from formbook.plans._steps import (
    build_lazy_holdout,
    build_materialized_holdout,
    temporary_holdout,
)
from formbook.schema import FEATURES, LABEL
from formbook.settings import SEED
from formbook.sources.inputs import Inputs
from formbook.sources.registry import METRICS_FILE, ModelRegistry
from formbook.sources.reports import write_metrics
from formbook.sources.tables import store
from formbook.workspace import (
    ScratchTable,
    materialize,
    resolve_output_folder,
    create_literal_df,
)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each season's accuracy and log loss using a model trained only on earlier seasons.

    This gives one out-of-sample evaluation per season, whereas the standard holdout split gives one overall.
    """
    features = (
        Inputs(spark, data_dir)
        .training_features()
        .selectExpr("season", LABEL, *FEATURES)
    )
    with ScratchTable(features) as df:
        report = experiments.walk_forward(df)
        return create_literal_df(spark, report.collect(), report.schema)


def regularization_search(
    spark: SparkSession,
    data_dir: str,
    *,
    exponents: Sequence[int] = range(-5, 2),
    output_dir: str | None = None
) -> DataFrame:
    """Fit a model for each regularization parameter ``c`` = 10^exponent, and flag the best on the validation set.

    The best model is saved as ``tuned_model``. Exponent 0 corresponds to the default model.
    """
    with temporary_holdout(Inputs(spark, data_dir).training_features()) as split:
        report, best_model = experiments.search_penalty(split, exponents)
    ModelRegistry(resolve_output_folder(spark, output_dir) / "tuned_model").save(
        best_model
    )
    return report


def feature_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the model on eight subsets of the feature groups, and compare their losses.

    ``no_market`` estimates performance for a league without betting lines.
    """
    with temporary_holdout(Inputs(spark, data_dir).training_features()) as split:
        report = experiments.ablate_feature_groups(split)
        return create_literal_df(spark, report.collect(), report.schema)


def per_conference_models(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a separate model on each conference's home games, and report its losses.

    This shows whether conferences differ enough to model separately. All weights are saved to ``conference_models``.
    """
    inputs = Inputs(spark, data_dir)
    home_teams = (
        get_consistent_teams(inputs.teams)
        .filter("conference is not null")
        .selectExpr("team as home_team", "conference")
    )
    features = lookup_join(
        build_lazy_holdout(inputs).rows, home_teams, ["home_team"], "inner"
    )
    report, models = experiments.compare_groups(
        materialize(features.selectExpr("conference", "split_name", LABEL, *FEATURES)),
        "conference",
    )
    store(
        weights_table(models),
        resolve_output_folder(spark, output_dir) / "conference_models",
    )
    return report


def margin_regression(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Regress the home margin on the features, and report holdout errors with the point spread as a baseline.

    The model is saved as ``margin_model``.
    """
    split = build_materialized_holdout(
        played(Inputs(spark, data_dir).training_features()), keep=SCORE_COLUMNS
    )
    model = fitting.fit_margin_model(split.train)
    ModelRegistry(resolve_output_folder(spark, output_dir) / "margin_model").save(model)
    return margin_errors(split.validation, model.score())


def tree_challenger(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = SEED,
    output_dir: str | None = None
) -> DataFrame:
    """Score the holdout games with gradient-boosted trees to check for signal that a linear model misses.

    The model and its metrics are saved as ``challenger``.
    """
    split = build_materialized_holdout(
        Inputs(spark, data_dir).training_features(),
        keep=["game_id", "home_team", "away_team"],
    )
    model = fitting.fit_boosted_trees(split.train, seed)
    predictions = fitting.predict_with_trees(split.validation, model)
    with VersionedFolder(
        resolve_output_folder(spark, output_dir) / "challenger"
    ).publishing() as staging_dir:
        model.save((staging_dir / "trees").path)
        write_metrics(evaluate(predictions), staging_dir / METRICS_FILE)
    return with_pick(predictions).select(
        "game_id", "season", LABEL, "p_home", "pred_winner"
    )
