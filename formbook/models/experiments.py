"""Experiments that compare win models. Inputs are scanned repeatedly, so materialize them first."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, lit, map_from_arrays

from formbook.models.holdout import TRAIN, HoldoutSplit
from formbook.models.linear import (
    LinearModel,
    predict_with_each,
    predict_with_own_model,
)
from formbook.models.metrics import evaluate, evaluate_splits
from formbook.models.newton import ModelVariant, fit_per_group, fit_variants
from formbook.models.scaling import summarize_by, training_summary
from formbook.operators.keys import lookup_join
from formbook.operators.schedule import filter_seasons
from formbook.schema import FEATURE_GROUPS, FEATURES
from formbook.workspace import create_empty_df, materialize, create_literal_df

FEATURE_SETS = {
    "all": FEATURES,
    "market_only": FEATURE_GROUPS["market"],
    "market_and_priors": FEATURE_GROUPS["market"] + FEATURE_GROUPS["priors"],
    **{
        f"no_{group}": tuple(name for name in FEATURES if name not in excluded)
        for group, excluded in FEATURE_GROUPS.items()
    },
}


def walk_forward(features: DataFrame) -> DataFrame:
    """Evaluate each season with a model whose scaling and weights are fitted on all prior seasons only."""
    season_summaries = summarize_by(features, "season")
    seasons = sorted(season_summaries)
    prior_summaries = zip(
        seasons[1:],
        accumulate(season_summaries[season] for season in seasons),
        strict=False,
    )
    train_summaries = {
        season: summary
        for season, summary in prior_summaries
        if summary.has_both_labels
    }
    if not train_summaries:
        schema = "season int, train_rows long, test_rows long, accuracy double, log_loss double"
        return create_empty_df(features.sparkSession, schema)

    variants = {
        season: ModelVariant(expr(f"season < {season}"), summary.scaling())
        for season, summary in train_summaries.items()
    }
    models = fit_variants(features, variants)
    model_map = map_from_arrays(
        lit(list(models)), array(*(model.as_value() for model in models.values()))
    )
    predictions = predict_with_own_model(
        filter_seasons(features, models).withColumn("model", model_map[col("season")])
    )
    row_count_cases = " ".join(
        f"when {season} then {summary.rows}L"
        for season, summary in train_summaries.items()
    )
    return evaluate(predictions, "season").selectExpr(
        "season",
        f"case season {row_count_cases} end as train_rows",
        "games as test_rows",
        "accuracy",
        "log_loss",
    )


def search_penalty(
    split: HoldoutSplit, exponents: Sequence[int]
) -> tuple[DataFrame, LinearModel]:
    """Grid search ``c`` = 10^exponent and return the losses and the model with the lowest validation loss."""
    scaling = training_summary(split.train).scaling()
    variants = {
        exponent: ModelVariant(lit(True), scaling, c=10.0**exponent)
        for exponent in exponents
    }
    models = fit_variants(split.train, variants)
    losses = evaluate_splits(
        predict_with_each(split.rows, models, "c_exponent"), "c_exponent"
    ).collect()
    best = min(losses, key=lambda row: (row.validation_log_loss, row.c_exponent))
    report = create_literal_df(
        split.rows.sparkSession,
        (
            (row.c_exponent, row.train_log_loss, row.validation_log_loss, row is best)
            for row in sorted(losses)
        ),
        "c_exponent int, train_log_loss double, validation_log_loss double, best boolean",
    )
    return report, models[best.c_exponent]


def ablate_feature_groups(split: HoldoutSplit) -> DataFrame:
    """Fit a model on each of the ``FEATURE_SETS`` and return its training and validation losses."""
    scaling = training_summary(split.train).scaling()
    variants = {
        name: ModelVariant(lit(True), scaling, features)
        for name, features in FEATURE_SETS.items()
    }
    predictions = predict_with_each(
        split.rows, fit_variants(split.train, variants), "feature_set"
    )
    count_cases = " ".join(
        f"when '{name}' then {len(features)}" for name, features in FEATURE_SETS.items()
    )
    return evaluate_splits(predictions, "feature_set").selectExpr(
        "feature_set",
        f"case feature_set {count_cases} end as feature_count",
        "train_log_loss",
        "validation_log_loss",
    )


def compare_groups(df: DataFrame, group_col: str) -> tuple[DataFrame, DataFrame]:
    """Fit one model per group and return the losses and the models. ``df`` must have a ``split_name`` column."""
    models = materialize(fit_per_group(df.filter(f"split_name = '{TRAIN}'"), group_col))
    predictions = predict_with_own_model(lookup_join(df, models, [group_col], "inner"))
    return evaluate_splits(predictions, group_col), models
