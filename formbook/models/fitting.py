"""Fit individual models. Each fit scans its input repeatedly, so materialize it first."""

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from formbook import settings
from formbook.functions.probability import clip_probability
from formbook.models.linear import LinearModel
from formbook.models.newton import MAX_ITERATIONS, ModelVariant, fit_variants
from formbook.models.scaling import training_summary, to_ml_vector
from formbook.schema import FEATURES, LABEL
from formbook.workspace import in_bounded_tasks

MARGIN = "home_score - away_score"


def _build_training_examples(
    train_df: DataFrame, scaling: LinearModel, label_sql: str
) -> DataFrame:
    features = to_ml_vector(*map(scaling.standardized, FEATURES))
    return train_df.select(
        features.alias("features"), expr(f"double({label_sql}) as label")
    )


def fit_win_model(train_df: DataFrame, c: float = 1.0) -> LinearModel:
    """Fit a logistic regression, minimizing ``c`` * total log loss + 0.5 * sum of squared weights."""
    summary = training_summary(train_df)
    nonconstant_features = [
        name
        for name, variance in zip(FEATURES, summary.variances, strict=True)
        if variance > 0
    ]
    return fit_variants(
        train_df,
        {"all": ModelVariant(lit(True), summary.scaling(), nonconstant_features, c)},
    )["all"]


def fit_margin_model(played_games: DataFrame) -> LinearModel:
    """Fit a ridge regression for the home margin, minimizing total squared error + sum of squared weights."""
    summary = training_summary(played_games, needs_both_labels=False)
    scaling = summary.scaling()
    # Spark ML averages the loss, and divides the penalty by the standard deviation of the label.
    label_stddev = played_games.selectExpr(f"stddev_pop({MARGIN})").first()[0]
    estimator = LinearRegression(
        regParam=label_stddev / summary.rows,
        standardization=False,
        solver="normal",
        maxIter=MAX_ITERATIONS,
        tol=1e-8,
    )
    model = estimator.fit(_build_training_examples(played_games, scaling, MARGIN))
    return scaling.with_weights(model.coefficients.toArray(), model.intercept)


def fit_boosted_trees(
    train_df: DataFrame, seed: int, trees: int = 12, max_depth: int = 3
) -> GBTClassificationModel:
    """Fit gradient-boosted trees to predict home wins. Game outcomes are noisy, so the trees are kept shallow."""
    num_rows = training_summary(train_df).rows
    max_task_rows = max(
        settings.get_task_rows(train_df.sparkSession) // len(FEATURES), 1
    )
    estimator = GBTClassifier(
        labelCol=LABEL,
        maxIter=trees,
        maxDepth=max_depth,
        minInstancesPerNode=50,
        seed=seed,
    )
    train_cols = to_ml_vector(*FEATURES).alias("features"), LABEL
    if num_rows <= max_task_rows:
        return estimator.fit(train_df.select(*train_cols))
    # Size tasks by rows, not bytes: the estimator caches each row as objects over 10x its stored size.
    with in_bounded_tasks(
        train_df.select(*FEATURES, LABEL), max_task_rows
    ) as bounded_df:
        return estimator.fit(bounded_df.select(*train_cols))


def predict_with_trees(features: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Add the ensemble's ``p_home``, clipped to be strictly between 0 and 1."""
    predictions = model.transform(
        features.withColumn("features", to_ml_vector(*FEATURES))
    )
    return predictions.select(
        *features.columns,
        clip_probability(vector_to_array("probability")[1]).alias("p_home"),
    )
