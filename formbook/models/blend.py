"""Blend the model with external forecasters using logistic regression on their log odds.

Each forecaster's input is its log odds minus the model's. A missing forecast is therefore equivalent
to agreeing with the model, and each game only needs terms for the forecasts it has.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from formbook.functions.probability import logistic
from formbook.models.holdout import TrainingError
from formbook.models.linear import INTERCEPT
from formbook.models.newton import MAX_ITERATIONS
from formbook.operators.keys import lookup_join
from formbook.schema import LABEL
from formbook.workspace import ScratchTable, create_literal_df

BLEND_SCHEMA = "input string, weight double"

# Probabilities are clipped to this range so that forecasts of 0 or 1 have finite log odds.
LEAST_PROBABILITY = 0.01
GREATEST_PROBABILITY = 0.99

# Cap the number of inputs because Spark ML holds a model's weights on a single machine.
MAX_INPUTS = 1_000_000


def _log_odds_sql(probability_col: str) -> str:
    clipped = f"least(greatest({probability_col}, {LEAST_PROBABILITY}D), {GREATEST_PROBABILITY}D)"
    return f"ln({clipped} / (1 - {clipped}))"


def blend_terms(forecasts: DataFrame) -> DataFrame:
    """Return one row per game and ``input``, with its ``value`` and the game's label.

    ``forecasts`` has one row per game and ``forecaster``, with the forecaster's ``p_home`` and the game's ``p_model``.
    """
    model_logit = _log_odds_sql("p_model")
    forecast_logit = _log_odds_sql("p_home")
    model_terms = forecasts.selectExpr(
        "game_id", LABEL, "'model' as input", f"{model_logit} as value"
    ).distinct()
    return model_terms.union(
        forecasts.selectExpr(
            "game_id",
            LABEL,
            "'forecaster:' || forecaster",
            f"{forecast_logit} - {model_logit}",
        )
    )


def fit_blend(forecasts: DataFrame) -> DataFrame:
    """Fit blend weights on the labeled games, minimizing total log loss + 0.5 * sum of squared weights.

    Return one row each for the unpenalized ``intercept``, the ``model`` and every ``forecaster:<name>`` in those games.
    """
    spark = forecasts.sparkSession
    terms = blend_terms(forecasts.filter(f"{LABEL} is not null"))
    input_names = sorted(
        terms.select("input")
        .distinct()
        .limit(MAX_INPUTS + 1)
        .toArrow()["input"]
        .to_pylist()
    )
    if not input_names:
        raise TrainingError(
            "there are no training rows: no played game of an earlier season has a forecast"
        )
    if len(input_names) > MAX_INPUTS:
        raise TrainingError(f"a blend can have at most {MAX_INPUTS} inputs")

    input_indices = create_literal_df(
        spark, enumerate(input_names), "slot int, input string"
    )
    sorted_terms = expr("sort_array(collect_list(struct(slot, value))) as terms")
    games = (
        lookup_join(terms, input_indices, ["input"], "inner")
        .groupBy("game_id", LABEL)
        .agg(sorted_terms)
    )
    # Match Spark's sparse vector storage format so the column can be read back as a VectorUDT.
    vector_sql = f"struct(0Y as type, {len(input_names)} as size, terms.slot as indices, terms.value as values) as features"
    scratch_table = ScratchTable(
        games.selectExpr(vector_sql, f"double({LABEL}) as label")
    )
    with scratch_table as examples:
        num_games, home_wins = examples.selectExpr("count(1)", "sum(label)").first()
        if home_wins in (0, num_games):
            raise TrainingError(
                "the training rows have only one label; a blend needs home wins and other games"
            )
        reader = spark.read.schema(
            StructType().add("features", VectorUDT()).add("label", "double")
        )
        # Spark ML averages the loss, so divide the penalty by the row count to match.
        estimator = LogisticRegression(
            regParam=1 / num_games,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=1e-12,
        )
        model = estimator.fit(reader.parquet(scratch_table.folder.path))
    weights = zip(input_names, model.coefficients.toArray().tolist(), strict=True)
    return create_literal_df(
        spark, [(INTERCEPT, model.intercept), *weights], BLEND_SCHEMA
    )


def apply_blend(forecasts: DataFrame, weights: DataFrame) -> DataFrame:
    """Return one row per game with its ``forecasters`` count and ``p_blend``. Inputs with no weight contribute 0."""
    intercept = weights.filter(col("input") == INTERCEPT).agg(F.sum("weight")).scalar()
    weighted_terms = lookup_join(blend_terms(forecasts), weights, ["input"], "inner")
    scores = weighted_terms.groupBy("game_id").agg(expr("sum(weight * value) as score"))
    games = forecasts.groupBy(*forecasts.drop("forecaster", "p_home").columns).agg(
        expr("count(1) as forecasters")
    )
    return (
        games.join(scores, "game_id")
        .withColumn("p_blend", logistic(intercept + col("score")))
        .drop("score")
    )
