"""Feature attribution for a model's picks, and permutation feature importance."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, when

from formbook.functions.probability import log_loss, logistic, is_home_pick
from formbook.models.linear import LinearModel
from formbook.operators.picks import with_pick
from formbook.schema import FEATURES, LABEL

# Target number of games per permutation group. Changing it changes the results for a given seed.
_PERMUTATION_GROUP_ROWS = 4096


def explain_picks(features: DataFrame, model: LinearModel) -> DataFrame:
    """Return each game's pick and the feature that contributes most to it, breaking ties alphabetically."""
    terms = ", ".join(f"{name}_term" for name in FEATURES)
    top_term = when(is_home_pick(col("p_home")), expr(f"greatest({terms})")).otherwise(
        expr(f"least({terms})")
    )
    feature_cases = " ".join(
        f"when {name}_term then '{name}'" for name in sorted(FEATURES)
    )
    return (
        with_pick(model.predict(features))
        .selectExpr(
            "*", *(f"{model.contribution(name)} as {name}_term" for name in FEATURES)
        )
        .withColumn("top_contribution", top_term)
        .selectExpr(
            "game_id",
            "p_home",
            "pred_winner",
            "pick_probability",
            f"case top_contribution {feature_cases} end as top_feature",
            "top_contribution",
        )
    )


def permutation_importance(
    features: DataFrame, model: LinearModel, seed: int
) -> DataFrame:
    """Compute the increase in log loss when each feature's values are permuted across games.

    Games are hashed into random groups of bounded size, and values are cyclically shifted by one row
    within each group. This gives a true permutation, with every game equally likely to supply the
    value, and avoids a global sort. ``features`` is scanned twice.
    """
    num_groups = max(1, math.ceil(features.count() / _PERMUTATION_GROUP_ROWS))
    hashed_df = features.withColumn("score", model.score()).selectExpr(
        "game_id",
        LABEL,
        "score",
        f"array({', '.join(map(model.contribution, FEATURES))}) as terms",
        f"xxhash64({seed:d}L, game_id) as draw",
    )
    window_sql = f"over (partition by pmod(draw, {num_groups}) order by draw, game_id)"
    permuted_scores = (
        f"struct('{name}' as feature, score - terms[{index}] + donated[{index}] as shuffled_score)"
        for index, name in enumerate(FEATURES)
    )
    base_loss, permuted_loss = (
        log_loss(logistic(col(score)), col(LABEL))
        for score in ("score", "shuffled_score")
    )
    return (
        hashed_df.selectExpr(
            "*",
            f"coalesce(lead(terms) {window_sql}, first(terms) {window_sql}) as donated",
        )
        .select(
            LABEL,
            base_loss.alias("base"),
            expr(f"inline(array({', '.join(permuted_scores)}))"),
        )
        .groupBy("feature")
        .agg(
            expr("count(1) as games"),
            expr("avg(base) as base_log_loss"),
            avg(permuted_loss - col("base")).alias("loss_increase"),
        )
    )
