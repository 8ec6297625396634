"""Model evaluation metrics. ``predictions`` must contain ``p_home`` and the label column."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from formbook.functions.probability import is_correct, log_loss
from formbook.models.holdout import TRAIN, VALIDATION
from formbook.operators.timeline import Timeline
from formbook.schema import LABEL
from formbook.workspace import materialize

METRICS = ("accuracy", "log_loss")
CALIBRATION_BINS = 10


def with_game_metrics(predictions: DataFrame) -> DataFrame:
    """Add per-game ``accuracy`` (1 or 0) and ``log_loss`` columns."""
    p_home, label = col("p_home"), col(LABEL)
    return predictions.withColumns(
        {
            "accuracy": is_correct(p_home, label).cast("double"),
            "log_loss": log_loss(p_home, label),
        }
    )


def evaluate(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the game count, accuracy and mean log loss, overall or per group."""
    mean_exprs = (expr(f"avg({name}) as {name}") for name in METRICS)
    return (
        with_game_metrics(predictions)
        .groupBy(*group_cols)
        .agg(expr("count(1) as games"), *mean_exprs)
    )


def evaluate_splits(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the row count and mean log loss of the training and validation splits for each group."""
    splits = (TRAIN, VALIDATION)
    count_exprs = (
        expr(f"count_if(split_name = '{name}') as {name}_rows") for name in splits
    )
    loss_exprs = (
        expr(f"avg(if(split_name = '{name}', log_loss, null)) as {name}_log_loss")
        for name in splits
    )
    return (
        with_game_metrics(predictions)
        .groupBy(*group_cols)
        .agg(*count_exprs, *loss_exprs)
    )


def calibration(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute predicted and observed home win rates per group in ten equal-width probability bins."""
    bin_no = expr(
        f"int(least(floor({CALIBRATION_BINS} * p_home), {CALIBRATION_BINS - 1})) as bin_no"
    )
    return predictions.groupBy(*group_cols, bin_no).agg(
        expr("count(1) as games"),
        expr("avg(p_home) as mean_p_home"),
        expr(f"avg({LABEL}) as home_win_pct"),
    )


def margin_errors(played_games: DataFrame, predicted_margin: Column) -> DataFrame:
    """Compute per-season RMSE and MAE of the predicted home margin, with the spread's RMSE as a baseline."""
    return (
        played_games.withColumn(
            "error", predicted_margin - expr("home_score - away_score")
        )
        .groupBy("season")
        .agg(
            expr("count(1) as games"),
            expr("sqrt(avg(error * error)) as rmse"),
            expr("avg(abs(error)) as mae"),
            expr(
                "sqrt(avg(pow(home_score - away_score + spread_line, 2))) as spread_rmse"
            ),
        )
    )


def ranking_quality(df: DataFrame, scorers: Mapping[str, Column]) -> DataFrame:
    """Compute the exact ROC AUC and Kolmogorov-Smirnov statistic for each split and scorer.

    Both are derived from cumulative label counts over the distinct scores, which avoids pairwise
    comparisons and binning. They are null if either class is missing.
    """
    group_cols = ["split_name", "scorer"]
    label_counts = materialize(
        df.select(
            "split_name", LABEL, *(score.alias(name) for name, score in scorers.items())
        )
        .unpivot(["split_name", LABEL], list(scorers), "scorer", "score")
        .groupBy(*group_cols, "score")
        .agg(expr(f"sum({LABEL}) as won"), expr(f"sum(1 - {LABEL}) as lost"))
    )
    # Safe to broadcast at any scale: with two splits, there are only two rows per scorer.
    totals = label_counts.groupBy(*group_cols).agg(
        expr("sum(won) as positives"), expr("sum(lost) as negatives")
    )
    return (
        Timeline(label_counts, group_cols, ["score"])
        .running({"won_so_far": ("sum", "won"), "lost_so_far": ("sum", "lost")})
        .join(broadcast(totals), group_cols)
        .groupBy(*group_cols, "positives", "negatives")
        .agg(
            expr(
                "try_divide(sum(won * (lost_so_far - lost / 2)), double(positives) * negatives) as auc"
            ),
            expr(
                "max(abs(try_divide(won_so_far, positives) - try_divide(lost_so_far, negatives))) as ks"
            ),
        )
    )


def bootstrap_intervals(
    predictions: DataFrame, num_resamples: int, seed: int
) -> DataFrame:
    """Compute accuracy and log loss with 95% percentile intervals from a Poisson bootstrap.

    A game's weight in each resample comes from a hash of its ID, so resamples are aggregated map-side
    and are deterministic across partitionings and task retries. Resample 0 includes every game once
    and gives the point estimate.
    """
    if num_resamples < 1:
        raise ValueError(f"at least one resample is needed, not {num_resamples}")
    poisson_cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(12)
    )
    weight_cases = " ".join(
        f"when draw < {(p - 0.5) * 2**64!r}D then {count}"
        for count, p in enumerate(poisson_cdf)
    )
    resample_means = (
        with_game_metrics(predictions)
        .selectExpr(*METRICS, f"xxhash64({seed:d}L, game_id) as game_seed")
        .selectExpr("*", f"explode(sequence(0, {num_resamples:d})) as resample")
        .selectExpr("*", "double(xxhash64(game_seed, resample)) as draw")
        .selectExpr(
            "*", f"case when resample = 0 then 1 {weight_cases} else 12 end as copies"
        )
        .groupBy("resample")
        .agg(
            expr("count(1) as games"),
            *(
                expr(f"try_divide(sum(copies * {name}), sum(copies)) as {name}")
                for name in METRICS
            ),
        )
    )
    return (
        resample_means.unpivot(["resample", "games"], list(METRICS), "metric", "value")
        .groupBy("metric", "games")
        .agg(
            expr("max(if(resample = 0, value, null)) as estimate"),
            expr("percentile(if(resample > 0, value, null), 0.025) as lower_bound"),
            expr("percentile(if(resample > 0, value, null), 0.975) as upper_bound"),
        )
    )
