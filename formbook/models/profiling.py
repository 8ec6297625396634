"""Feature profiling: quantiles, drift and correlations."""

from collections.abc import Sequence
from itertools import combinations, compress

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from formbook.models.holdout import TRAIN, HoldoutSplit
from formbook.models.scaling import Summary, standardize, summarize, to_ml_vector
from formbook.schema import FEATURE_TOLERANCE, FEATURES, LABEL
from formbook.workspace import create_empty_df, create_literal_df

PERCENT_LEVELS = (1, 5, 25, 50, 75, 95, 99)

# Drift is measured in bins of half a standard deviation; the outer two are open-ended.
DRIFT_BINS = range(-5, 5)


def _per_feature_sql(**templates: str) -> str:
    """Build SQL that unpivots to one row per feature and one column per template; ``{0}`` is the feature name."""
    fields = ", ".join(f"{sql} as {column}" for column, sql in templates.items())
    structs = (
        f"struct('{name}' as feature, {fields.format(name)})" for name in FEATURES
    )
    return f"inline(array({', '.join(structs)}))"


def feature_quantiles(
    features: DataFrame, percentiles: Sequence[int] = PERCENT_LEVELS
) -> DataFrame:
    """Compute each feature's exact min and max and approximate percentiles (0.05% rank error) in one pass."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return (
        features.selectExpr(_per_feature_sql(value="{0}"))
        .groupBy("feature")
        .agg(
            expr("count(1) as games"),
            expr(
                f"percentile_approx(value, array({quantiles_sql}), 2000) as approx_value"
            ),
            expr("min(value) as min_value"),
            expr("max(value) as max_value"),
        )
        .withColumn("percent_level", lit(list(percentiles)))
        .selectExpr(
            "feature",
            "games",
            "min_value",
            "max_value",
            "inline(arrays_zip(percent_level, approx_value))",
        )
        .select(
            "feature",
            "percent_level",
            "games",
            "approx_value",
            "min_value",
            "max_value",
        )
    )


def feature_drift(split: HoldoutSplit) -> DataFrame:
    """Compute the population stability index (PSI) against the training set per holdout season and feature.

    Each bin gets a pseudocount of 0.5, so the PSI stays finite when a bin is empty.
    """
    train_summary = summarize(split.train)
    if train_summary is None:
        schema = "season int, feature string, train_mean double, season_mean double, psi double"
        return create_empty_df(split.rows.sparkSession, schema)

    scaler = train_summary.scaling()
    binned = split.rows.selectExpr(
        "*", *(f"{scaler.standardized(name)} as {name}_z" for name in FEATURES)
    ).selectExpr(
        f"if(split_name = '{TRAIN}', null, season) as season",
        _per_feature_sql(
            value="{0}",
            bin=f"least(greatest(floor(2 * {{0}}_z), {DRIFT_BINS[0]}), {DRIFT_BINS[-1]})",
        ),
    )
    proportions = (
        f"(count_if(bin = {bin_id}) + 0.5D) / (count(1) + {len(DRIFT_BINS) / 2}D)"
        for bin_id in DRIFT_BINS
    )
    histograms = binned.groupBy("season", "feature").agg(
        expr("avg(value) as mean"), expr(f"array({', '.join(proportions)}) as shares")
    )
    baseline_sql = "max(if(season is null, struct(mean, shares), null)) over (partition by feature)"
    return (
        histograms.selectExpr("*", f"{baseline_sql} as train")
        .filter("season is not null")
        .selectExpr(
            "season",
            "feature",
            "train.mean as train_mean",
            "mean as season_mean",
            "aggregate(zip_with(shares, train.shares, (s, t) -> (s - t) * ln(s / t)), 0D, (a, b) -> a + b) as psi",
        )
    )


def compare_feature_tables(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Compare two feature tables, reporting per feature how many games differ and by how much."""
    prefixed_df = right_df.selectExpr(
        "game_id", "season", *(f"{name} as other_{name}" for name in FEATURES)
    )
    return (
        left_df.join(prefixed_df, ["game_id", "season"])
        .selectExpr(_per_feature_sql(gap="abs({0} - other_{0})"))
        .selectExpr("feature", f"if(gap > {FEATURE_TOLERANCE}, gap, null) as gap")
        .groupBy("feature")
        .agg(
            expr("count(1) as games"),
            expr("count(gap) as differing_games"),
            expr("coalesce(avg(gap), 0) as mean_abs_diff"),
            expr("coalesce(max(gap), 0) as max_abs_diff"),
        )
    )


def feature_correlations(features: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and the label; null if either column is constant."""
    summary = summarize(features)
    correlations = (
        _correlations_of_varying_columns(features, summary) if summary else {}
    )
    game_count = summary.rows if summary else 0
    return create_literal_df(
        features.sparkSession,
        (
            (*pair, game_count, correlations.get(pair))
            for pair in combinations(sorted((*FEATURES, LABEL)), 2)
        ),
        "column_a string, column_b string, games long, correlation double",
    )


def _correlations_of_varying_columns(
    features: DataFrame, summary: Summary
) -> dict[tuple[str, str], float]:
    has_variance = [*(summary.variances > 0), summary.has_both_labels]
    columns = sorted(compress((*FEATURES, LABEL), has_variance))
    if len(columns) < 2:
        return {}
    # Standardize first so that Spark ML does not treat a column of very small values as constant.
    vectors = standardize(features, summary.scaling()).select(
        to_ml_vector(*columns).alias("values")
    )
    matrix = Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)
    return {
        (columns[i], columns[j]): float(matrix[i, j])
        for i, j in combinations(range(len(columns)), 2)
    }
