"""A linear model over the 16 standardized features. Scoring is plain SQL arithmetic, with no join."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit, struct

from formbook.functions.probability import logistic
from formbook.schema import FEATURES, SchemaError
from formbook.workspace import create_literal_df

INTERCEPT = "intercept"
WEIGHTS_SCHEMA = (
    "feature string, feature_mean double, feature_scale double, weight double"
)

# Data type of the ``model`` column, used when the model varies by row.
MODEL_TYPE = "struct<means: array<double>, scales: array<double>, weights: array<double>, intercept: double>"


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


@dataclass(frozen=True)
class LinearModel:
    """The mean, scale and weight of each feature, in ``FEATURES`` order, plus the intercept."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    intercept: float = 0.0

    @classmethod
    def from_table(cls, weights_df: DataFrame) -> "LinearModel":
        """Load a model from a weights table, matching rows to features by name."""
        names = (*FEATURES, INTERCEPT)
        rows = weights_df.filter(f"feature in {names}").take(2 * len(names))
        params_by_name = {
            row.feature: (row.feature_mean, row.feature_scale, row.weight)
            for row in rows
        }
        if missing := [name for name in names if name not in params_by_name]:
            raise SchemaError(f"the model has no weight for {missing}")
        if len(rows) > len(names):
            raise SchemaError("the model has several weights for one feature")
        for name, params in params_by_name.items():
            if None in params or not all(map(math.isfinite, params)) or params[1] <= 0:
                raise SchemaError(
                    f"the model's mean, scale and weight for {name} are unusable: {params}"
                )
        means, scales, weights = zip(
            *(params_by_name[name] for name in FEATURES), strict=True
        )
        return cls(means, scales, weights, params_by_name[INTERCEPT][2])

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature plus one for the intercept, in the format ``from_table`` expects."""
        rows = zip(FEATURES, self.means, self.scales, self.weights, strict=True)
        return create_literal_df(
            spark, [*rows, (INTERCEPT, 0.0, 1.0, self.intercept)], WEIGHTS_SCHEMA
        )

    def with_weights(self, weights: Sequence[float], intercept: float) -> "LinearModel":
        """Return a copy with the same scaling and the given weights and intercept."""
        return replace(
            self, weights=tuple(map(float, weights)), intercept=float(intercept)
        )

    def standardized(self, feature: str) -> str:
        """Return the SQL expression for the feature's standardized value."""
        index = FEATURES.index(feature)
        return f"(({feature} - {_double_literal(self.means[index])}) / {_double_literal(self.scales[index])})"

    def contribution(self, feature: str) -> str:
        """Return the SQL expression for the feature's contribution to the score."""
        return f"({_double_literal(self.weights[FEATURES.index(feature)])} * {self.standardized(feature)})"

    def score(self) -> Column:
        """Return the intercept plus all contributions. For a win model, this is the log odds of a home win."""
        return expr(
            " + ".join(
                [_double_literal(self.intercept), *map(self.contribution, FEATURES)]
            )
        )

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``p_home``, the probability that the home team wins."""
        return features.withColumn("p_home", logistic(self.score()))

    def as_value(self) -> Column:
        """Return the model as a struct literal of type ``MODEL_TYPE``."""
        vectors = {"means": self.means, "scales": self.scales, "weights": self.weights}
        fields = (
            f"array({', '.join(map(_double_literal, values))}) as {name}"
            for name, values in vectors.items()
        )
        return expr(
            f"struct({', '.join(fields)}, {_double_literal(self.intercept)} as intercept)"
        )


def predict_with_own_model(df: DataFrame) -> DataFrame:
    """Add ``p_home`` by scoring each row with the model in its ``model`` column."""
    terms = (
        f"model.weights[{index}] * (({feature} - model.means[{index}]) / model.scales[{index}])"
        for index, feature in enumerate(FEATURES)
    )
    return df.withColumn(
        "p_home", logistic(expr(" + ".join(["model.intercept", *terms])))
    )


def predict_with_each(
    features: DataFrame, models: Mapping[int | str, LinearModel], key_col: str
) -> DataFrame:
    """Score all rows with a small set of models in one pass, storing each model's key in ``key_col``."""
    entries = [
        struct(lit(key).alias(key_col), model.as_value().alias("model"))
        for key, model in models.items()
    ]
    return predict_with_own_model(features.select("*", inline(array(entries))))


def weights_table(models: DataFrame) -> DataFrame:
    """Unpivot each ``model`` struct into 17 rows in the saved model format."""
    row_exprs = (
        f"'{feature}', model.means[{index}], model.scales[{index}], model.weights[{index}]"
        for index, feature in enumerate(FEATURES)
    )
    values = ", ".join([*row_exprs, f"'{INTERCEPT}', 0D, 1D, model.intercept"])
    return models.selectExpr(
        "* except (model)",
        f"stack({len(FEATURES) + 1}, {values}) as (feature, feature_mean, feature_scale, weight)",
    )
