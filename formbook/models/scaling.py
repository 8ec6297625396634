"""Summary statistics for feature standardization."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from formbook.models.holdout import TrainingError
from formbook.models.linear import LinearModel
from formbook.schema import FEATURES, LABEL


def to_ml_vector(*expressions: str) -> Column:
    """Assemble SQL expressions into a Spark ML vector column."""
    return array_to_vector(expr(f"array({', '.join(expressions)})"))


@dataclass(frozen=True)
class Summary:
    """Row count, home win count, and feature means and population variances. Merge summaries with ``+``."""

    rows: int
    home_wins: int
    means: np.ndarray
    variances: np.ndarray

    def __add__(self, other: "Summary") -> "Summary":
        row_count = self.rows + other.rows
        weight = other.rows / row_count
        delta = other.means - self.means
        variances = (
            (1 - weight) * self.variances
            + weight * other.variances
            + weight * (1 - weight) * delta**2
        )
        return Summary(
            row_count,
            self.home_wins + other.home_wins,
            self.means + weight * delta,
            variances,
        )

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.home_wins < self.rows

    def scaling(self) -> LinearModel:
        """Return an unfitted model that standardizes with these statistics; constant features get a scale of 1."""
        scales = np.where(self.variances > 0, np.sqrt(self.variances), 1.0)
        return LinearModel(tuple(self.means.tolist()), tuple(scales.tolist()))


def summarize_by(features: DataFrame, key: str) -> dict[int | str, Summary]:
    """Compute a summary for each value of the low-cardinality SQL expression ``key``, in a single pass."""
    moments = Summarizer.metrics("mean", "variance").summary(to_ml_vector(*FEATURES))
    group_stats = features.groupBy(expr(key)).agg(
        expr("count(1)"), F.sum(LABEL), moments
    )
    return {
        value: Summary(
            row_count,
            home_wins,
            mean.toArray(),
            variance.toArray() * (row_count - 1) / row_count,
        )
        for value, row_count, home_wins, (mean, variance) in group_stats.collect()
    }


def summarize(features: DataFrame) -> Summary | None:
    """Summarize all rows, or return None if the DataFrame is empty."""
    return summarize_by(features, "'all'").get("all")


def training_summary(train_df: DataFrame, needs_both_labels: bool = True) -> Summary:
    """Summarize the training set, raising ``TrainingError`` if it is empty or lacks a required label."""
    summary = summarize(train_df)
    if summary is None:
        raise TrainingError(
            "there are no training rows: hold out fewer seasons or widen the range of seasons"
        )
    if needs_both_labels and not summary.has_both_labels:
        raise TrainingError(
            "the training rows have only one label; a model needs home wins and other games"
        )
    return summary


def standardize(features: DataFrame, scaler: LinearModel) -> DataFrame:
    """Replace each feature with its centered and scaled value."""
    return features.selectExpr(
        *(
            f"{scaler.standardized(name)} as {name}" if name in FEATURES else name
            for name in features.columns
        )
    )
