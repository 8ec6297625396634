"""Naive single-process reference implementations for computations that have no reference SQL."""

from functools import cache

import numpy as np
import pandas as pd

from formbook.plans.sql import load_statement
from formbook.schema import FEATURES
from tests.compare import run_reference_sql


@cache
def table(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL statement and return the result as a pandas DataFrame."""
    return run_reference_sql(load_statement(name), data_dir).to_pandas()


def split(
    df: pd.DataFrame, num_test_seasons: int = 2
) -> tuple[pd.DataFrame, pd.DataFrame]:
    first_test_season = df.season.drop_duplicates().nlargest(num_test_seasons).min()
    return df[df.season < first_test_season], df[df.season >= first_test_season]


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def losses(probs, labels):
    return -np.log(
        np.clip(np.where(labels == 1, probs, 1 - probs), 2.0**-52, 1 - 2.0**-52)
    )


def minimize_log_loss(
    design_matrix: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights. The last column (the intercept) is not penalized."""
    penalty = np.diag([1.0] * (design_matrix.shape[1] - 1) + [0.0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        probs = sigmoid(design_matrix @ weights)
        gradient = c * design_matrix.T @ (probs - labels) + penalty @ weights
        weights -= (
            np.linalg.solve(
                c * (design_matrix.T * probs * (1 - probs)) @ design_matrix + penalty,
                gradient,
            )
            / 2
        )
    assert np.abs(gradient).max() < 1e-8
    return weights


class ReferenceScaler:
    """Standardizes features using the mean and standard deviation of the training data."""

    def __init__(self, train_df: pd.DataFrame, features=FEATURES):
        self.features = list(features)
        values = train_df[self.features]
        self.means = values.mean()
        self.scales = values.std(ddof=0).where(values.nunique() > 1, 1.0)

    def design(self, df: pd.DataFrame) -> np.ndarray:
        return (
            ((df[self.features] - self.means) / self.scales)
            .assign(intercept=1.0)
            .to_numpy()
        )


class WinModel(ReferenceScaler):
    def __init__(self, train_df: pd.DataFrame, features=FEATURES, c: float = 1.0):
        super().__init__(train_df, features)
        self.weights = minimize_log_loss(
            self.design(train_df), train_df.home_win.to_numpy(), c
        )

    def chances(self, df: pd.DataFrame) -> np.ndarray:
        return sigmoid(self.design(df) @ self.weights)

    def accuracy(self, df: pd.DataFrame) -> float:
        return ((self.chances(df) >= 0.5) == df.home_win).mean()

    def log_loss(self, df: pd.DataFrame) -> float:
        return losses(self.chances(df), df.home_win).mean()
