"""Batched logistic regression training, with all models sharing the same passes over the data.

Spark ML fits one model at a time, in dozens of passes. With only 17 weights, Newton's method needs
about five, and each pass can serve any number of models: tasks compute partial sums of the loss,
gradient and Hessian with NumPy, and only those sums are shuffled.
"""

from collections.abc import Collection, Hashable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from formbook import settings
from formbook.models.holdout import TrainingError
from formbook.models.linear import MODEL_TYPE, LinearModel
from formbook.models.scaling import Summary, summarize_by
from formbook.operators.keys import lookup_join
from formbook.schema import FEATURES, LABEL
from formbook.workspace import as_struct_type, materialize, create_literal_df

# Number of weights per model (including the intercept), and number of large groups fitted per pass.
SIZE = len(FEATURES) + 1
MODELS_PER_PASS = 64

# A fit fails if it has not converged within this many iterations.
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LossTerms:
    """A model's total log loss, with its gradient and Hessian (``curvature``) with respect to the weights."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, model: LinearModel) -> "LossTerms":
        """Compute the loss terms for ``data``, a feature matrix with the label in its last column."""
        inputs = np.column_stack(
            [(data[:, :-1] - model.means) / model.scales, np.ones(len(data))]
        )
        labels = data[:, -1]
        logits = inputs @ weight_vector(model)
        log_normalizers = np.logaddexp(0, logits)
        probs = np.exp(logits - log_normalizers)
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs
        return cls(
            float(np.sum(log_normalizers - labels * logits)),
            inputs.T @ (probs - labels),
            hessian,
        )

    @classmethod
    def unpacked(cls, values: np.ndarray) -> "LossTerms":
        return cls(
            values[0], values[1 : SIZE + 1], values[SIZE + 1 :].reshape(SIZE, SIZE)
        )

    def packed(self) -> np.ndarray:
        """Flatten all terms into one array that Spark can sum element-wise."""
        return np.concatenate([[self.loss], self.gradient, self.curvature.ravel()])


def weight_vector(model: LinearModel) -> np.ndarray:
    """Return the model's weights, with the intercept last."""
    return np.append(model.weights, model.intercept)


def with_weight_vector(model: LinearModel, vector: np.ndarray) -> LinearModel:
    """Return the model with its weights and intercept taken from ``vector``; the inverse of ``weight_vector``."""
    return model.with_weights(vector[:-1], vector[-1])


def _to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack(
        [batch[name].to_numpy(zero_copy_only=False) for name in (*FEATURES, LABEL)]
    )


def sum_loss_terms(
    features: DataFrame, models: Sequence[tuple[LinearModel, Column]]
) -> list[LossTerms]:
    """Sum each model's loss terms over the rows that match its predicate, in a single pass."""
    linear_models = [model for model, _ in models]
    shape = (len(models), 1 + SIZE + SIZE * SIZE)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            data = _to_matrix(batch)
            for index, model in enumerate(linear_models):
                mask = batch[f"used_{index}"].to_numpy(zero_copy_only=False)
                sums[index] += LossTerms.of(data[mask], model).packed()
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

    mask_cols = (
        predicate.eqNullSafe(True).alias(f"used_{index}")
        for index, (_, predicate) in enumerate(models)
    )
    partial_sums = features.select(*FEATURES, LABEL, *mask_cols).mapInArrow(
        aggregate_partition, "slot long, value double"
    )
    totals = np.zeros(shape)
    for flat_index, value in partial_sums.groupBy("slot").sum("value").collect():
        totals.flat[flat_index] = value
    return [LossTerms.unpacked(values) for values in totals]


class _NewtonOptimizer:
    """Newton's method for one model, minimizing total log loss + squared weights / (2 * c)."""

    def __init__(
        self, scaler: LinearModel, features: Collection[str] = FEATURES, c: float = 1.0
    ):
        self.model = scaler
        self.done = False
        self._free = np.array([*(name in features for name in FEATURES), True])
        self._penalty = np.append(np.full(len(FEATURES), 1 / c), 0.0)
        self._best_weights = weight_vector(scaler)
        self._best_objective = np.inf
        self._steps = 0

    def advance(self, terms: LossTerms) -> None:
        """Take a Newton step, or backtrack by half if the previous step increased the objective."""
        self._steps += 1
        if self._steps > MAX_ITERATIONS:
            raise TrainingError(
                f"the fit did not converge in {MAX_ITERATIONS} iterations"
            )
        weights = weight_vector(self.model)
        objective = terms.loss + self._penalty @ weights**2 / 2
        if objective > self._best_objective * (1 + 1e-12):
            weights = (weights + self._best_weights) / 2
        else:
            self._best_weights, self._best_objective = weights.copy(), objective
            gradient = (terms.gradient + self._penalty * weights)[self._free]
            hessian = (terms.curvature + np.diag(self._penalty))[
                np.ix_(self._free, self._free)
            ]
            step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
            weights[self._free] -= step
            self.done = gradient @ step <= 1e-8 * objective
        self.model = with_weight_vector(self.model, weights)


@dataclass(frozen=True, eq=False)
class ModelVariant:
    """Training configuration for a win model: row filter, scaling, features and inverse regularization strength."""

    rows: Column
    scaling: LinearModel
    features: Collection[str] = FEATURES
    c: float = 1.0


def fit_variants(
    features: DataFrame, variants: Mapping[Hashable, ModelVariant]
) -> dict[Hashable, LinearModel]:
    """Fit all variants in shared passes over the data, iterating until each one converges."""
    optimizers = {
        key: _NewtonOptimizer(variant.scaling, variant.features, variant.c)
        for key, variant in variants.items()
    }
    while pending := [
        key for key, optimizer in optimizers.items() if not optimizer.done
    ]:
        loss_terms = sum_loss_terms(
            features, [(optimizers[key].model, variants[key].rows) for key in pending]
        )
        for key, terms in zip(pending, loss_terms, strict=True):
            optimizers[key].advance(terms)
    return {key: optimizer.model for key, optimizer in optimizers.items()}


def fit_per_group(train_df: DataFrame, key: str) -> DataFrame:
    """Fit a ``model`` for each value of the string column ``key`` whose rows contain both labels.

    Groups are counted first. Each small group is fitted in memory within one task, however many there
    are. Groups that exceed the per-task row limit use distributed training.
    """
    spark = train_df.sparkSession
    schema = f"{key} string, model {MODEL_TYPE}"
    arrow_schema = to_arrow_schema(as_struct_type(schema))

    def fit_small_group(group: pa.Table) -> pa.Table:
        model = _fit_in_memory(_to_matrix(group))
        model_rows = (
            [{key: group[key][0].as_py(), "model": asdict(model)}] if model else []
        )
        return pa.Table.from_pylist(model_rows, arrow_schema)

    # Training rows are wide, so divide the per-task row limit by the number of values per row.
    max_group_rows = settings.get_task_rows(spark) // SIZE
    large_group_keys = materialize(
        train_df.groupBy(key).count().where(f"count > {max_group_rows}").select(key)
    )
    small_groups = lookup_join(
        train_df.select(key, *FEATURES, LABEL), large_group_keys, [key], "left_anti"
    )
    models = small_groups.groupBy(key).applyInArrow(fit_small_group, schema)
    for group_names in batched(
        (row[key] for row in large_group_keys.toLocalIterator()), MODELS_PER_PASS
    ):
        batch_df = train_df.where(col(key).isin(*group_names))
        variants = {
            name: ModelVariant(col(key) == name, summary.scaling())
            for name, summary in summarize_by(batch_df, key).items()
            if summary.has_both_labels
        }
        model_rows = (
            (name, asdict(model))
            for name, model in fit_variants(batch_df, variants).items()
        )
        models = models.unionByName(
            materialize(create_literal_df(spark, model_rows, schema))
        )
    return models


def _fit_in_memory(data: np.ndarray) -> LinearModel | None:
    # Subtract the first row so that a constant feature has a variance of exactly 0.
    origin = data[0, :-1]
    offsets = data[:, :-1] - origin
    summary = Summary(
        len(data),
        int(data[:, -1].sum()),
        origin + offsets.mean(axis=0),
        offsets.var(axis=0),
    )
    if not summary.has_both_labels:
        return None
    optimizer = _NewtonOptimizer(summary.scaling())
    while not optimizer.done:
        optimizer.advance(LossTerms.of(data, optimizer.model))
    return optimizer.model
