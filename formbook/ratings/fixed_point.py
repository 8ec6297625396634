"""Fixed-point iteration for the rating solvers.

Plain iteration takes hundreds of steps on these graphs, and on a cluster each one is a shuffle.
Anderson acceleration cuts that to a few dozen: the next iterate is the combination of recent iterates that
minimizes the residual. In the variant used here (CROP; Ziółkowski et al., 2008) the combination replaces
the latest iterate, so a short history performs as well as a long one.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from formbook.workspace import ScratchTable

HISTORY_DEPTH = 12
# The history dominates each iteration's I/O, so use this depth for the first HISTORY_DEPTH iterations.
SHORT_HISTORY_DEPTH = 3
MAX_ITERATIONS = 5000

_HISTORY_FIELDS = ("guess", "residual")


class ConvergenceError(RuntimeError):
    """Raised when a solver fails to converge to the requested tolerance."""


class _AndersonMixer:
    """Maintains the Gram matrix (pairwise dot products) of the residual history, newest first."""

    def __init__(self):
        self.memory = HISTORY_DEPTH
        self._products = np.zeros((0, 0))

    @property
    def depth(self) -> int:
        """Number of iterates available to the next mixing step, including the new one."""
        return min(len(self._products) + 1, self.memory)

    def shares(self, dot_products: Sequence[float]) -> np.ndarray:
        """Update the history with the new residual's dot products (with itself first) and return the mixing weights."""
        size = len(dot_products)
        gram = np.empty((size, size))
        gram[1:, 1:] = self._products[: size - 1, : size - 1]
        gram[0, :] = gram[:, 0] = dot_products
        norms = np.sqrt(gram.diagonal())
        cosines = gram / np.outer(norms, norms) + 1e-14 * np.eye(size)
        weights = np.linalg.solve(cosines, 1 / norms) / norms
        weights /= weights.sum()

        # Restart with an unaccelerated step if the residual is much larger than the last mix predicted,
        # if the new mix would stagnate, or if its predicted residual is below floating-point precision.
        is_diverging = size > 1 and gram[0, 0] > 4 * gram[1, 1]
        if is_diverging or abs(weights[0]) < 1e-3 or weights @ gram @ weights <= 0:
            weights, gram = np.ones(1), gram[:1, :1]

        mixed_products = weights @ gram
        gram[0, :] = gram[:, 0] = mixed_products
        gram[0, 0] = weights @ mixed_products
        self._products = gram
        return weights


def iterate_until_converged(
    nodes: DataFrame, evaluate_fn: Callable[[DataFrame], DataFrame], tolerance: float
) -> ScratchTable:
    """Update each node's ``value`` until no ``error`` exceeds the tolerance, and return the evaluated nodes.

    ``evaluate_fn`` adds the ``step`` to apply, the ``residual`` to minimize, and an ``error`` whose maximum
    bounds the distance from the solution. Each iteration writes once to shared storage, so a lost executor
    costs only part of one iteration. The history is stored in the rows; only the dot products, observed
    during the write, are sent to the driver.
    """
    state = nodes
    mixer = _AndersonMixer()
    prev_table = None
    for iteration in range(MAX_ITERATIONS):
        evaluated_df = evaluate_fn(state).selectExpr(
            "*", "value + step as guess_0", "residual as residual_0"
        )
        dot_exprs = ", ".join(
            f"sum(residual_0 * residual_{lag})" for lag in range(mixer.depth)
        )
        observation = Observation()
        observed_df = evaluated_df.observe(
            observation,
            expr("max(error) as error"),
            expr(f"array({dot_exprs}) as dots"),
        )
        current_table = ScratchTable(observed_df.drop("step", "residual", "error"))
        if prev_table:
            prev_table.discard()
        metrics = observation.get
        if (metrics.get("error") or 0) <= tolerance:
            return current_table
        weights = mixer.shares(metrics["dots"])
        mixer.memory = (
            SHORT_HISTORY_DEPTH if iteration < HISTORY_DEPTH else HISTORY_DEPTH
        )
        mixed_df = current_table.rows.selectExpr(
            *nodes.columns, *_shift_history_exprs(weights, mixer.depth)
        )
        state = mixed_df.withColumn("value", col("guess_1"))
        prev_table = current_table
    raise ConvergenceError(f"the ratings did not settle in {MAX_ITERATIONS} passes")


def _shift_history_exprs(weights: np.ndarray, depth: int) -> Iterator[str]:
    """Yield SQL expressions that shift the history by one iteration, replacing the newest entry with the weighted sum."""
    for field in _HISTORY_FIELDS:
        weighted_sum = " + ".join(
            f"{weight!r}D * {field}_{lag}"
            for lag, weight in enumerate(weights.tolist())
        )
        yield f"{weighted_sum} as {field}_1"
        yield from (
            f"{field}_{lag} as {field}_{lag + 1}" for lag in range(1, depth - 1)
        )
