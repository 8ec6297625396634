"""Linear models over hashed text features: sampling labeled texts, fitting and scoring."""

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from formbook.llm.text import run_starts
from formbook.models.holdout import TrainingError
from formbook.workspace import ScratchTable, create_literal_df

FEATURE_BITS = 20
FEATURE_COUNT = 1 << FEATURE_BITS

# Minimum document frequency: features found in fewer training texts get no weight.
MIN_TEXTS_PER_FEATURE = 3

# Approximate p * (1 - p) over the training rows of a fitted model. Only affects convergence speed.
_TYPICAL_VARIANCE = 0.002


def labeled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return the full ``text`` and ``label`` of a reproducible random sample of the labeled documents.

    The sample is shuffled and has at most ``max_rows`` rows and ``max_bytes`` of text. Texts that exceed the
    remaining byte budget are skipped, and texts larger than 2% of ``max_bytes`` are considered last.
    Rows with a null id, text or label are dropped, duplicate rows count once, and a document with several
    labels gets the lowest. The sample is empty if there are no labeled documents.
    """
    texts = documents.filter("text is not null").selectExpr(
        "doc_id", "string(text) as text"
    )
    min_labels = labels.dropna().groupBy("doc_id").agg(expr("min(label) as label"))
    sampled_labels = (
        min_labels.join(documents, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    sample = texts.join(broadcast(sampled_labels), "doc_id").selectExpr(
        "xxhash64(doc_id, text) as draw", "text", "label"
    )
    with ScratchTable(sample.distinct()) as candidates:
        sizes = candidates.selectExpr("draw", "octet_length(text) as size")
        selected_keys, remaining_bytes = [], max_bytes
        for sample_key, size in (
            sizes.orderBy(col("size") > max_bytes // 50, "draw")
            .limit(max_rows)
            .collect()
        ):
            if size <= remaining_bytes:
                selected_keys.append((sample_key,))
                remaining_bytes -= size
        selected_rows = candidates.join(
            create_literal_df(candidates.sparkSession, selected_keys, "draw long"),
            "draw",
            "left_semi",
        )
        return selected_rows.toArrow().sort_by("draw").drop_columns("draw")


@dataclass(frozen=True)
class SparseRows:
    """Row-major sparse feature matrix for a block of texts; row ``i`` has ``lengths[i]`` entries."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        sums = np.zeros(len(self.lengths))
        is_nonempty = self.lengths > 0
        starts = np.cumsum(self.lengths) - self.lengths
        sums[is_nonempty] = np.add.reduceat(
            weights.take(self.columns) * self.values, starts[is_nonempty]
        )
        return sums

    def add_to(self, totals: np.ndarray, factors: np.ndarray) -> None:
        """Scale each row by its factor and add it to the per-feature ``totals`` in place."""
        np.add.at(totals, self.columns, np.repeat(factors, self.lengths) * self.values)

    def restricted_to(self, features: np.ndarray) -> "SparseRows":
        """Select the given feature columns and reindex them by their position in ``features``."""
        column_map = np.full(FEATURE_COUNT, -1, np.int32)
        column_map[features] = np.arange(len(features))
        columns = column_map[self.columns]
        row_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        is_selected = columns >= 0
        return SparseRows(
            np.bincount(row_indices[is_selected], minlength=len(self.lengths)),
            columns[is_selected],
            self.values[is_selected],
        )


def hashed_features(
    token_counts: np.ndarray, feature_groups: Iterable[tuple[np.ndarray, np.ndarray]]
) -> SparseRows:
    """Compute square-root term frequencies from the text index and 64-bit hash of each feature occurrence.

    Normalizing by ``token_counts`` makes long and short texts comparable, and the square root keeps
    common words from dominating the few informative ones.
    """
    shift = np.uint64(64 - FEATURE_BITS)
    packed_keys = np.concatenate(
        [
            text_indices << FEATURE_BITS | (hashes >> shift).astype(np.uint32)
            for text_indices, hashes in feature_groups
        ]
    )
    packed_keys.sort()
    group_starts = run_starts(packed_keys)
    term_counts = np.diff(group_starts, append=len(packed_keys))
    packed_keys = packed_keys[group_starts]
    lengths = np.bincount(packed_keys >> FEATURE_BITS, minlength=len(token_counts))
    values = np.sqrt(term_counts / np.repeat(token_counts, lengths), dtype=np.float32)
    return SparseRows(lengths, (packed_keys % FEATURE_COUNT).astype(np.int32), values)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    blocks: Sequence[SparseRows], ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds such that P(rank > k) = sigmoid(features @ weights - thresholds[k]).

    ``ranks`` must contain every integer from 0 to its maximum. With two ranks this is logistic regression.
    The ridge ``penalty`` is relaxed for features that are much more common on one side of a threshold
    than on the other (Wang and Manning, 2012), so that rare but predictive words are not over-regularized.
    """
    weights = np.zeros(FEATURE_COUNT)
    n_thresholds = int(ranks.max(initial=0))
    if not n_thresholds:
        return weights, np.zeros(0)
    block_offsets = np.cumsum([len(block.lengths) for block in blocks[:-1]], dtype=int)
    active_features, log_ratios = _select_features(
        blocks, np.split(ranks, block_offsets), n_thresholds
    )
    penalties = penalty / (log_ratios**4 + 1e-6)
    # Precondition so that all weights have similar curvature, which greatly reduces the iteration count.
    blocks, sum_squares = [
        block.restricted_to(active_features) for block in blocks
    ], np.zeros(len(active_features))
    for block in blocks:
        np.add.at(sum_squares, block.columns, np.square(block.values, dtype=float))
    scales = (penalties + _TYPICAL_VARIANCE * sum_squares) ** -0.5

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        thresholds = parameters[:n_thresholds]
        active_weights = scales * parameters[n_thresholds:]
        # The loss diverges as two thresholds meet, so the line search never accepts a step that crosses them.
        if np.any(np.diff(thresholds) <= 0):
            return np.inf, parameters
        scores = np.concatenate([block.times(active_weights) for block in blocks])
        loss, score_grad, threshold_grad = cumulative_link_loss(
            scores, ranks, thresholds
        )
        weight_grad = penalties * active_weights
        loss += weight_grad @ active_weights / 2
        for block, factors in zip(
            blocks, np.split(score_grad, block_offsets), strict=True
        ):
            block.add_to(weight_grad, factors)
        return loss, np.concatenate([threshold_grad, scales * weight_grad])

    solution = minimize(
        objective,
        np.concatenate([np.arange(n_thresholds), np.zeros(len(active_features))]),
    )
    weights[active_features] = scales * solution[n_thresholds:]
    return weights, solution[:n_thresholds].copy()


def _select_features(
    blocks: Sequence[SparseRows], ranks: Sequence[np.ndarray], n_thresholds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by document frequency and return each one's largest absolute log ratio across a threshold."""

    def count_texts_up_to(max_rank: int) -> tuple[np.ndarray, int]:
        doc_freq, n_texts = np.zeros(FEATURE_COUNT), 0
        for block, block_ranks in zip(blocks, ranks, strict=True):
            np.add.at(
                doc_freq,
                block.columns[np.repeat(block_ranks <= max_rank, block.lengths)],
                1.0,
            )
            n_texts += np.count_nonzero(block_ranks <= max_rank)
        return doc_freq, n_texts

    doc_freq, n_texts = count_texts_up_to(n_thresholds)
    active_features = np.flatnonzero(doc_freq >= MIN_TEXTS_PER_FEATURE)
    log_ratios = np.zeros(len(active_features))
    for doc_freq_below, n_below in map(count_texts_up_to, range(n_thresholds)):
        smoothing = 1 / min(n_below, n_texts - n_below)
        rate_below = doc_freq_below[active_features] / n_below
        rate_above = (doc_freq - doc_freq_below)[active_features] / (n_texts - n_below)
        log_ratios = np.maximum(
            log_ratios,
            np.abs(np.log((rate_below + smoothing) / (rate_above + smoothing))),
        )
    return active_features, log_ratios


def cumulative_link_loss(
    scores: np.ndarray, ranks: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients with respect to the scores and thresholds."""
    bounds = np.array([-np.inf, *thresholds, np.inf])
    lower = bounds[ranks] - scores
    upper = bounds[ranks + 1] - scores
    # Compute sigmoid(upper) - sigmoid(lower) as a product to avoid catastrophic cancellation.
    width = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width))
    lower_grad = sigmoid(lower) + (1 / width - 1)
    upper_grad = -sigmoid(-upper) - (1 / width - 1)
    bound_grad = np.bincount(ranks, lower_grad, len(bounds)) + np.bincount(
        ranks + 1, upper_grad, len(bounds)
    )
    return loss, -(lower_grad + upper_grad), bound_grad[1:-1]


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_steps: int = 1000,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS until the relative improvement is at most ``tolerance``. ``objective`` returns (value, gradient)."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    value, gradient = objective(point)
    for _ in range(max_steps):
        step = (
            _newton_step(gradient, history)
            if history
            else -gradient / max(np.linalg.norm(gradient), 1)
        )
        while (
            not (trial := objective(point + step))[0] <= value + 1e-4 * gradient @ step
        ):
            step /= 2
        if (grad_delta := trial[1] - gradient) @ step > 0:
            history.append((step, grad_delta))
        improvement = value - trial[0]
        point, (value, gradient) = point + step, trial
        if improvement <= tolerance * abs(value):
            return point
    raise TrainingError(f"the fit did not converge in {max_steps} steps")


def _newton_step(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
