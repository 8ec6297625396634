"""Filter documents with heuristic rules, plus a calibrated classifier for what the rules cannot capture."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formbook.llm.linear import (
    FEATURE_COUNT,
    SparseRows,
    fit_cumulative_link,
    hashed_features,
    labeled_sample,
    minimize,
    sigmoid,
)
from formbook.llm.text import (
    HASH_BASE,
    Words,
    annotate,
    block_slices,
    broadcast_by_value,
)

log = logging.getLogger(__name__)

# The characters counted as symbols, and the word n-gram length used to detect repetition.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# The n-gram lengths used by the classifier.
WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (2, 3)

# One in this many labeled rows is held out from training for calibration.
CALIBRATION_STRIDE = 5

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_CHAR_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_RESULT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, p_good double"""


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count, for each text, the words covered by an n-gram that occurs more than once in that text."""
    starts, hashes = words.ngrams(REPEAT_WINDOW)
    hashes += words.owners[starts]
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeat_start = np.zeros(len(words.starts), bool)
    is_repeat_start[starts[order[duplicates]]] = is_repeat_start[
        starts[order[duplicates + 1]]
    ] = True
    covered = is_repeat_start.copy()
    for shift in range(1, REPEAT_WINDOW):
        covered[shift:] |= is_repeat_start[:-shift]
    return np.bincount(words.owners[covered], minlength=len(words.texts))


def _compute_text_stats(words: Words) -> dict:
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in words.texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in words.texts
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in words.texts],
        "n_repeat_words": _count_repeated_words(words),
    }


def _hash_ngrams(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for starts, hashes in map(words.ngrams, WORD_ORDERS):
        yield words.owners[starts], hashes
    texts = [text.strip().decode(errors="replace") for text in words.texts]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) for text in texts]
    )
    hashes = code_points * HASH_BASE
    for order in range(2, max(CHARACTER_ORDERS) + 1):
        hashes = (hashes[:-1] + code_points[order - 1 :]) * HASH_BASE
        if order in CHARACTER_ORDERS:
            in_same_text = text_indices[: len(hashes)] == text_indices[order - 1 :]
            yield text_indices[order - 1 :][in_same_text], hashes[in_same_text]


def _features(words: Words) -> SparseRows:
    return hashed_features(words.counts, _hash_ngrams(words))


@dataclass(frozen=True)
class QualityModel:
    """A linear model over a fixed number of hashed n-grams. The weights and intercept include the calibration."""

    weights: np.ndarray
    intercept: float

    def probabilities(self, words: Words) -> np.ndarray:
        return sigmoid(_features(words).times(self.weights) + self.intercept)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 12 << 20,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit logistic regression on hashed word and character n-grams to ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Training uses a random sample of at most ``max_rows`` labeled documents and ``max_bytes`` of untruncated text,
    with a fifth held out for calibration. Very long texts get only the byte budget left over by the others.
    Null labels are ignored, and conflicting labels resolve to 0. If either class is missing from the training
    data, the model accepts every text. Raises ``TrainingError`` if the fit does not converge.
    """
    sample = labeled_sample(
        documents,
        labels.selectExpr("doc_id", "int(quality > 0) as label"),
        max_rows,
        max_bytes,
    )
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    n_calib = len(targets) // CALIBRATION_STRIDE
    if len(set(targets[n_calib:])) < 2:
        log.warning(
            "there are no examples of both good and bad documents, so only the fixed rules reject any"
        )
        return QualityModel(np.zeros(FEATURE_COUNT, np.float32), np.inf)
    calib_features, train_features = (
        [_features(Words(split[block])) for block in block_slices(split)]
        for split in (texts[:n_calib], texts[n_calib:])
    )
    weights, thresholds = fit_cumulative_link(
        train_features, targets[n_calib:], penalty
    )
    margins = (
        np.concatenate([[], *(block.times(weights) for block in calib_features)])
        - thresholds[0]
    )
    slope, intercept = platt_scaling(margins, targets[:n_calib])
    return QualityModel(
        (slope * weights).astype(np.float32), intercept - slope * thresholds[0]
    )


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999).

    The targets are smoothed away from 0 and 1, so the slope stays finite even for perfectly separable
    labels. Returns the identity mapping if only one class is present.
    """
    positives = np.count_nonzero(labels)
    negatives = np.count_nonzero(labels == 0)
    if not positives or not negatives:
        return 1.0, 0.0
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[0] * margins + params[1]
        errors = sigmoid(logits) - targets
        return np.sum(np.logaddexp(0, logits) - targets * logits), np.array(
            [errors @ margins, errors.sum()]
        )

    slope, intercept = minimize(objective, np.array([1.0, 0.0]), tolerance=1e-12)
    return slope, intercept


def apply_quality_rules(
    documents: DataFrame,
    model: QualityModel,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add text statistics, ``base_failed``, the model's ``p_good``, and the ``kept`` flag to each row.

    Words are separated by ASCII whitespace. The statistics are ``n_words``, ``word_chars`` (code points
    in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in an 8-gram that occurs more than once). A text fails the base rules if it has
    too few words or too many repeated ones; otherwise it is kept if ``p_good`` is at least ``min_probability``.

    Each row is scored on its full ``text`` alone, so duplicate rows get the same result. Null text is treated
    as empty. Existing columns with these names are replaced, and empty input produces empty output.
    """
    broadcast_model = broadcast_by_value(documents.sparkSession, model)

    def score_batch(texts: pa.Array) -> dict:
        words = Words(texts)
        stats = _compute_text_stats(words)
        p_good = broadcast_model.value.probabilities(words)
        failed = (words.counts < min_words) | (
            100 * stats["n_repeat_words"] > max_repeat_percent * words.counts
        )
        return stats | {
            "base_failed": failed,
            "kept": ~failed & (p_good >= min_probability),
            "p_good": p_good,
        }

    return annotate(documents, score_batch, _RESULT_SCHEMA)
