"""Grade documents with ordinal regression.

Ratings are ordered but not evenly spaced. A cumulative-link model accounts for this:
one weight vector maps a text to a score, and ascending thresholds divide the score range into grades.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formbook.llm.linear import (
    SparseRows,
    fit_cumulative_link,
    hashed_features,
    labeled_sample,
    sigmoid,
)
from formbook.llm.text import Words, annotate, block_slices, mix64, broadcast_by_value

log = logging.getLogger(__name__)

# Prefix lengths for approximate stemming, so that inflections and misspellings share features.
STEM_BYTES = (4, 5)


def _char_class(byte: bytes) -> bytes:
    """Map letters and digits to their character class, leaving punctuation unchanged."""
    if byte.islower() or not byte.isascii():
        return b"a"
    return b"A" if byte.isupper() else b"0" if byte.isdigit() else byte


_CHAR_CLASS_TABLE = b"".join(_char_class(bytes([value])) for value in range(256))


def _extract_features(words: Words) -> SparseRows:
    """Extract hashed features for the lowercased words, their stems, and their shapes.

    A shape encodes the original character classes of a word's first and last byte, and whether it repeats
    the previous word.
    """
    char_classes = np.frombuffer(
        b"\n".join(words.texts).translate(_CHAR_CLASS_TABLE), np.uint8
    )
    is_repeat = np.zeros(len(words.starts), np.uint64)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    shapes = (is_repeat * 256 + char_classes[words.starts]) * 256 + char_classes[
        words.ends - 1
    ]
    feature_groups = [(words.owners, words.hashes), (words.owners, mix64(shapes))]
    for size in STEM_BYTES:
        long_enough = words.ends - words.starts >= size
        feature_groups.append(
            (words.owners[long_enough], mix64(words.prefixes(size)[long_enough]))
        )
    return hashed_features(words.counts, feature_groups)


@dataclass(frozen=True)
class GradeModel:
    """Weights for a fixed number of hashed features, plus thresholds between consecutive ascending ``grades``."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return, for each text and grade, the probability of that grade or higher."""
        words = Words(texts, lower=True)
        tail_probs = np.ones((len(texts), len(self.grades)))
        tail_probs[:, 1:] = sigmoid(
            _extract_features(words).times(self.weights)[:, None] - self.thresholds
        )
        tail_probs[words.counts == 0, 1:] = 0
        return tail_probs


def fit_grade_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 24 << 20,
    penalty: float = 0.01,
) -> GradeModel:
    """Fit a model to ``ratings`` (``doc_id`` and a numeric ``grade``, higher is better) of a subset of documents.

    Training uses a random sample of at most ``max_rows`` rated documents and ``max_bytes`` of untruncated text.
    Very long texts get only the byte budget left over by the others. Null ratings are ignored, and a document
    with several ratings takes the lowest. Raises ``TrainingError`` if the fit does not converge.
    """
    sample = labeled_sample(
        documents,
        ratings.selectExpr("doc_id", "double(grade) as label"),
        max_rows,
        max_bytes,
    )
    grades, ranks = np.unique(sample["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        log.warning(
            "the rated documents have fewer than two grades, so the model tells no texts apart"
        )
    texts = sample["text"].combine_chunks()
    feature_blocks = [
        _extract_features(Words(texts[block], lower=True))
        for block in block_slices(texts)
    ]
    weights, thresholds = fit_cumulative_link(feature_blocks, ranks, penalty)
    return GradeModel(grades, weights.astype(np.float32), thresholds)


def grade_documents(
    documents: DataFrame, model: GradeModel, min_grade: float, confidence: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``), and ``kept``.

    ``kept`` is true if that probability is at least ``confidence``. Each row is scored on its full ``text``
    alone, so duplicate rows get the same result. Null texts and texts with no words get the lowest grade.
    A model trained on no ratings returns null scores and keeps every row. Existing columns with these names
    are replaced, and empty input produces empty output.
    """
    broadcast_model = broadcast_by_value(documents.sparkSession, model)
    grades = model.grades

    def score_batch(texts: pa.Array) -> dict:
        if not len(grades):
            nulls = [None] * len(texts)
            return {
                "expected_grade": nulls,
                "tail_probability": nulls,
                "kept": [True] * len(texts),
            }
        tail_probs = broadcast_model.value.tails(texts)
        pass_prob = tail_probs[:, grades >= min_grade].max(axis=1, initial=0)
        expected_grade = (tail_probs * np.diff(grades, prepend=0)).sum(axis=1)
        return {
            "expected_grade": expected_grade,
            "tail_probability": pass_prob,
            "kept": pass_prob >= confidence,
        }

    return annotate(
        documents,
        score_batch,
        "expected_grade double, tail_probability double, kept boolean",
    )
