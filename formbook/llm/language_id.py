"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams they share, of any length up to ``max_order``,
divided by the geometric mean of their n-gram counts. A full kernel matrix would be quadratic in the
corpus size. The Nystroem approximation compares each text with only a few landmark texts, so a single
pass over the labeled texts yields the normal equations of one ridge regression per language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from formbook.llm.text import annotate, run_starts, broadcast_by_value, text_blocks

UNDETERMINED = "und"

GRAM_BITS = 20

# Number of n-grams per matrix multiplication.
_TILE = 4096
_MULTIPLIER = np.uint32(0x9E3779B1)


def hash_ngrams(texts: pa.Array, max_order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each distinct n-gram in each text, ordered by text.

    Texts are lowercased and non-letters are replaced with spaces. A text without letters has no n-grams.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [
        f" {text.decode(errors='replace').lower()}{' ' * max_order}"
        for text in raw_texts
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    text_bits = np.repeat(
        np.arange(len(raw_texts), dtype=np.uint32) << GRAM_BITS,
        [len(text) for text in padded],
    )

    # Only count n-grams that start inside a word or at the space before one.
    is_ngram_start = is_letter | np.roll(is_letter, -1)
    packed_keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for order in range(max_order):
        hashes = (hashes[:-1] + code_points[order:]) * _MULTIPLIER
        is_valid = (is_ngram_start if order else is_letter)[: len(hashes)]
        packed_keys.append(
            (text_bits[: len(hashes)] | hashes >> (32 - GRAM_BITS))[is_valid]
        )
    packed_keys = np.concatenate(packed_keys)
    packed_keys.sort()
    return np.divmod(
        packed_keys[run_starts(packed_keys)].astype(np.int32), 1 << GRAM_BITS
    )


class LandmarkIndex:
    """Bitmap index from each n-gram hash to the landmark texts that contain it."""

    def __init__(self, grams: Sequence[np.ndarray], max_order: int):
        self.max_order = max_order
        self.sizes = np.array([len(landmark_grams) for landmark_grams in grams])
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.int32), *grams]))
        self._row_of = np.full(1 << GRAM_BITS, len(vocabulary), np.int32)
        self._row_of[vocabulary] = np.arange(len(vocabulary))
        self._bits = np.zeros((len(vocabulary), -(-len(grams) // 8)), np.uint8)
        for index, landmark_grams in enumerate(grams):
            self._bits[self._row_of[landmark_grams], index // 8] |= 0x80 >> index % 8

    def kernel(
        self, text_indices: np.ndarray, grams: np.ndarray, n_texts: int
    ) -> np.ndarray:
        """Compute the kernel matrix between ``n_texts`` texts, given as hashed n-grams, and the landmarks."""
        rows = self._row_of[grams]
        is_used = np.bincount(rows, minlength=len(self._bits) + 1)[:-1] > 0
        used_rows = np.flatnonzero(is_used)
        columns = np.append(np.cumsum(is_used) - 1, -1)[rows]
        shared_counts = np.zeros((n_texts, len(self.sizes)), np.float32)
        for start in range(0, len(used_rows), _TILE):
            landmarks = np.unpackbits(
                self._bits[used_rows[start : start + _TILE]],
                axis=1,
                count=len(self.sizes),
            )
            indicators = np.zeros((n_texts, len(landmarks)), np.float32)
            in_tile = columns // _TILE == start // _TILE
            indicators[text_indices[in_tile], columns[in_tile] - start] = 1
            shared_counts += indicators @ landmarks.astype(np.float32)
        return shared_counts / np.sqrt(
            np.outer(np.bincount(text_indices, minlength=n_texts), self.sizes).clip(1)
        )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted language classifier with one coefficient per landmark and language."""

    languages: list[str]
    landmarks: LandmarkIndex
    coefficients: np.ndarray


def fit_language_model(
    documents: DataFrame,
    per_language: int = 32,
    max_landmarks: int = 1024,
    max_order: int = 3,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit one-vs-rest kernel ridge regression on the full ``text`` of rows with a ``lang`` and at least one letter.

    Each language gets up to ``per_language`` landmarks, capped at an equal share of ``max_landmarks``, which
    bounds the model size regardless of corpus size. Raises ``ValueError`` if there are more languages than
    ``max_landmarks``. Duplicate rows each count, other columns are ignored, and empty input produces a
    model with no languages.
    """
    examples = documents.selectExpr(
        "string(text) as text", "string(lang) as lang"
    ).filter("lang is not null")
    language_count = examples.select("lang").distinct().count()
    if language_count > max_landmarks:
        raise ValueError(
            f"{language_count} languages need more than {max_landmarks} landmarks"
        )
    examples = examples.filter(col("text").rlike(r"\p{L}"))

    per_language = min(per_language, max_landmarks // max(language_count, 1))
    languages, grams = _select_landmarks(examples, per_language, max_order)
    landmarks = LandmarkIndex(grams, max_order)
    if not grams:
        return LanguageModel([], landmarks, np.zeros((0, 0)))
    landmark_kernel = landmarks.kernel(
        np.repeat(np.arange(len(grams)), landmarks.sizes),
        np.concatenate(grams),
        len(grams),
    )
    gram_matrix, targets = np.hsplit(
        _normal_equations(examples, landmarks, languages), [len(grams)]
    )
    return LanguageModel(
        languages,
        landmarks,
        np.linalg.lstsq(gram_matrix + ridge * landmark_kernel, targets, rcond=1e-12)[0],
    )


def _select_landmarks(
    examples: DataFrame, per_language: int, max_order: int
) -> tuple[list[str], list[np.ndarray]]:
    """Sample one landmark per language and hash bucket, and return the languages and the landmarks' n-grams."""
    hashed_examples = examples.withColumn("draw", xxhash64("text"))
    bucket_minima = (
        hashed_examples.groupBy("lang", pmod("draw", lit(per_language)))
        .agg(expr("min(draw) as draw"))
        .collect()
    )

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text_indices, grams = hash_ngrams(block["text"], max_order)
            offsets = np.searchsorted(text_indices, np.arange(len(block) + 1)).astype(
                np.int32
            )
            yield pa.record_batch(
                {
                    "draw": block["draw"],
                    "grams": pa.ListArray.from_arrays(offsets, grams),
                }
            )

    landmark_texts = (
        hashed_examples.filter(col("draw").isin([row.draw for row in bucket_minima]))
        .select("draw", "text")
        .distinct()
    )
    landmark_grams = (
        landmark_texts.mapInArrow(extract_ngrams, "draw long, grams array<int>")
        .toArrow()
        .sort_by("draw")
    )
    return sorted({row.lang for row in bucket_minima}), [
        grams.values.to_numpy() for grams in landmark_grams["grams"]
    ]


def _normal_equations(
    examples: DataFrame, landmarks: LandmarkIndex, languages: Sequence[str]
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds one-hot language labels."""
    broadcast_landmarks = broadcast_by_value(examples.sparkSession, landmarks)
    shape = len(landmarks.sizes), len(landmarks.sizes) + len(languages)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for block in text_blocks(batches):
            kernel = broadcast_landmarks.value.kernel(
                *hash_ngrams(block["text"], broadcast_landmarks.value.max_order),
                len(block),
            )
            one_hot = np.eye(len(languages))[
                pc.index_in(block["lang"], pa.array(languages)).to_numpy()
            ]
            sums += kernel.T @ np.hstack([kernel, one_hot])
        cells = np.flatnonzero(sums)
        yield pa.record_batch({"cell": cells, "value": sums.flat[cells]})

    partial_sums = examples.mapInArrow(compute_partial_sums, "cell long, value double")
    totals = partial_sums.groupBy("cell").agg(expr("sum(value) as value")).toArrow()
    sums = np.zeros(shape)
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return sums


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, the estimated probability that the prediction is correct.

    Each prediction depends only on the row's full ``text``, so duplicate rows get the same result. Ties
    are broken alphabetically by language. Null texts and texts without letters get ``und`` with score 0,
    as do all texts if the model had no training examples. Empty input returns an empty DataFrame.
    """
    broadcast_model = broadcast_by_value(documents.sparkSession, model)

    def predict(texts: pa.Array) -> dict:
        fitted_model = broadcast_model.value
        text_indices, grams = hash_ngrams(texts, fitted_model.landmarks.max_order)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if fitted_model.languages:
            scorable_rows = text_indices[run_starts(text_indices)]
            estimates = (
                fitted_model.landmarks.kernel(text_indices, grams, len(texts))[
                    scorable_rows
                ]
                @ fitted_model.coefficients
            )
            predictions[scorable_rows] = np.array(fitted_model.languages, object)[
                estimates.argmax(axis=1)
            ]
            scores[scorable_rows] = estimates.max(axis=1).clip(0, 1)
        return {"lang_pred": predictions, "score": scores}

    return annotate(documents, predict, "lang_pred string, score double")
