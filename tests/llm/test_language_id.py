import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm.jobs import document_languages
from formbook.llm.language_id import (
    LandmarkIndex,
    fit_language_model,
    identify_languages,
    hash_ngrams,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    book,
    by_id,
    generate_text,
    read_rows,
    create_documents_df,
    add_conflicting_columns,
)

# Synthetic languages: two that differ by only a few letters, and one in a different script.
ALPHABETS = {"aa": "abcdefgh", "bb": "abcdefñö", "cc": "αβγδεζ"}


def reference_ngrams(text):
    padded = "".join(char if char.isalpha() else " " for char in f" {text.lower()}   ")
    ngrams = {
        padded[start : start + order]
        for order in (1, 2, 3)
        for start in range(len(padded) - order + 1)
    }
    return {ngram for ngram in ngrams if ngram[:2].strip()}


def test_kernel_equals_normalized_shared_ngram_count():
    texts = [
        "Banana, banana!",
        "an Ana",
        "NAB 42 añb",
        "語言 a",
        generate_text(random.Random(1), 4000),
    ]
    doc_indices, ngram_hashes = hash_ngrams(pa.array(texts), 3)
    landmarks = LandmarkIndex(
        [ngram_hashes[doc_indices == index] for index in range(len(texts))], 3
    )
    ngram_sets = [reference_ngrams(text) for text in texts]
    expected = [
        [len(left & right) / (len(left) * len(right)) ** 0.5 for right in ngram_sets]
        for left in ngram_sets
    ]
    np.testing.assert_allclose(
        landmarks.kernel(doc_indices, ngram_hashes, len(texts)), expected, atol=1e-3
    )


def test_scores_match_dense_ridge_regression_on_whitened_kernel(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 8), ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 40)
    ]
    texts = [
        *(text for _, text, _ in rows),
        "fade fade αβγ",
        f"{' ' * len(book())}αβγδ εζ",
    ]
    model = fit_language_model(
        create_documents_df(spark, rows[:90], ", lang string"),
        per_language=6,
        ridge=0.5,
    )

    # Recover each landmark's source text: the only one with a kernel similarity of 1.
    ngram_sets = [reference_ngrams(text) for text in texts]
    landmark_indices = model.landmarks.kernel(
        *hash_ngrams(pa.array(texts[:90]), 3), 90
    ).argmax(axis=0)
    kernel = np.array(
        [
            [
                len(ngrams & ngram_sets[index])
                / (len(ngrams) * len(ngram_sets[index])) ** 0.5
                for index in landmark_indices
            ]
            for ngrams in ngram_sets
        ]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[landmark_indices])
    features = kernel @ eigenvectors / np.sqrt(eigenvalues)
    one_hot_labels = np.tile(np.eye(3), (30, 1))
    weights = np.linalg.solve(
        features[:90].T @ features[:90] + 0.5 * np.eye(len(landmark_indices)),
        features[:90].T @ one_hot_labels,
    )

    predictions = (
        identify_languages(create_documents_df(spark, enumerate(texts)), model)
        .toPandas()
        .sort_values("doc_id")
    )
    assert predictions.lang_pred.tolist() == [
        model.languages[lang_index]
        for lang_index in (features @ weights).argmax(axis=1)
    ]
    # The tolerance allows for a few n-gram hash collisions.
    np.testing.assert_allclose(
        predictions.score, (features @ weights).max(axis=1).clip(0, 1), atol=1e-3
    )


def test_classifies_unseen_rare_language_texts_and_edge_case_rows(spark):
    rng = random.Random(2)
    languages = rng.choices(list(ALPHABETS), [80, 18, 2], k=900)
    rows = [
        (doc_id, generate_text(rng, rng.randint(5, 60), ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]
    edge_case_rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15"], 900)
    ]
    training_df = create_documents_df(
        spark,
        [
            *rows[:600],
            *rows[:5],
            *edge_case_rows,
            (None, None, "aa"),
            (None, "?", "dd"),
        ],
        ", lang string",
    )
    model = fit_language_model(
        add_conflicting_columns(training_df, "draw"), max_landmarks=48
    )
    assert model.languages == list(ALPHABETS)

    predictions = by_id(
        identify_languages(
            add_conflicting_columns(
                create_documents_df(spark, rows + edge_case_rows, ", lang string"),
                "score",
            ),
            model,
        )
    )
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == languages[doc_id]
                for doc_id in range(600, 900)
            ]
        )
        > 0.98
    )
    assert all(
        row["lang_pred"] == "cc" for row in predictions.values() if row["lang"] == "cc"
    )
    for row in predictions.values():
        assert 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, [], ", lang string")
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert identify_languages(create_documents_df(spark, [(1, "text")]), model).first()[
        2:
    ] == ("und", 0)


def test_rejects_fewer_landmarks_than_languages(spark):
    with pytest.raises(ValueError, match="3 languages"):
        fit_language_model(
            create_documents_df(
                spark, [(1, "a", lang) for lang in ALPHABETS], ", lang string"
            ),
            max_landmarks=2,
        )


def test_document_languages_job_is_accurate_on_holdout_set(spark, medium_dir):
    predictions = by_id(document_languages(spark, medium_dir))
    is_correct = []
    for row in read_rows(medium_dir, "documents"):
        assert predictions[row["doc_id"]]["held_out"] == (
            zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
        )
        if predictions[row["doc_id"]]["held_out"]:
            is_correct.append(predictions[row["doc_id"]]["lang_pred"] == row["lang"])
    assert np.mean(is_correct) > 0.97
