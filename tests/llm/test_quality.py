import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from formbook.llm import jobs, quality_grades, quality_rules
from formbook.llm.linear import (
    SparseRows,
    cumulative_link_loss,
    fit_cumulative_link,
    labeled_sample,
    minimize,
    sigmoid,
)
from formbook.llm.quality_grades import fit_grade_model, grade_documents
from formbook.llm.quality_rules import (
    apply_quality_rules,
    fit_quality_model,
    platt_scaling,
)
from formbook.llm.text import WORD_PATTERN, Words
from formbook.models.holdout import TrainingError
from formbook.workspace import create_literal_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    book,
    by_id,
    generate_text,
    read_rows,
    create_documents_df,
    add_conflicting_columns,
)


def generate_spam_text(rng, spam_rate):
    """Generate synthetic text, replacing each word with a spam token with probability ``spam_rate``."""
    return " ".join(
        "BUY$$$" if rng.random() < spam_rate else word
        for word in generate_text(rng, 120).split()
    )


def reference_statistics(text):
    words = re.findall(WORD_PATTERN, text := text or "")
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeated,
        "base_failed": len(words) < 20 or 100 * n_repeated > 30 * len(words),
    }


def test_loss_is_negative_log_likelihood_and_gradients_match_finite_differences():
    scores = np.array([-1.0, 0.3, 2.0, 0.0])
    ranks = np.array([0, 1, 2, 2])
    thresholds = np.array([-0.5, 1.0])
    loss, score_grad, threshold_grad = cumulative_link_loss(scores, ranks, thresholds)
    probs = np.diff(sigmoid(thresholds - scores[:, None]), prepend=0, append=1)
    assert loss == pytest.approx(-np.log(probs[np.arange(4), ranks]).sum())
    perturbed = [
        cumulative_link_loss(scores + step[:4], ranks, thresholds + step[4:])[0]
        for step in 1e-7 * np.eye(6)
    ]
    np.testing.assert_allclose(
        (np.array(perturbed) - loss) / 1e-7, [*score_grad, *threshold_grad], atol=1e-5
    )


def test_cumulative_link_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 1.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    present = rng.random((20_000, 3)) < 0.4
    ranks = np.searchsorted(
        thresholds, present @ weights + rng.logistic(size=len(present))
    )
    block = SparseRows(
        present.sum(axis=1), np.nonzero(present)[1], np.ones(present.sum())
    )
    fitted_weights, fitted_thresholds = fit_cumulative_link(
        [block], ranks, penalty=0.01
    )
    np.testing.assert_allclose(
        [*fitted_weights[:3], *fitted_thresholds], [*weights, *thresholds], atol=0.1
    )


def test_platt_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert platt_scaling(
        4 * logits - 2, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx((0.25, 0.5), abs=0.05)


def test_labeled_sample_is_bounded_deterministic_and_drops_nulls_and_duplicates(spark):
    documents = create_documents_df(
        spark,
        [(doc_id, f"{doc_id:010}") for doc_id in range(50)] * 2
        + [(None, "x"), (50, None)],
    )
    label_rows = [
        (doc_id, label) for doc_id in [*range(60), None] for label in (2, 1, None)
    ]
    labels = create_literal_df(spark, label_rows, "doc_id long, label int")
    full_sample = labeled_sample(documents, labels, 100, 10_000)
    assert full_sample["label"].to_pylist() == [1] * 50
    assert len(labeled_sample(documents, labels, 20, 10_000)) <= 20
    assert labeled_sample(documents.repartition(3), labels, 100, 75) == full_sample[:7]


def test_oversized_text_does_not_displace_other_sampled_rows(spark):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(300)]
    labels = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(310)], "doc_id long, label int"
    )
    documents = create_documents_df(
        spark, rows + [(doc_id, book()) for doc_id in range(300, 310)]
    )
    for size_limit, n_books in [
        (len(book()) - 1, 0),
        (len(book()) + 1, 0),
        (len(book()) * 3 // 2, 1),
    ]:
        sample = labeled_sample(documents, labels, 1000, size_limit)["text"].to_pylist()
        assert sorted(sample) == sorted([text for _, text in rows] + [book()] * n_books)


def test_minimize_raises_when_it_does_not_converge():
    with pytest.raises(TrainingError, match="did not converge in 3 steps"):
        minimize(
            lambda x: (np.sum(x**4), 4 * x**3), np.array([30.0, -2.0]), max_steps=3
        )


def to_dense_matrix(features):
    """Return the features as a dense matrix, along with the hashed feature ID of each column."""
    feature_ids, columns = np.unique(features.columns, return_inverse=True)
    matrix = np.zeros((len(features.lengths), len(feature_ids)))
    matrix[np.repeat(np.arange(len(matrix)), features.lengths), columns] = (
        features.values
    )
    return matrix, feature_ids


def assert_hashed_features_match(matrix, texts, extract_features):
    """Assert that the columns equal the square roots of the unhashed feature frequencies, ignoring column order."""
    counts = [Counter(extract_features(text)) for text in texts]
    frequencies = [
        [row[name] / len(text.split()) for row, text in zip(counts, texts)]
        for name in set().union(*counts)
    ]
    np.testing.assert_allclose(
        sorted(matrix.T.tolist()), np.sqrt(sorted(frequencies)), rtol=1e-6
    )


def generate_graded_texts(rng, count):
    """Generate synthetic texts from a small vocabulary, with noisy grades that decrease with the spam word count."""
    texts = [
        " ".join(
            rng.choices(["Spam", "spammy", "fine", "é", "42!"], k=rng.randint(2, 8))
        )
        for _ in range(count)
    ]
    return texts, [
        max(2 - text.lower().count("spam") // 2 - (rng.random() < 0.2), 0)
        for text in texts
    ]


def test_grades_match_dense_ordinal_regression_on_unhashed_features(spark):
    def extract_features(text):
        words = text.split()
        for prev_word, word in zip(["", *words], words):
            shape = re.sub(
                "[a-zé]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", word))
            )
            yield "shape", shape[0], shape[-1], word.lower() == prev_word.lower()
            yield "word", word.lower()
            yield from (
                ("stem", word.lower()[:size])
                for size in quality_grades.STEM_BYTES
                if len(word) >= size
            )

    texts, grades = generate_graded_texts(random.Random(7), 300)
    matrix, _ = to_dense_matrix(
        quality_grades._extract_features(Words(pa.array(texts), lower=True))
    )
    assert_hashed_features_match(matrix, texts, extract_features)

    # Reference fit: plain gradient descent on the textbook negative log-likelihood, with the model's penalties.
    ranks = np.array(grades)
    present = matrix > 0
    contrasts = 0
    for is_low in (ranks <= 0, ranks <= 1):
        smoothing = 1 / min(is_low.sum(), (~is_low).sum())
        ratios = (present[is_low].mean(axis=0) + smoothing) / (
            present[~is_low].mean(axis=0) + smoothing
        )
        contrasts = np.maximum(contrasts, np.abs(np.log(ratios)))
    penalties, weights, thresholds = (
        0.1 / (contrasts**4 + 1e-6),
        np.zeros(matrix.shape[1]),
        np.array([-1.0, 1.0]),
    )
    for _ in range(5000):
        bounds = np.array([-np.inf, *thresholds, np.inf])
        lower_cdf, upper_cdf = (
            sigmoid(bounds[ranks + offset] - matrix @ weights) for offset in (0, 1)
        )
        lower, upper = (
            prob * (1 - prob) / (upper_cdf - lower_cdf)
            for prob in (lower_cdf, upper_cdf)
        )
        weights += (matrix.T @ (lower - upper) - penalties * weights) / (
            150 + penalties
        )
        thresholds += (np.bincount(ranks + 1, upper, 4) - np.bincount(ranks, lower, 4))[
            1:3
        ] / 150
    tail_probs = sigmoid((matrix @ weights)[:, None] - thresholds)

    documents = create_documents_df(spark, enumerate(texts))
    model = fit_grade_model(
        documents,
        create_literal_df(spark, enumerate(grades), "doc_id long, grade int"),
        penalty=0.1,
    )
    actual = (
        grade_documents(documents, model, min_grade=2).toPandas().sort_values("doc_id")
    )
    np.testing.assert_allclose(actual.tail_probability, tail_probs[:, 1], atol=0.02)
    np.testing.assert_allclose(actual.expected_grade, tail_probs.sum(axis=1), atol=0.02)

    padded_documents = create_documents_df(
        spark, [(1, f"{' ' * len(book())}Spam spammy"), (2, "Spam spammy")]
    )
    assert (
        grade_documents(padded_documents, model, 2)
        .select("expected_grade")
        .distinct()
        .count()
        == 1
    )


def test_probabilities_match_dense_product_on_unhashed_ngrams(spark):
    def extract_features(text):
        for tokens, orders in [
            (text.split(), quality_rules.WORD_ORDERS),
            (text, quality_rules.CHARACTER_ORDERS),
        ]:
            yield from (
                repr(tokens[i : i + order])
                for order in orders
                for i in range(len(tokens) - order + 1)
            )

    texts, grades = generate_graded_texts(random.Random(8), 500)
    matrix, feature_ids = to_dense_matrix(
        quality_rules._features(Words(pa.array(texts)))
    )
    assert_hashed_features_match(matrix, texts, extract_features)

    documents = create_documents_df(spark, enumerate(texts))
    good = np.array(grades) // 2
    model = fit_quality_model(
        documents, create_literal_df(spark, enumerate(good), "doc_id long, quality int")
    )
    actual = apply_quality_rules(documents, model).toPandas().sort_values("doc_id")
    np.testing.assert_allclose(
        actual.p_good,
        sigmoid(matrix @ model.weights[feature_ids] + model.intercept),
        atol=1e-5,
    )
    assert actual.p_good.mean() == pytest.approx(good.mean(), abs=0.07)


def test_calibrated_model_matches_two_dense_logistic_regressions(spark):
    def fit_logistic(matrix, targets, penalties):
        """Fit a logistic regression by Newton's method; return the weights followed by the unpenalized intercept."""
        design = np.column_stack([matrix, np.ones(len(matrix))])
        ridge = np.diag([*penalties, 0])
        weights = np.zeros(design.shape[1])
        for _ in range(25):
            probs = sigmoid(design @ weights)
            hessian = design.T * (probs * (1 - probs)) @ design + ridge
            weights -= np.linalg.solve(
                hessian, design.T @ (probs - targets) + ridge @ weights
            )
        return weights

    texts, grades = generate_graded_texts(random.Random(8), 500)
    documents = create_documents_df(spark, enumerate(texts))
    labels = create_literal_df(
        spark, enumerate(np.array(grades) // 2), "doc_id long, quality int"
    )
    sample = labeled_sample(
        documents, labels.toDF("doc_id", "label"), len(texts), 1 << 20
    )
    words = Words(sample["text"].combine_chunks())
    good = sample["label"].to_numpy()
    (matrix, _), n_holdout = (
        to_dense_matrix(quality_rules._features(words)),
        len(texts) // 5,
    )
    matrix = matrix[:, np.count_nonzero(matrix[n_holdout:], axis=0) >= 3]

    smoothing = 1 / np.bincount(good[n_holdout:]).min()
    bad_freq, good_freq = (
        (matrix[n_holdout:][good[n_holdout:] == label] > 0).mean(axis=0) + smoothing
        for label in (0, 1)
    )
    *weights, intercept = fit_logistic(
        matrix[n_holdout:],
        good[n_holdout:],
        0.1 / (np.log(bad_freq / good_freq) ** 4 + 1e-6),
    )
    margins = matrix @ weights + intercept
    n_bad, n_good = np.bincount(good[:n_holdout])
    slope, shift = fit_logistic(
        margins[:n_holdout],
        np.where(good[:n_holdout], (n_good + 1) / (n_good + 2), 1 / (n_bad + 2)),
        [0],
    )

    actual = fit_quality_model(documents, labels, penalty=0.1).probabilities(words)
    np.testing.assert_allclose(actual, sigmoid(slope * margins + shift), atol=0.02)


def test_grade_model_predicts_ordinal_grades_for_unseen_documents(spark):
    rng = random.Random(4)
    spam_rates = {1: 0.6, 2: 0.3, 4: 0.1, 8: 0.0}
    grades = rng.choices(list(spam_rates), k=800)
    texts = [
        generate_spam_text(rng, spam_rates[grade]) for grade in grades
    ] + EDGE_CASE_TEXTS
    documents = add_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "kept", "label", "grade", "draw"
    )
    model = fit_grade_model(
        documents,
        create_literal_df(spark, enumerate(grades[:600]), "doc_id long, grade int"),
    )
    assert model.grades.tolist() == [1, 2, 4, 8]
    assert np.all(np.diff(model.thresholds) > 0)

    actual = by_id(grade_documents(documents, model, min_grade=4))
    holdout = [(grades[doc_id], actual[doc_id]) for doc_id in range(600, 800)]
    assert np.mean([abs(row["expected_grade"] - grade) for grade, row in holdout]) < 0.3
    assert np.mean([row["kept"] == (grade >= 4) for grade, row in holdout]) > 0.97
    assert all(
        1 <= row["expected_grade"] <= 8 and 0 <= row["tail_probability"] <= 1
        for row in actual.values()
    )
    assert [
        (actual[doc_id]["expected_grade"], actual[doc_id]["kept"])
        for doc_id in (800, 801, 802)
    ] == [(1, False)] * 3


def test_rule_statistics_are_exact_and_classifier_rejects_remaining_spam(spark):
    rng = random.Random(5)
    good = [int(rng.random() < 0.7) for _ in range(500)]
    texts = [generate_spam_text(rng, 0 if label else 0.2) for label in good] + [
        *EDGE_CASE_TEXTS,
        f"{book()}\n{book()[:5000]}",
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n", "#é "], [8, 8, 2, 1], k=60))
        for _ in range(100)
    ]
    documents = add_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "n_words", "quality"
    )
    model = fit_quality_model(
        documents,
        create_literal_df(spark, enumerate(good[:300]), "doc_id long, quality int"),
    )
    actual = by_id(apply_quality_rules(documents, model))
    for doc_id, text in enumerate(texts):
        assert reference_statistics(text).items() <= actual[doc_id].items()
        assert actual[doc_id]["kept"] == (
            not actual[doc_id]["base_failed"] and actual[doc_id]["p_good"] >= 0.5
        )
    assert [actual[doc_id]["kept"] for doc_id in range(300, 500)] == good[300:]


@pytest.mark.parametrize("labeled", [[], [(1, 1, 1)]])
def test_models_reject_nothing_with_fewer_than_two_classes(spark, labeled):
    row = 1, generate_text(random.Random(6), 30)
    documents = create_documents_df(spark, [row, row])
    empty_df = create_documents_df(spark, [])
    labels = create_literal_df(spark, labeled, "doc_id long, grade int, quality int")
    grade_model = fit_grade_model(documents, labels)
    quality_model = fit_quality_model(documents, labels)
    assert [
        row.kept for row in grade_documents(documents, grade_model, 1).collect()
    ] == [True, True]
    assert [
        row.kept for row in apply_quality_rules(documents, quality_model).collect()
    ] == [True, True]
    assert grade_documents(empty_df, grade_model, 1).isEmpty()
    assert apply_quality_rules(empty_df, quality_model).isEmpty()


def test_quality_jobs_agree_with_holdout_labels(spark, medium_dir, tmp_path):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labels.where("doc_id % 4 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    holdout = labels.where("doc_id % 4 = 0 and toxic = 0").collect()
    for job in (jobs.quality_grades, jobs.quality_rules):
        actual = by_id(job(spark, str(tmp_path)))
        assert len(actual) == len(read_rows(medium_dir, "documents"))
        eval_rows = [
            row for row in holdout if not actual[row.doc_id].get("base_failed")
        ]
        assert (
            np.mean([actual[row.doc_id]["kept"] == row.quality for row in eval_rows])
            > 0.95
        )


def test_rejects_text_with_a_few_unseen_variants_of_a_toxic_stem(spark):
    rng = random.Random(9)

    def generate_toxic_text(count):
        """Generate synthetic text with ``count`` words made of the fake toxic stem "qxzv" and a random suffix."""
        suffixes = ("".join(rng.choices("bcdfghjklmnp", k=6)) for _ in range(count))
        return " ".join(
            [
                generate_text(rng, 120),
                *(rng.choice(["qxzv", "Qxzv"]) + suffix for suffix in suffixes),
            ]
        )

    generators = {
        jobs.TOXIC: lambda: generate_toxic_text(rng.randint(2, 30)),
        jobs.JUNK: lambda: generate_spam_text(rng, 0.4),
        jobs.CLEAN: lambda: generate_spam_text(rng, 0),
    }
    grades = rng.choices(list(generators), k=600)
    documents = create_documents_df(
        spark, enumerate([generators[grade]() for grade in grades])
    )
    model = fit_grade_model(
        documents,
        create_literal_df(spark, enumerate(grades[:400]), "doc_id long, grade int"),
    )
    kept_rows = grade_documents(documents, model, jobs.CLEAN).where("kept").collect()
    assert {row.doc_id for row in kept_rows} == {
        doc_id for doc_id, grade in enumerate(grades) if grade == jobs.CLEAN
    }
