import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm import jaccard_join
from formbook.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    similar_pairs,
)
from formbook.llm.jobs import near_duplicate_groups
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    book,
    apply_random_edits,
    generate_text,
    read_rows,
    create_documents_df,
    add_conflicting_columns,
)


def build_shingle_sets(rows, shingle_size):
    words_by_id = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in rows
    }
    return {
        doc_id: {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }


def reference_similar_pairs(shingle_sets, threshold_percent):
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            yield left_id, right_id, intersection_size, union_size


def reference_components(rows, similarity):
    shingle_sets = build_shingle_sets(rows, similarity.shingle_words)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left_id, right_id, _, _ in reference_similar_pairs(
        shingle_sets, similarity.percent
    ):
        if components[left_id] is not components[right_id]:
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    )


def generate_borderline_corpus(seed):
    """Generate variants above and below the threshold, a chain of successive edits, and texts with a long shared prefix."""
    rng = random.Random(seed)
    texts = list(EDGE_CASE_TEXTS)
    for num_words in (6, 14, 30, 70, 160, 400):
        original = generate_text(rng, num_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + num_words // 25))
            for _ in range(25)
        ]
        texts += [
            original.rsplit(" ", num_dropped)[0]
            for num_dropped in (1, num_words // 10, num_words // 5)
        ]
    texts.append(generate_text(rng, 100))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    shared_prefix = generate_text(rng, 60)
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(2, 16))}" for _ in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@given(
    st.integers(1, 600),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from([50, 80, 90, 100]),
)
@settings(deadline=None, database=None, max_examples=300)
def test_sketches_never_overestimate_symmetric_difference(
    num_shared, num_left_only, num_right_only, threshold_percent
):
    similarity = SimilarityConfig(percent=threshold_percent)
    difference_size = num_left_only + num_right_only
    hashes = np.random.default_rng(num_shared).integers(
        0, 2**64, num_shared + difference_size, np.uint64
    )
    left = hashes[: num_shared + num_left_only]
    right = hashes[num_left_only:]
    band = similarity.bands(min(len(left), len(right)))[-1]
    folded_sketches = [
        similarity.parities(shingles, band, folded=True) for shingles in (left, right)
    ]
    assert (
        np.bitwise_count(folded_sketches[0] ^ folded_sketches[1]).sum()
        <= difference_size
    )
    if 100 * num_shared >= threshold_percent * len(hashes):
        num_equal_segments = np.count_nonzero(
            similarity.parities(left, band) == similarity.parities(right, band)
        )
        for size in (len(left), len(right)):
            assert band in similarity.bands(size)
            assert num_equal_segments >= similarity.equal_segments(size, band) > 0


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80, tile_shingles=600)],
    ids=str,
)
def test_components_match_brute_force_reference(cramped, similarity):
    rows = generate_borderline_corpus(similarity.percent)
    actual = jaccard_components(
        create_documents_df(cramped, rows), similarity
    ).collect()
    assert sorted(map(tuple, actual)) == reference_components(rows, similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = generate_borderline_corpus(1)
    min_id_by_shingles = {
        frozenset(shingles): doc_id
        for doc_id, shingles in reversed(build_shingle_sets(rows, 5).items())
    }
    expected = reference_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_shingles.items()}, 80
    )
    actual = similar_pairs(
        create_documents_df(spark, rows), SimilarityConfig(tile_shingles=4000)
    ).collect()
    assert sorted(map(tuple, actual)) == list(expected)


def test_deduplicates_large_groups_and_edge_case_rows(spark):
    rng = random.Random(2)
    duplicate_text, shared_prefix, unrelated_text = (
        generate_text(rng, 80) for _ in range(3)
    )
    rows = [
        (doc_id, duplicate_text if doc_id % 2 else f"{shared_prefix} {doc_id}")
        for doc_id in range(10, 6000)
    ]
    rows += [
        (None, duplicate_text),
        (None, unrelated_text),
        (None, unrelated_text),
        (1, None),
        (1, None),
        (2, ""),
        (10, rows[0][1]),
        (10, "other"),
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows), "row", "identity", "first", "fingerprint"
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = [
        (10, rows[0][1]),
        (11, duplicate_text),
        (None, unrelated_text),
        (1, None),
        (2, ""),
        (10, "other"),
    ]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_join_cost_scales_linearly_for_templated_documents(spark, monkeypatch):
    """All pairs have 89% Jaccard similarity, except for one pair that also shares a word outside the template."""
    template = generate_text(random.Random(3), 102)
    costs = []

    def record_join_cost(*args, original_fn=jaccard_join._meetings):
        groups = original_fn(*args)
        costs[-1] += (
            groups.count()
            .selectExpr("zeroifnull(sum(count))", "zeroifnull(sum(count * count))")
            .first()
        )
        return groups

    monkeypatch.setattr(jaccard_join, "_meetings", record_join_cost)
    for num_docs in (3000, 12_000):
        rows = [
            (
                doc_id,
                f"{template} a{doc_id or 1} b{doc_id} c{doc_id} d{doc_id} e{doc_id} f{doc_id}",
            )
            for doc_id in range(num_docs)
        ]
        costs.append(np.zeros(2))
        components_df = jaccard_components(
            create_documents_df(spark, rows), SimilarityConfig(3, 90)
        )
        assert components_df.filter("component_id != doc_id").collect() == [(1, 106, 0)]
    assert np.all(costs[1] < 4.6 * costs[0])


def test_no_false_negatives_for_templated_documents_near_threshold(cramped):
    rng = random.Random(4)
    similarity = SimilarityConfig(3, 90, tile_shingles=1000)
    template = generate_text(rng, 102)
    suffixes = [
        " ".join(
            rng.choices([f"w{index}" for index in range(400)], k=rng.randint(6, 8))
        )
        for _ in range(400)
    ]
    rows = list(
        enumerate(
            f"{template} {suffix}"
            for suffix in [*suffixes, "a b c d e", *suffixes[:20]]
        )
    )
    actual = sorted(
        map(
            tuple,
            jaccard_components(
                create_documents_df(cramped, rows), similarity
            ).collect(),
        )
    )
    assert actual == reference_components(rows, similarity)
    assert 50 < len({component_id for *_, component_id in actual}) < 350


def test_compares_large_texts_without_truncation(spark):
    texts = [book(), f"{book()[:-100_000]} another end", book()[: len(book()) * 3 // 4]]
    components_df = jaccard_components(create_documents_df(spark, enumerate(texts)))
    assert sorted(components_df.select("doc_id", "component_id").collect()) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, [])).isEmpty()


def test_near_duplicate_groups_job_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    actual = near_duplicate_groups(spark, sample_dir).collect()
    assert sorted(map(tuple, actual)) == reference_components(
        rows, SimilarityConfig(3, 90)
    )
