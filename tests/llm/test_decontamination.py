import math
import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_count

from formbook.llm.decontamination import decontaminate
from formbook.llm.jobs import benchmark_overlap
from formbook.llm.suffix_automaton import Item, SuffixAutomaton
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

ITEMS_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def window_size(words, min_words, min_fraction):
    return max(1, min(min_words, math.ceil(min_fraction * len(words))))


def reference_overlaps(texts, items, min_words=10, min_fraction=1.0):
    """Yield each text's per-word match mask and matching item IDs, using a lookup table of all item n-grams."""
    ngram_index = {}
    for item_id, item_text in items:
        words = words_of(item_text)
        size = window_size(words, min_words, min_fraction)
        for start in range(len(words) - size + 1):
            ngram_index.setdefault(tuple(words[start : start + size]), set()).add(
                "" if item_id is None else str(item_id)
            )
    for words in map(words_of, texts):
        match_mask, item_ids = [False] * len(words), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if matched_ids := ngram_index.get(tuple(words[start : start + size])):
                    match_mask[start : start + size] = [True] * size
                    item_ids |= matched_ids
        yield match_mask, item_ids


SENTENCES_STRATEGY = st.lists(
    st.lists(st.sampled_from("abc"), max_size=14).map(" ".join), max_size=5
)


@given(
    SENTENCES_STRATEGY,
    SENTENCES_STRATEGY,
    st.integers(1, 6),
    st.sampled_from([0.5, 1.0]),
)
@settings(deadline=None, max_examples=300, database=None)
def test_suffix_automaton_finds_all_matching_ngrams(
    texts, items, min_words, min_fraction
):
    sequences = enumerate(map(words_of, items))
    automaton = SuffixAutomaton(
        [
            Item(str(item_id), window_size(words, min_words, min_fraction), words)
            for item_id, words in sequences
        ]
    )
    for text, (match_mask, item_ids) in zip(
        texts, reference_overlaps(texts, enumerate(items), min_words, min_fraction)
    ):
        assert automaton.scan(words_of(text)) == (
            [[*run.span()] for run in re.finditer(b"\1+", bytes(match_mask))],
            item_ids,
        )


@pytest.mark.parametrize("shard_words", [1 << 14, 20])
def test_edge_case_rows_match_reference_regardless_of_shard_count(cramped, shard_words):
    rng = random.Random(3)
    items = [(item_id, generate_text(rng, 30)) for item_id in range(8, 13)]
    items += [items[0], (9, "Two, words!"), (None, "ÄÖÜ äöü"), (5, None), (6, "?!")]
    texts = [
        f"{generate_text(rng, 40)} {items[0][1].upper()}; {item_text[20:]} {generate_text(rng, 40)}"
        for _, item_text in items[:5]
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], items[1][1]]
    documents_df = add_conflicting_columns(
        create_documents_df(cramped, enumerate(texts)), "runs", "digest", "KEPT"
    )
    actual = by_id(
        decontaminate(
            documents_df,
            create_literal_df(cramped, items, ITEMS_SCHEMA),
            shard_words=shard_words,
        )
    )
    for doc_id, (match_mask, item_ids) in enumerate(reference_overlaps(texts, items)):
        row = actual[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(match_mask),
            sum(match_mask),
            sorted(item_ids),
        )
        assert (row["kept"], row["digest"]) == (
            2 * sum(match_mask) <= len(match_mask),
            "clutter",
        )
        unmatched_words = [
            word
            for word, is_match in zip(words_of(texts[doc_id]), match_mask)
            if not is_match
        ]
        assert [
            word for word in words_of(row["text"]) if word != "…"
        ] == unmatched_words
        assert any(match_mask) or row["text"] == texts[doc_id]


def test_corpus_scan_count_is_independent_of_shard_count(spark):
    rng = random.Random(4)
    items = [
        (index % 90, " ".join(rng.choices("abcd", k=rng.randint(9, 40))))
        for index in range(100)
    ]
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 300))) for _ in range(60)]
    row_counter = spark.sparkContext.accumulator(0)
    rows_read_per_run = []

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    documents_df = create_documents_df(spark, enumerate(texts))
    documents_df = documents_df.mapInArrow(count_rows, documents_df.schema)
    benchmark_df = create_literal_df(spark, items, ITEMS_SCHEMA)
    for shard_words in (1 << 14, 50):
        actual = by_id(
            decontaminate(documents_df, benchmark_df, 7, 0.5, shard_words=shard_words)
        )
        rows_read_per_run.append(row_counter.value - sum(rows_read_per_run))
        for doc_id, (match_mask, item_ids) in enumerate(
            reference_overlaps(texts, items, 7, 0.5)
        ):
            assert actual[doc_id]["runs"] == [
                [*run.span()] for run in re.finditer(b"\1+", bytes(match_mask))
            ]
            assert actual[doc_id]["item_ids"] == sorted(item_ids)
    assert rows_read_per_run == [2 * len(texts)] * 2


def test_handles_large_items_and_documents(spark):
    words = book().split()
    items = [(1, " ".join(words[100_000:300_000])), (2, " ".join(words[-10:]))]
    result_df = decontaminate(
        create_documents_df(spark, [(1, book())]).select("text"),
        create_literal_df(spark, items, ITEMS_SCHEMA),
    )
    row = result_df.select(
        "n_words", "runs", "item_ids", regexp_count("text", lit(r"\S+"))
    ).first()
    assert row == (
        len(words),
        [[100_000, 300_000], [len(words) - 10, len(words)]],
        ["1", "2"],
        len(words) - 200_008,
    )


def test_removing_span_does_not_create_new_match(spark):
    documents_df = create_documents_df(spark, [(None, "So: red, RED fox fox.")])
    assert (
        decontaminate(
            documents_df, create_literal_df(spark, [(1, "red fox")], ITEMS_SCHEMA)
        )
        .first()
        .text
        == "So: red, […] fox."
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert decontaminate(
        create_documents_df(spark, []),
        create_literal_df(spark, [(1, "a b")], ITEMS_SCHEMA),
    ).isEmpty()
    row = decontaminate(
        create_documents_df(spark, [(1, "a b")]),
        create_literal_df(spark, [], ITEMS_SCHEMA),
    ).first()
    assert (row.text, row.n_words, row.n_hit, row.kept) == ("a b", 2, 0, True)


def test_benchmark_overlap_job_matches_reference(spark, sample_dir):
    documents = read_rows(sample_dir, "documents")
    items = [
        (item["item_id"], item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    actual = by_id(benchmark_overlap(spark, sample_dir))
    assert any(row["contaminated"] for row in actual.values())
    for row, (match_mask, item_ids) in zip(
        documents, reference_overlaps([row["text"] for row in documents], items)
    ):
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        assert list(actual[row["doc_id"]].values())[1:] == [
            len(match_mask),
            sum(match_mask),
            len(item_ids),
            digest,
            any(match_mask),
        ]
