import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm.jobs import line_dedup
from formbook.llm.line_dedup import deduplicate_lines, is_within_edit_distance
from formbook.llm.text import WORD_PATTERN
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    book,
    by_id,
    apply_random_edits,
    generate_text,
    read_rows,
    create_documents_df,
    add_conflicting_columns,
)


def edit_distance(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        current_row = [i]
        for j, right_token in enumerate(right):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_token != right_token),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def reference_line_dedup(texts, max_edits):
    """Deduplicate lines by brute force, comparing each line with all earlier lines."""

    def is_near_duplicate(left, right):
        return (
            abs(len(left) - len(right)) <= max_edits
            and edit_distance(left, right) <= max_edits
        )

    seen = set()
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            words = tuple(re.findall(WORD_PATTERN, line))
            if not words or not any(
                is_near_duplicate(words, seen_words)
                for seen_words in seen
                if seen_words
            ):
                retained_lines.append(line)
            seen.add(words)
        yield None if text is None else "\n".join(retained_lines)


@given(st.text("ab", max_size=7), st.text("ab", max_size=7), st.integers(0, 3))
@settings(database=None)
def test_is_within_edit_distance_matches_reference(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_deduplicated_lines_match_brute_force_reference(cramped, max_edits):
    rng = random.Random(max_edits)
    base_lines = [generate_text(rng, rng.randint(1, 12)) for _ in range(25)]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3))
        for _ in range(250)
    ]
    lines += [" ".join(rng.choices("xyz", k=rng.randint(5, 9))) for _ in range(150)] + [
        "",
        " ",
    ] * 10
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    texts += [
        *EDGE_CASE_TEXTS,
        "all rights reserved by acme corp\nall rights reserved by acme",
    ]
    actual = by_id(
        deduplicate_lines(
            create_documents_df(cramped, reversed(list(enumerate(texts)))), max_edits
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == list(
        reference_line_dedup(texts, max_edits)
    )


def test_handles_edge_case_rows_and_high_frequency_boilerplate(spark):
    rows = [
        (doc_id, f"you have {doc_id} new messages in your box\nown{doc_id} {doc_id}")
        for doc_id in range(1, 2000)
    ]
    rows += [
        (0, "twice\ntwice\n"),
        (0, "twice\ntwice\n"),
        (None, "twice\nown0 0"),
        (-1, None),
    ]
    result_df = deduplicate_lines(
        add_conflicting_columns(
            create_documents_df(spark, rows), "numbers", "text_hash", "N_LINES"
        )
    )
    assert result_df.columns == [
        "doc_id",
        "a.b",
        "c d",
        "numbers",
        "text_hash",
        "text",
        "n_lines",
        "n_removed",
    ]
    expected = [
        (1, rows[0][1], 2, 0),
        *((doc_id, f"own{doc_id} {doc_id}", 2, 1) for doc_id in range(2, 2000)),
    ]
    expected += [
        (0, "twice\n", 3, 1),
        (0, "twice\n", 3, 1),
        (None, "own0 0", 2, 1),
        (-1, None, 0, 0),
    ]
    actual = map(
        tuple, result_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_handles_large_texts_and_long_lines(spark):
    long_line = book().replace("\n", " ")
    texts = [
        book(),
        f"{book()}\nsome last words",
        long_line,
        f"{long_line} more",
        f"three other words {long_line}",
    ]
    actual = by_id(deduplicate_lines(create_documents_df(spark, enumerate(texts))))
    assert [actual[doc_id]["text"] for doc_id in range(5)] == [
        book(),
        "some last words",
        long_line,
        "",
        texts[4],
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(create_documents_df(spark, [])).isEmpty()


def test_line_dedup_job_removes_duplicate_lines(spark, sample_dir):
    actual = by_id(line_dedup(spark, sample_dir))
    assert set(actual) == {row["doc_id"] for row in read_rows(sample_dir, "documents")}
    lines = [
        line
        for row in actual.values()
        for line in row["text"].split("\n")
        if line.strip()
    ]
    assert (
        len(lines)
        == len(set(lines))
        > sum(row["n_removed"] for row in actual.values())
        > 0
    )
