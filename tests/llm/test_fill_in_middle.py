import random
import re
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, transform

from formbook.llm.fill_in_middle import (
    Sentinels,
    boundary_offsets,
    fill_in_middle,
    fit_segments,
    index_boundaries,
    offset_after,
    restore_text,
)
from formbook.llm.jobs import infill_examples
from formbook.workspace import materialize
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    book,
    by_id,
    generate_text,
    read_rows,
    create_documents_df,
    add_conflicting_columns,
)

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s+|\S+",
    "character": r"(?s).",
}
TEXTS_STRATEGY = st.lists(st.none() | st.text("ab \n\r😀", max_size=60), min_size=1)


def reference_offsets(text, unit):
    return list(
        accumulate(map(len, re.findall(UNIT_PATTERNS[unit], text or "")), initial=0)
    )


def reference_infill_example(doc_id, text, seed=7, percent=100, unit="line"):
    """Return the expected unit count, FIM format, prefix length, middle length and example text."""
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, format_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or sample_hash % 100 >= percent:
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        split_hash % (len(units) + 1) for split_hash in split_hashes
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if format_hash % 100 < 50:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(TEXTS_STRATEGY, st.sampled_from([*UNIT_PATTERNS]), st.integers(0, 3))
@settings(deadline=None, database=None, max_examples=300)
def test_segments_predict_boundaries_within_max_error(texts, unit, max_error):
    offsets, doc_starts = boundary_offsets(pa.array(texts, pa.string()), unit)
    assert [
        doc_offsets.tolist() for doc_offsets in np.split(offsets, doc_starts[1:-1])
    ] == [reference_offsets(text, unit) for text in texts]
    is_knot, residuals = fit_segments(offsets, doc_starts, max_error)
    predicted = np.interp(
        np.arange(len(offsets)), np.flatnonzero(is_knot), offsets[is_knot]
    )
    assert np.array_equal(np.floor(predicted + 1e-9) + residuals, offsets)
    assert np.abs(residuals).max() <= max_error


def test_materialized_index_is_compact_and_resolves_all_boundaries(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(generate_text(rng, rng.randint(1, 12)) for _ in range(3000)),
    ]
    indexed_df = materialize(
        index_boundaries(create_documents_df(spark, enumerate(texts)))
    )
    all_ranks = expr("sequence(0, size(boundaries.residuals) - 1)")
    actual = by_id(
        indexed_df.withColumn(
            "all",
            transform(all_ranks, lambda rank: offset_after(col("boundaries"), rank)),
        )
    )
    assert [actual[doc_id]["all"] for doc_id in range(len(texts))] == [
        reference_offsets(text, "line") for text in texts
    ]
    assert actual[len(texts) - 2]["boundaries"]["ranks"] == [0, 40]
    assert 2 < len(actual[len(texts) - 1]["boundaries"]["ranks"]) < 150
    physical_plan = (
        fill_in_middle(indexed_df, seed=1)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan)


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows_match_reference_splits_and_round_trip(spark, unit):
    rng = random.Random(2)
    fragments = ["<", "P>", "S>", "M", ">", "\n", "\r\n", " ", "é", "😀"]
    texts = [
        *EDGE_CASE_TEXTS * 3,
        *("".join(rng.choices(fragments, k=12)) for _ in range(400)),
        book(),
        book(),
    ]
    rows = [*enumerate(texts, -9), (None, "no\nid"), (None, "no\nid")]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows),
        "others",
        "digest",
        "ends",
        "FORM",
        "boundaries",
    )
    examples_df = fill_in_middle(
        index_boundaries(documents_df, unit, max_error=5), seed=3, percent=80
    )
    metadata_columns = ["n_units", "form", "prefix_chars", "middle_chars"]
    assert examples_df.columns == [
        "doc_id",
        "a.b",
        "c d",
        "others",
        "digest",
        "ends",
        "text",
        *metadata_columns,
    ]

    actual = examples_df.select(
        "doc_id", *metadata_columns, "text", restore_text(col("text"), col("form"))
    ).collect()
    expected = [
        (doc_id, *reference_infill_example(doc_id, text or "", 3, 80, unit), text or "")
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)
    assert {row.form for row in actual} == {"plain", "psm", "spm"}


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    empty_df = create_documents_df(spark, [])
    assert fill_in_middle(index_boundaries(empty_df), seed=1).isEmpty()
    with pytest.raises(ValueError, match="at most 127"):
        index_boundaries(empty_df, max_error=128)
    for sentinel_tokens in [
        ("<a>", "<a>b", "<c>"),
        ("##", "<b>", "<c>"),
        ("[a(", "(b]", "<c>"),
        ("", "<b>", "<c>"),
    ]:
        with pytest.raises(ValueError, match="no sentinel"):
            Sentinels(*sentinel_tokens)


def test_infill_examples_job_matches_reference(spark, sample_dir):
    actual = by_id(infill_examples(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        *metadata, example = reference_infill_example(row["doc_id"], row["text"])
        digests = (sha256(text.encode()).hexdigest() for text in (example, row["text"]))
        assert list(actual.pop(row["doc_id"]).values())[1:] == [*metadata, *digests]
    assert not actual
