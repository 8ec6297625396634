import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from formbook.llm.curriculum import Curriculum
from formbook.llm.jobs import source_mix
from formbook.llm.text import WORD_PATTERN
from formbook.workspace import create_literal_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    book,
    by_id,
    generate_text,
    create_documents_df,
    add_conflicting_columns,
)

SCHEDULES_SCHEMA = "source string, schedule array<double>"


def reference_targets(source_sizes):
    """Allocate the budget by cyclic weights 5, 2, 1, capping each source at twice its size and redistributing the excess."""
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(
            capped_targets.values()
        )
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source
                for source in allocations
                if allocations[source] > 2 * source_sizes[source]
            ]
        ):
            return capped_targets | allocations
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def test_source_mix_job_meets_capped_targets_regardless_of_partitioning(
    spark, tmp_path
):
    rng = random.Random(1)
    sources = ["", "B", "a", "hot", "~", "\uffff", "😀", None]
    texts = [
        generate_text(rng, rng.randint(1, 60)) for _ in range(900)
    ] + EDGE_CASE_TEXTS
    rows = [
        (doc_id, text, rng.choices(sources, [1, 2, 9, 30, 1, 5, 3, 4])[0])
        for doc_id, text in enumerate(texts)
    ]
    rows += [(None, "no id", "a"), (-1, None, "void")]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows + rows[:50], ", source string"),
        "size",
        "draw",
        "target",
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    plan_df = source_mix(spark, str(tmp_path), output_dir=str(tmp_path))
    assert not re.search(
        "Python|Pandas|Arrow", plan_df._jdf.queryExecution().executedPlan().toString()
    )

    actual = by_id(plan_df)
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, text, source in rows:
        size = len(re.findall(WORD_PATTERN, text or ""))
        assert actual[doc_id]["size"] == size
        assert (
            actual[doc_id]["taken"]
            == size * len(actual[doc_id]["positions"])
            <= 2 * size
        )
        source_sizes[source] += size
        sampled_sizes[source] += actual[doc_id]["taken"]
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = reference_targets(source_sizes)
    for doc_id, _, source in rows:
        assert actual[doc_id]["source_size"] == source_sizes[source]
        assert actual[doc_id]["target"] == pytest.approx(targets[source])
        assert abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2

    stored_rows = [
        row
        for file in sorted(tmp_path.glob("mix/*/*/*.parquet"))
        for row in pq.read_table(file).to_pylist()
    ]
    expected_rows = sorted(
        (position, *row) for row in rows for position in actual[row[0]]["positions"]
    )
    assert [
        (row["position"], row["doc_id"], row["text"], row["source"])
        for row in stored_rows
    ] == expected_rows

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    assert by_id(source_mix(other_session, str(tmp_path))) == actual


def test_sorted_mix_follows_source_schedules(spark):
    schedules = {
        "early": [4.0, 0.0, 0.0],
        "steady": [1.0],
        "late": [0.0, 0.0, 1.0, 3.0],
    }
    rows = [
        (doc_id, f"word {doc_id}", [*schedules, "unlisted"][doc_id % 4])
        for doc_id in range(4000)
    ]
    documents_df = add_conflicting_columns(
        create_documents_df(spark, rows + rows[:9], ", source string"),
        "position",
        "row",
        "id",
    )
    curriculum = Curriculum(documents_df)
    mixed_df = curriculum.arrange(
        curriculum.plan(
            create_literal_df(spark, schedules.items(), SCHEDULES_SCHEMA),
            1.0,
            max_epochs=3,
        )
    )
    assert mixed_df.columns == [
        "doc_id",
        "text",
        "source",
        "a.b",
        "c d",
        "row",
        "id",
        "position",
    ]

    mixed_rows = mixed_df.collect()
    assert len(mixed_rows) == pytest.approx(4000, abs=2)
    assert [row.position for row in mixed_rows] == sorted(
        row.position for row in mixed_rows
    )
    positions = (np.arange(10_000) + 0.5) / 10_000
    cumulative_weights = {
        source: np.cumsum(
            np.interp(positions, np.linspace(0, 1, len(weights)), weights)
        )
        for source, weights in schedules.items()
    }
    total_weight = sum(curve[-1] for curve in cumulative_weights.values())
    for step in range(1000, 10_001, 1000):
        source_counts = Counter(
            row.source for row in mixed_rows if row.position <= step / 10_000
        )
        assert "unlisted" not in source_counts
        for source, curve in cumulative_weights.items():
            assert source_counts[source] == pytest.approx(
                4000 * curve[step - 1] / total_weight, abs=1
            )


def test_oversized_budget_is_capped_at_max_epochs_and_invalid_weights_are_rejected(
    spark,
):
    rows = [(1, "a b c", "x"), (2, "d", "y"), (3, book(), "y")]
    curriculum = Curriculum(create_documents_df(spark, rows, ", source string"))
    plan_df = curriculum.plan(
        curriculum.in_rotation([[3], [0.7]]), budget=9, max_epochs=2
    )
    assert sorted(plan_df.select("doc_id", "taken").collect()) == [
        (1, 6),
        (2, 2),
        (3, 2 * len(book().split())),
    ]
    assert sorted(curriculum.arrange(plan_df).drop("position").collect()) == sorted(
        rows * 2
    )
    with pytest.raises(PySparkException, match="finite weights"):
        curriculum.plan(
            create_literal_df(spark, [("x", [1.0, -1.0])], SCHEDULES_SCHEMA)
        )


def test_empty_input_returns_empty_mix(spark, folder):
    curriculum = Curriculum(create_documents_df(spark, [], ", source string"))
    plan_df = curriculum.plan(curriculum.in_rotation([[1]]))
    assert (
        curriculum.arrange(plan_df).isEmpty()
        and curriculum.store(plan_df, folder).isEmpty()
    )
