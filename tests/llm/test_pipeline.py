from collections import Counter

import pytest

import corpus_pipeline
from formbook.llm.jaccard_join import SimilarityConfig
from formbook.workspace import materialize, create_literal_df
from tests.llm.made_up import EDGE_CASE_TEXTS, book, read_rows, add_conflicting_columns
from tests.llm.test_decontamination import reference_overlaps
from tests.llm.test_jaccard_join import reference_components
from tests.llm.test_token_store import reference_token_stream

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    documents_df = session.read.parquet(f"{sample_dir}/documents.parquet")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(session, documents_df, sample_dir).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
        documents_df = session.read.parquet(str(tmp_path / f"{name}.parquet"))
        stage_outputs.append([tuple(row.values()) for row in read_rows(tmp_path, name)])
    filtered, deduplicated, decontaminated, mixed, tokenized = stage_outputs

    assert set(filtered) < {
        tuple(row.values()) for row in read_rows(sample_dir, "documents")
    }
    for label in read_rows(sample_dir, "labels"):
        assert (label["doc_id"] in {row[0] for row in filtered}) == (
            label["quality"] > label["toxic"]
        )

    representative_ids = {
        component_id
        for _, _, component_id in reference_components(
            [row[:2] for row in filtered], SimilarityConfig()
        )
    }
    assert (
        sorted(deduplicated)
        == sorted(row for row in filtered if row[0] in representative_ids)
        != sorted(filtered)
    )

    items = [tuple(item.values()) for item in read_rows(sample_dir, "benchmark")]
    overlaps = reference_overlaps([row[1] for row in deduplicated], items)
    assert {
        row for row, (_, item_ids) in zip(deduplicated, overlaps) if not item_ids
    } < set(decontaminated)
    assert not any(
        item_ids
        for _, item_ids in reference_overlaps([row[1] for row in decontaminated], items)
    )
    assert all(row[4] == len(row[1]) for row in decontaminated)

    assert set(mixed) <= set(decontaminated)
    assert set(Counter(mixed).values()) == {1, 2}
    expected = reference_token_stream([row[:2] for row in mixed])
    assert sorted(tokenized, key=lambda row: row[1]) == expected
    assert [
        tuple(row)
        for row in corpus_pipeline.run(spark, sample_dir).orderBy("start").collect()
    ] == expected

    mixed_df = corpus_pipeline.mix_sources(
        session, session.read.parquet(f"{tmp_path}/decontamination.parquet"), ""
    )
    tokenized_df = corpus_pipeline.write_token_ids(session, mixed_df, "")
    assert [tuple(row) for row in tokenized_df.orderBy("start").collect()] == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, sample_dir, name, stage):
    texts = [*EDGE_CASE_TEXTS, book()]
    rows = [
        (doc_id or None, text, None, [None, "web"][doc_id % 2], None)
        for doc_id, text in enumerate(texts)
    ]
    edge_case_df = add_conflicting_columns(
        create_literal_df(spark, rows * 2, DOCUMENTS_SCHEMA),
        "kept",
        "position",
        "n_hit",
        "ids",
    )
    result_df = materialize(stage(spark, edge_case_df, sample_dir))
    if name == "token_ids":
        assert result_df.count() == 2 * len(rows)
    else:
        assert tuple(result_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        assert set(map(tuple, result_df.collect())) <= set(rows)
    assert stage(
        spark, create_literal_df(spark, [], DOCUMENTS_SCHEMA), sample_dir
    ).isEmpty()
