"""Check that corpus jobs with a reference SQL query return the same rows as that query."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formbook.llm import jobs, statements
from tests.compare import assert_same_rows, run_reference_sql
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

SQL_BY_JOB = {
    jobs.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    jobs.infill_examples: statements.INFILL_EXAMPLES_SQL,
    jobs.shared_openings: statements.SHARED_OPENINGS_SQL,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    """Write synthetic documents built from shared passages, and synthetic conversations with ties and nulls."""
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("awkward")
    passages = [generate_text(rng, 40, "abcé語\n") for _ in range(6)]
    overlapping = [
        "".join(passage[rng.randrange(150) :] for passage in rng.choices(passages, k=3))
        for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *overlapping,
        "one <M>\ntwo",
        "\n\n",
        "z" * 100,
        "z" * 99,
        *EDGE_CASE_TEXTS,
    ]
    documents = {"doc_id": rng.sample(range(-50, 500), len(texts)), "text": texts}
    choices = {
        "conv_id": range(90),
        "turn": [None, *range(4)],
        "role": ["user", None],
        "text": EDGE_CASE_TEXTS[:5],
    }
    conversations = {
        name: rng.choices(values, k=300) for name, values in choices.items()
    }
    pq.write_table(pa.table(documents), data_dir / "documents.parquet")
    pq.write_table(pa.table(conversations), data_dir / "conversations.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_job_matches_reference_sql(request, spark, tables, job):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, data_dir), run_reference_sql(SQL_BY_JOB[job], data_dir))
