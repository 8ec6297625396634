"""Build a tokenized training corpus from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage consumes the output of the previous one. All stages but the last return only the document
columns. Texts are never truncated, null text is treated as having no words, nulls in other columns are
preserved, and empty input produces empty output. Duplicate rows get identical results from quality
filtering and decontamination, are collapsed by deduplication and mixing, and are each tokenized separately.
"""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from formbook.llm import jobs
from formbook.llm.curriculum import Curriculum
from formbook.llm.decontamination import decontaminate
from formbook.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from formbook.llm.quality_grades import grade_documents
from formbook.llm.token_store import TokenStore, existing_row_order
from formbook.llm.tokenization import read_tokenizer
from formbook.sources.inputs import Inputs
from formbook.workspace import ScratchTable, resolve_output_folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as clean by a model trained on the labels in ``sf_dir``. Drop texts with no words."""
    model = jobs.train_grade_model(Inputs(spark, sf_dir))
    return (
        grade_documents(docs, model, jobs.CLEAN)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), SimilarityConfig(shingle_words=5, percent=80)
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Uncontaminated documents are unchanged."""
    cleaned_df = decontaminate(docs, Inputs(spark, sf_dir).raw("benchmark")).filter(
        "kept"
    )
    return cleaned_df.withColumn(
        "n_chars", expr("if(n_hit > 0, length(text), n_chars)")
    ).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to its source's weight, and sort into training order."""
    curriculum = Curriculum(docs.select(*DOCUMENT_COLUMNS))
    plan = curriculum.plan(
        curriculum.in_rotation(jobs.SCHEDULES), jobs.MIX_BUDGET, jobs.MAX_EPOCHS
    )
    return curriculum.arrange(plan).drop("position")


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token IDs in training order and return ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``docs`` can come directly from the mixing stage or be read back from its output files.
    """
    token_store = TokenStore(resolve_output_folder(spark, None) / "training_tokens")
    return token_store.write(
        docs,
        read_tokenizer(jobs.CORPUS_TOKENIZER),
        jobs.END_OF_DOCUMENT,
        existing_row_order(docs),
    ).read()


STAGES = [
    ("quality_classifier", select_by_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("source_mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediates to Parquet and the result to the token store."""
    docs = Inputs(spark, sf_dir).raw("documents")
    scratch_table = nullcontext()
    *preprocessing_stages, (_, encode) = STAGES
    for _, stage in preprocessing_stages:
        # Exiting the block cleans up the scratch table that this stage just read.
        with scratch_table:
            scratch_table = ScratchTable(stage(spark, docs, sf_dir))
        docs = scratch_table.rows
    with scratch_table:
        return encode(spark, docs, sf_dir)
