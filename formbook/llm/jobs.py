"""Jobs that run the corpus operators on a directory of tables with production settings."""

import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    monotonically_increasing_id,
    sha2,
    shiftright,
)

from formbook.llm import chat_format, warc
from formbook.llm.curriculum import Curriculum
from formbook.llm.decontamination import decontaminate
from formbook.llm.fill_in_middle import fill_in_middle, index_boundaries, restore_text
from formbook.llm.jaccard_join import SimilarityConfig, jaccard_components
from formbook.llm.language_id import fit_language_model, identify_languages
from formbook.llm.line_dedup import deduplicate_lines
from formbook.llm.prefix_trie import PrefixTrie
from formbook.llm.quality_grades import GradeModel, fit_grade_model, grade_documents
from formbook.llm.quality_rules import apply_quality_rules, fit_quality_model
from formbook.llm.substring_dedup import deduplicate_substrings
from formbook.llm.text import iter_rows
from formbook.llm.token_store import TokenStore
from formbook.llm.tokenization import read_tokenizer
from formbook.sources.inputs import Inputs
from formbook.sources.tables import store
from formbook.workspace import materialize, resolve_output_folder

# Ordinal grades derived from the labels, from worst to best. TOXIC is not the middle grade: scoring between
# two thresholds would keep the weights of abusive words too small to flag a text with only a few of them.
TOXIC, JUNK, CLEAN = 0, 1, 2

# The pretraining tokenizer, its end-of-document token id, and the lossless tokenizer used for chats.
CORPUS_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
CHAT_TOKENIZER = "byte_bpe_50k.json"

# Source weights at the start, middle and end of training, with means of 5, 2 and 1: large sources decay and
# small ones ramp up late. The mix is 1.5 times the corpus size and uses each document at most twice.
SCHEDULES = ((7, 5, 3), (1, 3, 1), (0, 1, 2))
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

# Minimum length of a duplicate passage to remove, and the seed for fill-in-the-middle split points.
PASSAGE_BYTES = 100
INFILL_SEED = 7


def train_grade_model(inputs: Inputs) -> GradeModel:
    """Fit an ordinal model on the labeled documents. Toxic text ranks below junk regardless of its quality."""
    grade_expr = f"case when toxic = 1 then {TOXIC} when quality = 0 then {JUNK} when quality > toxic then {CLEAN} end"
    return fit_grade_model(
        inputs.raw("documents"),
        inputs.raw("labels").selectExpr("doc_id", f"{grade_expr} as grade"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's expected grade and keep those that are more likely clean than not."""
    inputs = Inputs(spark, data_dir)
    return grade_documents(
        inputs.raw("documents").select("doc_id", "text"),
        train_grade_model(inputs),
        CLEAN,
    ).drop("text")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within one word edit of an earlier line in the corpus."""
    return deduplicate_lines(
        Inputs(spark, data_dir).raw("documents").select("doc_id", "text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count and the matched items."""
    inputs = Inputs(spark, data_dir)
    return decontaminate(inputs.raw("documents"), inputs.raw("benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(item_ids, ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def token_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write token ids in document id order, then read back each document's offset, length and checksum."""

    @arrow_udf("long")
    def compute_checksums(token_lists: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in token_lists],
            pa.int64(),
        )

    token_store = TokenStore(resolve_output_folder(spark, output_dir) / "tokens")
    token_store.write(
        Inputs(spark, data_dir).raw("documents"),
        read_tokenizer(CORPUS_TOKENIZER),
        END_OF_DOCUMENT,
    )
    return token_store.read().select(
        "doc_id", "start", "n_tokens", compute_checksums("ids").alias("ids_crc32")
    )


def page_archives(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and summarize each page's archived record."""
    captures = warc.page_captures(
        Inputs(spark, data_dir).raw("pages"), datetime.now(UTC)
    )
    records = warc.read_archives(
        warc.write_archives(
            captures, resolve_output_folder(spark, output_dir) / "archives"
        )
    )
    payload_exprs = (
        "bigint(length(payload)) as payload_bytes",
        "sha2(payload, 256) as sha256",
    )
    record_stats = materialize(
        records.selectExpr(
            "page_id", "record_id", "record_type", "payload_digest", *payload_exprs
        )
    )
    return warc.resolve_revisits(record_stats, ["payload_bytes", "sha256"]).selectExpr(
        "page_id",
        "payload_bytes",
        "sha256 as payload_digest",
        "record_type",
        "refers_to",
    )


def source_mix(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write documents in training order and report how much of each is in the stored mix, and at what position."""
    curriculum = Curriculum(Inputs(spark, data_dir).raw("documents"))
    plan = materialize(
        curriculum.plan(curriculum.in_rotation(SCHEDULES), MIX_BUDGET, MAX_EPOCHS)
    )
    return curriculum.as_taken(
        plan, curriculum.store(plan, resolve_output_folder(spark, output_dir) / "mix")
    ).drop("draw")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 90% Jaccard similarity of their three-word shingles."""
    return jaccard_components(
        Inputs(spark, data_dir).raw("documents"),
        SimilarityConfig(shingle_words=3, percent=90),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter is held out of training to measure accuracy."""
    holdout_expr = "pmod(crc32(string(doc_id)), 4) <=> 2 as held_out"
    documents = (
        Inputs(spark, data_dir)
        .raw("documents")
        .selectExpr("doc_id", holdout_expr, "text", "lang")
    )
    return identify_languages(
        documents, fit_language_model(documents.filter("not held_out"))
    ).drop("text", "lang")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count symbols and repetitions per document and keep documents that pass both the rules and the classifier."""
    inputs = Inputs(spark, data_dir)
    documents = inputs.raw("documents").select("doc_id", "text")
    return apply_quality_rules(
        documents, fit_quality_model(documents, inputs.raw("labels"))
    ).drop("text")


def chat_examples(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write conversations as token ids with loss masks and return digests of the decoded output."""
    return store_chat_examples(Inputs(spark, data_dir).raw("conversations"), output_dir)


def store_chat_examples(
    conversations: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Run the ``chat_examples`` job on any DataFrame of conversations."""
    codec = chat_format.ChatCodec(read_tokenizer(CHAT_TOKENIZER))
    output_path = (
        resolve_output_folder(conversations.sparkSession, output_dir) / "chat_examples"
    )
    stored_examples = store(
        chat_format.format_conversations(conversations, codec), output_path
    )
    return chat_format.audit_conversations(
        chat_format.decode_conversations(stored_examples, codec)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 100-byte passage that occurred earlier and summarize what remains of each document."""
    documents = Inputs(spark, data_dir).raw("documents").select("doc_id", "text")
    return deduplicate_substrings(documents, PASSAGE_BYTES).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) as n_spans",
        "sha2(kept_bytes, 256) as kept_sha256",
    )


def infill_examples(
    spark: SparkSession, data_dir: str, *, seed: int = INFILL_SEED
) -> DataFrame:
    """Build line-level fill-in-the-middle examples and return digests of each example and its restored text."""
    indexed_documents = index_boundaries(
        Inputs(spark, data_dir).raw("documents").select("doc_id", "text"), "line"
    )
    return fill_in_middle(indexed_documents, seed, percent=100, spm_percent=50).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_text(col("text"), col("form")), 256).alias("restored_sha256"),
    )


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the prefixes shared by conversations and the tokens that prefix caching would save."""
    return describe_trie(PrefixTrie(Inputs(spark, data_dir).raw("conversations")))


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Summarize each trie node, with a digest of the conversation ids ending there. Code points count as tokens."""
    return trie.nodes.join(_member_digests(trie.ends), "node", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_chars as saved_tokens",
        "coalesce(ends_sha256, sha2('', 256)) as ends_sha256",
    )


def _member_digests(ends: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each node's sorted, comma-separated conversation ids, ignoring nulls.

    A digest can't be computed in parallel, so the ids are sorted and concatenated in bounded chunks across
    tasks, and the chunks are then streamed through the hash in order.
    """

    def iter_node_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[bytes, str]]:
        for node, node_chunks in groupby(iter_rows(batches), itemgetter("node")):
            digest = sha256(next(node_chunks)["ids"].encode())
            for chunk in node_chunks:
                digest.update(f",{chunk['ids']}".encode())
            yield node, digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(iter_node_digests(batches), 4096):
            yield pa.record_batch([*zip(*rows)], ["node", "ends_sha256"])

    sorted_ends = (
        ends.dropna()
        .repartitionByRange("node", "conv_id")
        .sortWithinPartitions("node", "conv_id")
    )
    by_chunk = sorted_ends.withColumn(
        "piece", shiftright(monotonically_increasing_id(), 12)
    ).groupBy("node", "piece")
    chunks = by_chunk.agg(
        expr(
            "array_join(cast(sort_array(collect_list(conv_id)) as array<string>), ',') as ids"
        )
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    return sorted_chunks.mapInArrow(hash_partition, "node binary, ends_sha256 string")
