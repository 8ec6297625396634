import random
import string
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Regex, Tokenizer, normalizers, pre_tokenizers

from formbook.llm.jobs import CHAT_TOKENIZER, CORPUS_TOKENIZER, token_files
from formbook.llm.token_store import StorageLayout, TokenStore, existing_row_order
from formbook.llm.tokenization import TokenizerProperties, TextEncoder, read_tokenizer
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    book,
    generate_text,
    read_rows,
    create_documents_df,
    add_conflicting_columns,
)


def encode_full_texts(texts, tokenizer_name=CORPUS_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_token_stream(rows):
    sequences = [[*ids, 1] for ids in encode_full_texts(text for _, text in rows)]
    starts = accumulate(map(len, sequences), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, sequences)
    ]


@pytest.mark.parametrize("name", [CORPUS_TOKENIZER, CHAT_TOKENIZER])
def test_encoder_matches_full_text_encoding_when_cache_overflows(name):
    rng = random.Random(1)
    encoder = TextEncoder(read_tokenizer(name), cache_bits=8)
    fragments = [
        *"aAs't1.<| \n\r\v\f\t\x1c\x85\xa0\u0301\u2003Σİ語😀",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000),
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    letters = [letter for letter in map(chr, range(0x600)) if letter.isalpha()]
    texts += [
        generate_text(rng, 5, letters)
        + "".join(rng.choices(string.punctuation, k=i % 4))
        for i in range(2000)
    ]
    for block in (texts, texts[::-1], [None]):
        ids, counts = encoder.encode(pa.array(block, pa.string()))
        assert [
            sequence.tolist() for sequence in np.split(ids, np.cumsum(counts)[:-1])
        ] == encode_full_texts(block, name)


def with_token(content):
    return lambda tokenizer: tokenizer.add_tokens([content])


def with_step(name, step):
    return lambda tokenizer: setattr(tokenizer, name, step)


@pytest.mark.parametrize(
    ("change", "words_apart"),
    [
        (with_token("<|unused|>"), True),
        (with_token("ork"), True),
        (with_token("new york"), False),
        (with_token("new york"), False),
        (with_step("normalizer", normalizers.Replace("w y", "wy")), False),
        (with_step("normalizer", normalizers.Replace("or", "ro")), False),
        (with_step("normalizer", normalizers.BertNormalizer()), False),
        (with_step("pre_tokenizer", pre_tokenizers.Whitespace()), True),
        (
            with_step(
                "pre_tokenizer",
                pre_tokenizers.Split(Regex(r"new \p{L}+|\p{L}+"), "removed", True),
            ),
            False,
        ),
    ],
)
def test_fast_paths_are_used_only_when_tokenizer_definition_allows(change, words_apart):
    tokenizer = Tokenizer.from_str(read_tokenizer(CORPUS_TOKENIZER))
    change(tokenizer)
    assert TokenizerProperties(tokenizer).encodes_words_apart == words_apart
    text = "in new york, New\vYork_ or New  YORK!"
    ids, _ = TextEncoder(tokenizer.to_str(), cache_bits=8).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_preserves_file_order_with_six_digit_part_numbers_and_stores_large_text_in_full(
    spark, folder, tmp_path
):
    part_ids = [
        (9, 0),
        (9999, 0),
        (10_001, 999),
        (10_001, 1000),
        (99_999, 0),
        (100_000, 0),
        (100_001, 0),
    ]
    rows = [(-i, f"text {i}" if i != 5 else book()) for i in range(2 * len(part_ids))]
    for i, (task_id, file_index) in enumerate(part_ids):
        part = pa.table([*zip(*rows[2 * i : 2 * i + 2])], ["doc_id", "text"])
        pq.write_table(
            part,
            tmp_path
            / f"part-{task_id:05}-0a1b-c123-2d3e-c{file_index:03}.snappy.parquet",
        )
    documents = spark.read.parquet(str(tmp_path))
    tokens = TokenStore(folder).write(
        documents, read_tokenizer(CORPUS_TOKENIZER), 1, existing_row_order(documents)
    )
    assert [
        tuple(row) for row in tokens.read().orderBy("start").collect()
    ] == reference_token_stream(rows)


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_writes_token_stream_with_requested_storage_layout(
    spark, folder, encoding, name
):
    session = spark.newSession()
    rng = random.Random(2)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng, 100) for _ in range(600))], -5
        )
    )
    rows += [rows[-1], rows[-1], (None, "last")]
    documents = add_conflicting_columns(
        create_documents_df(session, rng.sample(rows, len(rows))),
        "shard",
        "ids",
        "key_0",
    )
    layout = StorageLayout(encoding, row_group_bytes=8192, page_rows=4)
    tokens = TokenStore(folder).write(
        documents, read_tokenizer(CORPUS_TOKENIZER), 1, layout=layout
    )

    expected = reference_token_stream(rows)
    assert [tuple(row) for row in tokens.read().orderBy("start").collect()] == expected
    assert (
        sorted(
            map(tuple, tokens.read_range(expected[40][1], expected[400][1]).collect())
        )
        == expected[40:400]
    )
    assert tokens.read_range(10**9, 10**10).isEmpty()

    footers = [
        pq.read_metadata(path) for path in Path(folder.path).glob("*/tokens/*.parquet")
    ]
    assert len(footers) > 1
    assert all(footer.num_row_groups > 1 for footer in footers)
    ids_column = footers[-1].row_group(0).column(4)
    assert name in ids_column.encodings
    assert ids_column.has_offset_index and ids_column.has_column_index


def test_empty_input_produces_empty_store(spark, folder):
    with pytest.raises(FileNotFoundError):
        TokenStore(folder).read()
    assert (
        TokenStore(folder)
        .write(create_documents_df(spark, []), read_tokenizer(CORPUS_TOKENIZER), 1)
        .read()
        .isEmpty()
    )


def test_token_files_job_returns_offset_and_checksum_for_each_document(
    spark, sample_dir
):
    stream = reference_token_stream(
        sorted(
            (row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")
        )
    )
    expected = [
        (*location, zlib.crc32(np.array(ids, "<u4"))) for *location, ids in stream
    ]
    assert sorted(map(tuple, token_files(spark, sample_dir).collect())) == expected
