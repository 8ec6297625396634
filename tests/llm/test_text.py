import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm import shared_keys
from formbook.llm.text import BLOCK_BYTES, BLOCK_ROWS, WORD_PATTERN, Words, block_slices
from tests.llm.made_up import EDGE_CASE_TEXTS

TEXT_STRATEGY = (
    st.sampled_from(EDGE_CASE_TEXTS)
    | st.text("ab \n\0é", max_size=30)
    | st.text("a\0", max_size=80)
)


@given(st.lists(TEXT_STRATEGY, max_size=8))
@settings(deadline=None, database=None)
def test_word_and_ngram_hashes_are_equal_iff_values_are_equal(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert words.spell(slice(None)) == [
        word.encode() for doc_words in expected for word in doc_words
    ]
    for size in (1, 3):
        ngrams = [
            tuple(doc_words[i : i + size])
            for doc_words in expected
            for i in range(len(doc_words) - size + 1)
        ]
        hashes = words.ngrams(size)[1].tolist()
        assert (
            len(set(ngrams))
            == len(set(hashes))
            == len(set(zip(ngrams, hashes, strict=True)))
        )


def test_block_slices_cover_all_texts_within_row_and_byte_limits():
    texts = pa.array([None] * 3000 + ["x" * 2 * BLOCK_BYTES] + ["y" * 1000] * 2000)
    blocks = list(block_slices(texts))
    assert [block.start for block in blocks] + [len(texts)] == [0] + [
        block.stop for block in blocks
    ]
    for block in blocks:
        assert block.stop - block.start <= BLOCK_ROWS
        assert (
            sum(len(text or "") for text in texts[block].to_pylist()[:-1]) < BLOCK_BYTES
        )


def test_hot_key_is_distributed_across_buckets_and_all_owners_are_found():
    rng, n_buckets, packets = np.random.default_rng(1), 16, []
    for chunk in range(200):
        keys = rng.integers(0, 2**64, 300, np.uint64)
        keys[: 100 if chunk else 1] = 0xABCDEF0123456789
        packets.append(
            shared_keys._build_packets(keys, np.arange(300) + 1000 * chunk, n_buckets)
        )
    packets = pa.Table.from_batches(packets)
    buckets = [
        packets.filter(packets["bucket"].to_numpy() == bucket_id)
        for bucket_id in range(n_buckets)
    ]
    bucket_sizes = [
        sum(map(len, bucket["short_keys"].to_pylist())) for bucket in buckets
    ]
    assert max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)
    actual = {
        owner
        for bucket in buckets
        for owner in shared_keys._join_bucket(bucket)["owner"].to_pylist()
    }
    assert actual == {0} | {
        1000 * chunk + offset for chunk in range(1, 200) for offset in range(100)
    }
