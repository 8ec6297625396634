import json
import random
import sys
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers, pre_tokenizers, processors

from formbook.llm.chat_format import build_chat_tokenizer
from formbook.llm.jobs import CHAT_TOKENIZER, CORPUS_TOKENIZER
from formbook.llm.token_offsets import OffsetEncoder
from formbook.llm.tokenization import load_tokenizer, read_tokenizer
from tests.llm.made_up import EDGE_CASE_TEXTS, read_rows

FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "<|endoftext|>",
    "<",
    " ",
    "\n",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "'",
    "7",
    "a",
]

# Synthetic text that exercises every tokenizer modification tested below.
PROBE_TEXT = "In new york , ABC abc <s><s>>  É<m> 😀 x"


@cache
def byte_level():
    tokenizer = build_chat_tokenizer(read_tokenizer(CHAT_TOKENIZER))
    return tokenizer, OffsetEncoder(tokenizer)


def assert_matches_tokenizer(text, tokenizer, encoder):
    expected = tokenizer.encode(text, add_special_tokens=False)
    ids, starts, ends = (column.tolist() for column in encoder.encode(text))
    assert ids == expected.ids
    assert list(zip(starts, ends)) == expected.offsets
    assert encoder.decode(ids) == tokenizer.decode(ids, skip_special_tokens=False)


def test_plain_byte_level_tokenizer_uses_fast_path(sample_dir):
    assert byte_level()[1].is_fast
    for text in [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_rows(sample_dir, "conversations")),
    ]:
        assert_matches_tokenizer(text or "", *byte_level())


@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=12).map("".join)
)
@settings(deadline=None, max_examples=500, database=None)
def test_ids_and_offsets_match_library_for_any_text(text):
    assert_matches_tokenizer(text, *byte_level())


def test_splitting_matches_library_across_unicode_planes():
    codes = [
        *range(0x3100),
        *random.Random(1).sample(range(0x3100, sys.maxunicode + 1), 30_000),
    ]
    # The character's class determines whether the apostrophe is grouped with it or with the following letter.
    assert_matches_tokenizer(
        "".join(f"{chr(code)}'s " for code in codes if not 0xD800 <= code < 0xE000),
        *byte_level(),
    )


@pytest.mark.parametrize("character", [" ", "a", "-"])
def test_million_character_run_is_encoded_in_full(character):
    assert_matches_tokenizer(f"x{character * 1_100_000}x", *byte_level())


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.Lowercase()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)
        ),
        lambda tokenizer: setattr(
            tokenizer, "post_processor", processors.ByteLevel(trim_offsets=True)
        ),
        lambda tokenizer: tokenizer.add_special_tokens(
            [AddedToken("<m>", rstrip=True)]
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["<s>", "<s>>"]),
        lambda tokenizer: tokenizer.add_tokens(["new york"]),
    ],
)
def test_falls_back_to_library_when_a_step_could_change_output(change):
    change(tokenizer := load_tokenizer(read_tokenizer(CHAT_TOKENIZER)))
    encoder = OffsetEncoder(tokenizer)
    assert not encoder.is_fast
    assert_matches_tokenizer(PROBE_TEXT, tokenizer, encoder)


def test_falls_back_to_library_for_word_tokenizer_or_unreachable_bpe_token():
    definition = json.loads(read_tokenizer(CHAT_TOKENIZER)) | {"added_tokens": []}
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), "ab", "bc", "abc"]
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    definition["model"] |= {
        "vocab": vocabulary,
        "merges": [["a", "b"], ["b", "c"], ["a", "bc"]],
    }
    for tokenizer in (
        Tokenizer.from_str(json.dumps(definition)),
        load_tokenizer(read_tokenizer(CORPUS_TOKENIZER)),
    ):
        encoder = OffsetEncoder(tokenizer)
        assert not encoder.is_fast
        for text in (PROBE_TEXT, ""):
            assert_matches_tokenizer(text, tokenizer, encoder)
