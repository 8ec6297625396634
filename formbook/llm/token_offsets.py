"""Encode texts into token ids with character offsets, and decode ids back into text.

The ``tokenizers`` library spends most of its time tracking byte alignments through its pipeline. Tokens from
a plain byte-level BPE cover the text without gaps or overlaps, so their offsets are the cumulative sum of
their lengths, and ``tiktoken`` produces the same tokens several times faster.
"""

import json
import re
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Regex, Tokenizer
from tokenizers.normalizers import Replace

# A text's token ids, and the start and end offset of each token in code points.
Encoded = tuple[np.ndarray, np.ndarray, np.ndarray]

# The byte-level pre-tokenizer regex, with placeholders for the letter, digit and whitespace classes.
_PRETOKENIZER_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{0}]+| ?[{1}]+| ?[^{2}{0}{1}]+|[{2}]+(?![^{2}])|[{2}]+"
)
_CHAR_CLASSES = r"\p{L}", r"\p{N}", r"\s"

# Bytes that map to their own code point in a byte-level vocabulary. The rest are mapped in order, starting at U+0100.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Ranges that contain all Unicode letters, digits and whitespace: the first four planes, excluding surrogates.
_CODE_POINT_RANGES = range(0xD800), range(0xE000, 0x40000)

# The regex lookahead uses space on a bounded backtracking stack for each consecutive whitespace character.
_MAX_WHITESPACE_RUN = 1 << 12
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")


class OffsetEncoder:
    """Computes token ids and offsets, using a fast path when the tokenizer definition guarantees identical output."""

    def __init__(self, tokenizer: Tokenizer):
        self._definition = tokenizer.to_str()
        self._tiling = (
            _ByteBpeTables(tokenizer) if _merges_bytes_by_rank(tokenizer) else None
        )

    @property
    def is_fast(self) -> bool:
        return self._tiling is not None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, text: str) -> Encoded:
        """Return token ids and offsets. A token that contains part of a character spans the whole character."""
        if self._tiling and (
            len(text) < _MAX_WHITESPACE_RUN or not _LONG_WHITESPACE_PATTERN.search(text)
        ):
            return self._tiling.encode(text)
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return (
            np.array(encoding.ids, np.int32),
            *np.array(encoding.offsets, np.int64).reshape(-1, 2).T,
        )

    def decode(self, ids: Sequence[int]) -> str:
        """Decode token ids into text, including special tokens."""
        return self.decode_spans(np.asarray(ids, np.int32), [(0, len(ids))])[0]

    def decode_spans(
        self, ids: np.ndarray, spans: Iterable[tuple[int, int]]
    ) -> list[str]:
        """Decode each ``[start, stop)`` span of ``ids`` into text."""
        if self._tiling:
            return self._tiling.decode_spans(ids, spans)
        return [
            self._tokenizer.decode(ids[start:stop].tolist(), skip_special_tokens=False)
            for start, stop in spans
        ]


def _merges_bytes_by_rank(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer always merges the adjacent pair whose concatenated bytes have the lowest id.

    ``tokenizers`` only merges pairs in its merge list. However, if every token's bytes encode to that token, any
    adjacent pair that forms a token is in the list, because encoding that token alone reaches the same pair.
    """
    definition = json.loads(tokenizer.to_str())
    model = definition["model"]
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_plain_bpe = (
        not definition["normalizer"]
        and not definition["post_processor"]
        and byte_level_config.items() <= (definition["pre_tokenizer"] or {}).items()
        and (definition["decoder"] or {}).get("type") == "ByteLevel"
        and model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and _are_plain_added_tokens(definition["added_tokens"])
    )
    if not is_plain_bpe:
        return False
    vocabulary = _ordinary_tokens(tokenizer)
    merged_ids = [vocabulary.get("".join(pair), -1) for pair in model["merges"]]
    return (
        set("".join(vocabulary)) == set(map(chr, _byte_alphabet())) <= vocabulary.keys()
        and bool((np.diff(merged_ids, prepend=-1) > 0).all())
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in vocabulary)
    )


def _are_plain_added_tokens(added_tokens: Sequence[dict]) -> bool:
    """Return whether the added tokens match regardless of context and matching order, and decode to themselves."""
    contents = sorted(token["content"] for token in added_tokens)
    return (
        not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        and not any(
            current.startswith(previous)
            for previous, current in zip(contents, contents[1:])
        )
        and all(re.fullmatch("[!-~]+", content) for content in contents)
    )


def _ordinary_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    added_tokens = tokenizer.get_added_tokens_decoder()
    return {
        token: token_id
        for token, token_id in tokenizer.get_vocab().items()
        if token_id not in added_tokens
    }


def _byte_alphabet() -> dict[int, int]:
    """Map each code point of a byte-level vocabulary to the byte it represents."""
    remapped_bytes = sorted(set(range(0x100)) - set(_VISIBLE_BYTES))
    return {byte: byte for byte in _VISIBLE_BYTES} | dict(
        enumerate(remapped_bytes, 0x100)
    )


def _expand_char_class(character_class: str) -> str:
    """Expand a class into the ranges ``tokenizers`` matches, since ``tiktoken`` may use another Unicode version."""
    all_chars = "".join(
        chr(code_point)
        for code_range in _CODE_POINT_RANGES
        for code_point in code_range
    )
    matched_chars = Replace(Regex(f"[^{character_class}]+"), "").normalize_str(
        all_chars
    )
    code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)


class _ByteBpeTables:
    """Precomputed lookup tables for a byte-level BPE, suitable for broadcasting."""

    def __init__(self, tokenizer: Tokenizer):
        alphabet = _byte_alphabet()
        vocabulary = _ordinary_tokens(tokenizer)
        self._pattern = _PRETOKENIZER_TEMPLATE.format(
            *map(_expand_char_class, _CHAR_CLASSES)
        )
        self._ranks = {
            token.translate(alphabet).encode("latin-1"): token_id
            for token, token_id in vocabulary.items()
        }
        self._added = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }

        entries = [
            *self._ranks.items(),
            *((token.encode(), token_id) for token, token_id in self._added.items()),
        ]
        # Indexed by token id: the number of characters that start in the token, and whether it starts mid-character.
        self._begun, self._inside = np.zeros(
            (2, max(token_id for _, token_id in entries) + 1), np.int32
        )
        self._spellings = [b""] * len(self._begun)
        continuation_bytes = bytes(range(0x80, 0xC0))
        for token_bytes, token_id in entries:
            self._spellings[token_id] = token_bytes
            self._begun[token_id] = len(token_bytes.translate(None, continuation_bytes))
            self._inside[token_id] = token_bytes[0] in continuation_bytes

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

    @cached_property
    def _vocabulary(self) -> pa.Array:
        return pa.array(self._spellings, pa.large_binary())

    def decode_spans(
        self, ids: np.ndarray, spans: Iterable[tuple[int, int]]
    ) -> list[str]:
        """Gather all token bytes into a contiguous buffer with one lookup, then decode each span as a slice of it."""
        _, offsets, data = self._vocabulary.take(ids).buffers()
        offsets, data = np.frombuffer(offsets, np.int64), data.to_pybytes()
        return [
            data[offsets[start] : offsets[stop]].decode(errors="replace")
            for start, stop in spans
        ]

    def encode(self, text: str) -> Encoded:
        ids = self.encoding.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        ).view(np.int32)
        char_counts = self._begun.take(ids)
        ends = char_counts.cumsum()
        return ids, ends - char_counts - self._inside.take(ids), ends
