"""Encode texts into token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import re
import string
from array import array
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from formbook.llm.text import Words, concat_ranges

# Tokenizer pipeline steps known to process each word independently. The normalizers preserve whitespace, the
# splitters drop it, and the refining pre-tokenizers operate on one pre-token at a time.
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_SPACE_SPLITTERS = ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")
_REFINING_PRETOKENIZERS = ("ByteLevel", "Digits", "Punctuation", "Split")

# Split regex alternatives that use no lookaround and never match whitespace: those that match a run of letters,
# and those that cannot start with a letter.
_LETTER_RUN_PATTERNS = {r"\p{L}+", r"[\p{L}]+"}
_OTHER_SPLIT_PATTERNS = {
    "'s",
    "'t",
    "'re",
    "'ve",
    "'m",
    "'ll",
    "'d",
    r"\p{N}",
    r"[\p{N}]",
    r"\p{N}+",
    r"[^\s\p{L}\p{N}]+",
}

# Exclusive upper bound on the code points of the Latin, Greek and Cyrillic alphabets.
_ALPHABETS_END = 0x530


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to the TOKENIZER_DIR environment variable.

    Operators send the definition to their tasks, so only the driver needs the file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TokenizerProperties:
    """Properties guaranteed by a tokenizer's definition. Unrecognized pipeline steps provide no guarantees."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._normalizers = _steps(tokenizer.normalizer, "normalizers")
        self._splitter, *self._refiners = _steps(
            tokenizer.pre_tokenizer, "pretokenizers"
        ) or [{"type": None}]
        added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = [
            *added,
            *(
                map(tokenizer.normalizer.normalize_str, added)
                if self._normalizers
                else ()
            ),
        ]

    @property
    def encodes_words_apart(self) -> bool:
        """Whether encoding a text is equivalent to encoding each word independently and concatenating the ids."""
        return (
            all(step in _WORD_NORMALIZERS for step in self._normalizers)
            and (self._splitter["type"] in _SPACE_SPLITTERS or self._splits_at_letters)
            and all(step["type"] in _REFINING_PRETOKENIZERS for step in self._refiners)
            and not any(re.search(r"\s", token) for token in self._added)
            and not getattr(self._tokenizer.model, "dropout", None)
        )

    @property
    def spells_by_letter(self) -> bool:
        """Whether a word's leading letters reach the model as one pre-token, each letter mapped independently."""
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": False,
        }
        return (
            self._splits_at_letters
            and all(
                byte_level_config.items() <= step.items() for step in self._refiners
            )
            and not any(re.fullmatch(r"\w*[\W_]*", token) for token in self._added)
        )

    @property
    def _splits_at_letters(self) -> bool:
        if (
            not {"type": "Split", "behavior": "Removed", "invert": True}.items()
            <= self._splitter.items()
        ):
            return False
        alternatives = set(self._splitter["pattern"].get("Regex", "").split("|"))
        return (
            bool(alternatives & _LETTER_RUN_PATTERNS)
            and alternatives <= _LETTER_RUN_PATTERNS | _OTHER_SPLIT_PATTERNS
        )


def _steps(component: object, steps_key: str) -> list[dict]:
    """Return the definition of each step in a normalizer or pre-tokenizer."""
    if component is None:
        return []
    definition = json.loads(component.__getstate__())
    return definition.get(steps_key, [definition])


class TextEncoder:
    """Encodes blocks of texts. Broadcast the encoder so that each worker reuses its cache across tasks.

    If the definition guarantees that words are encoded independently, a word cache (about 45 MB by
    default) produces the same ids several times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, definition: str, cache_bits: int = 21):
        self._definition = definition
        self._cache_bits = cache_bits

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return load_tokenizer(self._definition)

    @cached_property
    def _word_cache(self) -> "_WordCache | None":
        is_cacheable = TokenizerProperties(self._tokenizer).encodes_words_apart
        return _WordCache(self._tokenizer, self._cache_bits) if is_cacheable else None

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Null texts have no tokens."""
        words = Words(texts)
        if self._word_cache is None:
            encoded = self._encode_each(
                [text.decode(errors="replace") for text in words.texts]
            )
            return np.fromiter(chain(*encoded), np.int32), np.array(
                [len(ids) for ids in encoded]
            )
        ids, lengths = self._word_cache.encode(words)
        return ids, np.diff(
            np.cumulative_sum(lengths, include_initial=True)[words.firsts]
        )


class _WordEncoder:
    """Encodes individual words.

    ``tokenizers`` spends two thirds of its time on normalization and pre-tokenization. For plain words (letters
    followed by optional punctuation), the definition may guarantee that these steps can be precomputed per
    letter. Such words are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize = tokenizer.model.tokenize
        self._encode_ending = lru_cache(4096)(self._encode_fully)
        alphabet = (
            map(chr, range(_ALPHABETS_END))
            if TokenizerProperties(tokenizer).spells_by_letter
            else ()
        )
        letter_map = {
            letter: mapped
            for letter in alphabet
            if letter.isalpha() and (mapped := self._spell(letter))
        }
        self._spellings = str.maketrans(letter_map)
        plain_word_pattern = (
            f"([{''.join(letter_map)}]+)([{re.escape(string.punctuation)}]*)"
        )
        self._plain = re.compile(plain_word_pattern if letter_map else "(?!)")

    def encode(self, word: str) -> list[int]:
        match = self._plain.fullmatch(word)
        return (
            self._encode_plain(*match.groups()) if match else self._encode_fully(word)
        )

    def _encode_fully(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _encode_plain(self, letters: str, suffix: str) -> list[int]:
        return [
            token.id for token in self._tokenize(letters.translate(self._spellings))
        ] + self._encode_ending(suffix)

    def _spell(self, letter: str) -> str | None:
        """Return the normalized, pre-tokenized letter, or None if its normalized form would split a run of letters."""
        normalizer = self._tokenizer.normalizer
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            split(normalized)[0][0]
            if normalized.isalpha() and len(split(f"a{normalized}a")) == 1
            else None
        )


class _WordCache:
    """An open-addressing hash table from words to token ids. When nearly full, it evicts words seen only once."""

    def __init__(self, tokenizer: Tokenizer, cache_bits: int):
        self._encoder = _WordEncoder(tokenizer)
        self._bits = cache_bits
        self._most_words = 3 << cache_bits >> 2
        self._most_ids = 4 << cache_bits
        self._hashes = np.zeros(1 << cache_bits, np.uint64)
        self._spans = np.zeros((1 << cache_bits, 2), np.int32)
        self._reused = np.zeros(1 << cache_bits, bool)
        self._ids = array("H" if max(tokenizer.get_vocab().values()) < 1 << 16 else "i")
        self._filled = 0

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word."""
        step = len(self._hashes) // 8
        parts = [
            self._encode_part(words, start, start + step)
            for start in range(0, len(words.starts) + 1, step)
        ]
        ids, lengths = zip(*parts)
        return np.concatenate(ids, dtype=np.int32), np.concatenate(lengths)

    def _encode_part(
        self, words: Words, start: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._filled > self._most_words or len(self._ids) > self._most_ids:
            self._make_room()
        # Set the low bit, since zero is reserved for empty slots.
        hashes = words.hashes[start:stop] | np.uint64(1)
        slots = self._slots(hashes)
        self._reused[slots] = is_hit = self._hashes[slots] != 0
        if len(misses := np.flatnonzero(~is_hit)):
            new_hashes, first_indices = np.unique(hashes[misses], return_index=True)
            self._learn(new_hashes, words.spell(start + misses[first_indices]))
            slots[misses] = self._slots(hashes[misses])
        return self._ids_in(slots)

    def _ids_in(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, lengths = self._spans.take(slots, axis=0).T
        return (
            np.frombuffer(self._ids, self._ids.typecode)[
                concat_ranges(starts, lengths)
            ],
            lengths,
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Return the slot that holds each hash, or the empty slot where it would be inserted.

        Uses double hashing: the high bits select the initial slot and the low bits the probe stride, which is
        odd and therefore visits every slot.
        """
        slots = (hashes >> np.uint64(64 - self._bits)).view(np.int64)
        pending = np.flatnonzero(self._hashes[slots] != hashes)
        while len(pending):
            stored_hashes = self._hashes[slots[pending]]
            pending = pending[(stored_hashes != 0) & (stored_hashes != hashes[pending])]
            slots[pending] = (slots[pending] + hashes[pending].view(np.int64)) % len(
                self._hashes
            )
        return slots

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        offsets = [len(self._ids)]
        for word in words:
            self._ids.fromlist(self._encoder.encode(word.decode(errors="replace")))
            offsets.append(len(self._ids))
        self._place(hashes, np.array(offsets))

    def _make_room(self) -> None:
        """Evict entries, retaining only words with a cache hit since the last eviction, up to half the capacity."""
        retained_slots = np.flatnonzero(self._reused)[: self._most_words // 2]
        retained_slots = retained_slots[
            np.cumsum(self._spans[retained_slots, 1]) <= self._most_ids // 2
        ]
        hashes, (ids, lengths) = self._hashes[retained_slots], self._ids_in(
            retained_slots
        )
        self._hashes[:], self._reused[:], self._filled = 0, False, 0
        self._ids = array(self._ids.typecode, ids.tobytes())
        self._place(hashes, np.cumulative_sum(lengths, include_initial=True))

    def _place(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        """Insert new words by hash. Consecutive ``offsets`` delimit each word's token ids."""
        spans = np.column_stack([offsets[:-1], np.diff(offsets)])
        self._filled += len(hashes)
        # When several words collide on the same empty slot, one is inserted and the rest retry.
        while len(hashes):
            slots = self._slots(hashes)
            self._hashes[slots] = hashes
            inserted = self._hashes[slots] == hashes
            self._spans[slots[inserted]] = spans[inserted]
            hashes = hashes[~inserted]
            spans = spans[~inserted]
