"""Block-wise prefix-free parsing (Boucher et al., 2019) and suffix sorting of the resulting parse.

A trigger is a short string with a small rolling hash, and a phrase runs from one trigger to the end
of the next. Since a phrase ends at its first new trigger, no phrase suffix is a proper prefix of another.
Corpus suffixes are therefore ordered first by the rest of their phrase, using the suffix array of the
distinct phrases, and then by the text that follows, using the suffix array of the parse.

Only the first ``depth`` bytes of a suffix (its window) are compared. Each parse entry therefore holds a
phrase and the trailing context that its windows cover, so it can be sorted without its neighbors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formbook.llm.text import HASH_BASE, concat_ranges, run_starts

# Byte offsets within a block must fit in this many bits. The rest of the 32-bit key holds the string's priority.
POSITION_BITS = 20
_PRIORITY_BITS = 32 - POSITION_BITS


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts and the byte length of each."""
    return b"".join(texts.to_pylist()), pc.binary_length(texts).to_numpy().astype(
        np.int64
    )


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``width``-byte substring, in at most two passes per bit of ``width``."""
    byte_hashes = (np.frombuffer(data, np.uint8) + np.uint64(1)) * HASH_BASE
    hashes, current_width = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        for suffix_hashes, length in [(hashes, current_width), (byte_hashes, 1)][
            : 1 + int(bit)
        ]:
            hashes = hashes[:-length] * np.uint64(pow(int(HASH_BASE), length, 1 << 64))
            hashes += suffix_hashes[current_width:]
            current_width += length
    return hashes


def select_minimizers(
    hashes: np.ndarray, window_size: int, period: int = 1 << _PRIORITY_BITS
) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window of ``window_size`` hashes.

    Hashes in the lowest ``1 / period`` of the hash range are treated as equal, and ties go to the leftmost.
    The result depends only on the window's contents, so equal windows select the same minimizer at any offset.
    """
    priorities = (hashes >> np.uint64(64 - _PRIORITY_BITS)).astype(np.uint32)
    np.maximum(priorities, max((1 << _PRIORITY_BITS) // period - 1, 0), out=priorities)
    minima = priorities << POSITION_BITS | np.arange(len(hashes), dtype=np.uint32)
    current_width = 1
    while step := min(current_width, window_size - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima % (1 << POSITION_BITS)


def suffix_ranks(data: bytes, lengths: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated texts by prefix doubling.

    Each suffix stops at the end of its own text, and equal suffixes share the lowest rank in their group.
    """
    suffix_lengths = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(data))
    # The initial sort key packs up to seven bytes with their count, to distinguish end of text from zero bytes.
    counts = np.minimum(suffix_lengths, 7).astype(np.uint64)
    prefixes = np.ndarray(len(data), ">u8", data + bytes(8), strides=(1,))
    keys = prefixes >> 64 - 8 * counts << 64 - 8 * counts | counts
    prefix_length = 7

    ranks = np.zeros(len(data), np.int64)
    tied = np.arange(len(data))
    sorted_positions = tied
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        group_starts = run_starts(keys[order])
        group_sizes = np.diff(group_starts, append=len(tied))
        ranks[tied] = np.repeat(sorted_positions[group_starts], group_sizes)
        still_tied = np.repeat(
            (group_sizes > 1) & (suffix_lengths[tied[group_starts]] >= prefix_length),
            group_sizes,
        )
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        next_ranks = np.where(
            suffix_lengths[tied] > prefix_length,
            ranks.take(tied + prefix_length, mode="clip") + 1,
            0,
        )
        keys = ranks[tied] << 32 | next_ranks
        prefix_length = 2 * prefix_length
    return ranks


class _LcpIndex:
    """Longest common prefix (LCP) lookup for sorted texts, using range-minimum queries over adjacent LCPs."""

    def __init__(self, texts: pa.Array):
        data, lengths = concat_texts(texts)
        has_data = np.arange(lengths.max() + 1) < lengths[:, None]
        padded = np.zeros(has_data.shape, np.uint8)
        padded[has_data] = np.frombuffer(data, np.uint8)
        minima = [
            ((padded[1:] == padded[:-1]) & has_data[1:] & has_data[:-1]).argmin(axis=1)
        ]
        for level in range(len(texts).bit_length() - 1):
            minima.append(np.minimum(minima[-1], np.roll(minima[-1], -(1 << level))))
        self._minima = np.array(minima)

    def between(self, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        levels = np.frexp(highs - lows)[1] - 1
        return np.minimum(
            self._minima[levels, lows], self._minima[levels, highs - (1 << levels)]
        )


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser for ``depth``-byte windows. Triggers are a quarter as long and occur twice per window on average.

    A window with no trigger falls back to its minimum-hash substring. This guarantees, for any input, that
    every window extends to the end of its phrase and that equal windows have the same trigger.
    """

    depth: int

    @property
    def trigger_bytes(self) -> int:
        return max(self.depth // 4, 1)

    def entries(self, texts: pa.Array) -> dict[tuple[int, bytes, bytes], int]:
        """Map each distinct (text index, phrase, trailing context) to its first offset in that text."""
        data, lengths = concat_texts(texts)
        text_starts = np.cumsum(lengths) - lengths
        window_counts = lengths - self.depth + 1
        hashes = rolling_hashes(data, self.trigger_bytes)
        windows = concat_ranges(text_starts, window_counts)
        triggers = select_minimizers(
            hashes, self.depth - self.trigger_bytes + 1, self.depth // 2 + 1
        )[windows]

        group_starts = run_starts(triggers)
        starts = windows[group_starts]
        ends = triggers[group_starts] + self.trigger_bytes
        context_ends = (
            starts + np.diff(group_starts, append=len(windows)) + self.depth - 1
        )
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        reversed_entries = zip(
            *(
                column[::-1].tolist()
                for column in (
                    text_indices,
                    starts,
                    ends,
                    context_ends,
                    starts - text_starts[text_indices],
                )
            )
        )
        return {
            (text_index, data[start:end], data[end:context_end]): offset
            for text_index, start, end, context_end, offset in reversed_entries
        }

    def sorted_windows(
        self, phrases: pa.Array, contexts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, in suffix order, each window's entry index, offset and whether it equals the previous window.

        Windows with the same trigger are in lexicographic byte order.
        """
        parse_order = pc.sort_indices(contexts).to_numpy().astype(np.int64)
        phrases = phrases.take(parse_order).dictionary_encode()
        contexts = contexts.take(parse_order)
        dictionary, lengths = concat_texts(phrases.dictionary)
        phrase_ids = phrases.indices.to_numpy()

        window_counts = (
            lengths[phrase_ids] + pc.binary_length(contexts).to_numpy() - self.depth + 1
        )
        suffixes = concat_ranges(
            (np.cumsum(lengths) - lengths)[phrase_ids], window_counts
        )
        # Windows are already in parse order, so their indices break ties between equal dictionary ranks.
        packed_keys = np.sort(
            suffix_ranks(dictionary, lengths)[suffixes] << 32 | np.arange(len(suffixes))
        )
        ranks = packed_keys >> 32
        windows = packed_keys & 0xFFFFFFFF
        entries = np.repeat(np.arange(len(window_counts)), window_counts)[windows]
        offsets = windows - (np.cumsum(window_counts) - window_counts)[entries]

        tied = np.flatnonzero(ranks[1:] == ranks[:-1]) + 1
        is_duplicate = np.zeros(len(windows), bool)
        bytes_in_phrase = lengths[phrase_ids[entries[tied]]] - offsets[tied]
        is_duplicate[tied] = (
            bytes_in_phrase
            + _LcpIndex(contexts).between(entries[tied - 1], entries[tied])
            >= self.depth
        )
        return parse_order[entries], offsets, is_duplicate
