"""Word and n-gram extraction for blocks of texts, vectorized with NumPy to avoid per-word Python loops.

Blocks are sized to fit the CPU cache, but a text is never split, so a task's memory usage beyond one
block depends only on the longest text.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema

from formbook.workspace import as_struct_type

BLOCK_BYTES = 1 << 19
BLOCK_ROWS = 1024

# Spark regex that matches one or more characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_LONG_WORD_BYTES = 64


def byte_class(predicate: Callable[[bytes], bool]) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching the predicate to 1 and all others to 0."""
    return bytes(predicate(bytes([value])) for value in range(256))


NOT_SPACE = byte_class(lambda byte: not byte.isspace())


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


class Words:
    """A block of texts split into words, defined as maximal runs of ``word_bytes``. Null texts have no words.

    ``data`` holds the UTF-8 texts, each followed by a newline, and ``starts`` and ``ends`` are the byte offsets
    of the words in it. Text ``i`` begins at byte ``text_starts[i]`` and has ``counts[i]`` words, starting at word
    index ``firsts[i]``. ``lower`` lowercases A-Z only, so byte offsets are preserved.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = False
    ):
        self.texts: list[bytes] = (
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        # Pad the buffer so that hashing can safely read eight bytes from any word.
        data = b"\n".join([*self.texts, b"\n" * 8])
        self.data = data.lower() if lower else data
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in self.texts)])
        boundaries = np.flatnonzero(np.diff(self.mask(word_bytes), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes in ``data`` that belong to a ``byte_class``."""
        return np.frombuffer(self.data.translate(byte_table), bool)

    def spell(self, indices: np.ndarray | slice) -> list[bytes]:
        """Return the selected words as bytes."""
        return [
            self.data[start:end]
            for start, end in zip(
                self.starts[indices].tolist(), self.ends[indices].tolist()
            )
        ]

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.texts), dtype=np.uint32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time and vectorized across words."""
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * HASH_BASE
        pending = slice(None)
        for offset in range(0, min(lengths.max(initial=0), _LONG_WORD_BYTES), 8):
            chunks = self._read(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = np.flatnonzero(lengths > offset + 8)
        long_indices = np.flatnonzero(lengths > _LONG_WORD_BYTES)
        hashes[long_indices] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spell(long_indices)), np.uint64
        )
        return hashes

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes of each word packed into an integer. ``size`` must be at most eight."""
        return self._read(self.starts, np.minimum(self.ends - self.starts, size))

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] << (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the hash of every n-gram of ``size`` words within a single text."""
        count = max(len(self.starts) - size + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, size):
            hashes = hashes * HASH_BASE + self.hashes[shift : shift + count]
        ngram_starts = np.flatnonzero(
            self.owners[:count] == self.owners[size - 1 : size - 1 + count]
        )
        return ngram_starts, mix64(hashes[ngram_starts])


def slices_by_size(
    sizes: np.ndarray, target_size: int, max_items: int
) -> Iterator[slice]:
    """Yield slices of at most ``max_items`` items, ending each once its total size reaches ``target_size``."""
    offsets = np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)
    start = 0
    while start < len(sizes):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + target_size)),
            start + max_items,
            len(sizes),
        )
        yield slice(start, stop)
        start = stop


def block_slices(texts: pa.Array) -> Iterator[slice]:
    """Split texts into blocks of at most ``BLOCK_ROWS`` rows, ending each once it reaches ``BLOCK_BYTES``."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES, BLOCK_ROWS
    )


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into blocks sized by the ``text`` column."""
    for batch in batches:
        for block in block_slices(batch["text"]):
            yield batch[block]
    _release_memory()


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a task's rows as dictionaries, materializing only a few at a time."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int = BLOCK_BYTES
) -> Iterator[list]:
    """Group consecutive items into batches, ending each once its total size reaches ``target_size``."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_fn(item)) >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class _ByValue:
    """A wrapper that serializes a value with cloudpickle and unpickles to the unwrapped value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size along with its classes, which a plain broadcast pickles by reference."""
    return spark.sparkContext.broadcast(_ByValue(value))


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, escaping special characters. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [
        df[f"`{name.replace('`', '``')}`"]
        for name in df.columns
        if name.lower() not in excluded
    ]


def annotate(
    documents: DataFrame,
    compute_fn: Callable[..., Mapping[str, Iterable]],
    schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns that ``compute_fn`` derives from each block of ``text`` and ``extra_cols``.

    Existing columns with the same names are replaced. No other columns are sent to Python, and there is no shuffle.
    """
    output_schema = as_struct_type(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            results = (
                compute_fn(*batch[block].flatten())
                for block in block_slices(batch.field(0))
            )
            yield pa.concat_batches(
                [pa.record_batch(cols, schema=arrow_schema) for cols in results]
            ).to_struct_array()
        _release_memory()

    # Wrapping the UDF in a generator (inline) evaluates it only once, even if a downstream filter reads its columns.
    result_col = arrow_udf(annotate_batches, output_schema)(
        struct(col("text").cast("string"), *extra_cols)
    )
    return documents.select(
        *columns_except(documents, *output_schema.names), inline(array(result_col))
    )
