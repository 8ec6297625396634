"""Benchmark decontamination: find and remove passages that training texts share with benchmark items.

Items are indexed in generalized suffix automata, which give the longest match with any item ending at
each word of a document. The same plan is used regardless of benchmark size:

1. Partition the items into bounded-size shards and add their windows (word n-grams) to a bounded-size Bloom filter.
2. Scan the corpus to extract the chunks of text (``pieces``) that contain a Bloom filter hit.
3. Route each distinct chunk to the shards that contain one of its windows, and scan it with their automata.
4. Scan the corpus again to pass through documents without hits, so only candidate documents are shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from formbook.llm.suffix_automaton import Item, SuffixAutomaton
from formbook.llm.text import (
    HASH_BASE,
    Words,
    annotate,
    byte_class,
    columns_except,
    run_starts,
    broadcast_by_value,
)
from formbook.operators.keys import lookup_join
from formbook.workspace import ScratchTable, as_struct_type, materialize

# Words consist of ASCII alphanumerics and any non-ASCII bytes; A-Z is lowercased first.
WORD_BYTES = byte_class(lambda byte: byte.isalnum() or not byte.isascii())

# Long items are split into overlapping parts, and long candidate spans into overlapping chunks, of this many windows.
_WINDOWS_PER_PART = 1024
_WINDOWS_PER_PIECE = 64

# The Bloom filter takes between 0.5 MB and 32 MB. Each window sets up to _NUM_PROBES bits in a single cell.
_CELL_BITS = 16, 22
_NUM_PROBES = 4

_PIECES_SCHEMA = (
    "pieces array<struct<start long, words array<long>, windows array<long>>>"
)
_MATCHES_SCHEMA = "runs array<array<long>>, item_ids array<string>"
_RESULT_SCHEMA = (
    f"text string, n_words long, n_hit long, {_MATCHES_SCHEMA}, kept boolean"
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_item_fraction: float = 1.0,
    max_hit_fraction: float = 0.5,
    placeholder: str = "[…]",
    shard_words: int = 1 << 14,
) -> DataFrame:
    """Remove passages that match ``benchmark`` (``item_id``, ``text``) from each row's full ``text``.

    A passage matches if it has ``min_words`` consecutive words of an item, or covers ``min_item_fraction``
    of the item's words. ASCII case, punctuation and whitespace are ignored. Each passage is replaced with
    ``placeholder``, which prevents the surrounding words from forming a new match.

    Every row is returned, with these columns added or replaced: ``n_words`` and ``n_hit`` (total and matched
    words in the original text), ``runs`` (half-open ranges of matched words), ``item_ids`` (sorted strings),
    and ``kept``, which is false if more than ``max_hit_fraction`` of the words match. Null text stays null
    and has no words, duplicate rows get identical results, and empty input gives empty output. Items without
    words and empty benchmarks match nothing. Item IDs need not be unique; a null ID becomes the empty string.

    Each automaton indexes about ``shard_words`` benchmark words. This setting does not affect the results.
    """
    passthrough_struct = struct(
        lit(0).alias("text"),
        *columns_except(documents, *as_struct_type(_RESULT_SCHEMA).names),
    )
    rows = documents.select(
        passthrough_struct.alias("others"), col("text").cast("string")
    )
    with ScratchTable(
        _split_benchmark_items(benchmark, min_words, min_item_fraction)
    ) as parts:
        num_words, window_sizes = parts.selectExpr(
            "coalesce(sum(size(words)), 0)", "collect_set(size)"
        ).first()
        bloom_filter = broadcast_by_value(
            documents.sparkSession, _WindowFilter.of(parts, num_words, window_sizes)
        )

        def find_candidate_chunks(texts: pa.Array) -> dict:
            return {"pieces": bloom_filter.value.pieces(_split_words(texts))}

        candidate_rows = annotate(rows, find_candidate_chunks, _PIECES_SCHEMA).where(
            "size(pieces) > 0"
        )
        candidates = materialize(
            candidate_rows.withColumn("suspect", monotonically_increasing_id())
        )
        sharded_parts = parts.withColumn(
            "shard",
            pmod(xxhash64("item_id", "words"), lit(num_words // shard_words + 1)),
        )
        matches = _find_matches(candidates, sharded_parts, shard_words)

    def flag_clean_texts(texts: pa.Array) -> dict:
        words = _split_words(texts)
        candidate_counts = np.bincount(
            words.owners[bloom_filter.value.candidates(words)[0]], minlength=len(texts)
        )
        return {"n_words": words.counts, "clean": candidate_counts == 0}

    def remove_matches(texts: pa.Array, batch_matches: pa.Array) -> dict:
        words = _split_words(texts)
        hit_mask, item_ids = _merge_matches(words, batch_matches.to_pylist())
        runs = [
            _find_runs(hit_mask[start:stop])
            for start, stop in zip(words.firsts, words.firsts[1:])
        ]
        n_hit = np.bincount(words.owners[hit_mask], minlength=len(texts))
        cleaned_texts = [
            _remove_runs(words, index, text_runs, placeholder.encode())
            for index, text_runs in enumerate(runs)
        ]
        return {
            "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            "n_words": words.counts,
            "n_hit": n_hit,
            "runs": runs,
            "item_ids": item_ids,
            "kept": n_hit <= max_hit_fraction * words.counts,
        }

    decontaminated = annotate(
        candidates.join(matches, "suspect", "left"),
        remove_matches,
        _RESULT_SCHEMA,
        col("findings"),
    )
    clean_rows = annotate(rows, flag_clean_texts, "n_words long, clean boolean").where(
        "clean"
    )
    result = decontaminated.select(
        "others", *as_struct_type(_RESULT_SCHEMA).names
    ).union(
        clean_rows.selectExpr(
            "others", "text", "n_words", "0L", "array()", "array()", "true"
        )
    )
    passthrough_cols = (
        col("others")[name].alias(name)
        for name in rows.schema["others"].dataType.names[1:]
    )
    return result.select(*passthrough_cols, *result.columns[1:])


def _split_words(texts: pa.Array) -> Words:
    return Words(texts, WORD_BYTES, lower=True)


def _window_hashes(word_hashes: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Yield the rolling hashes of all word windows, one array per window size from 1 to ``max_size``."""
    hashes = word_hashes
    for size in range(1, max_size + 1):
        yield hashes
        hashes = hashes[:-1] * HASH_BASE + word_hashes[size:]


def _split_benchmark_items(
    benchmark: DataFrame, min_words: int, min_item_fraction: float
) -> DataFrame:
    """Split items into distinct bounded-length parts: ``item_id``, window ``size``, hashed ``words`` and ``windows``."""

    def split_item(word_hashes: np.ndarray) -> Iterator[tuple]:
        size = max(1, min(min_words, math.ceil(min_item_fraction * len(word_hashes))))
        for start in range(0, len(word_hashes) - size + 1, _WINDOWS_PER_PART):
            part_hashes = word_hashes[start : start + _WINDOWS_PER_PART + size - 1]
            *_, windows = _window_hashes(part_hashes, size)
            yield size, part_hashes.view(np.int64), windows.view(np.int64)

    def split_batch(texts: pa.Array) -> dict:
        words = _split_words(texts)
        return {
            "parts": [
                list(split_item(item_hashes))
                for item_hashes in np.split(words.hashes, words.firsts[1:-1])
            ]
        }

    items = benchmark.selectExpr("coalesce(string(item_id), '') as item_id", "text")
    with_parts = annotate(
        items,
        split_batch,
        "parts array<struct<size int, words array<long>, windows array<long>>>",
    )
    return with_parts.select("item_id", inline("parts")).distinct()


@dataclass(frozen=True)
class _WindowFilter:
    """A blocked Bloom filter. A huge benchmark causes more false positives to be routed, but never false negatives."""

    cells: np.ndarray
    sizes: frozenset[int]

    @classmethod
    def of(
        cls, parts: DataFrame, num_words: int, window_sizes: Sequence[int]
    ) -> "_WindowFilter":
        index_bits = int(np.clip(num_words.bit_length() + 1, *_CELL_BITS))
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(window, {6 * probe}) & 63))"
            for probe in range(_NUM_PROBES)
        )
        windows = parts.selectExpr("explode(windows) as window")
        cell_masks = (
            windows.groupBy(shiftrightunsigned("window", 64 - index_bits))
            .agg(expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        cells = np.zeros(1 << index_bits, np.int64)
        cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
        return cls(cells.view(np.uint64), frozenset(window_sizes))

    def candidates(self, words: Words) -> np.ndarray:
        """Return the start index, exclusive end index and hash of every word window that passes the filter."""
        hits = [np.zeros((3, 0), np.int64)]
        shift = np.uint64(65 - len(self.cells).bit_length())
        for size, hashes in enumerate(
            _window_hashes(words.hashes, max(self.sizes, default=0)), 1
        ):
            if size in self.sizes:
                cells = self.cells[(hashes >> shift).view(np.int64)]
                starts = np.flatnonzero(cells)
                for probe in range(_NUM_PROBES):
                    starts = starts[
                        cells[starts]
                        >> (hashes[starts] >> np.uint64(6 * probe) & np.uint64(63))
                        & np.uint64(1)
                        == 1
                    ]
                starts = starts[words.owners[starts] == words.owners[starts + size - 1]]
                hits.append(
                    np.stack([starts, starts + size, hashes[starts].view(np.int64)])
                )
        return np.concatenate(hits, axis=1)

    def pieces(self, words: Words) -> list[list[tuple]]:
        """Return the chunks covering each text's candidate windows, as (start, word hashes, window hashes)."""
        candidates = self.candidates(words)
        chunks = [[] for _ in words.texts]
        starts, stops, windows = candidates[:, np.argsort(candidates[0])]
        # Split relative to the start of each run of consecutive windows, so copies of a passage yield identical chunks.
        is_run_start = np.diff(starts + 2 * words.owners[starts], prepend=-2) > 1
        run_offsets = np.maximum.accumulate(np.where(is_run_start, starts, 0))
        chunk_starts = run_starts(starts - (starts - run_offsets) % _WINDOWS_PER_PIECE)
        for chunk_start, chunk_end in zip(
            chunk_starts, [*chunk_starts[1:], len(starts)]
        ):
            first_word = starts[chunk_start]
            text_index = words.owners[starts[chunk_start]]
            word_hashes = words.hashes[
                first_word : stops[chunk_start:chunk_end].max()
            ].view(np.int64)
            chunks[text_index].append(
                (
                    first_word - words.firsts[text_index],
                    word_hashes,
                    windows[chunk_start:chunk_end],
                )
            )
        return chunks


def _find_matches(
    candidates: DataFrame, parts: DataFrame, shard_words: int
) -> DataFrame:
    """Return the automaton matches for each chunk, grouped by candidate document ID (``suspect``).

    Shards are salted to handle skew: a shard that receives many chunks is replicated across several tasks,
    each of which scans about as many words as it indexes.
    """
    output_schema = to_arrow_schema(as_struct_type(f"piece long, {_MATCHES_SCHEMA}"))

    def scan_chunks(items: pa.Table, chunks: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton(
            [Item(**item) for item in items.select(Item._fields).to_pylist()]
        )
        results = [automaton.scan(words) for words in chunks["words"].to_pylist()]
        columns = (
            chunks["piece"],
            [runs for runs, _ in results],
            [sorted(item_ids) for _, item_ids in results],
        )
        return pa.table(columns, schema=output_schema)

    doc_chunks = candidates.select("suspect", inline("pieces")).withColumn(
        "piece", xxhash64("words")
    )
    chunk_windows = doc_chunks.selectExpr(
        "piece", "explode(windows) as window"
    ).distinct()
    shard_windows = parts.selectExpr("shard", "explode(windows) as window").distinct()
    with ScratchTable(
        chunk_windows.join(shard_windows, "window").select("piece", "shard").distinct()
    ) as routes:
        salt_counts = routes.groupBy("shard").agg(
            ceil(count("*") * _WINDOWS_PER_PIECE / shard_words).alias("salts")
        )
        salted_parts = parts.join(salt_counts, "shard").selectExpr(
            "shard", "explode(sequence(0, salts - 1)) as salt", *Item._fields
        )
        salted_chunks = lookup_join(routes, salt_counts, ["shard"], "inner").join(
            doc_chunks.select("piece", "words").distinct(), "piece"
        )
        salted_chunks = salted_chunks.selectExpr(
            "shard as host", "pmod(piece, salts) as salt", "piece", "words"
        )
        matches = salted_parts.groupBy("shard", "salt").cogroup(
            salted_chunks.groupBy("host", "salt")
        )
        matches = matches.applyInArrow(scan_chunks, f"piece long, {_MATCHES_SCHEMA}")
        matches_by_doc = (
            doc_chunks.select("suspect", "start", "piece")
            .join(matches, "piece")
            .groupBy("suspect")
        )
        return materialize(
            matches_by_doc.agg(
                expr("collect_list(struct(start, runs, item_ids)) as findings")
            )
        )


def _merge_matches(
    words: Words, matches: Sequence[list[dict] | None]
) -> tuple[np.ndarray, list[list[str]]]:
    """Return a mask of the words matched by any automaton, and the sorted matching item IDs for each text."""
    hit_mask = np.zeros(len(words.starts), bool)
    item_ids = [set() for _ in matches]
    for first_word, text_item_ids, text_matches in zip(words.firsts, item_ids, matches):
        for match in text_matches or ():
            text_item_ids.update(match["item_ids"])
            for start, stop in match["runs"]:
                hit_mask[
                    first_word
                    + match["start"]
                    + start : first_word
                    + match["start"]
                    + stop
                ] = True
    return hit_mask, [sorted(text_item_ids) for text_item_ids in item_ids]


def _find_runs(mask: np.ndarray) -> list[list[int]]:
    return (
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )


def _remove_runs(
    words: Words, text_index: int, runs: Sequence[Sequence[int]], placeholder: bytes
) -> bytes:
    text = words.texts[text_index]
    first_word = words.firsts[text_index]
    text_offset = words.text_starts[text_index]
    fragments, cursor = [], 0
    for start, stop in runs:
        fragments.append(text[cursor : words.starts[first_word + start] - text_offset])
        cursor = words.ends[first_word + stop - 1] - text_offset
    return placeholder.join([*fragments, text[cursor:]])
