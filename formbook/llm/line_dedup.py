"""Near-duplicate line removal using a deletion-neighborhood join.

Two lines within ``k`` word edits become equal when at most ``k`` words are deleted from each (Bocek,
Hunt and Stiller, 2007). Each distinct line emits the hashes of all its deletion variants, and only
lines that share a variant are compared.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    posexplode,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from formbook.llm.shared_keys import (
    KEYS_PER_CHUNK,
    KeysAndOwners,
    find_shared_keys,
    short_keys,
)
from formbook.llm.text import (
    HASH_BASE,
    WORD_PATTERN,
    Words,
    columns_except,
    concat_ranges,
    mix64,
    slices_by_size,
    text_blocks,
)
from formbook.operators.keys import lookup_join
from formbook.workspace import ScratchTable, materialize

_INVERSE_BASE = pow(int(HASH_BASE), -1, 1 << 64)

_Variants = tuple[np.ndarray, np.ndarray, list[np.ndarray]]


@dataclass(frozen=True)
class _Neighborhood:
    """Generates the variants of a line with up to ``max_edits`` words deleted."""

    max_edits: int

    def variants(self, lines: pa.Array) -> Iterator[_Variants]:
        """Yield each variant's key, line index and gap positions within the variant, in bounded chunks.

        The key is a polynomial hash of the word hashes, so it is computed from prefix sums in constant time.
        """
        words = Words(lines)
        starts, ends = words.firsts[:-1], words.firsts[1:]
        positions = np.arange(len(words.starts)) - np.repeat(starts, words.counts)
        powers = np.cumprod(np.full(words.counts.max(initial=0), HASH_BASE))
        prefix_sums = np.cumulative_sum(
            words.hashes * powers[positions], include_initial=True
        )

        def expand_variants(
            line_indices: np.ndarray,
            prefix_hash: np.ndarray,
            next_word: np.ndarray,
            *gaps: np.ndarray,
        ) -> Iterator[_Variants]:
            """Yield the current variants, then recursively those with more deletions at or after ``next_word``."""
            shift = np.uint64(pow(_INVERSE_BASE, len(gaps), 1 << 64))
            prefix_hash = prefix_hash - prefix_sums[next_word] * shift
            yield mix64(
                prefix_hash + prefix_sums[ends][line_indices] * shift
            ), line_indices, list(gaps)
            if len(gaps) < self.max_edits:
                n_remaining = ends[line_indices] - next_word
                for chunk in slices_by_size(
                    n_remaining, KEYS_PER_CHUNK, KEYS_PER_CHUNK
                ):
                    deleted = concat_ranges(next_word[chunk], n_remaining[chunk])
                    parent_lines, parent_hash, *parent_gaps = (
                        np.repeat(values[chunk], n_remaining[chunk])
                        for values in (line_indices, prefix_hash, *gaps)
                    )
                    gap = positions[deleted] - len(gaps)
                    yield from expand_variants(
                        parent_lines,
                        parent_hash + prefix_sums[deleted] * shift,
                        deleted + 1,
                        *parent_gaps,
                        gap,
                    )

        return expand_variants(
            np.arange(len(starts)), np.zeros(len(starts), np.uint64), starts
        )

    def keys(self, lines: pa.RecordBatch) -> Iterator[KeysAndOwners]:
        line_ids = lines["line_id"].to_numpy()
        return (
            (keys, line_ids[line_indices])
            for keys, line_indices, _ in self.variants(lines["text"])
        )

    def patterns(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a pattern for each shared variant and each subset of its gaps treated as substitutions.

        The remaining gaps are words missing from the other line. Two lines with the same pattern are within
        the edit limit if and only if the ``surplus`` words of one do not exceed the ``spare`` edits of the other.
        """
        for lines in text_blocks(batches):
            shared_keys = pc.list_flatten(lines["shared"]).to_numpy()
            pattern_rows = []
            for keys, line_indices, gaps in self.variants(lines["text"]):
                matches = np.flatnonzero(np.isin(short_keys(keys), shared_keys))
                gap_hashes = [
                    mix64(gap[matches].astype(np.uint64) + HASH_BASE) for gap in gaps
                ]
                for n_substitutions in range(len(gaps) + 1):
                    for substituted in combinations(gap_hashes, n_substitutions):
                        pattern = sum(substituted, keys[matches]).view(np.int64)
                        edit_budget = np.full(
                            (len(matches), 2),
                            [len(gaps) - n_substitutions, self.max_edits - len(gaps)],
                        )
                        pattern_rows.append(
                            np.column_stack(
                                [line_indices[matches], pattern, edit_budget]
                            )
                        )
            line_indices, *columns = np.unique(np.concatenate(pattern_rows), axis=0).T
            source_lines = lines.select(["line_id", "place"]).take(line_indices)
            yield pa.record_batch(
                [*source_lines.columns, *columns],
                [*source_lines.schema.names, "pattern", "surplus", "spare"],
            )


def is_within_edit_distance(left: Sequence, right: Sequence, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    first_mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return first_mismatch is None or any(
        is_within_edit_distance(
            left[first_mismatch + i :], right[first_mismatch + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def deduplicate_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` word edits of an earlier line, even a removed one.

    Lines are split on ``\\n`` and words on ASCII whitespace. Lines are ordered by ``doc_id`` (nulls last),
    then by line number. Short lines are not exempt, so only the first non-blank line with at most
    ``max_edits`` words can be kept. Blank lines are always kept and never match. A line of n words has
    about n ** max_edits variants, but a task holds only a bounded number in memory at a time.

    Every row is returned, with ``n_lines`` and ``n_removed`` added or replaced. A null text stays null
    and has no lines. Rows with the same id and text count as one document and get the same result;
    different texts with the same id are ordered by hash. Empty input returns an empty DataFrame.
    """
    neighborhood = _Neighborhood(max_edits)
    with ScratchTable(
        _distinct_lines(documents), "zstd"
    ) as lines, _find_near_duplicates(lines, neighborhood) as duplicates:
        retained_lines = lines.join(duplicates.hint("merge"), "line_id", "left_anti")
        by_document = retained_lines.groupBy("place.doc_id", "place.text_hash")
        retained_numbers = materialize(
            by_document.agg(collect_list("place.number").alias("numbers"))
        )
    return _rebuild_documents(documents, retained_numbers)


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return distinct non-blank lines with their first position (``place``). Duplicates are combined map-side."""
    position_expr = "struct(doc_id is null as unnumbered, doc_id, text_hash, number)"
    return (
        documents.selectExpr("doc_id", "xxhash64(text) as text_hash", "text")
        .select(
            "doc_id",
            "text_hash",
            posexplode(split("text", "\n")).alias("number", "text"),
        )
        .filter(col("text").rlike(WORD_PATTERN))
        .groupBy(xxhash64("text"), "text")
        .agg(expr(f"min({position_expr}) as place"))
        .selectExpr(
            "monotonically_increasing_id() as line_id",
            "place",
            "text",
            "octet_length(text) as size",
        )
    )


def _find_near_duplicates(
    lines: DataFrame, neighborhood: _Neighborhood
) -> ScratchTable:
    """Return the ``line_id`` of every line that is a near-duplicate of an earlier line."""
    # Assume six bytes per word. The estimate only affects bucket size.
    estimated_keys = (
        lines.selectExpr(f"sum(pow(size / 6 + 1, {neighborhood.max_edits}))").first()[0]
        or 0
    )
    matches = find_shared_keys(
        lines.select("line_id", "text"), neighborhood.keys, int(estimated_keys)
    )
    with ExitStack() as stack:
        shared_keys = stack.enter_context(
            ScratchTable(matches.groupBy("owner").agg(collect_set("short_key")))
        )
        candidates = stack.enter_context(
            ScratchTable(
                lines.join(
                    shared_keys.toDF("line_id", "shared").hint("merge"), "line_id"
                )
            )
        )
        schema = f"{candidates.select('line_id', 'place').schema.toDDL()}, pattern long, surplus long, spare long"
        patterns = stack.enter_context(
            ScratchTable(candidates.mapInArrow(neighborhood.patterns, schema))
        )
        return ScratchTable(
            _verify_pairs(
                _candidate_pairs(patterns, neighborhood.max_edits),
                candidates,
                neighborhood.max_edits,
            )
        )


def _candidate_pairs(patterns: DataFrame, max_edits: int) -> DataFrame:
    """Pair each line with the earliest line per pattern within its edit budget, avoiding an all-pairs join."""
    earliest_exprs = (
        f"min(if(surplus <= {spare}, struct(place, line_id), null))"
        for spare in range(max_edits + 1)
    )
    earliest = patterns.groupBy("pattern").agg(
        expr(f"array({', '.join(earliest_exprs)}) as earliest")
    )
    return (
        lookup_join(patterns, earliest, ["pattern"], "inner")
        .filter("earliest[spare].place < place")
        .selectExpr("line_id", "earliest[spare].line_id as earlier_id")
        .distinct()
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    def filter_by_edit_distance(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            text_pairs = zip(
                block["text"].to_pylist(), block["earlier_text"].to_pylist()
            )
            is_duplicate = [
                is_within_edit_distance(text.split(), earlier.split(), max_edits)
                for text, earlier in text_pairs
            ]
            yield block.select(["line_id"]).filter(pa.array(is_duplicate))

    texts = lines.selectExpr("line_id", "binary(text) as text")
    pairs_with_text = lookup_join(
        pairs.join(texts, "line_id"),
        texts.toDF("earlier_id", "earlier_text"),
        ["earlier_id"],
        "inner",
    )
    return pairs_with_text.mapInArrow(filter_by_edit_distance, "line_id long")


def _rebuild_documents(documents: DataFrame, retained_numbers: DataFrame) -> DataFrame:
    """Rebuild each text from its blank lines and the retained lines listed in ``numbers``."""
    text = documents["text"]
    lines = split(text, "\n")
    blank_numbers = array_compact(
        transform(lines, lambda line, number: when(~line.rlike(WORD_PATTERN), number))
    )
    output_numbers = sort_array(
        concat(
            coalesce(retained_numbers["numbers"], array().cast("array<int>")),
            blank_numbers,
        )
    )
    # The outer transform binds the lines once; otherwise the text would be split again for every line number.
    output_lines = transform(
        array(lines),
        lambda all_lines: transform(output_numbers, lambda number: all_lines[number]),
    )[0]
    join_condition = documents["doc_id"].eqNullSafe(retained_numbers["doc_id"]) & (
        xxhash64(text) == retained_numbers["text_hash"]
    )
    return documents.join(
        retained_numbers.hint("merge"), join_condition, "left"
    ).select(
        *columns_except(documents, "text", "n_lines", "n_removed"),
        array_join(output_lines, "\n").alias("text"),
        zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
        zeroifnull(array_size(lines) - array_size(output_numbers))
        .cast("long")
        .alias("n_removed"),
    )
