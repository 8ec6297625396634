"""Exact substring deduplication (Lee et al., 2022) using a prefix-free parse of the corpus.

A window is a substring of the minimum match length. Equal windows are adjacent in the corpus's suffix order, and
all but the earliest are duplicates. Hashes only filter and partition the data; matches are decided on the bytes.

1. Filter out text that cannot contain duplicates. The remainder is highly repetitive, which suits the parse.
2. Parse that text and deduplicate the entries, so a passage is sorted once no matter how many copies it has.
3. Partition the entries by trigger. Each task builds its part of the suffix arrays of the dictionary and
   of the parse, combines them, and emits the first occurrence of each window.
4. All other windows in the parsed text are duplicates; remove them from their documents.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce
from itertools import batched
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from formbook import settings
from formbook.llm.prefix_free import (
    POSITION_BITS,
    PrefixFreeParser,
    select_minimizers,
    concat_texts,
    rolling_hashes,
)
from formbook.llm.shared_keys import KeysAndOwners, find_shared_keys
from formbook.llm.text import (
    BLOCK_BYTES,
    annotate,
    columns_except,
    run_starts,
    mix64,
    text_blocks,
)
from formbook.operators.keys import lookup_join
from formbook.workspace import ScratchTable, materialize

# Sort key that orders documents from earliest to latest.
_DOCUMENT_KEY = "struct(doc_id is null as unnumbered, doc_id, xxhash64(text) as text_hash) as document"

# Long texts are split into overlapping segments of this many windows. The prefilter flags cells within a segment.
_WINDOWS_PER_SEGMENT = 1 << 18
_CELL_BITS = 12
MAX_WINDOW_BYTES = (1 << POSITION_BITS) - BLOCK_BYTES - _WINDOWS_PER_SEGMENT

# Approximate size in bytes of the entries sorted in one batch.
_BATCH_BYTES = 400 << 10


def deduplicate_substrings(
    documents: DataFrame, min_bytes: int = 100, max_group_size: int = 1024
) -> DataFrame:
    """Remove from ``text`` every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by ``doc_id`` (nulls last), then by offset. A match may overlap its earlier occurrence,
    never crosses documents, and is evaluated on the original input. Every row is returned, with these columns
    added or replaced: ``n_bytes`` and ``n_removed`` (UTF-8 bytes of the original text), the maximal removed
    ``spans`` (``start`` inclusive, ``stop`` exclusive), and ``kept_bytes``. The new ``text`` is those bytes
    without the partial characters left at span boundaries.

    Null text stays null and has zero bytes. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Empty input produces empty output. A trigger with
    more than ``max_group_size`` distinct entries is split across tasks, which does not affect the result.
    """
    if not 0 < min_bytes <= MAX_WINDOW_BYTES or max_group_size < 1:
        raise ValueError(
            f"a passage needs 1 to {MAX_WINDOW_BYTES} bytes and a group at least one entry"
        )
    parser = PrefixFreeParser(min_bytes)
    with ExitStack() as stack:
        candidates = stack.enter_context(
            _find_candidate_spans(_split_into_segments(documents, min_bytes), min_bytes)
        )
        entries = _split_oversized_groups(
            _parse_phrases(candidates, parser), parser, max_group_size, stack
        )
        spans = materialize(
            _repeated_spans(
                candidates, _first_occurrence_windows(entries, parser), min_bytes
            )
        )
    return _remove_spans(documents, spans)


def _split_into_segments(documents: DataFrame, min_bytes: int) -> DataFrame:
    """Split texts into overlapping segments of bounded size, so that each window falls in exactly one segment."""
    return (
        documents.filter(octet_length("text") >= min_bytes)
        .selectExpr(_DOCUMENT_KEY, "binary(text) as text")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(text) - {min_bytes}, {_WINDOWS_PER_SEGMENT})) as start",
        )
        .selectExpr(
            "document",
            "start",
            f"substr(text, start + 1, {_WINDOWS_PER_SEGMENT + min_bytes - 1}) as text",
            f"shiftright(xxhash64(document, start), {_CELL_BITS}) as segment",
        )
    )


def _find_candidate_spans(segments: DataFrame, min_bytes: int) -> ScratchTable:
    """Return spans of ``text`` that cover every occurrence of every duplicated window, with no window in two spans.

    Each window selects a minimizer among its half-length substrings, and adjacent windows usually share it.
    A window whose minimizer is selected nowhere else is unique.
    """
    minimizer_bytes = (min_bytes + 1) // 2
    max_offset = min_bytes - minimizer_bytes
    cell_bytes = max(_WINDOWS_PER_SEGMENT >> _CELL_BITS, max_offset)
    last_cell = (_WINDOWS_PER_SEGMENT - 1) // cell_bytes

    def get_keys(block: pa.RecordBatch) -> Iterator[KeysAndOwners]:
        data, lengths = concat_texts(block["text"])
        hashes = rolling_hashes(data, minimizer_bytes)
        text_starts = np.cumsum(lengths) - lengths
        positions = select_minimizers(hashes, max_offset + 1)
        positions = positions[run_starts(positions)].astype(np.int64)
        rows = np.searchsorted(text_starts, positions, "right") - 1
        cells = (positions - text_starts[rows]) // cell_bytes
        yield mix64(hashes[positions]), block["segment"].to_numpy()[
            rows
        ] << _CELL_BITS | cells.clip(max=last_cell)

    size = segments.selectExpr("sum(length(text))").first()[0] or 0
    shared = find_shared_keys(
        segments.select("segment", "text"),
        get_keys,
        2 * size // (max_offset + 2),
        within_owners=True,
    )
    cells = shared.groupBy(shiftright("owner", _CELL_BITS).alias("segment")).agg(
        expr(f"sort_array(collect_set(int(owner & {(1 << _CELL_BITS) - 1}))) as cells")
    )
    runs = cells.selectExpr(
        "segment",
        "filter(cells, (cell, at) -> not get(cells, at - 1) <=> cell - 1) as first_cell",
        "filter(cells, (cell, at) -> not get(cells, at + 1) <=> cell + 1) as last_cell",
    )
    start_expr = f"greatest(first_cell * {cell_bytes} - {max_offset}, 0)"
    stop_expr = f"(last_cell + 1) * {cell_bytes}"
    with ScratchTable(runs) as candidate_runs:
        return ScratchTable(
            segments.join(candidate_runs.hint("merge"), "segment")
            .selectExpr(
                "document", "start", "text", "inline(arrays_zip(first_cell, last_cell))"
            )
            .selectExpr(
                "document",
                f"start + {start_expr} as start",
                f"substr(text, {start_expr} + 1, {stop_expr} - {start_expr} + {min_bytes - 1}) as text",
            )
            .selectExpr("*", f"start + length(text) - {min_bytes - 1} as stop")
            .filter("start < stop")
        )


def _parse_phrases(candidates: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Parse candidate spans into entries: a ``phrase``, its lookahead (``sequel``), ``document`` and ``start``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            entries = parser.entries(block["text"])
            rows, phrases, lookaheads = map(pa.array, zip(*entries))
            starts = pc.add(
                block["start"].take(rows), pa.array(entries.values(), pa.int32())
            )
            yield pa.record_batch(
                [block["document"].take(rows), starts, phrases, lookaheads],
                schema.names,
            )

    schema = candidates.selectExpr(
        "document", "start", "text as phrase", "text as sequel"
    ).schema
    return candidates.drop("stop").mapInArrow(parse_batches, schema)


def _split_oversized_groups(
    entries: DataFrame, parser: PrefixFreeParser, limit: int, stack: ExitStack
) -> DataFrame:
    """Deduplicate entries, keeping the earliest, into groups of at most ``limit`` that keep equal windows together.

    Entries are first grouped by trigger. In an oversized group, windows are divided into bands by their distance
    from the end of the phrase. Windows in a band share more bytes around the trigger, which gives a finer
    grouping key. In the narrowest bands the key is the whole window, so each group has only one entry.
    """
    depth = parser.depth
    min_distance = parser.trigger_bytes
    num_distances = depth - min_distance + 1
    finalized = []
    for width in sorted({num_distances, isqrt(num_distances), 1}, reverse=True):
        first_band = f"({depth - min_distance} - length(sequel)) div {width} * {width} + {min_distance}"
        band_end = f"least(near + {width - 1}, {depth})"
        banded = entries.selectExpr(
            "*",
            f"explode(sequence(int({first_band}), length(phrase), {width})) as near",
        )
        keyed = banded.selectExpr(
            "*", f"greatest(length(phrase) - {band_end}, 0) as skipped"
        ).selectExpr(
            f"xxhash64(near, substr(phrase, -near), substr(sequel, 1, {depth} - {band_end})) as group",
            "substr(phrase, skipped + 1) as phrase",
            f"substr(sequel, 1, {depth} - near) as sequel",
            "struct(document, start + skipped as start) as place",
        )
        earliest = keyed.groupBy("group", "phrase", "sequel").agg(
            expr("min(place) as place")
        )
        distinct = stack.enter_context(
            ScratchTable(earliest.select("group", "phrase", "sequel", "place.*"))
        )
        oversized = stack.enter_context(
            ScratchTable(distinct.groupBy("group").count().filter(col("count") > limit))
        )
        if oversized.isEmpty():
            break
        finalized.append(lookup_join(distinct, oversized, ["group"], "left_anti"))
        entries = lookup_join(distinct, oversized, ["group"], "left_semi")
    return reduce(DataFrame.unionByName, finalized, distinct)


def _first_occurrence_windows(
    entries: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Return the runs of windows (``start`` inclusive, ``stop`` exclusive) that have no earlier occurrence."""

    def find_first_occurrences(bucket: pa.Table) -> pa.Table:
        sort_keys = bucket.select(["document", "start"]).flatten()
        bucket = bucket.take(
            pc.sort_indices(
                sort_keys, [(name, "ascending") for name in sort_keys.column_names]
            )
        )
        texts = (bucket[name].combine_chunks() for name in ("phrase", "sequel"))
        rows, offsets, is_duplicate = parser.sorted_windows(*texts)
        first_positions = np.sort(
            np.minimum.reduceat(rows << 32 | offsets, np.flatnonzero(~is_duplicate))
        )
        run_start_idx = run_starts(first_positions - np.arange(len(first_positions)))
        rows, offsets = np.divmod(first_positions[run_start_idx], 1 << 32)
        starts = bucket["start"].to_numpy()[rows] + offsets.astype(np.int32)
        stops = starts + np.diff(run_start_idx, append=len(first_positions)).astype(
            np.int32
        )
        return pa.table(
            {"document": bucket["document"].take(rows), "start": starts, "stop": stops}
        )

    min_buckets = entries.count() * parser.depth // _BATCH_BYTES
    num_buckets = max(
        min_buckets, 8 * settings.get_shuffle_partitions(entries.sparkSession)
    )
    schema = entries.selectExpr("document", "start", "start as stop").schema
    bucketed = entries.withColumn("group", pmod("group", lit(num_buckets)))
    return bucketed.groupBy("group").applyInArrow(find_first_occurrences, schema)


def _repeated_spans(
    candidates: DataFrame, first_occurrences: DataFrame, min_bytes: int
) -> DataFrame:
    """Return, for each document, the byte spans covered by candidate windows that are not first occurrences."""
    # A duplicate run starts where a candidate span starts or a first-occurrence run stops,
    # and ends where a candidate span stops or a first-occurrence run starts.
    boundaries = candidates.selectExpr(
        "document", "struct(start as opens, stop as closes) as mark"
    ).union(
        first_occurrences.selectExpr(
            "document", "struct(stop as opens, start as closes) as mark"
        )
    )
    to_span = f"(opens, closes) -> if(opens < closes, struct(opens as start, closes + {min_bytes - 1} as stop), null)"
    merged_starts = "filter(runs, (run, at) -> coalesce(get(runs, at - 1).stop < run.start, true)).start as start"
    merged_stops = "filter(runs, (run, at) -> coalesce(run.stop < get(runs, at + 1).start, true)).stop as stop"
    return (
        boundaries.groupBy(xxhash64("document"), "document")
        .agg(expr("collect_set(mark) as marks"))
        .selectExpr(
            "document",
            f"zip_with(sort_array(marks.opens), sort_array(marks.closes), {to_span}) as runs",
        )
        .selectExpr("document", "array_compact(runs) as runs")
        .selectExpr("document", merged_starts, merged_stops)
        .selectExpr("document", "arrays_zip(start, stop) as spans")
    )


def _remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every document with its spans removed. Only texts that have spans are sent to Python workers."""
    other_cols = struct(
        *columns_except(
            documents, "text", "n_bytes", "n_removed", "spans", "kept_bytes"
        )
    )
    keyed = documents.select(
        other_cols.alias("others"), expr(_DOCUMENT_KEY), expr("string(text) as text")
    )
    with_spans = keyed.join(spans.hint("merge"), "document", "left").selectExpr(
        "others",
        "if(spans is null, null, text) as text",
        "if(spans is null, text, null) as untouched",
        "bigint(coalesce(octet_length(text), 0)) as n_bytes",
        "coalesce(spans, array()) as spans",
    )
    return annotate(
        with_spans,
        _remove_spans_from_texts,
        "text string, kept_bytes binary",
        col("spans"),
    ).selectExpr(
        "others.*",
        "coalesce(untouched, text) as text",
        "n_bytes",
        "reduce(spans, 0L, (total, span) -> total + span.stop - span.start) as n_removed",
        "spans",
        "coalesce(binary(untouched), kept_bytes) as kept_bytes",
    )


def _remove_spans_from_texts(texts: pa.Array, spans: pa.Array) -> dict[str, list]:
    """Remove the spans from each text in a single pass. A SQL lambda would copy the whole text for every span."""
    result = {"text": [], "kept_bytes": []}
    for data, text_spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist()
    ):
        boundaries = [
            0,
            *(span[field] for span in text_spans for field in ("start", "stop")),
            None,
        ]
        chunks = (
            []
            if data is None
            else [data[start:stop] for start, stop in batched(boundaries, 2)]
        )
        result["text"].append(
            "".join(chunk.decode(errors="ignore") for chunk in chunks)
            if chunks
            else None
        )
        result["kept_bytes"].append(b"".join(chunks))
    return result
