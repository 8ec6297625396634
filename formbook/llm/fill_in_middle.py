"""Generate fill-in-the-middle (FIM) examples (Bavarian et al., 2022) using a learned rank index.

Texts are split at line, word or character boundaries. A boundary's offset grows almost linearly with
its rank, so a piecewise linear model with a few segments predicts every offset to within a small error.
A one-byte residual per boundary makes the prediction exact (Boffa, Ferragina and Vinciguerra, 2021).

Only fitting the index needs Python. Once it is stored with the texts, each epoch can sample new split
points in plain SQL, without rescanning the texts for boundaries.
"""

from dataclasses import dataclass
from itertools import permutations, product
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    call_function,
    col,
    concat,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from formbook.llm.text import annotate, columns_except, concat_ranges

Unit = Literal["line", "word", "character"]

# The largest residual that fits in a signed byte.
MAX_ERROR = 127

# The code points that terminate a line or a word.
_SEPARATORS = {"line": b"\n", "word": b" \t\n\v\f\r"}

_BOUNDARY_INDEX_SCHEMA = (
    "boundaries struct<ranks array<int>, offsets array<int>, residuals array<tinyint>>"
)


@dataclass(frozen=True)
class Sentinels:
    """Tokens that start the prefix, suffix and middle. They must not overlap, so none forms accidentally at a split."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        has_nested_token = any(
            left in right for left, right in permutations(self.marks, 2)
        )
        pairs = product(self.marks, repeat=2)
        if has_nested_token or any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        ):
            raise ValueError(
                f"no sentinel may contain another or end as one begins, unlike {self.marks}"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def boundary_offsets(texts: pa.Array, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened boundary offsets of all texts, and the index at which each text's offsets start.

    Each text contributes 0 followed by the end offset of each unit, in code points.
    """
    decoded = [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]
    text_starts = np.cumsum([0, *map(len, decoded)])
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    is_unit_end = (
        np.ones(len(code_points), bool)
        if unit == "character"
        else np.isin(code_points, list(_SEPARATORS[unit]), kind="sort")
    )
    if unit == "word":
        is_unit_end[:-1] &= ~is_unit_end[1:]
    is_unit_end[text_starts[text_starts > 0] - 1] = True

    unit_ends = np.flatnonzero(is_unit_end) + 1
    row_splits = np.searchsorted(unit_ends, text_starts, "right")
    offsets = np.insert(
        unit_ends - np.repeat(text_starts[:-1], np.diff(row_splits)), row_splits[:-1], 0
    )
    return offsets, row_splits + np.arange(len(row_splits))


def fit_segments(
    offsets: np.ndarray, row_splits: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a piecewise linear model and return a mask of its knots and the residual of each boundary.

    Each text starts as one segment. Every pass splits all segments whose error exceeds ``max_error`` at the
    highest-error boundary in their middle half, so the number of passes is logarithmic in the longest text.
    """
    is_knot = np.zeros(len(offsets), bool)
    residuals = np.zeros(len(offsets), np.int64)
    lows, highs = row_splits[:-1], row_splits[1:] - 1
    is_knot[lows] = is_knot[highs] = True
    lows, highs = lows[lows < highs], highs[lows < highs]
    while len(lows):
        widths = highs - lows
        indices = concat_ranges(lows, widths)
        segment_starts = np.cumsum(widths) - widths
        low, width, rise = (
            np.repeat(values, widths)
            for values in (lows, widths, offsets[highs] - offsets[lows])
        )
        steps = indices - low
        residuals[indices] = offsets[indices] - (offsets[low] + steps * rise // width)

        errors = np.abs(residuals[indices])
        in_middle_half = (width <= 4 * steps) & (4 * steps <= 3 * width)
        split_indices = (
            np.maximum.reduceat(
                np.where(in_middle_half, errors << 32 | indices, 0), segment_starts
            )
            & 0xFFFFFFFF
        )
        needs_split = np.maximum.reduceat(errors, segment_starts) > max_error
        is_knot[split_indices[needs_split]] = True
        lows, highs = np.append(
            lows[needs_split], split_indices[needs_split]
        ), np.append(split_indices[needs_split], highs[needs_split])
    return is_knot, residuals


def index_boundaries(
    documents: DataFrame, unit: Unit = "line", max_error: int = MAX_ERROR
) -> DataFrame:
    """Add or replace ``boundaries``: the ``ranks`` and ``offsets`` of the knots, and a residual per boundary.

    A line ends with ``\\n`` and a word with its trailing ASCII whitespace; both also end at the end of the text.
    Null or empty text has no units and one boundary. No shuffle is needed, and empty input gives empty output.
    """
    if unit not in (*_SEPARATORS, "character") or not 0 <= max_error <= MAX_ERROR:
        raise ValueError(
            f"the unit must be line, word or character, and the error at most {MAX_ERROR}"
        )

    def fit_index(texts: pa.Array) -> dict:
        offsets, row_splits = boundary_offsets(texts, unit)
        is_knot, residuals = fit_segments(offsets, row_splits, max_error)
        knots = np.flatnonzero(is_knot)
        knot_row_splits = np.searchsorted(knots, row_splits)
        list_fields = {
            "ranks": (
                knot_row_splits,
                (knots - np.repeat(row_splits[:-1], np.diff(knot_row_splits))).astype(
                    np.int32
                ),
            ),
            "offsets": (knot_row_splits, offsets[knots].astype(np.int32)),
            "residuals": (row_splits, residuals.astype(np.int8)),
        }
        arrays = [
            pa.ListArray.from_arrays(list_offsets, values)
            for list_offsets, values in list_fields.values()
        ]
        return {"boundaries": pa.StructArray.from_arrays(arrays, list(list_fields))}

    return annotate(documents, fit_index, _BOUNDARY_INDEX_SCHEMA)


def offset_after(boundaries: Column, n_units: Column) -> Column:
    """Return the code point offset after the first ``n_units`` units: the segment's prediction plus the residual."""
    ranks = boundaries["ranks"]
    offsets = boundaries["offsets"]
    low = size(F.filter(ranks, lambda rank: rank <= n_units)) - 1
    high = least(low + 1, size(ranks) - 1)
    numerator = (n_units - ranks[low]).cast("long") * (offsets[high] - offsets[low])
    predicted = offsets[low] + call_function(
        "div", numerator, greatest(ranks[high] - ranks[low], lit(1))
    )
    return predicted + boundaries["residuals"][n_units]


def fill_in_middle(
    indexed_docs: DataFrame,
    seed: int,
    percent: int = 50,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Split ``percent`` of the texts from ``index_boundaries`` at two boundaries and move the middle to the end.

    Replaces ``text`` and adds or replaces ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars`` (lengths in
    code points). ``form`` is ``spm`` (suffix, prefix, middle) for ``spm_percent`` of the split texts and ``psm``
    for the rest. Texts that are not sampled, are empty or contain a sentinel stay ``plain``, with null lengths.
    Null text becomes the empty string.

    Split points and form are derived from the SHA-256 of ``seed:doc_id``, so reruns are deterministic and duplicate
    rows get identical results. A null ID is hashed as the empty string. If the split points coincide, the middle
    is empty. ``boundaries`` is dropped, other columns pass through, and empty input gives empty output.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError(f"{percent} and {spm_percent} must both be percentages")
    output_cols = "text", "n_units", "form", "prefix_chars", "middle_chars"
    text, n_units, form, prefix_chars, middle_chars = map(col, output_cols)
    with_digest = indexed_docs.select(
        struct(*columns_except(indexed_docs, *output_cols, "boundaries")).alias(
            "others"
        ),
        "boundaries",
        expr("coalesce(string(text), '') as text"),
        expr("size(boundaries.residuals) - 1L as n_units"),
        expr(f"sha2('{seed:d}:' || coalesce(string(doc_id), ''), 256) as digest"),
    )
    split_hash_a, split_hash_b, sample_hash, form_hash = (
        expr(f"bigint(conv(substr(digest, {pos}, 8), 16, 10))")
        for pos in (1, 9, 17, 25)
    )
    split_ranks = split_hash_a % (n_units + 1), split_hash_b % (n_units + 1)
    is_plain = (
        (text == "")
        | (sample_hash % 100 >= percent)
        | greatest(*map(text.contains, sentinels.marks))
    )
    with_offsets = with_digest.withColumns(
        {
            "form": when(is_plain, "plain")
            .when(form_hash % 100 < spm_percent, "spm")
            .otherwise("psm"),
            "ends": array_sort(
                transform(
                    array(*split_ranks),
                    lambda rank: offset_after(col("boundaries"), rank),
                )
            ),
        }
    )
    with_lengths = with_offsets.selectExpr(
        "*",
        "if(form = 'plain', null, ends[0]) as prefix_chars",
        "if(form = 'plain', null, ends[1] - ends[0]) as middle_chars",
    )

    prefix = lit(sentinels.prefix), F.left(text, prefix_chars)
    middle = lit(sentinels.middle), substr(text, prefix_chars + 1, middle_chars)
    suffix = lit(sentinels.suffix), substr(text, prefix_chars + middle_chars + 1)
    fim_text = (
        when(form == "psm", concat(*prefix, *suffix, *middle))
        .when(form == "spm", concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    return with_lengths.select("others.*", fim_text.alias("text"), *output_cols[1:])


def restore_text(
    text: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from only the ``text`` and ``form`` produced by ``fill_in_middle``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(text, end_token, 1), start_token, -1)

    prefix, suffix, middle = sentinels.marks
    middle_text = substring_index(text, middle, -1)
    return (
        when(
            form == "psm",
            concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(text)
    )
