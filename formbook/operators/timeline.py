"""Skew-tolerant window aggregations.

A standard window sorts each group in a single task, which becomes a straggler when a touring club
plays a third of all games or one game has a third of all quotes. A ``Timeline`` splits large groups into
consecutive blocks and runs the window per block. As in a range-partitioned sort, the boundaries come
from a bounded sample and affect only partitioning: results are identical to those of a standard window.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from formbook import settings

BLOCK_COLUMN = "_block"
SAMPLES_PER_BLOCK = 32

# Sampled positions are embedded in the query plan as one JSON literal, so the round trip must be lossless.
_LOSSLESS_JSON_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
}

# Output column -> ("sum", "max" or "min", the SQL expression to aggregate).
AggregateSpecs = Mapping[str, tuple[str, str]]


class Timeline:
    """Rows grouped by ``keys`` and sorted ascending by ``order`` within each group.

    ``order`` lists SQL expressions that uniquely identify a row within its group, and must end with
    an ID. Sampling filters on a hash of that ID, a predicate that Spark can push down to the scan.
    The constructor runs the sampling job eagerly.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self.rows = rows
        self.keys = list(keys)
        self.order = list(order)
        self._group = f"struct({', '.join(keys)})"
        fields = (
            f"{expression} as _{index}"
            for index, expression in enumerate([*keys, *order])
        )
        self._position = f"struct({', '.join(fields)})"
        self._long_groups = self._sample_long_groups()

    @property
    def is_cut(self) -> bool:
        """Whether any group spans more than one block."""
        return bool(self._long_groups)

    def in_blocks(self, rows: DataFrame | None = None) -> DataFrame:
        """Add ``BLOCK_COLUMN``, a block number that is non-decreasing within each group."""
        boundaries = [
            position
            for _, positions in self._long_groups
            for position in positions[SAMPLES_PER_BLOCK::SAMPLES_PER_BLOCK]
        ]
        return (self.rows if rows is None else rows).withColumn(
            BLOCK_COLUMN, self._marks_passed(boundaries)
        )

    def look_back(self, window_size: int, aggregates: Mapping[str, str]) -> DataFrame:
        """Add SQL aggregates over a trailing window of up to ``window_size`` rows, excluding the current row.

        ``last(x)`` returns the previous row's value. Each block also gets a copy of the rows just
        before it. This overlap starts ``window_size`` sampled rows before the boundary, so it always
        covers the window frame, and only one pass and one shuffle are needed.
        """
        spacing = max(SAMPLES_PER_BLOCK, 4 * window_size)
        boundaries = [
            positions[index]
            for _, positions in self._long_groups
            for block_start in range(spacing, len(positions), spacing)
            for index in (block_start - window_size, block_start)
        ]
        df, partition_cols = self.rows, self.keys
        if boundaries:
            # Overlap starts and block starts alternate, so a row past an odd number of boundaries is in an overlap.
            df = (
                df.withColumn("_marks", self._marks_passed(boundaries))
                .withColumn("_copy", F.expr("explode(sequence(0, _marks & 1))"))
                .withColumn(BLOCK_COLUMN, F.expr("_marks div 2 + _copy"))
            )
            partition_cols = [*partition_cols, BLOCK_COLUMN]
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(F.expr, self.order))
            .rowsBetween(-window_size, -1)
        )
        df = df.withColumns(
            {name: F.expr(sql).over(window) for name, sql in aggregates.items()}
        )
        return (
            df.filter("_copy = 0").drop("_marks", "_copy", BLOCK_COLUMN)
            if boundaries
            else df
        )

    def running(
        self,
        aggregates: AggregateSpecs,
        span: Literal["so_far", "before", "after"] = "so_far",
        rows: DataFrame | None = None,
    ) -> DataFrame:
        """Add cumulative aggregates over the group's rows up to and including, before, or after each row.

        A sum over an empty frame is 0. ``rows`` may be any DataFrame derived from the timeline's
        input, which avoids resampling.
        """
        rows = self.rows if rows is None else rows
        direction = desc if span == "after" else asc
        sort_cols = [direction(F.expr(expression)) for expression in self.order]
        partition_cols = [*self.keys, BLOCK_COLUMN] if self.is_cut else self.keys
        end = Window.currentRow if span == "so_far" else -1
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, end)
        )
        partials = {
            name: [F.expr(f"{func}({expr})").over(window)]
            for name, (func, expr) in aggregates.items()
        }

        df = rows
        if self.is_cut:
            df = self.in_blocks(rows).withColumn("_group", F.expr(self._group))
            carryover = self._carried_into_blocks(
                df, aggregates, direction(BLOCK_COLUMN)
            )
            df = df.join(broadcast(carryover), ["_group", BLOCK_COLUMN], "left")
            for name in aggregates:
                partials[name].append(col(f"_carried_{name}"))
        merged = (
            _merge_partial_aggregates(func, partials[name]).alias(name)
            for name, (func, _) in aggregates.items()
        )
        return df.select(*rows.columns, *merged)

    def _carried_into_blocks(
        self, df: DataFrame, aggregates: AggregateSpecs, block_order: Column
    ) -> DataFrame:
        """Aggregate the blocks preceding each block of a large group. Returns under ``2 * get_max_blocks`` rows."""
        block_totals = (
            df.filter(self._in_long_group())
            .groupBy("_group", BLOCK_COLUMN)
            .agg(
                *(
                    F.expr(f"{func}({expr}) as {name}")
                    for name, (func, expr) in aggregates.items()
                )
            )
        )
        window = (
            Window.partitionBy("_group")
            .orderBy(block_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_cols = (
            F.expr(f"{func}({name})").over(window).alias(f"_carried_{name}")
            for name, (func, _) in aggregates.items()
        )
        return block_totals.select("_group", BLOCK_COLUMN, *carryover_cols)

    def _in_long_group(self) -> Column:
        return F.expr(
            f"xxhash64({self._group}) in ({', '.join(f'{group}L' for group, _ in self._long_groups)})"
        )

    def _marks_passed(self, boundaries: Sequence[str]) -> Column:
        """Count the sorted boundaries at or before each row by binary search; 0 for rows outside large groups."""
        if not boundaries:
            return lit(0)
        position = F.expr(self._position)
        array_type = ArrayType(self.rows.select(position).schema[0].dataType)
        boundary_array = from_json(
            lit(f"[{','.join(boundaries)}]"), array_type, _LOSSLESS_JSON_OPTIONS
        )
        strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

        def search_step(index: Column, stride: Column) -> Column:
            return when(
                get(boundary_array, index + stride - 1) <= position, index + stride
            ).otherwise(index)

        return when(
            self._in_long_group(), aggregate(lit(strides), lit(0), search_step)
        ).otherwise(0)

    def _sample_long_groups(self) -> list[tuple[int, list[str]]]:
        """Return the hash and sorted sample positions (as JSON) of each group larger than one block.

        Keeping the smallest ID hashes (bottom-k sampling) caps the sample size without a second scan.
        """
        spark = self.rows.sparkSession
        fraction = min(1.0, SAMPLES_PER_BLOCK / settings.get_block_rows(spark))
        id_hash = f"xxhash64({self.order[-1]})"
        sample = (
            self.rows.filter(f"{id_hash} <= {(fraction - 0.5) * 2**64!r}D")
            .selectExpr(
                f"{id_hash} as draw",
                f"xxhash64({self._group}) as group_hash",
                f"{self._position} as position",
            )
            .sort("draw")
            .limit(SAMPLES_PER_BLOCK * settings.get_max_blocks(spark))
            .sort("position")
            .select("group_hash", to_json("position", _LOSSLESS_JSON_OPTIONS))
            .collect()
        )
        groups = (
            (group, [row[1] for row in rows])
            for group, rows in groupby(sample, lambda row: row[0])
        )
        return [
            (group, positions)
            for group, positions in groups
            if len(positions) > SAMPLES_PER_BLOCK
        ]


def _merge_partial_aggregates(func: str, partials: Sequence[Column]) -> Column:
    """Combine partial results of the aggregate function ``func``, any of which may be null."""
    if func == "sum":
        return sum(coalesce(partial, lit(0)) for partial in partials)
    return (
        partials[0]
        if len(partials) == 1
        else {"max": greatest, "min": least}[func](*partials)
    )


def with_preceding_totals(
    rows: DataFrame,
    keys: Sequence[str],
    time_order: Sequence[str],
    row_id: str,
    aggregates: AggregateSpecs,
) -> DataFrame:
    """Add aggregates over the group's rows that are strictly earlier by ``time_order``, excluding ties.

    Each row is duplicated: one copy reads the aggregates, and the other, sorted after all tied read
    copies, contributes to them. This lets even a large set of tied rows be split into blocks.
    """
    exploded = rows.withColumn("_adds", F.expr("explode(array(false, true))"))
    masked = {
        name: (func, f"if(_adds, {expr}, null)")
        for name, (func, expr) in aggregates.items()
    }
    return (
        Timeline(exploded, keys, [*time_order, "_adds", row_id])
        .running(masked)
        .filter("not _adds")
        .drop("_adds")
    )
