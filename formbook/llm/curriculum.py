"""Mix sources with sampling weights that vary during training, using only DataFrame operations.

Each source has a piecewise linear schedule, defined by weights at evenly spaced knots from the start of
training to the end. The schedule's integral determines how many words the source contributes. Its
cumulative integral distributes those words over time, and inverting it gives each document's position.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    size,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from formbook import settings
from formbook.folders import Folder, VersionedFolder
from formbook.llm.text import WORD_PATTERN, columns_except
from formbook.operators.keys import lookup_join
from formbook.workspace import ScratchTable, materialize

# Non-null join key for the source. Sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce('=' || string(source), '~') as source_key"


class Curriculum:
    """Builds training mixes from documents (``doc_id``, ``source``, ``text``), computing word counts only once.

    A document's ``size`` is its word count. Documents with null text or no words have size 0 and are
    never sampled. A null source is treated as a regular source, and rows are deduplicated on ID, source
    and text. The sampling order within a source depends only on ``seed``. Texts are never truncated,
    and empty input produces an empty mix.
    """

    def __init__(self, documents: DataFrame, seed: int = settings.SEED):
        self._documents = documents
        self._draw = xxhash64(lit(seed), "doc_id", "source", isnull("source"), "text")
        self._blocks = 4 * settings.get_shuffle_partitions(documents.sparkSession)
        word_count = regexp_count(
            coalesce(col("text").cast("string"), lit("")), lit(WORD_PATTERN)
        ).cast("long")
        derived_cols = (
            expr(_SOURCE_KEY),
            self._draw.alias("draw"),
            word_count.alias("size"),
        )
        self._measured = materialize(
            documents.select("doc_id", "source", *derived_cols).distinct()
        )

    @cached_property
    def _sources(self) -> DataFrame:
        """The word count per source, with a ``block`` partition ID that increases with the source key."""
        sizes_df = self._measured.groupBy("source", "source_key").agg(
            expr("sum(size) as source_size")
        )
        return materialize(
            sizes_df.repartitionByRange("source_key").withColumn(
                "block", spark_partition_id()
            )
        )

    def in_rotation(self, schedules: Sequence[Sequence[float]]) -> DataFrame:
        """Assign schedules round-robin to the sources, ordered by code point with the null source last."""
        ranked_df = _with_running_total(
            self._sources.withColumn("one", lit(1)), "one", [], ["source_key"]
        )
        schedule_array = array(
            *(lit([float(weight) for weight in schedule]) for schedule in schedules)
        )
        return ranked_df.select(
            "source", schedule_array[col("before") % len(schedules)].alias("schedule")
        )

    def plan(
        self, schedules: DataFrame, budget: float = 1.0, max_epochs: int = 1
    ) -> DataFrame:
        """Plan how often and when to sample each document. ``schedules`` has ``source`` and ``schedule`` columns.

        The total word budget is ``budget`` times the corpus size. Each ``target`` is capped at ``max_epochs``
        times ``source_size``, and the excess is redistributed by weight. Sources without a schedule are not
        sampled. Documents are never split, so a source's ``taken`` total differs from its target by at most
        half a document. ``positions`` holds a training position between 0 and 1 for each occurrence.
        """
        weighted_df = _integrate_schedules(
            self._sources.drop("source", "block"), schedules
        )
        with ScratchTable(
            weighted_df.withColumn("cap", col("source_size") * max_epochs)
        ) as sources:
            target = least(
                "cap", _solve_words_per_weight(sources, budget) * col("weight")
            )
            targets_df = materialize(sources.withColumn("target", target))

        # The hashes are uniformly distributed, so equal-width buckets split even the largest source without skew.
        block = floor((col("draw") / 2.0**64 + 0.5) * self._blocks)
        cumulative_df = _with_running_total(
            self._measured.withColumn("block", block),
            "size",
            ["source_key"],
            ["draw", "doc_id"],
        )
        midpoints_expr = f"transform(sequence(0, {max_epochs}), epoch -> epoch * source_size + before + size / 2)"
        sampled_midpoints = expr(
            f"filter({midpoints_expr}, middle -> size > 0 and middle < target)"
        )
        return lookup_join(cumulative_df, targets_df, ["source_key"], "inner").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size(sampled_midpoints)).alias("taken"),
            "source",
            transform(
                sampled_midpoints, lambda x: _schedule_inverse_cdf(x / col("target"))
            ).alias("positions"),
            "draw",
        )

    def arrange(self, plan: DataFrame) -> DataFrame:
        """Return one row per planned ``position`` with all document columns, globally sorted by position.

        An existing ``position`` column is replaced. Ties are broken by the seeded document hash.
        """
        return _sort_by_position(self._placed(plan))

    def store(self, plan: DataFrame, folder: Folder, num_phases: int = 4) -> DataFrame:
        """Publish the output of ``arrange`` as a new version in ``folder`` and read it back.

        Training is split into ``num_phases`` phases, each written to a subdirectory of sorted files. Phases
        are sorted sequentially, so executor disks never hold the whole mix.
        """
        positioned_df = self._placed(plan)
        versions = VersionedFolder(folder)
        phased_df = positioned_df.withColumn(
            "phase", expr(f"least(int(position * {num_phases:d}), {num_phases - 1})")
        )
        with ScratchTable(
            phased_df, "zstd", partition_by="phase"
        ) as scratch_df, versions.publishing() as staging_dir:
            for phase in range(num_phases):
                sorted_df = _sort_by_position(scratch_df.filter(f"phase = {phase}"))
                sorted_df.write.parquet(
                    (staging_dir / f"phase-{phase:05}").path, compression="zstd"
                )
        return folder.spark.read.schema(sorted_df.schema).parquet(
            versions.latest().path, recursiveFileLookup=True
        )

    def as_taken(self, plan: DataFrame, mix: DataFrame) -> DataFrame:
        """Return the plan with ``positions`` and ``taken`` recomputed from the actual contents of ``mix``."""
        actual_df = mix.groupBy(self._draw.alias("draw"), _null_safe_id()).agg(
            expr("sort_array(collect_list(position)) as seen")
        )
        positions = expr("coalesce(seen, array())")
        joined_df = plan.select("*", _null_safe_id()).join(
            actual_df, ["draw", "id"], "left"
        )
        return joined_df.withColumns(
            {"positions": positions, "taken": col("size") * size(positions)}
        )[plan.columns]

    def _placed(self, plan: DataFrame) -> DataFrame:
        row = struct(*columns_except(self._documents, "position"))
        keyed_df = self._documents.select(
            self._draw.alias("draw"), _null_safe_id(), row.alias("row")
        )
        positions_df = plan.select(
            "draw", _null_safe_id(), explode("positions").alias("position")
        )
        return keyed_df.dropDuplicates(["draw", "id"]).join(
            positions_df, ["draw", "id"]
        )


def _null_safe_id() -> Column:
    """Wrap ``doc_id`` in a struct for use as a null-safe join key."""
    return struct("doc_id").alias("id")


def _sort_by_position(df: DataFrame) -> DataFrame:
    return df.orderBy("position", "draw").select("row.*", "position")


def _with_running_total(
    df: DataFrame, value_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``value_col`` per group, ordered by ``block`` and ``order_cols``.

    One window runs within each block and another over the block totals, so no window has to hold a whole group.
    """

    def sum_preceding(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum(value_col).over(window))

    keys = [*group_cols, "block"]
    totals_df = df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    offsets_df = totals_df.select(
        *keys, sum_preceding(group_cols, ["block"]).alias("offset")
    )
    return (
        df.join(offsets_df, keys)
        .withColumn("before", col("offset") + sum_preceding(keys, order_cols))
        .drop("offset")
    )


def _integrate_schedules(sources: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add each source's schedule ``knots``, the cumulative ``areas`` up to each knot, and the mean ``weight``."""
    is_valid_expr = "size(knots) > 0 and forall(knots, knot -> coalesce(knot >= 0 and knot < double('inf'), false))"
    error_expr = "raise_error('a source needs one schedule of finite weights, none of them negative')"
    trapezoids_expr = "zip_with(slice(knots, 1, size(knots) - 1), slice(knots, 2, size(knots)), (a, b) -> (a + b) / 2)"
    areas_expr = f"reduce({trapezoids_expr}, array(0D), (sums, area) -> sums || array(array_max(sums) + area))"
    validated_df = (
        schedules.selectExpr(_SOURCE_KEY, "cast(schedule as array<double>) as knots")
        .groupBy("source_key")
        .agg(expr("min(knots) as knots"), expr("min(knots) = max(knots) as agreed"))
        .selectExpr(
            "source_key",
            f"if(agreed and {is_valid_expr}, knots, {error_expr}) as knots",
        )
    )
    return (
        sources.join(validated_df, "source_key", "left")
        .withColumn(
            "knots",
            expr("if(size(knots) > 1, knots, array_repeat(coalesce(knots[0], 0), 2))"),
        )
        .withColumn("areas", expr(areas_expr))
        .withColumn("weight", expr("array_max(areas) / (size(areas) - 1)"))
    )


def _solve_words_per_weight(sources: DataFrame, budget: float) -> float:
    """Solve for words per unit weight by water-filling, so sources below their ``cap`` absorb the remaining budget."""
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= words_per_weight * col("weight")
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_capped, col("cap")).otherwise(0)
        )
        estimate = sources.select(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if estimate is None or estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = estimate


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the training position at which a source's schedule reaches ``fraction`` of its target word count.

    The weight is linear between knots, so the CDF is quadratic on each segment. The root uses the form
    of the quadratic formula that remains valid when the weight is constant.
    """
    knots, areas = col("knots"), col("areas")
    target_area = fraction * array_max(areas)
    segment = size(F.filter(areas, lambda area: area < target_area)) - 1
    remaining_area = target_area - areas[segment]
    w0 = knots[segment]
    w1 = knots[segment + 1]
    offset = (
        2
        * remaining_area
        / (w0 + sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * remaining_area, lit(0))))
    )
    return (segment + offset) / (size(knots) - 1)
