"""Isotonic regression: the best-fitting non-decreasing map from predicted probability to observed win rate."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from formbook import settings
from formbook.operators.keys import lookup_join
from formbook.operators.timeline import BLOCK_COLUMN, Timeline
from formbook.schema import LABEL
from formbook.workspace import materialize


def calibration_maps(predictions: DataFrame, group_col: str) -> DataFrame:
    """Return the game count, home wins and ``calibrated_p`` for each group and distinct ``p_home``."""
    points = predictions.groupBy(group_col, "p_home").agg(
        expr("count(1) as games"), expr(f"sum({LABEL}) as home_wins")
    )
    return _calibrate(materialize(points), group_col).select(
        *points.columns, "calibrated_p"
    )


def _calibrate(points: DataFrame, group_col: str) -> DataFrame:
    """Pool adjacent violators in each chunk of a large curve, then recurse on the resulting pools.

    The result does not depend on the order in which adjacent violators are merged. A curve that stops
    shrinking is small: its win rates are mostly distinct fractions, and n games can produce only
    about n^(2/3) of those.
    """
    timeline = Timeline(points, [group_col], ["p_home"])
    if not timeline.is_cut:
        return _pool_by_group(points, group_col)
    rank_sql = f"row_number() over (partition by {group_col}, {BLOCK_COLUMN} order by p_home) - 1"
    chunks = timeline.in_blocks().selectExpr(
        "*", f"({rank_sql}) div {settings.get_block_rows(points.sparkSession)} as piece"
    )
    pooled_points = materialize(
        _pool_by_group(chunks, group_col, BLOCK_COLUMN, "piece").select(
            *points.columns, "pool_start"
        )
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("games", "home_wins"))
    pools = materialize(
        pooled_points.groupBy(group_col, expr("pool_start as p_home")).agg(*sum_exprs)
    )
    rates = (
        _calibrate(pools, group_col)
        if 2 * pools.count() < points.count()
        else _pool_by_group(pools, group_col)
    )
    return lookup_join(
        pooled_points,
        rates.selectExpr(group_col, "p_home as pool_start", "calibrated_p"),
        [group_col, "pool_start"],
    )


def _pool_by_group(points: DataFrame, *group_cols: str) -> DataFrame:
    schema = points.selectExpr(
        "*", "double(null) as pool_start", "double(null) as calibrated_p"
    ).schema
    return points.groupBy(*group_cols).applyInArrow(_pool_adjacent_violators, schema)


def _pool_adjacent_violators(points: pa.Table) -> pa.Table:
    """Assign each point to a pool and add that pool's lowest ``p_home`` and its win rate."""
    points = points.sort_by("p_home")
    pools: list[tuple[int, int, int]] = []
    for games, wins in zip(
        points["games"].to_pylist(), points["home_wins"].to_pylist(), strict=True
    ):
        size = 1
        while pools and pools[-1][1] * games >= wins * pools[-1][0]:
            prev_games, prev_wins, prev_size = pools.pop()
            games = games + prev_games
            wins = wins + prev_wins
            size = size + prev_size
        pools.append((games, wins, size))
    pool_games, pool_wins, pool_sizes = np.array(pools).T
    pool_starts = points["p_home"].take(
        np.repeat(np.cumsum(pool_sizes) - pool_sizes, pool_sizes)
    )
    rates = pa.array(np.repeat(pool_wins / pool_games, pool_sizes))
    return points.append_column("pool_start", pool_starts).append_column(
        "calibrated_p", rates
    )
