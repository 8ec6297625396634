"""Block relaxation solver with one equation per team, using blocks of teams that mostly play each other.

A task solves a block's equations while holding all other teams' values fixed. One iteration therefore does the
work of dozens of propagation steps along the pairings, and shuffles only the teams' values. A hub is a team with
more pairings than fit in a block: it belongs to no block, and its equation is aggregated from its opponents'
blocks. Block assignment affects the number of iterations, but not the solution.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, greatest, least, lit
from pyspark.sql.types import DoubleType, StructField, StructType

from formbook import settings
from formbook.operators.keys import lookup_join
from formbook.ratings.circles import assign_blocks
from formbook.ratings.fixed_point import iterate_until_converged
from formbook.ratings.graph import Graph, repartition_and_cache
from formbook.workspace import ScratchTable, materialize, session_setting

# Jacobi sweeps per block in each iteration, and their damping factor. Undamped, two teams could oscillate forever.
NUM_SWEEPS = 40
RELAXATION_FACTOR = 0.9

_EQUATION_COLUMNS = "double(constant) as constant", "double(diagonal) as diagonal"

# Maps pairing weights, target (``taker``) values and source (``giver``) values to per-pairing terms: ``pull`` is the
# contribution to the target's equation, ``coupling`` its derivative with respect to the source value, and ``stiffness``
# its negated derivative with respect to the target value. Extra entries can be summed per target via ``tallies``.
TermsFunction = Callable[
    [Mapping[str, np.ndarray], np.ndarray, np.ndarray], dict[str, np.ndarray]
]


class Blocks:
    """Context manager that partitions a graph into blocks. Teams need ``constant`` and ``diagonal`` aggregates.

    Each team's equation is diagonal * value = constant + the sum of ``pull`` over its pairings. In a pairing, the
    team is the source and the opponent is the target; ``weights`` names the columns that ``pull`` depends on.
    """

    def __init__(self, graph: Graph, *weights: str):
        self._graph = graph
        self._weights = weights
        self._relaxed = None
        spark = graph.teams.sparkSession
        num_pairings, self._has_busy = graph.teams.selectExpr(
            "coalesce(sum(pairings), 1)", "max(salts) > 1"
        ).first()
        num_blocks = math.ceil(num_pairings / settings.get_block_rows(spark))
        num_partitions = max(
            settings.get_shuffle_partitions(spark),
            math.ceil(num_pairings / settings.get_task_rows(spark)),
        )
        with ExitStack() as stack:
            assignments = stack.enter_context(
                assign_blocks(graph, num_blocks, *_EQUATION_COLUMNS)
            )
            self._pairings = repartition_and_cache(
                _placed(graph, assignments, weights, num_blocks),
                min(num_partitions, num_blocks),
                "block",
            )
            stack.callback(self._pairings.unpersist)
            endpoints = self._pairings.selectExpr(
                "block", "explode(array(taker, giver)) as node"
            ).distinct()
            reader_blocks = (
                endpoints.repartition("node")
                .groupBy("node")
                .agg(expr("collect_list(block) as readers"))
            )
            self.nodes = stack.enter_context(
                ScratchTable(assignments.join(reader_blocks, "node"))
            )
            self._kept = stack.pop_all()

    def solve(
        self,
        initial_state: DataFrame,
        terms_fn: TermsFunction,
        tolerance: float,
        max_step: float = math.inf,
        tallies: Sequence[str] = (),
    ) -> ScratchTable:
        """Iterate from ``nodes`` with an initial ``value`` until every equation holds within ``tolerance``."""
        # The blocks are already partitioned, so adaptive query execution would gain nothing.
        with session_setting(
            initial_state.sparkSession, "spark.sql.adaptive.enabled", "false"
        ):
            try:
                return iterate_until_converged(
                    initial_state,
                    lambda state: self._assess(state, terms_fn, max_step, tallies),
                    tolerance,
                )
            finally:
                self._forget_pass()

    def teams_with(self, solution: ScratchTable) -> DataFrame:
        """Join the solved ``value`` onto the graph's teams and materialize the result so it outlives the graph."""
        with solution as nodes:
            return materialize(
                self._graph.teams.join(nodes.select("node", "value"), "node").drop(
                    "node"
                )
            )

    def _assess(
        self,
        state: DataFrame,
        terms_fn: TermsFunction,
        max_step: float,
        tallies: Sequence[str],
    ) -> DataFrame:
        # Send a team's full row to its own block, and only its value to the other blocks that read it.
        shared_columns = ("node", "home", "value")
        weights = self._weights
        sum_columns = ("gap", "slope", "ahead", *tallies)
        masked_exprs = (
            f"if(block = home, {name}, null) as {name}"
            for name in state.columns
            if name not in shared_columns
        )
        replicas = state.withColumn("block", explode("readers")).selectExpr(
            "block", *shared_columns, *masked_exprs
        )
        schema = StructType(
            [
                *replicas.schema,
                *(StructField(name, DoubleType()) for name in ("step", *sum_columns)),
            ]
        )
        cogrouped = self._pairings.groupBy("block").cogroup(replicas.groupBy("block"))
        relaxed_df = cogrouped.applyInArrow(
            lambda pairings, teams: _relax_block(
                pairings, teams, weights, terms_fn, max_step, tallies
            ),
            schema,
        )

        self._forget_pass()
        evaluated_df = relaxed_df.filter("home is not null")
        if self._has_busy:
            self._relaxed = relaxed_df.persist()
            hub_sums = (
                relaxed_df.filter("home is null")
                .groupBy("node")
                .agg(*(F.sum(name).alias(name) for name in sum_columns))
            )
            step = expr("(constant - diagonal * value + ahead) / (diagonal + slope)")
            hub_columns = {
                "step": least(greatest(step, lit(-max_step)), lit(max_step)),
                "gap": expr("constant - diagonal * value + gap"),
                "slope": expr("diagonal + slope"),
            }
            hubs = (
                state.filter("home is null")
                .join(hub_sums, "node")
                .withColumns(hub_columns)
            )
            evaluated_df = evaluated_df.unionByName(hubs, allowMissingColumns=True)
        return evaluated_df.selectExpr(
            *state.columns,
            *tallies,
            "step",
            "step * sqrt(slope) as residual",
            "abs(gap) as error",
        )

    def _forget_pass(self) -> None:
        if self._relaxed is not None:
            self._relaxed.unpersist()
            self._relaxed = None

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._kept.close()


def _placed(
    graph: Graph, assignments: DataFrame, weights: Sequence[str], num_blocks: int
) -> DataFrame:
    """Assign each pairing to its target's ``block``, falling back to its source's, or by hash if both are hubs."""
    non_hubs = assignments.filter("home is not null")
    pairings = graph.facing(non_hubs.selectExpr("node", "1L as salts", "home as value"))
    target_block_pairings = pairings.filter("opponent_salts = 1").withColumnRenamed(
        "opponent_value", "home"
    )
    source_blocks = non_hubs.selectExpr("node as own_node", "home")
    source_block_pairings = lookup_join(
        graph.by_opponent.filter("opponent_salts > 1"), source_blocks, ["own_node"]
    )
    block_expr = (
        f"coalesce(home, pmod(hash(own_node, opponent_node), {num_blocks})) as block"
    )
    return target_block_pairings.unionByName(source_block_pairings).selectExpr(
        block_expr, "opponent_node as taker", "own_node as giver", *weights
    )


def _relax_block(
    pairings: pa.Table,
    teams: pa.Table,
    weights: Sequence[str],
    terms_fn: TermsFunction,
    max_step: float,
    tallies: Sequence[str],
) -> pa.Table:
    """Compute the equation residual (``gap``), its ``slope`` and the Newton ``step`` for each team in a block.

    Hubs are also returned, with this block's partial sums; ``ahead`` is their summed ``pull`` after that step.
    """
    teams = teams.sort_by("node")
    nodes = teams["node"].to_numpy()
    values = teams["value"].to_numpy()
    target_idx, source_idx = (
        np.searchsorted(nodes, pairings[endpoint].to_numpy())
        for endpoint in ("taker", "giver")
    )
    constant, diagonal = (
        teams[name].fill_null(0).to_numpy() for name in ("constant", "diagonal")
    )
    is_local = teams["diagonal"].is_valid().to_numpy()
    is_hub = teams["home"].is_null().to_numpy()
    weight_arrays = {name: pairings[name].to_numpy().astype(float) for name in weights}

    def sum_by_team(contributions: np.ndarray) -> np.ndarray:
        return np.bincount(target_idx, contributions, len(nodes))

    terms = terms_fn(weight_arrays, values[target_idx], values[source_idx])
    gap = constant - diagonal * values + sum_by_team(terms["pull"])
    slope = diagonal + sum_by_team(terms["stiffness"])
    step = np.zeros(len(nodes))
    step_scale = np.divide(
        RELAXATION_FACTOR, slope, out=np.zeros(len(nodes)), where=is_local
    )
    for _ in range(NUM_SWEEPS):
        step += step_scale * (
            gap - slope * step + sum_by_team(terms["coupling"] * step[source_idx])
        )
    step = step.clip(-max_step, max_step)

    updated_sums = sum_by_team(
        terms_fn(weight_arrays, values[target_idx], (values + step)[source_idx])["pull"]
    )
    outputs = {"step": step, "gap": gap, "slope": slope, "ahead": updated_sums} | {
        name: sum_by_team(terms[name]) for name in tallies
    }
    return pa.table(
        {name: teams[name] for name in teams.column_names} | outputs
    ).filter(is_local | is_hub)
