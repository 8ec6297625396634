"""Message passing over the graph of team matchups."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from formbook import settings
from formbook.schema import TEAM_SEASON_KEYS
from formbook.workspace import ScratchTable, session_setting

SALTED_OPPONENT_KEYS = ["opponent_node", "salt"]


def repartition_and_cache(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` and cache it, so joins on those keys shuffle only the other side."""
    # Spark would not treat a single partition as hash-partitioned by the keys.
    partitioned = df.repartition(max(num_partitions, 2), *keys)
    # With AQE, the output partitioning is unknown until the plan runs, so the first iteration would shuffle again.
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return partitioned.sortWithinPartitions(*keys).persist()


def _node(seed: int, team_col: str) -> str:
    return f"xxhash64({seed}, season, {team_col})"


class Graph:
    """A symmetric edge list, partitioned and cached once for all iterations in a ``with`` block.

    Edges stay partitioned by opponent, so an iteration shuffles only the team values. The edges of a
    high-degree team are salted across several partitions, and its value is replicated to each.
    ``teams`` holds each team's SQL aggregates ``agg_exprs`` and its ``node``, a numeric ID that is cheaper to
    hash and sort than season and team code. Edges replace those keys with the node IDs and salts of both teams.
    The cache is backed by a scratch table, from which partitions are recomputed if an executor is lost.
    """

    def __init__(self, edges: DataFrame, *agg_exprs: str):
        size_exprs = (
            "count(1) as pairings",
            f"ceil(count(1) / {settings.get_block_rows(edges.sparkSession)}) as salts",
        )
        # Hashing assigns IDs to both endpoints without a join. On a collision, retry with the next seed.
        for seed in count():
            endpoint_exprs = (
                f"{_node(seed, 'team')} as own_node",
                f"{_node(seed, 'opponent')} as opponent_node",
            )
            self._pairings = ScratchTable(
                edges.selectExpr("* except (opponent)", *endpoint_exprs)
            )
            teams = self._pairings.rows.groupBy(*TEAM_SEASON_KEYS).agg(
                *map(expr, (*size_exprs, *agg_exprs))
            )
            self._teams = ScratchTable(
                teams.withColumn("node", expr(_node(seed, "team")))
            )
            self.teams = self._teams.rows
            if self.teams.groupBy("node").count().filter("count > 1").isEmpty():
                break
            self._discard()

        # Each skewed team has more than one block of edges, so there are few enough to broadcast.
        skewed_teams = self.teams.filter("salts > 1")
        indexed_edges = self._pairings.rows.drop(*TEAM_SEASON_KEYS)
        for side in ("own", "opponent"):
            salt_counts = broadcast(
                skewed_teams.selectExpr(
                    f"node as {side}_node", f"salts as {side}_salts"
                )
            )
            indexed_edges = indexed_edges.join(
                salt_counts, f"{side}_node", "left"
            ).fillna({f"{side}_salts": 1})
        salted = indexed_edges.withColumn(
            "salt", expr("pmod(own_node, opponent_salts)")
        )
        # Spark has already sized the files to the data, so use one partition per file.
        self.by_opponent = repartition_and_cache(
            salted, len(self._pairings.rows.inputFiles()), *SALTED_OPPONENT_KEYS
        )

    def facing(self, state: DataFrame) -> DataFrame:
        """Join each edge to its ``opponent_value`` from ``state``, which is ``teams`` plus a ``value`` column."""
        salt_expr = "explode(sequence(0, salts - 1)) as salt"
        opponent_values = state.selectExpr(
            "node as opponent_node", salt_expr, "value as opponent_value"
        )
        return self.by_opponent.join(opponent_values, SALTED_OPPONENT_KEYS, "left")

    def __enter__(self) -> "Graph":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.by_opponent.unpersist()
        self._discard()

    def _discard(self) -> None:
        self._pairings.discard()
        self._teams.discard()
