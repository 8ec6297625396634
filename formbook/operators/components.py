"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook.operators.keys import lookup_join
from formbook.workspace import ScratchTable


def component_roots(edges: DataFrame) -> ScratchTable:
    """Map each ``node`` in the edge list (``node``, ``other``) to the ``root`` of its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node is replaced by the
    minimum of itself and its neighbors, under a new random ordering at every level. Each level removes
    a constant fraction of the nodes, so even a long chain takes a logarithmic number of levels. The
    first level orders by node ID, which contracts a star centered on its smallest node in one step.
    """
    return _find_roots(edges, 0)


def _find_roots(edges: DataFrame, level: int) -> ScratchTable:
    symmetric_edges = edges.selectExpr(
        "stack(2, node, other, other, node) as (node, other)"
    )
    node_key, neighbor_key = (
        f"struct(xxhash64({level}, {name}) as draw, {name} as id)"
        for name in ("node", "other")
    )
    representative_sql = (
        f"min(least({node_key}, {neighbor_key})).id"
        if level
        else "min(least(node, other))"
    )
    representatives = ScratchTable(
        symmetric_edges.groupBy("node").agg(expr(f"{representative_sql} as root"))
    )

    # Each join replaces one endpoint with its representative and swaps the endpoints.
    for _ in range(2):
        edges = lookup_join(edges, representatives.rows, ["node"], "inner").selectExpr(
            "other as node", "root as other"
        )
    remaining_edges = (
        edges.filter("node != other")
        .selectExpr("least(*) as node", "greatest(*) as other")
        .distinct()
    )
    with ScratchTable(remaining_edges) as contracted:
        if contracted.isEmpty():
            return representatives
        contracted_roots = _find_roots(contracted, level + 1)
    with representatives as representatives_df, contracted_roots as roots_df:
        resolved = lookup_join(
            representatives_df,
            roots_df.selectExpr("node as root", "root as top"),
            ["root"],
        )
        return ScratchTable(resolved.selectExpr("node", "coalesce(top, root) as root"))
