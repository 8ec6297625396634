"""Detect communities (``circle``) of teams that mostly play each other and assign them to size-bounded blocks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from formbook import settings
from formbook.operators.components import component_roots
from formbook.operators.keys import lookup_join
from formbook.ratings.graph import SALTED_OPPONENT_KEYS, Graph
from formbook.workspace import ScratchTable

# Merge a community with another if at least this fraction of its pairings link to it.
CLOSE_LINK_THRESHOLD = 0.06


def assign_blocks(graph: Graph, num_blocks: int, *column_exprs: str) -> ScratchTable:
    """Return each ``node`` with its team's SQL ``column_exprs`` and its assigned block (``home``; null for hubs).

    Closely linked communities share a block if they fit in one. An oversized community is hash-partitioned by node.
    """
    if num_blocks == 1:
        return ScratchTable(
            graph.teams.selectExpr(
                "node", *column_exprs, "if(salts = 1, 0, null) as home"
            )
        )
    max_rows = settings.get_block_rows(graph.teams.sparkSession)
    with (
        ScratchTable(_detect_communities(graph)) as communities,
        ScratchTable(_count_community_links(graph, communities)) as links,
        ScratchTable(
            links.groupBy("circle").agg(expr("sum(pairings) as size"))
        ) as sizes,
        component_roots(_find_close_communities(links, sizes)) as roots,
    ):
        components = sizes.join(
            roots.withColumnRenamed("node", "circle"), "circle", "left"
        ).selectExpr("circle", "size", "coalesce(root, circle) as root")
        sized_components = lookup_join(
            components,
            components.groupBy("root").agg(expr("sum(size) as total")),
            ["root"],
        )
        group_expr = f"case when total <= {max_rows} then root when size <= {max_rows} then circle end as together"
        node_groups = lookup_join(
            communities, sized_components.selectExpr("circle", group_expr), ["circle"]
        )
        block_expr = f"if(salts = 1, pmod(hash(coalesce(together, node)), {num_blocks}), null) as home"
        return ScratchTable(
            graph.teams.join(node_groups, "node", "left").selectExpr(
                "node", *column_exprs, block_expr
            )
        )


def _detect_communities(graph: Graph) -> DataFrame:
    """Run label propagation: each team takes its neighborhood's maximum label, then its opponents' most frequent one."""
    max_label = expr("max(greatest(hash(opponent_node), hash(own_node))) as circle")
    labels = (
        graph.by_opponent.filter("own_salts = 1 and opponent_salts = 1")
        .groupBy(*SALTED_OPPONENT_KEYS)
        .agg(max_label)
    )
    label_counts = _count_node_community_pairings(
        graph, labels.withColumnRenamed("opponent_node", "node")
    )
    return label_counts.groupBy("node").agg(
        expr("max_by(other, shiftleft(pairings, 32) + other) as circle")
    )


def _count_node_community_pairings(graph: Graph, communities: DataFrame) -> DataFrame:
    """Count ``pairings`` per node and opponent community (``other``), excluding hubs, which would link them all."""
    labeled_edges = graph.facing(
        communities.selectExpr("node", "1L as salts", "circle as value")
    )
    neighbor_labels = labeled_edges.filter(
        "own_salts = 1 and opponent_salts = 1"
    ).selectExpr("own_node as node", "opponent_value as other")
    return (
        neighbor_labels.repartition("node")
        .groupBy("node", "other")
        .agg(expr("count(1) as pairings"))
    )


def _count_community_links(graph: Graph, communities: DataFrame) -> DataFrame:
    node_links = _count_node_community_pairings(graph, communities).join(
        communities, "node"
    )
    return node_links.groupBy("circle", "other").agg(expr("sum(pairings) as pairings"))


def _find_close_communities(links: DataFrame, sizes: DataFrame) -> DataFrame:
    close_links = lookup_join(links, sizes, ["circle"]).filter(
        f"circle != other and pairings >= {CLOSE_LINK_THRESHOLD} * size"
    )
    return close_links.selectExpr("circle as node", "other")
