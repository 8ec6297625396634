"""Build a prefix trie of conversations to find shared prefixes and measure the savings from prefix caching.

The build shuffles no text, and each task holds only a bounded part of the trie:

1. Hash each turn. The cumulative XOR of the hashes up to a turn is the signature of that prefix.
2. Split conversations into segments of bounded length ("legs"; most have only one) and deduplicate the legs.
3. Range-partition and sort the legs, insert each block of them into a z-fast trie, and expand its edges.
4. Overlap each block with the previous one by one leg, to identify the nodes that earlier blocks have counted.
   Only these boundary nodes need further aggregation; all others are final when their task emits them.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby
from operator import itemgetter, xor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, coalesce, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from formbook import settings
from formbook.llm.text import batch_by_size, iter_rows
from formbook.llm.z_fast_trie import ZFastTrie
from formbook.operators.keys import lookup_join
from formbook.operators.timeline import Timeline
from formbook.workspace import ScratchTable, as_struct_type, materialize

_SIGNATURE_BYTES = 16
_SIGNATURE_HALVES = ("high", "low")

_NODE_SCHEMA = """node binary, parent binary, conv_id long, depth long, parent_conv_id long,
    n_convs long, n_children long, n_leaves long, saved_chars long"""
_PARTIAL_NODE_SCHEMA = f"{_NODE_SCHEMA}, on_seam boolean"


class PrefixTrie:
    """A trie with one node per distinct prefix of turns in ``conversations``, rooted at the empty prefix.

    Every row (``conv_id``, ``turn``, ``role``, ``text``) is a turn, including duplicates; other columns are
    ignored. Turns are ordered by ``turn`` (nulls first), with ties broken by role, the first 64 characters and
    hash. A null role or text is treated as empty, and turns are equal if their roles and full texts match.
    Rows with a null id form one conversation, whose id sorts last. Ids that appear only in ``members`` are
    conversations with no turns. If there are no conversations, the trie has no nodes.

    ``leg_turns`` and ``block_turns`` limit how much a task holds in memory and do not affect the result.
    """

    def __init__(
        self,
        conversations: DataFrame,
        members: DataFrame | None = None,
        leg_turns: int = 1024,
        block_turns: int = 1 << 15,
    ):
        self._leg_turns = leg_turns
        self._block_turns = block_turns
        self._turns = conversations.selectExpr(
            "bigint(conv_id) as conv_id",
            "turn",
            "coalesce(string(role), '') as role",
            "coalesce(string(text), '') as text",
        ).withColumn("digest", expr("unhex(md5(length(role) || ':' || role || text))"))
        meta_cols = (
            "length(text) as chars",
            "left(text, 64) as opening",
            "monotonically_increasing_id() as row_id",
        )
        with ScratchTable(
            self._turns.selectExpr("* except (text)", *meta_cols)
        ) as turns:
            self._legs = materialize(_legs(turns, members, leg_turns))

    @cached_property
    def nodes(self) -> DataFrame:
        """One row per ``node`` with its ``parent``, ``depth``, and the minimum ``conv_id`` of both node and parent.

        ``n_convs`` counts the conversations with this prefix, ``n_children`` the node's children, and ``n_leaves``
        the leaves of its subtree. ``saved_chars`` counts the code points saved by computing each subtree turn once.
        """
        with ScratchTable(
            self._partial_nodes(self._with_totals_below(self._legs))
        ) as partial:
            # A continuation leg's root is the previous leg's last node, so only its children are still uncounted.
            include = "parent is not null or depth = 0"
            sums = (
                f"sum(if({include}, {name}, 0)) as {name}"
                for name in ("n_convs", "n_leaves", "saved_chars")
            )
            mins = (
                f"min({name}) as {name}"
                for name in ("parent", "conv_id", "parent_conv_id")
            )
            agg_exprs = *mins, "sum(n_children) as n_children", *sums
            boundary = (
                partial.where("on_seam")
                .groupBy("node", "depth")
                .agg(*map(expr, agg_exprs))
            )
            parents = boundary.selectExpr("node as parent", "conv_id as least_at_seam")
            nodes = lookup_join(
                partial.where("not on_seam").drop("on_seam").unionByName(boundary),
                parents,
                ["parent"],
            )
            nodes = nodes.withColumn(
                "parent_conv_id", coalesce("least_at_seam", "parent_conv_id")
            )
            return materialize(nodes.select(*as_struct_type(_NODE_SCHEMA).names))

    @property
    def ends(self) -> DataFrame:
        """The terminal ``node`` of each ``conv_id``."""
        return self._legs.where("is_last").select("conv_id", "node")

    def with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        positions = self._legs.selectExpr(
            "conv_id", "top", "posexplode(digests) as (step, digest)"
        )
        positions = positions.selectExpr(
            "struct(conv_id, top + step + 1 as depth) as place", "digest"
        )
        nodes = self.nodes.selectExpr("*", "struct(conv_id, depth) as place").join(
            positions, "place", "left"
        )
        turns = self._turns.select("digest", "role", "text").distinct()
        return lookup_join(nodes, turns, ["digest"]).select(
            *self.nodes.columns, "role", "text"
        )

    def _with_totals_below(self, legs: DataFrame) -> DataFrame:
        """Add each leg's descendant totals, attributing each subtrie to its minimum ``conv_id`` so it counts once."""
        zero_filled = legs.selectExpr("*", "0L as leaves_below", "0L as saved_below")
        if (continuations := zero_filled.where("top > 0")).isEmpty():
            return zero_filled
        roots = (
            self._partial_nodes(continuations)
            .where("parent is null")
            .groupBy("node", "depth")
        )
        subtotals = roots.agg(
            expr(
                f"struct(min(conv_id) as conv_id, depth - {self._leg_turns} as top) as leg"
            ),
            expr("sum(n_leaves) - 1 as leaves"),
            expr("sum(saved_chars) as saved"),
        )
        window = "over (partition by conv_id order by top desc)"
        totals = (
            f"coalesce(sum({name}) {window}, 0) as {name}_below"
            for name in ("leaves", "saved")
        )
        keyed = legs.selectExpr("*", "struct(conv_id, top) as leg")
        return keyed.join(
            subtotals.select("leg", "leaves", "saved"), "leg", "left"
        ).selectExpr(*legs.columns, *totals)

    def _partial_nodes(self, legs: DataFrame) -> DataFrame:
        """Build a trie for each block and return its nodes with partial, per-block aggregates."""
        leg_turns = self._leg_turns
        block_turns = self._block_turns
        schema = to_arrow_schema(as_struct_type(_PARTIAL_NODE_SCHEMA))

        def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, shard in groupby(iter_rows(batches), itemgetter("shard")):
                overlap = []
                for block in batch_by_size(
                    shard, lambda leg: 1 + len(leg["chars"]), block_turns
                ):
                    yield pa.record_batch(
                        [*zip(*_expand_partial_nodes([*overlap, *block], leg_turns))],
                        schema=schema,
                    )
                    overlap = [block[-1] | {"is_fence": True}]

        return _shard_with_overlap(legs).mapInArrow(build_nodes, _PARTIAL_NODE_SCHEMA)


def _signature_sql(template: str) -> str:
    """Build the SQL for a hex-encoded signature by applying ``template`` to each of its halves."""
    return " || ".join(
        f"lpad(hex({template.format(name)}), 16, '0')" for name in _SIGNATURE_HALVES
    )


def _legs(turns: DataFrame, members: DataFrame | None, leg_turns: int) -> DataFrame:
    """Return each leg's start depth (``top``), last ``node``, and ``path`` (start signature plus turn hashes)."""
    timeline = Timeline(
        turns, ["conv_id"], ["turn", "role", "opening", "digest", "row_id"]
    )
    hashed = timeline.running({"depth": ("sum", "1")}).selectExpr(
        "*",
        *(f"xxhash64('{name}', depth, digest) as {name}" for name in _SIGNATURE_HALVES),
    )
    legs = hashed.groupBy(
        "conv_id", expr(f"(depth - 1) div {leg_turns:d} * {leg_turns:d} as top")
    ).agg(
        expr(
            f"sort_array(collect_list(struct(depth, {_signature_sql('{}')} as step, digest, chars))) as turns"
        ),
        *(bit_xor(name).alias(name) for name in _SIGNATURE_HALVES),
    )
    if members is not None:
        empty_convs = members.selectExpr("bigint(conv_id) as conv_id").subtract(
            turns.select("conv_id").distinct()
        )
        legs = legs.union(
            empty_convs.selectExpr("conv_id", "0L", "array()", "0L", "0L")
        )
    window = "over (partition by conv_id order by top)"
    return legs.selectExpr(
        "conv_id",
        "top",
        f"unhex({_signature_sql(f'{{0}} ^ bit_xor({{0}}) {window}')} || array_join(turns.step, '')) as path",
        "turns.chars as chars",
        "turns.digest as digests",
        f"unhex({_signature_sql(f'bit_xor({{}}) {window}')}) as node",
        f"lead(top) {window} is null as is_last",
    )


def _shard_with_overlap(legs: DataFrame) -> DataFrame:
    """Range-partition distinct legs into sorted shards, each starting with the prior shard's last (``is_fence``)."""
    conv_aggs = "min(conv_id) as conv_id", "count(1) as n_convs"
    descendant_aggs = "sum(leaves_below) as leaves", "sum(saved_below) as saved"
    distinct = legs.groupBy("path", "top", "chars").agg(
        *map(expr, conv_aggs + descendant_aggs)
    )
    num_shards = settings.get_shuffle_partitions(legs.sparkSession)
    sharded = materialize(
        distinct.repartitionByRange(num_shards, "path").withColumn(
            "shard", spark_partition_id()
        )
    )
    # The unpartitioned window is safe: it sees only one row per shard.
    last_legs = sharded.groupBy("shard").agg(
        expr("max(struct(path, top, chars)) as leg")
    )
    overlaps = last_legs.selectExpr(
        "lead(shard) over (order by shard) as shard", "leg.*", "true as is_fence"
    )
    with_overlap = sharded.unionByName(
        overlaps.where("shard is not null"), allowMissingColumns=True
    )
    return with_overlap.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "path"
    )


@dataclass(slots=True)
class _Subtree:
    """Aggregates over the legs below a node.

    ``inherited`` is set if they include the previous block's overlap leg, ``open`` if they include this block's last.
    """

    least: float = math.inf
    n_convs: int = 0
    leaves: int = 0
    saved: int = 0
    inherited: bool = False
    open: bool = False

    @classmethod
    def of(cls, leg: dict, is_last: bool) -> "_Subtree":
        if leg["is_fence"]:
            return cls(inherited=True)
        min_conv_id = math.inf if leg["conv_id"] is None else leg["conv_id"]
        return cls(
            min_conv_id, leg["n_convs"], leg["leaves"], leg["saved"], open=is_last
        )

    @property
    def conv_id(self) -> int | None:
        return None if self.least == math.inf else self.least

    @property
    def sparing(self) -> int:
        """The number of conversations that reuse this prefix: all but the first, which may be in an earlier block."""
        return self.n_convs - (not self.inherited)

    def add(self, other: "_Subtree", edge_chars: int = 0) -> None:
        self.least = min(self.least, other.least)
        self.n_convs += other.n_convs
        self.leaves += other.leaves
        self.saved += other.saved + other.sparing * edge_chars
        self.inherited |= other.inherited
        self.open |= other.open


def _trie_key(path: bytes) -> list[bytes | None]:
    """Return a leg's node signatures after a ``None`` sentinel, the common root of legs with different start nodes."""
    hashes = (
        int.from_bytes(path[i : i + _SIGNATURE_BYTES])
        for i in range(0, len(path), _SIGNATURE_BYTES)
    )
    return [
        None,
        *(
            signature.to_bytes(_SIGNATURE_BYTES)
            for signature in accumulate(hashes, xor)
        ),
    ]


def _expand_partial_nodes(legs: Sequence[dict], leg_turns: int) -> Iterator[tuple]:
    """Yield ``_PARTIAL_NODE_SCHEMA`` rows for a block of sorted legs, with counts as increments to earlier blocks."""
    keys = [_trie_key(leg["path"]) for leg in legs]
    trie = ZFastTrie(None)
    trie.insert(keys)
    end_legs = {key[-1]: leg for key, leg in zip(keys, legs)}
    nodes = trie.bottom_up()
    subtrees = defaultdict(_Subtree)
    # The first two entries of a key (sentinel and start node) do not correspond to turns of the leg.
    chars = {end: [0, 0, *leg["chars"]] for end, leg in end_legs.items()}

    for node in nodes:
        if leg := end_legs.get(node.key[node.bottom]):
            subtrees[node].add(_Subtree.of(leg, leg is legs[-1]))
        subtrees[node].leaves += not node.children
        subtrees[node.parent].add(
            subtrees[node], sum(chars[node.key[-1]][node.top + 1 : node.bottom + 1])
        )
    del subtrees[trie.root]

    for node in nodes:
        subtree = subtrees[node]
        start_depth = end_legs[node.key[-1]]["top"]
        saved_chars = subtree.saved
        n_children = sum(
            not subtrees[child].inherited for child in node.children.values()
        )
        for i in range(node.bottom, node.top, -1):
            saved_chars += subtree.sparing * chars[node.key[-1]][i]
            parent_subtree = subtree if i > node.top + 1 else subtrees[node.parent]
            node_fields = (
                node.key[i],
                node.key[i - 1],
                subtree.conv_id,
                start_depth + i - 1,
                parent_subtree.conv_id,
            )
            on_edge = subtree.inherited or subtree.open or (i - 1) % leg_turns == 0
            yield *node_fields, subtree.n_convs, n_children, subtree.leaves - subtree.inherited, saved_chars, on_edge
            n_children = int(not subtree.inherited)
