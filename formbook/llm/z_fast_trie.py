"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) over keys represented by their prefix signatures.

A compacted node covers the depth interval of one edge. It is indexed by its handle: the signature at
the interval's two-fattest depth, the one with the most trailing zero bits. A search always probes the
two-fattest depth of the remaining interval, so it finds a key's exit node in a logarithmic number of
probes, regardless of the number of nodes on the path.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field

# Element i is the signature of the prefix of length i, starting with the empty prefix.
Key = Sequence[Hashable]


def two_fattest(low: int, high: int) -> int:
    """Return the integer in ``(low, high]`` with the most trailing zero bits."""
    return high & -1 << (low ^ high).bit_length() - 1


@dataclass(eq=False, slots=True)
class Node:
    """The prefixes of ``key`` with lengths in ``(top, bottom]``. Children are keyed by their first signature."""

    key: Key
    top: int
    bottom: int
    parent: "Node | None" = None
    children: dict[Hashable, "Node"] = field(default_factory=dict)

    def agreement(self, key: Key) -> int:
        """Return the length of the longest common prefix of this node and a key that reaches it."""
        depths = range(min(self.bottom + 1, len(key)))
        return (
            bisect_left(
                depths, True, self.top, key=lambda depth: key[depth] != self.key[depth]
            )
            - 1
        )


class ZFastTrie:
    """A compacted trie with a node at every branch point and at the end of every key."""

    def __init__(self, root_signature: Hashable):
        self.root = Node([root_signature], 0, 0)
        self.handles: dict[Hashable, Node] = {}

    def exit(self, key: Key) -> tuple[Node, int]:
        """Find the node and depth at which the key ends or leaves the trie, using fat binary search."""
        node, max_depth = self.root, len(key) - 1
        while node.bottom < max_depth:
            probe_depth = two_fattest(node.bottom, max_depth)
            if matched_node := self.handles.get(key[probe_depth]):
                node = matched_node
            else:
                max_depth = probe_depth - 1
        # If the key diverges above the exit node's handle, the search stops at the parent.
        if node.bottom + 1 < len(key):
            node = node.children.get(key[node.bottom + 1], node)
        return node, node.agreement(key)

    def insert(self, keys: Sequence[Key]) -> None:
        """Insert keys in batches: find all exit points in the current trie, then insert one key per new branch.

        A branch's remaining keys are deferred to the next batch. If the keys are sorted, inserting the median
        at least halves the number of keys per branch.
        """
        while keys:
            keys_by_exit, keys_by_branch = defaultdict(list), defaultdict(list)
            for key in keys:
                keys_by_exit[self.exit(key)].append(key)
            # A split node keeps its lower part, so splitting top-down keeps its exit points valid.
            for node, depth in sorted(
                keys_by_exit, key=lambda exit_point: exit_point[1]
            ):
                parent = node if depth == node.bottom else self._split(node, depth)
                for key in keys_by_exit[node, depth]:
                    if depth + 1 < len(key):
                        keys_by_branch[parent, key[depth + 1]].append(key)
            for (parent, _), branch_keys in keys_by_branch.items():
                key = branch_keys.pop(len(branch_keys) // 2)
                self._attach(Node(key, parent.bottom, len(key) - 1), parent)
            keys = [
                key for branch_keys in keys_by_branch.values() for key in branch_keys
            ]

    def bottom_up(self) -> list[Node]:
        """Return all non-root nodes, with children before their parents."""
        return sorted(self.handles.values(), key=lambda node: -node.bottom)

    def _split(self, node: Node, depth: int) -> Node:
        new_parent = Node(node.key, node.top, depth)
        self._attach(new_parent, node.parent)
        # One of the two nodes reuses the old handle, so no stale entry remains.
        node.top = depth
        self._attach(node, new_parent)
        return new_parent

    def _attach(self, node: Node, parent: Node) -> None:
        node.parent = parent
        parent.children[node.key[node.top + 1]] = node
        self.handles[node.key[two_fattest(node.top, node.bottom)]] = node
