"""All chat turns in these tests are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formbook.llm.jobs import describe_trie, shared_openings
from formbook.llm.prefix_trie import PrefixTrie
from formbook.llm.z_fast_trie import ZFastTrie, two_fattest
from formbook.workspace import create_literal_df
from tests.llm.made_up import EDGE_CASE_TEXTS, book, read_rows, add_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
STRING_STRATEGY = st.lists(st.sampled_from(["a", "b", "aaaaa"]), max_size=9).map(
    "".join
)


def reference_conversations(rows):
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def reference_trie_nodes(conversations):
    """Compute the expected ``describe_trie`` rows by enumerating every prefix of every conversation."""
    members = defaultdict(list)
    totals = defaultdict(lambda: [0, 0, 0])
    for conv_id in sorted(
        conversations, key=lambda conv_id: (conv_id is None, conv_id)
    ):
        for depth in range(len(conversations[conv_id]) + 1):
            members[tuple(conversations[conv_id][:depth])].append(conv_id)
    rows = []
    for prefix in sorted(members, key=len, reverse=True):
        ids, (children, leaves, saved) = members[prefix], totals[prefix]
        leaves, saved = leaves or 1, saved + (len(ids) - 1) * len(
            prefix[-1][1] if prefix else ""
        )
        ends = ",".join(
            str(cid)
            for cid in ids
            if cid is not None and len(conversations[cid]) == len(prefix)
        )
        parent = members[prefix[:-1]][0] if prefix else None
        rows.append(
            (
                ids[0],
                len(prefix),
                parent,
                len(ids),
                children,
                leaves,
                saved,
                sha256(ends.encode()).hexdigest(),
            )
        )
        totals[prefix[:-1]] = [
            sum(pair) for pair in zip(totals[prefix[:-1]], (1, leaves, saved))
        ]
    return sorted(rows, key=str)


def collect_sorted_nodes(nodes_df):
    return sorted(map(tuple, nodes_df.collect()), key=str)


def get_prefixes(text):
    return [text[:depth] for depth in range(len(text) + 1)]


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for upper in range(1, 70):
        for lower in range(upper):
            assert two_fattest(lower, upper) == max(
                range(lower + 1, upper + 1), key=lambda n: n & -n
            )


@given(st.lists(STRING_STRATEGY), st.lists(STRING_STRATEGY), st.lists(STRING_STRATEGY))
@settings(deadline=None, database=None, max_examples=300)
def test_trie_is_compact_and_finds_exit_node_for_any_key(
    first_batch, second_batch, queries
):
    trie = ZFastTrie("")
    stored = ["", *first_batch, *second_batch]
    for batch in (first_batch, second_batch):
        trie.insert([get_prefixes(text) for text in batch])
    common_prefixes = {
        commonprefix([left, right]) for left in stored for right in stored
    }
    assert sorted(node.key[node.bottom] for node in trie.bottom_up()) == sorted(
        common_prefixes - {""}
    )
    for text in stored + queries:
        node, depth = trie.exit(get_prefixes(text))
        assert depth == max(len(commonprefix([text, key])) for key in stored)
        assert node.key[depth] == text[:depth] and (
            node.top < depth <= node.bottom or node is trie.root
        )


def test_search_uses_logarithmic_number_of_handle_lookups():
    class RecordingDict(dict):
        def get(self, handle):
            lookups.append(handle)
            return super().get(handle)

    trie, lookups = ZFastTrie(""), []
    trie.insert([get_prefixes("a" * depth + "b") for depth in range(500)])
    trie.handles = RecordingDict(trie.handles)
    assert trie.exit(get_prefixes("a" * 437 + "c" * 70))[1] == 437
    assert len(lookups) <= 9


@pytest.mark.parametrize(("leg_turns", "block_turns"), [(1024, 1 << 15), (3, 10)])
def test_edge_case_rows_build_same_trie_regardless_of_partitioning(
    cramped, leg_turns, block_turns
):
    rng = random.Random(1)
    roles = ["user", "assistant", None]
    rows = [
        (
            conv_id,
            turn,
            roles[turn % 2],
            rng.choices(["yes", "nö", "😀😀😀😀"], [12, 2, 1])[0],
        )
        for conv_id in range(-50, 250)
        for turn in range(rng.randint(1, 12))
    ]
    rows += [
        (*map(rng.choice, ([300, 301, None], [0, 1, None], roles)), text)
        for text in EDGE_CASE_TEXTS * 2
    ]
    rows += [
        (conv_id, turn // 3, "user", "again")
        for conv_id in (350, 400)
        for turn in range(conv_id - 100)
    ]
    rows += [
        (500, 0, "user", book()),
        (501, 0, "user", book()),
        (502, 0, "user", f"{book()}!"),
    ]
    rows += [(503, 0, "use", "ryes")]
    turns_df = add_conflicting_columns(
        create_literal_df(cramped, rng.sample(rows, len(rows)), TURNS_SCHEMA),
        "depth",
        "digest",
        "node",
    )
    members_df = create_literal_df(
        cramped, [(-60,), (-60,), (7,), (900,)], "conv_id int"
    )
    trie = PrefixTrie(turns_df, members_df, leg_turns, block_turns)

    conversations = reference_conversations(rows) | {-60: [], 900: []}
    assert collect_sorted_nodes(describe_trie(trie)) == reference_trie_nodes(
        conversations
    )

    nodes = {row["node"]: row for row in trie.with_turns().toArrow().to_pylist()}
    for end in trie.ends.toArrow().to_pylist():
        turns, node = [], nodes[end["node"]]
        while node["parent"]:
            turns = [(node["role"], node["text"]), *turns]
            node = nodes[node["parent"]]
        assert turns == conversations.pop(end["conv_id"])
    assert not conversations


def test_handles_skew_from_duplicate_conversations_and_shared_prefix(spark):
    rows = [(conv_id, 0, "system", "Be brief.") for conv_id in range(15_000)]
    rows += [
        (conv_id, 1, "user", str(conv_id * (conv_id % 3 == 0)))
        for conv_id in range(15_000)
    ]
    trie = PrefixTrie(create_literal_df(spark, rows, TURNS_SCHEMA), block_turns=500)
    assert collect_sorted_nodes(describe_trie(trie)) == reference_trie_nodes(
        reference_conversations(rows)
    )


def test_empty_input_produces_no_nodes(spark):
    assert describe_trie(
        PrefixTrie(create_literal_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()


def test_shared_openings_job_returns_every_prefix(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_rows(sample_dir, "conversations")]
    assert collect_sorted_nodes(
        shared_openings(spark, sample_dir)
    ) == reference_trie_nodes(reference_conversations(rows))
