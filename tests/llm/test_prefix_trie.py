"""Tests for the prefix trie on synthetic conversations, against a dict-based reference."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from tests.builders import tuples
from tests.llm.corpus import with_clashing_columns
from tickmark.llm.prefix_trie import build_prefix_trie
from tickmark.llm.spilling_queue import SpillingQueue
from tickmark.llm.summaries import summarize_prefix_savings

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
METRIC_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes".split()
)


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        ids, child_stats = ids_by_prefix[prefix], children[prefix]
        n_leaves = sum(n_leaves for n_leaves, _ in child_stats) or 1
        saved_bytes = sum(saved_bytes for _, saved_bytes in child_stats)
        parent_id = None
        if prefix:
            saved_bytes += (len(ids) - 1) * len(prefix[-1][1].encode())
            children[prefix[:-1]].append((n_leaves, saved_bytes))
            parent_id = ids_by_prefix[prefix[:-1]][0]
        terminal_ids = ",".join(
            str(cid) for cid in ids if len(conversations[cid]) == len(prefix)
        )
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.add(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(child_stats),
                n_leaves,
                saved_bytes,
                digest,
            )
        )
    return rows


def build_input_dfs(spark, conversations: dict[int, list[tuple[str, str]]]) -> tuple:
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return spark.createDataFrame(rows, TURNS_SCHEMA).coalesce(2), ids_df.coalesce(1)


def random_conversations(count: int) -> dict:
    rng = random.Random(count)
    turns = [("user", "héllo"), ("user", "bye"), ("assistant", "bye"), ("", "userbye")]
    ids = rng.sample(range(-50, 10**6), count)
    return {
        conv_id: rng.choices(turns, [9, 2, 1, 1], k=rng.randrange(9)) for conv_id in ids
    }


def test_nodes_match_reference_trie(spark):
    conversations = random_conversations(12_000)
    assert tuples(
        summarize_prefix_savings(*build_input_dfs(spark, conversations))
    ) == reference_trie(conversations)


def test_matches_reference_with_many_tiers_hot_keys_and_queue_spills(stressed):
    conversations = random_conversations(150)
    long_conv = [("user", f"turn {i}") for i in range(900)]
    conversations |= {-70: long_conv, -60: [*long_conv[:800], ("user", "other")]}
    nodes = build_prefix_trie(
        *build_input_dfs(stressed, conversations), tier_bits=2, queue_capacity=1
    ).nodes
    assert tuples(nodes, *METRIC_COLUMNS) == {
        row[:-1] for row in reference_trie(conversations)
    }
    assert tuples(nodes.select("parent").distinct()) - tuples(nodes, "node") == {
        (None,)
    }


def test_handles_nulls_duplicate_rows_long_texts_and_clashing_columns(spark):
    long_text = "é" * 1_000_000
    rows = [
        *[
            (1, 0, "user", long_text),
            (1, None, None, None),
            (1, 5, "a", "b"),
            (1, 5, "a", "b"),
        ],
        *[(2, -1, "", ""), (2, 7, "user", long_text), (2, 8, "a", "b")],
        (None, 0, "user", "of no conversation"),
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows, TURNS_SCHEMA), "depth", "node", "size"
    )
    prefix = [("", ""), ("user", long_text), ("a", "b")]
    assert tuples(summarize_prefix_savings(turns_df)) == reference_trie(
        {1: [*prefix, ("a", "b")], 2: prefix}
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    nodes = build_prefix_trie(spark.createDataFrame(rows, TURNS_SCHEMA)).nodes
    assert tuples(nodes, "depth", "n_convs") == {(0, 2), (1, 2), (2, 2)}


@pytest.mark.parametrize("conversations", [{}, {10: [], 9: []}])
def test_handles_empty_turns(spark, conversations):
    assert tuples(
        summarize_prefix_savings(*build_input_dfs(spark, conversations))
    ) == reference_trie(conversations)


@pytest.mark.parametrize("capacity", [1, 40, 10_000])
def test_queue_spills_to_disk_and_pops_in_priority_order(tmp_path, capacity):
    rng = random.Random(0)
    queue = SpillingQueue(capacity, tmp_path.as_uri())
    reference_heap = []
    for _ in range(5_000):
        if rng.random() < 0.75:
            queue.push(item := (rng.randrange(300), b"node"))
            heapq.heappush(reference_heap, item)
        else:
            assert (
                queue.peek()
                == queue.pop()
                == (heapq.heappop(reference_heap) if reference_heap else None)
            )
    assert (0 < len(list(tmp_path.iterdir())) <= 32) == (capacity < len(reference_heap))
    assert list(iter(queue.pop, None)) == sorted(reference_heap)
    assert not list(tmp_path.iterdir())
