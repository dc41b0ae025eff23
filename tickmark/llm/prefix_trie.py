"""Conversation prefix trie, with the bytes saved per subtree by deduplicating shared turns.

Subtree totals are computed by time-forward processing (Chiang et al., "External-memory graph
algorithms", 1995). Spark sorts each shard's nodes in reverse level order, and a task scans them
once, sending each node's totals to its parent through a priority queue that spills to disk.

Two techniques keep shards small regardless of the shape of the trie:

- Path compression merges consecutive nodes with the same members into one *branch*, processed as a
  single node. Totals along it are derived by subtraction, so long conversations stay cheap.
- Branches are grouped into *tiers* by member count. Connected branches in a tier share one shard
  and have fewer than 2 ** `tier_bits` leaves. The lowest tier contains nearly all branches. The
  totals of each tier's shard roots are aggregated by parent and propagated to the tiers above.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmark.llm.rows import text_or_empty
from tickmark.llm.spilling_queue import SpillingQueue
from tickmark.llm.tasks import map_partitions
from tickmark.plans.frames import union_all
from tickmark.plans.ordering import (
    WindowMeasure,
    add_window_measures,
    next_row,
    running_total,
)
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
    new_staging_path,
)

TIER_BITS = 6
QUEUE_CAPACITY = 1 << 18

_HASH_LANES = ("high", "low")
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_bytes")
_IDS_PER_CHUNK = 1 << 10


class Trie(NamedTuple):
    """The nodes of a trie and the terminal node of each conversation."""

    nodes: DataFrame
    """`node` and `parent` (128-bit digests), `depth`, `conv_id` and `parent_conv_id` (their minimum
    member ids), `n_convs`, `n_children`, and the subtree totals `n_leaves` and `saved_bytes`."""
    ends: DataFrame
    """`node` and `conv_id`."""


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tier_bits: int = TIER_BITS,
    queue_capacity: int = QUEUE_CAPACITY,
) -> Trie:
    """Build a prefix trie from `conv_id`, `turn`, `role`, `text` rows; other columns are ignored.

    Each distinct prefix of turns (role and text) is a node, with the empty prefix as the root. A
    node's members are the conversations that start with that prefix, and it saves the UTF-8 size of
    its last text times (members - 1). `conversations` may supply extra ids that have no turns.

    A null role or text is treated as empty, and a null turn sorts first. Turns with the same number,
    including duplicate rows, are all retained and ordered by digest. Rows with a null `conv_id` are
    dropped. Input with no conversations produces no nodes. Texts of any length are hashed map-side
    and never shuffled.
    """
    if tier_bits < 1 or queue_capacity < 1:
        raise ValueError("tier_bits and queue_capacity must be positive")
    steps = materialize_with_cleanup(
        turns.sparkSession, partial(_steps, turns, conversations)
    )
    nodes = materialize_with_cleanup(
        turns.sparkSession, partial(_build_nodes, steps, tier_bits, queue_capacity)
    )
    return Trie(nodes, steps.filter("is_last").select("node", "conv_id"))


def compute_terminal_digests(trie: Trie) -> DataFrame:
    """Return, per `node`, the `sha256` of the sorted, comma-separated conversation ids ending there.

    SHA-256 is inherently sequential, so the ids are sorted and serialised in balanced range
    partitions, and only the resulting text chunks are streamed through the hash.
    """
    sort_keys = ["node", "conv_id"]
    sorted_ends = trie.ends.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    chunks = map_partitions(
        sorted_ends, _chunk_ids, "node binary, first long, ids binary"
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "first")
    return map_partitions(sorted_chunks, _hash_chunks, "node binary, sha256 string")


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per node on each conversation's path, with the cumulative text bytes."""
    role = text_or_empty("role")
    text = text_or_empty()
    hashed_turns = materialize(
        turns.select(
            "conv_id",
            "turn",
            F.unhex(
                F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
            ).alias("said"),
            F.octet_length(text).alias("size"),
        )
    )
    conv_ids = union_all(
        df.select("conv_id") for df in (hashed_turns, conversations) if df is not None
    )
    rows = union_all([hashed_turns, conv_ids.distinct()]).filter(F.isnotnull("conv_id"))
    rows = rows.withColumn("is_turn", F.isnotnull("said").cast("int")).fillna(
        {"size": 0}
    )
    totals = {"depth": running_total("is_turn"), "bytes": running_total("size")}
    with_depth = materialize(
        add_window_measures(rows, ["conv_id"], ["is_turn", "turn", "said"], **totals)
    )

    # A node's digest is the XOR of its turn hashes, so it can be computed in slices and merged.
    turn_hashes = {
        lane: F.xxhash64(F.lit(lane), "depth", "said") for lane in _HASH_LANES
    }
    running_xors = {
        lane: _running_xor(turn_hash) for lane, turn_hash in turn_hashes.items()
    }
    parent = _lanes_to_digest(
        *(F.col(lane).bitwiseXOR(turn_hash) for lane, turn_hash in turn_hashes.items())
    )
    return add_window_measures(
        with_depth, ["conv_id"], ["depth"], below=next_row("depth"), **running_xors
    ).select(
        *("conv_id", "depth", "bytes"),
        (F.col("bytes") - F.col("size")).alias("bytes_above"),
        _lanes_to_digest(*map(F.col, _HASH_LANES)).alias("node"),
        F.when(F.col("depth") > 0, parent).alias("parent"),
        F.isnull("below").alias("is_last"),
    )


def _running_xor(value: Column) -> WindowMeasure:
    start = Window.unboundedPreceding
    return WindowMeasure(
        within=lambda window: F.bit_xor(value).over(
            window.rowsBetween(start, Window.currentRow)
        ),
        summary=F.bit_xor(value),
        across=lambda summary, window: F.bit_xor(summary).over(
            window.rowsBetween(start, -1)
        ),
        combine=lambda local, carry: local.bitwiseXOR(F.coalesce(carry, F.lit(0))),
    )


def _lanes_to_digest(*lanes: Column) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(lane), 16, "0") for lane in lanes)))


def _build_nodes(steps: DataFrame, tier_bits: int, queue_capacity: int) -> DataFrame:
    nodes = materialize(
        steps.groupBy("node", "parent", "depth", "bytes", "bytes_above").agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
        )
    )
    branches, metrics = materialize_with_metrics(
        _assign_shards(_compress_paths(nodes, tier_bits), steps),
        tiers=F.collect_set("tier"),
    )
    totals = _compute_subtree_totals(
        branches, sorted(metrics["tiers"]) or [0], queue_capacity
    )
    branch_struct = F.struct("depth", "top", "parent_conv_id", *_TOTAL_COLUMNS).alias(
        "branch"
    )
    join_keys = ["conv_id", "n_convs"]
    branch_totals = materialize(
        branches.join(totals, "node").select(*join_keys, branch_struct)
    )
    return skew_aware_join(
        nodes, branch_totals, join_keys, "inner", spread_by="depth"
    ).selectExpr(
        *("node", "parent", "depth", "conv_id"),
        "if(depth = branch.top.depth, branch.parent_conv_id, conv_id) AS parent_conv_id",
        "n_convs",
        "if(depth = branch.depth, branch.n_children, 1) AS n_children",
        "branch.n_leaves",
        "branch.saved_bytes - (n_convs - 1) * (bytes_above - branch.top.bytes_above) saved_bytes",
    )


def _compress_paths(nodes: DataFrame, tier_bits: int) -> DataFrame:
    """Merge nodes with the same members into branches, each keyed by its deepest `node`."""
    return materialize(
        nodes.groupBy("conv_id", "n_convs")
        .agg(
            F.min(F.struct("depth", "parent", "bytes_above")).alias("top"),
            F.max(F.struct("depth", "node", "bytes")).alias("bottom"),
        )
        .select("conv_id", "n_convs", "top", "top.parent", "bottom.*")
        .withColumn("tier", F.expr(f"(length(bin(n_convs)) - 1) div {tier_bits}"))
    )


def _assign_shards(branches: DataFrame, steps: DataFrame) -> DataFrame:
    """Assign connected branches in a tier the same `shard`: the top branch's minimum member id."""
    shared_branches = branches.filter(F.col("n_convs") > 1).selectExpr(
        "node", "conv_id AS least", "tier"
    )
    memberships = skew_aware_join(
        steps.select("conv_id", "node"),
        shared_branches,
        ["node"],
        "inner",
        spread_by="conv_id",
    )
    shards = memberships.groupBy("conv_id", "tier").agg(F.min("least").alias("shard"))
    parents = shared_branches.toDF("parent", "parent_conv_id", "parent_tier")
    return (
        skew_aware_join(branches, parents, ["parent"], spread_by="conv_id")
        .join(shards, ["conv_id", "tier"], "left")
        .withColumn("shard", F.coalesce("shard", "conv_id"))
        .withColumn("is_shard_root", ~F.equal_null("tier", "parent_tier"))
    )


def _compute_subtree_totals(
    branches: DataFrame, tiers: list[int], queue_capacity: int
) -> DataFrame:
    """Process the tiers bottom-up and return each `node` with its subtree totals."""
    propagate = partial(
        _propagate_totals, queue_capacity, new_staging_path(branches.sparkSession)
    )
    schema = f"node binary, sent_to binary, {', '.join(f'{name} long' for name in _TOTAL_COLUMNS)}"
    tier_totals = []
    for tier in tiers:
        tier_df = branches.filter(F.col("tier") == tier)
        if tier_totals:
            roots = union_all(tier_totals).filter(F.isnotnull("sent_to"))
            sums = F.array(F.count("*"), F.sum("n_leaves"), F.sum("saved_bytes")).alias(
                "received"
            )
            tier_df = tier_df.join(
                roots.groupBy(F.col("sent_to").alias("node")).agg(sums), "node", "left"
            )
        in_reverse_level_order = (
            tier_df.repartition("shard")
            .sortWithinPartitions(F.desc("depth"), "node")
            .selectExpr(
                *(
                    "depth",
                    "node",
                    "top.depth - 1 AS parent_depth",
                    "parent",
                    "is_shard_root",
                ),
                "(n_convs - 1) * (bytes - top.bytes_above) AS saved_here",
                "received" if tier_totals else "array(0, 0, 0) AS received",
            )
        )
        tier_totals.append(
            materialize(map_partitions(in_reverse_level_order, propagate, schema))
        )
    return union_all(tier_totals)


def _propagate_totals(
    capacity: int, spill_folder: str, branches: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield each branch's subtree totals. For shard roots, `sent_to` is the parent to add them to."""
    queue = SpillingQueue(capacity, spill_folder)
    for (
        depth,
        node,
        parent_depth,
        parent,
        is_shard_root,
        branch_saved,
        lower_tier_totals,
    ) in branches:
        children, leaves, saved = lower_tier_totals or (0, 0, 0)
        while (message := queue.peek()) and message[:2] == (-depth, node):
            *_, child_leaves, child_saved = queue.pop()
            children = children + 1
            leaves = leaves + child_leaves
            saved = saved + child_saved
        totals = leaves or 1, saved + branch_saved
        if not is_shard_root:
            queue.push((-parent_depth, parent, *totals))
        yield node, parent if is_shard_root else None, children, *totals


def _chunk_ids(ends: Iterator[tuple]) -> Iterator[tuple]:
    for node, members in groupby(ends, itemgetter(0)):
        for ids in batched(map(itemgetter(1), members), _IDS_PER_CHUNK):
            yield node, ids[0], ",".join(map(str, ids)).encode()


def _hash_chunks(pieces: Iterator[tuple]) -> Iterator[tuple]:
    for node, node_chunks in groupby(pieces, itemgetter(0)):
        digest = sha256()
        for index, (*_, ids) in enumerate(node_chunks):
            digest.update(b"," + ids if index else ids)
        yield node, digest.hexdigest()
