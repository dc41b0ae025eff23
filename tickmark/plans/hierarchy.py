"""Traversal of parent-child hierarchies by pointer doubling.

Each node has one parent. A null or unknown parent ends the chain, and chains may contain cycles.
Each iteration doubles the distance covered and keeps one row per node, so a depth of d takes about
log2(d) iterations and the transitive closure is never built.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmark.plans.frames import union_all
from tickmark.plans.skew import skew_aware_join
from tickmark.plans.staging import materialize, materialize_with_metrics, release


def find_nearest_eligible_ancestor(nodes: DataFrame) -> DataFrame:
    """Find each node's nearest eligible ancestor, excluding the node itself.

    Expects `node`, `parent` and `eligible` columns. Returns `node`, `nearest` and `steps` for the
    nodes that have such an ancestor.
    """
    nodes = materialize(nodes)
    parent_pointer_cols = ["node", F.col("parent").alias("at"), F.lit(1).alias("steps")]
    resolved = nodes.filter("eligible").select(
        "node",
        F.col("node").alias("at"),
        F.lit(0).alias("steps"),
        F.lit(True).alias("arrived"),
    )
    pending = nodes.filter(~F.col("eligible")).select(
        *parent_pointer_cols, F.lit(False).alias("arrived")
    )
    pointers = resolved.unionByName(pending)
    while True:
        advanced = _jump_pointers(pending, pointers).withColumn("moved", F.lit(True))
        stale = pointers
        pointers, metrics = materialize_with_metrics(
            union_all([resolved, advanced]),
            arrivals=F.count_if(F.col("moved") & F.col("arrived")),
            walkers=F.count("moved"),
        )
        release(stale)
        resolved = pointers.filter("arrived").drop("moved")
        pending = pointers.filter(~F.col("arrived"))
        # If an iteration resolves no nodes, the remaining ones have no eligible ancestor.
        if metrics["arrivals"] in (0, metrics["walkers"]):
            break
    return (
        _jump_pointers(nodes.select(*parent_pointer_cols), resolved)
        .filter(F.col("at") != F.col("node"))
        .select("node", F.col("at").alias("nearest"), "steps")
    )


def _jump_pointers(pending: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace each pending pointer with its target's pointer, adding up the step counts."""
    next_pointers = pointers.select(
        F.col("node").alias("at"), F.struct("at", "steps", "arrived").alias("onward")
    )
    return skew_aware_join(
        pending, next_pointers, ["at"], "inner", spread_by="node"
    ).select(
        "node",
        "onward.at",
        (F.col("steps") + F.col("onward.steps")).alias("steps"),
        "onward.arrived",
    )


def sum_descendant_weights(nodes: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Sum integer weights over each node's distinct descendants, excluding the node itself.

    Expects `node`, `parent` and `weight_cols`. Returns `node` and the sums under the same names.
    """
    state = materialize(
        nodes.select(
            "node",
            F.col("parent").alias("ancestor"),
            F.col("node").alias("least"),
            F.struct(*weight_cols).alias("own"),
            *weight_cols,
        )
    )
    previous_receiver_count = None
    while True:
        stale = state
        state, metrics = materialize_with_metrics(
            _pointer_doubling_step(state, weight_cols),
            receivers=F.count_if("received"),
            unsettled=F.count_if(F.col("received") & F.col("least_fell")),
        )
        release(stale)
        # A node stops receiving weights once the jump exceeds its height, unless it is on a cycle.
        if (
            metrics["receivers"] in (0, previous_receiver_count)
            and not metrics["unsettled"]
        ):
            break
        previous_receiver_count = metrics["receivers"]

    # A node that leads into a cycle reaches all its members. Cycles are keyed by minimum node ID.
    cycle_totals = (
        state.filter(F.isnotnull("least_above"))
        .groupBy("least_above")
        .agg(*(F.sum(f"own.{weight}").alias(weight) for weight in weight_cols))
    )
    cycle_nodes = skew_aware_join(
        state.filter("received").drop(*weight_cols),
        cycle_totals,
        ["least_above"],
        spread_by="node",
    )
    return union_all([state.filter(~F.col("received")), cycle_nodes]).select(
        "node",
        *(
            (F.col(weight) - F.col(f"own.{weight}")).alias(weight)
            for weight in weight_cols
        ),
    )


def _pointer_doubling_step(state: DataFrame, weight_cols: Sequence[str]) -> DataFrame:
    """Double the jump distance from k steps to 2k.

    At distance k, `ancestor` is k steps up, the weights cover the nodes fewer than k steps down,
    and `least` is the minimum node ID fewer than k steps up.
    """
    descendant_sums = state.groupBy(F.col("ancestor").alias("node")).agg(
        F.struct(*(F.sum(weight).alias(weight) for weight in weight_cols)).alias(
            "below"
        )
    )
    ancestor_state = state.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("next_ancestor"),
        F.col("least").alias("least_above"),
    )
    return (
        skew_aware_join(
            state.drop("least_above"), ancestor_state, ["ancestor"], spread_by="node"
        )
        .join(descendant_sums, "node", "left")
        .select(
            "node",
            F.col("next_ancestor").alias("ancestor"),
            F.least("least", "least_above").alias("least"),
            "least_above",
            (F.col("least_above") < F.col("least")).alias("least_fell"),
            F.isnotnull("below").alias("received"),
            "own",
            *(
                (F.col(weight) + F.zeroifnull(f"below.{weight}")).alias(weight)
                for weight in weight_cols
            ),
        )
    )
