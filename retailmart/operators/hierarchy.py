"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Both operations use pointer doubling, so a chain of n edges takes about log2(n) iterations, and no
iteration holds more than one row per node. Nodes are keyed by ``by`` and ``node``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.frames import Iteration
from retailmart.operators.joins import lookup


def find_roots(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each ``node``'s ``root`` and ``depth``, given one ``parent`` per node in ``edges``.

    Both are null for a node that is on a cycle or leads into one.
    """
    iteration = Iteration()
    state = edges.select(
        *by,
        "node",
        F.col("parent").alias("reach"),
        F.lit(1).cast("long").alias("steps"),
        F.lit(False).alias("arrived"),
    )
    num_unresolved = None
    while True:
        updated = _join_ancestor_state(state.where("NOT arrived"), state, by).select(
            *by,
            "node",
            F.coalesce("ahead.reach", "reach").alias("reach"),
            (F.col("steps") + F.coalesce("ahead.steps", F.lit(0))).alias("steps"),
            F.coalesce("ahead.arrived", F.lit(True)).alias("arrived"),
        )
        state = iteration.advance(state.where("arrived").unionByName(updated))
        prev_unresolved = num_unresolved
        num_unresolved = state.where("NOT arrived").count()
        # Each iteration resolves the shallowest rooted node. No progress means only cycles remain.
        if num_unresolved in (0, prev_unresolved):
            break
    return state.select(
        *by,
        "node",
        F.when(F.col("arrived"), F.col("reach")).alias("root"),
        F.when(F.col("arrived"), F.col("steps")).alias("depth"),
    )


def family_totals(nodes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the size (``members``) and ``total`` of each ``node``'s subtree, including itself.

    ``nodes`` has one row per node, with a nullable ``parent`` and its own ``amount``. For a node on
    a cycle, the result covers every node that is on that cycle or leads into it.
    """
    iteration = Iteration()
    state = iteration.advance(
        nodes.select(
            *by,
            "node",
            "amount",
            F.col("parent").alias("reach"),
            F.lit(1).cast("long").alias("members"),
            F.col("amount").alias("total"),
            F.col("node").alias("lowest"),
        )
    )
    num_reached = None
    while True:
        state = iteration.advance(_double_subtree_sums(state, by))
        prev_reached = num_reached
        num_active, num_reached, num_unconverged = state.agg(
            F.count("reach"),
            F.count_if("reached"),
            F.count_if(F.col("reached") & F.col("lowered")),
        ).first()
        # Once the set of reached nodes stops shrinking, it contains exactly the nodes on cycles.
        if num_active == 0 or (num_reached == prev_reached and num_unconverged == 0):
            break

    rootless_nodes = state.where(F.col("reach").isNotNull())
    cycle_totals = rootless_nodes.groupBy(*by, "loop").agg(
        F.count("*").alias("members"), F.sum("amount").alias("total")
    )
    cycle_nodes = rootless_nodes.where("reached").drop("members", "total")
    tree_nodes = state.where(F.col("reach").isNull() | ~F.col("reached"))
    totals = tree_nodes.unionByName(lookup(cycle_nodes, cycle_totals, [*by, "loop"]))
    return totals.select(*by, "node", "amount", "members", "total")


def _double_subtree_sums(state: DataFrame, by: Sequence[str]) -> DataFrame:
    """Extend each node's sums from descendants fewer than n levels below it to fewer than 2n.

    ``reach`` is the ancestor n levels up, and ``lowest`` is the minimum node on the path to it.
    All nodes on a cycle converge to the same minimum, which serves as the cycle ID (``loop``).
    """
    descendant_sums = (
        state.where(F.col("reach").isNotNull())
        .groupBy(*by, F.col("reach").alias("node"))
        .agg(F.sum("members").alias("more_members"), F.sum("total").alias("more_total"))
    )
    return (
        _join_ancestor_state(state, state, by)
        .join(descendant_sums, [*by, "node"], "left")
        .select(
            *by,
            "node",
            "amount",
            F.col("ahead.reach").alias("reach"),
            F.coalesce(F.col("members") + F.col("more_members"), "members").alias(
                "members"
            ),
            F.coalesce(F.col("total") + F.col("more_total"), "total").alias("total"),
            F.least("lowest", "ahead.lowest").alias("lowest"),
            F.col("ahead.lowest").alias("loop"),
            F.col("more_members").isNotNull().alias("reached"),
            (F.col("ahead.lowest") < F.col("lowest")).alias("lowered"),
        )
    )


def _join_ancestor_state(
    df: DataFrame, state: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``ahead``, the state of each row's ``reach`` ancestor, or null if there is none."""
    value_cols = [name for name in state.columns if name not in (*by, "node")]
    ancestors = state.select(
        *by, F.col("node").alias("reach"), F.struct(*value_cols).alias("ahead")
    )
    return lookup(df, ancestors, [*by, "reach"])
