"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, long chains collapse in a logarithmic number of iterations, and a node's neighbours are
only ever aggregated, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.frames import Iteration
from retailmart.operators.joins import lookup


def connected_components(
    edges: DataFrame, by: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node connected to it within ``by``.

    Each component's minimum node is omitted from the result, as are isolated nodes.
    """
    iteration = Iteration()
    current_edges = iteration.advance(
        edges.where(F.col(src) != F.col(dst))
        .select(*by, F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while not _has_converged(current_edges, by):
        current_edges = iteration.advance(
            _small_star(_large_star(current_edges, by), by)
        )
    return current_edges.select(
        *by, F.col("high").alias("node"), F.col("low").alias("component")
    )


def _with_min_neighbour(
    edges: DataFrame, by: Sequence[str], endpoint: str
) -> DataFrame:
    min_df = edges.groupBy(*by, F.col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return lookup(edges, min_df, [*by, endpoint])


def _large_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = _with_min_neighbour(edges, by, "low")
    return joined_df.select(
        *by, "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = _with_min_neighbour(edges, by, "high")
    return joined_df.select(
        *by, new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every node that points to a smaller node appears in exactly one edge."""
    endpoints = edges.unpivot(list(by), ["high", "low"], "end", "node").groupBy(
        *by, "node"
    )
    is_unconverged = (F.count_if(F.col("end") == "high") > 0) & (F.count("*") > 1)
    return endpoints.agg(is_unconverged.alias("tangled")).where("tangled").isEmpty()
