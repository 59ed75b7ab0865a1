"""Exact co-occurrence counts for frequent item pairs.

A pair that shares n baskets still shares one if each item skips its n - 1 largest. Each item
therefore defers up to that many oversized baskets. Candidate pairs are generated from the rest,
and the deferred baskets are checked only for those candidates. This avoids enumerating every pair
in a basket that contains the whole catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.operators.frames import materialize
from retailmart.operators.joins import counted, lookup, tiled_join
from retailmart.operators.latest import top_per_key

_PAIR_COLUMNS = ("item_a", "item_b", "baskets_a", "baskets_b")


def find_frequent_pairs(
    df: DataFrame, by: Sequence[str], min_support: int, basket_size_threshold: int = 200
) -> DataFrame:
    """Return the pairs that share at least ``min_support`` baskets, with ``item_a < item_b``.

    ``df`` must have distinct rows of ``by``, ``basket`` and ``item``, and is read several times.
    The result has the pair count ``together`` and the item counts ``baskets_a`` and ``baskets_b``.
    ``basket_size_threshold`` affects only the execution plan, never the result.
    """
    item_keys = [*by, "item"]
    basket_keys = [*by, "basket"]
    frequent = counted(df.select(*item_keys), "baskets").where(
        F.col("baskets") >= min_support
    )
    multi_item_baskets = counted(df.select(*basket_keys), "size").where(
        F.col("size") > 1
    )
    multi_item_rows = lookup(df, multi_item_baskets, basket_keys, "inner")
    members = materialize(lookup(multi_item_rows, frequent, item_keys, "inner"))
    oversized = members.where(F.col("size") > basket_size_threshold)
    if oversized.isEmpty():
        return _count_pairs(members, by).where(F.col("together") >= min_support)

    order = [F.desc("size"), "basket"]
    deferred = top_per_key(oversized, item_keys, order, min_support - 1).select(
        *item_keys, "basket"
    )
    pairs = materialize(
        _count_pairs(members.join(deferred, [*item_keys, "basket"], "left_anti"), by)
    )
    return (
        pairs.unionByName(_find_deferred_cooccurrences(pairs, deferred, oversized, by))
        .groupBy(*by, *_PAIR_COLUMNS)
        .agg(F.sum("together").alias("together"))
        .where(F.col("together") >= min_support)
    )


def _count_pairs(members: DataFrame, by: Sequence[str]) -> DataFrame:
    def with_suffix(suffix: str) -> DataFrame:
        return members.withColumnsRenamed(
            {name: name + suffix for name in ("item", "baskets")}
        )

    return (
        tiled_join(
            with_suffix("_a"), with_suffix("_b"), [*by, "basket"], "size", "item_b"
        )
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy(*by, *_PAIR_COLUMNS)
        .agg(F.count("*").alias("together"))
    )


def _find_deferred_cooccurrences(
    pairs: DataFrame, deferred: DataFrame, oversized: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return one row per pair and basket that contains both items but was deferred by either."""

    def match_deferred(item_col: str, other_col: str) -> DataFrame:
        other_items = oversized.select(*by, "basket", F.col("item").alias(other_col))
        candidates = lookup(
            pairs,
            deferred.withColumnRenamed("item", item_col),
            [*by, item_col],
            "inner",
        )
        return lookup(candidates, other_items, [*by, "basket", other_col], "left_semi")

    matches = (
        match_deferred("item_a", "item_b")
        .unionByName(match_deferred("item_b", "item_a"))
        .distinct()
    )
    return matches.drop("basket").withColumn("together", F.lit(1))
