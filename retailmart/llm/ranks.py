"""Seeded random ordering, and row numbering within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from retailmart.operators.ordered import GroupSum, RunningSum, scan

_SLICES_PER_TASK = 2


def uniform_hash(*cols: Column | str) -> Column:
    """Hash ``cols`` to a deterministic, pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def with_random_sort_keys(df: DataFrame, seed: int) -> DataFrame:
    """Wrap each row in a ``row`` struct, adding a random sort key ``draw`` and tiebreaker ``tie``.

    Both are hashes of the row's atomic columns, so they are stable across partitioning and retries.
    """
    atomic_cols = [
        F.col("row")[field.name]
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]
    # Spark's hash skips nulls, so add null flags to distinguish which column holds a value.
    hash_inputs = [
        F.lit(seed),
        *atomic_cols,
        *(column.isNull() for column in atomic_cols),
    ]
    return df.select(F.struct("*").alias("row")).withColumns(
        {
            "draw": uniform_hash(*hash_inputs),
            "tie": F.xxhash64(F.lit("tie"), *hash_inputs),
        }
    )


def with_group_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a zero-based ``rank`` by ``order`` within each group, and the group's ``total`` row count.

    The first ``order`` column must be uniformly distributed from 0 to 1. It range-partitions each
    group into slices without sampling, and no task gets more than a few slices of a group.
    """
    num_slices = _SLICES_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    one = F.lit(1)
    slice_id = F.floor(F.col(order[0]) * num_slices)
    ranked = scan(df, by, order, slice_id, rank=RunningSum(one), total=GroupSum(one))
    return ranked.withColumn("rank", F.col("rank") - 1)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Exact integer division of non-negative numbers."""
    return F.call_function("div", dividend, F.lit(divisor))
