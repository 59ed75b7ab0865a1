"""Key skew detection and aggregations that avoid an extra shuffle or a slow sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
# A key with fewer sampled rows than this is too small to cause a straggler task.
_MIN_SAMPLED_ROWS = 10
_MAX_KEY_FRACTION = 0.05


def is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key holds more than one task's share of ``df``.

    Only the key columns are read. Use this to choose between plans that give the same result.
    """
    return has_hot_key(
        df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )


def has_hot_key(key_counts: DataFrame) -> bool:
    """Run the ``is_skewed`` check on each key's ``count`` in a ``SAMPLE_FRACTION`` sample."""
    num_tasks = int(key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_count, total = key_counts.agg(F.max("count"), F.sum("count")).first()
    return bool(total) and max_count > max(
        _MIN_SAMPLED_ROWS, total * min(1 / num_tasks, _MAX_KEY_FRACTION)
    )


def aggregate_in_order(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    order: Sequence[Column | str],
    crowded: bool = True,
) -> DataFrame:
    """Aggregate by ``keys`` and sort by ``order``, which must refer to a subset of the keys.

    Set ``crowded`` for skewed keys: each task pre-aggregates its rows, which takes two shuffles.
    Otherwise rows are range-partitioned first and aggregated in place, which takes one. In both
    cases a hash of the keys breaks ties, spreading rows with equal sort keys across tasks.
    """
    sort_keys = [*order, "_hash"]
    hashed_df = df.withColumn("_hash", F.hash(*keys))
    partitioned_df = hashed_df if crowded else hashed_df.repartitionByRange(*sort_keys)
    return (
        partitioned_df.groupBy(*keys, "_hash")
        .agg(*aggregates)
        .orderBy(*sort_keys)
        .drop("_hash")
    )


def aggregate_texts(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)``, optimized for string or struct aggregates.

    Spark uses sort-based aggregation for these, which is fast only if the first key has high
    cardinality. The tenant does not, so a hash of all the keys is prepended.
    """
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def window_per(*keys: Column | str) -> WindowSpec:
    """Return a window partitioned by ``keys``. Pass them coarse to fine; the finest sorts first."""
    return Window.partitionBy(*reversed(keys))
