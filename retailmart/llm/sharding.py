"""Stratified sharding: each shard has the same source proportions as the full corpus.

Each source's rows are put in a seeded random order and spaced evenly from 0 to 1. Sorting all rows
by that fractional rank interleaves the sources, so any contiguous range matches the source mixture,
and the shards are equal-sized ranges. Only DataFrame functions are used, and both rankings are
computed in slices, so a source of any size is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailmart.llm.corpus import source_key, flatten_row_struct
from retailmart.llm.ranks import (
    uniform_hash,
    with_group_rank,
    integer_divide,
    with_random_sort_keys,
)
from retailmart.llm.workspace import stored


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    ``docs`` must have a ``source`` column. Shard row counts differ by at most one, so some shards
    are empty if there are fewer rows than shards. A null source is treated as its own source, and
    rows have equal weight whether their text is null, empty or long. Duplicate rows each get their
    own slot. The result depends on the rows and the seed, not on input order or partitioning.
    Existing ``shard`` and ``slot`` columns are replaced, and other columns pass through. Empty
    input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = (
        with_random_sort_keys(docs, seed)
        .select("*", "row.source")
        .withColumn("source", source_key())
    )
    # Give each source its own random offset, or small sources would all cluster in the middle.
    fractional_rank = (F.col("rank") + uniform_hash(F.lit(seed), "source")) / F.col(
        "total"
    )
    ranked = with_group_rank(keyed, ["source"], ["draw", "tie"]).select(
        "row", "source", fractional_rank.alias("fraction")
    )
    interleaved = with_group_rank(stored(ranked), [], ["fraction", "source"])
    shard = integer_divide(F.col("rank") * num_shards, F.col("total"))
    first_rank = integer_divide(shard * F.col("total") + num_shards - 1, num_shards)
    return flatten_row_struct(
        interleaved, shard=shard.cast("int"), slot=F.col("rank") - first_rank
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory as ``shard=N`` partitions; file names sort in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
