"""Pack document chunks ("pieces") into training sequences using non-negative least squares.

Spark computes a histogram of piece sizes, ``packing_plan`` converts it into packing patterns, and
Spark assigns each piece to a pattern slot by its rank within its size bucket. The histogram and the
patterns are bounded by the number of size buckets, regardless of the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailmart.llm.corpus import flatten_row_struct
from retailmart.llm.packing_plan import PackingPattern, plan_patterns
from retailmart.llm.ranks import with_group_rank, integer_divide, with_random_sort_keys
from retailmart.llm.workspace import stored
from retailmart.operators.frames import from_records

_PLACEMENT_SCHEMA = (
    "size long, first_rank long, last_rank long, first_sequence long, per_sequence long"
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    max_depth: int = 3,
    sizes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have a ``length`` column. Sequences are numbered from 0, hold at most
    ``capacity`` tokens and have no gaps between pieces. For planning, lengths are rounded up into
    at most ``sizes`` buckets, and the fitted combinations contain up to ``max_depth`` pieces.
    ``seed`` determines which pieces from each bucket are packed together.

    A length that is null, below 1 or above the capacity gets a null sequence and offset. Duplicate
    rows each get their own slot. Existing ``sequence_id`` and ``offset`` columns are replaced, and
    other columns pass through. Empty input returns an empty result.
    """
    bucket_width = -(-capacity // sizes)
    max_size = capacity // bucket_width
    length = F.col("row.length").cast("long")
    size = F.when(
        length.between(1, capacity),
        F.least(F.ceil(length / bucket_width), F.lit(max_size)),
    )
    bucketed = stored(
        with_random_sort_keys(pieces, seed).withColumn("size", size.otherwise(0))
    )

    histogram = np.zeros(max_size + 1, np.int64)
    for piece_size, count in (
        bucketed.where("size > 0").groupBy("size").count().collect()
    ):
        histogram[piece_size] = count
    placements = from_records(
        pieces.sparkSession,
        _places(plan_patterns(histogram, max_depth)),
        _PLACEMENT_SCHEMA,
    )

    ranked = with_group_rank(bucketed, ["size"], ["draw", "tie"])
    in_rank_range = F.col("rank").between(F.col("first_rank"), F.col("last_rank"))
    sequence_index = integer_divide(
        F.col("rank") - F.col("first_rank"), F.col("per_sequence")
    )
    assigned = ranked.join(
        F.broadcast(placements),
        [ranked["size"] == placements["size"], in_rank_range],
        "left",
    )
    assigned = assigned.withColumn("sequence", F.col("first_sequence") + sequence_index)
    # Give each unassigned piece its own window partition.
    sequence_window = Window.partitionBy(F.coalesce("sequence", -1 - F.col("rank")))
    running_window = sequence_window.orderBy("draw", "tie", "rank").rowsBetween(
        Window.unboundedPreceding, 0
    )
    assigned_length = F.when(F.col("sequence").isNotNull(), length)
    offset = F.sum(assigned_length).over(running_window) - assigned_length
    return flatten_row_struct(assigned, sequence_id=F.col("sequence"), offset=offset)


def build_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Build each sequence's padded ``ids`` and ``piece_lengths`` from packed pieces with ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    ids = F.flatten("pieces.ids")
    return (
        packed.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.concat(ids, F.array_repeat(F.lit(pad_id), capacity - F.size(ids))).alias(
                "ids"
            ),
            F.col("pieces.length").alias("piece_lengths"),
        )
    )


def _places(patterns: Iterable[PackingPattern]) -> Iterator[dict[str, int]]:
    """Yield placement records that map each size's rank ranges to each pattern's sequences."""
    next_rank: Counter[int] = Counter()
    next_sequence_id = 0
    for piece_counts, repeats in patterns:
        for size, count in piece_counts.items():
            yield {
                "size": size,
                "first_rank": next_rank[size],
                "last_rank": next_rank[size] + count * repeats - 1,
                "first_sequence": next_sequence_id,
                "per_sequence": count,
            }
            next_rank[size] += count * repeats
        next_sequence_id += repeats
