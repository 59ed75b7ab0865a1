"""An exact edit-distance self-join that uses blocking to avoid comparing all pairs in a group.

Each text is split into four segments. Two edits affect at most two of them, so the other two appear
in any matching text, shifted by at most two positions. Each such pair of segments is a blocking key
that defines a bucket. Texts in an oversized bucket differ only in their remaining characters, which
must also be within two edits, so that remainder is split recursively until the buckets are small.

Each text expands to about thirty buckets, so texts are repartitioned before their keys are exploded
and then paired without another shuffle. Only groups too large for one task are exploded first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.frames import materialize, union_all
from retailmart.operators.grouping import window_per
from retailmart.operators.joins import broadcast_if_small, lookup

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = MAX_EDIT_DISTANCE + 2
_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
# Average rows per task and maximum rows from one group in a task, both before exploding.
_TASK_ROWS, _GROUP_ROWS = 50_000, 200_000


def find_similar_texts(
    rows: DataFrame, by: Sequence[str], text: str, bucket_size: int = 100
) -> DataFrame:
    """Find unique pairs of different texts within ``by`` at most ``MAX_EDIT_DISTANCE`` apart.

    Returns ``by``, ``text_a``, ``text_b`` and ``distance``. ``bucket_size`` affects only how the
    work is partitioned, never the result.
    """
    texts = materialize(rows.select(*by, F.col(text).alias("text")).dropna().distinct())
    # The anchor is a pair's shorter text. Rows probe for anchors ``excess`` characters shorter.
    length_diffs = F.sequence(
        F.lit(0), F.least(F.lit(MAX_EDIT_DISTANCE), F.length("text"))
    )
    probes = texts.withColumn("excess", F.explode(length_diffs)).withColumns(
        {
            "bucket": F.xxhash64(*by, F.length("text") - F.col("excess")),
            "rest": F.col("text"),
            "anchor": F.col("excess") == 0,
        }
    )
    unshifted = _layouts_to_array([(*pair, 0, 0) for pair in _SEGMENT_PAIRS])
    shifted = F.array(
        *(
            _layouts_to_array(_enumerate_segment_layouts(diff))
            for diff in range(MAX_EDIT_DISTANCE + 1)
        )
    )
    layouts = shifted[F.col("excess")]

    matches = []
    while True:
        anchors = _explode_blocking_keys(probes.where("anchor"), unshifted).where(
            "divisible"
        )
        oversized = _find_oversized_buckets(anchors, bucket_size)
        finished = oversized.isEmpty()
        for subset, pair_fn in _split_by_join_strategy(probes):
            exploded = _explode_blocking_keys(subset, layouts)
            eligible = (
                exploded
                if finished
                else lookup(exploded, oversized, ["bucket"], "left_anti")
            )
            matches.append(_filter_by_edit_distance(pair_fn(eligible, by), by))
        if finished:
            return union_all(matches).distinct()
        probes = materialize(
            lookup(
                _explode_blocking_keys(probes, layouts),
                oversized,
                ["bucket"],
                "left_semi",
            )
        )


def _find_oversized_buckets(rows: DataFrame, size: int) -> DataFrame:
    """Return the buckets with more than ``size`` rows."""
    oversized = rows.groupBy("bucket").count().where(F.col("count") > size)
    return broadcast_if_small(materialize(oversized.select("bucket")))


def _split_by_join_strategy(
    probes: DataFrame,
) -> list[tuple[DataFrame, Callable[..., DataFrame]]]:
    """Split ``probes`` into subsets, each with the function that pairs its rows with anchors.

    A bucket that fits in one task is kept in a single partition as a ``group``. The partition count
    scales with the row count so that each task can sort its exploded rows in memory.
    """
    num_rows = probes.count()
    num_tasks = max(
        probes.sparkSession.sparkContext.defaultParallelism, num_rows // _TASK_ROWS
    )
    grouped = probes.withColumn("group", F.col("bucket"))
    if (
        num_rows <= _GROUP_ROWS
        or (oversized := _find_oversized_buckets(probes, _GROUP_ROWS)).isEmpty()
    ):
        return [(grouped.repartition(num_tasks, "group"), _pair_within_partition)]
    small, large = (
        lookup(grouped, oversized, ["bucket"], how)
        for how in ("left_anti", "left_semi")
    )
    return [
        (small.repartition(num_tasks, "group"), _pair_within_partition),
        (large, _pair_by_join),
    ]


def _enumerate_segment_layouts(length_diff: int) -> list[tuple[int, int, int, int]]:
    """List the unedited segment pairs and possible shifts in a text ``length_diff`` longer."""
    layouts = []
    shifts = range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)
    for (first, second), shift_1, shift_2 in product(_SEGMENT_PAIRS, shifts, shifts):
        length_deltas = (shift_1, shift_2 - shift_1, length_diff - shift_2)
        gap_segments = (first, second - first - 1, _NUM_SEGMENTS - 1 - second)
        is_feasible = all(
            count or not delta for count, delta in zip(gap_segments, length_deltas)
        )
        if is_feasible and sum(map(abs, length_deltas)) <= MAX_EDIT_DISTANCE:
            layouts.append((first, second, shift_1, shift_2))
    return layouts


def _layouts_to_array(layouts: list[tuple[int, int, int, int]]) -> Column:
    fields = "first int, second int, shift_1 int, shift_2 int"
    return F.expr(
        f"CAST(array({', '.join(map(str, layouts))}) AS ARRAY<STRUCT<{fields}>>)"
    )


def _explode_blocking_keys(rows: DataFrame, layouts: Column) -> DataFrame:
    """Emit one row per layout, moving its two segments from ``rest`` into the bucket key."""
    remainder = F.col("rest")
    anchor_length = F.length(remainder) - F.col("excess")
    start_1, end_1, start_2, end_2 = (
        ((F.col(segment) + offset) * anchor_length / _NUM_SEGMENTS).cast("int")
        + F.col(shift)
        for segment, shift in (("first", "shift_1"), ("second", "shift_2"))
        for offset in (0, 1)
    )

    def substr(start: Column, end: Column) -> Column:
        return remainder.substr(start + 1, end - start)

    segments = (substr(start_1, end_1), substr(start_2, end_2))
    gaps = (
        substr(F.lit(0), start_1),
        substr(end_1, start_2),
        substr(end_2, F.length(remainder)),
    )
    return (
        rows.select("*", F.inline(layouts))
        .where((start_1 >= 0) & (end_1 <= start_2) & (end_2 <= F.length(remainder)))
        .withColumn(
            "bucket", F.xxhash64("bucket", anchor_length, "first", "second", *segments)
        )
        .withColumn("rest", F.concat(*gaps))
        .withColumn("divisible", anchor_length >= _NUM_SEGMENTS)
        .withColumn("anchor", F.expr("anchor AND shift_1 = 0 AND shift_2 = 0"))
        .drop("first", "second", "shift_1", "shift_2")
    )


def _pair_within_partition(cuts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair each row with every anchor in its bucket (``text_a``), within its group's partition."""
    anchors = F.collect_list(F.when(F.col("anchor"), F.col("text")))
    with_anchors = cuts.withColumn(
        "anchors", anchors.over(window_per(*by, "group", "bucket"))
    )
    return with_anchors.withColumn("text_a", F.explode("anchors"))


def _pair_by_join(cuts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pair each row with every anchor in its bucket (``text_a``), using a distributed join."""
    anchors = cuts.where("anchor").select(*by, "bucket", F.col("text").alias("text_a"))
    return lookup(cuts, anchors, [*by, "bucket"], "inner")


def _filter_by_edit_distance(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep the candidate pairs with an edit distance from 1 to ``MAX_EDIT_DISTANCE``."""
    return (
        candidates.withColumnRenamed("text", "text_b")
        .where((F.col("excess") > 0) | (F.col("text_a") < F.col("text_b")))
        .withColumn("distance", F.levenshtein("text_a", "text_b", MAX_EDIT_DISTANCE))
        .where(F.col("distance") > 0)
        .select(*by, "text_a", "text_b", "distance")
    )
