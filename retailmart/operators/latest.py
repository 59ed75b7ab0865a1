"""Latest and top-N rows per key. Each task reduces map-side first, so hot keys add no cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.grouping import aggregate_texts, window_per


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key with the greatest ``value_cols``, compared in order, nulls lowest."""
    max_per_key = aggregate_texts(
        rows, keys, F.max(F.struct(*value_cols)).alias("_winner")
    )
    return max_per_key.select(*keys, "_winner.*")


def latest_per_key(rows: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest rows per key, including ties. Rows with a null key or time are dropped."""
    window = window_per(*keys).orderBy(F.desc(time_col))
    ranked = rows.dropna(subset=[*keys, time_col]).withColumn(
        "_rank", F.rank().over(window)
    )
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key by ``order``, numbered from 1 in ``place``."""
    row_number = F.row_number().over(window_per(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= count)
