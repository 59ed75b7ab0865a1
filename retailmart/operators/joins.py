"""Skew-resistant joins for data where one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailmart.operators.frames import materialize

SMALL_TABLE_SETTING = "spark.retailmart.smallTableBytes"
SMALL_TABLE_BYTES = 10 * 1024 * 1024
TILE_ROWS = 500


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for ``table``, which is based on its underlying files."""
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within the broadcast threshold."""
    threshold = int(
        table.sparkSession.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES))
    )
    return estimated_bytes(table) <= threshold


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a table expected to stay small, unless it exceeds the threshold."""
    return F.broadcast(table) if is_small(table) else table


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join the potentially skewed ``rows`` to ``table``. Null keys never match.

    Spark broadcasts ``table`` if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if the join shares no shuffle with an upstream or downstream
    aggregation. Prepending a hash to the join keys forces dedicated shuffles and provides a
    numeric sort key.
    """
    for name in on:
        if rows.schema[name].dataType != table.schema[name].dataType:
            raise TypeError(f"The key {name} must have the same type on both sides")
    aliases = {name: f"_key_{name}" for name in ("_hash", *on)}
    left, right = (df.withColumn("_hash", F.xxhash64(*on)) for df in (rows, table))
    condition = F.expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        "_hash", *aliases.values()
    )


def counted(table: DataFrame, copies: str) -> DataFrame:
    """Deduplicate ``table``, storing each row's occurrence count in the column ``copies``.

    Joining to the result and weighting by ``copies`` gives the same sums as joining to the
    original table, without the join fan-out.
    """
    return table.groupBy(*table.columns).agg(F.count("*").alias(copies))


def weight(*copies: str) -> Column:
    """Return a row's multiplicity after left joins to ``counted`` tables; no match counts as 1."""
    return reduce(mul, (F.coalesce(name, F.lit(1)) for name in copies))


def prune_lookup(table: DataFrame, fact_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter a large lookup table to the keys referenced by ``fact_df``.

    One scan of the key columns usually makes the table small enough to broadcast, which avoids
    shuffling full rows of ``fact_df``. A table that is already small is returned unchanged.
    """
    if is_small(table):
        return table
    referenced_keys = materialize(fact_df.select(*on).distinct())
    return materialize(lookup(table, referenced_keys, on, "left_semi"))


def prefilter_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, plus rare false positives from hash collisions.

    When most keys are unique, counting their hashes filters them out without shuffling strings.
    """
    hashed = rows.withColumn("_digest", F.xxhash64(*keys))
    duplicate_hashes = (
        hashed.groupBy("_digest").count().where(F.col("count") > 1).drop("count")
    )
    return hashed.join(materialize(duplicate_hashes), "_digest", "left_semi").drop(
        "_digest"
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    size: str,
    spread_by: Column | str,
) -> DataFrame:
    """Run a salted many-to-many inner join that distributes a hot key's output across tasks.

    Both sides must have the column ``size``: the key's row count in ``right``, or an upper bound.
    ``right`` is salted into tiles by a hash of ``spread_by``, and each ``left`` row is replicated
    per tile. AQE cannot handle this skew because it only sees the key's small input size.
    """
    num_tiles = F.ceil(F.col(size) / TILE_ROWS)
    salted = right.withColumn("_tile", F.pmod(F.xxhash64(spread_by), num_tiles)).drop(
        size
    )
    replicated = left.withColumn(
        "_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    ).drop(size)
    return replicated.join(salted, [*on, "_tile"]).drop("_tile")
