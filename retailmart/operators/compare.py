"""Checksums and keyed diffs for comparing two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def row_checksum(schema: StructType) -> Column:
    """Return a row hash whose sum fingerprints a table regardless of row order or partitioning.

    Spark's hash skips nulls, so each value is preceded by a null flag; otherwise a value moved to
    an adjacent null column would go undetected. A sum, unlike XOR, also detects duplicate rows.
    """
    hash_inputs = []
    for field in schema:
        quoted = "`" + field.name.replace("`", "``") + "`"
        hashable = (
            f"to_json({quoted})" if "map<" in field.dataType.simpleString() else quoted
        )
        hash_inputs += [f"{quoted} IS NULL", hashable]
    return F.expr(f"CAST(xxhash64({', '.join(hash_inputs)}) AS DECIMAL(28, 0))")


def keyed_diff(old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys with their old and new values.

    Each input must have one row per key. Key matching is null-safe.
    """
    value_cols = [name for name in old_df.columns if name not in keys]

    def to_structs(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            F.struct(*keys).alias("key"), F.struct(*value_cols).alias(side)
        )

    before, after = F.col("old"), F.col("new")
    kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    diff_cols = [
        F.col(side)[c].alias(f"{side}_{c}")
        for c in value_cols
        for side in ("old", "new")
    ]
    return (
        to_structs(old_df, "old")
        .join(to_structs(new_df, "new"), "key", "full")
        .where(~before.eqNullSafe(after))
        .select("key.*", kind.alias("change_kind"), *diff_cols)
    )
