"""Parquet tables that are updated incrementally by rewriting only the affected partitions.

Each partition is double-buffered in two folders, ``part=P/side=0`` and ``side=1``. Changes are
written to the inactive sides and become visible once a small commit file references them. Readers
see the previous version until then, and an interrupted write leaves either the old version or the
new one. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart import storage
from retailmart.operators.frames import from_records
from retailmart.operators.joins import broadcast_if_small
from retailmart.sinks.snapshots import partition_path

# Reduces existing rows and their changes to the merged rows. It must not leave a partition empty.
Combine = Callable[[DataFrame], DataFrame]


def by_month(time_col: str) -> Column:
    """Return a ``yyyyMM`` partition key. Rows with a null timestamp go to partition 0."""
    return F.coalesce(F.year(time_col) * 100 + F.month(time_col), F.lit(0))


def by_hash(keys: Sequence[str], partitions: int) -> Column:
    """Return a hash partition key. Its definition must not change for the table's lifetime."""
    return F.pmod(F.xxhash64(*keys), F.lit(partitions))


def within_tenant(partition: Column) -> Column:
    """Prefix ``partition`` with the tenant, so changes never rewrite another tenant's files."""
    return F.concat_ws("-", "tenant", partition)


@dataclass(frozen=True)
class Commit:
    """A table version: the active side of each partition, plus writer metadata in ``notes``."""

    number: int = 0
    sides: Mapping[str, int] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, table_path: str) -> Commit:
        """Load the latest commit, ignoring files left incomplete by an interrupted write."""
        commits = [cls()]
        for path in (cls._file(table_path, 0), cls._file(table_path, 1)):
            if storage.exists(spark, path):
                with suppress(json.JSONDecodeError):
                    commits.append(cls(**json.loads(storage.read_file(spark, path))))
        return max(commits, key=lambda commit: commit.number)

    def store(self, spark: SparkSession, table_path: str) -> None:
        """Publish this commit, alternating between two files to keep the previous one intact."""
        storage.write_file(
            spark,
            self._file(table_path, self.number),
            json.dumps(asdict(self)).encode(),
        )

    def folders(
        self, table_path: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the active data paths for ``partitions``, or for all partitions by default."""
        return [
            partition_path(table_path, part=part, side=str(side))
            for part, side in self.sides.items()
            if partitions is None or part in partitions
        ]

    @staticmethod
    def _file(table_path: str, commit_number: int) -> str:
        return f"{table_path}/_commit-{commit_number % 2}.json"


def read_committed(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table's committed rows. Reading its folder directly would include stale rows."""
    paths = Commit.load(spark, table_path).folders(table_path)
    if not paths:
        raise FileNotFoundError(f"No rows have been committed to {table_path}")
    return spark.read.parquet(*paths)


@dataclass(frozen=True, eq=False)
class PartitionedTable:
    """A Parquet table partitioned by the ``partition`` expression."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: Column

    def last_commit(self) -> Commit:
        """Return the latest commit; its number is 0 if the table has never been written."""
        return Commit.load(self.spark, self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read ``partitions``, or all by default. A table that has never been written is empty."""
        paths = self.last_commit().folders(self.path, partitions)
        if not paths:
            return from_records(self.spark, [], self.schema.toNullable())
        return self.spark.read.schema(self.schema).parquet(*paths)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [
            str(part) for (part,) in rows.select(self.partition).distinct().collect()
        ]

    def merge(
        self, changes: DataFrame, keys: Sequence[str], combine: Combine, **notes: Any
    ) -> None:
        """Merge ``changes`` with the existing rows that match on ``keys``, using ``combine``.

        ``changes`` is evaluated multiple times. Unmatched rows in the affected partitions pass
        through without re-aggregation. The rebalance hint splits a large partition's changes
        across tasks and coalesces a small partition's changes into one file.
        """
        affected_partitions = self.partitions_of(changes)
        existing_df = self.read(affected_partitions)
        # Joining on hashes is null-safe, and a collision only sends an extra row through combine.
        key_hashes = broadcast_if_small(
            changes.select(F.xxhash64(*keys).alias("_changed")).distinct()
        )
        matched_df, unmatched_df = (
            existing_df.join(
                key_hashes, F.xxhash64(*keys) == F.col("_changed"), join_type
            )
            for join_type in ("left_semi", "left_anti")
        )
        merged_df = combine(matched_df.unionByName(changes, allowMissingColumns=True))
        rebalanced_df = merged_df.withColumn("part", self.partition).hint(
            "rebalance", "part"
        )
        self.replace(
            unmatched_df.unionByName(rebalanced_df.select(*unmatched_df.columns)),
            affected_partitions,
            **notes,
        )

    def replace(
        self, rows: DataFrame, partitions: Collection[str], **notes: Any
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, and store ``notes`` in the same commit.

        ``partitions`` must exactly match the partition values of ``rows``.
        """
        previous_commit = self.last_commit()
        target_sides = {
            part: 1 - previous_commit.sides.get(part, 1) for part in partitions
        }
        if target_sides:
            side = (
                F.col("part")
                .isin([part for part in target_sides if target_sides[part]])
                .cast("int")
            )
            (
                rows.select(
                    *self.schema.names, self.partition.cast("string").alias("part")
                )
                .withColumn("side", side)
                .write.partitionBy("part", "side")
                .option("partitionOverwriteMode", "dynamic")
                .mode("overwrite")
                .parquet(self.path)
            )
        Commit(
            previous_commit.number + 1, {**previous_commit.sides, **target_sides}, notes
        ).store(self.spark, self.path)
