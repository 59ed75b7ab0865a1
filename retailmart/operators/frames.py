"""Helpers for creating, combining and materializing DataFrames."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from retailmart.storage import ScratchFolder, add_file, exists

_intermediates: set[ScratchFolder] = set()


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame. Missing fields are null; unknown fields are ignored."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def append_records(
    spark: SparkSession,
    path: str,
    records: Iterable[Mapping[str, Any]],
    schema: StructType,
) -> None:
    """Atomically append a few metadata records to a Parquet table without running a Spark job."""
    buffer = io.BytesIO()
    pq.write_table(pa.Table.from_pylist(list(records), to_arrow_schema(schema)), buffer)
    add_file(spark, path, ".parquet", buffer.getvalue())


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not exists(spark, path):
        return from_records(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def union_all(dfs: Iterable[DataFrame], ragged: bool = False) -> DataFrame:
    """Union one or more DataFrames by name. If ``ragged``, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=ragged), dfs)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in shared storage and read it back.

    Unlike a cache, the table survives executor loss. It also gives Spark accurate size statistics
    for planning downstream joins.
    """
    return Iteration().advance(rows)


@contextmanager
def transient(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``rows``, read them back through ``spark`` and delete the files on exit.

    A streaming micro-batch's session has adaptive query execution disabled. Reading the batch
    back through the application's session restores skew handling for downstream steps.
    """
    scratch = ScratchFolder(spark, "transient")
    try:
        rows.write.parquet(scratch.path)
        yield spark.read.schema(rows.schema).parquet(scratch.path)
    finally:
        scratch.discard()


class Iteration:
    """Checkpoints a loop's state to truncate lineage, keeping only the latest checkpoint."""

    def __init__(self) -> None:
        self._current: ScratchFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint and return the next state. The previous state cannot be read afterwards."""
        spark = rows.sparkSession
        previous, self._current = self._current, ScratchFolder(spark, "intermediate")
        _intermediates.add(self._current)
        rows.write.parquet(self._current.path)
        if previous:
            _intermediates.discard(previous)
            previous.discard()
        return spark.read.schema(rows.schema).parquet(self._current.path)


def discard_intermediates() -> None:
    """Delete this process's intermediate tables. Call only after all results are written."""
    while _intermediates:
        _intermediates.pop().discard()
