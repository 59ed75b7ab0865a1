"""Staging of multi-tenant tables partitioned by tenant, for single-tenant queries."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import DataFrame

from retailmart.attempts import JOB_ERRORS, run_concurrently
from retailmart.sources.tables import Tables
from retailmart.storage import ScratchFolder, child_path


@contextmanager
def split_by_tenant(
    tables: Tables, names: Collection[str], tenants: Collection[str]
) -> Iterator[Tables]:
    """Yield ``tables`` with those in ``names`` replaced by temporary tenant-partitioned copies.

    Each source table is scanned once, and single-tenant queries then read only their own partition.
    Staging is skipped if a table is already partitioned by tenant or only one tenant is requested.
    """
    spark = tables.spark
    scratch = ScratchFolder(tables.spark, "by-tenant")

    def stage_table(name: str) -> dict[str, DataFrame]:
        # Defer errors so that an unreadable table fails only the datasets that use it.
        with suppress(*JOB_ERRORS):
            df = tables.only(tenants).stored(name)
            staging_path = child_path(scratch.path, name)
            if len(tenants) > 1 and not any(
                "/tenant=" in file for file in df.inputFiles()[:1]
            ):
                df.write.partitionBy("tenant").parquet(staging_path)
                return {
                    name: spark.read.schema(df.schema)
                    .parquet(staging_path)
                    .select(*df.columns)
                }
        return {}

    try:
        staging_results = run_concurrently(spark, stage_table, names)
        yield tables.replacing(
            **{name: df for result in staging_results for name, df in result.items()}
        )
    finally:
        scratch.discard()
