"""Per-tenant snapshots, each stored in a ``tenant=NAME`` partition and overwritten in full."""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailmart import storage
from retailmart.attempts import run_concurrently
from retailmart.operators.frames import from_records
from retailmart.sources.schemas import without_tenant

# Each file is copied or sent by a single task, so file size must stay bounded as the table grows.
MAX_ROWS_PER_FILE = 1_000_000

_PARTITION_PREFIX = "tenant="
# Characters that Spark percent-encodes in partition folder names.
_CHARS_TO_ESCAPE = re.compile(r"""["#%'*/:=?\[\\\]^{\x01-\x1f\x7f]""")


def partition_path(folder: str, **values: str) -> str:
    """Build the Hive-style path that Spark uses for the given partition values."""
    for column, value in values.items():
        folder += f"/{column}=" + _CHARS_TO_ESCAPE.sub(
            lambda match: f"%{ord(match.group()):02X}", value
        )
    return folder


def snapshot_path(folder: str, tenant: str) -> str:
    """Return the path of a tenant's snapshot under ``folder``."""
    return partition_path(folder, tenant=tenant)


def list_stored_tenants(spark: SparkSession, folder: str) -> list[str]:
    """List the tenants that have a snapshot in ``folder``."""
    if not storage.exists(spark, folder):
        return []
    names = (entry.name for entry in storage.list_folder(spark, folder))
    return [
        unquote(name.removeprefix(_PARTITION_PREFIX))
        for name in names
        if name.startswith(_PARTITION_PREFIX)
    ]


def write_snapshots(
    rows: DataFrame,
    folder: str,
    tenants: Collection[str] | None = None,
    keep: Collection[str] = (),
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the snapshots of ``tenants`` (all by default), except those in ``keep``.

    A single job writes all tenants, with one task per partition of ``rows``. Existing files stay
    in place until every task has succeeded. A tenant with no rows gets an empty snapshot that
    preserves the schema, so its stale rows are not mistaken for current data.
    """
    spark = rows.sparkSession

    def build_writer(df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(file_format).option(
            "maxRecordsPerFile", MAX_ROWS_PER_FILE
        )
        return writer.options(**(options or {})).mode("overwrite")

    def get_version(tenant: str) -> str | None:
        """Identify the snapshot version by one part file, as file names are unique per write."""
        return storage.first_match(spark, f"{snapshot_path(folder, tenant)}/part-*")

    def write_empty(tenant: str) -> None:
        empty_df = from_records(spark, [], without_tenant(rows.schema))
        build_writer(empty_df).save(snapshot_path(folder, tenant))

    if tenants is not None:
        rows = rows.where(F.col("tenant").isin(list(tenants)))
    if keep:
        rows = rows.where(~F.col("tenant").isin(list(keep)))
    expected_tenants = (
        list_stored_tenants(spark, folder) if tenants is None else tenants
    )
    old_versions = {
        tenant: get_version(tenant) for tenant in expected_tenants if tenant not in keep
    }
    build_writer(rows).partitionBy("tenant").option(
        "partitionOverwriteMode", "dynamic"
    ).save(folder)
    run_concurrently(
        spark,
        write_empty,
        [
            tenant
            for tenant in old_versions
            if get_version(tenant) == old_versions[tenant]
        ],
    )


def read_snapshots(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read all snapshots in ``folder``, keeping ``tenant`` a string even if it looks numeric."""
    reader = spark.read.format(file_format).options(**(options or {}))
    file_schema = without_tenant(
        reader.load(folder).schema if schema is None else schema
    )
    read_schema = StructType(
        [StructField("tenant", StringType()), *file_schema]
    ).toNullable()
    return reader.schema(read_schema).load(folder).to(read_schema)


def count_snapshot_rows(
    spark: SparkSession, folder: str, tenants: Collection[str]
) -> dict[str, int]:
    """Count the rows in each given tenant's Parquet snapshot, reading only the file footers."""
    if not tenants:
        return {}
    paths = [snapshot_path(folder, tenant) for tenant in tenants]
    snapshots = (
        spark.read.schema("tenant string").option("basePath", folder).parquet(*paths)
    )
    return dict.fromkeys(tenants, 0) | dict(
        snapshots.groupBy("tenant").count().collect()
    )
