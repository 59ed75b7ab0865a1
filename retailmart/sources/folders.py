"""Sources stored as one folder per tenant: ``ROOT/TENANT/TABLE.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators.frames import from_records, union_all
from retailmart.sources.schemas import get_table_schema, without_tenant
from retailmart.sources.tables import Source, Tables, open_tables, table_path
from retailmart.sources.tenants import read_tenant_config
from retailmart.storage import child_path, exists


def open_tenant_folders(
    spark: SparkSession,
    config_source: Source,
    root: str,
    tenants: Iterable[str] | None = None,
) -> Tables:
    """Union the folders of ``tenants`` (all enabled tenants by default) into multi-tenant tables.

    ``config_source`` provides the ``tenants`` table. Folders are opened by exact path, so other
    tenants' data is neither listed nor read. A tenant without a folder contributes no rows.
    """
    config_tables = open_tables(spark, config_source)
    selected_tenants = read_tenant_config(config_tables).select(tenants)

    def read_table(table: str) -> DataFrame:
        schema = get_table_schema(table)
        paths = {
            tenant: table_path(child_path(root, tenant), table)
            for tenant in selected_tenants
        }
        reader = spark.read.schema(without_tenant(schema))
        tenant_dfs = [
            reader.parquet(path).withColumn("tenant", F.lit(tenant))
            for tenant, path in paths.items()
            if exists(spark, path)
        ]
        return union_all([from_records(spark, [], schema), *tenant_dfs])

    return Tables(spark, read_table).replacing(
        tenants=config_tables.only(selected_tenants).stored("tenants")
    )
