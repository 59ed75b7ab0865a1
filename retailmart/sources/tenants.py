"""Tenant configuration: the enabled tenants and their buckets."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from retailmart.operators.frames import from_records
from retailmart.sources.schemas import get_table_schema
from retailmart.sources.tables import Tables, table_path


class TenantError(ValueError):
    """Raised when the configuration does not allow the requested tenants or bucket."""


@dataclass(frozen=True)
class TenantConfig:
    """Maps each enabled tenant to its bucket."""

    buckets: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return sorted(self.buckets)

    def select(self, requested: Iterable[str] | None = None) -> list[str]:
        """Return the requested tenants, or all tenants by default.

        Names must match exactly, and the selection must not be empty.
        """
        selected = self.names if requested is None else sorted(set(requested))
        unknown = [name for name in selected if name not in self.buckets]
        if unknown:
            raise TenantError(
                f"Not configured: {', '.join(unknown)}. Available: {', '.join(self.names)}"
            )
        if not selected:
            raise TenantError("The list of tenants is empty")
        return selected

    def own_bucket(self, tenant: str, bucket: str | None = None) -> str:
        """Return ``bucket`` or the tenant's configured bucket. Raise if another tenant uses it."""
        self.select([tenant])
        bucket = bucket or self.buckets[tenant]
        conflicts = [
            name
            for name in self.names
            if name != tenant and self.buckets[name] == bucket
        ]
        if conflicts:
            raise TenantError(
                f"{tenant} would share bucket {bucket} with {', '.join(conflicts)}"
            )
        return bucket


def read_tenant_config(tables: Tables) -> TenantConfig:
    """Load the configuration, which has one row per source database."""
    enabled = tables.stored("tenants").where("enabled").collect()
    return TenantConfig(
        {row.tenant: row.bucket_name or default_bucket(row.tenant) for row in enabled}
    )


def write_tenant_config(
    spark: SparkSession, folder: str, buckets: Mapping[str, str | None]
) -> None:
    """Overwrite a source folder's enabled tenants. A bucket of ``None`` selects the default."""
    records = [
        {"tenant": name, "enabled": True, "bucket_name": buckets[name]}
        for name in buckets
    ]
    config_df = from_records(spark, records, get_table_schema("tenants")).coalesce(1)
    config_df.write.mode("overwrite").parquet(table_path(folder, "tenants"))


def default_bucket(tenant: str) -> str:
    """Derive the bucket name for a tenant that has none configured."""
    return tenant.lower().replace("_", "-")


def collect_tenants(df: DataFrame) -> list[str]:
    """Collect the distinct tenants in ``df``; there is at most one per source database."""
    return sorted(row.tenant for row in df.select("tenant").distinct().collect())
