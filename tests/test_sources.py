"""Tests for tenant configuration and per-tenant source folders."""

from pathlib import Path

import pytest
from retailmart.sources.folders import open_tenant_folders
from retailmart.sources.tenants import TenantError, read_tenant_config
from tests.building import multiset, make_rows, values

FINDING_COLUMNS = ("snapshot", "column", "issue")


def test_tenant_config_accepts_only_exact_enabled_names(tables):
    tenant_rows = [
        {"tenant": "Big_Shop"},
        {"tenant": "B", "bucket_name": ""},
        {"tenant": "C", "bucket_name": "b"},
        {"tenant": "OFF", "enabled": False},
    ]
    config = read_tenant_config(tables(tenants=tenant_rows))
    assert config.select() == ["B", "Big_Shop", "C"]
    assert (config.own_bucket("Big_Shop"), config.own_bucket("B", "mine")) == (
        "big-shop",
        "mine",
    )
    for requested_tenants in (["OFF"], ["big_shop"], ["Big"]):
        with pytest.raises(TenantError, match="Available: B, Big_Shop, C"):
            config.select(requested_tenants)
    with pytest.raises(TenantError, match="share bucket b"):
        config.own_bucket("B")


def test_open_tenant_folders_reads_only_enabled_tenants(spark, tables, tmp_path):
    headers_df = make_rows(spark, "operation_headers", [{"empdopnums": " op 1  "}] * 2)
    headers_df.drop("tenant").write.parquet(
        str(tmp_path / "007" / "operation_headers.parquet")
    )
    # Simulate a corrupt file for a tenant whose name starts with an enabled tenant's name.
    Path(tmp_path, "0078").mkdir()
    Path(tmp_path, "0078", "operation_headers.parquet").write_text("not Parquet")
    source = open_tenant_folders(spark, tables(), str(tmp_path))
    assert values(source["operation_headers"]) == multiset(
        *[("007", " OP 1", None)] * 2
    )
    assert source["movements"].isEmpty()
    with pytest.raises(TenantError):
        open_tenant_folders(spark, tables(), str(tmp_path), ["0078"])
