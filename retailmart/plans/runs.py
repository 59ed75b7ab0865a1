"""Multi-tenant dataset extraction, tracked in a ledger so interrupted runs can be resumed."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.attempts import run_concurrently
from retailmart.datasets.dataset import Dataset
from retailmart.datasets.standard import standard_datasets
from retailmart.publishing.objects import Snapshot
from retailmart.sinks.ledger import Ledger, Step
from retailmart.sinks.snapshots import snapshot_path
from retailmart.sources.staging import split_by_tenant
from retailmart.sources.tables import Source, Tables, open_tables
from retailmart.sources.tenants import read_tenant_config
from retailmart.storage import child_path, work_folder


def run_all_tenants(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    datasets: Sequence[Dataset] | None = None,
    tenants: Iterable[str] | None = None,
) -> DataFrame:
    """Refresh ``datasets`` (default: the standard set) for ``tenants`` (default: all enabled).

    Returns the ledger entry for each tenant and dataset. A failed extract leaves its existing
    snapshot unchanged and does not affect the others.
    """
    tables = open_tables(spark, source)
    output = output or work_folder(spark, "output")
    datasets = datasets or standard_datasets()
    tenant_names = read_tenant_config(tables).select(tenants)
    with Ledger(spark, output).job(
        scope=build_run_scope(datasets, tenant_names)
    ) as ledger:
        extract_datasets(tables, output, dict.fromkeys(datasets, tenant_names), ledger)
    extracts = ledger.entries().where(F.col("kind") == "extract")
    return extracts.select("tenant", "dataset", "status", "row_count", "col_count")


def build_run_scope(
    datasets: Iterable[Dataset], tenants: list[str], **delivery: Any
) -> dict[str, Any]:
    """Build the metadata that must be persisted to resume a run."""
    return {
        "tenants": tenants,
        "datasets": {ds.name: ds.recipe for ds in datasets},
        **delivery,
    }


def extract_datasets(
    tables: Tables,
    output: str,
    dataset_tenants: Mapping[Dataset, Collection[str]],
    ledger: Ledger,
) -> list[Step]:
    """Refresh each dataset for its tenants, recording it as soon as its snapshots are written."""
    datasets = [dataset for dataset in dataset_tenants if dataset_tenants[dataset]]
    tenants = {
        tenant
        for ds in datasets
        if ds.read_per_tenant
        for tenant in dataset_tenants[ds]
    }
    table_names = {name for dataset in datasets for name in dataset.read_per_tenant}
    with split_by_tenant(tables, table_names, tenants) as sources:

        def extract(dataset: Dataset) -> list[Step]:
            return ledger.record(
                dataset.refresh(sources, output, dataset_tenants[dataset])
            )

        return [
            step
            for steps in run_concurrently(tables.spark, extract, datasets)
            for step in steps
        ]


def find_undelivered_snapshots(ledger: Ledger, output: str) -> list[Snapshot]:
    """Return the snapshots in ``output`` that the run has built but not successfully delivered."""
    return [
        Snapshot(
            step.tenant,
            step.dataset,
            snapshot_path(child_path(output, step.dataset), step.tenant),
        )
        for step in ledger.last_steps()
        if (step.succeeded if step.kind == "extract" else not step.succeeded)
    ]
