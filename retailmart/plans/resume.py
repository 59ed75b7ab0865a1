"""Resume an interrupted run from its persisted state."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.dataset import Dataset
from retailmart.datasets.standard import standard_datasets
from retailmart.operators.latest import greatest_per_key
from retailmart.plans.delivery import deliver_to_bucket
from retailmart.plans.queries import query_dataset
from retailmart.plans.runs import extract_datasets, find_undelivered_snapshots
from retailmart.publishing.tree import copy_to_tree
from retailmart.sinks.ledger import Ledger, ScopeError
from retailmart.sources.tables import Source, open_tables
from retailmart.sources.tenants import read_tenant_config


def resume_run(
    spark: SparkSession,
    source: Source,
    output: str,
    run_id: str,
    datasets: Sequence[Dataset] = (),
) -> DataFrame:
    """Build datasets with no success in the run's ledger, and publish undelivered snapshots.

    Reuses the original run's tenants, datasets, date, SQL queries and destination. Only custom
    ``datasets`` defined in the caller's Python code must be passed again. Files that were written
    but never recorded are overwritten. A bucket run rebuilds everything it has not uploaded, and
    is rejected if its bucket now belongs to another tenant. Returns the latest ledger entry for
    each tenant and dataset, including its attempt number.
    """
    ledger = Ledger(spark, output, run_id)
    scope = ledger.scope()
    custom_datasets = {dataset.name: dataset for dataset in datasets}
    built = {(step.tenant, step.dataset) for step in ledger.steps if step.succeeded}
    pending = {
        custom_datasets.get(name)
        or _restore_dataset(name, definition): [
            tenant for tenant in scope["tenants"] if (tenant, name) not in built
        ]
        for name, definition in scope["datasets"].items()
    }
    tables = open_tables(spark, source)
    if target := scope.get("bucket"):
        read_tenant_config(tables).own_bucket(scope["tenant"], target["bucket"])
    with ledger.job(scope["tenant"], scope["destination"]):
        if target:
            deliver_to_bucket(tables, ledger, pending, scope["tenant"], **target)
        else:
            extract_datasets(tables, output, pending, ledger)
        if "tree" in scope:
            ledger.record(
                copy_to_tree(
                    spark, find_undelivered_snapshots(ledger, output), **scope["tree"]
                )
            )
    steps = ledger.entries().where(F.col("kind") != "job")
    result_cols = ["entry_id", "attempt", "status", "row_count"]
    return greatest_per_key(steps, ["tenant", "dataset"], result_cols).drop("entry_id")


def _restore_dataset(name: str, definition: Mapping[str, Any]) -> Dataset:
    if "text" in definition:
        return query_dataset(name, **definition)
    for dataset in standard_datasets(**definition):
        if dataset.name == name:
            return dataset
    raise ScopeError(
        f"The dataset {name} was defined by the caller, and must be given again"
    )
