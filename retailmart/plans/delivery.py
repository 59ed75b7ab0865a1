"""Pipelines that extract datasets and deliver them to a directory tree or a tenant's bucket.

A run delivers only the snapshots it extracted, so stale data is never published as new.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.attempts import log_failure, run_concurrently
from retailmart.datasets.dataset import Dataset
from retailmart.datasets.standard import standard_datasets
from retailmart.operators.frames import from_records, union_all
from retailmart.plans.runs import (
    extract_datasets,
    build_run_scope,
    find_undelivered_snapshots,
)
from retailmart.publishing.buckets import copy_to_buckets
from retailmart.publishing.objects import SUFFIX
from retailmart.publishing.tree import DATA_KIND, copy_to_tree, remote_path
from retailmart.sinks.ledger import Ledger, Step, verdict
from retailmart.sources.tables import Source, Tables, open_tables
from retailmart.sources.tenants import TenantError, read_tenant_config
from retailmart.storage import ScratchFolder, work_folder

_TREE_REPORT_SCHEMA = (
    "tenant string, dataset string, status string, row_count bigint, remote_path string"
)
_BUCKET_REPORT_SCHEMA = (
    "tenant string, dataset string, bucket string, status string, object_name string, "
    "row_count bigint"
)


@dataclass(frozen=True)
class TreeRequest:
    """A request to refresh one tenant's datasets and optionally publish them."""

    tenant: str
    publish: bool = False


def extract_and_publish(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    destination: str | None = None,
    kind: str = DATA_KIND,
    datasets: Sequence[Dataset] | None = None,
    tenants: Iterable[str] | None = None,
) -> DataFrame:
    """Refresh every enabled tenant's datasets and publish them to the tree at ``destination``.

    Returns one row per tenant and dataset with status ``published`` or ``failed``, and the overall
    run status in ``verdict``.
    """
    tables = open_tables(spark, source)
    output = output or work_folder(spark, "output")
    destination = destination or work_folder(spark, "published")
    datasets = datasets or standard_datasets()
    tenant_names = read_tenant_config(tables).select(tenants)
    scope = build_run_scope(
        datasets, tenant_names, tree={"destination": destination, "kind": kind}
    )
    with Ledger(spark, output).job(destination="tree", scope=scope) as ledger:
        extract_datasets(tables, output, dict.fromkeys(datasets, tenant_names), ledger)
        ledger.record(
            copy_to_tree(
                spark, find_undelivered_snapshots(ledger, output), destination, kind
            )
        )
    return _build_tree_report(ledger, kind).select(
        "tenant",
        "dataset",
        "status",
        "remote_path",
        "row_count",
        F.lit(verdict(ledger.last_steps())).alias("verdict"),
    )


def extract_tenant_to_tree(
    spark: SparkSession,
    source: Source,
    tenant: str,
    output: str,
    publish: bool = False,
    destination: str | None = None,
    kind: str = DATA_KIND,
    datasets: Sequence[Dataset] | None = None,
) -> DataFrame:
    """Refresh one configured tenant's datasets and optionally publish them.

    Returns one row per dataset with status ``saved``, ``published`` or ``failed``.
    """
    if publish and not destination:
        raise ValueError("Publishing needs a destination")
    tables = open_tables(spark, source)
    datasets = datasets or standard_datasets()
    tenant_names = read_tenant_config(tables).select([tenant])
    delivery_config = (
        {"tree": {"destination": destination, "kind": kind}} if publish else {}
    )
    scope = build_run_scope(datasets, tenant_names, **delivery_config)
    with Ledger(spark, output).job(
        tenant, "tree" if publish else None, scope
    ) as ledger:
        extract_datasets(tables, output, dict.fromkeys(datasets, tenant_names), ledger)
        if publish:
            ledger.record(
                copy_to_tree(
                    spark, find_undelivered_snapshots(ledger, output), destination, kind
                )
            )
    return _build_tree_report(ledger, kind)


def serve_tree_requests(
    spark: SparkSession,
    source: Source,
    requests: Iterable[TreeRequest],
    output: str,
    destination: str,
    kind: str = DATA_KIND,
) -> DataFrame:
    """Run one job per request, sequentially. An unconfigured tenant yields one ``refused`` row."""
    tables = open_tables(spark, source)

    def handle_request(request: TreeRequest) -> DataFrame:
        try:
            return extract_tenant_to_tree(
                spark,
                tables,
                request.tenant,
                output,
                request.publish,
                destination,
                kind,
            )
        except TenantError as error:
            log_failure(f"The request for {request.tenant}", error)
            refused_record = {"tenant": request.tenant, "status": "refused"}
            return from_records(spark, [refused_record], _TREE_REPORT_SCHEMA)

    return union_all(
        [from_records(spark, [], _TREE_REPORT_SCHEMA), *map(handle_request, requests)]
    )


def extract_tenant_to_bucket(
    spark: SparkSession,
    source: Source,
    tenant: str,
    buckets: str,
    bucket: str | None = None,
    output: str | None = None,
    datasets: Sequence[Dataset] | None = None,
) -> DataFrame:
    """Build one configured tenant's datasets and upload them to its bucket, or to ``bucket``.

    Datasets are written to a run-specific staging directory, which is deleted once every upload is
    verified and otherwise kept for inspection. Only the ledger is written to ``output``. Returns
    one row per dataset with status ``uploaded`` or ``failed``. A bucket owned by another tenant is
    rejected.
    """
    tables = open_tables(spark, source)
    bucket = read_tenant_config(tables).own_bucket(tenant, bucket)
    datasets = datasets or standard_datasets()
    target = {"buckets": buckets, "bucket": bucket}
    ledger = Ledger(spark, output or work_folder(spark, "output"))
    with ledger.job(
        tenant, "bucket", build_run_scope(datasets, [tenant], bucket=target)
    ):
        deliver_to_bucket(tables, ledger, datasets, tenant, **target)
    records = [
        {**step.as_record(), "bucket": bucket}
        | (
            {"status": "uploaded", "object_name": step.dataset + SUFFIX}
            if step.succeeded
            else {}
        )
        for step in ledger.last_steps()
    ]
    return from_records(spark, records, _BUCKET_REPORT_SCHEMA)


def deliver_to_bucket(
    tables: Tables,
    ledger: Ledger,
    datasets: Iterable[Dataset],
    tenant: str,
    buckets: str,
    bucket: str,
) -> None:
    """Build and upload the datasets that the run has not uploaded yet.

    Each attempt restages them because an earlier attempt's staging directory may no longer exist.
    """
    uploaded = {
        step.dataset
        for step in ledger.steps
        if step.kind == "upload" and step.succeeded
    }
    pending = {
        dataset: [tenant] for dataset in datasets if dataset.label not in uploaded
    }
    staging = ScratchFolder(tables.spark, "staging")
    extract_datasets(tables, staging.path, pending, ledger)
    snapshots = find_undelivered_snapshots(ledger, staging.path)
    uploads = ledger.record(
        copy_to_buckets(tables.spark, snapshots, buckets, {tenant: bucket})
    )
    if verdict(uploads) == "success":
        staging.discard()


def serve_bucket_requests(
    spark: SparkSession,
    source: Source,
    tenants: Iterable[str],
    buckets: str,
    output: str | None = None,
) -> DataFrame:
    """Run the bucket job for each tenant concurrently. Rejected tenants yield no rows."""
    tables = open_tables(spark, source)
    empty_report = from_records(spark, [], _BUCKET_REPORT_SCHEMA)

    def handle_request(tenant: str) -> DataFrame:
        try:
            return extract_tenant_to_bucket(
                spark, tables, tenant, buckets, output=output
            )
        except TenantError as error:
            log_failure(f"The request for {tenant}", error)
            return empty_report

    return union_all(
        [empty_report, *run_concurrently(spark, handle_request, dict.fromkeys(tenants))]
    )


def _build_tree_report(ledger: Ledger, kind: str) -> DataFrame:
    def to_record(step: Step) -> dict:
        if not step.succeeded:
            return step.as_record()
        if step.kind == "extract":
            return {**step.as_record(), "status": "saved"}
        path = remote_path(step.tenant, kind, step.dataset)
        return {**step.as_record(), "status": "published", "remote_path": path}

    return from_records(
        ledger.spark, map(to_record, ledger.last_steps()), _TREE_REPORT_SCHEMA
    )
