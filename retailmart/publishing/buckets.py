"""Publish to and download from per-tenant buckets with a flat object layout.

``bucket_root`` is the prefix before a bucket name: a directory, or a URI scheme such as ``s3a://``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import replace
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailmart.attempts import JOB_ERRORS, log_failure
from retailmart.operators.compare import row_checksum
from retailmart.operators.frames import from_records
from retailmart.publishing.objects import (
    SUFFIX,
    Layout,
    Snapshot,
    find_snapshots,
    summarize,
)
from retailmart.publishing.transfer import copy_snapshots
from retailmart.sinks.ledger import Ledger, Step
from retailmart.sources.tables import Source, open_tables
from retailmart.sources.tenants import TenantError, read_tenant_config
from retailmart.storage import Entry, child_path, exists, list_folder, work_folder

_CONTENTS_SCHEMA = (
    "tenant string, bucket string, object_name string, action string, row_count bigint"
)
_DOWNLOADS_SCHEMA = "tenant string, object_name string, status string, row_count bigint, net decimal(38,4)"


def copy_to_buckets(
    spark: SparkSession,
    snapshots: Iterable[Snapshot],
    bucket_root: str,
    bucket_names: Mapping[str, str],
) -> list[Step]:
    """Upload each snapshot to its tenant's bucket under its object name, and verify the copy."""
    return copy_snapshots(
        spark,
        snapshots,
        lambda s: child_path(bucket_root, bucket_names[s.tenant], s.object_name),
    )


def publish_buckets(
    spark: SparkSession,
    configuration: Source,
    snapshot_dir: str,
    bucket_root: str,
    tenant: str | None = None,
    bucket: str | None = None,
    output: str | None = None,
    layout: Layout = Layout.ANY,
) -> DataFrame:
    """Upload the snapshots in a directory for one tenant, or for all enabled tenants.

    Each upload fully overwrites the object with the same name; other objects are unchanged. Tenants
    that would share a bucket are rejected. Returns each bucket's objects after publishing, with the
    action for each: ``created``, ``replaced``, ``kept`` or ``failed``.
    """
    if bucket and not tenant:
        raise TenantError("A bucket can only be named for a single tenant")
    tenant_config = read_tenant_config(open_tables(spark, configuration))
    bucket_names, tenant_errors = {}, {}
    for name in tenant_config.select([tenant] if tenant else None):
        try:
            bucket_names[name] = tenant_config.own_bucket(name, bucket)
        except TenantError as error:
            tenant_errors[name] = log_failure(f"Publishing {name}", error)

    with Ledger(spark, output or work_folder(spark, "output")).job(
        tenant, "bucket"
    ) as ledger:
        snapshots = find_snapshots(spark, snapshot_dir, layout)
        existing_objects = {
            (name, entry.name): entry.path
            for name in bucket_names
            for entry in _list_objects(
                spark, child_path(bucket_root, bucket_names[name])
            )
        }
        allowed_snapshots = [
            snapshot for snapshot in snapshots if snapshot.tenant in bucket_names
        ]
        upload_steps = copy_to_buckets(
            spark, allowed_snapshots, bucket_root, bucket_names
        )
        rejected_steps = [
            Step(
                "upload",
                snapshot.tenant,
                snapshot.dataset,
                error_text=tenant_errors[snapshot.tenant],
            )
            for snapshot in snapshots
            if snapshot.tenant in tenant_errors
        ]
        ledger.record(upload_steps + rejected_steps)
    return _build_contents_report(spark, bucket_names, existing_objects, upload_steps)


def download_matching(
    spark: SparkSession,
    bucket_paths: Mapping[str, str],
    pattern: str,
    schema: StructType | None,
    target_dir: str,
    net: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Download the objects whose names match a glob pattern from each tenant's bucket.

    Objects are copied byte for byte to ``target_dir/TENANT/NAME``, then validated against
    ``schema`` if one is given. Returns one row per object with its status (``loaded`` or
    ``failed``), row count and sum of the column named by ``net``. A bucket that cannot be listed
    produces one failed row with the pattern as its object name.
    """

    def get_local_path(remote: Snapshot | Step) -> str:
        return child_path(target_dir, remote.tenant, remote.dataset)

    with Ledger(spark, output or work_folder(spark, "output")).job(
        destination="bucket"
    ) as ledger:
        matching_snapshots, steps = [], []
        for tenant, bucket_path in bucket_paths.items():
            try:
                matching_snapshots += [
                    Snapshot(tenant, entry.name, entry.path, schema)
                    for entry in list_folder(spark, bucket_path)
                    if fnmatchcase(entry.name, pattern)
                ]
            except JOB_ERRORS as error:
                error_text = log_failure(f"Listing {bucket_path}", error)
                steps.append(Step("download", tenant, pattern, error_text=error_text))
        steps += copy_snapshots(spark, matching_snapshots, get_local_path, "download")
        if schema:
            steps = _validate_downloads(spark, steps, get_local_path, schema)
        ledger.record(steps)
    loaded_paths = [get_local_path(step) for step in steps if step.succeeded]
    summaries = summarize(spark, loaded_paths, schema, F.col(net)) if net else {}
    records = [
        {
            "tenant": step.tenant,
            "object_name": step.dataset,
            "status": "loaded" if step.succeeded else "failed",
            "row_count": step.row_count,
            "net": (
                summaries[get_local_path(step)].total
                if net and step.succeeded
                else None
            ),
        }
        for step in steps
    ]
    return from_records(spark, records, _DOWNLOADS_SCHEMA)


def _validate_downloads(
    spark: SparkSession,
    steps: list[Step],
    get_path: Callable[[Step], str],
    schema: StructType,
) -> list[Step]:
    """Return the steps, marking a download as failed if any column is unreadable with ``schema``."""
    paths_by_step = {step: get_path(step) for step in steps if step.succeeded}
    summaries = summarize(spark, paths_by_step.values(), schema, row_checksum(schema))
    errors = {
        step: summaries[path].error
        for step, path in paths_by_step.items()
        if summaries[path].error
    }
    return [
        (
            replace(step, row_count=None, error_text=errors[step])
            if step in errors
            else step
        )
        for step in steps
    ]


def _list_objects(spark: SparkSession, bucket_path: str) -> list[Entry]:
    return list_folder(spark, bucket_path) if exists(spark, bucket_path) else []


def _build_contents_report(
    spark: SparkSession,
    bucket_names: Mapping[str, str],
    existing_objects: Mapping[tuple[str, str], str],
    upload_steps: list[Step],
) -> DataFrame:
    outcomes = {}
    for step in upload_steps:
        key = (step.tenant, step.dataset + SUFFIX)
        action = "replaced" if key in existing_objects else "created"
        outcomes[key] = (action if step.succeeded else "failed", step.row_count)
    unchanged_objects = {
        key: path for key, path in existing_objects.items() if key not in outcomes
    }
    parquet_paths = [
        path for path in unchanged_objects.values() if path.endswith(SUFFIX)
    ]
    summaries = summarize(spark, parquet_paths, StructType(), F.lit(0))
    for key, path in unchanged_objects.items():
        outcomes[key] = (
            "kept",
            summaries[path].row_count if path in summaries else None,
        )
    records = [
        dict(
            tenant=tenant,
            bucket=bucket_names[tenant],
            object_name=name,
            action=action,
            row_count=row_count,
        )
        for (tenant, name), (action, row_count) in outcomes.items()
    ]
    return from_records(spark, records, _CONTENTS_SCHEMA)
