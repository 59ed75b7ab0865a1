"""Publish to the directory tree that consumers read: ``ai/TENANT/KIND/DATASET.parquet``."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.operators.frames import from_records
from retailmart.publishing.files import Channel
from retailmart.publishing.objects import (
    SUFFIX,
    Layout,
    Snapshot,
    Summary,
    find_snapshots,
    summarize,
)
from retailmart.publishing.transfer import Transfer, copy_snapshots
from retailmart.sinks.ledger import Ledger, Step
from retailmart.storage import child_path, work_folder

# The root directory of the tree, and the KIND path segment used for extracted datasets.
TREE_ROOT = "ai"
DATA_KIND = "data"

_REPORT_SCHEMA = (
    "tenant string, dataset string, status string, remote_path string, row_count bigint, "
    "quantity decimal(38,3), finding string, source_bytes bigint, copied_bytes bigint, "
    "error_text string"
)


def remote_path(tenant: str, kind: str, dataset: str) -> str:
    """Return a dataset's published path, relative to the destination."""
    return child_path(TREE_ROOT, tenant, kind, dataset + SUFFIX)


def copy_to_tree(
    spark: SparkSession,
    snapshots: Iterable[Snapshot],
    destination: str,
    kind: str = DATA_KIND,
    channel: Channel | None = None,
) -> list[Transfer]:
    """Publish and verify ``snapshots``, overwriting any previous copies."""

    def get_target_path(snapshot: Snapshot) -> str:
        return f"{destination}/{remote_path(snapshot.tenant, kind, snapshot.dataset)}"

    return copy_snapshots(spark, snapshots, get_target_path, channel=channel)


def publish_tree(
    spark: SparkSession,
    snapshot_dir: str,
    destination: str,
    kind: str = DATA_KIND,
    output: str | None = None,
    quantities: Mapping[str, str] | None = None,
    layout: Layout = Layout.ANY,
    channel: Channel | None = None,
) -> DataFrame:
    """Publish all snapshots in a directory without re-extracting, and return one row for each.

    ``finding`` is the copy's verification status; see ``Transfer``. ``quantities`` maps each dataset
    to a column whose sum is read back from the destination, as a control total that the receiver
    can check.
    """
    with Ledger(spark, output or work_folder(spark, "output")).job(
        destination="tree"
    ) as ledger:
        snapshots = find_snapshots(spark, snapshot_dir, layout)
        ledger.record(copy_to_tree(spark, snapshots, destination, kind, channel))
    totals = {}
    for dataset, column in (quantities or {}).items():
        tenants = [
            step.tenant
            for step in ledger.steps
            if step.succeeded and step.dataset == dataset
        ]
        totals[dataset] = read_published_totals(
            spark, destination, kind, dataset, tenants, column
        )

    def build_report_record(step: Step) -> dict:
        if not step.succeeded:
            return step.as_record()
        quantity = (
            totals[step.dataset][step.tenant].total if step.dataset in totals else None
        )
        path = remote_path(step.tenant, kind, step.dataset)
        return step.as_record() | {"remote_path": path, "quantity": quantity}

    return from_records(spark, map(build_report_record, ledger.steps), _REPORT_SCHEMA)


def read_published_totals(
    spark: SparkSession,
    destination: str,
    kind: str,
    dataset: str,
    tenants: Iterable[str],
    column: str,
) -> dict[str, Summary]:
    """Return the row count and the sum of ``column`` for each tenant's published copy."""
    paths = {
        tenant: f"{destination}/{remote_path(tenant, kind, dataset)}"
        for tenant in tenants
    }
    if not paths:
        return {}
    schema = spark.read.parquet(*paths.values()).schema
    summaries = summarize(spark, paths.values(), schema, F.col(column))
    return {tenant: summaries[path] for tenant, path in paths.items()}
