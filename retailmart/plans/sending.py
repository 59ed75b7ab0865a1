"""Pipelines that extract datasets and send them, with metadata, to a downstream service."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.dataset import Dataset
from retailmart.datasets.standard import standard_datasets
from retailmart.plans.runs import (
    extract_datasets,
    build_run_scope,
    find_undelivered_snapshots,
)
from retailmart.publishing.exports import with_suffix
from retailmart.publishing.payloads import RECEIVER, Sender, send_tables
from retailmart.sinks.ledger import Ledger, ScopeError
from retailmart.sources.tables import Source, open_tables
from retailmart.sources.tenants import read_tenant_config
from retailmart.storage import work_folder


def extract_and_send(
    spark: SparkSession,
    source: Source,
    sender: Sender,
    output: str | None = None,
    datasets: Sequence[Dataset] | None = None,
    tenants: Iterable[str] | None = None,
    extra_fields: Mapping[str, str] | None = None,
    name_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Refresh the tenants' datasets and send each one, even if empty, through ``sender``.

    Each filename is the dataset name or its entry in ``name_overrides``, ending in ``.parquet``.
    Returns the ledger entry for each table with status ``sent``, ``failed`` or ``not_built``.
    """
    tables = open_tables(spark, source)
    output = output or work_folder(spark, "output")
    datasets, tenant_names = datasets or standard_datasets(), read_tenant_config(
        tables
    ).select(tenants)
    filenames = {
        ds.name: with_suffix((name_overrides or {}).get(ds.name, ds.name))
        for ds in datasets
    }
    send_config = {"filenames": filenames, "extra_fields": dict(extra_fields or {})}
    scope = build_run_scope(datasets, tenant_names, sending=send_config)
    with Ledger(spark, output).job(destination=RECEIVER, scope=scope) as ledger:
        extract_datasets(tables, output, dict.fromkeys(datasets, tenant_names), ledger)
        ledger.record(
            send_tables(
                spark,
                find_undelivered_snapshots(ledger, output),
                sender=sender,
                **send_config,
            )
        )
    return _build_send_report(ledger, filenames)


def retry_failed_sends(
    spark: SparkSession, output: str, run_id: str, sender: Sender
) -> DataFrame:
    """Send the tables that a run built but did not deliver, and return all of its attempts."""
    ledger = Ledger(spark, output, run_id)
    send_config = ledger.scope().get("sending")
    if not send_config:
        raise ScopeError(f"Run {run_id} was not one that sends")
    with ledger.job(destination=RECEIVER):
        ledger.record(
            send_tables(
                spark,
                find_undelivered_snapshots(ledger, output),
                sender=sender,
                **send_config,
            )
        )
    return _build_send_report(ledger, send_config["filenames"])


def _build_send_report(ledger: Ledger, filenames: Mapping[str, str]) -> DataFrame:
    is_send = F.col("kind") == "upload"
    succeeded = F.col("status") == "success"
    filename_map = F.create_map(
        *(F.lit(name) for pair in filenames.items() for name in pair)
    )
    status = F.when(~is_send, "not_built").when(succeeded, "sent").otherwise("failed")
    return (
        ledger.entries()
        .where(is_send | ((F.col("kind") == "extract") & ~succeeded))
        .select(
            F.lit(ledger.run_id).alias("run_id"),
            "tenant",
            filename_map[F.col("dataset")].alias("filename"),
            "attempt",
            status.alias("status"),
            F.col("row_count").alias("rows_count"),
            F.col("col_count").alias("columns_count"),
            F.col("source_bytes").alias("file_size"),
        )
    )
