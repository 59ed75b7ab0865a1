"""End-to-end tests for run logging, failure handling, delivery, resuming and backfills."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from retailmart.datasets.inventory import INVENTORY
from retailmart.datasets.parties import STORES
from retailmart.datasets.targets import STORE_TARGETS
from retailmart.monitoring.runs import (
    run_history,
    get_run_status,
    run_summary,
    transfer_summary,
)
from retailmart.plans import delivery
from retailmart.plans.backfill import backfill, periods_between, read_backfill
from retailmart.plans.resume import resume_run
from retailmart.plans.runs import run_all_tenants
from retailmart.plans.sending import extract_and_send, retry_failed_sends
from retailmart.sinks import snapshots
from retailmart.sinks.ledger import UnknownRunError
from retailmart.sinks.snapshots import read_snapshots, write_snapshots
from retailmart.sources.tables import open_tables
from retailmart.sources.tenants import TenantError
from retailmart.storage import work_folder
from tests.building import multiset, find_data_files, values

DATASETS = [STORES, STORE_TARGETS]


@pytest.fixture
def source(tables):
    """Source tables where B's target overflows int32, 007 has no rows and OFF is not configured."""
    return tables(
        companies=[
            {"cemps": "S1"},
            {"cemps": "S2"},
            {"tenant": "B"},
            {"tenant": "OFF"},
        ],
        quotas=[{"cotas": 5}, {"tenant": "B", "cotas": 2**31}],
    )


@pytest.fixture
def remote(tmp_path):
    return str(tmp_path / "remote")


def list_staging_folders(spark):
    return set(
        Path(work_folder(spark, "any").removeprefix("file:")).parent.glob("staging-*")
    )


def test_run_records_every_tenant_and_dataset(spark, source, out):
    assert values(run_all_tenants(spark, source, out, DATASETS)) == multiset(
        ("A", "stores", "success", 2, 3),
        ("A", "store_targets", "success", 1, 4),
        ("B", "stores", "success", 1, 3),
        ("B", "store_targets", "failed", None, None),
        ("007", "stores", "success", 0, 3),
        ("007", "store_targets", "success", 0, 4),
    )
    assert not Path(out, "stores", "tenant=OFF").exists()
    summary = run_summary(spark, out).first()
    assert summary.verdict == "partial"
    assert summary.errors == ["B/store_targets: A store target does not fit 32 bits"]
    assert get_run_status(spark, out, summary.run_id).status == "completed"
    jobs_df = (
        open_tables(spark, out)["run_log"].where("kind = 'job'").orderBy("entry_id")
    )
    assert [row.status for row in jobs_df.collect()] == [
        "pending",
        "running",
        "completed",
    ]
    with pytest.raises(UnknownRunError):
        get_run_status(spark, out, "no-such-run")


def test_run_without_enabled_tenants_raises(spark, tables, out):
    with pytest.raises(TenantError, match="empty"):
        run_all_tenants(spark, tables(tenants=[{"enabled": False}]), out)
    assert not Path(out).exists()


def test_resume_interrupted_run_skips_completed_steps(spark, source, out):
    def interrupted_build(scope):
        partial_df = STORE_TARGETS.build(scope.only(["A"])).replace(5, 999)
        write_snapshots(partial_df, STORE_TARGETS.folder(out))
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_all_tenants(
            spark,
            source,
            out,
            [STORES, replace(STORE_TARGETS, build=interrupted_build)],
        )
    interrupted_run = run_history(spark, out).first()
    assert interrupted_run.status == "running"
    completed_files = find_data_files(f"{out}/stores")

    result_df = resume_run(spark, source, out, interrupted_run.run_id, DATASETS)
    assert values(result_df, "dataset", "attempt", "status") == multiset(
        *[("stores", 1, "success")] * 3,
        *[("store_targets", 2, "success")] * 2,
        ("store_targets", 2, "failed"),
    )
    assert find_data_files(f"{out}/stores") == completed_files
    assert values(
        read_snapshots(spark, f"{out}/store_targets"), "MetasEmp"
    ) == multiset(5)
    with pytest.raises(UnknownRunError):
        resume_run(spark, source, out, "no-such-run")


def test_overflow_rebuilds_plan_once_not_per_tenant(spark, tables, out):
    build_calls = []
    spy_dataset = replace(
        INVENTORY,
        build=lambda scope: build_calls.append(scope) or INVENTORY.build(scope),
    )
    source = tables(stock_balances=[{}, *[{"tenant": "B", "sqtds": 9_999_999}] * 215])
    result_df = run_all_tenants(spark, source, out, [spy_dataset])
    assert values(result_df, "tenant", "row_count") == multiset(
        ("A", 1), ("B", None), ("007", 0)
    )
    assert len(build_calls) == 2


def test_send_uses_configured_filenames_and_logs_every_attempt(
    spark, source, out, tmp_path, monkeypatch
):
    def receive(tenant, content, fields):
        name = f"{tenant} {fields['filename']} {fields['piece']}.json"
        (tmp_path / name).write_text(json.dumps({**fields, "received": len(content)}))

    def receive_or_fail(tenant, content, fields):
        if tenant == "007":
            raise ConnectionError("the receiver is down")
        receive(tenant, content, fields)

    monkeypatch.setattr(snapshots, "MAX_ROWS_PER_FILE", 1)
    extra_fields = {"origin": "erp", "rows_count": "0"}
    filenames = {"stores": "shops"}
    first_attempt_df = extract_and_send(
        spark, source, receive_or_fail, out, DATASETS, None, extra_fields, filenames
    )
    parts = [
        json.loads(file.read_text()) for file in tmp_path.glob("A shops.parquet *")
    ]
    total_bytes = str(sum(part["received"] for part in parts))
    metadata_fields = (
        "rows_count",
        "columns_count",
        "file_size",
        "file_type",
        "origin",
    )
    assert [[part[name] for name in metadata_fields] for part in parts] == [
        ["2", "3", total_bytes, "parquet", "erp"]
    ] * 2
    sends_df = retry_failed_sends(spark, out, first_attempt_df.first().run_id, receive)
    assert values(sends_df, "tenant", "attempt", "status", "rows_count") == multiset(
        *[("007", 1, "failed", 0), ("007", 2, "sent", 0)] * 2,
        ("A", 1, "sent", 2),
        ("A", 1, "sent", 1),
        ("B", 1, "sent", 1),
        ("B", 1, "not_built", None),
    )
    assert get_run_status(spark, out, first_attempt_df.first().run_id).transfers_ok == 5


def test_publishes_only_snapshots_from_current_run(spark, tables, source, out, remote):
    run_all_tenants(
        spark, tables(quotas=[{"tenant": "B", "cotas": 1}]), out, [STORE_TARGETS]
    )
    result_df = delivery.extract_and_publish(
        spark, source, out, remote, "daily", DATASETS
    )
    assert values(result_df, "status", "verdict") == multiset(
        *[("published", "partial")] * 5, ("failed", "partial")
    )
    assert not Path(remote, "ai/B/daily/store_targets.parquet").exists()
    assert (
        spark.read.parquet(f"{remote}/ai/007/daily/stores.parquet").columns[0]
        == "Empresa"
    )
    uploads_df = transfer_summary(spark, out).where("is_total")
    total_bytes = sum(file.stat().st_size for file in find_data_files(remote))
    assert values(uploads_df, "ok_files", "failed_files", "bytes_copied") == multiset(
        (5, 0, total_bytes)
    )
    assert (
        open_tables(spark, out)["run_log"].agg({"source_bytes": "sum"}).first()[0]
        == total_bytes
    )
    summary_df = spark.read.json(f"{out}/run_summaries/{uploads_df.first().run_id}")
    assert values(summary_df, "kind", "steps", "rows") == multiset(
        ("extract", 6, 4), ("upload", 5, 4)
    )


def test_skips_publish_when_all_extracts_fail(spark, source, out, remote):
    failing_selection = {"datasets": [STORE_TARGETS], "tenants": ["B"]}
    result_df = delivery.extract_and_publish(
        spark, source, out, remote, **failing_selection
    )
    assert values(result_df, "verdict") == multiset("failed")
    assert values(run_history(spark, out), "status") == multiset("failed")
    assert not Path(remote).exists()


def test_single_tenant_is_published_only_on_request(spark, source, out, remote):
    def extract_tenant(tenant, publish):
        args = (tenant, out, publish, remote)
        result_df = delivery.extract_tenant_to_tree(
            spark, source, *args, datasets=[STORES]
        )
        return values(result_df, "status", "row_count", "remote_path")

    assert extract_tenant("A", True) == multiset(
        ("published", 2, "ai/A/data/stores.parquet")
    )
    tenant_a_files = find_data_files(f"{out}/stores") | find_data_files(remote)
    assert extract_tenant("B", False) == multiset(("saved", 1, None))
    assert (
        find_data_files(f"{out}/stores/tenant=A") | find_data_files(remote)
        == tenant_a_files
    )


def test_requests_for_unconfigured_tenants_write_nothing(spark, source, out, remote):
    requests = [delivery.TreeRequest("a", True), delivery.TreeRequest("OFF")]
    rejected_df = delivery.serve_tree_requests(spark, source, requests, out, remote)
    assert values(rejected_df, "tenant", "status") == multiset(
        ("a", "refused"), ("OFF", "refused")
    )
    assert delivery.serve_bucket_requests(spark, source, ["OFF"], remote, out).isEmpty()
    assert not Path(out).exists()
    assert not Path(remote).exists()


def test_staging_folder_is_retained_only_after_failed_upload(
    spark, source, out, remote
):
    def extract_to_bucket(tenant, bucket):
        args = (tenant, remote, bucket, out, DATASETS)
        result_df = delivery.extract_tenant_to_bucket(spark, source, *args)
        return values(result_df, "bucket", "status", "object_name", "row_count")

    folders_before = list_staging_folders(spark)
    assert extract_to_bucket("B", None) == multiset(
        ("b", "uploaded", "stores.parquet", 1), ("b", "failed", None, None)
    )
    assert list_staging_folders(spark) == folders_before
    Path(remote, "blocked").write_text("a file where the bucket should be")
    assert extract_to_bucket("A", "blocked") == multiset(
        *[("blocked", "failed", None, None)] * 2
    )
    assert len(list_staging_folders(spark) - folders_before) == 1


def test_resume_bucket_run_skips_completed_uploads(spark, tables, source, out, remote):
    delivery.extract_tenant_to_bucket(spark, source, "B", remote, "own", out, DATASETS)
    run_id = run_history(spark, out).first().run_id
    uploaded_files = find_data_files(f"{remote}/own/stores.parquet")

    tenant_rows = [{"tenant": "A", "bucket_name": "own"}, {"tenant": "B"}]
    reassigned_source = tables(
        tenants=[{**row, "enabled": True} for row in tenant_rows]
    )
    with pytest.raises(TenantError, match="would share bucket own"):
        resume_run(spark, reassigned_source, out, run_id)

    resumed_df = resume_run(
        spark, tables(quotas=[{"tenant": "B", "cotas": 1}]), out, run_id
    )
    assert values(resumed_df, "dataset", "attempt", "status") == multiset(
        ("stores", 1, "success"), ("store_targets", 2, "success")
    )
    assert find_data_files(f"{remote}/own/stores.parquet") == uploaded_files
    assert values(
        spark.read.parquet(f"{remote}/own/store_targets.parquet"), "MetasEmp"
    ) == multiset(1)
    assert get_run_status(spark, out, run_id).failed_steps == []


def test_rejects_bucket_owned_by_another_tenant(spark, source, out, remote):
    with pytest.raises(TenantError, match="would share bucket b"):
        delivery.extract_tenant_to_bucket(
            spark, source, "A", remote, "b", out, DATASETS
        )
    assert not Path(remote).exists()


def test_backfill_overwrites_only_requested_periods(spark, tables, out, tmp_path):
    period_filter = "CAST(datas AS DATE) BETWEEN :first_day AND :last_day"
    query = f"SELECT totas FROM movements WHERE {period_filter} AND totas > :least"
    Path(tmp_path, "net.sql").write_text(query)
    Path(tmp_path, "short.sql").write_text("SELECT :store AS store")
    source = tables(
        movements=[{"datas": "2024-02-29 23:59", "totas": 1}, {"datas": "2024-03-01"}]
    )
    periods = periods_between(date(2024, 1, 1), date(2024, 3, 15), months=2)
    assert periods == [
        (date(2024, 1, 1), date(2024, 2, 29)),
        (date(2024, 3, 1), date(2024, 3, 15)),
    ]

    report_df = backfill(
        spark, source, str(tmp_path), periods, out, {"least": 0}, ["A", "007"]
    )
    assert values(report_df, "row_count") == multiset(1, 1, 0, 0, *[None] * 4)
    assert "store" in report_df.where("dataset = 'short'").first().error_text
    first_period_files = find_data_files(f"{out}/net/period=2024-01-01")
    backfill(spark, source, str(tmp_path), periods[1:], out, {"least": 99})
    assert (
        first_period_files
        and find_data_files(f"{out}/net/period=2024-01-01") == first_period_files
    )
    assert values(read_backfill(spark, out, "net")) == multiset(
        ("A", 1, date(2024, 1, 1))
    )
