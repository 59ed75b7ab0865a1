"""Tests for publishing to directory trees and buckets, copy verification, exports and payloads."""

import json
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from retailmart.monitoring.runs import run_history, transfer_summary
from retailmart.publishing import transfer
from retailmart.publishing.buckets import download_matching, publish_buckets
from retailmart.publishing.exports import export_path, export_with_descriptor
from retailmart.publishing.manifest import verify_publication, write_manifest
from retailmart.publishing.objects import Snapshot
from retailmart.publishing.payloads import (
    summarize_deliveries,
    make_folder_sender,
    send_files,
    webhook_sender,
)
from retailmart.publishing.tree import publish_tree
from retailmart.sinks import snapshots
from retailmart.sinks.snapshots import write_snapshots
from retailmart.sources.tables import open_tables
from tests.building import multiset, find_data_files, values

AMOUNT_SCHEMA = StructType().add("amount", "integer")


@pytest.fixture
def root(tmp_path):
    """Return a directory path whose name requires escaping in a URI."""
    return tmp_path / "50% a+b"


@pytest.fixture
def store(spark, root):
    """Return a helper that writes amounts as Parquet, or plain text to simulate a corrupt file."""

    def write(name, content):
        path = root / name
        if isinstance(content, str):
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text(content)
        else:
            spark.createDataFrame(list(zip(content)), AMOUNT_SCHEMA).coalesce(
                1
            ).write.parquet(str(path))
        return str(path)

    return write


def test_publish_tree_supports_both_layouts_and_tolerates_invalid_snapshots(
    spark, store, root, out
):
    store("local/007/sales.parquet", [1, 1, None])
    store("local/sales/tenant=A B", [5])
    store("local/sales/tenant=..", [6])
    store("local/C/sales.parquet", "corrupt")
    store("local/C/notes.txt", "ignored")
    store("local/streamed/tenant=C", [8])
    store("local/streamed/_spark_metadata/0", "v1")
    store("remote/ai/007/data/sales.parquet", [9])
    valid_copy = store("remote/ai/C/data/sales.parquet", [7])
    folders = (str(root / "local"), str(root / "remote"))
    report = publish_tree(spark, *folders, output=out, quantities={"sales": "amount"})
    assert values(report, "tenant", "status", "row_count", "quantity") == multiset(
        ("007", "success", 3, 2),
        ("A B", "success", 1, 5),
        ("C", "failed", None, None),
        ("..", "failed", None, None),
    )
    assert values(spark.read.parquet(valid_copy)) == multiset(7)
    totals = transfer_summary(spark, out).where("is_total")
    assert values(totals, "ok_files", "failed_files") == multiset((2, 2))


def test_missing_snapshot_folder_raises_error(spark, root, out):
    with pytest.raises(FileNotFoundError):
        publish_tree(spark, str(root / "absent"), str(root / "remote"), output=out)
    assert values(run_history(spark, out), "status") == multiset("failed")


def read_data_files(folder):
    return {file.name: file.read_bytes() for file in Path(folder).glob("[!._]*")}


def test_copy_preserves_files_and_order(spark, root, out, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_ROWS_PER_FILE", 10)
    days_df = (
        spark.range(50)
        .selectExpr("'A' AS tenant", "id AS day")
        .orderBy("day", ascending=False)
    )
    write_snapshots(days_df, str(root / "local/sales"))
    source = root / "local/sales/tenant=A"
    target = root / "remote/ai/A/data/sales.parquet"
    pq.write_table(pa.table({"day": [-1], "more": [1]}), source / "wider.parquet")
    for _ in range(2):
        publish_tree(spark, str(root / "local"), str(root / "remote"), output=out)
        assert read_data_files(target) == read_data_files(source)
    assert [entry.name for entry in target.parent.iterdir()] == ["sales.parquet"]
    days_per_file = [
        pq.ParquetFile(file).read()["day"].to_pylist()
        for file in sorted(find_data_files(target))
    ]
    assert len(days_per_file) >= 5
    assert sum(days_per_file, []) == list(range(49, -1, -1))


def test_corrupt_copy_is_detected_and_previous_version_is_preserved(
    spark, store, root, out
):
    def inject_faults(path, chunks):
        """Simulate a transfer fault based on the tenant name in the path."""
        content = b"".join(chunks)
        yield content[:-1]
        if "/BROKEN/" in path:
            raise ConnectionError("the line went dead")
        yield (
            b"" if "/SHORT/" in path else b"?" if "/ALTERED/" in path else content[-1:]
        )

    for tenant in ("SOUND", "SHORT", "ALTERED", "BROKEN"):
        store(f"local/{tenant}/sales.parquet", [1, 2])
        store(f"remote/ai/{tenant}/data/sales.parquet", [9])
    report = publish_tree(
        spark, f"{root}/local", f"{root}/remote", output=out, channel=inject_faults
    )
    assert values(report, "tenant", "finding") == multiset(
        ("SOUND", "verified"),
        ("SHORT", "size_mismatch"),
        ("ALTERED", "content_mismatch"),
        ("BROKEN", "failed"),
    )
    published = spark.read.parquet(f"{root}/remote/ai/*/data/sales.parquet")
    assert values(published) == multiset(1, 2, 9, 9, 9)
    assert not list(root.rglob("_incoming-*"))
    uploads = open_tables(spark, out)["run_log"].where("source_bytes > 0")
    assert values(
        uploads.selectExpr("status", "source_bytes - copied_bytes AS lost")
    ) == multiset(("success", 0), ("failed", 1), ("failed", 0), ("failed", None))


def test_cross_tenant_tables_are_not_published(spark, store, root):
    local_dir = str(root / "local")
    store("local/sales/tenant=A", [1])
    store("local/some_errors", [2])
    store("local/reports/totals.parquet", [3])
    write_manifest(spark, local_dir, local_dir)
    report = publish_tree(spark, local_dir, str(root / "remote"), output=local_dir)
    assert values(report, "remote_path") == multiset("ai/A/data/sales.parquet")


def test_copy_rejects_target_overlapping_source(spark, store, root):
    snapshot = Snapshot("A", "sales", store("sales", [1]))
    (step,) = transfer.copy_snapshots(spark, [snapshot], lambda _: str(root))
    assert "overlaps its source" in step.error_text
    assert values(spark.read.parquet(snapshot.path)) == multiset(1)


def test_publish_buckets_overwrites_objects_and_rejects_shared_buckets(
    spark, tables, store, root, out
):
    tenants = [
        {"tenant": "My_Shop"},
        {"tenant": "B"},
        {"tenant": "C", "bucket_name": "b"},
    ]
    for name in ("My_Shop/sales.parquet", "My_Shop/stock.parquet", "B/sales.parquet"):
        store(f"local/{name}", [1, 1])
    overwritten_path = store("buckets/my-shop/sales.parquet", [7, 8, 9])
    store("buckets/my-shop/other.parquet", [4])
    store("buckets/my-shop/readme.txt", "hello")
    folders = (str(root / "local"), str(root / "buckets"))
    report = publish_buckets(spark, tables(tenants=tenants), *folders, output=out)
    assert values(report, "object_name", "action", "row_count") == multiset(
        ("sales.parquet", "replaced", 2),
        ("stock.parquet", "created", 2),
        ("other.parquet", "kept", 1),
        ("readme.txt", "kept", None),
    )
    assert values(spark.read.parquet(overwritten_path)) == multiset(1, 1)
    assert not (root / "buckets" / "b").exists()


def test_download_reports_every_unreadable_match(spark, store, root, out):
    store("a/sales_1.parquet", [1, 2])
    (single_file,) = find_data_files(store("elsewhere", [5]))
    (root / "a" / "sales_2.parquet").write_bytes(single_file.read_bytes())
    store("a/sales_3.parquet", "corrupt")
    store("a/sales_4.parquet", "")
    store("a/SALES_5.parquet", [9])
    store("a/sales_6.parquet/only.parquet", "corrupt")
    store("a/sales_7.parquet", [7])
    store("a/sales_7.parquet/second.parquet", "corrupt")
    download_args = ({"A": str(root / "a")}, "sales_*.parquet", AMOUNT_SCHEMA)
    report = download_matching(
        spark, *download_args, str(root / "got"), net="amount", output=out
    )
    assert values(report, "object_name", "status", "row_count", "net") == multiset(
        ("sales_1.parquet", "loaded", 2, 3),
        ("sales_2.parquet", "loaded", 1, 5),
        ("sales_3.parquet", "failed", None, None),
        ("sales_4.parquet", "failed", None, None),
        ("sales_6.parquet", "failed", None, None),
        ("sales_7.parquet", "failed", None, None),
    )
    assert values(spark.read.parquet(str(root / "got/A/sales_2.parquet"))) == multiset(
        5
    )


def test_download_preserves_all_columns_and_isolates_failures(spark, store, root, out):
    objects = {
        "wider": "1 AS amount, 2 AS more",
        "other": "1 AS price",
        "retyped": "'x' AS amount",
    }
    for name, columns in objects.items():
        spark.sql(f"SELECT {columns}").write.parquet(str(root / "a" / name))
    buckets = {"A": str(root / "a"), "GONE": str(root / "gone")}
    report = download_matching(
        spark, buckets, "*", AMOUNT_SCHEMA, str(root / "got"), output=out
    )
    assert values(report, "tenant", "object_name", "status") == multiset(
        ("A", "wider", "loaded"),
        ("A", "other", "failed"),
        ("A", "retyped", "failed"),
        ("GONE", "*", "failed"),
    )
    assert read_data_files(root / "got/A/wider") == read_data_files(root / "a/wider")


def test_verification_detects_shifted_nulls_and_modified_duplicates(spark, root, out):
    cases = {
        "reordered": ([("a", "b"), ("c", "d")], [("c", "d"), ("a", "b")], "match"),
        "moved_null": ([("a", None)], [(None, "a")], "mismatch"),
        "other_pair": ([("a", "a")] * 2, [("b", "b")] * 2, "mismatch"),
        "padded": ([("a", "b")], [("a ", "b")], "mismatch"),
        "lost": ([("a", "b")], [], "missing"),
        "stray": ([], [("a", "b")], "extra"),
    }
    schema = StructType.fromDDL("tenant string, one string, other string")
    folders = [str(root / "source"), str(root / "copy")]
    for side, folder in enumerate(folders):
        rows = [(name, *row) for name, case in cases.items() for row in case[side]]
        write_snapshots(spark.createDataFrame(rows, schema), folder)
    verify_publication(spark, *folders, schema, out)
    report = spark.read.parquet(f"{out}/reports/verification")
    assert values(report, "tenant", "status") == multiset(
        *((name, cases[name][2]) for name in cases)
    )


def test_manifest_lists_data_files_only(spark, store, root, out):
    df = spark.createDataFrame(
        [("a b+%/", 1), ("a b+%/", 1)], "tenant string, amount int"
    )
    write_snapshots(df, str(root / "sales"), ["a b+%/", "007"])
    store("sales/tenant=007/notes.txt", "ignored")
    totals = write_manifest(spark, str(root), out)
    assert values(totals, "tenant", "dataset", "row_count") == multiset(
        ("a b+%/", "sales", 2), ("007", "sales", 0)
    )
    sizes = values(spark.read.parquet(f"{out}/reports/manifest"), "size")
    assert sizes == multiset(*(file.stat().st_size for file in find_data_files(root)))


@pytest.mark.parametrize("name", ["people", "people.parquet"])
def test_export_writes_sidecar_descriptor(spark, out, name):
    df = spark.createDataFrame(
        [("007", " ã "), ("007", None)], "tenant string, text string"
    )
    export_with_descriptor(df, name, out, {"source": "erp", "rows_count": "0"})
    export = export_path(out, "007", "people.parquet")
    assert values(spark.read.parquet(export)) == multiset(" ã ", None)
    (descriptor,) = find_data_files(f"{export}.json")
    assert json.loads(descriptor.read_text()) == {
        "filename": "people.parquet",
        "file_size": sum(file.stat().st_size for file in find_data_files(export)),
        "file_type": "parquet",
        "rows_count": 2,
        "columns_count": 1,
        "extra_fields": {"source": "erp"},
    }


def test_send_files_preserves_bytes_and_isolates_failures(spark, store, root, out):
    (original,) = find_data_files(store("sales", [1, 2]))
    uppercase_file = root / "PREÇOS.PARQUET"
    uppercase_file.write_bytes(original.read_bytes())
    partly_encoded_uri = f"{root.as_uri()}/{uppercase_file.name}"
    paths = [
        partly_encoded_uri,
        store("notes.txt", "text"),
        str(root / "absent.parquet"),
    ]
    requests = [*(("A", path) for path in paths), ("DOWN", str(original))]
    outbox = str(root / "outbox")
    send_to_outbox = make_folder_sender(outbox)

    def sender(tenant, content, fields):
        if tenant == "DOWN":
            raise ConnectionError("the receiver is down")
        if fields["file_type"] == "parquet" and fields["origin"] == "erp":
            send_to_outbox(tenant, content, fields)

    requests_df = spark.createDataFrame(requests, "tenant string, path string")
    outcomes = send_files(
        requests_df, sender, {"file_type": "csv", "origin": "erp"}, out
    )
    assert values(summarize_deliveries(outcomes, outbox)) == multiset(
        ("A", "sent", 1, original.stat().st_size, 2),
        ("A", "refused", 1, 0, 0),
        ("A", "missing", 1, 0, 0),
        ("DOWN", "failed", 1, 0, 0),
    )
    assert (
        Path(outbox, "tenant=A", uppercase_file.name).read_bytes()
        == original.read_bytes()
    )


def test_webhook_sender_posts_form_and_checks_response_status(monkeypatch):
    calls = []

    def fake_post(url, fields, **kwargs):
        calls.append((url, fields, kwargs))
        return SimpleNamespace(raise_for_status=lambda: calls.append("checked"))

    monkeypatch.setitem(sys.modules, "requests", SimpleNamespace(post=fake_post))
    # The URL and credentials are dummy values.
    credentials = ("user", "made-up")
    webhook_sender("https://hooks.example/{tenant}", credentials)(
        "A B", b"data", {"filename": "f"}
    )
    files = {"file": ("f", b"data", "application/octet-stream")}
    expected_kwargs = {"files": files, "auth": credentials, "timeout": 30.0}
    assert calls == [
        ("https://hooks.example/A%20B", {"filename": "f"}, expected_kwargs),
        "checked",
    ]
