"""End-to-end CLI tests, from tenant configuration to run status."""

import json
from datetime import date
from pathlib import Path

import pytest

from retailmart.cli import main
from retailmart.monitoring.runs import run_history
from retailmart.publishing.payloads import make_folder_sender
from retailmart.sinks.partitioned import read_committed
from retailmart.sources.tables import table_path
from tests.building import multiset, values


@pytest.fixture
def source(tables, tmp_path):
    source_dir = str(tmp_path / "source")
    rows_by_table = {
        "companies": [{"cemps": "S1"}, {"tenant": "B"}],
        "quotas": [{"tenant": "B", "cotas": 2**31}],
        "fx_rates": [{"valos": 5}],
        "movements": [{}],
        "parties": [{"iclis": "C1"}],
        "operation_headers": [],
        "code_lists": [],
    }
    source_tables = tables(**rows_by_table)
    for table in rows_by_table:
        source_tables.stored(table).coalesce(1).write.parquet(
            table_path(source_dir, table)
        )
    assert main(["configure", source_dir, "A", "B=special"]) == 0
    return source_dir


def test_run_publish_upload_and_status(spark, source, out, tmp_path, capsys):
    assert main(["run", source, out, "--dataset", "stores"]) == 0
    assert main(["publish", out, str(tmp_path / "remote"), "--kind", "daily"]) == 0
    assert main(["upload", source, out, str(tmp_path / "buckets")]) == 0
    assert (
        main(["deliver", source, out, str(tmp_path), "A", "--dataset", "stores"]) == 0
    )
    for destination in ("remote/ai/A/daily", "buckets/special", "a"):
        assert Path(tmp_path, destination, "stores.parquet").is_dir()
    capsys.readouterr()
    assert main(["status", out, run_history(spark, out).first().run_id]) == 0
    assert json.loads(capsys.readouterr().out)["status"] == "completed"


def test_download_send_and_manifest(spark, source, out, tmp_path, monkeypatch):
    buckets = str(tmp_path / "buckets")
    outbox = str(tmp_path / "outbox")
    assert main(["run", source, out, "--dataset", "stores"]) == 0
    assert main(["upload", source, out, buckets]) == 0
    assert main(["download", source, out, buckets, "--tenant", "A"]) == 0
    assert values(
        spark.read.parquet(f"{out}/downloads/A/stores.parquet"), "Empresa"
    ) == multiset("S1")
    assert [main(["manifest", out]) for _ in range(2)] == [0, 0]
    assert values(spark.read.parquet(f"{out}/reports/manifest"), "tenant") == multiset(
        "A", "B"
    )
    monkeypatch.setattr(
        "retailmart.cli.webhook_sender", lambda url, login: make_folder_sender(url)
    )
    assert (
        main(["send", source, out, outbox, "--dataset", "stores", "--tenant", "A"]) == 0
    )
    assert values(spark.read.parquet(outbox), "tenant", "Empresa") == multiset(
        ("A", "S1")
    )
    assert Path(outbox, "tenant=A", "stores.parquet").is_file()


def test_backfill_binds_query_parameters_for_each_period(spark, source, out, tmp_path):
    query = "SELECT date_add(:first_day, :more) AS day, :note AS note"
    Path(tmp_path, "days.sql").write_text(query)
    options = ["--tenant=A", "--param=more=2", "--param=note=007"]
    assert (
        main(
            [
                "backfill",
                source,
                out,
                str(tmp_path),
                "2024-01-01",
                "2024-02-01",
                *options,
            ]
        )
        == 0
    )
    assert values(spark.read.parquet(f"{out}/days"), "day", "note") == multiset(
        (date(2024, 1, 3), "007"), (date(2024, 2, 3), "007")
    )


def test_merge_contacts_does_initial_load_then_upserts(spark, source, out):
    for action in ("kept", "updated"):
        assert main(["merge-contacts", source, out]) == 0
        assert values(read_committed(spark, f"{out}/contacts"), "action") == multiset(
            action
        )


def test_exit_codes_distinguish_job_failures_from_usage_errors(source, out, capsys):
    assert main(["run", source, out, "--dataset", "store_targets"]) == 1
    assert main(["run", source, out, "--tenant", "a"]) == 2
    assert "Available: A, B" in capsys.readouterr().err
    assert main(["run", source, out, "--dataset", "nothing"]) == 2
    assert main(["status", out, "no-such-run"]) == 2
    assert main(["report", source, out, "daily_rates", "--set", "days=many"]) == 2


def test_report_accepts_date_and_parameters(spark, source, out):
    assert (
        main(
            ["report", source, out, "daily_rates", "--today=2024-01-11", "--set=days=2"]
        )
        == 0
    )
    assert values(
        spark.read.parquet(f"{out}/reports/daily_rates"), "age_days"
    ) == multiset(8, 9)


def test_forecast_starts_on_given_date(spark, source, out):
    assert (
        main(["report", source, out, "forecast_store_sales", "--today=2026-01-05"]) == 0
    )
    weeks = values(
        spark.read.parquet(f"{out}/reports/forecast_store_sales"), "week_start"
    )
    assert min(weeks) == date(2026, 1, 5)
    errors_df = spark.read.parquet(f"{out}/reports/store_sales_forecast_errors")
    assert values(errors_df, "forecasts", "squared_error") == multiset((0, None))
    Path(out, "blocked").write_text("a file where the destination should be")
    invalid_destination_arg = f"--set=destination={out}/blocked"
    assert (
        main(["report", source, out, "forecast_store_sales", invalid_destination_arg])
        == 1
    )


def test_stream_and_incremental_refresh(spark, source, out, capsys):
    assert main(["stream", source, source, out, "current_rates"]) == 0
    assert values(
        read_committed(spark, f"{out}/current_rates"), "high_rate"
    ) == multiset(5)
    assert main(["refresh-sales", source, out]) == 0
    assert "Applied through 2024-03-01 10:00:00" in capsys.readouterr().out
