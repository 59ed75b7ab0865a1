"""Tests for streaming jobs, restarting each query between input batches."""

from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from retailmart.sinks.partitioned import Commit
from retailmart.sources.tables import table_path
from retailmart.streaming import rates, runs, sales, targets
from retailmart.streaming.jobs import STATE_SETTINGS
from tests.building import multiset, find_data_files, make_rows, values


@pytest.fixture
def deliver(spark, tmp_path, out):
    """Return a function that appends input, restarts the job and reads its output once caught up."""
    inbox = str(tmp_path / "inbox")

    def run_job(job_factory, source, **rows_by_table):
        for table, rows in rows_by_table.items():
            writer = make_rows(spark, table, rows).coalesce(2).write.mode("append")
            writer.parquet(table_path(inbox, table))
        job = job_factory(spark, source, inbox, out)
        job.catch_up()
        return job.read()

    return run_job


def test_sales_lines_are_enriched_and_ingested_exactly_once(tables, deliver):
    source = tables(
        companies=[
            {"tenant": "007", "cemps": "s1", "class": name}
            for name in ("MALL", "STREET")
        ],
        parties=[{"tenant": "007", "iclis": "V1", "rclis": "Ana "}],
    )
    line = {"tenant": "007", "vends": "v1"}
    assert deliver(sales.land_sales, source, movements=[{"tipoops": 95}]).isEmpty()
    deliver(sales.land_sales, source, movements=[line, line])
    ingested_df = deliver(sales.land_sales, source, movements=[line, {}])
    assert values(ingested_df, "tenant", "store_class", "seller_name") == multiset(
        *[("007", "STREET", "Ana")] * 3, ("A", None, None)
    )


@pytest.mark.parametrize("committed", [False, True])
def test_late_line_updates_daily_totals_exactly_once_after_crash(
    tables, deliver, monkeypatch, committed
):
    def simulate_crash(*args):
        if committed:
            original_store(*args)
        raise OSError("the job was killed")

    original_store = Commit.store
    deliver(sales.daily_sales, tables(), movements=[{"emps": None}, {"datas": None}])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Commit, "store", simulate_crash)
        deliver(
            sales.daily_sales,
            tables(),
            movements=[{"emps": None, "posted_at": "2030-01-01"}],
        )
    totals_df = deliver(sales.daily_sales, tables())
    assert values(totals_df) == multiset(("A", None, date(2024, 3, 1), 2, 2, 20, 1, 10))


def test_reads_inbox_partitioned_by_tenant(spark, tables, deliver, tmp_path):
    lines_df = make_rows(spark, "movements", [{"tenant": "007"}])
    lines_df.write.partitionBy("tenant").parquet(
        table_path(str(tmp_path / "inbox"), "movements")
    )
    assert values(deliver(sales.daily_sales, tables()), "tenant", "emps") == multiset(
        ("007", "S1")
    )


def test_rejects_table_from_another_checkpoint(spark, tables, deliver, out):
    Commit(1, notes={"stream": "an earlier one", "batch": 0}).store(
        spark, f"{out}/daily_sales"
    )
    with pytest.raises(
        StreamingQueryException, match="does not belong with its checkpoint"
    ):
        deliver(sales.daily_sales, tables(), movements=[{}])


def test_rejects_table_with_missing_batch(tables, deliver, monkeypatch):
    monkeypatch.setattr(Commit, "store", lambda *_: None)
    deliver(sales.daily_sales, tables(), movements=[{}])
    with pytest.raises(
        StreamingQueryException, match="does not belong with its checkpoint"
    ):
        deliver(sales.daily_sales, tables(), movements=[{}])


def test_deduplicates_rows_before_shuffle(spark, tables, tmp_path, out):
    inbox = str(tmp_path / "inbox")
    make_rows(spark, "quotas", [{}] * 100).repartition(2).write.parquet(
        table_path(inbox, "quotas")
    )
    job = targets.distinct_targets(spark, tables(), inbox, out)
    query = job.follow("0 seconds")
    query.processAllAvailable()
    query.stop()
    (state,) = query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        1,
    )
    assert "rocksdbPutCount" in state.customMetrics
    assert job.read().count() == 1
    assert not any(spark.conf.get(key, None) for key in STATE_SETTINGS)


def test_joins_lines_and_headers_regardless_of_arrival_order(tables, deliver):
    def make_headers(*pairs):
        return [
            {"empdopnums": operation, "codevents": campaign}
            for operation, campaign in pairs
        ]

    deliver(
        sales.campaign_lines,
        tables(),
        movements=[{"empdopnums": "1"}, {"empdopnums": "1"}, {"empdopnums": None}],
        operation_headers=make_headers(("2", "X"), (None, "X")),
    )
    joined_df = deliver(
        sales.campaign_lines,
        tables(),
        movements=[{"empdopnums": "2"}, {"empdopnums": "3"}],
        operation_headers=make_headers(("1", "X"), ("2", "x "), ("2", "Y"), ("3", " ")),
    )
    assert values(joined_df, "empdopnums", "codevents") == multiset(
        ("1", "X"), ("1", "X"), ("2", "X"), ("2", "Y")
    )


def test_late_line_merges_visits_across_month_boundary(tables, deliver, out):
    def sessionize(*times):
        visits_df = deliver(
            sales.customer_visits, tables(), movements=[{"datas": t} for t in times]
        )
        return values(visits_df, "first_at", "lines")

    january_ts = datetime(2024, 1, 10)
    february_ts = datetime(2024, 2, 29, 22, 30)
    march_ts = datetime(2024, 3, 1, 0, 30)
    after_gap_ts = datetime(2024, 3, 1, 1, 30, 0, 1)
    visit_starts = (january_ts, february_ts, march_ts, after_gap_ts)
    assert sessionize(*visit_starts) == multiset(*((time, 1) for time in visit_starts))
    january_files = find_data_files(f"{out}/visits/part=A-202401")
    assert sessionize("2024-02-29 23:30") == multiset(
        (january_ts, 1), (february_ts, 3), (after_gap_ts, 1)
    )
    assert (
        january_files
        and find_data_files(f"{out}/visits/part=A-202401") == january_files
    )
    deliver(
        sales.customer_visits,
        tables(),
        movements=[{"tenant": "B", "datas": january_ts}],
    )
    assert find_data_files(f"{out}/visits/part=A-202401") == january_files


def test_late_line_does_not_split_long_visit(tables, deliver):
    def make_lines(*times):
        return [{"datas": f"2024-03-05 {time}"} for time in times]

    deliver(
        sales.customer_visits,
        tables(),
        movements=make_lines("09:00", "10:00", "11:00", "12:00"),
    )
    visits_df = deliver(
        sales.customer_visits, tables(), movements=make_lines("09:10", "12:50")
    )
    assert values(visits_df, "lines") == multiset(6)


def test_stale_quote_does_not_overwrite_latest_rate(tables, deliver):
    latest_quotes = [{"valos": 5}, {"valos": None}, {"cmoes": "EUR", "valos": None}]
    deliver(rates.current_rates, tables(), fx_rates=latest_quotes)
    stale_quotes = [
        {"cmoes": code, "valos": 9, "datas": "2023-01-01"}
        for code in ("USD", "EUR", None)
    ]
    rates_df = deliver(
        rates.current_rates, tables(), fx_rates=[*stale_quotes, {"valos": 0}]
    )
    assert values(rates_df, "cmoes", "low_rate", "high_rate") == multiset(
        ("USD", 0, 5), ("EUR", None, None)
    )


def test_deduplicates_targets_across_restarts(tables, deliver):
    deliver(targets.distinct_targets, tables(), quotas=[{"cotas": 1}])
    second_batch = [{"emps": "s1 ", "cotas": 2}, {"datfins": None, "cotas": 3}]
    assert values(
        deliver(targets.distinct_targets, tables(), quotas=second_batch), "cotas"
    ) == multiset(1, 3)


def test_target_alert_is_emitted_once_when_batch_is_replayed(
    tables, deliver, monkeypatch
):
    def process_sales(*lines):
        rows = [{"posted_at": f"2024-04-{day:02}", "totas": net} for day, net in lines]
        return values(
            deliver(targets.target_alerts, source, movements=rows), "reached_at", "net"
        )

    def simulate_crash(*_):
        raise OSError("the job was killed")

    source = tables(
        quotas=[{"cotas": 100}, {"cotas": 50}, {"cotas": 0, "datinis": "2024-01-01"}]
    )
    assert process_sales((1, 60), (2, 70), (2, -50)) == multiset()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(targets, "_standings_after", simulate_crash)
        process_sales((3, 20), (4, -90))
    assert process_sales((5, 500)) == multiset((datetime(2024, 4, 3), 100))


def test_inactive_run_is_marked_stalled_when_event_time_advances(tables, deliver):
    def process_entries(*entries):
        columns = ("entry_id", "run_id", "logged_at", "kind", "status")
        rows = [
            dict(zip(columns, entry), logged_at=f"2024-01-01 {entry[2]}")
            for entry in entries
        ]
        progress_df = deliver(runs.run_progress, tables(), run_log=rows)
        return values(progress_df.drop("last_seen"))

    step_entry = (2, "slow", "10:00", "extract", "success")
    job_entries = [
        (1, "slow", "09:00", "job", "running"),
        (4, "ok", "09:00", "job", "completed"),
    ]
    completed_run = ("ok", "completed", 0, 0, False)
    assert process_entries(*job_entries, step_entry) == multiset(
        ("slow", "running", 1, 0, False), completed_run
    )
    updated_progress = process_entries(
        step_entry,
        (3, "ok", "09:00", "job", "running"),
        (5, "new", "11:01", "upload", "failed"),
    )
    assert updated_progress == multiset(
        ("slow", "running", 1, 0, True), completed_run, ("new", None, 0, 1, False)
    )


def test_new_run_entries_do_not_rewrite_earlier_partitions(tables, deliver, out):
    def process_entries(*entries):
        columns = ("entry_id", "run_id", "logged_at", "kind", "status")
        rows = [dict(zip(columns, entry)) for entry in entries]
        progress_df = deliver(runs.run_progress, tables(), run_log=rows)
        return values(progress_df, "run_id", "status", "steps_done")

    process_entries(
        (1, "old", "2024-01-31", "job", "running"),
        (2, "old", "2024-01-31", "extract", "success"),
    )
    january_files = find_data_files(f"{out}/run_progress/part=202401")
    updated_progress = process_entries(
        (3, "old", "2024-02-01", "job", "completed"),
        (4, "new", "2024-02-02", "job", "failed"),
    )
    assert updated_progress == multiset(("old", "completed", 1), ("new", "failed", 0))
    assert (
        january_files
        and find_data_files(f"{out}/run_progress/part=202401") == january_files
    )
