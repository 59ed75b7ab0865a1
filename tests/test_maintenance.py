"""Tests for tables that are updated incrementally from batches of changes."""

from datetime import date, datetime

import pytest

from retailmart.datasets.sales import build_sales
from retailmart.maintenance.parties import ContactTable, build_party_history
from retailmart.maintenance.sales import SalesStore, daily_store_sales, restated_days
from retailmart.sinks.partitioned import Commit
from tests.building import multiset, find_data_files, make_rows, values

HISTORY_ROWS = [
    {"qtds": "0.6", "posted_at": "2024-03-01"},
    {"datas": "2024-01-05", "posted_at": "2024-01-05"},
    {"datas": None, "posted_at": "2024-02-01"},
    {"tenant": "B", "posted_at": "2024-03-01"},
]
LATE = [
    {"qtds": "0.6", "posted_at": "2024-04-20"},
    {"datas": None, "posted_at": "2024-04-21"},
]


def test_late_rows_update_aggregates_and_rewrite_only_affected_partitions(
    spark, tables, out
):
    store = SalesStore(spark, tables(), out)
    store.apply(make_rows(spark, "movements", HISTORY_ROWS))
    january_files = find_data_files(f"{out}/part=A-202401")
    store.apply(make_rows(spark, "movements", LATE))
    all_files = find_data_files(out)
    SalesStore(spark, tables(), out).apply(
        make_rows(spark, "movements", HISTORY_ROWS + LATE)
    )

    assert find_data_files(out) == all_files
    assert january_files and january_files <= all_files
    assert store.applied_through() == {
        "A": datetime(2024, 4, 21),
        "B": datetime(2024, 3, 1),
    }
    assert values(store.read()) == values(
        build_sales(tables(movements=HISTORY_ROWS + LATE))
    )


def test_late_arriving_tenant_is_fully_loaded_without_rewriting_others(
    spark, tables, out
):
    early_rows = [{"posted_at": "2024-03-02 08:00:01"}]
    tenant_b = {"tenant": "B"}
    store = SalesStore(spark, tables(), out)
    store.apply(
        make_rows(
            spark, "movements", [*early_rows, {**tenant_b, "posted_at": "2024-03-01"}]
        )
    )
    tenant_a_files = find_data_files(f"{out}/part=A-202403")
    late_rows = [
        {**tenant_b, "posted_at": "2024-03-02 08:00"},
        {"tenant": "007", "posted_at": "2024-03-01"},
    ]
    store.apply(make_rows(spark, "movements", early_rows + late_rows))
    assert values(store.read(), "tenant", "Qtd") == multiset(
        ("A", 1), ("B", 2), ("007", 1)
    )
    assert tenant_a_files and find_data_files(f"{out}/part=A-202403") == tenant_a_files


def test_retry_after_interrupted_commit_does_not_double_count(
    spark, tables, out, monkeypatch
):
    def interrupt_commit(*_):
        raise KeyboardInterrupt

    store = SalesStore(spark, tables(), out)
    store.apply(make_rows(spark, "movements", HISTORY_ROWS))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Commit, "store", interrupt_commit)
        store.apply(make_rows(spark, "movements", LATE))
    retry_rows = [*LATE, {"qtds": 5, "posted_at": "2024-04-30"}]
    store.apply(make_rows(spark, "movements", retry_rows))
    assert values(store.read()) == values(
        build_sales(tables(movements=HISTORY_ROWS + retry_rows))
    )


def test_read_excludes_tenant_that_fails_in_later_batch(spark, tables, out):
    store = SalesStore(spark, tables(), out)
    store.apply(make_rows(spark, "movements", HISTORY_ROWS))
    batch = [
        {**line, "posted_at": "2024-05-01"}
        for line in ({"totas": 10**7}, {"tenant": "B"})
    ]
    store.apply(make_rows(spark, "movements", batch))
    assert store.failed_tenants() == ["A"]
    assert values(store.read(), "tenant", "Qtd") == multiset(("B", 2))


def test_merge_keeps_latest_record_including_nulls(spark, tables, out):
    def make_parties(*rows):
        columns = ("iclis", "rclis", "dtalts")
        return tables(parties=[dict(zip(columns, row)) for row in rows])["parties"]

    contacts = ContactTable(spark, out, partitions=3)
    contacts.load(
        make_parties(
            ("1", "a", None), ("2", "b", "2024-05-01"), ("3", "c", None), ("", "x")
        )
    )
    changes_df = make_parties(
        ("1 ", None, "2024-01-01"), ("2", "stale", "2024-01-01"), ("4", "d", None)
    )
    for _ in range(2):
        contacts.merge(changes_df)
        assert values(contacts.read(), "iclis", "rclis", "action") == multiset(
            ("1", None, "updated"),
            ("2", "b", "updated"),
            ("3", "c", "kept"),
            ("4", "d", "inserted"),
        )
    with pytest.raises(FileExistsError):
        contacts.load(changes_df)


def test_contact_merge_rewrites_only_affected_tenant(spark, tables, out):
    def make_parties(*tenants):
        rows = [
            {"tenant": tenant, "iclis": str(code)}
            for tenant in tenants
            for code in range(30)
        ]
        return tables(parties=rows)["parties"]

    contacts = ContactTable(spark, out, partitions=2)
    contacts.load(make_parties("A", "50% a/b"))
    initial_files = find_data_files(out)
    contacts.merge(make_parties("A").where("iclis = '7'"))
    assert {file.parts[-3][:7] for file in find_data_files(out) - initial_files} == {
        "part=A-"
    }
    assert values(contacts.read(), "action") == multiset("updated", *["kept"] * 59)


@pytest.mark.parametrize("copies", [2, 50])
def test_party_history_collapses_unchanged_versions_of_hot_key(
    tables, as_on_a_cluster, copies
):
    timestamps = [None, *(datetime(2024, 1, 1, 0, minute) for minute in range(1, 60))]
    names = [None if i // 10 % 2 else "Ana" for i in range(60)]
    versions = [
        {"iclis": "C", "rclis": name, "dtalts": ts}
        for name, ts in zip(names, timestamps)
    ]
    history_df = build_party_history(tables(parties=versions * copies))
    start_times = timestamps[::10]
    assert values(
        history_df, "version_no", "rclis", "valid_from", "valid_to"
    ) == multiset(*zip(range(1, 7), names[::10], start_times, [*start_times[1:], None]))


def test_restated_days(tables):
    days = [("01", "01"), ("04", "04"), ("05", "05"), ("05", "07"), ("07", "07")]
    lines = [
        {"emps": None, "datas": f"2024-03-{a}", "posted_at": f"2024-03-{b}"}
        for a, b in days
    ]
    old_df, new_df = (
        daily_store_sales(tables(movements=lines), date(2024, 3, n), 5) for n in (6, 8)
    )
    assert values(
        restated_days(old_df, new_df), "change_kind", "old_lines", "new_lines"
    ) == multiset(("removed", 1, None), ("changed", 1, 2), ("added", None, 1))
