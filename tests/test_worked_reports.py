"""Tests for reports against hand-calculated results, covering ties, nulls and boundary dates."""

from datetime import date, datetime, timedelta

import pytest

from retailmart.catalog import REPORTS
from tests.building import multiset, values

MARCH = date(2024, 3, 1)


@pytest.fixture
def report(spark, tables):
    return lambda name, **rows_by_table: REPORTS[name](spark, tables(**rows_by_table))


def rows(columns, *records):
    return [dict(zip(columns.split(), record)) for record in records]


def make_run_log_entries(*entries):
    """Build one run's log entries from (day in January, kind, status, dataset[, row count])."""
    columns = ("kind", "status", "dataset", "row_count")
    return [
        dict(
            zip(columns, fields),
            entry_id=entry_id,
            run_id="r",
            logged_at=datetime(2024, 1, day),
        )
        for entry_id, (day, *fields) in enumerate(entries)
    ]


def make_daily_rows(sku, start_date, quantities):
    days = (start_date + timedelta(offset) for offset in range(len(quantities)))
    return [
        {"cpros": sku, "datas": day, "qtds": quantity}
        for day, quantity in zip(days, quantities)
    ]


def test_stock_transfers(report):
    balances = rows(
        "emps sqtds", ("G2", 5), ("G1", 3), ("G1", 3), ("T2", -4), ("T1", None), ("", 9)
    )
    sales = rows(
        "emps datas qtds",
        ("G1", "2024-10-01", 1),
        ("G2", "2024-09-30 23:59", 9),
        ("T1", "2024-12-31 23:59", 2),
        ("T1", "2025-01-01", 9),
        ("T2", "2024-11-01", 7),
    )
    transfers_df = report("stock_transfers", stock_balances=balances, movements=sales)
    assert values(transfers_df, "from_store", "to_store", "quantity") == multiset(
        ("G1", "T2", 5), ("G2", "T2", 2), ("G2", "T1", 2)
    )


def test_stock_cover(report):
    balances = rows(
        "cpros sqtds", ("MOVES", 1), ("MOVES", 1), ("IDLE", 4), ("NONE", None)
    )
    sales = rows(
        "cpros datas qtds",
        ("MOVES", "2024-01-01", 5),
        ("MOVES", "2024-12-31", -1),
        ("IDLE", "2023-12-31 23:59", 3),
        ("OUT", MARCH, 1),
        ("GONE", "2023-05-05", 1),
    )
    cover_df = report("stock_cover", stock_balances=balances, movements=sales)
    assert values(cover_df.drop("tenant", "emps")) == multiset(
        ("MOVES", 2, 4, date(2024, 1, 1), "moving", 183),
        ("IDLE", 4, 0, date(2023, 12, 31), "idle", None),
        ("NONE", 0, 0, None, "out", None),
        ("OUT", 0, 1, MARCH, "out", None),
    )


def test_store_daily_trend(report):
    sales = [("2023-01-01", 10), ("2024-01-27", 15), ("2024-01-27", None), (None, 9)]
    trend_df = report("store_daily_trend", movements=rows("datas totas", *sales))
    metrics_by_date = {str(row.sale_date): row[3:] for row in trend_df.collect()}
    assert (len(metrics_by_date), min(metrics_by_date), max(metrics_by_date)) == (
        730,
        "2023-01-02",
        "2024-12-31",
    )
    assert metrics_by_date["2023-01-28"] == (0, 10, 10, 0, None)
    assert metrics_by_date["2023-01-29"] == (0, 10, 0, 0, None)
    assert metrics_by_date["2024-01-27"] == (15, 15, 15, 10, 0.5)
    assert metrics_by_date["2024-01-28"] == (0, 15, 15, 0, None)
    assert metrics_by_date["2024-02-01"] == (0, 0, 15, 0, None)


def test_select_top_skus(report):
    start_date = date(2023, 1, 2)
    lines = [
        *(line for sku in "DCB" for line in make_daily_rows(sku, start_date, [2] * 10)),
        *make_daily_rows("JUST", start_date, [1] * 10),
        *make_daily_rows("EARLY", start_date - timedelta(1), [9] * 10),
        *make_daily_rows("RETURNED", start_date, [*[9] * 9, None, -72]),
    ]
    assert values(
        report("select_top_skus", movements=lines).drop("tenant")
    ) == multiset(("B", 20, 10, 1), ("C", 20, 10, 2))


def test_weekly_volume_series(report):
    lines = [
        *make_daily_rows("P", date(2023, 1, 1), [1] * 11),
        *make_daily_rows("LATE", date(2024, 12, 21), [5] * 10),
    ]
    series = (
        report("weekly_volume_series", movements=lines).orderBy("week_start").collect()
    )
    weekly_metrics = [row[3:] for row in series]
    assert (len(weekly_metrics), series[-1].week_start) == (104, date(2024, 12, 23))
    assert weekly_metrics[:2] == [(7, None, None, None), (3, 7, None, None)]
    assert weekly_metrics[3:6] == [
        (0, 0, None, None),
        (0, 0, None, 2.5),
        (0, 0, None, 0.75),
    ]
    assert weekly_metrics[51:54] == [(0, 0, None, 0), (0, 0, 7, 0), (0, 0, 3, 0)]


def test_store_target_attainment(report):
    quotas = rows(
        "datinis datfins cotas",
        ("2024-03-01 12:00", "2024-03-31", 10),
        ("2024-03-01", "2024-03-31", 40),
        ("2024-03-31", "2024-04-01", 0),
        ("2024-04-01", "2024-03-01", None),
        (None, "2024-03-31", 5),
    )
    times = ["2024-02-29 23:59", MARCH, "2024-03-31 23:59", "2024-04-01"]
    lines = rows("datas totas", *zip(times, [1, 2, 8, 4]))
    result_df = report("store_target_attainment", quotas=quotas, movements=lines)
    assert values(result_df, "target", "net", "attainment") == multiset(
        (40, 10, 0.25), (0, 12, None), (None, 0, None)
    )


def test_seller_target_attainment(report):
    seller_targets = {"ana": 20, "BIA": 10, "CRIS": None, None: 5}
    quotas = [
        {"kind": "seller", "usuars": name, "cotas": seller_targets[name]}
        for name in seller_targets
    ]
    lines = rows(
        "vends emps", ("ANA ", "S1"), ("BIA", "S1"), ("CRIS", "S2"), (None, "S1")
    )
    result_df = report("seller_target_attainment", quotas=quotas, movements=lines)
    assert values(result_df, "usuars", "net", "attainment", "place") == multiset(
        ("ANA", 10, 0.5, 1), ("BIA", 10, 1, 1), ("CRIS", 0, None, 3)
    )


def test_convert_currency_as_of(report):
    quotes = rows(
        "datas valos",
        ("2024-03-05 10:00", 2),
        ("2024-03-05 10:00", 3),
        ("2024-03-06", None),
        ("2024-03-20", "0.5"),
    )
    times = [
        "2024-03-05 09:59:59.999999",
        "2024-03-05 10:00",
        "2024-03-19",
        "2024-03-31",
        None,
    ]
    lines = [
        *({"datas": time} for time in times),
        {"cpros": "LOCAL"},
        {"cpros": "UNKNOWN"},
    ]
    products = rows(
        "cpros pcuss moecusfs", ("P1", 10, "usd"), ("P1", 9, "EUR"), ("LOCAL", 7, None)
    )
    result_df = report(
        "convert_currency_as_of",
        fx_rates=quotes,
        movements=lines,
        product_master=products,
    )
    assert values(result_df.drop("tenant")) == multiset(
        ("P1", MARCH, 75, 20, 1), ("LOCAL", MARCH, 7, 7, 1)
    )


def test_campaign_results(report):
    lines = rows(
        "empdopnums iclis datas valrats totbrts",
        ("OLD", "C1", "2023-12-31 23:59", None, 0),
        ("O1", "C1", "2024-01-01", 1, 10),
        ("O1", "C2", "2024-01-01 18:00", 4, 10),
        ("O1", "", "2024-01-01", None, None),
        ("O2", "C2", "2024-01-01 09:00", 1, 10),
        ("O1", "C3", None, 1, 1),
    )
    headers = rows(
        "empdopnums codevents",
        ("O1", "MAY"),
        ("O1", "xmas"),
        ("O1", "XMAS"),
        ("O2", ""),
    )
    campaigns = [
        {"kind": "campaign", "codigos": "XMAS", "descs": name}
        for name in ("Natal", "Festas")
    ]
    result_df = report(
        "campaign_results",
        movements=lines,
        operation_headers=headers,
        code_lists=campaigns,
    )
    assert values(result_df.drop("tenant")) == multiset(
        (None, 2023, None, 1, 1, 10, None),
        (None, 2024, None, 1, 1, 10, 0.1),
        ("XMAS", 2024, "Natal", 2, 1, 30, 0.25),
    )


def test_sales_reconciliation(report):
    result_df = report(
        "sales_reconciliation",
        movements=[
            {"empdopnums": "O1"},
            {"emps": None, "datas": None, "totas": None},
            *rows("tipoops ggrus", (90, "?"), (None, "PA"), (89, "?"), (1, "NO")),
        ],
        companies=[{"cemps": "S1"}, {"cemps": "s1"}, {"cemps": None}, {"cemps": None}],
        operation_headers=rows("empdopnums codevents", ("O1", "E"), ("O1", None)),
        code_lists=rows(
            "kind codigos", ("major_group", "NO"), *[("campaign", "E")] * 2
        ),
    )
    assert values(result_df.drop("tenant")) == multiset(
        (MARCH, "kept", 1, 10, 6, 60),
        (None, "kept", 1, 0, 1, 0),
        (MARCH, "other_type", 2, 20, 0, 0),
        (MARCH, "unknown_group", 1, 10, 0, 0),
        (MARCH, "unreportable", 1, 10, 0, 0),
    )


def test_snapshot_freshness(report):
    entries = make_run_log_entries(
        (2, "upload", "success", "sales"),
        (2, "extract", "success", "sales", 5),
        (2, "extract", "failed", "sales"),
        (1, "extract", "failed", "sales"),
        (3, "extract", "success", "stores", 0),
        (3, "upload", "success", "stores"),
        (4, "extract", "failed", "sellers"),
    )
    result_df = report("snapshot_freshness", run_log=entries * 2, tenants=[{}])
    jan_2 = datetime(2024, 1, 2)
    jan_3 = datetime(2024, 1, 3)
    assert values(result_df.drop("tenant", "dataset")) == multiset(
        (jan_2, 5, jan_2, 1, True),
        (jan_3, 0, jan_3, 0, False),
        (None, None, None, 1, False),
        *[(None, None, None, 0, False)] * 5,
    )


def test_row_count_drops(report):
    counts = [0, 100, 50, None, 49, 60, 60, 0, 31, 29]
    entries = make_run_log_entries(
        *((1, "extract", "success", "sales", count) for count in counts)
    )
    result_df = report("row_count_drops", run_log=entries * 2)
    assert values(result_df, "row_count", "usual_rows", "emptied") == multiset(
        (49, 100, False), (0, 100, True), (29, 60, False)
    )


def test_run_results(report):
    entries = make_run_log_entries(
        (2, "extract", "success", "sales", 5),
        (1, "extract", "failed", "sales"),
        (2, "extract", "success", "stores", 7),
        (2, "extract", "failed", "stores"),
        (2, "upload", "success", "sales"),
        (2, "download", "failed", None),
        (3, "cleanup", "failed", "sales"),
    )
    assert tuple(report("run_results", run_log=entries * 2).first()) == (
        "r",
        None,
        None,
        1,
        1,
        5,
        1,
        1,
        0,
        ["download:A/", "extract:A/stores"],
    )
