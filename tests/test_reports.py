"""Test data quality checks and growth reports on small datasets with hand-computed results."""

from datetime import date

from retailmart.analytics.growth import like_for_like_sales, sales_bridge
from retailmart.monitoring.runs import overlapping_runs
from retailmart.quality.master_data import contact_coverage, suspect_quotes
from tests.building import multiset, values


def test_fx_rate_jump_is_measured_from_last_valid_rate(spark, tables):
    rates = [(1, 5), (2, "5.5"), (3, 0), (4, "5.6"), (5, 56), (5, "5.6"), (6, None)]
    quotes = [{"datas": f"2024-01-0{day}", "valos": rate} for day, rate in rates]
    flagged_quotes = suspect_quotes(spark, tables(fx_rates=quotes)).collect()
    assert {row.datas.day: row.faults for row in flagged_quotes} == {
        3: ["unusable"],
        5: ["conflicting", "jump"],
        6: ["unusable"],
    }


def test_contact_coverage_excludes_placeholder_values(spark, tables):
    # The tax IDs and email addresses are dummy values.
    parties = [
        {
            "iclis": "1",
            "inativas": 0,
            "cpfs": "000.000",
            "emails": "none",
            "nascs": "1900-01-01",
        },
        {"iclis": "2", "inativas": 0, "cpfs": "1.2", "contavens": " "},
        {"iclis": "2", "emails": "ana@mail.example"},
        {"iclis": "3", "inativas": 1, "faxs": "555"},
    ]
    result = contact_coverage(spark, tables(parties=parties))
    assert values(result) == multiset(("A", None, 2, 1, 0, 1, 0, 0, 1))


def test_overlapping_runs_are_detected_per_tenant(spark, tables):
    hours = {"long": (1, 5), "inside": (2, 3), "touching": (3, 3), "after": (6, 7)}
    entries = [
        {"run_id": run, "logged_at": f"2024-01-01 0{hour}:00"}
        for run in hours
        for hour in hours[run]
    ]
    entries.append(
        {"run_id": "elsewhere", "tenant": "B", "logged_at": "2024-01-01 02:00"}
    )
    result = overlapping_runs(spark, tables(run_log=entries))
    assert values(result, "run_id", "others") == multiset(
        ("inside", 1), ("touching", 2)
    )


def test_like_for_like_growth_excludes_store_openings_and_closures(spark, tables):
    sales = [
        ("S1", 2023, 100),
        ("S1", 2024, 110),
        ("CLOSED", 2023, 50),
        ("OPENED", 2024, 500),
    ]
    lines = [
        {"emps": store, "datas": f"{year}-02-28", "totas": net}
        for store, year, net in sales
    ]
    result = like_for_like_sales(spark, tables(movements=lines))
    assert values(result, "month_start", "net", "year_ago_net", "growth") == multiset(
        (date(2023, 2, 1), 150, 0, None), (date(2024, 2, 1), 610, 150, 0.1)
    )


def test_sales_bridge_components_sum_to_total(spark, tables):
    sales = [("BOTH", 2023, 2, 20), ("BOTH", 2024, 3, 36), ("NEW", 2024, 1, 7)]
    sales += [("GONE", 2023, 2, 8), ("GONE", 2024, -1, -4)]
    lines = [
        {"cpros": product, "datas": f"{year}-06-01", "qtds": quantity, "totas": net}
        for product, year, quantity, net in sales
    ]
    result = sales_bridge(spark, tables(movements=lines))
    assert values(result) == multiset(("A", "PA", 28, 10, 6, 7, -12, 39))
