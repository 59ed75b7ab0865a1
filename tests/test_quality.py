"""Tests for data validation and for sketch accuracy against exact counts."""

import random

import numpy as np
from retailmart.analytics.sales import approx_ticket_quantiles
from retailmart.quality.profiles import approx_hot_keys, approx_source_profile
from retailmart.quality.validation import validate_movements
from tests.building import multiset, values
from tests.comparing import query_frame


def assert_close_counts(estimates, exact):
    error = (estimates - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 2)).mean() >= 0.95
    assert (error <= np.maximum(0.15 * exact, 5)).all()


def test_validation_quarantines_invalid_rows_and_preserves_raw_values(
    spark, tables, out
):
    invalid_fields = {"datas": None, "tipoops": None, "cpros": " ", "ggrus": None}
    lines = [
        {"cpros": "p1 ", "ggrus": "pa", "totbrts": "10.01", "valrats": 0},
        {"cpros": "p2 ", "totbrts": "10.0101", "valrats": 0},
        {**invalid_fields, "totbrts": "-9999999.9995", "valrats": 0},
    ]
    quarantined = validate_movements(spark, tables(movements=lines), out).collect()
    assert {row.cpros: row.reasons for row in quarantined} == {
        "P2": ["unbalanced"],
        "": [
            "no_time",
            "no_type",
            "no_product",
            "unknown_group",
            "overflow",
            "unbalanced",
        ],
    }
    assert values(
        spark.read.parquet(f"{out}/checked_movements"), "cpros", "verdict"
    ) == multiset(("p1 ", "clean"), ("p2 ", "quarantine"), (" ", "quarantine"))


def test_profile_counts_null_blank_and_unnormalized_codes_exactly(spark, tables):
    lines = [{"cpros": code} for code in ("P1", "p1  ", "", "  ", None, "ç", "\t")]
    profile = approx_source_profile(spark, tables(movements=lines)).drop("tenant")
    assert values(profile.where("column_name IN ('cpros', 'vends')")) == multiset(
        ("cpros", 7, 1, 2, 1, 4), ("vends", 7, 7, 0, 0, 0)
    )


def test_profile_estimates_distinct_codes(spark, large_sample):
    exact = query_frame(
        large_sample,
        """SELECT tenant, column_name, count(DISTINCT code) AS exact
           FROM (UNPIVOT clean_movements ON emps, iclis, vends, cpros, codbarras, empdopnums
                 INTO NAME column_name VALUE code) GROUP BY ALL""",
    )
    merged = exact.merge(
        approx_source_profile(spark, large_sample).toPandas(), how="left"
    )
    assert_close_counts(merged.distinct_codes, merged.exact)


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark, tables):
    counts = {"THIRD": 30_000, "": 950, "UNDER": 700}
    codes = [code for code, count in counts.items() for _ in range(count)]
    codes += [f"C{number}" for number in range(90_000 - len(codes))] + [None] * 5_000
    random.Random(8).shuffle(codes)
    hot_keys_df = approx_hot_keys(
        spark, tables(movements=[{"iclis": code} for code in codes])
    )
    rows = hot_keys_df.where("column_name = 'iclis'").collect()
    assert {(row.code, row.total_rows) for row in rows} == {
        ("THIRD", 90_000),
        ("", 90_000),
    }
    assert all(
        abs(row.estimated_rows - counts[row.code]) <= 0.002 * 90_000 for row in rows
    )


def test_ticket_quantiles_are_within_rank_error_tolerance(spark, tables):
    amounts = random.Random(9).sample(range(-500, 100_000), 20_000)
    lines = [
        {"empdopnums": str(amount), "totas": amount / 10_000} for amount in amounts
    ] * 2
    lines += [{"empdopnums": None}, {"empdopnums": "X", "totas": None}]
    row = approx_ticket_quantiles(spark, tables(movements=lines)).first()
    assert row.operations == len(amounts)
    ranks = {2 * amount: rank for rank, amount in enumerate(sorted(amounts), 1)}
    for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert abs(ranks[estimate * 10_000] / len(amounts) - quantile) <= 0.005
