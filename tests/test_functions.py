"""Tests for column expressions, covering edge cases a naive implementation would get wrong."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from retailmart.functions import amounts, dates, text


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, *rows):
        df = spark.createDataFrame(list(rows), schema)
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_normalize_code_trims_only_trailing_spaces(evaluate):
    codes = evaluate(
        text.normalize_code("c"), "c string", [" ab  "], ["ç\t"], ["  "], [None]
    )
    assert codes == [" AB", "Ç\t", "", None]


def test_composite_key_pads_without_truncating(evaluate):
    pairs = [("G1", "S2"), ("G1", ""), ("LONG", "S"), ("G1", None)]
    keys = evaluate(text.composite_key("a", "b", 3), "a string, b string", *pairs)
    assert keys == ["G1 S2", "G1", "LONGS", None]


def test_normalize_text_strips_accents_and_punctuation(evaluate):
    assert evaluate(text.normalize_text("c"), "c string", [" Anel,  coração-18k "]) == [
        "ANEL CORACAO 18K"
    ]


def test_value_of_preserves_nine_decimal_places_for_high_precision_inputs(evaluate):
    quantity = Decimal("123456789012345.678")
    unit_value = Decimal("1234.000007")
    value_expr = amounts.value_of(F.col("q"), F.col("u"))
    assert evaluate(
        value_expr, "q decimal(38,3), u decimal(38,6)", (quantity, unit_value)
    ) == [quantity * unit_value]


def test_overflow_check_accounts_for_rounding(evaluate):
    edge_cases = map(
        Decimal, ["9999999.9994", "9999999.9995", "-9999999.9994", "-9999999.9995"]
    )
    flags = evaluate(
        amounts.overflows("a", DecimalType(10, 3)), "a decimal(14,4)", *zip(edge_cases)
    )
    assert flags == [False, True, False, True]


def test_next_anniversary_crosses_year_boundary(evaluate):
    days = [date(2000, 2, 29), date(1990, 12, 20), date(1990, 12, 19)]
    anniversaries = evaluate(
        dates.next_anniversary("d", date(2024, 12, 20)), "d date", *zip(days)
    )
    assert anniversaries == [date(2025, 2, 28), date(2024, 12, 20), date(2025, 12, 19)]


@pytest.mark.parametrize(
    ("day", "months", "expected"),
    [
        (date(2025, 1, 1), 3, date(2024, 10, 1)),
        (date(2025, 1, 15), 1, date(2024, 12, 15)),
        (date(2024, 3, 31), 1, date(2024, 2, 29)),
        (date(2024, 12, 31), 12, date(2023, 12, 31)),
    ],
)
def test_months_before(day, months, expected):
    assert dates.months_before(day, months) == expected
