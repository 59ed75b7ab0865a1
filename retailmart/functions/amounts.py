"""Exact decimal arithmetic for monetary amounts and quantities."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

QUANTITY = DecimalType(38, 3)
MONEY = DecimalType(38, 4)
VALUE = DecimalType(38, 9)
CENT = Decimal("0.01")


def coalesce_zero(amount: Column | str, result_type: DecimalType) -> Column:
    """Cast ``amount`` to ``result_type``, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(result_type)


def total(amount: Column | str, result_type: DecimalType) -> Column:
    """Return the sum cast to ``result_type``, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount), result_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def share(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if ``denominator`` is not positive."""
    return F.when(denominator > 0, safe_divide(numerator, denominator))


def to_local_currency(price_col: str, rate_col: str) -> Column:
    """Multiply a price by its exchange rate. A null rate means it is already in local currency."""
    return F.col(price_col) * F.coalesce(rate_col, F.lit(Decimal(1)))


def value_of(quantity: Column, unit_value: Column) -> Column:
    """Multiply a quantity (scale 3) by a unit value (scale 6), keeping all 9 decimal places.

    Spark reduces the scale to 6 when multiplying high-precision decimals. Multiplying by integer
    thousandths and rescaling afterwards stays exact even when the operands are large aggregates.
    """
    thousandths = (quantity * 1000).cast(DecimalType(38, 0))
    return (
        (thousandths * unit_value).cast(DecimalType(34, 6)) * Decimal("0.001")
    ).cast(VALUE)


def overflows(amount_col: str, dtype: DecimalType) -> Column:
    """Check whether ``amount_col`` would overflow ``dtype`` after rounding.

    Comparing the stored value with literals lets Parquet statistics prune nearly every row group.
    """
    limit = Decimal(10) ** (dtype.precision - dtype.scale) - Decimal(5).scaleb(
        -dtype.scale - 1
    )
    return (F.col(amount_col) >= limit) | (F.col(amount_col) <= -limit)
