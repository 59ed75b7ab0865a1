"""String expressions for normalizing codes and formatting labels.

The source system pads strings with spaces and compares codes case-insensitively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(value: Column | str) -> Column:
    """Trim trailing spaces and convert to uppercase."""
    return F.upper(F.rtrim(value))


def all_non_empty(*columns: str) -> Column:
    """Build a filter for rows in which none of the columns is null or empty."""
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column) != ""
    return condition


def blank_as_null(value: Column | str) -> Column:
    """Convert empty strings to null so that aggregates ignore them."""
    return F.nullif(value, F.lit(""))


def extract_digits(value: Column | str) -> Column:
    """Keep only the digits 0-9, returning null if there are none."""
    return blank_as_null(F.regexp_replace(value, "[^0-9]", ""))


def tax_id(value: Column | str) -> Column:
    """Return a tax ID's digits, or null for a single repeated digit (a data-entry placeholder)."""
    return F.when(~extract_digits(value).rlike(r"^(.)\1*$"), extract_digits(value))


def normalize_email(value: Column | str) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return F.when(F.contains(value, F.lit("@")), F.lower(F.trim(value)))


def normalize_text(value: Column | str) -> Column:
    """Convert to uppercase, strip Portuguese accents and separate words with single spaces."""
    unaccented = F.translate(F.upper(value), "ÁÀÂÃÇÉÊÍÓÔÕÚÜ", "AAAACEEIOOOUU")
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def yes_no(condition: Column) -> Column:
    """Map a boolean to the datasets' yes/no label, treating null as no."""
    return F.when(condition, "Sim").otherwise("Nao")


def active_label(condition: Column) -> Column:
    """Map a boolean to the datasets' status label, treating null as inactive."""
    return F.when(condition, "Ativo").otherwise("Inativo")


def composite_key(first: Column | str, second: Column | str, width: int) -> Column:
    """Concatenate two codes, padding the first to ``width``. Return null if either is null."""
    padded = F.rpad(first, F.greatest(F.length(first), F.lit(width)), " ")
    return F.rtrim(F.concat(padded, second))


def remove_marker(label: Column | str, markers: Sequence[str]) -> Column:
    """Remove all occurrences of the first matching marker from ``label``, ignoring case."""
    patterns = [rf"(?iu)\Q{marker}\E" for marker in markers]
    stripped = [
        F.when(
            F.regexp_like(label, F.lit(pattern)), F.regexp_replace(label, pattern, "")
        )
        for pattern in patterns
    ]
    return F.coalesce(*stripped, label)


def ticket_id(customer_col: str, ts_col: str) -> Column:
    """Build a ``CUSTOMER-YYYY-MM-DD`` key per customer and day. Null parts are left empty."""
    return F.concat_ws(
        "", customer_col, F.lit("-"), F.col(ts_col).cast("date").cast("string")
    )
