"""Helpers for building source tables in tests. All names, codes and amounts are synthetic."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, TimestampNTZType

from retailmart.operators.frames import from_records
from retailmart.sources.schemas import COLUMNS, get_table_schema
from retailmart.sources.tables import Tables

TENANTS = ("A", "B", "007")

_DEFAULT_SALE = {
    "emps": "S1",
    "tipoops": 1,
    "datas": "2024-03-01 10:00",
    "iclis": "C1",
    "ggrus": "PA",
    "cpros": "P1",
    "qtds": "1",
    "totas": "10",
    "posted_at": "2024-03-01 10:00",
}
_ROW_DEFAULTS = {
    "movements": _DEFAULT_SALE,
    "product_master": {"cpros": "P1", "mercs": "PA"},
    "stock_balances": {"emps": "S1", "grupos": "SHOP", "cpros": "P1", "sqtds": "1"},
    "quotas": {
        "kind": "store",
        "emps": "S1",
        "datinis": "2024-03-01",
        "datfins": "2024-03-31",
    },
    "fx_rates": {"cmoes": "USD", "datas": "2024-01-01"},
    "tenants": {"enabled": True},
}
_BASIC_CODES = [
    {"tenant": tenant, **code}
    for tenant in TENANTS
    for code in (
        {"kind": "major_group", "codigos": "PA", "relgers": 1},
        {"kind": "stock_group", "codigos": "SHOP", "tipoinvs": 1},
    )
]
_NON_NULLABLE_COLUMNS = {
    "tenant",
    "posted_at",
    "kind",
    "entry_id",
    "run_id",
    "logged_at",
    "status",
}


def make_rows(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Build a source table, using tenant A and the table's defaults for omitted fields."""
    schema = get_table_schema(table)
    converters = {
        DecimalType: lambda value: Decimal(str(value)),
        TimestampNTZType: _to_datetime,
    }

    def convert_value(name: str, value: object) -> object:
        converter = converters.get(type(schema[name].dataType))
        return converter(value) if converter and value is not None else value

    with_defaults = (
        {"tenant": "A", **_ROW_DEFAULTS.get(table, {}), **row} for row in rows
    )
    records = [
        {name: convert_value(name, value) for name, value in row.items()}
        for row in with_defaults
    ]
    return from_records(spark, records, schema)


def make_tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Build source tables from ``rows``, with three tenants and a reportable and inventory group."""
    rows.setdefault("tenants", [{"tenant": tenant} for tenant in TENANTS])
    rows["code_lists"] = _BASIC_CODES + rows.get("code_lists", [])
    return Tables(spark, lambda table: make_rows(spark, table, rows.get(table, [])))


def values(result: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each value of one column, or each tuple of several columns."""
    rows = result.select(*(columns or result.columns)).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def multiset(*items: object) -> Counter:
    """Build the expected counts to compare with the result of ``values``."""
    return Counter(items)


def get_final_plan(result: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    result.collect()
    result.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def find_data_files(folder: str | Path) -> set[Path]:
    """Find all data files under a folder. Their names change whenever they are rewritten."""
    return set(Path(folder).rglob("part-*"))


def write_dirty_copy(source: Path, target: Path) -> None:
    """Copy a source folder, duplicating 5% of the rows and setting 2% of the values to null."""
    rng = np.random.default_rng(7)

    def inject_duplicates(table: pa.Table) -> pa.Table:
        return pa.concat_tables([table, table.filter(rng.random(len(table)) < 0.05)])

    def inject_nulls(table: pa.Table) -> pa.Table:
        for index, field in enumerate(table.schema):
            if field.name not in _NON_NULLABLE_COLUMNS:
                null_mask = pa.array(rng.random(len(table)) < 0.02)
                table = table.set_column(
                    index, field, pc.if_else(null_mask, None, table[index])
                )
        return table

    for name in COLUMNS:
        table = pq.read_table(source / f"{name}.parquet")
        if name == "run_log":
            table = inject_duplicates(
                inject_nulls(table.group_by(table.column_names).aggregate([]))
            )
        elif name != "tenants":
            table = inject_nulls(inject_duplicates(table))
        pq.write_table(table, target / f"{name}.parquet")


def _to_datetime(value: object) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(str(value))
