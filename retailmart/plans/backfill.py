"""Backfill historical data period by period from parameterized SQL files."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from datetime import date, timedelta
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from retailmart.functions.dates import months_before
from retailmart.operators.frames import from_records
from retailmart.plans.queries import query_dataset, read_query_files
from retailmart.plans.runs import extract_datasets
from retailmart.sinks.ledger import Ledger
from retailmart.sinks.snapshots import read_snapshots
from retailmart.sources.tables import Source, open_tables
from retailmart.sources.tenants import read_tenant_config
from retailmart.storage import child_path

_REPORT_SCHEMA = (
    "tenant string, dataset string, first_day date, status string, row_count bigint, "
    "error_text string"
)


class Period(NamedTuple):
    """A date range bound to a query's ``:first_day`` and ``:last_day`` parameters."""

    first_day: date
    last_day: date


def periods_between(first_day: date, last_day: date, months: int) -> list[Period]:
    """Split a date range into consecutive periods of ``months`` each; the last may be shorter."""
    if months < 1:
        raise ValueError("A period must last at least a month")
    periods, start = [], first_day
    while start <= last_day:
        next_start = months_before(first_day, -months * (len(periods) + 1))
        periods.append(Period(start, min(next_start - timedelta(1), last_day)))
        start = next_start
    return periods


def backfill(
    spark: SparkSession,
    source: Source,
    folder: str,
    periods: Iterable[Period],
    output: str,
    parameters: Mapping[str, Any] | None = None,
    tenants: Iterable[str] | None = None,
) -> DataFrame:
    """Run every query file in ``folder`` per tenant and period, returning a status row for each.

    Each result, even if empty, overwrites only the partition
    ``OUTPUT/DATASET/period=FIRST_DAY/tenant=TENANT``. A query with an unbound parameter fails
    without stopping the others.
    """
    tables = open_tables(spark, source)
    tenant_names = read_tenant_config(tables).select(tenants)
    queries = read_query_files(spark, folder)
    datasets = [
        replace(
            query_dataset(name, sql, {**(parameters or {}), **period._asdict()}),
            period=period.first_day,
        )
        for period in periods
        for name, sql in queries.items()
    ]
    datasets_by_label = {dataset.label: dataset for dataset in datasets}
    if len(datasets_by_label) < len(datasets):
        raise ValueError("No two periods may begin on the same day")
    with Ledger(spark, output).job() as ledger:
        steps = extract_datasets(
            tables, output, dict.fromkeys(datasets, tenant_names), ledger
        )
    records = [
        step.as_record() | {"dataset": dataset.name, "first_day": dataset.period}
        for step in steps
        for dataset in [datasets_by_label[step.dataset]]
    ]
    return from_records(spark, records, _REPORT_SCHEMA)


def read_backfill(spark: SparkSession, output: str, dataset: str) -> DataFrame:
    """Read all rows of a backfilled dataset, including the ``tenant`` and ``period`` columns."""
    return read_snapshots(spark, child_path(output, dataset))
