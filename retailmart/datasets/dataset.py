"""Dataset definition and snapshot refresh with per-tenant failure isolation."""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from retailmart.attempts import JOB_ERRORS, log_failure, run_concurrently
from retailmart.sinks.ledger import Ledger, Step
from retailmart.sinks.snapshots import (
    read_snapshots,
    snapshot_path,
    count_snapshot_rows,
    list_stored_tenants,
    write_snapshots,
)
from retailmart.sources.tables import Source, Tables, open_tables
from retailmart.sources.tenants import collect_tenants
from retailmart.storage import child_path, work_folder

_TENANT_OVERFLOW_PATTERN = re.compile(r"\[tenant (.*)\] (\w+ does not fit its column)")


class ExtractionError(RuntimeError):
    """Raised when every tenant fails, so the result is not mistaken for an empty dataset."""


def cast_or_raise(value: Column, data_type: DataType | str, name: str) -> Column:
    """Cast ``value`` and alias it as ``name``. On overflow, raise an error naming the tenant.

    This validates a computed column at no extra cost when no value overflows.
    """
    message = F.format_string(f"[tenant %s] {name} does not fit its column", "tenant")
    overflow_error = F.when(value.isNotNull(), F.raise_error(message))
    return F.coalesce(value.try_cast(data_type), overflow_error).alias(name)


@dataclass(frozen=True)
class ValidationRule:
    """A check for source rows that a dataset cannot represent. Any violation fails the tenant."""

    offending_rows: Callable[[Tables], DataFrame]
    message: str

    def failures(self, tables: Tables) -> dict[str, str]:
        """Map each tenant with invalid rows to the error message."""
        return dict.fromkeys(collect_tenants(self.offending_rows(tables)), self.message)


@dataclass(frozen=True, eq=False)
class Dataset:
    """A named table built from the sources, with ``base_table`` as its driving table.

    ``recipe`` holds its build parameters, which a run persists so that it can be resumed.
    ``read_per_tenant`` lists the tables that are read with a separate query plan per tenant.
    If ``period`` is set, the dataset is the historical partition starting on that date.
    """

    name: str
    base_table: str
    build: Callable[[Tables], DataFrame]
    guard: ValidationRule | None = None
    recipe: Mapping[str, Any] = field(default_factory=dict)
    read_per_tenant: Collection[str] = ()
    period: date | None = None

    @property
    def label(self) -> str:
        """The dataset's name in the ledger, which is also its path in an output folder."""
        return f"{self.name}/period={self.period}" if self.period else self.name

    def folder(self, output: str) -> str:
        """Return this dataset's snapshot directory under ``output``."""
        return child_path(output, *self.label.split("/"))

    def stored_schema(
        self, spark: SparkSession, output: str, tenant: str
    ) -> StructType:
        """Return the schema of a tenant's snapshot."""
        return spark.read.parquet(snapshot_path(self.folder(output), tenant)).schema

    def extract(
        self, spark: SparkSession, source: Source, output: str | None = None
    ) -> DataFrame:
        """Refresh this dataset for every tenant in the sources and return the new rows.

        Results are recorded in the output folder's ledger. No rows are returned for failed tenants.
        """
        tables = open_tables(spark, source)
        output = output or work_folder(spark, "output")
        steps = Ledger(spark, output).record(self.refresh(tables, output))
        refreshed_tenants = [step.tenant for step in steps if step.succeeded]
        if not refreshed_tenants:
            errors = {step.error_text for step in steps} - {
                self.guard and self.guard.message
            }
            if errors:
                raise ExtractionError(
                    f"{self.name} failed for every tenant: {min(errors)}"
                )
            return self.build(tables.only([]))
        schema = self.stored_schema(spark, output, refreshed_tenants[0])
        snapshots = read_snapshots(spark, self.folder(output), schema)
        return snapshots.where(F.col("tenant").isin(refreshed_tenants))

    def refresh(
        self, tables: Tables, output: str, tenants: Collection[str] | None = None
    ) -> list[Step]:
        """Overwrite the snapshots of ``tenants`` (default: all) and return a step for each.

        All tenants run in a single query plan. On a runtime failure, it is retried without the
        tenant named in the error. Tenants are retried individually only if the error names none.
        A failed tenant keeps its previous snapshot.
        """
        try:
            return self._refresh_together(tables, output, tenants)
        except JOB_ERRORS as error:
            message = log_failure(f"Dataset {self.label}", error)
            is_analysis_error = isinstance(error, AnalysisException)
        if tenants is None:
            stored_tenants = list_stored_tenants(tables.spark, self.folder(output))
            tenants = sorted(
                {*stored_tenants, *collect_tenants(tables.stored(self.base_table))}
            )
        if (
            overflow_match := _TENANT_OVERFLOW_PATTERN.search(message)
        ) and overflow_match[1] in tenants:
            remaining = [tenant for tenant in tenants if tenant != overflow_match[1]]
            failed_step = Step(
                "extract", overflow_match[1], self.label, error_text=overflow_match[2]
            )
            return [
                failed_step,
                *(self.refresh(tables, output, remaining) if remaining else ()),
            ]
        if is_analysis_error or len(tenants) == 1:
            return [
                Step("extract", tenant, self.label, error_text=message)
                for tenant in tenants
            ]
        tenant_steps = run_concurrently(
            tables.spark, lambda tenant: self.refresh(tables, output, [tenant]), tenants
        )
        return [step for steps in tenant_steps for step in steps]

    def _refresh_together(
        self, tables: Tables, output: str, tenants: Collection[str] | None
    ) -> list[Step]:
        start_time = time.monotonic()
        folder = self.folder(output)
        scoped_tables = tables.replacing() if tenants is None else tables.only(tenants)
        errors = self.guard.failures(scoped_tables) if self.guard else {}
        df = self.build(scoped_tables.without(errors))
        write_snapshots(df, folder, tenants, keep=errors)
        if tenants is None:
            tenants = {*list_stored_tenants(tables.spark, folder), *errors}
        row_counts = count_snapshot_rows(
            tables.spark, folder, [tenant for tenant in tenants if tenant not in errors]
        )
        total_seconds = time.monotonic() - start_time

        def build_step(tenant: str) -> Step:
            if tenant in errors:
                return Step("extract", tenant, self.label, error_text=errors[tenant])
            # Split the shared job's duration evenly across tenants so ledger totals stay correct.
            elapsed = total_seconds / len(row_counts)
            column_count = len(df.columns) - 1
            return Step(
                "extract", tenant, self.label, row_counts[tenant], column_count, elapsed
            )

        return [build_step(tenant) for tenant in sorted(tenants)]
