"""Incremental updates to the sales dataset, and detection of restated daily totals."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.datasets.sales import (
    AMOUNT_OVERFLOW_RULE,
    has_skewed_items,
    item_totals,
    format_sales,
    sale_items,
)
from retailmart.functions.amounts import MONEY, total
from retailmart.functions.dates import day_of, timestamp_ntz_literal
from retailmart.operators.compare import keyed_diff
from retailmart.operators.joins import prune_lookup
from retailmart.settings import LOOKBACK_DAYS
from retailmart.sinks.partitioned import PartitionedTable, by_month, within_tenant
from retailmart.sources.schemas import OPERATION_KEYS
from retailmart.sources.tables import Source, Tables, open_tables


class SalesStore:
    """The persisted sales dataset, updated from batches of movements in posting order.

    Exact sums are stored, so late-arriving lines can be merged into their groups and quantities
    are truncated only on read. A batch overwrites only the affected tenant-month partitions and
    commits them together with the watermarks. ``source`` supplies the lookup tables.
    """

    def __init__(self, spark: SparkSession, source: Source, path: str) -> None:
        self._tables = open_tables(spark, source)
        schema = item_totals(sale_items(self._tables.only([])), ["datas"]).schema
        self._items = PartitionedTable(
            spark, path, schema, within_tenant(by_month("datas"))
        )

    def read(self) -> DataFrame:
        """Return the sales dataset, excluding failed tenants."""
        return format_sales(
            self._items.read().where(~F.col("tenant").isin(self.failed_tenants()))
        )

    def applied_through(self) -> dict[str, datetime]:
        """Return each tenant's watermark: the latest ``posted_at`` that has been applied."""
        watermarks = self._items.last_commit().notes.get("applied_through", {})
        return {tenant: datetime.fromisoformat(ts) for tenant, ts in watermarks.items()}

    def failed_tenants(self) -> list[str]:
        """Return the tenants that have posted a line whose amount overflows the schema."""
        return sorted(self._errors())

    def apply(self, movements: DataFrame) -> None:
        """Apply the movements posted after each tenant's watermark and ignore the rest.

        Replaying a batch is idempotent, and passing the full table applies all outstanding rows,
        even for a tenant whose data arrives later than the others'. A tenant's lines with the same
        ``posted_at`` must arrive in the same batch.
        """
        watermarks = self.applied_through()
        tenant = F.col("tenant")
        posted_at = F.col("posted_at")
        # Simple comparisons allow predicate pushdown, so the scan skips files already applied.
        predicates = (
            (tenant == name) & (posted_at > timestamp_ntz_literal(watermarks[name]))
            for name in watermarks
        )
        batch = movements.where(reduce(or_, predicates, ~tenant.isin(list(watermarks))))
        batch_watermarks = dict(batch.groupBy(tenant).agg(F.max(posted_at)).collect())
        if not batch_watermarks:
            return
        tables = self._tables.replacing(movements=batch)
        errors = AMOUNT_OVERFLOW_RULE.failures(tables) | self._errors()
        tables = tables.without(errors)
        affected_partitions = self._items.partitions_of(sale_lines(tables))
        if watermarks:
            stored_items = self._items.read(affected_partitions).withColumn(
                "copies", F.lit(1)
            )
            items = stored_items.unionByName(sale_items(_with_batch_headers(tables)))
        else:
            items = sale_items(tables)
        # With this ordering each task writes to few partitions, so no repartition is needed.
        totals = item_totals(items, ["tenant", "datas"], has_skewed_items(tables))
        new_watermarks = {
            name: ts.isoformat() for name, ts in (watermarks | batch_watermarks).items()
        }
        self._items.replace(
            totals, affected_partitions, applied_through=new_watermarks, errors=errors
        )

    def _errors(self) -> dict[str, str]:
        return self._items.last_commit().notes.get("errors", {})


def daily_store_sales(
    tables: Tables, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return daily sales per store over ``lookback_days``, from lines posted before ``as_of``."""
    is_posted = F.col("posted_at") < timestamp_ntz_literal(as_of)
    return (
        sale_lines(tables)
        .where(
            is_posted
            & (
                F.col("datas")
                >= timestamp_ntz_literal(as_of - timedelta(lookback_days))
            )
        )
        .groupBy("tenant", "emps", day_of("datas").alias("sale_date"))
        .agg(F.count("*").alias("lines"), total("totas", MONEY).alias("net"))
    )


def restated_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between two ``daily_store_sales`` snapshots."""
    return keyed_diff(old, new, ["tenant", "emps", "sale_date"])


def _with_batch_headers(batch: Tables) -> Tables:
    """Prune the headers to the batch's operations to avoid shuffling the full history."""
    headers = prune_lookup(
        batch["operation_headers"], batch["movements"], OPERATION_KEYS
    )
    return batch.replacing(operation_headers=headers)
