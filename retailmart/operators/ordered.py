"""Window functions over groups that are too large for one task.

A standard window shuffles each group to a single task, and a group here may be an entire tenant.
``scan`` instead splits each group into contiguous slices. It aggregates each slice to one row, uses
those partial aggregates to compute each slice's carry-over from the others, and then applies a
window per slice.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from retailmart.operators.frames import materialize
from retailmart.operators.grouping import window_per

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


@dataclass(frozen=True, eq=False)
class WindowFunction(ABC):
    """A window function over ``value``, decomposed into steps that can be computed per slice."""

    value: Column

    @abstractmethod
    def over(self, rows: WindowSpec) -> Column:
        """Return the standard, unsliced window expression."""

    def item(self, rows: WindowSpec) -> Column:
        """Return a row's input to its slice's partial aggregate."""
        return self.value

    @abstractmethod
    def summary(self, item: Column, sort_key: Column) -> Column:
        """Return the partial aggregate for one slice."""

    @abstractmethod
    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        """Return the value carried into a slice from the other slices in its group."""

    @abstractmethod
    def result(self, carry: Column, rows: WindowSpec) -> Column:
        """Return the final value for a row."""


class RunningSum(WindowFunction):
    """Cumulative sum through the current row. Summing the constant 1 gives the row number."""

    def over(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(_START, 0))

    def summary(self, item: Column, sort_key: Column) -> Column:
        return F.sum(item)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.sum(summary).over(slices.rowsBetween(_START, -1))

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        local_sum = self.over(rows)
        return F.coalesce(carry + local_sum, carry, local_sum)


class GroupSum(WindowFunction):
    """Sum over the current row's entire group."""

    def over(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(_START, _END))

    def summary(self, item: Column, sort_key: Column) -> Column:
        return F.sum(item)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.sum(summary).over(slices.rowsBetween(_START, _END))

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return carry


class RunningMax(WindowFunction):
    """Cumulative maximum through the current row."""

    def over(self, rows: WindowSpec) -> Column:
        return F.max(self.value).over(rows.rowsBetween(_START, 0))

    def summary(self, item: Column, sort_key: Column) -> Column:
        return F.max(item)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.max(summary).over(slices.rowsBetween(_START, -1))

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        return F.greatest(carry, self.over(rows))


@dataclass(frozen=True, eq=False)
class Preceding(WindowFunction):
    """Array of the values from up to ``count`` preceding rows. Values must not be null."""

    count: int = 1

    def over(self, rows: WindowSpec) -> Column:
        return F.collect_list(self.value).over(rows.rowsBetween(-self.count, -1))

    def item(self, rows: WindowSpec) -> Column:
        if self.count == 1:
            return F.array(self.value)
        return F.collect_list(self.value).over(rows.rowsBetween(1 - self.count, 0))

    def summary(self, item: Column, sort_key: Column) -> Column:
        return F.max_by(item, sort_key)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.flatten(
            F.collect_list(summary).over(slices.rowsBetween(-self.count, -1))
        )

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        values = F.concat(carry, self.over(rows))
        return F.slice(
            values, F.greatest(F.size(values) - self.count + 1, F.lit(1)), self.count
        )


class Following(WindowFunction):
    """Value of the next row (``lead``), or null for the last row in a group."""

    def over(self, rows: WindowSpec) -> Column:
        return F.lead(self.value).over(rows)

    def summary(self, item: Column, sort_key: Column) -> Column:
        return F.min_by(item, sort_key)

    def carry(self, summary: Column, slices: WindowSpec) -> Column:
        return F.lead(summary).over(slices)

    def result(self, carry: Column, rows: WindowSpec) -> Column:
        is_last_in_slice = F.lead(F.lit(False), 1, True).over(rows)
        return F.when(is_last_in_slice, carry).otherwise(self.over(rows))


def scan(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column | None = None,
    crowded: bool = True,
    **measures: WindowFunction,
) -> DataFrame:
    """Add one column per measure to ``rows``, computed within each group sorted by ``order``.

    ``by`` lists non-null grouping columns; if empty, all rows form one group. ``order`` is
    ascending with nulls first, so negate a numeric column to sort descending. By default, slices
    are range partitions of roughly equal size. Their boundaries are sampled, so they are
    materialized to stay stable across task retries. Pass ``slice_by`` to skip that work when a
    non-null value that increases with ``order``, such as the hour, already splits the groups
    finely enough. If no group is oversized, set ``crowded=False`` to use standard windows.
    """
    if not crowded:
        window = window_per(*by).orderBy(*order)
        return rows.withColumns(
            {name: measure.over(window) for name, measure in measures.items()}
        )

    group_keys = list(by) or ["_everything"]
    keyed = rows if by else rows.withColumn("_everything", F.lit(True))
    if slice_by is None:
        range_partitioned = keyed.repartitionByRange(*by, *order)
        sliced = materialize(
            range_partitioned.withColumn("_slice", F.spark_partition_id())
        )
    else:
        sliced = keyed.withColumn("_slice", slice_by)

    slice_keys = [*group_keys, "_slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    carry_window = Window.partitionBy(*group_keys).orderBy("_slice")
    partials = {f"_{name}": measure for name, measure in measures.items()}
    carries = (
        sliced.withColumns({col: m.item(slice_window) for col, m in partials.items()})
        .groupBy(*slice_keys)
        .agg(
            *(
                m.summary(F.col(col), F.struct(*order)).alias(col)
                for col, m in partials.items()
            )
        )
        .withColumns(
            {col: m.carry(F.col(col), carry_window) for col, m in partials.items()}
        )
    )
    return sliced.join(carries, slice_keys, "left").select(
        *rows.columns,
        *(
            m.result(F.col(f"_{name}"), slice_window).alias(name)
            for name, m in measures.items()
        ),
    )
