"""Time-related data quality checks: late-arriving sale lines and inconsistent target periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.functions.amounts import MONEY, total
from retailmart.functions.dates import day_of
from retailmart.sources.tables import Source, open_tables

_OWNER_KEYS = ["tenant", "kind", "emps", "usuars"]


def posting_delays(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sale lines by tenant and posting delay in days, with the cumulative share arrived.

    This shows how long daily totals keep changing, and therefore how far back a refresh will reach.
    """
    tenant_window = Window.partitionBy("tenant")
    cumulative_lines = F.sum("lines").over(tenant_window.orderBy("delay_days"))
    return (
        sale_lines(open_tables(spark, source))
        .dropna(subset=["datas"])
        .groupBy(
            "tenant",
            F.datediff(day_of("posted_at"), day_of("datas")).alias("delay_days"),
        )
        .agg(F.count("*").alias("lines"), total("totas", MONEY).alias("net"))
        .withColumn(
            "share_arrived", cumulative_lines / F.sum("lines").over(tenant_window)
        )
    )


def target_period_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Return target periods that would distort attainment, with their ``faults``.

    A period is ``reversed`` if it ends before it starts, and ``conflicting`` if it was entered with
    different amounts. It is flagged as ``overlap`` if it overlaps an earlier period for the same
    store or seller, and as ``gap`` if days are left uncovered between those periods and its start.
    """
    first_day = F.col("first_day")
    final_day = F.col("final_day")
    is_valid_range = first_day <= final_day
    owner_window = Window.partitionBy(*_OWNER_KEYS).orderBy(first_day, final_day)
    max_previous_end = F.max(F.when(is_valid_range, final_day)).over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    faults = F.array(
        F.when(~is_valid_range, "reversed"),
        F.when(F.col("least_amount") != F.col("greatest_amount"), "conflicting"),
        F.when(is_valid_range & (first_day <= max_previous_end), "overlap"),
        F.when(is_valid_range & (F.datediff(first_day, max_previous_end) > 1), "gap"),
    )
    return (
        open_tables(spark, source)["quotas"]
        .dropna(subset=["emps", "datinis", "datfins"])
        .withColumns({"first_day": day_of("datinis"), "final_day": day_of("datfins")})
        .groupBy(*_OWNER_KEYS, "first_day", "final_day")
        .agg(
            F.min("cotas").alias("least_amount"),
            F.max("cotas").alias("greatest_amount"),
        )
        .withColumn("faults", F.array_compact(faults))
        .where(F.size("faults") > 0)
    )
