"""Sales target attainment reports for stores and sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines, target_periods
from retailmart.functions.amounts import MONEY, share
from retailmart.functions.dates import day_of
from retailmart.operators.timeline import sum_over_periods
from retailmart.sources.tables import Source, Tables, open_tables


def store_target_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each store's net sales with its target for each target period."""
    return _attainment(open_tables(spark, source), "store", ["emps"])


def seller_target_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each seller's quota attainment and net sales rank within the store and period."""
    rank_window = Window.partitionBy(
        "tenant", "emps", "first_day", "final_day"
    ).orderBy(F.desc("net"))
    sellers_df = _attainment(open_tables(spark, source), "seller", ["emps", "usuars"])
    return sellers_df.withColumnRenamed("target", "quota").withColumn(
        "place", F.rank().over(rank_window)
    )


def _attainment(tables: Tables, kind: str, owner_keys: list[str]) -> DataFrame:
    keys = ["tenant", *owner_keys]
    daily_sales_df = (
        sale_lines(tables)
        .withColumnRenamed("vends", "usuars")
        .groupBy(*keys, day_of("datas").alias("sale_date"))
        .agg(F.sum("totas").alias("net"))
    )
    return (
        sum_over_periods(
            target_periods(tables, kind, owner_keys),
            daily_sales_df,
            keys,
            "sale_date",
            "net",
        )
        .withColumn("net", F.col("net").cast(MONEY))
        .withColumn("attainment", share(F.col("net"), F.col("target")))
    )
