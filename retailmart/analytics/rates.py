"""Exchange rate reports: latest rates, daily history and point-in-time cost conversion."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.rules import latest_exchange_rates, sale_lines
from retailmart.functions.amounts import VALUE, to_local_currency, total, value_of
from retailmart.functions.dates import day_of, timestamp_ntz_literal, month_of
from retailmart.operators.joins import lookup
from retailmart.operators.latest import greatest_per_key
from retailmart.operators.timeline import forward_fill, join_effective_events
from retailmart.settings import BUSINESS_DATE, LOOKBACK_DAYS
from retailmart.sources.schemas import CURRENCY_KEYS, PRODUCT_KEYS
from retailmart.sources.tables import Source, open_tables


def latest_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each currency's rates at its latest quote time; ``tied`` flags multiple rates."""
    return latest_exchange_rates(open_tables(spark, source)).select(
        *CURRENCY_KEYS,
        "valos",
        "datas",
        "quotes",
        (F.count("*").over(Window.partitionBy(*CURRENCY_KEYS)) > 1).alias("tied"),
    )


def daily_rates(
    spark: SparkSession,
    source: Source,
    today: date = BUSINESS_DATE,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the effective closing rate and its age for each of the ``days`` before ``today``."""
    # Clamp earlier quotes to the period's first day so the series starts with the effective rate.
    rate_date = F.greatest(day_of("datas"), F.lit(today - timedelta(days)))
    quotes_df = (
        open_tables(spark, source)["fx_rates"]
        .dropna()
        .where(F.col("datas") < timestamp_ntz_literal(today))
    )
    closing_rates_df = greatest_per_key(
        quotes_df.withColumn("rate_date", rate_date),
        [*CURRENCY_KEYS, "rate_date"],
        ["datas", "valos"],
    )
    return forward_fill(
        closing_rates_df, CURRENCY_KEYS, "rate_date", today - timedelta(1)
    ).select(
        *CURRENCY_KEYS,
        "rate_date",
        "valos",
        F.col("datas").alias("quoted_at"),
        F.datediff("rate_date", day_of("datas")).alias("age_days"),
    )


def convert_currency_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly cost of sales per product at both time-of-sale and latest exchange rates."""
    tables = open_tables(spark, source)
    costs_df = greatest_per_key(
        tables["product_master"], PRODUCT_KEYS, ["pcuss", "moecusfs"]
    )
    quotes_df = tables["fx_rates"].dropna().withColumnRenamed("datas", "quoted_at")
    latest_rates_df = greatest_per_key(quotes_df, CURRENCY_KEYS, ["quoted_at", "valos"])
    sales_df = (
        sale_lines(tables)
        .dropna(subset=["datas"])
        .select(*PRODUCT_KEYS, "datas", "qtds")
        .transform(
            lookup,
            costs_df.withColumnRenamed("moecusfs", "cmoes"),
            PRODUCT_KEYS,
            "inner",
        )
    )

    def sum_local_cost(rate_col: str) -> Column:
        return total(
            value_of(F.col("qtds"), to_local_currency("pcuss", rate_col)), VALUE
        )

    return (
        join_effective_events(sales_df, quotes_df, CURRENCY_KEYS, "datas", "quoted_at")
        .transform(
            lookup,
            latest_rates_df.select(*CURRENCY_KEYS, F.col("valos").alias("rate_now")),
            CURRENCY_KEYS,
        )
        .groupBy(*PRODUCT_KEYS, month_of("datas").alias("month_start"))
        .agg(
            sum_local_cost("valos").alias("cost_then"),
            sum_local_cost("rate_now").alias("cost_now"),
            F.count_if(F.col("valos").isNull()).alias("unquoted_lines"),
        )
    )
