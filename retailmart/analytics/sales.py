"""Sales reports by store, month, product, campaign and seller."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.functions.amounts import (
    CENT,
    MONEY,
    QUANTITY,
    safe_divide,
    share,
    total,
)
from retailmart.functions.dates import day_of, month_of
from retailmart.functions.text import blank_as_null, all_non_empty
from retailmart.operators.joins import broadcast_if_small, lookup
from retailmart.operators.latest import top_per_key
from retailmart.operators.timeline import fill_with_zeros
from retailmart.settings import BUSINESS_DATE, LOOKBACK_DAYS
from retailmart.sources.schemas import OPERATION_KEYS, PRODUCT_KEYS, STORE_KEYS
from retailmart.sources.tables import Source, open_tables

_TRAILING_DAYS = 28
# Exactly 52 weeks, so year-over-year comparisons align on the same weekday.
_YEAR_DAYS = 364


def sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up sales, cost and margin by tenant, store, month and major group, with subtotals.

    ``depth`` is the row's number of grouping levels below the tenant.
    """
    levels = ["tenant", "emps", "month_start", "ggrus"]
    return (
        sale_lines(open_tables(spark, source))
        .withColumn("month_start", month_of("datas"))
        .groupingSets([levels[:end] for end in range(1, 5)], *levels)
        .agg(
            (3 - F.bit_count(F.grouping_id())).alias("depth"),
            F.count("*").alias("lines"),
            F.count_distinct(blank_as_null("iclis")).alias("customers"),
            total("qtds", QUANTITY).alias("quantity"),
            total("totas", MONEY).alias("net"),
            total("custos", MONEY).alias("cost"),
        )
        .select(
            "tenant",
            "depth",
            *levels[1:],
            "lines",
            "customers",
            "quantity",
            "net",
            "cost",
        )
        .withColumn("margin", safe_divide(F.col("net") - F.col("cost"), F.col("net")))
    )


def store_daily_trend(
    spark: SparkSession,
    source: Source,
    today: date = BUSINESS_DATE,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return zero-filled daily store sales with month-to-date, trailing and prior-year totals."""
    start_date = today - timedelta(days)
    end_date = today - timedelta(1)
    history_start = start_date - timedelta(_YEAR_DAYS + _TRAILING_DAYS)
    # Map out-of-range sales to history_start, which no reported metric includes. This keeps their
    # stores in the output without a second scan of the movements table.
    is_in_range = day_of("datas").between(history_start, end_date)
    sale_date = F.when(is_in_range, day_of("datas")).otherwise(F.lit(history_start))
    store_window = Window.partitionBy(*STORE_KEYS).orderBy("sale_date")

    def sum_trailing_net(lag_days: int) -> Column:
        preceding_total = F.lag("so_far", lag_days + _TRAILING_DAYS).over(store_window)
        return (F.lag("so_far", lag_days).over(store_window) - preceding_total).cast(
            MONEY
        )

    month_window = Window.partitionBy(*STORE_KEYS, month_of("sale_date")).orderBy(
        "sale_date"
    )
    current_net = F.col("last_28_days")
    prior_net = F.col("year_ago_28_days")
    return (
        sale_lines(open_tables(spark, source))
        .dropna(subset=["emps", "datas"])
        .groupBy(*STORE_KEYS, sale_date.alias("sale_date"))
        .agg(total("totas", MONEY).alias("net"))
        .transform(
            fill_with_zeros, STORE_KEYS, "sale_date", "net", (history_start, end_date)
        )
        .withColumn("so_far", F.sum("net").over(store_window))
        .select(
            *STORE_KEYS,
            "sale_date",
            "net",
            F.sum("net").over(month_window).alias("month_to_date"),
            sum_trailing_net(0).alias("last_28_days"),
            sum_trailing_net(_YEAR_DAYS).alias("year_ago_28_days"),
        )
        .where(F.col("sale_date") >= start_date)
        .withColumn("growth", share(current_net - prior_net, prior_net))
    )


def top_products_per_store(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by net sales for each store and month."""
    tables = open_tables(spark, source)
    product_names_df = (
        tables["product_master"]
        .groupBy(*PRODUCT_KEYS)
        .agg(F.max("dpros").alias("dpros"))
    )
    return (
        sale_lines(tables)
        .dropna(subset=["emps", "datas"])
        .where(all_non_empty("cpros"))
        .groupBy(*STORE_KEYS, month_of("datas").alias("month_start"), "cpros")
        .agg(
            total("totas", MONEY).alias("net"),
            total("qtds", QUANTITY).alias("quantity"),
        )
        .transform(
            top_per_key, [*STORE_KEYS, "month_start"], [F.desc("net"), "cpros"], count
        )
        .transform(lookup, product_names_df, PRODUCT_KEYS)
        .select(
            *STORE_KEYS, "month_start", "place", "cpros", "dpros", "net", "quantity"
        )
    )


def campaign_results(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate sales, discounts and new customers by campaign and year.

    Non-campaign sales are grouped under a null campaign for comparison.
    """
    tables = open_tables(spark, source)
    operations_df = (
        tables["operation_headers"]
        .where(all_non_empty("codevents"))
        .groupBy("tenant", "empdopnums")
        .agg(F.max("codevents").alias("campaign"))
    )
    descriptions_df = (
        tables.code_list("campaign", "campaign")
        .groupBy("tenant", "campaign")
        .agg(F.max("descs").alias("description"))
    )
    first_purchase_date = F.min("first_day").over(Window.partitionBy("tenant", "iclis"))
    return (
        sale_lines(tables)
        .dropna(subset=["datas"])
        .transform(lookup, operations_df, OPERATION_KEYS)
        .groupBy("tenant", "campaign", F.year("datas").alias("sale_year"), "iclis")
        .agg(
            F.min(day_of("datas")).alias("first_day"),
            *(F.sum(name).alias(name) for name in ("totas", "valrats", "totbrts")),
        )
        .withColumn("is_new", F.col("first_day") == first_purchase_date)
        .join(broadcast_if_small(descriptions_df), ["tenant", "campaign"], "left")
        .groupBy("tenant", "campaign", "sale_year", "description")
        .agg(
            F.count_if(all_non_empty("iclis")).alias("customers"),
            F.count_if(all_non_empty("iclis") & F.col("is_new")).alias("new_customers"),
            total("totas", MONEY).alias("net"),
            safe_divide(total("valrats", MONEY), total("totbrts", MONEY)).alias(
                "discount_rate"
            ),
        )
    )


def discount_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each seller's monthly discounts with the store's rate and the stated discounts."""
    discount_gap = F.col("valdescs") - F.col("valrats")
    store_month_window = Window.partitionBy(*STORE_KEYS, "month_start")
    return (
        sale_lines(open_tables(spark, source))
        .groupBy(*STORE_KEYS, "vends", month_of("datas").alias("month_start"))
        .agg(
            total("totbrts", MONEY).alias("gross"),
            total("valrats", MONEY).alias("discount"),
            total(discount_gap, MONEY).alias("gap"),
            F.count_if(F.abs(discount_gap) > CENT).alias("gap_lines"),
        )
        .withColumn("seller_rate", share(F.col("discount"), F.col("gross")))
        .withColumn(
            "store_rate",
            share(
                F.sum("discount").over(store_month_window),
                F.sum("gross").over(store_month_window),
            ),
        )
    )


def approx_ticket_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of operation value per store and year.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx("value", list(quantiles.values()), accuracy)
    return (
        sale_lines(open_tables(spark, source))
        .dropna(subset=["emps", "datas", "empdopnums", "totas"])
        .groupBy(*STORE_KEYS, F.year("datas").alias("sale_year"), "empdopnums")
        .agg(total("totas", MONEY).alias("value"))
        .groupBy(*STORE_KEYS, "sale_year")
        .agg(
            F.count("*").alias("operations"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
