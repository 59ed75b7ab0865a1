"""Stock reports: valuation, days of cover, replenishment and inter-store transfers."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines, stock_on_hand, stock_thresholds
from retailmart.functions.amounts import (
    QUANTITY,
    VALUE,
    to_local_currency,
    coalesce_zero,
    safe_divide,
    total,
    value_of,
)
from retailmart.functions.dates import dated_between, day_of, months_before
from retailmart.functions.text import all_non_empty
from retailmart.operators.joins import lookup
from retailmart.operators.latest import greatest_per_key
from retailmart.settings import BUSINESS_DATE
from retailmart.sources.schemas import PRODUCT_KEYS
from retailmart.sources.tables import Source, Tables, open_tables


def inventory_value_by_store(spark: SparkSession, source: Source) -> DataFrame:
    """Compute stock value per store and major group, counting each balance once.

    Unlike the inventory dataset, this deduplicates products and tied rates by keeping the row with
    the greatest values.
    """
    return (
        _stock_with_prices(open_tables(spark, source))
        .groupBy("tenant", "emps", "mercs")
        .agg(
            total("balance", QUANTITY).alias("quantity"),
            _total_stock_value("custofs").alias("cost_value"),
            _total_stock_value("pvens").alias("sale_value"),
            F.sum(F.nvl2("custofs", F.lit(0), "balances")).alias("unvalued_rows"),
        )
    )


def currency_exposure(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE
) -> DataFrame:
    """Return stock cost per currency or metal, with the age of the rate used to value it.

    A currency with no rate is valued as local currency, so this report surfaces missing quotes.
    """
    quote_cols = ["tenant", "moecusfs", "valos", F.col("datas").alias("quoted_at")]
    return (
        _stock_with_prices(open_tables(spark, source))
        .dropna(subset=["custofs"])
        .groupBy(
            *quote_cols, F.datediff(F.lit(today), day_of("datas")).alias("age_days")
        )
        .agg(
            total(value_of(F.col("balance"), F.col("custofs")), VALUE).alias(
                "cost_in_currency"
            ),
            _total_stock_value("custofs").alias("cost_value"),
        )
    )


def replenishment_needs(spark: SparkSession, source: Source) -> DataFrame:
    """Return active products below their minimum stock level, with the reorder quantity."""
    tables = open_tables(spark, source)
    active_products_df = (
        tables["product_master"]
        .where(F.col("situas") == 1)
        .select(*PRODUCT_KEYS)
        .distinct()
    )
    stock_df = (
        stock_on_hand(tables)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.sum("sqtds").alias("on_hand"))
    )
    return (
        stock_thresholds(tables)
        .join(active_products_df, PRODUCT_KEYS)
        .join(stock_df, PRODUCT_KEYS, "left")
        .withColumn("on_hand", coalesce_zero("on_hand", QUANTITY))
        .where(F.col("on_hand") < F.col("minimum"))
        .withColumn(
            "to_order",
            (F.greatest("minimum", "ideal") - F.col("on_hand")).cast(QUANTITY),
        )
    )


def stock_cover(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE, months: int = 12
) -> DataFrame:
    """Compute days of cover per store and product from sales over the last ``months`` months.

    Stock is classified as out, idle or moving. ``cover_days`` is set only for moving stock.
    """
    tables = open_tables(spark, source)
    start_date = months_before(today, months)
    is_recent = dated_between("datas", start_date, today - timedelta(1))
    on_hand, sold = F.col("on_hand"), F.col("sold")
    state = F.when(on_hand <= 0, "out").when(sold <= 0, "idle").otherwise("moving")
    cover_days = F.when(
        state == "moving", safe_divide(on_hand * (today - start_date).days, sold)
    )
    return (
        _group_by_store_and_product(stock_on_hand(tables), sale_lines(tables))
        .agg(
            total("sqtds", QUANTITY).alias("on_hand"),
            total(F.when(is_recent, F.col("qtds")), QUANTITY).alias("sold"),
            F.max(F.when(F.col("qtds") > 0, day_of("datas"))).alias("last_sale"),
            F.bool_or(F.col("is_stock") | is_recent).alias("is_current"),
        )
        .where("is_current")
        .drop("is_current")
        .withColumns({"state": state, "cover_days": cover_days})
    )


def stock_transfers(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE, months: int = 3
) -> DataFrame:
    """Recommend stock transfers from stores with a surplus to stores with a shortfall.

    Stock is compared with sales over the last ``months`` months, and the largest surplus is
    allocated to the largest shortfall first. For each product, the running totals of surpluses and
    shortfalls are merged, and each interval between consecutive totals becomes one transfer. This
    avoids a pairwise join of stores and limits each window partition to one row per store.
    """
    tables = open_tables(spark, source)
    is_recent = dated_between(
        "datas", months_before(today, months), today - timedelta(1)
    )
    on_hand, demand = (F.greatest(F.sum(name), F.lit(0)) for name in ("sqtds", "qtds"))
    has_surplus = F.col("surplus") > 0
    imbalance = F.abs("surplus")
    allocation_window = Window.partitionBy(*PRODUCT_KEYS, has_surplus).orderBy(
        imbalance.desc(), "emps"
    )
    reverse_window = Window.partitionBy(*PRODUCT_KEYS).orderBy(F.desc("end"))
    return (
        _group_by_store_and_product(
            stock_on_hand(tables), sale_lines(tables).where(is_recent)
        )
        .agg((on_hand - demand).alias("surplus"))
        .where(F.col("surplus") != 0)
        .repartition(*PRODUCT_KEYS)
        .withColumn("end", F.sum(imbalance).over(allocation_window))
        .groupBy(*PRODUCT_KEYS, "end")
        .agg(
            F.max(F.when(has_surplus, F.col("emps"))).alias("giver"),
            F.max(F.when(~has_surplus, F.col("emps"))).alias("taker"),
        )
        .select(
            *PRODUCT_KEYS,
            F.last("giver", ignorenulls=True).over(reverse_window).alias("from_store"),
            F.last("taker", ignorenulls=True).over(reverse_window).alias("to_store"),
            (F.col("end") - F.lead("end", 1, 0).over(reverse_window))
            .cast(QUANTITY)
            .alias("quantity"),
        )
        .dropna(subset=["from_store", "to_store"])
    )


def _stock_with_prices(tables: Tables) -> DataFrame:
    """Join each store and product balance to one product master row and one latest rate."""
    currency_keys = ["tenant", "moecusfs"]
    quotes_df = (
        tables["fx_rates"]
        .dropna(subset=["datas"])
        .withColumnRenamed("cmoes", "moecusfs")
    )
    product_cols = ["custofs", "pvens", "moecusfs", "mercs"]
    return (
        stock_on_hand(tables)
        .groupBy(*PRODUCT_KEYS, "emps")
        .agg(F.sum("sqtds").alias("balance"), F.count("*").alias("balances"))
        .transform(
            lookup,
            greatest_per_key(tables["product_master"], PRODUCT_KEYS, product_cols),
            PRODUCT_KEYS,
        )
        .transform(
            lookup,
            greatest_per_key(quotes_df, currency_keys, ["datas", "valos"]),
            currency_keys,
        )
    )


def _total_stock_value(price_col: str) -> Column:
    return total(
        value_of(F.col("balance"), to_local_currency(price_col, "valos")), VALUE
    )


def _group_by_store_and_product(
    stock_df: DataFrame, sales_df: DataFrame
) -> GroupedData:
    """Union stock balances with sale lines and group by store and product, avoiding a join."""
    combined_df = stock_df.withColumn("is_stock", F.lit(True)).unionByName(
        sales_df, allowMissingColumns=True
    )
    return combined_df.where(all_non_empty("emps", "cpros")).groupBy(
        "tenant", "emps", "cpros"
    )
