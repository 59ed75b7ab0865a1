"""Year-over-year sales growth broken down by store, product, volume and price effects."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.functions.amounts import MONEY, QUANTITY, safe_divide, share, total
from retailmart.functions.dates import (
    dated_between,
    timestamp_ntz_literal,
    month_of,
    months_before,
)
from retailmart.functions.text import all_non_empty
from retailmart.settings import BUSINESS_DATE
from retailmart.sources.schemas import STORE_KEYS
from retailmart.sources.tables import Source, open_tables


def like_for_like_sales(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE
) -> DataFrame:
    """Compare each complete month's sales year over year, for all stores and comparable stores.

    A store is comparable if it had sales in both months, so ``growth`` excludes openings and
    closures.
    """
    current_month = today.replace(day=1)
    monthly_sales_df = (
        sale_lines(open_tables(spark, source))
        .where(
            all_non_empty("emps")
            & (F.col("datas") < timestamp_ntz_literal(current_month))
        )
        .groupBy(*STORE_KEYS, month_of("datas").alias("month"))
        .agg(total("totas", MONEY).alias("net"))
    )
    current_net = F.col("now")
    prior_net = F.col("then")
    is_comparable = current_net.isNotNull() & prior_net.isNotNull()
    comp_current, comp_prior = (
        total(F.when(is_comparable, net), MONEY) for net in (current_net, prior_net)
    )

    def sum_lagged_net(lag_months: int) -> Column:
        return F.sum(F.when(F.col("months") == lag_months, F.col("net")))

    return (
        monthly_sales_df.withColumn("months", F.explode(F.lit([0, 12])))
        .groupBy(*STORE_KEYS, F.add_months("month", "months").alias("month_start"))
        .agg(sum_lagged_net(0).alias("now"), sum_lagged_net(12).alias("then"))
        .where(F.col("month_start") < current_month)
        .groupBy("tenant", "month_start")
        .agg(
            F.count(current_net).alias("stores"),
            total(current_net, MONEY).alias("net"),
            total(prior_net, MONEY).alias("year_ago_net"),
            F.count_if(is_comparable).alias("comparable_stores"),
            comp_current.alias("comparable_net"),
            comp_prior.alias("comparable_year_ago_net"),
            share(comp_current - comp_prior, comp_prior).alias("growth"),
        )
    )


def sales_bridge(
    spark: SparkSession, source: Source, today: date = BUSINESS_DATE
) -> DataFrame:
    """Decompose each major group's net sales change (last 12 months vs. prior 12) into four effects.

    Products with a positive quantity net of returns in both years contribute to ``from_quantity``
    (at the prior-year average price) and ``from_price``. Those positive only in the latest year
    contribute to ``from_new``, and all others to ``from_dropped``. The effects sum to ``net`` minus
    ``year_ago_net``.
    """
    is_recent = F.col("datas") >= timestamp_ntz_literal(months_before(today, 12))
    product_sales_df = (
        sale_lines(open_tables(spark, source))
        .where(dated_between("datas", months_before(today, 24), today - timedelta(1)))
        .groupBy("tenant", "ggrus", "cpros")
        .agg(
            total(F.when(~is_recent, F.col("qtds")), QUANTITY).alias("old_quantity"),
            total(F.when(~is_recent, F.col("totas")), MONEY).alias("old_net"),
            total(F.when(is_recent, F.col("qtds")), QUANTITY).alias("new_quantity"),
            total(F.when(is_recent, F.col("totas")), MONEY).alias("new_net"),
        )
    )
    old_quantity = F.col("old_quantity")
    new_quantity = F.col("new_quantity")
    has_prior_sales = old_quantity > 0
    has_current_sales = new_quantity > 0
    net_change = F.col("new_net") - F.col("old_net")
    volume_effect = (new_quantity - old_quantity) * safe_divide(
        F.col("old_net"), old_quantity
    )

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(F.when(condition, amount).otherwise(0)).cast("double")

    return product_sales_df.groupBy("tenant", "ggrus").agg(
        total("old_net", MONEY).alias("year_ago_net"),
        sum_if(has_prior_sales & has_current_sales, volume_effect).alias(
            "from_quantity"
        ),
        sum_if(has_prior_sales & has_current_sales, net_change - volume_effect).alias(
            "from_price"
        ),
        sum_if(~has_prior_sales & has_current_sales, net_change).alias("from_new"),
        sum_if(~has_current_sales, net_change).alias("from_dropped"),
        total("new_net", MONEY).alias("net"),
    )
