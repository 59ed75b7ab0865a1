"""Minimum and ideal stock levels estimated from product demand, to replace manual thresholds."""

from __future__ import annotations

from datetime import date, timedelta
from statistics import NormalDist

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines, stock_on_hand, stock_thresholds
from retailmart.functions.amounts import QUANTITY, coalesce_zero
from retailmart.functions.dates import dated_between, day_of
from retailmart.functions.text import all_non_empty
from retailmart.operators.frames import from_records
from retailmart.settings import BUSINESS_DATE
from retailmart.sources.schemas import PRODUCT_KEYS, get_table_schema
from retailmart.sources.tables import Source, Tables, open_tables

_HISTORY_WEEKS = 52
# A new product's demand is averaged over at least this many weeks.
_MIN_WEEKS = 8


def tune_stock_policies(
    spark: SparkSession,
    source: Source,
    today: date = BUSINESS_DATE,
    default_lead_days: int = 28,
    cycle_weeks: int = 8,
    service_level: float = 0.95,
) -> DataFrame:
    """Return each active product's proposed and current thresholds and the quantity to order.

    ``minimum`` (the reorder point) covers lead-time demand with probability ``service_level``.
    ``ideal`` (the order-up-to level) also covers the ``cycle_weeks`` until the next order. Lead
    time is the mean of each supplier's longest quoted ``lead_days`` for the product, or
    ``default_lead_days`` if no supplier quotes a positive value.
    """
    tables = open_tables(spark, source)
    z_score = NormalDist().inv_cdf(service_level)

    def compute_stock_level(weeks: Column) -> Column:
        required_stock = weeks * F.col(
            "weekly_demand"
        ) + z_score * weeks**0.5 * F.col("weekly_spread")
        return F.round(required_stock).cast(QUANTITY)

    current_thresholds = stock_thresholds(tables).toDF(
        *PRODUCT_KEYS, "current_minimum", "current_ideal"
    )
    stock = (
        stock_on_hand(tables)
        .groupBy(*PRODUCT_KEYS)
        .agg(F.sum("sqtds").alias("on_hand"))
    )
    shortfall = F.when(
        F.col("on_hand") < F.col("minimum"), F.col("ideal") - F.col("on_hand")
    )
    lead_weeks = F.col("lead_days") / 7
    return (
        _compute_weekly_demand(tables, today)
        .join(_read_lead_times(tables), PRODUCT_KEYS, "left")
        .fillna(default_lead_days, "lead_days")
        .withColumns(
            {
                "minimum": compute_stock_level(lead_weeks),
                "ideal": compute_stock_level(lead_weeks + cycle_weeks),
            }
        )
        .join(current_thresholds, PRODUCT_KEYS, "left")
        .join(stock, PRODUCT_KEYS, "left")
        .withColumn("on_hand", coalesce_zero("on_hand", QUANTITY))
        .withColumn("to_order", coalesce_zero(shortfall, QUANTITY))
    )


def _read_lead_times(tables: Tables) -> DataFrame:
    """Return lead times per product. Buyers maintain ``supply_terms``, so it may be missing."""
    try:
        supply_terms = tables["supply_terms"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        supply_terms = from_records(tables.spark, [], get_table_schema("supply_terms"))
    return (
        supply_terms.where(F.col("lead_days") > 0)
        .groupBy(*PRODUCT_KEYS, "supplier_id")
        .agg(F.max("lead_days").alias("lead_days"))
        .groupBy(*PRODUCT_KEYS)
        .agg(F.avg("lead_days").alias("lead_days"))
    )


def _compute_weekly_demand(tables: Tables, today: date) -> DataFrame:
    """Compute the mean and standard deviation of each active product's weekly demand.

    Weeks without sales count as zero demand.
    """

    def weeks_ago(timestamp_col: str) -> Column:
        return F.ceil(F.datediff(F.lit(today), day_of(timestamp_col)) / 7)

    active_products = (
        tables["product_master"]
        .where(all_non_empty("cpros") & (F.col("situas") == 1))
        .groupBy(*PRODUCT_KEYS)
        .agg(F.coalesce(F.max(weeks_ago("dtincs")), F.lit(_HISTORY_WEEKS)).alias("age"))
    )
    history_start = today - timedelta(weeks=_HISTORY_WEEKS)
    demand_totals = (
        sale_lines(tables)
        .where(dated_between("datas", history_start, today - timedelta(1)))
        .groupBy(*PRODUCT_KEYS, weeks_ago("datas").alias("week"))
        .agg(F.greatest(F.sum("qtds"), F.lit(0)).cast("double").alias("demand"))
        .groupBy(*PRODUCT_KEYS)
        .agg(
            F.sum("demand").alias("demand"),
            F.sum(F.col("demand") ** 2).alias("squares"),
            F.max("week").alias("first_sold"),
        )
    )
    num_weeks = F.least(
        F.greatest("age", "first_sold", F.lit(_MIN_WEEKS)), F.lit(_HISTORY_WEEKS)
    )
    mean = F.coalesce("demand", F.lit(0.0)) / num_weeks
    # Floor the variance at the mean (Poisson demand), since a short history can understate it.
    variance = F.greatest(F.col("squares") / num_weeks - mean**2, mean)
    return active_products.join(demand_totals, PRODUCT_KEYS, "left").select(
        *PRODUCT_KEYS,
        mean.alias("weekly_demand"),
        F.sqrt(variance).alias("weekly_spread"),
    )
