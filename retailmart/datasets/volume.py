"""Forecasting inputs: recent movements, demand per product, and top product selection."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.dataset import Dataset
from retailmart.datasets.rules import sale_lines
from retailmart.functions.amounts import MONEY, QUANTITY, total
from retailmart.functions.dates import (
    dated_between,
    day_of,
    timestamp_ntz_literal,
    monday_of,
    week_of,
)
from retailmart.functions.text import all_non_empty
from retailmart.operators.ordered import GroupSum, RunningSum, scan
from retailmart.operators.timeline import fill_with_zeros
from retailmart.settings import BUSINESS_DATE, LOOKBACK_DAYS
from retailmart.sources.schemas import PRODUCT_KEYS
from retailmart.sources.tables import Source, Tables, open_tables
from retailmart.storage import child_path, work_folder

# Subfolder of the output folder that forecasting reads from.
FORECAST_INPUT_FOLDER = "dataset"


@dataclass(frozen=True)
class SelectionCriteria:
    """Minimum sales history for forecasting, and the percentage of eligible products to select."""

    top_percent: int = 30
    min_volume: int = 10
    min_points: int = 10

    def eligible(self, products: DataFrame) -> DataFrame:
        """Filter to rows whose ``volume`` and ``points`` (days with a sale) meet the minimums."""
        return products.where(
            (F.col("volume") >= self.min_volume) & (F.col("points") >= self.min_points)
        )


def extract_recent_movements(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    today: date = BUSINESS_DATE,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Overwrite each tenant's snapshot of movements dated on or after ``today - days``."""
    build = partial(build_recent_movements, since=today - timedelta(days))
    return Dataset("recent_movements", "movements", build).extract(
        spark, source, output
    )


def extract_sales_volume(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Overwrite each tenant's snapshot of the quantity sold per product and day."""
    folder = child_path(output or work_folder(spark, "output"), FORECAST_INPUT_FOLDER)
    return SALES_VOLUME.extract(spark, source, folder)


def build_recent_movements(tables: Tables, since: date) -> DataFrame:
    """Return movements of any type dated on or after ``since``, including late-arriving rows."""
    return (
        tables["movements"]
        .where(F.col("datas") >= timestamp_ntz_literal(since))
        .select(
            "tenant",
            "emps",
            "numes",
            "tipoops",
            "datas",
            "iclis",
            "cpros",
            "qtds",
            "totas",
        )
    )


def build_sales_volume(tables: Tables) -> DataFrame:
    """Aggregate quantity and amount per product and sale date, net of returns."""
    return (
        sale_lines(tables)
        .where(all_non_empty("cpros") & F.col("datas").isNotNull())
        .groupBy(*PRODUCT_KEYS, day_of("datas").alias("sale_date"))
        .agg(
            total("qtds", QUANTITY).alias("quantity"),
            total("totas", MONEY).alias("net"),
            F.count("*").alias("lines"),
        )
    )


def select_top_skus(
    spark: SparkSession,
    source: Source,
    today: date = BUSINESS_DATE,
    days: int = LOOKBACK_DAYS,
    top_percent: int = SelectionCriteria.top_percent,
    min_volume: int = SelectionCriteria.min_volume,
    min_points: int = SelectionCriteria.min_points,
) -> DataFrame:
    """Select the products to forecast, based on sales in the last ``days`` days."""
    sales = sale_lines(open_tables(spark, source))
    recent_sales = sales.where(
        F.col("datas") >= timestamp_ntz_literal(today - timedelta(days))
    )
    return top_products(
        recent_sales, SelectionCriteria(top_percent, min_volume, min_points)
    )


def top_products(
    sales: DataFrame, criteria: SelectionCriteria = SelectionCriteria()
) -> DataFrame:
    """Rank each tenant's eligible products by volume and keep the top percentage, rounded up."""
    products = (
        sales.where(all_non_empty("cpros"))
        .groupBy(*PRODUCT_KEYS)
        .agg(
            total("qtds", QUANTITY).alias("volume"),
            F.count_distinct(day_of("datas")).alias("points"),
        )
    )
    ranked = scan(
        criteria.eligible(products),
        by=["tenant"],
        order=[-F.col("volume"), "cpros"],
        place=RunningSum(F.lit(1)),
        eligible=GroupSum(F.lit(1)),
    )
    in_top_percent = (F.col("place") - 1) * 100 < F.col(
        "eligible"
    ) * criteria.top_percent
    return ranked.where(in_top_percent).drop("eligible")


def weekly_volume_series(
    spark: SparkSession,
    source: Source,
    today: date = BUSINESS_DATE,
    weeks: int = 104,
    min_volume: int = SelectionCriteria.min_volume,
    min_points: int = SelectionCriteria.min_points,
) -> DataFrame:
    """Build zero-filled weekly demand and lags per eligible product for the last full ``weeks``."""
    first_day = monday_of(today) - timedelta(weeks=weeks)
    last_day = monday_of(today) - timedelta(1)
    product_window = Window.partitionBy(*PRODUCT_KEYS)
    week_window = product_window.orderBy("week_start")
    trailing_mean = (
        F.sum("quantity").over(week_window.rowsBetween(-4, -1)).cast("double") / 4
    )
    return (
        sale_lines(open_tables(spark, source))
        .where(all_non_empty("cpros") & dated_between("datas", first_day, last_day))
        .groupBy(*PRODUCT_KEYS, week_of("datas").alias("week_start"))
        .agg(
            total("qtds", QUANTITY).alias("quantity"),
            F.bit_or(F.expr("shiftleft(1, weekday(datas))")).alias("weekdays_sold"),
        )
        .withColumns(
            {
                "volume": F.sum("quantity").over(product_window),
                "points": F.sum(F.bit_count("weekdays_sold")).over(product_window),
            }
        )
        .transform(
            SelectionCriteria(min_volume=min_volume, min_points=min_points).eligible
        )
        .transform(
            fill_with_zeros,
            PRODUCT_KEYS,
            "week_start",
            "quantity",
            (first_day, last_day),
            7,
        )
        .select(
            "*",
            F.lag("quantity").over(week_window).alias("previous_week"),
            F.lag("quantity", 52).over(week_window).alias("year_ago"),
            F.when(F.row_number().over(week_window) > 4, trailing_mean).alias(
                "mean_4_weeks"
            ),
        )
    )


SALES_VOLUME = Dataset("sales_volume", "movements", build_sales_volume)
