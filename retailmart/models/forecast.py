"""Weekly forecasts per product or store: the series level times the tenant's seasonal factor.

A single series is too sparse to show seasonality such as Christmas, so it is estimated from all of
a tenant's sales. Both components come from sums, so a few aggregations fit any number of series.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.datasets.volume import top_products
from retailmart.functions.dates import (
    dated_between,
    day_of,
    timestamp_ntz_literal,
    monday_of,
)
from retailmart.functions.text import all_non_empty
from retailmart.operators.frames import materialize
from retailmart.operators.joins import broadcast_if_small, lookup
from retailmart.publishing.objects import Snapshot
from retailmart.publishing.transfer import PublishingError
from retailmart.publishing.tree import copy_to_tree
from retailmart.settings import BUSINESS_DATE, LOOKBACK_DAYS
from retailmart.sinks.ledger import Ledger
from retailmart.sinks.snapshots import (
    read_snapshots,
    snapshot_path,
    list_stored_tenants,
    write_snapshots,
)
from retailmart.sources.schemas import PRODUCT_KEYS, without_tenant
from retailmart.sources.tables import Source, open_tables
from retailmart.storage import child_path, report_path, work_folder

HORIZON_WEEKS = 13
# Default forecast start date, which holds out one horizon of sales for evaluation.
HOLD_OUT_START = monday_of(BUSINESS_DATE) - timedelta(weeks=HORIZON_WEEKS)

# The kinds under which the two forecasts appear in the published directory tree.
VOLUME_KIND = "volume"
SALES_KIND = "vendas"

_OUTLIER_AMOUNT_THRESHOLD = 10_000_000
_WEEKS_PER_YEAR = 52
# A week's weight in the level decays exponentially, halving every year.
_HALF_LIFE_WEEKS = 52
# Pseudo-count of lines per week of the year, which shrinks small tenants' seasonal factors to 1.
_PRIOR_LINES = 40


def forecast_sku_volume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    destination: str | None = None,
    start: date = HOLD_OUT_START,
) -> DataFrame:
    """Forecast and publish the weekly quantity of the top products, from sales before ``start``."""
    sales = sale_lines(open_tables(spark, source)).where(all_non_empty("cpros"))
    in_lookback = dated_between(
        "datas", start - timedelta(LOOKBACK_DAYS), start - timedelta(1)
    )
    top_skus = top_products(sales.where(in_lookback)).select("tenant", "cpros")
    weekly = aggregate_weekly_totals(sales, "cpros", "qtds", start)
    top_sku_weekly = lookup(weekly, top_skus, PRODUCT_KEYS, "left_semi")
    forecasts = seasonal_forecast(
        top_sku_weekly, compute_seasonal_factors(weekly), "cpros", start
    )
    return _write_and_publish(
        forecasts, "sku_volume_forecast", VOLUME_KIND, output, destination
    )


def forecast_store_sales(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    destination: str | None = None,
    start: date = HOLD_OUT_START,
) -> DataFrame:
    """Forecast and publish every store's weekly net amount, from sales before ``start``."""
    not_outlier = F.col("totas").isNull() | (F.abs("totas") < _OUTLIER_AMOUNT_THRESHOLD)
    sales = sale_lines(open_tables(spark, source)).where(
        all_non_empty("emps") & not_outlier
    )
    weekly = aggregate_weekly_totals(sales, "emps", "totas", start)
    forecasts = seasonal_forecast(
        weekly, compute_seasonal_factors(weekly), "emps", start
    )
    return _write_and_publish(
        forecasts, "store_sales_forecast", SALES_KIND, output, destination
    )


def aggregate_weekly_totals(
    sales: DataFrame, series_col: str, amount_col: str, start: date
) -> DataFrame:
    """Aggregate ``amount`` and ``lines`` per series and ``week``. Week 0 begins on ``start``."""
    week = F.floor(F.datediff(day_of("datas"), F.lit(start)) / 7).cast("int")
    return materialize(
        sales.where(
            F.col("datas")
            < timestamp_ntz_literal(start + timedelta(weeks=HORIZON_WEEKS))
        )
        .groupBy("tenant", series_col, week.alias("week"))
        .agg(
            F.sum(amount_col).cast("double").alias("amount"),
            F.count("*").alias("lines"),
        )
    )


def compute_seasonal_factors(weekly: DataFrame) -> DataFrame:
    """Compute each tenant's ``season``: factors for weeks 0 to 51, relative to its average week."""
    factor = (F.sum("lines") + _PRIOR_LINES) / (F.sum("average") + _PRIOR_LINES)
    cycle_weeks = F.sequence(F.lit(0), F.lit(_WEEKS_PER_YEAR - 1))
    factors = F.transform(
        cycle_weeks, lambda week: F.coalesce(F.col("known")[week], F.lit(1.0))
    )
    return materialize(
        weekly.where(F.col("week") < 0)
        .groupBy("tenant", "week")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("average", F.avg("lines").over(Window.partitionBy("tenant")))
        .groupBy("tenant", _week_of_cycle(F.col("week")).alias("position"))
        .agg(factor.alias("factor"))
        .groupBy("tenant")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "factor"))).alias(
                "known"
            )
        )
        .select("tenant", factors.alias("season"))
    )


def seasonal_forecast(
    weekly: DataFrame, seasonal_factors: DataFrame, series_col: str, start: date
) -> DataFrame:
    """Return weekly ``forecast``, ``baseline`` and ``actual`` for each series with past sales.

    The level is a series' sales divided by the sum of the seasonal factors since its first sale,
    both exponentially weighted towards recent weeks. The baseline is its mean over the last 52
    weeks. ``actual`` is null for weeks after the latest sale across all series.
    """
    week = F.col("week")
    amount = F.coalesce("amount", F.lit(0.0))
    (last_observed_week,) = weekly.agg(F.max(week)).first()
    actual = F.when(
        week <= F.lit(last_observed_week), F.coalesce(F.col("later")[week], F.lit(0.0))
    )

    def get_factor(week_offset: Column) -> Column:
        return F.col("season")[_week_of_cycle(week_offset)]

    past_weeks = F.sequence("first_week", F.lit(-1))
    exposure = F.aggregate(
        past_weeks, F.lit(0.0), lambda acc, w: acc + _decay_weight(w) * get_factor(w)
    )
    actuals_by_week = F.map_from_entries(
        F.collect_list(F.when(week >= 0, F.struct(week, amount)))
    )
    return (
        weekly.groupBy("tenant", series_col)
        .agg(
            F.min(week).alias("first_week"),
            F.sum(F.when(week < 0, _decay_weight(week) * amount)).alias("weighted"),
            F.sum(
                F.when(week.between(-_WEEKS_PER_YEAR, -1), amount).otherwise(0)
            ).alias("last_year"),
            actuals_by_week.alias("later"),
        )
        .where(F.col("first_week") < 0)
        .join(broadcast_if_small(seasonal_factors), "tenant")
        .withColumn("level", F.greatest(F.col("weighted") / exposure, F.lit(0.0)))
        .withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(HORIZON_WEEKS - 1))))
        .select(
            "tenant",
            series_col,
            F.date_add(F.lit(start), week * 7).alias("week_start"),
            (F.col("level") * get_factor(week)).alias("forecast"),
            (F.col("last_year") / _WEEKS_PER_YEAR).alias("baseline"),
            actual.alias("actual"),
        )
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Sum the forecast and baseline squared errors per tenant over the held-out weeks."""
    return forecasts.groupBy("tenant").agg(
        F.count("actual").alias("forecasts"),
        F.sum((F.col("forecast") - F.col("actual")) ** 2).alias("squared_error"),
        F.sum((F.col("baseline") - F.col("actual")) ** 2).alias(
            "baseline_squared_error"
        ),
    )


def _week_of_cycle(week: Column) -> Column:
    return F.pmod(week, F.lit(_WEEKS_PER_YEAR))


def _decay_weight(week: Column) -> Column:
    return F.pow(F.lit(2.0), week / _HALF_LIFE_WEEKS)


def _write_and_publish(
    forecasts: DataFrame,
    name: str,
    kind: str,
    output: str | None,
    destination: str | None,
) -> DataFrame:
    """Write the forecasts and error metrics, then publish the forecasts per tenant and return them."""
    spark = forecasts.sparkSession
    output = output or work_folder(spark, "output")
    folder = child_path(output, name)
    with Ledger(spark, output).job(destination="tree") as ledger:
        scored = materialize(forecasts)
        metrics_path = report_path(output, f"{name}_errors")
        compute_forecast_errors(scored).write.mode("overwrite").parquet(metrics_path)
        output_df = scored.drop("baseline", "actual")
        write_snapshots(output_df, folder)
        snapshots = [
            Snapshot(
                tenant,
                name,
                snapshot_path(folder, tenant),
                without_tenant(output_df.schema),
            )
            for tenant in list_stored_tenants(spark, folder)
        ]
        ledger.record(copy_to_tree(spark, snapshots, destination or output, kind))
    if failed_tenants := [step.tenant for step in ledger.steps if not step.succeeded]:
        raise PublishingError(
            f"{folder} could not be published for {', '.join(failed_tenants)}"
        )
    return read_snapshots(spark, folder, output_df.schema)
