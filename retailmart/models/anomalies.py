"""Anomaly scores for operations, from the per-tenant rarity of discounts, prices, refunds and hours.

Each signal is binned, and its surprisal is -log10 of the fraction of the tenant's operations that
are at least as extreme: 2 means one in a hundred. The anomaly score is the sum of the surprisals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.functions.amounts import MONEY, safe_divide, share, total
from retailmart.functions.dates import month_of
from retailmart.functions.text import all_non_empty
from retailmart.operators.frames import materialize
from retailmart.operators.grouping import aggregate_texts
from retailmart.operators.joins import broadcast_if_small, lookup
from retailmart.operators.latest import greatest_per_key
from retailmart.operators.ordered import RunningSum, scan
from retailmart.sources.schemas import OPERATION_KEYS, PRODUCT_KEYS
from retailmart.sources.tables import Source, Tables, open_tables

SIGNALS = ("discount", "price", "refund", "hour")
# Minimum surprisal for a signal to be listed in an operation's reasons.
SURPRISAL_THRESHOLD = 2.0

_PRICE_LIST_KEYS = ["tenant", "currency", "month"]
_PAID_COLUMNS = ("least_paid", "most_paid")
_DISCOUNT_STEP = 0.02
_PRICE_STEP = 0.1


def unusual_operations(spark: SparkSession, source: Source) -> DataFrame:
    """Return each operation's surprisals, ``score`` and ``reasons``.

    ``place`` ranks operations within a tenant, with 1 the most anomalous.
    """
    operations = materialize(_bin_signals(open_tables(spark, source)))
    surprisals = {
        name: F.coalesce(F.col("surprises")[name][F.col(name)], F.lit(0.0))
        for name in SIGNALS
    }
    reasons = (
        F.when(value >= SURPRISAL_THRESHOLD, name) for name, value in surprisals.items()
    )
    scored = operations.join(
        broadcast_if_small(_compute_surprisal_maps(operations)), "tenant", "left"
    ).select(
        *OPERATION_KEYS,
        "emps",
        "started_at",
        "lines",
        "net",
        *(value.alias(f"{name}_surprise") for name, value in surprisals.items()),
        sum(surprisals.values()).alias("score"),
        F.array_compact(F.array(*reasons)).alias("reasons"),
    )
    return scan(
        scored, ["tenant"], [-F.col("score"), "empdopnums"], place=RunningSum(F.lit(1))
    )


def _bin_signals(tables: Tables) -> DataFrame:
    """Assign each operation an integer bin per signal. Higher is more extreme, except for hours.

    Catalogue prices are in various currencies. The median log ratio of paid to catalogue price per
    tenant, currency and month is a proxy for the exchange rate and inflation.
    """
    subtotals = materialize(_aggregate_by_currency_month(tables))
    median = F.percentile_approx("most_paid", 0.5, 1000).alias("usual")
    price_baselines = materialize(subtotals.groupBy(*_PRICE_LIST_KEYS).agg(median))
    price_deviation = F.greatest(
        *(F.abs(F.col(name) - F.col("usual")) for name in _PAID_COLUMNS)
    )
    max_discount = F.max("discount")
    # Discounts above 100% are data entry errors, so they are binned on a log scale.
    discount = F.when(max_discount > 1, 1 + F.log10(max_discount)).otherwise(
        max_discount
    )
    return aggregate_texts(
        subtotals.join(broadcast_if_small(price_baselines), _PRICE_LIST_KEYS, "left"),
        OPERATION_KEYS,
        F.min("emps").alias("emps"),
        F.min("started_at").alias("started_at"),
        F.sum("lines").alias("lines"),
        total("net", MONEY).alias("net"),
        _quantize(discount, _DISCOUNT_STEP).alias("discount"),
        _quantize(F.max(price_deviation), _PRICE_STEP).alias("price"),
        _quantize(F.log2(F.sum("refunded") + 1), 1).alias("refund"),
        F.hour(F.min("started_at")).alias("hour"),
    )


def _aggregate_by_currency_month(tables: Tables) -> DataFrame:
    """Aggregate each operation's lines by currency and month, with min and max log price ratios."""
    catalogue = greatest_per_key(
        tables["product_master"], PRODUCT_KEYS, ["pvens", "moecusfs"]
    )
    log_price_ratio = F.log(share(F.abs("totbrts"), F.abs("qtds") * F.col("pvens")))
    lines = (
        sale_lines(tables)
        .where(all_non_empty("empdopnums"))
        .transform(lookup, catalogue, PRODUCT_KEYS)
        .withColumns(
            {"currency": F.coalesce("moecusfs", F.lit("")), "month": month_of("datas")}
        )
    )
    return aggregate_texts(
        lines,
        [*_PRICE_LIST_KEYS, "empdopnums"],
        F.min("emps").alias("emps"),
        F.min("datas").alias("started_at"),
        F.count("*").alias("lines"),
        F.sum("totas").alias("net"),
        F.max(F.abs(safe_divide(F.col("valrats"), F.col("totbrts")))).alias("discount"),
        F.min(log_price_ratio).alias("least_paid"),
        F.max(log_price_ratio).alias("most_paid"),
        F.sum(F.when(F.col("qtds") < 0, F.abs("totas")).otherwise(0)).alias("refunded"),
    )


def _compute_surprisal_maps(operations: DataFrame) -> DataFrame:
    """Build a per-tenant map from signal and bin to surprisal. No signal has over 1,000 bins."""
    signal_window = Window.partitionBy("tenant", "signal")
    # Rank hours by rarity rather than by time of day.
    extremeness = F.when(F.col("signal") == "hour", -F.col("count")).otherwise(
        F.col("level")
    )
    tail_count = F.sum("count").over(signal_window.orderBy(extremeness.desc()))
    return materialize(
        operations.unpivot("tenant", list(SIGNALS), "signal", "level")
        .dropna()
        .groupBy("tenant", "signal", "level")
        .count()
        .withColumn(
            "surprise", F.log10(F.sum("count").over(signal_window) / tail_count)
        )
        .groupBy("tenant", "signal")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("level", "surprise"))).alias(
                "levels"
            )
        )
        .groupBy("tenant")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("signal", "levels"))).alias(
                "surprises"
            )
        )
    )


def _quantize(value: Column, step: float) -> Column:
    return F.rint(value / step).cast("int")
