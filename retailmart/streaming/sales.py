"""Streaming jobs over sale lines. Lines can arrive months late, so late data is never dropped."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailmart.datasets.rules import sale_lines
from retailmart.functions.amounts import MONEY, QUANTITY, total
from retailmart.functions.dates import day_of, epoch_hour
from retailmart.functions.text import all_non_empty
from retailmart.operators.frames import materialize
from retailmart.operators.grouping import aggregate_texts, window_per
from retailmart.operators.joins import lookup
from retailmart.sinks.partitioned import by_month, within_tenant
from retailmart.sources.schemas import OPERATION_KEYS, STORE_KEYS
from retailmart.sources.tables import Source
from retailmart.streaming.jobs import (
    StreamJob,
    build_append_job,
    first_of_each,
    build_upsert_job,
    with_streams,
)

_STORE_DAY_KEYS = [*STORE_KEYS, "sale_date"]
_VISITOR_KEYS = ["tenant", "emps", "iclis"]
_VISIT_GAP = "INTERVAL 1 HOUR"


def land_sales(
    spark: SparkSession, source: Source, inbox: str, output: str
) -> StreamJob:
    """Append each sale line exactly once, enriched with its store class and seller name."""
    tables = with_streams(spark, source, inbox, "movements")

    def build_lookup(
        table: str, key_column: str, label_column: str, *output_columns: str
    ) -> DataFrame:
        """Materialize the maximum label per key once at startup instead of in every batch."""
        labels = aggregate_texts(
            tables[table], ["tenant", key_column], F.max(label_column)
        )
        return materialize(labels.toDF("tenant", *output_columns))

    stores = build_lookup("companies", "cemps", "class", "emps", "store_class")
    sellers = build_lookup("parties", "iclis", "rclis", "vends", "seller_name")
    enriched = (
        sale_lines(tables)
        .select(
            "tenant",
            "emps",
            "numes",
            "datas",
            "iclis",
            "vends",
            "cpros",
            "qtds",
            "totas",
        )
        .transform(lookup, stores, STORE_KEYS)
        .transform(lookup, sellers, ["tenant", "vends"])
    )
    return build_append_job(enriched, output, "landed_sales")


def daily_sales(
    spark: SparkSession, source: Source, inbox: str, output: str
) -> StreamJob:
    """Maintain each store's daily totals, restating a day when a late line arrives."""
    is_late = day_of("posted_at") > day_of("datas")
    lines = (
        sale_lines(with_streams(spark, source, inbox, "movements"))
        .dropna(subset=["datas"])
        .select(
            "tenant",
            "emps",
            day_of("datas").alias("sale_date"),
            F.lit(1).alias("lines"),
            F.col("qtds").alias("quantity"),
            F.col("totas").alias("net"),
            is_late.cast("int").alias("late_lines"),
            F.when(is_late, F.col("totas")).alias("late_net"),
        )
    )
    month = by_month("sale_date")
    return build_upsert_job(
        lines,
        _aggregate_by_day,
        _STORE_DAY_KEYS,
        _aggregate_by_day,
        month,
        output,
        "daily_sales",
    )


def _aggregate_by_day(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*_STORE_DAY_KEYS).agg(
        F.sum("lines").alias("lines"),
        total("quantity", QUANTITY).alias("quantity"),
        total("net", MONEY).alias("net"),
        F.sum("late_lines").alias("late_lines"),
        total("late_net", MONEY).alias("late_net"),
    )


def campaign_lines(
    spark: SparkSession, source: Source, inbox: str, output: str, salts: int = 8
) -> StreamJob:
    """Append each sale line joined to its operation's campaigns, whichever side arrives first.

    Skewed join state cannot be split at run time, so the join key is salted: an operation's lines
    are spread over ``salts`` values and its header is replicated to each. ``salts`` must not change
    for the lifetime of a checkpoint.
    """
    tables = with_streams(spark, source, inbox, "movements", "operation_headers")
    detail_columns = ["datas", "cpros", "totas"]
    # Include the input partition ID in the salt so that even identical lines are spread out.
    salt = F.pmod(
        F.hash(*detail_columns).cast("long") + F.spark_partition_id(), F.lit(salts)
    ).cast("int")
    lines = (
        sale_lines(tables)
        .select(*OPERATION_KEYS, *detail_columns)
        .withColumn("salt", salt)
    )
    headers = (
        tables["operation_headers"]
        .where(all_non_empty("codevents"))
        .transform(first_of_each, [*OPERATION_KEYS, "codevents"])
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    )
    joined = lines.join(headers, [*OPERATION_KEYS, "salt"]).select(
        *OPERATION_KEYS, "codevents", *detail_columns
    )
    return build_append_job(joined, output, "campaign_lines")


def customer_visits(
    spark: SparkSession, source: Source, inbox: str, output: str
) -> StreamJob:
    """Sessionize sale lines into store visits, separated by gaps of more than an hour.

    Spark's built-in session windows need a watermark, which would drop late lines. Lines in the
    same clock hour always belong to one visit, so each batch is aggregated per visitor and hour,
    and the resulting intervals are merged with those visitors' stored visits for the month. The few
    visits that cross a month boundary are merged on read.
    """
    lines = (
        sale_lines(with_streams(spark, source, inbox, "movements"))
        .where(all_non_empty("emps", "iclis") & F.col("datas").isNotNull())
        .select(*_VISITOR_KEYS, "datas", "totas")
    )
    month = by_month("first_at")
    merge_visits = partial(_merge_intervals, within=month)
    job = build_upsert_job(
        lines,
        _build_hourly_intervals,
        _VISITOR_KEYS,
        merge_visits,
        within_tenant(month),
        output,
        "visits",
    )
    return replace(job, read=lambda: _merge_across_months(job.read()))


def _build_hourly_intervals(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy(*_VISITOR_KEYS, epoch_hour("datas").alias("hour"))
        .agg(
            F.min("datas").alias("first_at"),
            F.max("datas").alias("last_at"),
            F.count("*").alias("lines"),
            total("totas", MONEY).alias("net"),
        )
        .drop("hour")
    )


def _merge_intervals(spans: DataFrame, within: Column) -> DataFrame:
    """Merge intervals that overlap or are at most ``_VISIT_GAP`` apart, per visitor and ``within``.

    At most two intervals start in any hour, so the time range bounds the window partition size
    even for the busiest visitor.
    """
    window = window_per("within", *_VISITOR_KEYS).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("within", within)
        .withColumn(
            "after_pause", F.col("first_at") > max_previous_end + F.expr(_VISIT_GAP)
        )
        .withColumn("visit", F.count_if("after_pause").over(window))
        .groupBy(*_VISITOR_KEYS, "within", "visit")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("lines").alias("lines"),
            total("net", MONEY).alias("net"),
        )
        .drop("within", "visit")
    )


def _merge_across_months(visits: DataFrame) -> DataFrame:
    gap = F.expr(_VISIT_GAP)
    near_boundary = F.month(F.col("first_at") - gap) != F.month("first_at")
    near_boundary |= F.month(F.col("last_at") + gap) != F.month("last_at")
    return visits.where(~near_boundary).unionByName(
        _merge_intervals(visits.where(near_boundary), within=F.lit(0))
    )
