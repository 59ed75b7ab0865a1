"""Current exchange rates from a stream of quotes that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.sinks.partitioned import by_hash
from retailmart.sources.schemas import CURRENCY_KEYS
from retailmart.sources.tables import Source
from retailmart.streaming.jobs import StreamJob, build_upsert_job, with_streams

_NUM_PARTITIONS = 4


def current_rates(
    spark: SparkSession, source: Source, inbox: str, output: str
) -> StreamJob:
    """Maintain each currency's latest quote time and the minimum and maximum rate at that time."""
    rate = F.col("valos")
    quotes = (
        with_streams(spark, source, inbox, "fx_rates")["fx_rates"]
        .dropna(subset=["cmoes", "datas"])
        .select(
            *CURRENCY_KEYS, "datas", rate.alias("low_rate"), rate.alias("high_rate")
        )
    )
    partition = by_hash(CURRENCY_KEYS, _NUM_PARTITIONS)
    return build_upsert_job(
        quotes,
        _aggregate_latest_rates,
        CURRENCY_KEYS,
        _aggregate_latest_rates,
        partition,
        output,
        "current_rates",
    )


def _aggregate_latest_rates(rates: DataFrame) -> DataFrame:
    def max_at_latest_time(value: Column) -> Column:
        return F.max(F.struct("datas", value.alias("value")))["value"]

    return rates.groupBy(*CURRENCY_KEYS).agg(
        F.max("datas").alias("datas"),
        (-max_at_latest_time(-F.col("low_rate"))).alias("low_rate"),
        max_at_latest_time(F.col("high_rate")).alias("high_rate"),
    )
