"""Data quality checks on manually entered master data: exchange rates and customer contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailmart.functions.dates import day_of
from retailmart.functions.text import (
    blank_as_null,
    extract_digits,
    normalize_email,
    all_non_empty,
    tax_id,
)
from retailmart.operators.grouping import aggregate_texts
from retailmart.operators.timeline import as_of_join
from retailmart.settings import NO_DATE
from retailmart.sources.schemas import CURRENCY_KEYS, PARTY_KEYS
from retailmart.sources.tables import Source, open_tables


def suspect_quotes(
    spark: SparkSession, source: Source, jump_percent: int = 10
) -> DataFrame:
    """Return FX quotes that would distort prices and stock values, with their ``faults``.

    Quotes are grouped by tenant, currency and timestamp. A group is ``unusable`` if any rate is
    null or non-positive, and ``conflicting`` if its rates differ. It is a ``jump`` if its maximum
    rate is positive and differs from the previous positive maximum by more than ``jump_percent``.
    """
    low_rate = F.col("low_rate")
    high_rate = F.col("high_rate")
    previous_rate = F.col("previous_rate")
    quotes = (
        open_tables(spark, source)["fx_rates"]
        .dropna(subset=["cmoes", "datas"])
        .groupBy(*CURRENCY_KEYS, "datas")
        .agg(
            F.min("valos").alias("low_rate"),
            F.max("valos").alias("high_rate"),
            (F.count_if(F.col("valos") > 0) < F.count("*")).alias("unusable"),
        )
    )
    previous_quotes = quotes.where(high_rate > 0).select(
        *CURRENCY_KEYS,
        F.col("datas").alias("previous_at"),
        high_rate.alias("previous_rate"),
    )
    faults = F.array(
        F.when(F.col("unusable"), "unusable"),
        F.when(low_rate != high_rate, "conflicting"),
        F.when(
            (high_rate > 0)
            & (F.abs(high_rate - previous_rate) * 100 > previous_rate * jump_percent),
            "jump",
        ),
    )
    return (
        as_of_join(
            quotes,
            previous_quotes,
            CURRENCY_KEYS,
            "datas",
            "previous_at",
            strictly_before=True,
        )
        .select(
            *CURRENCY_KEYS,
            "datas",
            low_rate,
            high_rate,
            previous_rate,
            F.array_compact(faults).alias("faults"),
        )
        .where(F.size("faults") > 0)
    )


def contact_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count each seller's active customers and how many have each contact field populated.

    A field counts as populated if any version of the customer record has it. Customers without a
    seller are grouped under a null ``contavens``. A customer is ``unreachable`` if they have no
    email address, mobile number or postal address.
    """
    contact_fields = {
        "with_tax_id": tax_id("cpfs"),
        "with_birth_date": F.when(day_of("nascs") > NO_DATE, True),
        "with_email": normalize_email("emails"),
        "with_mobile": extract_digits("faxs"),
        "with_address": F.when(all_non_empty("endes", "ceps"), True),
    }
    customers = aggregate_texts(
        open_tables(spark, source)["parties"].where(all_non_empty("iclis")),
        PARTY_KEYS,
        F.max(blank_as_null("contavens")).alias("contavens"),
        F.bool_or(F.col("inativas") == 0).alias("is_active"),
        *(
            F.bool_or(column.isNotNull()).alias(name)
            for name, column in contact_fields.items()
        ),
    )
    is_reachable = F.col("with_email") | F.col("with_mobile") | F.col("with_address")
    return (
        customers.where("is_active")
        .groupBy("tenant", "contavens")
        .agg(
            F.count("*").alias("customers"),
            *(F.count_if(name).alias(name) for name in contact_fields),
            F.count_if(~is_reachable).alias("unreachable"),
        )
    )
